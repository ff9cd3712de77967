"""Sources: tables and streams of readings, topic records and database rows."""
