"""landfall: land message streams and tables into an analytics warehouse with Spark.

The package turns sensor readings, message-queue topics and database tables into
DataFrames, routes and partitions them by event day, filters them against
refreshed allow-lists, keeps the latest value per key and writes the results to
day-partitioned files or database tables. Every operator is a plain function over
DataFrames, so the same code serves batch reads and Structured Streaming.
"""

__version__ = "0.1.0"
