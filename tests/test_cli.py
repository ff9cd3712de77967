"""The command line runs a query and a job in a process of its own."""

import os
import subprocess
import sys
import uuid
from pathlib import Path
from unittest.mock import MagicMock

from landfall import __main__ as cli

REPO = Path(__file__).resolve().parent.parent


def run(args, cwd):
    env = {**os.environ, "PYTHONPATH": str(REPO)}
    return subprocess.run([sys.executable, "-m", "landfall", "--master", "local[2]", *args], cwd=cwd, env=env,
                          capture_output=True, text=True, timeout=300)


def test_query_and_job_from_the_command_line(data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = tmp_path / "latest"
    proc = run(["query", "latest_per_key", "--root", root, "--out", str(out)], tmp_path)
    assert proc.returncode == 0, proc.stderr[-2000:]
    assert any(p.name.endswith(".parquet") for p in out.iterdir())
    proc = run(["archive", "--readings", os.path.join(root, "sensor_readings.parquet"),
                "--root", str(tmp_path / "archive"), "--quarantine", str(tmp_path / "bad"),
                "--checkpoint", str(tmp_path / "ck"), "--once"], tmp_path)
    assert proc.returncode == 0, proc.stderr[-2000:]
    files = [f for _, _, fs in os.walk(tmp_path / "archive") for f in fs if f.startswith("part-")]
    assert files and all(f.endswith(".log") for f in files if not f.endswith(".crc"))


def start(spark, *argv):
    queries = cli.start_jobs(spark, cli._parser().parse_args([*argv, "--once"]))
    cli.jobs.await_all(queries)


def test_topic_sql_command_lands_rows_and_rejects(spark, data_dir, scratch):
    table = os.path.join(data_dir, "sf0.001", "ad_log_messages.parquet")
    start(spark, "topic-sql", "--records", table, "--result", f"{scratch}/rows", "--quarantine", f"{scratch}/bad",
          "--checkpoint", f"{scratch}/ck")
    parsed, bad = spark.read.parquet(f"{scratch}/rows"), spark.read.parquet(f"{scratch}/bad")
    unparsed = bad.where("reason IN ('', 'bad_quote', 'field_count')").count()
    assert unparsed and parsed.count() + unparsed == spark.read.parquet(table).count()


def test_commands_that_keep_tables_by_day(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    for command, source, table, more in [
            ("curate-readings", "--readings", "sensor_readings", []),
            ("load-ad-events", "--records", "ad_log_messages", ["--table", "ad_events_cli"])]:
        base = f"{scratch}/{command}"
        start(spark, command, source, os.path.join(root, f"{table}.parquet"), "--root", f"{base}/table",
              "--quarantine", f"{base}/bad", "--checkpoint", f"{base}/ck", *more)
        assert spark.read.parquet(f"{base}/table").count() > 0
    assert spark.table("ad_events_cli").count() == spark.read.parquet(f"{scratch}/load-ad-events/table").count()
    spark.sql("DROP TABLE ad_events_cli")


def test_kafka_options_reach_the_reader(spark):
    session = MagicMock()
    reader = session.readStream.format.return_value
    reader.option.return_value = reader
    cli._records(session, cli._parser().parse_args([
        "land-topic", "--kafka-servers", "broker:9092", "--kafka-topic", "ads", "--kafka-group-prefix", "landing",
        "--root", "r", "--quarantine", "q", "--checkpoint", "c"]))
    session.readStream.format.assert_called_once_with("kafka")
    given = dict(c.args for c in reader.option.call_args_list)
    assert given == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "ads", "startingOffsets": "earliest",
                     "groupIdPrefix": "landing", "maxOffsetsPerTrigger": "10000000"}


def test_dump_table_command_prints_every_row(tmp_path):
    script = ("import sys; from landfall import __main__ as cli; from landfall.session import build_session\n"
              "build_session(master='local[2]').range(30).write.saveAsTable('numbers')\n"
              "cli.main(['dump-table', '--table', 'numbers'])")
    proc = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env={**os.environ, "PYTHONPATH": str(REPO)},
                          capture_output=True, text=True, timeout=300)
    assert proc.returncode == 0, proc.stderr[-2000:]
    assert {str(i) for i in range(30)} <= set(proc.stdout.split())
