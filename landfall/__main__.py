"""Command line: run a query over a folder of tables, or start a landing job.

    python -m landfall query latest_per_key --root /data/landing --show 20
    python -m landfall query hot_alarm_counts --root /data/landing --out /reports/alarms
    python -m landfall route-and-land --readings /in/readings --main /wh/main --side /wh/side \\
        --quarantine /wh/bad --checkpoint /ck/route --roll-seconds 300
    python -m landfall land-topic --records /in/ads --root /wh/ads --quarantine /wh/ads_bad \\
        --checkpoint /ck/ads --time-field 0 --table ad_lines
    python -m landfall topic-sql --kafka-servers broker:9092 --kafka-topic ads --result /wh/ads_sql \\
        --quarantine /wh/ads_bad --checkpoint /ck/ads_sql
    python -m landfall filter-and-upsert --readings /in/readings --jdbc-url jdbc:mysql://db/landing \\
        --jdbc-property user=landing --state /wh/keys --checkpoint /ck/upsert
    python -m landfall dump-query --jdbc-url jdbc:mysql://db/landing --jdbc-property user=landing
    python -m landfall dump-table --table dept

Topic commands read Parquet files with ``--records`` or a topic with ``--kafka-servers`` and
``--kafka-topic``; a database password is better kept in the property file of the driver.
"""

from __future__ import annotations

import argparse
import sys

from landfall.plans import database, jobs, readings, recovery, topics, warehouse
from landfall.session import build_session
from landfall.sources import catalog
from landfall.sources.tables import FILES_PER_BATCH, kafka_records, readings_stream, topic_records_stream
from landfall.streaming.database import Database
from landfall.streaming.runner import StreamOptions

QUERY_MODULES = (readings, topics, jobs, recovery, warehouse)


def find_query(name: str):
    """The query function ``name`` from the plans modules."""
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown query: {name}")


def _options(args, suffix: str = "") -> StreamOptions:
    return StreamOptions(args.checkpoint + suffix, roll_seconds=args.roll_seconds, available_now=args.once)


def _records(spark, args):
    """The topic records a command names: a Kafka topic, or files that hold one."""
    if args.kafka_servers:
        return kafka_records(spark, args.kafka_servers, args.kafka_topic, args.kafka_group_prefix,
                             maxOffsetsPerTrigger=str(args.max_offsets))
    return topic_records_stream(spark, args.records, args.max_files)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m landfall")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run a query over <root>/<table>.parquet")
    q.add_argument("name")
    q.add_argument("--root", required=True)
    q.add_argument("--show", type=int, default=20, help="rows to print")
    q.add_argument("--out", help="write the result as Parquet here instead of printing")

    def job(name: str, *required: str) -> argparse.ArgumentParser:
        j = sub.add_parser(name)
        for option in ("checkpoint", *required):
            j.add_argument(f"--{option}", required=True)
        j.add_argument("--roll-seconds", type=int, default=None)
        j.add_argument("--once", action="store_true", help="process what is there, then stop")
        j.add_argument("--max-files", type=int, default=FILES_PER_BATCH, help="input files of one batch")
        return j

    def topic_job(name: str, *required: str) -> argparse.ArgumentParser:
        j = job(name, *required)
        source = j.add_mutually_exclusive_group(required=True)
        source.add_argument("--records")
        source.add_argument("--kafka-servers")
        j.add_argument("--kafka-topic")
        j.add_argument("--kafka-group-prefix")
        j.add_argument("--max-offsets", type=int, default=10_000_000, help="Kafka records of one batch")
        return j

    def database_options(j: argparse.ArgumentParser) -> None:
        j.add_argument("--jdbc-url", required=True)
        j.add_argument("--jdbc-property", action="append", default=[], metavar="NAME=VALUE")

    route = job("route-and-land", "readings", "main", "side", "quarantine")
    route.add_argument("--threshold", type=float, default=jobs.THRESHOLD)
    route.add_argument("--console-rows", type=int, default=20)
    land = topic_job("land-topic", "root", "quarantine")
    land.add_argument("--time-field", type=int, default=0)
    land.add_argument("--table", default=None)
    topic_job("topic-sql", "result", "quarantine")
    archive = job("archive", "readings", "root", "quarantine")
    archive.add_argument("--suffix", default="log")
    job("curate-readings", "readings", "root", "quarantine")
    topic_job("load-ad-events", "root", "quarantine", "table")
    database_options(job("filter-and-upsert", "readings", "state"))
    database_options(sub.add_parser("dump-query"))
    table = sub.add_parser("dump-table")
    table.add_argument("--table", default="dept")
    table.add_argument("--database", default="default")
    return parser


def start_jobs(spark, args) -> list:
    """Start the streaming queries of a landing command."""
    if args.command == "route-and-land":
        return [jobs.route_and_land_job(readings_stream(spark, args.readings, args.max_files), args.main, args.side,
                                        args.quarantine, _options(args), threshold=args.threshold,
                                        console_rows=args.console_rows)]
    if args.command == "land-topic":
        if args.table:
            catalog.declare_landing_table(spark, args.table, args.root)
        return [jobs.land_lines_job(_records(spark, args), args.root, args.quarantine, _options(args),
                                    time_field=args.time_field, table=args.table)]
    if args.command == "topic-sql":
        return [jobs.topic_sql_job(_records(spark, args), args.result, _options(args)),
                recovery.ad_reject_job(_records(spark, args), args.quarantine, _options(args, "-rejects"))]
    if args.command == "archive":
        return [jobs.archive_job(readings_stream(spark, args.readings, args.max_files), args.root, args.quarantine,
                                 _options(args), suffix=args.suffix)]
    if args.command == "curate-readings":
        return [warehouse.curate_readings_job(readings_stream(spark, args.readings, args.max_files), args.root,
                                              args.quarantine, _options(args))]
    if args.command == "load-ad-events":
        return [warehouse.load_ad_events_job(_records(spark, args), args.root, args.quarantine, args.table,
                                             _options(args))]
    return [database.filter_and_upsert_job(readings_stream(spark, args.readings, args.max_files), _database(args),
                                           args.state, _options(args))]


def _database(args) -> Database:
    return Database(args.jdbc_url, dict(p.split("=", 1) for p in args.jdbc_property))


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("landfall", master=args.master, hive=args.command == "dump-table")
    if args.command == "query":
        df = find_query(args.name)(spark, args.root)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "dump-query":
        database.dump_filter_query(spark, _database(args))
    elif args.command == "dump-table":
        database.dump_catalog_table(spark, args.table, args.database)
    else:
        jobs.await_all(start_jobs(spark, args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
