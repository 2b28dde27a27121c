"""Command line: run a job or a named query and print its reports.

    python -m loglens ingest-syslog --ssh PATH --linux PATH
    python -m loglens ingest-hdfs --lines PATH --labels PATH [--labels-csv]
    python -m loglens refresh-ssh --ssh PATH
    python -m loglens source-tiers --ssh PATH --linux PATH
    python -m loglens block-tiers --lines PATH --labels PATH [--labels-csv]
    python -m loglens query NAME --data FOLDER [--rows N]
    python -m loglens stream-mart --ssh FOLDER --linux FOLDER --out FOLDER [--every INTERVAL]
    python -m loglens stream-blocks --lines FOLDER --labels PATH --out FOLDER [--every INTERVAL]

Stream commands keep their checkpoint under OUT/_checkpoint; without
--every they process the files present and stop, with it they keep running
and pick up new files at that interval.

Paths name Parquet tables of log lines (file, line_no, line) and of label
rows (row_no, block_id, label), or a label CSV file with --labels-csv.
"""

from __future__ import annotations

import argparse
import logging
import sys

from loglens.session import build_session


def _labels(spark, args):
    from loglens.sources import read_block_labels, read_block_labels_csv

    return read_block_labels_csv(spark, args.labels) if args.labels_csv else read_block_labels(spark, args.labels)


def _query(name: str):
    from loglens.queries import attacks, detection, hdfs, patterns, streams, syslog

    for module in (syslog, hdfs, detection, streams, patterns, attacks):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no query named {name}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="loglens", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master; leave empty under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest-syslog", "source-tiers"):
        p = sub.add_parser(name)
        p.add_argument("--ssh", required=True)
        p.add_argument("--linux", required=True)
    p = sub.add_parser("refresh-ssh")
    p.add_argument("--ssh", required=True)
    for name in ("ingest-hdfs", "block-tiers"):
        p = sub.add_parser(name)
        p.add_argument("--lines", required=True)
        p.add_argument("--labels", required=True)
        p.add_argument("--labels-csv", action="store_true")
    p = sub.add_parser("stream-mart")
    p.add_argument("--ssh", required=True)
    p.add_argument("--linux", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--every", default=None, help="trigger interval, such as '5 minutes'")
    p = sub.add_parser("stream-blocks")
    p.add_argument("--lines", required=True)
    p.add_argument("--labels", required=True)
    p.add_argument("--labels-csv", action="store_true")
    p.add_argument("--out", required=True)
    p.add_argument("--every", default=None, help="trigger interval, such as '5 minutes'")
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("--data", required=True)
    p.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.WARNING, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("loglens").setLevel(logging.INFO)

    spark = build_session(args.master)
    from loglens import plans
    from loglens.sources import read_log_table

    if args.command == "ingest-syslog":
        load = plans.ingest_syslog(spark, read_log_table(spark, args.ssh), read_log_table(spark, args.linux))
        load.stats.show()
        load.counts.show()
    elif args.command == "refresh-ssh":
        print(plans.refresh_ssh_logs(spark, read_log_table(spark, args.ssh)).count(), "rows stored")
    elif args.command == "source-tiers":
        result = plans.source_tiers_from_lines(spark, read_log_table(spark, args.ssh), read_log_table(spark, args.linux))
        result.tier_sizes.show()
        result.critical_sample.show(10, truncate=False)
    elif args.command == "ingest-hdfs":
        load = plans.ingest_hdfs(spark, read_log_table(spark, args.lines), _labels(spark, args))
        load.label_report.show()
        print(load.load_report)
    elif args.command == "block-tiers":
        result = plans.block_tiers_from_lines(spark, read_log_table(spark, args.lines), _labels(spark, args))
        result.tier_sizes.show()
        result.accuracy.show()
        result.top_blocks.show(10, truncate=False)
    elif args.command in ("stream-mart", "stream-blocks"):
        from loglens.streaming import log_line_stream, start_block_activity, start_candidate_mart

        out = args.out.rstrip("/")
        timing = {"available_now": args.every is None, "processing_time": args.every}
        if args.command == "stream-mart":
            query = start_candidate_mart(log_line_stream(spark, args.ssh), log_line_stream(spark, args.linux),
                                         f"{out}/mart", f"{out}/_checkpoint", **timing)
        else:
            query = start_block_activity(log_line_stream(spark, args.lines), _labels(spark, args),
                                         f"{out}/block_activity", f"{out}/_checkpoint", **timing)
        query.awaitTermination()
    elif args.command == "query":
        _query(args.name)(spark, args.data).show(args.rows, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
