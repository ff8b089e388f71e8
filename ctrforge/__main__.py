"""Command-line runner for the batch jobs.

    python -m ctrforge label --source /data/src --target /data/labelled --hours 2026031012 2026031013
    python -m ctrforge backfill --source /data/src --target /data/labelled --first 20260306 --last 20260315 --from-hh 6
    python -m ctrforge dimensions --source /data/src --target /data/dims --snapshot 2026031600 --first 20260306 --last 20260315
    python -m ctrforge training --source /data/labelled --dimensions /data/dims --target /data/training --first 20260310 --last 20260310 --from-hh 9
    python -m ctrforge daily --source /data/src --target /data/daily --snapshot 2026031600 --first 20260315 --last 20260315
    python -m ctrforge ingest --source /data/delivered --target /data/log --quarantine /data/quarantine --format csv --delivery monday
    python -m ctrforge correct --source /data/log --delivery monday --target /data/labelled

The session comes from spark-submit (or a local one); ``spark.checkpoint.dir``
must name a shared folder.
"""

from __future__ import annotations

import argparse

from ctrforge.plans import corrections, dimensions, labelling, maintenance, training
from ctrforge.session import build_session
from ctrforge.sources.tables import Sources


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ctrforge")
    sub = parser.add_subparsers(dest="job", required=True)
    label = sub.add_parser("label", help="label UTC hours of the raw log")
    label.add_argument("--hours", nargs="+", required=True, help="UTC hour keys yyyyMMddHH")
    label.add_argument("--stored", action="store_true", help="the source is a log stored by ingest")
    back = sub.add_parser("backfill", help="label every hour of a UTC day range")
    dims = sub.add_parser("dimensions", help="refresh snapshots and copy billing facts")
    train = sub.add_parser("training", help="build training sets from stored labelled hours (--source) and snapshots")
    train.add_argument("--dimensions", required=True, help="folder of the dimension snapshots")
    daily = sub.add_parser("daily", help="refresh dimensions, label report-zone hours and build their training sets")
    for p in (dims, daily):
        p.add_argument("--snapshot", required=True, help="snapshot id yyyyMMddHH")
    for p in (train, daily):
        p.add_argument("--version", default=training.DEFAULT_VERSION)
        p.add_argument("--targeting", default=training.DEFAULT_TARGETING)
    correct = sub.add_parser("correct", help="relabel the stored hours that a late delivery of the stored log touches")
    correct.add_argument("--delivery", required=True, help="name of the delivery")
    ing = sub.add_parser("ingest", help="conform delivered raw-log files")
    ing.add_argument("--delivery", help="name of the delivery; by default a hash of its path")
    ing.add_argument("--quarantine", required=True)
    ing.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    for p in (label, back, dims, train, daily, correct, ing):
        p.add_argument("--source", required=True)
        p.add_argument("--target", required=True)
    for p in (back, dims, train, daily):
        p.add_argument("--first", type=int, required=True)
        p.add_argument("--last", type=int, required=True)
    for p in (back, train, daily):
        p.add_argument("--from-hh", type=int, default=0)
    for p in (label, back, daily, correct):
        p.add_argument("--seed", type=int, default=0)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.job == "label":
        out = labelling.run_labelling(spark, args.source, args.target, args.hours, args.stored, seed=args.seed)
    elif args.job == "backfill":
        out = labelling.run_backfill(spark, args.source, args.target, args.first, args.last, args.from_hh,
                                     seed=args.seed)
    elif args.job == "dimensions":
        out = dimensions.refresh_all(Sources(spark, args.source), args.target, args.snapshot, args.first, args.last)
    elif args.job == "training":
        hours = training.local_hour_list(args.first, args.last, args.from_hh)
        out = training.build_training_sets(spark, args.source, args.dimensions, args.target, hours, args.targeting,
                                           args.version)
    elif args.job == "daily":
        hours = training.local_hour_list(args.first, args.last, args.from_hh)
        out = training.run_days(spark, args.source, args.target, hours, args.snapshot, args.targeting, args.version,
                                seed=args.seed)
        out.orderBy("stats_dttm", "stats_hh").show(len(hours))
    elif args.job == "correct":
        out = corrections.correct_labels(spark, args.source, args.delivery, args.target, seed=args.seed)
    else:
        out = maintenance.ingest_log(spark, args.source, args.target, args.quarantine, args.format, args.delivery)
    print(f"{args.job}: {out.count()} rows stored")


if __name__ == "__main__":
    main()
