"""Command line for scheduled runs, e.g. under ``spark-submit``.

    python -m tablemirror load --source EXTRACT --target STORE --cadence daily --run-id daily-2025-01-06
    python -m tablemirror load --source EXTRACT --target STORE --tables school,person
    python -m tablemirror load --source EXTRACT --target STORE --all [--limit 0 | --limit 10]
    python -m tablemirror enrich --source EXTRACT --target STORE --as-of 2025-01-06 --loaded-at "2025-01-06 07:00:00" [--from-replicas]
    python -m tablemirror report dangling_reference_report --source EXTRACT [--output FOLDER]

``load`` prints the manifest of the written replicas; ``enrich`` replaces the store's
``student_snapshot``; ``report`` runs a job of :mod:`tablemirror.plans.jobs` and shows or
writes its result.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tablemirror")
    sub = p.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="replace replicas, conformed by the dictionary")
    load.add_argument("--source", required=True)
    load.add_argument("--target", required=True)
    what = load.add_mutually_exclusive_group(required=True)
    what.add_argument("--cadence")
    what.add_argument("--tables")
    what.add_argument("--all", action="store_true")
    load.add_argument("--limit", type=int)
    load.add_argument("--run-id")
    load.add_argument("--parallel-tables", type=int, default=4)
    enrich = sub.add_parser("enrich", help="build and write the enriched student snapshot")
    enrich.add_argument("--source", required=True)
    enrich.add_argument("--target", required=True)
    enrich.add_argument("--as-of", required=True)
    enrich.add_argument("--loaded-at", required=True)
    enrich.add_argument("--from-replicas", action="store_true", help="read the target's replicas instead of the extract")
    report = sub.add_parser("report", help="run one job over an extract")
    report.add_argument("job")
    report.add_argument("--source", required=True)
    report.add_argument("--output")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "load" and args.cadence and args.limit is not None:
        _parser().error("--limit does not apply to a scheduled load (--cadence)")
    spark = SparkSession.builder.appName(f"tablemirror-{args.command}").getOrCreate()
    from tablemirror.plans import jobs
    from tablemirror.plans import student as stu
    from tablemirror.plans.replication import Dictionary, Replicator
    from tablemirror.sources.catalog import SourceCatalog, read_steering
    from tablemirror.sources.store import ReplicaStore

    if args.command == "load":
        rep = Replicator(
            SourceCatalog(spark, args.source), Dictionary.read(spark, args.source), ReplicaStore(spark, args.target),
            parallel_tables=args.parallel_tables,
        )
        if args.cadence:
            manifest = rep.load_cadence(read_steering(spark, args.source, "replication_control"), args.cadence, run_id=args.run_id)
        elif args.tables:
            manifest = rep.load([t for t in args.tables.split(",") if t.strip()], limit=args.limit, run_id=args.run_id)
        else:
            manifest = rep.load_all(limit=args.limit, run_id=args.run_id)
        manifest.show(truncate=False)
    elif args.command == "enrich":
        store = ReplicaStore(spark, args.target)
        params = stu.EnrichmentParams(as_of=args.as_of, loaded_at=args.loaded_at)
        names = ("student", "person", "school", "student_school", "student_enrollment")
        if args.from_replicas:
            rep = Replicator(SourceCatalog(spark, args.source), Dictionary.read(spark, args.source), store)
            cols = stu.StudentColumns().renamed(rep.name_map())
            tables = tuple(store.read(n) for n in names)
        else:
            cat = SourceCatalog(spark, args.source)
            cols, tables = stu.StudentColumns(), tuple(cat.read(n) for n in names)
        written = jobs.enrich_and_write(store, tables, params, cols)
        print(f"student_snapshot: {written.count()} rows")
    else:
        # a few jobs share their name with the operator they apply
        job = getattr(jobs, f"{args.job}_job", None) or getattr(jobs, args.job)
        result = job(spark, args.source)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
