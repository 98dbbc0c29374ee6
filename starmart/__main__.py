"""Command line: ``python -m starmart <command> ...``.

Commands:

* ``refresh CSV_DIR`` -- the daily job: load the exports, rebuild the
  warehouse, run all checks; exits non-zero when a check fails.
* ``load CSV_DIR`` -- load every CSV export into the raw database.
* ``build`` -- publish the staging views and mart tables from the raw tables.
* ``check`` -- run the check suite over the published models.
* ``run JOB FOLDER [OUT]`` -- run one job of ``starmart.jobs`` over a folder
  of Parquet exports; print a sample or write Parquet to OUT.
"""

from __future__ import annotations

import argparse
import sys

from starmart.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--raw-db", default="raw")
    parser.add_argument("--staging-db", default="staging")
    parser.add_argument("--analytics-db", default="analytics")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh")
    refresh.add_argument("csv_dir")
    load = sub.add_parser("load")
    load.add_argument("csv_dir")
    sub.add_parser("build")
    sub.add_parser("check")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("out", nargs="?")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    from starmart import jobs
    from starmart.plans import refresh as refresh_plan
    from starmart.plans.suite import ChecksFailed, run_checks
    from starmart.sources.ingest import load_directory

    try:
        if args.command == "refresh":
            refresh_plan.refresh(spark, args.csv_dir, args.raw_db, args.staging_db,
                                 args.analytics_db, fail_on_check_failure=True).show(100, False)
        elif args.command == "load":
            load_directory(spark, args.csv_dir, args.raw_db).show(100, False)
        elif args.command == "build":
            refresh_plan.build_models(spark, args.raw_db, args.staging_db,
                                      args.analytics_db).show(100, False)
        elif args.command == "check":
            models = refresh_plan.published_models(spark, args.staging_db, args.analytics_db)
            run_checks(spark, models, fail_on_error=True).show(100, False)
        elif args.command == "run":
            df = getattr(jobs, args.job)(spark, args.folder)
            if args.out:
                df.write.mode("overwrite").parquet(args.out)
            else:
                df.show(20, False)
    except ChecksFailed as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
