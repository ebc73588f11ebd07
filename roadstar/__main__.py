"""Command line: run the warehouse refresh, or one named job, with spark-submit or python -m.

    python -m roadstar refresh --source /data/accidents --database roadstar_warehouse --grain start
    spark-submit --py-files roadstar.zip roadstar/__main__.py job hotspots_slots \
        --source hdfs:///data/accidents --output hdfs:///reports/hotspots

The session comes from the cluster configuration (`getOrCreate`); nothing here
sets a master or memory.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from roadstar import REGIONS
from roadstar.plans import reports, star_jobs, warehouse

JOBS = {
    "facts_start": star_jobs.facts_start,
    "facts_slots": star_jobs.facts_slots,
    "hotspots_slots": star_jobs.hotspots_slots,
    "hotspots_start": star_jobs.hotspots_start,
    "hotspot_preview": reports.hotspot_preview,
    "lost_accidents": reports.lost_accidents_job,
    "airport_weather_coverage": reports.airport_weather_coverage,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadstar", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild the stored warehouse from the raw tables")
    refresh.add_argument("--source", required=True, help="folder holding the raw tables")
    refresh.add_argument("--database", default=warehouse.DEFAULT_DATABASE)
    refresh.add_argument("--grain", choices=("start", "slots"), default="start")
    refresh.add_argument("--regions", nargs="+", default=list(REGIONS), choices=REGIONS)
    refresh.add_argument("--files", action="store_true", help="the source holds regional CSV files and a text log")
    job = sub.add_parser("job", help="run one report and write it as Parquet")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("--source", required=True)
    job.add_argument("--output", required=True, help="new Parquet folder to write (must not exist)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"roadstar-{args.command}").getOrCreate()
    if args.command == "refresh":
        rebuild = warehouse.refresh_from_files if args.files else warehouse.refresh_warehouse
        counts = rebuild(spark, args.source, args.database, args.grain, args.regions)
        print(json.dumps({r.table_name: r.row_count for r in counts.collect()}))
    else:
        JOBS[args.name](spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
