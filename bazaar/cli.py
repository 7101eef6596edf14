"""Command line: run the batch, a load, or one report from a scheduler.

    python -m bazaar build  --csv-dir DIR --root ROOT
    python -m bazaar load   --csv-dir DIR --root ROOT
    python -m bazaar report NAME --source-dir DIR --output PATH
    python -m bazaar reports

``report`` runs one of the jobs of ``bazaar.plans.reporting`` over a folder
of raw tables and stores the result at ``PATH`` as a new version; the folders
with its Parquet files are printed.
Spark settings come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect
import json

from bazaar.plans import reporting
from bazaar.plans.build import build_reporting_layer
from bazaar.session import create_session
from bazaar.sources.csv_ingest import load_directory
from bazaar.sources.sinks import replace_table
from bazaar.sources.versions import current_version, data_paths


def report_jobs() -> dict:
    """Name -> job of every report over a source folder."""
    return {
        name: fn
        for name, fn in inspect.getmembers(reporting, inspect.isfunction)
        if fn.__module__ == reporting.__name__ and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bazaar", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    build = commands.add_parser("build", help="load, stage, build the fact and reports, run checks")
    load = commands.add_parser("load", help="load CSV exports into the raw layer")
    for sub in (build, load):
        sub.add_argument("--csv-dir", required=True)
        sub.add_argument("--root", required=True)
    report = commands.add_parser("report", help="store one report")
    report.add_argument("name", choices=sorted(report_jobs()))
    report.add_argument("--source-dir", required=True)
    report.add_argument("--output", required=True)
    commands.add_parser("reports", help="list the report names")
    args = parser.parse_args(argv)

    if args.command == "reports":
        print("\n".join(sorted(report_jobs())))
        return 0
    spark = create_session(f"bazaar-{args.command}")
    if args.command == "build":
        result = build_reporting_layer(spark, args.csv_dir, args.root)
        print(json.dumps({r.table_name: r.row_count for r in result.written.collect()}))
        return 0 if all(o.status in ("loaded", "unknown") for o in result.loads) else 1
    if args.command == "load":
        outcomes = load_directory(spark, args.csv_dir, f"{args.root.rstrip('/')}/raw")
        print(json.dumps([o.__dict__ for o in outcomes]))
        return 0 if all(o.status in ("loaded", "unknown") for o in outcomes) else 1
    metrics = replace_table(spark, report_jobs()[args.name](spark, args.source_dir), args.output)
    print(json.dumps({"report": args.name, "rows": metrics["rows"], "output": data_paths(args.output, current_version(spark, args.output))}))
    return 0
