"""Command-line runs, for ``spark-submit`` or ``python -m qualitygate``.

Two forms:

``configured``: every target of a ``check_target`` table with the rule sets of
a ``rule_spec`` table, sources read from the same folder::

    python -m qualitygate configured --tables /data/landing --out /data/quality/2026-07-01

``csv``: one CSV source with a header, checked with a JSON rule file in the
``validationFields`` layout::

    python -m qualitygate csv --source /data/in/employees/ --rules rules.json --table employee \\
        --key id --partition currentDate,department --out /data/quality/employee

Both print the run report and exit with 1 when a target failed.  The Spark
session comes from the environment (``spark-submit`` settings or defaults); a
session started here is stopped at the end.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="qualitygate", description="Data-quality runs on Spark")
    sub = p.add_subparsers(dest="mode", required=True)

    c = sub.add_parser("configured", help="run every target of check_target with rule_spec")
    c.add_argument("--tables", required=True, help="folder holding check_target, rule_spec and the sources as <name>.parquet")
    c.add_argument("--out", required=True, help="output folder of the run")
    c.add_argument("--run-date", default=None, help="run date YYYY-MM-DD (default: today)")

    v = sub.add_parser("csv", help="check one CSV source with a JSON rule file")
    v.add_argument("--source", required=True, help="CSV file or folder with a header line")
    v.add_argument("--multi-line", action="store_true", help="quoted values may hold line breaks")
    v.add_argument("--rules", required=True, help="JSON rule file")
    v.add_argument("--table", required=True, help="rule set name in the rule file")
    v.add_argument("--key", default="id", help="comma-separated key columns")
    v.add_argument("--partition", default="currentDate", help="comma-separated output partition columns")
    v.add_argument("--out", required=True, help="output folder")
    v.add_argument("--run-date", default=None, help="run date YYYY-MM-DD (default: today)")
    v.add_argument("--overwrite", choices=("static", "dynamic"), default="static")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    started_here = SparkSession.getActiveSession() is None
    spark = SparkSession.builder.appName(f"qualitygate-{args.mode}").getOrCreate()
    try:
        if args.mode == "configured":
            from qualitygate.plans.multi_run import configured_run

            report, _ = configured_run(spark, args.tables, args.out, args.run_date, on_error="report")
        else:
            from qualitygate.plans.multi_run import REPORT_SCHEMA
            from qualitygate.plans.quality_run import run_quality
            from qualitygate.sources.csv import read_csv_named_by_header
            from qualitygate.spec import RuleSet

            with open(args.rules, encoding="utf-8") as fh:
                rule_set = RuleSet.from_json(fh.read(), args.table)
            records = read_csv_named_by_header(spark, args.source, multi_line=args.multi_line)
            result = run_quality(
                spark,
                records,
                table_name=args.table,
                keys=[k.strip() for k in args.key.split(",") if k.strip()],
                rule_set=rule_set,
                out_root=args.out,
                partition_columns=[c.strip() for c in args.partition.split(",") if c.strip()],
                run_date=args.run_date,
                overwrite=args.overwrite,
            )
            c = result.counts
            row = (args.table, result.run_date, "completed", None, c["status"], c["duplicate"], c["invalid"])
            report = spark.createDataFrame([row], REPORT_SCHEMA)
        report.show(truncate=False)
        failed = report.where("outcome = 'failed'").count()
        return 1 if failed else 0
    finally:
        if started_here:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
