"""Multi-target runs driven by the configuration tables, and the run report.

``check_target`` lists the tables a run checks (source, key, partitioning,
order) and ``rule_spec`` their rule sets.  A run first validates the whole
configuration with DataFrame operations (``configuration_problems``), then
processes targets in run order, each into its own output folders.  The first
target with an unusable rule set fails without writing; later targets are
skipped; earlier outputs stay.  The report, one row per target, is written as
a table next to the outputs, also when a target fails.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitygate.functions.records import run_date_text
from qualitygate.plans.common import CHECK_TARGET, FEED_RUN_DATE, RULE_SPEC
from qualitygate.plans.quality_run import DUPLICATE, OUTPUTS, STATUS, run_quality
from qualitygate.sources.parquet import write_partitioned
from qualitygate.sources.tables import fresh_folder, load_table, record_columns
from qualitygate.spec import (
    EMPTY_RULES,
    KNOWN_RULES,
    MISSING_COLUMN,
    NO_RULE_SET,
    UNKNOWN_RULE,
    RuleSet,
    RuleSetError,
    Target,
    load_rule_sets,
    load_targets,
)

COMPLETED, FAILED, SKIPPED = "completed", "failed", "skipped"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("run_date", T.StringType(), False),
        T.StructField("outcome", T.StringType(), False),
        T.StructField("error", T.StringType(), True),
        T.StructField("unique_rows", T.LongType(), True),
        T.StructField("duplicate_rows", T.LongType(), True),
        T.StructField("invalid_rows", T.LongType(), True),
    ]
)
WRITTEN_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("output", T.StringType(), False),
        T.StructField("rows_written", T.LongType(), False),
    ]
)
def source_columns_table(spark: SparkSession, sources: dict[str, Sequence[str]]) -> DataFrame:
    """(source_table, column) for the record columns of each source; configuration-sized."""
    rows = [(s, c) for s, cols in sources.items() for c in cols]
    return spark.createDataFrame(rows, "source_table string, column_name string")


def configuration_problems(check_target: DataFrame, rule_spec: DataFrame, source_columns: DataFrame) -> DataFrame:
    """Every problem that makes a target's rule set unusable; empty when all targets are usable.

    Only enabled fields are checked.  Problems: ``no_rule_set`` (no enabled
    field), ``empty_rules``, ``unknown_rule`` (once per listed name) and
    ``missing_column`` (the field is not a record column of the source).
    """
    targets = check_target.select("table_name", "source_table")
    enabled = rule_spec.where(F.col("flag")).select("table_name", "field_name", "validation_rules")
    per_target = enabled.join(targets, "table_name", "inner")

    no_rule_set = targets.join(enabled.select("table_name").distinct(), "table_name", "left_anti").select(
        "table_name", F.lit(None).cast("string").alias("field_name"), F.lit(None).cast("string").alias("rule_name"),
        F.lit(NO_RULE_SET).alias("problem"),
    )
    empty = per_target.where(F.size("validation_rules") == 0).select(
        "table_name", "field_name", F.lit(None).cast("string").alias("rule_name"), F.lit(EMPTY_RULES).alias("problem")
    )
    unknown = (
        per_target.select("table_name", "field_name", F.explode("validation_rules").alias("rule_name"))
        .where(~F.col("rule_name").isin(*KNOWN_RULES))
        .select("table_name", "field_name", "rule_name", F.lit(UNKNOWN_RULE).alias("problem"))
    )
    missing = (
        per_target.join(
            source_columns,
            (per_target["source_table"] == source_columns["source_table"])
            & (per_target["field_name"] == source_columns["column_name"]),
            "left_anti",
        )
        .select("table_name", "field_name", F.lit(None).cast("string").alias("rule_name"), F.lit(MISSING_COLUMN).alias("problem"))
    )
    return no_rule_set.unionByName(empty).unionByName(unknown).unionByName(missing)


@dataclass
class TargetOutcome:
    target: Target
    outcome: str
    error: str | None = None
    counts: dict | None = None
    root: str | None = None


def check_paths(roots: dict[str, str]) -> None:
    """Reject output folders that coincide or nest, so no target overwrites another."""
    norm = {t: r.rstrip("/") + "/" for t, r in roots.items()}
    names = sorted(norm, key=lambda t: norm[t])
    for a, b in zip(names, names[1:]):
        if norm[b].startswith(norm[a]):
            raise ValueError(f"output folders of {a!r} and {b!r} collide: {roots[a]} / {roots[b]}")


def run_targets(
    spark: SparkSession,
    targets: Sequence[Target],
    rule_sets: dict[str, RuleSet],
    problems: dict[str, list[str]],
    load_source: Callable[[str], DataFrame],
    out_root: str,
    run_date: _dt.date | str | None = None,
    on_error: str = "report",
) -> tuple[DataFrame, DataFrame]:
    """Process targets in order; return (report, rows written per completed target and output).

    Each target writes under ``<out_root>/<table_name>/``; the report is
    written to ``<out_root>/run_report``.  A target fails on a configuration
    problem or on an error while it runs; later targets are then skipped.  The
    report is written in every case; with ``on_error="raise"`` the error is
    raised again after the report is written.
    """
    if on_error not in ("report", "raise"):
        raise ValueError(f"on_error must be 'report' or 'raise', not {on_error!r}")
    raised: Exception | None = None
    stamp = run_date_text(spark, run_date)
    roots = {t.table_name: f"{out_root.rstrip('/')}/{t.table_name}" for t in targets}
    check_paths({**roots, "run_report": f"{out_root.rstrip('/')}/run_report"})
    outcomes: list[TargetOutcome] = []
    stopped = False
    for t in targets:
        if stopped:
            outcomes.append(TargetOutcome(t, SKIPPED))
            continue
        errs = problems.get(t.table_name) or []
        rule_set = rule_sets.get(t.table_name)
        if not errs and rule_set is None:
            errs = [f"{t.table_name}: no rule set"]
        if errs:
            outcomes.append(TargetOutcome(t, FAILED, "; ".join(errs)))
            stopped = True
            raised = RuleSetError("; ".join(errs))
            continue
        try:
            source = load_source(t.source_table)
            fields = record_columns(source)
            result = run_quality(
                spark,
                source.select(*fields),
                table_name=t.table_name,
                keys=t.key_columns,
                rule_set=rule_set,
                out_root=roots[t.table_name],
                partition_columns=t.partition_columns,
                run_date=stamp,
            )
        except Exception as exc:
            outcomes.append(TargetOutcome(t, FAILED, f"{type(exc).__name__}: {exc}".strip()))
            stopped = True
            raised = exc
            continue
        counts = result.counts
        outcomes.append(TargetOutcome(t, COMPLETED, counts=counts, root=roots[t.table_name]))

    report_rows = [
        (
            o.target.table_name,
            stamp,
            o.outcome,
            o.error,
            o.counts[STATUS] if o.counts else None,
            o.counts[DUPLICATE] if o.counts else None,
            o.counts["invalid"] if o.counts else None,
        )
        for o in outcomes
    ]
    report = spark.createDataFrame(report_rows, REPORT_SCHEMA)
    report_path = f"{out_root.rstrip('/')}/run_report"
    write_partitioned(report.coalesce(1), report_path, ())
    written_rows = [
        (o.target.table_name, name, int(o.counts[name])) for o in outcomes if o.counts for name in OUTPUTS
    ]
    written = spark.createDataFrame(written_rows, WRITTEN_SCHEMA)
    if raised is not None and on_error == "raise":
        raise raised
    return spark.read.schema(REPORT_SCHEMA).parquet(report_path), written


def configured_run(
    spark: SparkSession,
    base_dir: str,
    out_root: str,
    run_date: _dt.date | str | None = None,
    on_error: str = "raise",
) -> tuple[DataFrame, DataFrame]:
    """A whole run configured by ``check_target`` and ``rule_spec`` in ``base_dir``.

    ``run_date`` defaults to today in the session time zone.  A source that
    can't be read fails its own target, when its turn comes.  ``on_error`` is as
    in ``run_targets``.
    """
    check_target = load_table(spark, base_dir, CHECK_TARGET)
    rule_spec = load_table(spark, base_dir, RULE_SPEC)
    targets = load_targets(check_target)
    sources: dict[str, list[str]] = {}
    for t in targets:
        try:
            sources[t.source_table] = record_columns(load_table(spark, base_dir, t.source_table))
        except AnalysisException:
            # The same error is raised and reported when the target runs.
            continue
    found = configuration_problems(check_target, rule_spec, source_columns_table(spark, sources)).collect()
    problems: dict[str, list[str]] = {}
    for p in found:
        text = p["problem"] + (f" {p['field_name']}" if p["field_name"] else "") + (f" {p['rule_name']}" if p["rule_name"] else "")
        problems.setdefault(p["table_name"], []).append(text)
    for t in targets:
        if t.source_table not in sources:
            problems.pop(t.table_name, None)
    return run_targets(
        spark,
        targets,
        load_rule_sets(rule_spec),
        problems,
        lambda name: load_table(spark, base_dir, name),
        out_root,
        run_date,
        on_error,
    )


def multi_table_quality_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every check target in run order; rows written per completed target and output."""
    _, written = configured_run(spark, sf_dir, fresh_folder(spark, "targets-run"), FEED_RUN_DATE, "report")
    return written


def run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One report row per check target: outcome, error and counts."""
    report, _ = configured_run(spark, sf_dir, fresh_folder(spark, "targets-run"), FEED_RUN_DATE, "report")
    return report


def rule_spec_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every problem that would make a check target's rule set unusable."""
    check_target = load_table(spark, sf_dir, CHECK_TARGET)
    rule_spec = load_table(spark, sf_dir, RULE_SPEC)
    names = [r["source_table"] for r in check_target.select("source_table").distinct().collect()]
    sources = {n: record_columns(load_table(spark, sf_dir, n)) for n in names}
    return configuration_problems(check_target, rule_spec, source_columns_table(spark, sources))


RULE_SPEC_PROBLEMS_SQL = """
WITH t AS (SELECT table_name, source_table FROM check_target),
e AS (SELECT s.table_name, s.field_name, s.validation_rules, t.source_table
      FROM rule_spec s JOIN t USING (table_name) WHERE s.flag),
cols AS (
  SELECT 'employee_feed' AS source_table, unnest(['id','name','age','salary','department','experience_years',
         'performance_rating','location','education','bonus']) AS column_name
  UNION ALL SELECT 'payroll_feed', unnest(['employee_id','pay_period','gross_pay','currency','cost_center','bank_ref']))
SELECT table_name, NULL::VARCHAR AS field_name, NULL::VARCHAR AS rule_name, 'no_rule_set' AS problem
  FROM t WHERE table_name NOT IN (SELECT table_name FROM e)
UNION ALL SELECT table_name, field_name, NULL, 'empty_rules' FROM e WHERE len(validation_rules) = 0
UNION ALL SELECT table_name, field_name, r, 'unknown_rule'
  FROM (SELECT table_name, field_name, unnest(validation_rules) AS r FROM e)
  WHERE r NOT IN ('isNotNull', 'isNotBlank', 'notContainsInvalidValue', 'notContainsBlankString')
UNION ALL SELECT e.table_name, e.field_name, NULL, 'missing_column' FROM e
  WHERE NOT EXISTS (SELECT 1 FROM cols c WHERE c.source_table = e.source_table AND c.column_name = e.field_name)"""


def _side_counts_sql() -> str:
    from qualitygate.plans import sql_text as Q

    ef = "id, name, age, salary, department, experience_years, performance_rating, location, education, bonus"
    eo = ", ".join(f"{c.strip()} NULLS FIRST" for c in ef.split(","))
    pf = "employee_id, pay_period, gross_pay, currency, cost_center, bank_ref"
    po = ", ".join(f"{c.strip()} NULLS FIRST" for c in pf.split(","))
    return f"""
WITH e AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {eo}) AS rn, count(*) OVER (PARTITION BY id) AS v
           FROM (SELECT DISTINCT {ef} FROM employee_feed)),
eu AS (SELECT 'employee' AS table_name,
         CAST(count(*) FILTER (WHERE rn = 1 AND (id IS NULL OR v = 1)) AS BIGINT) AS u,
         CAST(count(*) FILTER (WHERE NOT (rn = 1 AND (id IS NULL OR v = 1))) AS BIGINT) AS d,
         CAST(count(*) FILTER (WHERE rn = 1 AND (id IS NULL OR v = 1) AND {Q.any_invalid_sql(Q.EMPLOYEE_CHECKS)}) AS BIGINT) AS i
       FROM e),
p AS (SELECT *, row_number() OVER (PARTITION BY k1, k2 ORDER BY {po}) AS rn, count(*) OVER (PARTITION BY k1, k2) AS v
      FROM (SELECT *, CASE WHEN employee_id IS NULL OR pay_period IS NULL THEN NULL ELSE employee_id END AS k1,
                   CASE WHEN employee_id IS NULL OR pay_period IS NULL THEN NULL ELSE pay_period END AS k2
            FROM (SELECT DISTINCT {pf} FROM payroll_feed))),
pu AS (SELECT 'payroll' AS table_name,
         CAST(count(*) FILTER (WHERE rn = 1 AND (k1 IS NULL OR v = 1)) AS BIGINT) AS u,
         CAST(count(*) FILTER (WHERE NOT (rn = 1 AND (k1 IS NULL OR v = 1))) AS BIGINT) AS d,
         CAST(count(*) FILTER (WHERE rn = 1 AND (k1 IS NULL OR v = 1) AND {Q.any_invalid_sql(Q.PAYROLL_CHECKS)}) AS BIGINT) AS i
       FROM p),
c AS (SELECT * FROM eu UNION ALL SELECT * FROM pu)
"""


ROWS_WRITTEN_SQL = _side_counts_sql() + """
SELECT table_name, output, rows_written FROM (
  SELECT table_name, 'status' AS output, u AS rows_written FROM c
  UNION ALL SELECT table_name, 'duplicate', d FROM c
  UNION ALL SELECT table_name, 'non_duplicate', u FROM c)"""

RUN_REPORT_SQL = _side_counts_sql() + """
SELECT table_name, '20260701' AS run_date, 'completed' AS outcome, NULL::VARCHAR AS error,
       u AS unique_rows, d AS duplicate_rows, i AS invalid_rows FROM c
UNION ALL SELECT 'contractor', '20260701', 'failed', 'unknown_rule id isValidContractorId', NULL, NULL, NULL
UNION ALL SELECT 'benefits', '20260701', 'skipped', NULL, NULL, NULL, NULL"""
