"""What a quality run hands on: typed records, open decisions for stewards, and counts for the days before it was adopted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitygate.functions.records import RUN_DATE_COLUMN
from qualitygate.operators.daily_counts import daily_run_counts
from qualitygate.operators.steward_queue import open_decisions, shared_out
from qualitygate.operators.typed_records import UNREADABLE, typed_records
from qualitygate.plans import sql_text as Q
from qualitygate.plans.common import (
    EMPLOYEE_FIELDS,
    EMPLOYEE_KEY,
    PAYROLL_FIELDS,
    PAYROLL_KEY,
    STEWARD_REVIEW,
    employee_feed,
    employee_rules,
    payroll_feed,
    payroll_rules,
)
from qualitygate.plans.record_queries import PLACEHOLDER_IDS
from qualitygate.plans.report_queries import CLEAN_ROWS_SQL, clean_rows_extract
from qualitygate.sources.parquet import write_partitioned
from qualitygate.sources.tables import ensure_checkpoint_dir, fresh_folder, load_table

EMPLOYEE_NUMBERS = {
    "age": T.IntegerType(),
    "salary": T.LongType(),
    "experience_years": T.IntegerType(),
    "performance_rating": T.DecimalType(3, 1),
    "bonus": T.LongType(),
}


def quality_backfill_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per table and past day, the counts that the run would have reported that evening."""
    employees = daily_run_counts(employee_feed(spark, sf_dir), EMPLOYEE_FIELDS, EMPLOYEE_KEY, employee_rules(spark, sf_dir))
    payroll = daily_run_counts(payroll_feed(spark, sf_dir), PAYROLL_FIELDS, PAYROLL_KEY, payroll_rules(spark, sf_dir))
    named = [t.select(F.lit(n).alias("table_name"), "*") for n, t in (("employee", employees), ("payroll", payroll))]
    return named[0].unionByName(named[1])


def write_typed(typed: DataFrame, folder: str) -> None:
    """Writes fully readable records to ``typed/`` and the original text of the others to ``quarantine/``, replacing both."""
    readable = F.col(UNREADABLE).isNull()
    write_partitioned(typed.where(readable).drop(UNREADABLE, "__text"), f"{folder}/typed", (RUN_DATE_COLUMN,))
    write_partitioned(typed.where(~readable).select("__text.*", UNREADABLE), f"{folder}/quarantine", (RUN_DATE_COLUMN,))


def typed_employee_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trusted employee records with number columns, written as a typed table and a quarantine of unreadable ones."""
    ensure_checkpoint_dir(spark)
    typed = typed_records(clean_rows_extract(spark, sf_dir), EMPLOYEE_NUMBERS).checkpoint()
    write_typed(typed, fresh_folder(spark, "typed-employees"))
    return typed.select(*EMPLOYEE_FIELDS, UNREADABLE, RUN_DATE_COLUMN)


def steward_queue_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One task per employee id that still needs a decision, with the steward who gets it."""
    ensure_checkpoint_dir(spark)
    reviews = load_table(spark, sf_dir, STEWARD_REVIEW)
    tasks = open_decisions(employee_feed(spark, sf_dir), reviews, EMPLOYEE_FIELDS, employee_rules(spark, sf_dir), PLACEHOLDER_IDS)
    return shared_out(tasks.checkpoint(), reviews)


# DuckDB statements that state the same results.


def _backfill_sql(name: str, fields: tuple, keys: tuple, checks: tuple) -> str:
    """Counts every day anew from all records landed by then."""
    whole = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    names = ", ".join(f"CASE WHEN {whole} THEN {k} END AS k{i}" for i, k in enumerate(keys))
    key = ", ".join(f"k{i}" for i in range(len(keys)))
    day = "DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER)"
    return f"""
SELECT '{name}' AS table_name, strftime(day, '%Y%m%d') AS run_date,
  CAST(sum(u) AS BIGINT) AS unique_rows, CAST(sum(n - u) AS BIGINT) AS duplicate_rows, CAST(sum(u * bad) AS BIGINT) AS invalid_rows
FROM (SELECT day, {key}, count(*) AS n, CASE WHEN k0 IS NULL OR count(*) = 1 THEN 1 ELSE 0 END AS u, max(bad) AS bad
  FROM (SELECT CAST(unnest(generate_series(min({day}), max({day}), INTERVAL 1 DAY)) AS DATE) AS day FROM {name}_feed)
  JOIN (SELECT {names}, CAST({Q.any_invalid_sql(checks)} AS INTEGER) AS bad, min({day}) AS first_day FROM {name}_feed GROUP BY {', '.join(fields)})
  ON first_day <= day GROUP BY day, {key})
GROUP BY day"""


BACKFILL_SQL = (
    _backfill_sql("employee", EMPLOYEE_FIELDS, EMPLOYEE_KEY, Q.EMPLOYEE_CHECKS)
    + "\nUNION ALL"
    + _backfill_sql("payroll", PAYROLL_FIELDS, PAYROLL_KEY, Q.PAYROLL_CHECKS)
)


def _typed_sql() -> str:
    space = r"[\x09-\x0D\x{85}\p{Z}]+"
    plain, typed = [], {}
    for f, kind in EMPLOYEE_NUMBERS.items():
        value = f"regexp_replace({f}, '^{space}|{space}$', '', 'g')"
        plain.append(
            f"CASE WHEN regexp_full_match({value}, '-?([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)(\\.[0-9]+)?') THEN replace({value}, ',', '') "
            f"WHEN regexp_full_match({value}, '-?[0-9]+,[0-9]{{1,2}}') THEN replace({value}, ',', '.') END AS n_{f}"
        )
        if isinstance(kind, T.DecimalType):
            typed[f] = f"TRY_CAST(CASE WHEN regexp_full_match(n_{f}, '-?0*[0-9]{{0,2}}(\\.[0-9]0*)?') THEN n_{f} END AS DECIMAL(3, 1))"
        else:
            typed[f] = f"TRY_CAST(CASE WHEN regexp_full_match(n_{f}, '-?[0-9]+(\\.0+)?') THEN split_part(n_{f}, '.', 1) END AS {kind.simpleString()})"
    unread = "list_concat(" * (len(typed) - 1) + ", ".join(
        f"CASE WHEN {f} IS NOT NULL AND {t} IS NULL THEN ['{f}'] ELSE []::VARCHAR[] END" + (")" if i else "") for i, (f, t) in enumerate(typed.items())
    )
    columns = ", ".join(f"{typed[f]} AS {f}" if f in typed else f for f in EMPLOYEE_FIELDS)
    return f"""
WITH c AS ({CLEAN_ROWS_SQL}), p AS (SELECT *, {', '.join(plain)} FROM c), r AS (SELECT *, {unread} AS unread FROM p)
SELECT {columns}, CASE WHEN len(unread) > 0 THEN unread END AS unreadable_fields, currentDate FROM r"""


TYPED_EMPLOYEES_SQL = _typed_sql()
