"""Reports over the HR feeds: quality trends, file and delivery audits, key conflicts, profiles.

They answer the questions a data team asks around the quality run: where
invalid lines come from, which files were late or replayed, which ids
conflict and how, and which raw values slip past the configured rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitygate.operators import feed_audit as A
from qualitygate.operators import profile as P
from qualitygate.operators import status_views as V
from qualitygate.plans import sql_text as Q
from qualitygate.plans.common import (
    EMPLOYEE_FIELDS,
    EMPLOYEE_KEY,
    EMPLOYEE_PARTITIONS,
    FEED_RUN_STAMP,
    PAYROLL_FEED,
    STEWARD_REVIEW,
    employee_feed,
    employee_records,
    employee_rules,
    payroll_feed,
    payroll_rules,
)
from qualitygate.plans.quality_run import plan_run
from qualitygate.plans.run_queries import EARLIER_RUN_CUTOFF
from qualitygate.sources.tables import load_table

FIELDS = list(EMPLOYEE_FIELDS)


def rule_failures_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landed file, field and rule, the lines that fail: which system sends which defect."""
    employees = A.rule_failures_by_file(employee_feed(spark, sf_dir), employee_rules(spark, sf_dir))
    return employees.unionByName(A.rule_failures_by_file(payroll_feed(spark, sf_dir), payroll_rules(spark, sf_dir)))


def _status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The status rows of the employee job (not written)."""
    plan = plan_run(
        employee_records(spark, sf_dir), keys=EMPLOYEE_KEY, rule_set=employee_rules(spark, sf_dir), run_date=FEED_RUN_STAMP
    )
    return plan.status


def extract_date_quality_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per extract date: lines, distinct records, invalid lines, placeholder and NULL ids."""
    return A.daily_quality_trend(employee_feed(spark, sf_dir), FIELDS, employee_rules(spark, sf_dir))


def file_quality_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landed file: deliveries, lines, double loads and invalid lines."""
    return A.file_quality_summary(employee_feed(spark, sf_dir), employee_rules(spark, sf_dir))


def late_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deliveries that landed a day or more after their extract date."""
    return A.late_deliveries(employee_feed(spark, sf_dir))


def replayed_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files delivered more than once, with changed and missing lines."""
    return A.replayed_files(employee_feed(spark, sf_dir), FIELDS)


def payroll_employee_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payroll lines whose employee id is unknown or belongs to a conflicting id."""
    payroll = load_table(spark, sf_dir, PAYROLL_FEED)
    return A.key_mismatches(payroll, "employee_id", employee_records(spark, sf_dir), "id", FIELDS)


def review_vs_rules_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Steward labels against rule verdicts, as counts."""
    reviews = load_table(spark, sf_dir, STEWARD_REVIEW)
    return A.review_agreement(reviews, employee_feed(spark, sf_dir), employee_rules(spark, sf_dir))


def status_run_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids whose split side or validity differs between an earlier and a later run."""
    feed = employee_feed(spark, sf_dir)
    rules = employee_rules(spark, sf_dir)
    early = feed.where(F.col("landed_at") < F.lit(EARLIER_RUN_CUTOFF)).select(*FIELDS)
    a = A.id_outcomes(early, FIELDS, "id", rules)
    b = A.id_outcomes(feed.select(*FIELDS), FIELDS, "id", rules)
    return A.run_difference(a, b, "id")


def key_conflict_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conflicting id: versions, lines, files, first and last landing."""
    return P.conflict_groups(employee_feed(spark, sf_dir), FIELDS)


def key_conflict_column_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every conflicting id except the placeholder, the fields its versions disagree on."""
    return P.conflict_field_differences(employee_feed(spark, sf_dir), FIELDS)


def padded_key_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw ids that denote the same number once padding is removed."""
    return P.padded_key_collisions(employee_feed(spark, sf_dir))


def field_invalid_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per checked field and rule: unique records failing it, invalid ones, all checked."""
    return V.invalid_counts(_status(spark, sf_dir), employee_rules(spark, sf_dir))


def invalid_rows_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per invalid field of a unique employee record."""
    return V.invalid_fields_long(_status(spark, sf_dir), employee_rules(spark, sf_dir), FIELDS)


def clean_rows_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unique employee records whose every checked field is valid."""
    return V.clean_rows(_status(spark, sf_dir), employee_rules(spark, sf_dir), FIELDS + ["currentDate"])


def invalid_share_by_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per status partition (run date, department): rows, invalid rows and their share."""
    return V.invalid_share(_status(spark, sf_dir), employee_rules(spark, sf_dir), EMPLOYEE_PARTITIONS)


def field_value_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per raw record field: NULLs, blanks, placeholders, distinct values and lengths."""
    return P.value_profile(employee_feed(spark, sf_dir), FIELDS)


def near_miss_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw values that pass every rule yet look empty or like a placeholder."""
    return P.near_misses(employee_feed(spark, sf_dir), FIELDS)


def hot_keys_top20(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty ids with the most landed lines."""
    return P.top_keys(employee_feed(spark, sf_dir), FIELDS)


# DuckDB statements that state the same results.

_F = ", ".join(FIELDS)
_REC = "(" + _F + ")"
_ORDER = ", ".join(f"{f} NULLS FIRST" for f in FIELDS)
_INVALID = Q.any_invalid_sql(Q.EMPLOYEE_CHECKS)

DAILY_TREND_SQL = f"""
SELECT extract_date, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT {_REC}) AS BIGINT) AS distinct_records,
  CAST(count(*) FILTER (WHERE {_INVALID}) AS BIGINT) AS invalid_lines,
  CAST(count(*) FILTER (WHERE id = '0') AS BIGINT) AS placeholder_id_lines,
  CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_id_lines
FROM employee_feed GROUP BY extract_date"""

FILE_SUMMARY_SQL = f"""
WITH t AS (SELECT src_file, line_no, landed_at, count(*) AS r FROM employee_feed GROUP BY ALL)
SELECT f.src_file, min(extract_date) AS extract_date,
  CAST(count(DISTINCT landed_at) AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT line_no) AS BIGINT) AS distinct_lines,
  CAST((SELECT sum(r - 1) FROM t WHERE t.src_file = f.src_file) AS BIGINT) AS double_loaded_rows,
  CAST(count(*) FILTER (WHERE {_INVALID}) AS BIGINT) AS invalid_rows,
  min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM employee_feed f GROUP BY f.src_file"""

LATE_DELIVERIES_SQL = """
WITH d AS (SELECT src_file, landed_at, CAST(count(*) AS BIGINT) AS row_count, min(extract_date) AS extract_date
           FROM employee_feed GROUP BY src_file, landed_at)
SELECT src_file, landed_at, extract_date, row_count,
  (epoch(landed_at) - epoch(CAST(extract_date AS TIMESTAMP))) / 3600.0 AS delay_hours,
  landed_at > min(landed_at) OVER (PARTITION BY src_file) AS redelivery
FROM d WHERE epoch(landed_at) - epoch(CAST(extract_date AS TIMESTAMP)) >= 86400"""

REPLAYED_FILES_SQL = f"""
WITH fl AS (SELECT src_file, count(DISTINCT landed_at) AS deliveries, min(landed_at) AS first_landed,
                   max(landed_at) AS last_landed FROM employee_feed GROUP BY src_file HAVING count(DISTINCT landed_at) >= 2),
ln AS (SELECT src_file, line_no, count(DISTINCT {_REC}) AS v, count(DISTINCT landed_at) AS ld
       FROM employee_feed GROUP BY src_file, line_no)
SELECT fl.src_file, CAST(fl.deliveries AS BIGINT) AS deliveries, fl.first_landed, fl.last_landed,
  CAST(count(*) FILTER (WHERE ln.v > 1) AS BIGINT) AS changed_lines,
  CAST(count(*) FILTER (WHERE ln.ld < fl.deliveries) AS BIGINT) AS missing_lines
FROM fl JOIN ln USING (src_file) GROUP BY ALL"""

PAYROLL_MISMATCH_SQL = f"""
WITH v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT {_F} FROM employee_feed) WHERE id IS NOT NULL GROUP BY id)
SELECT p.*, CASE WHEN v.versions IS NULL THEN 'unknown' ELSE 'conflicting' END AS problem
FROM payroll_feed p LEFT JOIN v ON p.employee_id = v.id
WHERE v.versions IS NULL OR v.versions >= 2"""

REVIEW_CONFUSION_SQL = f"""
WITH l AS (SELECT src_file, line_no, bool_or({_INVALID}) AS rules_invalid FROM employee_feed GROUP BY ALL)
SELECT r.is_defect, l.rules_invalid, CAST(count(*) AS BIGINT) AS reviews
FROM steward_review r LEFT JOIN l USING (src_file, line_no) GROUP BY ALL"""


def _outcomes_sql(where: str) -> str:
    return f"""(SELECT id, CASE WHEN versions = 1 THEN 'unique' ELSE 'duplicate' END AS side,
       CASE WHEN versions = 1 THEN {_INVALID} END AS invalid
  FROM (SELECT *, count(*) OVER (PARTITION BY id) AS versions,
               row_number() OVER (PARTITION BY id ORDER BY {_ORDER}) AS rn
        FROM (SELECT DISTINCT {_F} FROM employee_feed {where}))
  WHERE id IS NOT NULL AND rn = 1)"""


RUN_DIFF_SQL = f"""
SELECT coalesce(a.id, b.id) AS id, a.side AS side_a, b.side AS side_b, a.invalid AS invalid_a, b.invalid AS invalid_b
FROM {_outcomes_sql("WHERE landed_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'")} a
FULL OUTER JOIN {_outcomes_sql("")} b ON a.id = b.id
WHERE a.side IS DISTINCT FROM b.side OR a.invalid IS DISTINCT FROM b.invalid"""

CONFLICT_GROUPS_SQL = f"""
WITH v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT {_F} FROM employee_feed)
           WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)
SELECT v.id, CAST(v.versions AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT e.src_file) AS BIGINT) AS files, min(e.landed_at) AS first_landed, max(e.landed_at) AS last_landed
FROM v JOIN employee_feed e ON e.id = v.id GROUP BY v.id, v.versions"""


def _column_diff_sql() -> str:
    others = [f for f in FIELDS if f != "id"]
    parts = [f"CASE WHEN count(DISTINCT coalesce({f}, chr(0) || 'null')) > 1 THEN ['{f}'] ELSE []::VARCHAR[] END" for f in others]
    expr = parts[0]
    for p in parts[1:]:
        expr = f"list_concat({expr}, {p})"
    return f"""
SELECT id, CAST(count(*) AS BIGINT) AS versions, {expr} AS differing_fields
FROM (SELECT DISTINCT {_F} FROM employee_feed) WHERE id IS NOT NULL AND id <> '0'
GROUP BY id HAVING count(*) >= 2"""


CONFLICT_FIELD_DIFF_SQL = _column_diff_sql()

PADDED_COLLISIONS_SQL = """
WITH i AS (SELECT id, count(*) AS lines FROM employee_feed WHERE id IS NOT NULL GROUP BY id),
n AS (SELECT id, lines, regexp_replace(trim(id, ' '), '^0+([0-9])', '\\1') AS normal_id FROM i)
SELECT normal_id, list_sort(list(id)) AS variants, CAST(sum(lines) AS BIGINT) AS lines
FROM n WHERE regexp_full_match(normal_id, '[0-9]+') GROUP BY normal_id HAVING count(*) >= 2"""

_STATUS_U = f"""
WITH d AS (SELECT DISTINCT {_F} FROM employee_feed),
n AS (SELECT {_F}, row_number() OVER (PARTITION BY id ORDER BY {_ORDER}) AS rn,
             count(*) OVER (PARTITION BY id) AS versions FROM d),
u AS (SELECT {_F} FROM n WHERE rn = 1 AND (id IS NULL OR versions = 1))
"""


def _invalid_counts_sql() -> str:
    rows = []
    for f, rules, _ in Q.EMPLOYEE_CHECKS:
        for r in dict.fromkeys(rules):
            rows.append(
                f"SELECT '{f}' AS field_name, '{r}' AS rule_name, "
                f"CAST(count(*) FILTER (WHERE NOT {Q.rule_sql(r, f)}) AS BIGINT) AS failed, "
                f"CAST(count(*) FILTER (WHERE NOT coalesce({Q.ok_sql(f, rules)}, false)) AS BIGINT) AS invalid, "
                f"CAST(count(*) AS BIGINT) AS checked FROM u"
            )
    return _STATUS_U + "\nUNION ALL\n".join(rows)


INVALID_COUNTS_SQL = _invalid_counts_sql()


def _invalid_long_sql() -> str:
    fp = " || chr(31) || ".join(f"coalesce({f}, chr(0))" for f in FIELDS)
    rows = [
        f"SELECT sha256({fp}) AS record_hash, id, '{f}' AS field_name, {f} AS value, "
        f"{Q.failed_rules_sql(f, rules)} AS reasons FROM u WHERE NOT coalesce({Q.ok_sql(f, rules)}, false)"
        for f, rules, _ in Q.EMPLOYEE_CHECKS
    ]
    return _STATUS_U + "\nUNION ALL\n".join(rows)


INVALID_FIELDS_LONG_SQL = _invalid_long_sql()

CLEAN_ROWS_SQL = _STATUS_U + f"SELECT {_F}, '20260701' AS currentDate FROM u WHERE NOT {_INVALID}"

INVALID_SHARE_SQL = _STATUS_U + f"""
SELECT '20260701' AS currentDate, department, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE {_INVALID}) AS BIGINT) AS invalid_rows,
  count(*) FILTER (WHERE {_INVALID}) / count(*) AS invalid_share
FROM u GROUP BY department"""


def _profile_sql() -> str:
    rows = [
        f"""SELECT '{f}' AS field_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE {f} IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE trim({f}, ' ') = '') AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE trim({f}, ' ') IN ('NO_VALUE', 'BLANK')) AS BIGINT) AS placeholders,
  CAST(count(DISTINCT {f}) AS BIGINT) AS distinct_values,
  CAST(min(length({f})) AS INTEGER) AS min_length, CAST(max(length({f})) AS INTEGER) AS max_length
FROM employee_feed"""
        for f in FIELDS
    ]
    return "\nUNION ALL\n".join(rows)


VALUE_PROFILE_SQL = _profile_sql()

HOT_KEYS_SQL = f"""
WITH l AS (SELECT id, count(*) AS lines FROM employee_feed WHERE id IS NOT NULL GROUP BY id),
t AS (SELECT * FROM l ORDER BY lines DESC, id ASC LIMIT 20),
v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT {_F} FROM employee_feed WHERE id IN (SELECT id FROM t)) GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY t.lines DESC, t.id ASC) AS INTEGER) AS hot_rank, t.id,
  CAST(t.lines AS BIGINT) AS lines, CAST(v.versions AS BIGINT) AS versions,
  t.lines / (SELECT count(*) FROM employee_feed) AS share
FROM t JOIN v USING (id)"""

# The White_Space characters, spelled out for DuckDB's regular expressions.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _near_miss_sql() -> str:
    rows = [
        f"""SELECT '{f}' AS field_name, {f} AS value FROM employee_feed
WHERE coalesce({Q.ok_sql(f, Q.ALL_RULES)}, false)
  AND lower(regexp_replace({f}, '^{_WS}+|{_WS}+$', '', 'g')) IN ('', 'no_value', 'blank', 'n/a')"""
        for f in FIELDS
    ]
    return "SELECT field_name, value, CAST(count(*) AS BIGINT) AS occurrences FROM (\n" + "\nUNION ALL\n".join(rows) + "\n) GROUP BY ALL"


NEAR_MISS_SQL = _near_miss_sql()


RULE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, src_file, '{field}' AS field_name, '{rule}' AS rule_name,
  CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE invalid) AS BIGINT) AS invalid_lines
FROM (SELECT src_file, line_no, bool_or(coalesce(NOT {Q.rule_sql(rule, field)}, false)) AS failed,
             bool_or(NOT coalesce({Q.ok_sql(field, rules)}, false)) AS invalid FROM {feed} GROUP BY ALL) GROUP BY src_file"""
    for name, feed, checks in (("employee", "employee_feed", Q.EMPLOYEE_CHECKS), ("payroll", "payroll_feed", Q.PAYROLL_CHECKS))
    for field, rules, _ in checks
    for rule in rules
)
