"""Copy removal and the duplicate split over the employee feed and over shared fact tables.

Every query reads whole tables.  Records are the ten employee fields; ids
compare as raw text.  Each id's records are ordered by their fields (ascending,
NULLs first) and the smallest is the id's first record, so the DuckDB
statements below reproduce the same choices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualitygate.operators import duplicates as D
from qualitygate.operators.salted_split import SaltedSplit
from qualitygate.plans.common import EMPLOYEE_FIELDS, EMPLOYEE_KEY, employee_records
from qualitygate.sources.tables import load_table

FIELDS = list(EMPLOYEE_FIELDS)
KEY = list(EMPLOYEE_KEY)


def _distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    return D.distinct_records(employee_records(spark, sf_dir), FIELDS)


def distinct_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Employee records equal in all ten fields collapse to one row."""
    return _distinct(spark, sf_dir)


def _split(spark: SparkSession, sf_dir: str) -> SaltedSplit:
    return SaltedSplit(employee_records(spark, sf_dir), KEY, FIELDS)


def row_number_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct record with its number 1..n within its id (NULL ids one group)."""
    return _split(spark, sf_dir).numbered()


def first_row_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One distinct record per id group: the first one."""
    return _split(spark, sf_dir).first_per_key()


def surplus_rows_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct record except its id's first one."""
    return _split(spark, sf_dir).surplus()


def surplus_row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct records minus id groups, and whether any id repeats."""
    return _split(spark, sf_dir).surplus_count()


def unique_keys_anti_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First records whose id has no surplus record; the NULL-id first record always stays."""
    split = _split(spark, sf_dir)
    return D.unique_keys_anti_join(split.first_per_key(), split.surplus(), KEY)


def repeated_keys_semi_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First records of ids that have surplus records; never a NULL id."""
    split = _split(spark, sf_dir)
    return D.repeated_keys_semi_join(split.first_per_key(), split.surplus(), KEY)


def duplicate_groups_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole duplicate groups: surplus records plus the first records of repeated ids."""
    split = _split(spark, sf_dir)
    return D.duplicate_groups_union(split.surplus(), split.first_of_repeated())


def split_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct record once, labelled ``unique`` or ``duplicate`` (one shuffle, hot ids salted)."""
    return _split(spark, sf_dir).sides()


LINEITEM_KEY = ["l_orderkey", "l_linenumber"]


def lineitem_composite_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The split on a typed fact table with the composite key (l_orderkey, l_linenumber)."""
    lineitem = load_table(spark, sf_dir, "lineitem")
    return SaltedSplit(lineitem, LINEITEM_KEY, lineitem.columns).sides()


# DuckDB statements that state the same results over the raw tables.

_F = ", ".join(FIELDS)
_ORDER = ", ".join(f"{f} NULLS FIRST" for f in FIELDS)
_NUMBERED = f"""
WITH d AS (SELECT DISTINCT {_F} FROM employee_feed),
n AS (
  SELECT {_F},
         row_number() OVER (PARTITION BY id ORDER BY {_ORDER}) AS rn,
         count(*) OVER (PARTITION BY id) AS versions
  FROM d)
"""

DISTINCT_RECORDS_SQL = f"SELECT DISTINCT {_F} FROM employee_feed"

FIRST_RECORD_PER_ID_SQL = _NUMBERED + f"SELECT {_F} FROM n WHERE rn = 1"

SURPLUS_RECORDS_SQL = _NUMBERED + f"SELECT {_F} FROM n WHERE rn > 1"

SURPLUS_COUNT_SQL = _NUMBERED + """
SELECT CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) AS surplus_rows,
       count(*) FILTER (WHERE rn > 1) > 0 AS any_repeats
FROM n"""

UNIQUE_FIRST_RECORDS_SQL = _NUMBERED + f"SELECT {_F} FROM n WHERE rn = 1 AND (id IS NULL OR versions = 1)"

REPEATED_FIRST_RECORDS_SQL = _NUMBERED + f"SELECT {_F} FROM n WHERE rn = 1 AND id IS NOT NULL AND versions > 1"

DUPLICATE_GROUPS_SQL = _NUMBERED + f"""
SELECT {_F} FROM n
WHERE (id IS NOT NULL AND versions > 1) OR (id IS NULL AND rn > 1)"""

SPLIT_SIDES_SQL = _NUMBERED + f"""
SELECT {_F},
       CASE WHEN (id IS NULL AND rn = 1) OR (id IS NOT NULL AND versions = 1)
            THEN 'unique' ELSE 'duplicate' END AS side
FROM n"""

_L = (
    "l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, "
    "l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate"
)
_LORDER = ", ".join(f"{c.strip()} NULLS FIRST" for c in _L.split(","))
LINEITEM_SPLIT_SQL = f"""
WITH d AS (SELECT DISTINCT {_L} FROM lineitem),
k AS (SELECT *, CASE WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN NULL ELSE l_orderkey END AS k1,
             CASE WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN NULL ELSE l_linenumber END AS k2
      FROM d),
n AS (SELECT *, row_number() OVER (PARTITION BY k1, k2 ORDER BY {_LORDER}) AS rn,
             count(*) OVER (PARTITION BY k1, k2) AS versions FROM k)
SELECT {_L},
       CASE WHEN (k1 IS NULL AND rn = 1) OR (k1 IS NOT NULL AND versions = 1)
            THEN 'unique' ELSE 'duplicate' END AS side
FROM n"""
