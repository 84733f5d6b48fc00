"""Which raw ids denote the same person: padded variants and ids carrying identical records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitygate.functions.records import id_normal_form
from qualitygate.functions.rules import BLANK_KEYWORD, INVALID_VALUE, col
from qualitygate.operators.components import component_sizes, connected_components, star_edges
from qualitygate.plans.common import EMPLOYEE_FIELDS, employee_feed

FIELDS = list(EMPLOYEE_FIELDS)
PLACEHOLDER_ID = "0"


def is_alias_node(id_col) -> F.Column:
    """Ids that can name a person: not NULL, not the placeholder, not blank or a placeholder word."""
    trimmed = F.trim(id_col)
    return id_col.isNotNull() & (id_col != PLACEHOLDER_ID) & ~trimmed.isin("", INVALID_VALUE, BLANK_KEYWORD)


def alias_components(feed: DataFrame, key: str = "id", fields=FIELDS) -> DataFrame:
    """(id, component, size) for ids in components of two or more linked ids."""
    rows = feed.where(is_alias_node(col(key)))
    nodes = rows.select(col(key).alias("node")).distinct()
    by_form = star_edges(nodes.select("node", id_normal_form(F.col("node")).alias("__form")), ["__form"])
    others = [f for f in fields if f != key]
    complete = reduce(lambda a, b: a & b, [col(f).isNotNull() for f in others])
    carriers = rows.where(complete).select(col(key).alias("node"), *[col(f) for f in others]).distinct()
    by_record = star_edges(carriers, others)
    comps = connected_components(nodes, by_form.unionByName(by_record))
    return component_sizes(comps).select(F.col("node").alias(key), "component", "size")


def id_alias_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Employee ids linked by padding or by identical records, grouped transitively."""
    return alias_components(employee_feed(spark, sf_dir))


_OTHERS = [f for f in FIELDS if f != "id"]
ALIAS_COMPONENTS_SQL = f"""
WITH RECURSIVE rows AS (
  SELECT * FROM employee_feed
  WHERE id IS NOT NULL AND id <> '0' AND trim(id, ' ') NOT IN ('', 'NO_VALUE', 'BLANK')),
nodes AS (SELECT DISTINCT id AS node FROM rows),
forms AS (SELECT node, regexp_replace(trim(node, ' '), '^0+(.)', '\\1') AS g FROM nodes),
recs AS (SELECT DISTINCT id AS node, {", ".join(_OTHERS)} FROM rows
         WHERE {" AND ".join(f"{f} IS NOT NULL" for f in _OTHERS)}),
pairs AS (
  SELECT a.node AS src, b.node AS dst FROM forms a JOIN forms b ON a.g = b.g AND a.node <> b.node
  UNION SELECT a.node, b.node FROM recs a JOIN recs b USING ({", ".join(_OTHERS)}) WHERE a.node <> b.node),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION SELECT r.node, p.dst FROM reach r JOIN pairs p ON r.other = p.src),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS id, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size
FROM comp QUALIFY count(*) OVER (PARTITION BY component) >= 2"""
