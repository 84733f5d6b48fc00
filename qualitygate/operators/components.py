"""Connected components of links, for grouping ids or documents that belong together.

Links come from groups (ids sharing a normal form, ids sharing a record); each
group is linked as a star to its smallest id, never as all pairs.  Components
are found by alternating two rewrites of the links until nothing changes: the
*large star* hands every larger neighbour of a node to the smallest one, the
*small star* does the same for the smaller neighbours.  Every rewrite keeps the
components, and the links end as one star per component around its smallest
node.  The number of rewrites grows with the squared logarithm of the number of
nodes, whatever the shape of the links, so long chains need no special case.
Each star shuffles the links once by node, for the minimum and the join alike.
Each step's links are checkpointed to the shared folder, which cuts the lineage
so a lost executor never replays earlier steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitygate.operators.skew import hot_split_join
from qualitygate.sources.tables import ensure_checkpoint_dir


def star_edges(members: DataFrame, group_cols: list[str], node: str = "node") -> DataFrame:
    """Edges from every member of a group to the group's smallest member: (src, dst)."""
    roots = members.groupBy(*group_cols).agg(F.min(node).alias("__root"))
    joined = hot_split_join(members.select(*group_cols, node), roots, group_cols, how="inner", null_safe=False)
    return joined.where(F.col(node) != F.col("__root")).select(F.col(node).alias("src"), F.col("__root").alias("dst"))


def _large_star(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).repartition("src")
    least = both.groupBy("src").agg(F.min("dst").alias("__least"))
    least = least.withColumn("__least", F.least("src", "__least"))
    return both.where(F.col("dst") > F.col("src")).join(least, "src").select(F.col("dst").alias("src"), F.col("__least").alias("dst"))


def _small_star(links: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them; ``src`` is the larger end."""
    links = links.repartition("src")
    least = links.groupBy("src").agg(F.min("dst").alias("__least"))
    handed = links.join(least, "src").where(F.col("dst") != F.col("__least"))
    return handed.select(F.col("dst").alias("src"), F.col("__least").alias("dst")).unionByName(
        least.select("src", F.col("__least").alias("dst"))
    )


def component_stars(edges: DataFrame) -> DataFrame:
    """(src, dst): every linked node but the smallest of its component, with that smallest node.

    ``edges`` has pairs (src, dst) in any direction; NULL ends, repeated pairs
    and links of a node to itself change nothing.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"), (F.col("src") != F.col("dst")).alias("__real"))
    links = pairs.where("__real").select("src", "dst").distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if state == seen or state[0] == 0:
            return links
        seen = state
        links = _small_star(_large_star(links)).distinct().checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """(node, component) with component = the smallest node of its component.

    ``nodes`` has one row per node; ``edges`` has (src, dst) pairs of nodes.
    """
    stars = component_stars(edges).select(F.col("src").alias(node), F.col("dst").alias("__root"))
    joined = nodes.select(node).distinct().join(stars, node, "left")
    return joined.select(node, F.coalesce("__root", node).alias("component"))


def component_sizes(assignments: DataFrame, node: str = "node", min_size: int = 2) -> DataFrame:
    """Members of components with at least ``min_size`` nodes, with the component size."""
    sizes = assignments.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    joined = hot_split_join(assignments, sizes, ["component"], how="inner", weight="size")
    return joined.where(F.col("size") >= min_size).select(node, "component", "size")
