"""Mixing sources to target weights under a token budget.

The corpus is a tree, for example domain, language, source.  Every node has a
weight among its siblings.  The budget flows from the root to the leaves in
proportion to the weights; a node never gets more than its subtree can supply
(its tokens times the allowed epochs).  What a node cannot take goes to its
siblings, and only what the siblings cannot take either goes to the branches of
its ancestors.

A leaf's budget is then drawn from seeded epochs: whole passes over its rows
while they fit, and the first rows of one more pass in an order of its own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitygate.llm.joins import checked_join
from qualitygate.llm.numbering import spread_positions
from qualitygate.sources.tables import ensure_checkpoint_dir, load_table

BUCKETS = 4096
# Stands for NULL in a path.
NO_NAME = "\0"
WORD = r"[^\x20\x09-\x0D]+"
LONG_FORM_WORDS = 512
# Weight among siblings of nodes that are not to count alike, by path from the root.
CORPUS_WEIGHTS = {
    ("long_form",): 0.6,
    ("short_form",): 0.4,
    **{(form, lang): w for form in ("long_form", "short_form") for lang, w in (("en", 0.4), ("de", 0.2), ("fr", 0.2), ("es", 0.2))},
}


def _weight(path: list[str], weights: Mapping[tuple, float]) -> Column:
    """The weight of the node at ``path``; 1 unless ``weights`` names it."""
    own = {k: v for k, v in weights.items() if len(k) == len(path)}
    value = F.lit(1.0)
    for names, weight in own.items():
        same = F.lit(True)
        for column, name in zip(path, names):
            same = same & (F.col(column) == F.lit(NO_NAME if name is None else name))
        value = F.when(same, F.lit(float(weight))).otherwise(value)
    return value


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: Column, weights: Mapping[tuple, float]) -> DataFrame:
    """Adds ``budget`` to ``leaves``, which have one row per path with the tokens it can supply in ``capacity``.

    At every node, children are served by weight; those with less to give than
    their part are drained, and the rest share what remains by weight.
    """
    given = leaves.withColumn("__budget", F.least(budget, F.sum("capacity").over(Window.partitionBy(F.lit(0)))))
    for depth in range(1, len(levels) + 1):
        parent, path = levels[: depth - 1], levels[:depth]
        nodes = given.groupBy(*path).agg(F.sum("capacity").alias("__cap"), F.first("__budget").alias("__budget"))
        nodes = nodes.withColumn("__w", _weight(path, weights)).where("__w > 0").withColumn("__ratio", F.col("__cap") / F.col("__w"))
        siblings = Window.partitionBy(*(parent or [F.lit(0)]))
        ordered = siblings.orderBy("__ratio", path[-1])
        before = F.coalesce(F.sum("__cap").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        after = F.sum("__w").over(ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("__full", F.col("__ratio") * after <= F.col("__budget") - before)
        left = F.col("__budget") - F.sum(F.when(F.col("__full"), F.col("__cap")).otherwise(0)).over(siblings)
        open_weight = F.sum(F.when(F.col("__full"), 0.0).otherwise(F.col("__w"))).over(siblings)
        part = F.when(F.col("__full"), F.col("__cap").cast("double")).otherwise(F.greatest(left, F.lit(0.0)) * F.col("__w") / open_weight)
        nodes = nodes.select(*path, part.alias("__part"))
        given = given.drop("__budget").join(nodes, path).withColumnRenamed("__part", "__budget")
    return given.withColumnRenamed("__budget", "budget")


def mix_to_weights(
    df: DataFrame,
    levels: list[str],
    tokens: str,
    tie_break: list[str],
    weights: Mapping[tuple, float],
    share: float = 1.0,
    epochs: int = 1,
    seed: int = 0,
    buckets: int = BUCKETS,
) -> DataFrame:
    """The rows that fill ``share`` of the corpus's tokens by weight, once per epoch that uses them.

    ``levels`` names the tree's columns from the root down, ``tokens`` the size
    of a row.  Adds ``epoch`` (from 0) and ``leaf_budget``.  A NULL level is a
    node of its own.  A path whose weight is 0 gives no rows.  Each leaf ends
    within half a row of its budget.  A row without tokens costs nothing and
    comes along when its turn is within the budget.  ``tie_break`` tells rows
    apart; rows equal in all of it are interchangeable.  An empty table gives
    an empty result.
    """
    names = [f"__level{i}" for i in range(len(levels))]
    rows = df.withColumns({n: F.coalesce(F.col(c).cast("string"), F.lit(NO_NAME)) for n, c in zip(names, levels)} | {"__tokens": F.coalesce(F.col(tokens), F.lit(0)).cast("long")})
    leaves = rows.groupBy(*names).agg(F.sum("__tokens").alias("__supply")).withColumn("capacity", F.col("__supply") * epochs)
    total = F.sum("__supply").over(Window.partitionBy(F.lit(0))) * F.lit(float(share))
    budgets = leaf_budgets(leaves, names, total, weights)
    budgets = budgets.withColumns(
        {
            "__whole": F.when(F.col("__supply") > 0, F.floor(F.col("budget") / F.col("__supply") + 1e-9)).otherwise(F.lit(1)).cast("int"),
            "__rest": F.lit(0.0),
        }
    ).withColumn("__rest", F.greatest(F.col("budget") - F.col("__whole") * F.col("__supply"), F.lit(0.0)))
    planned = checked_join(rows, budgets.select(*names, "budget", "__whole", "__rest"), names)
    planned = planned.withColumn("__shuffle", F.xxhash64(F.lit(seed), F.col("__whole"), *[F.col(c) for c in tie_break]))
    ranked = spread_positions(
        planned,
        names,
        F.floor(F.col("__shuffle") / (2.0**64 / buckets)),
        [F.col("__shuffle"), *[F.col(c) for c in tie_break]],
        {"__until": F.col("__tokens")},
    )
    in_rest = (F.col("__rest") > 0) & (F.col("__until") - F.col("__tokens") / 2 <= F.col("__rest"))
    used = F.col("__whole") + in_rest.cast("int")
    return (
        ranked.withColumn("__used", used)
        .where("__used > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("__used") - 1)))
        .select(*[F.col(c) for c in df.columns if c not in ("epoch", "leaf_budget")], "epoch", F.col("budget").alias("leaf_budget"))
    )


def with_corpus_tree(documents: DataFrame) -> DataFrame:
    """Adds ``__words`` and ``__domain``: long or short form, by the number of words."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
    domain = F.when(F.col("__words") >= LONG_FORM_WORDS, "long_form").otherwise("short_form")
    return documents.withColumn("__words", words).withColumn("__domain", domain)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of a training run as long as the corpus, mixed to ``CORPUS_WEIGHTS`` in up to four epochs.

    One row per document and epoch: small languages repeat, and what they
    cannot supply goes to the other languages of the same form first.
    """
    documents = load_table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source")
    ensure_checkpoint_dir(spark)
    tree = with_corpus_tree(documents).select("doc_id", "lang", "source", "__words", "__domain").checkpoint()
    mixed = mix_to_weights(tree, ["__domain", "lang", "source"], "__words", ["doc_id", "__words"], CORPUS_WEIGHTS, epochs=4)
    return mixed.select("doc_id", "epoch", F.col("__domain").alias("domain"), "lang", "source", F.col("__words").alias("n_tokens"), "leaf_budget")
