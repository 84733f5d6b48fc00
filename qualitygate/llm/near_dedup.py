"""Near-duplicate documents by MinHash signatures in an LSH forest, confirmed on full shingle sets.

A document is the set of its distinct runs of ``words`` words.  Documents with
equal sets form one class, and only one member of each class goes further, so
thousands of copies cost as much as one.

Each class has ``TREES`` signatures of ``DEPTH`` MinHash values.  Sorting the
classes by one signature puts similar sets side by side; every tree is one such
order.  A shared prefix of a signature is a region of its tree.  Links are looked
for in rounds, and only between classes that earlier rounds left in different groups:

* First every class meets the hubs of its regions.  Edited copies of one text can be
  too far from each other to be linked while each is linked to the original.  The
  original shares more signature prefixes with the others than any copy does, so the
  member whose regions are largest is a region's hub.
* Then classes meet their neighbours in each sorted order, which have the longest
  common prefix with them.  That goes as deep as the classes around them require, so
  dense regions need no depth of their own.
* The next rounds take the member most similar to its partners so far as the hub, and
  look twice as far along the orders each time.  Only classes go on whose signatures
  came near enough to another group's, and only while rounds find links.  A group can so
  lose a class whose few partners all lie far from it in every order.

Most classes of a dense region join its group in the first round and cost nothing
afterwards, so the work grows in proportion to the input.  Pairs whose signatures are
clearly too different are dropped, the others are confirmed by the exact overlap of
their sets.  Documents linked directly or through others form a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitygate.llm.joins import checked_join
from qualitygate.llm.words import mix, pieces, split_words
from qualitygate.operators.components import component_stars
from qualitygate.sources.tables import ensure_checkpoint_dir, load_table

TREES, DEPTH = 16, 8
PREFIXES = (2, 4, 8)
# Rounds go on while they bring at least this many links for each class that looks for some; two are always made.
YIELD = 0.002
# Allowed shortfall of the estimated similarity: over four standard errors of TREES * DEPTH values.
MARGIN = 0.15

# Spark's setting that deletes a query's shuffle files once its result is there.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SEEDS = mix(np.arange(1, 2 * TREES * DEPTH + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_FACTORS, _SHIFTS = _SEEDS[: TREES * DEPTH] | np.uint64(1), _SEEDS[TREES * DEPTH :]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a text with fewer words is one shingle."""
    for start, end in pieces(texts):
        found = split_words(texts.slice(start, end - start))
        for a, b in zip(found.bounds[:-1], found.bounds[1:]):
            own = found.hashes[a:b]
            size = min(words, len(own))
            if not size:
                yield own
                continue
            runs = np.full(len(own) - size + 1, size, np.uint64)
            for i in range(size):
                runs = (runs ^ own[i : len(own) - size + 1 + i]) * _FACTORS[0]
                runs ^= runs >> np.uint64(32)
            yield np.unique(mix(runs))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """TREES * DEPTH MinHash values of a set that isn't empty."""
    least = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 2048):
        hashed = (shingles[at : at + 2048, None] * _FACTORS + _SHIFTS) >> np.uint64(32)
        least = np.minimum(least, hashed.min(axis=0).astype(np.uint32))
    return least


def _digest(shingles: np.ndarray) -> bytes:
    return np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ _SHIFTS[0]).sum(dtype=np.uint64)]).tobytes()


def _signatures(documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, digest, signature, sketch); the last three are NULL for an empty set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                values = minhash(shingles) if len(shingles) else None
                digests.append(_digest(shingles) if len(shingles) else None)
                signatures.append(None if values is None else values.astype(">u4").tobytes())
                sketches.append(None if values is None else values.astype(np.uint8).tobytes())
            columns = [pa.array(sizes, pa.int64()), *[pa.array(x, pa.binary()) for x in (digests, signatures, sketches)]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    names = ["doc_id", "n_shingles", "digest", "signature", "sketch"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, digest binary, signature binary, sketch binary"
    )


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, every step's shuffle files go when the step's checkpoint is written, so that disk use doesn't add up over rounds."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def _trees(classes: DataFrame) -> DataFrame:
    """(id, tree, key, region) for every tree in which a class shares its widest region with others; ``key`` is its signature there."""
    width = 4 * DEPTH
    trees = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.substr("signature", t * width + 1, F.lit(width)))
    rows = classes.select("id", F.posexplode(trees).alias("tree", "key")).withColumn("region", _region(PREFIXES[0]))
    shared = rows.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("region")
    return rows.join(shared, "region").select("id", "tree", "key", "region").checkpoint()


def _region(depth: int) -> Column:
    return F.xxhash64("tree", F.lit(depth), F.substr("key", F.lit(1), F.lit(4 * depth)))


def _regions(trees: DataFrame) -> DataFrame:
    """(id, depth, region, size) for every region with several classes that a class lies in."""
    levels = F.array(*[F.struct(F.lit(d).alias("depth"), _region(d).alias("region")) for d in PREFIXES])
    nodes = trees.select("id", F.inline(levels))
    sizes = nodes.groupBy("region").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return nodes.join(sizes, "region").checkpoint()


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) with a < b."""
    pairs = pairs.where("id != other")
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _orders(trees: DataFrame) -> DataFrame:
    """(id, region, key, part): all sorted orders one after the other, cut into ranges that fit a task."""
    rows = trees.select("id", "region", "key")
    # Range bounds come from a sample, so the parts are stored before they are read again.
    return rows.repartitionByRange("region", "key", "id").withColumn("part", F.spark_partition_id()).checkpoint()


def _neighbours(orders: DataFrame, stars: DataFrame, open_: DataFrame | None, reach: int) -> DataFrame:
    """(id, other) for classes of a region that are ``reach`` to twice as many places apart in its order.

    They are in different groups by ``stars`` (src, dst), and both in ``open_`` (id), if given.
    """
    rows = orders.join(stars.select(F.col("src").alias("id"), "dst"), "id", "left").withColumn("group", F.coalesce("dst", "id"))
    rows = rows.withColumn("open", F.lit(True)) if open_ is None else rows.join(open_.withColumn("open", F.lit(True)), "id", "left").fillna(False, ["open"])
    before = Window.partitionBy("part").orderBy("region", "key", "id").rowsBetween(1 - 2 * reach, -reach)
    near = F.collect_list(F.struct("region", "id", "group", "open")).over(before)
    rows = rows.select("id", "region", "group", "open", near.alias("near"))
    met = F.filter("near", lambda x: (x.region == F.col("region")) & (x.group != F.col("group")) & x.open & F.col("open"))
    return rows.select("id", F.explode(F.transform(met, lambda x: x.id)).alias("other"))


def _hub_pairs(seekers: DataFrame, nodes: DataFrame, weight: DataFrame) -> DataFrame:
    """(id, other) of every class of ``seekers`` and the heaviest member, by ``weight`` (id, weight), of each of its regions."""
    weighted = nodes.select("region", "id").join(weight, "id")
    hubs = weighted.groupBy("region").agg(F.max_by("id", F.struct("weight", "id")).alias("other"))
    return seekers.select("region", "id").join(hubs, "region").select("id", "other")


def _compared(pairs: DataFrame, table: DataFrame, value: str, similarity: Callable[[np.ndarray, np.ndarray], float]) -> DataFrame:
    """Adds the ``similarity`` of ``value`` (binary, from ``table`` by id) at both ends of every pair."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = zip(batch.column("left"), batch.column("right"))
            found = [similarity(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)) for x, y in ends]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], ["a", "b", "similarity"])

    left = table.select(F.col("id").alias("a"), F.col(value).alias("left"))
    right = table.select(F.col("id").alias("b"), F.col(value).alias("right"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    kind = pairs.schema["a"].dataType.simpleString()
    return both.mapInArrow(compare, f"a {kind}, b {kind}, similarity double")


def _apart(pairs: DataFrame, stars: DataFrame) -> DataFrame:
    """The ``pairs`` (id, other) that ``stars`` (src, dst) leave in different groups."""
    for end in ("id", "other"):
        pairs = pairs.join(stars.select(F.col("src").alias(end), F.col("dst").alias(f"group_{end}")), end, "left")
    return pairs.where(F.coalesce("group_id", "id") != F.coalesce("group_other", "other")).select("id", "other")


def _full_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(id, shingles) of the wanted classes (id, digest), from the texts of their first members."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, shingles in enumerate(shingle_sets(batch.column("text"), words)):
                if len(shingles) and _digest(shingles) == batch.column("digest")[at].as_py():
                    yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, 1), pa.array([shingles.tobytes()], pa.binary())], ["id", "shingles"])

    texts = checked_join(documents.select(F.col("doc_id").alias("id"), "text"), wanted, ["id"])
    kind = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(build, f"id {kind}, shingles binary")


def _linked_classes(documents: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The signed documents, their classes, and (src, dst): each linked class with the smallest of its group."""
    signed = _signatures(documents, words).checkpoint()
    classes = signed.where("digest IS NOT NULL").groupBy("digest")
    classes = classes.agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch"))
    classes = classes.where("id IS NOT NULL").checkpoint()

    def linked(x: np.ndarray, y: np.ndarray) -> float:
        both = np.concatenate((x.view(np.uint64), y.view(np.uint64)))
        both.sort(kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        return float(100 * common >= percent * (len(both) - common))

    def links(likely: DataFrame) -> DataFrame:
        ends = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        sets = _full_sets(documents, classes.select("id", "digest").join(ends, "id"), words).checkpoint()
        return _compared(likely, sets, "shingles", linked).where("similarity = 1").select(F.col("a").alias("src"), F.col("b").alias("dst"))

    def likely(pairs: DataFrame) -> DataFrame:
        same = _compared(pairs, classes, "sketch", lambda x, y: float((x == y).mean()))
        return same.where(F.col("similarity") >= percent / 100 - MARGIN).checkpoint()

    trees = _trees(classes)
    nodes = _regions(trees)
    size = F.sum(F.when(F.col("depth") > PREFIXES[0], F.col("size")).otherwise(0))
    met = likely(_ordered(_hub_pairs(nodes, nodes, nodes.groupBy("id").agg(size.alias("weight")))))
    stars, orders = component_stars(links(met)), _orders(trees)
    open_, reach = None, 1
    while True:
        pairs = _neighbours(orders, stars, open_, reach)
        if reach > 1:
            partners = met.select(F.explode(F.array("a", "b")).alias("id"), "similarity")
            # A mean that starts from two dissimilar partners, so that one lucky pair doesn't make a hub.
            closeness = (F.sum("similarity") + 1) / (F.count(F.lit(1)) + 2)
            hubs = _hub_pairs(nodes.join(open_, "id", "left_semi"), nodes, partners.groupBy("id").agg(closeness.alias("weight")))
            pairs = pairs.unionByName(_apart(hubs.distinct(), stars))
        new = likely(_ordered(pairs).join(met.select("a", "b"), ["a", "b"], "left_anti"))
        found = links(new).checkpoint()
        gained = found.count()
        if gained:
            stars = component_stars(stars.select("src", "dst").unionByName(found))
        if reach > 1 and gained <= YIELD * open_.count():
            break
        met, reach = met.unionByName(new), 2 * reach
        left = _apart(met.select(F.col("a").alias("id"), F.col("b").alias("other")), stars)
        open_ = left.select(F.explode(F.array("id", "other")).alias("id")).distinct().checkpoint()
        if open_.isEmpty():
            break
    return signed, classes, stars


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents`` (doc_id, text).

    Documents are linked if their sets' intersection is at least ``percent`` % of
    the union.  ``component_id`` is the smallest id reachable over links, and
    that document is kept.  Words are runs without ASCII white space, A to Z in
    lower case.  A NULL text or one without words is linked with nothing.  Rows
    that share an id share their fate.  A row without an id is kept unless its
    set equals that of a row with one.  An empty table gives an empty result.
    ``documents`` is read up to three times.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    with _freed_shuffles(documents.sparkSession):
        signed, classes, stars = _linked_classes(documents, words, percent)
    named = classes.select("digest", "id").join(stars.select(F.col("src").alias("id"), "dst"), "id", "left")
    named = named.select("digest", F.coalesce("dst", "id").alias("component"))
    members = signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    component = F.coalesce("component", "doc_id")
    return members.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")
    )


def drop_near_copies(df: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``df`` (doc_id, text and any others) that ``near_duplicate_groups`` keeps."""
    groups = near_duplicate_groups(df.select("doc_id", "text"), words, percent)
    return checked_join(df, groups.where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct(), ["doc_id"], "left_anti")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, over shingles of four words."""
    return near_duplicate_groups(load_table(spark, base_dir, "documents").select("doc_id", "text"), words=4)
