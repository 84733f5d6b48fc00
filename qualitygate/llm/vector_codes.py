"""Short codes for embeddings: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are learned by alternating assignment and averaging, in integers, so the
result doesn't depend on how rows are spread over tasks.  A task sorts the distinct
parts it has read, which makes them the leaves of a trie over their dimensions.  A
depth-first walk carries the distances to all entries, summed over the dimensions so
far, from a node to its children, so parts with a common beginning share that work.  A
leaf takes the nearest entry, and adds its part to that entry's sum as often as it
occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitygate.llm.integer_vectors import integer_vectors
from qualitygate.llm.joins import checked_join
from qualitygate.sources.tables import load_table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
# Vectors whose parts share a trie.
TRIE_ROWS = 1 << 16
# A node with at most this many leaves below it is finished level by level instead of child by child.
SMALL_NODE = 1024


def _runs(changed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of runs, and the run of each row; ``changed`` tells whether a row differs from the one before."""
    opened = np.append(True, changed)
    return np.flatnonzero(opened), np.cumsum(opened) - 1


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each row of ``leaves`` (distinct, sorted), the first at a tie, and its squared distance."""
    codes, errors = np.zeros(len(leaves), np.int64), np.zeros(len(leaves), np.int64)

    def visit(start: int, end: int, depth: int, distance: np.ndarray) -> None:
        below = leaves[start:end]
        if end - start > SMALL_NODE and depth < leaves.shape[1]:
            starts, _ = _runs(below[1:, depth] != below[:-1, depth])
            for low, high in zip(starts.tolist(), [*starts[1:].tolist(), end - start]):
                visit(start + low, start + high, depth + 1, distance + (below[low, depth] - entries[:, depth]) ** 2)
            return
        distances, node = distance[None], np.zeros(len(below), np.int64)
        changed = np.zeros(len(below) - 1, bool)
        for at in range(depth, leaves.shape[1]):
            changed |= below[1:, at] != below[:-1, at]
            starts, child = _runs(changed)
            distances = distances[node[starts]] + (below[starts, at, None] - entries[:, at]) ** 2
            node = child
        best = distances.argmin(axis=1)
        codes[start:end], errors[start:end] = best[node], distances[np.arange(len(best)), best][node]

    if len(leaves):
        visit(0, len(leaves), 0, np.zeros(len(entries), np.int64))
    return codes, errors


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, and the place of each row among them."""
    if not parts.shape[1]:
        return parts[:1], np.zeros(len(parts), np.int64)
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    starts, run = _runs((ordered[1:] != ordered[:-1]).any(axis=1))
    place = np.empty(len(parts), np.int64)
    place[order] = run
    return ordered[starts], place


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of about TRIE_ROWS."""
    held, rows = [], 0
    for batch in batches:
        held, rows = [*held, batch], rows + len(batch)
        if rows >= TRIE_ROWS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _vectors(block: pa.Table) -> np.ndarray:
    return block.column("x").combine_chunks().flatten().to_numpy().reshape(len(block), -1)


def _averaged(points: DataFrame, codebooks: list[np.ndarray], cuts: list[slice]) -> list[np.ndarray]:
    """The codebooks with every used entry replaced by the floor of its parts' average."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(book), np.int64) for book in codebooks]
        sums = [np.zeros_like(book) for book in codebooks]
        for block in _blocks(batches):
            x = _vectors(block)
            for cut, book, count, total in zip(cuts, codebooks, counts, sums):
                leaves, place = _distinct(x[:, cut])
                codes, _ = nearest_entries(leaves, book)
                weight = np.bincount(place, minlength=len(leaves))
                np.add.at(count, codes, weight)
                np.add.at(total, codes, leaves * weight[:, None])
        for part, (count, total) in enumerate(zip(counts, sums)):
            entry, position = np.nonzero((count > 0)[:, None] & np.ones_like(total, bool))
            columns = np.full(len(entry), part), entry, position, count[entry], total[entry, position]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["part", "entry", "position", "count", "total"])

    found = points.select("x").mapInArrow(add, "part long, entry long, position long, count long, total long")
    after = [book.copy() for book in codebooks]
    # One row for each number of the codebooks.
    for row in found.groupBy("part", "entry", "position").agg(F.sum("count").alias("count"), F.sum("total").alias("total")).collect():
        after[row["part"]][row["entry"], row["position"]] = row["total"] // row["count"]
    return after


def vector_codes(points: DataFrame, length: int, label: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for every row of ``points`` (vec_id, x and ``label``).

    ``x`` is an array of ``length`` longs, cut into ``parts`` consecutive parts,
    equal if the length allows.  Codebooks start from the rows with the smallest ids
    (equal ids by vector), or from all if there are fewer than ``entries``, at most 256.
    ``code`` holds two hex digits for each part's entry, ``error`` the squared
    distance between a vector and its code, and ``label_error`` its sum over the rows
    of the same label, NULL being one.  ``codebooks_sha256`` identifies the codebooks.
    Rows may share an id.  An empty table gives an empty result.
    """
    points = points.select("vec_id", F.col(label).alias("label"), "x")
    first = points.select("vec_id", "x").orderBy("vec_id", "x").limit(entries).collect()
    start = np.array([row["x"] for row in first], np.int64).reshape(len(first), length)
    bounds = [i * length // parts for i in range(parts + 1)]
    cuts = [slice(a, b) for a, b in zip(bounds, bounds[1:])]
    codebooks = [start[:, cut].copy() for cut in cuts]
    for _ in range(rounds if first else 0):
        codebooks = _averaged(points, codebooks, cuts)
    digits = np.array([f"{i:02x}" for i in range(256)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            x = _vectors(block)
            codes, errors = np.zeros((len(x), parts), np.int64), np.zeros(len(x), np.int64)
            for i, (cut, book) in enumerate(zip(cuts, codebooks)):
                leaves, place = _distinct(x[:, cut])
                found, distance = nearest_entries(leaves, book)
                codes[:, i] = found[place]
                errors += distance[place]
            columns = [pa.array(["".join(row) for row in digits[codes].tolist()]), pa.array(errors)]
            yield from pa.table([block.column("vec_id"), block.column("label"), *columns], ["vec_id", "label", "code", "error"]).to_batches()

    kinds = {name: points.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    coded = points.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long").checkpoint()
    # As the element of an array, NULL equals NULL.
    coded = coded.select("vec_id", F.array("label").alias("label"), "code", "error")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(number) for book in codebooks for number in book.ravel().tolist())
    digest = hashlib.sha256(numbers.encode()).hexdigest()
    return checked_join(coded, by_label, ["label"]).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """A code of 16 bytes for every embedding, in steps of 1/256."""
    points, length, _ = integer_vectors(load_table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding"), scale=256)
    return vector_codes(points.withColumnRenamed("embedding", "x"), length)
