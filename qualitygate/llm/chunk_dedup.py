"""Repeated passages across documents, found with content-defined chunks.

Every text is cut where a gear hash of the last bytes matches a pattern.  The
cuts depend on nearby bytes only, so inserting or deleting text moves no cut
further on, and a passage copied into another document is cut there as in the
original.  The shortest stretches of neighbouring chunks with at least
``min_words`` words are compared by digest, so one other document has to hold a
whole stretch.  Passages are made of stretches that occur elsewhere too.  The
first document that holds a stretch keeps all of it.

    document 7:  ...intro | chunk a | chunk b | chunk c | more...
    document 9:  other | chunk a | chunk b | chunk c | end
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitygate.llm.words import is_space, mix, pieces, text_buffer
from qualitygate.sources.tables import load_table

# Bytes that a cut depends on, and the bits of their hash that must be zero: one place in 2^4.
WINDOW, CUT_BITS = 16, 4
# A place is a cut only if no other lies this close before it.  Chunks then have about 34 bytes.
CLEARANCE = 12
# Words that neighbouring chunks need to be compared.  A copied passage of 50 words
# keeps more than that after losing a partial chunk at each end.
MIN_WORDS = 20

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after every byte: each earlier byte's code shifted by its distance."""
    hashes = _GEAR[data]
    reach = 1
    while reach < WINDOW:
        # The hash over twice the reach, from the hash over the reach at two places.
        hashes[reach:] += hashes[:-reach] << np.uint32(reach)
        reach *= 2
    return hashes


def chunk(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Text number, first byte, length, words begun, whether it starts inside a word, and digest of every chunk of some texts."""
    data, offsets = text_buffer(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, none
    hashes = gear_hashes(data)
    # A cut lies after a matching byte, but never inside a character.
    places = np.flatnonzero((hashes[:-1] >> np.uint32(32 - CUT_BITS) == 0) & (data[1:] & 0xC0 != 0x80)) + 1
    text = np.searchsorted(offsets, places, side="right") - 1
    clear = np.diff(places, prepend=-CLEARANCE) >= CLEARANCE
    # Bytes of the text before have no say.
    own = places - offsets[text] >= WINDOW + CLEARANCE
    starts = np.union1d(places[clear & own], offsets[:-1][np.diff(offsets) > 0])
    lengths = np.diff(np.append(starts, len(data)))
    text = np.searchsorted(offsets, starts, side="right") - 1
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _FACTOR, np.uint64))
    digests = mix(np.add.reduceat(_CODES[data] * powers[place], starts) + lengths.astype(np.uint64))
    space = is_space(data)
    begins = ~space
    begins[1:] &= space[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = ~space[offsets[:-1][np.diff(offsets) > 0]]
    words = np.add.reduceat(begins.astype(np.int64), starts)
    return text, starts - offsets[text], lengths, words, ~space[starts] & ~begins[starts], digests


def stretches(texts: pa.Array, min_words: int) -> tuple[np.ndarray, ...]:
    """Text number, first byte, end, words begun before either, and digest of the shortest stretches with ``min_words`` words.

    Every chunk that has enough words after it starts a stretch, and every chunk
    that has enough before it ends one.  A word cut at the start counts, so that
    a stretch depends on its own bytes only.
    """
    text, start, lengths, words, inside, digests = chunk(texts)
    if not len(text):
        return text, text, text, text, text, text
    at, total = np.arange(len(text)), np.append(0, np.cumsum(words))
    last = np.maximum(np.searchsorted(total[1:], total[:-1] - inside + min_words), at)
    final = np.searchsorted(text, text, side="right") - 1
    # Chunks that end no other stretch end the one that starts nearest before them.
    until = np.minimum(np.where(at < final, np.append(last[1:], 0) - 1, final), final)
    copies = np.where(last <= final, np.maximum(until - last, 0) + 1, 0)
    first = np.repeat(at, copies)
    end = last[first] + np.arange(len(first)) - np.repeat(np.cumsum(copies) - copies, copies)
    powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(len(text) - 1, f, np.uint64))) for f in (_FACTOR, _INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(digests * powers))
    joined = mix((sums[end + 1] - sums[first]) * inverses[first] + (end - first).astype(np.uint64))
    before = total - total[np.searchsorted(text, np.append(text, text[-1]))]
    after = before[end] + words[end]
    return text[first], start[first], start[end] + lengths[end], before[first], after, joined.view(np.int64)


def _document_stretches(documents: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, start, end, before, after, digest) of the stretches of ``documents`` (doc_id, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pieces(batch.column("text")):
                part = batch.slice(start, end - start)
                text, *numbers, digests = stretches(part.column("text"), min_words)
                columns = [*[pa.array(n.astype(np.int32)) for n in numbers], pa.array(digests, pa.int64())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text)), *columns], names)

    names = ["doc_id", "start", "end", "before", "after", "digest"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start int, end int, before int, after int, digest long")


def _merged(spans: list[tuple]) -> list[list]:
    """Spans (start, end, before, after, first) without overlaps; those that touch become one."""
    found = []
    for span in sorted(spans):
        if found and span[0] <= found[-1][1]:
            run = found[-1]
            run[4] = min(run[4], span[4])
            if span[1] > run[1]:
                run[1], run[3] = span[1], span[3]
        else:
            found.append(list(span))
    return found


def _without(spans: list[list], kept: list[list]) -> Iterator[list]:
    """The parts of ``spans`` that lie in none of ``kept``; both are merged."""
    at = 0
    for start, end, before, after, first in spans:
        while at < len(kept) and kept[at][1] <= start:
            at += 1
        place = at
        while place < len(kept) and kept[place][0] < end:
            if kept[place][0] > start:
                yield [start, kept[place][0], before, kept[place][2], first]
            start, before = kept[place][1], kept[place][3]
            place += 1
        if start < end:
            yield [start, end, before, after, first]


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, start, length, words, first_doc_id, kept) of every passage that other documents hold too.

    ``start`` and ``length`` count UTF-8 bytes, ``words`` the words that begin in
    the passage.  A passage is ``kept`` where this document is the first, by id,
    to hold its stretches; ``first_doc_id`` is then its own id.  Otherwise it is
    the smallest id that holds a stretch of the repeated text here.  What is left
    of a stretch beside a kept passage can have under ``min_words`` words.  Rows
    that share an id count as one document, so what repeats only among them is no
    passage.  NULL and empty texts and rows without an id have no passages.  An
    empty table gives an empty result.  ``documents`` is read twice.
    """
    cut = _document_stretches(documents.where("doc_id IS NOT NULL"), min_words)
    holders = cut.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = cut.join(holders.where("first != last").select("digest", "first"), "digest")
    spans = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "before", "after", "first")).alias("spans"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                found = list(zip(*[column.to_pylist() for column in batch.column("spans")[at].values.flatten()]))
                kept = _merged([s for s in found if s[4] == doc_id])
                others = _without(_merged([s for s in found if s[4] != doc_id]), kept)
                rows += [(doc_id, s[0], s[1] - s[0], s[3] - s[2], s[4], own) for own, part in ((True, kept), (False, others)) for s in part]
            if rows:
                id_type = batch.schema.field("doc_id").type
                types = [id_type, pa.int64(), pa.int64(), pa.int64(), id_type, pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "start", "length", "words", "first_doc_id", "kept"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    return spans.mapInArrow(split, f"doc_id {kind}, start long, length long, words long, first_doc_id {kind}, kept boolean")


def drop_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` without the passages that aren't kept; all other text and columns stay.

    Places in a text mean nothing in another one, so rows that share an id but
    not their text stay whole.  So do NULL texts and rows without an id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("__spans").to_pylist()):
                raw, at, left = (text or "").encode(), 0, []
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    left.append(raw[at : span["start"]])
                    at = span["start"] + span["length"]
                texts.append(None if text is None else b"".join([*left, raw[at:]]).decode())
            names = [n for n in batch.schema.names if n != "__spans"]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names], names)

    spans = passages.where("NOT kept").groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("__spans"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    texts = documents.groupBy("doc_id").agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
    spans = spans.join(texts.where("low != high"), "doc_id", "left_anti")
    return documents.join(spans, "doc_id", "left").select(*documents.columns, "__spans").mapInArrow(cut, documents.schema)


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage of a document that other documents hold too."""
    return repeated_passages(load_table(spark, base_dir, "documents").select("doc_id", "text"))
