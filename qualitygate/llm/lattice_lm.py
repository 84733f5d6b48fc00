"""Document log-likelihood under a word model that backs off to a subword lattice.

A text is a sequence of words and an end.  The pieces of an existing subword
vocabulary have unigram scores, a segmentation has the product of its pieces' scores,
and a word has the sum over all its segmentations, computed by a forward recursion over
its bytes in log space.  A word seen in training is also a piece of its own, scored by
its discounted frequency; what the discount frees is shared by all subword
segmentations, of words seen or not.

The vocabulary is given; its scores start from the order of its pieces and are
re-estimated by expectation maximisation over the distinct training words, which
are the best guide to what new words look like.

Frequent words are broadcast with their scores, in all groups at most ``FREQUENT``.
All other words are counted per document and joined with the table of words.

A text keeps to one language, so words also have probabilities within each group
of training texts, such as a language.  A document's probability
is the mean over the groups, weighted by their size; its own group is not used.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitygate.llm.bpe import byte_letters, default_tokenizer, read_tokenizer
from qualitygate.llm.sorted_hashes import SortedHashes
from qualitygate.llm.words import mix, pieces, split_words
from qualitygate.sources.tables import ensure_checkpoint_dir, load_table

# Words with over 1 / FREQUENT of all training tokens for each group they occur in; there can't be more than FREQUENT such pairs.
FREQUENT = 1_000_000
# Part of a group's words that are drawn from all texts.
SHARED = 0.05
ROUNDS = 2
# More than a rare word's count in any group.
GROUP_STEP = 1 << 40

_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
_FACTOR = np.uint64(0xE7037ED1A0B428DB)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def vocabulary_pieces(tokenizer: str) -> list[bytes]:
    """The distinct pieces of a byte-level vocabulary in its order, and every single byte; control tokens spell nothing."""
    given = json.loads(tokenizer)
    model, control = given["model"], {t["content"] for t in given.get("added_tokens") or [] if t.get("special")}
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    end = model["end_of_word_suffix"] or ""
    found = dict.fromkeys(bytes([b]) for b in range(256))
    for token in sorted(model["vocab"], key=model["vocab"].get):
        plain = token.removesuffix(end) if end else token
        if plain and token not in control:
            found[bytes(byte_of[c] for c in plain)] = None
    return list(found)


@dataclass
class Lattice:
    """Subword pieces of up to ``longest`` bytes by hash, with log scores; a word ends after each piece with probability ``stop``."""

    table: SortedHashes
    scores: np.ndarray
    stop: float
    longest: int

    @classmethod
    def from_pieces(cls, pieces_: list[bytes]) -> Lattice:
        hashes = np.array([_piece_hash(p) for p in pieces_], np.uint64)
        order = np.argsort(hashes)
        rank = np.arange(len(pieces_)) + 10.0
        scores = -np.log(rank) - np.log((1 / rank).sum())
        return cls(SortedHashes(hashes[order]), scores[order], 0.3, max(map(len, pieces_)))

    def edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, piece and end's distance from the word's start for every piece in words that end at ``ends``."""
        lengths = np.diff(ends, prepend=0)
        left = np.repeat(ends, lengths) - np.arange(len(data))
        total, power, at = np.zeros(len(data), np.uint64), np.uint64(1), np.arange(len(data))
        starts, stops, found = [], [], []
        for size in range(1, self.longest + 1):
            at = at[left[at] >= size]
            if not len(at):
                break
            total[at] += _CODES[data[at + size - 1]] * power
            power = np.multiply(power, _FACTOR, dtype=np.uint64)
            piece = self.table.find(mix(total[at] + np.uint64(size)))
            hit = piece >= 0
            starts.append(at[hit])
            stops.append(at[hit] + size)
            found.append(piece[hit])
        start, stop, piece = map(np.concatenate, (starts, stops, found))
        # Nodes are numbered so that each word has one more node than bytes.
        word = np.repeat(np.arange(len(ends)), lengths)[start]
        return start + word, stop + word, piece, stop - (ends - lengths)[word]

    def _recursion(self, nodes: np.ndarray, source: np.ndarray, target: np.ndarray, weight: np.ndarray, step: np.ndarray) -> None:
        """Fills ``nodes`` in order of ``step``: the log of the sum over edges from ``source``."""
        order = np.lexsort((target, step))
        source, target, weight, step = source[order], target[order], weight[order], step[order]
        for part in np.split(np.arange(len(step)), np.flatnonzero(np.diff(step)) + 1):
            value = nodes[source[part]] + weight[part]
            first = np.flatnonzero(np.diff(target[part], prepend=-1))
            most = np.maximum.reduceat(value, first)
            sizes = np.diff(np.append(first, len(part)))
            nodes[target[part][first]] = most + np.log(np.add.reduceat(np.exp(value - np.repeat(most, sizes)), first))

    def log_probabilities(self, data: np.ndarray, ends: np.ndarray, whole: np.ndarray | None = None, spelled: float = 1.0) -> np.ndarray:
        """Natural log probability of every word over all ways through its lattice.

        ``whole`` is the probability of the edge that takes the word as one piece of its
        own, 0 if there is none; the ways over subword pieces weigh ``spelled`` together.
        """
        start, stop, piece, step = self.edges(data, ends)
        nodes = np.zeros(len(data) + len(ends))
        self._recursion(nodes, start, stop, self.scores[piece] + np.log1p(-self.stop), step)
        subwords = nodes[ends + np.arange(len(ends))] + np.log(self.stop) - np.log1p(-self.stop) + np.log(spelled)
        if whole is None:
            return subwords
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(whole), subwords)

    def expected_counts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the segmentations of the words."""
        start, stop, piece, step = self.edges(data, ends)
        weight = self.scores[piece] + np.log1p(-self.stop)
        ahead, back = np.zeros(len(data) + len(ends)), np.zeros(len(data) + len(ends))
        self._recursion(ahead, start, stop, weight, step)
        self._recursion(back, stop, start, weight, -(start - stop + step))
        last = ends + np.arange(len(ends))
        word = np.searchsorted(last, start)
        return np.bincount(piece, np.exp(ahead[start] + weight + back[stop] - ahead[last][word]), len(self.scores))


def _piece_hash(piece: bytes) -> np.uint64:
    codes = _CODES[np.frombuffer(piece, np.uint8)]
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(piece) - 1, _FACTOR, np.uint64)))
    return mix(np.array([(codes * powers).sum(dtype=np.uint64) + np.uint64(len(piece))]))[0]


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and where each value ends."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets[1:] - offsets[0]


def word_counts(documents: DataFrame, groups: list[str]) -> DataFrame:
    """(hash, word, count, groups) of all words in ``documents`` (text, learn, group).

    ``count`` is over texts to learn from; ``groups`` has it for each group (group, count) with the word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pieces(batch.column("text")):
                words = split_words(batch.column("text").slice(start, end - start))
                learn = np.repeat(batch.column("learn").slice(start, end - start).to_numpy(zero_copy_only=False), np.diff(words.bounds))
                group = pc.fill_null(pc.index_in(batch.column("group").slice(start, end - start), pa.array(groups, pa.string())), -1).to_numpy()
                number = np.unique(words.hashes, return_inverse=True)[1]
                cells = number * (len(groups) + 1) + np.repeat(group, np.diff(words.bounds)) + 1
                cells, first, number = np.unique(cells, return_index=True, return_inverse=True)
                lengths = (words.ends - words.starts)[first]
                offsets = np.append(0, np.cumsum(lengths))
                take = np.arange(offsets[-1]) + np.repeat(words.starts[first] - offsets[:-1], lengths)
                spelled = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_LOWER[words.data[take]])])
                counts = np.bincount(number, learn, len(first)).astype(np.int64)
                columns = [pa.array(words.hashes[first].view(np.int64)), spelled, pa.array((cells % (len(groups) + 1) - 1).astype(np.int32)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "word", "group", "count"])

    counted = documents.select("text", "learn", "group").mapInArrow(count, "hash long, word binary, group int, count long")
    counted = counted.groupBy("hash", "word", "group").agg(F.sum("count").alias("count"))
    within = F.when((F.col("group") >= 0) & (F.col("count") > 0), F.struct("group", "count"))
    return counted.groupBy("hash", "word").agg(F.sum("count").alias("count"), F.collect_list(within).alias("groups"))


def fit_lattice(words: DataFrame, pieces_: list[bytes], rounds: int = ROUNDS) -> Lattice:
    """Scores for ``pieces_`` from the distinct words (word) of a corpus."""
    lattice = Lattice.from_pieces(pieces_)
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            total, words_seen = np.zeros(len(lattice.scores)), 0
            for batch in batches:
                if len(batch):
                    total += lattice.expected_counts(*_binary(batch.column("word")))
                    words_seen += len(batch)
            seen = np.append(np.flatnonzero(total), -1)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(np.append(total[seen[:-1]], words_seen))], ["piece", "expected"])

        sums = words.select("word").mapInArrow(expect, "piece long, expected double").groupBy("piece").agg(F.sum("expected"))
        found = dict(sums.collect())
        distinct = found.pop(-1, 0)
        if not found:
            break
        # A tenth of a count keeps every piece possible.
        expected = np.full(len(lattice.scores), 0.1)
        expected[list(found)] += list(found.values())
        lattice = Lattice(lattice.table, np.log(expected / expected.sum()), min(distinct / sum(found.values()), 0.99), lattice.longest)
    return lattice


def score_documents(documents: DataFrame, pieces_: list[bytes], frequent: int = FREQUENT) -> DataFrame:
    """Scores every row of ``documents`` (doc_id, text, learn, group) by a model of the texts with ``learn``.

    Returns doc_id, learn, n_tokens (words and the end), n_known (tokens seen in
    training), train_tokens, base_score (add-one word frequencies) and score,
    both log10 probabilities.  A NULL or empty text is its end alone.  Without a
    text to learn from, only spelling counts, and the end has probability 1.
    A text without a group to learn from counts among all texts only.
    Repeated rows are scored alike.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"), F.col("group").cast("string").alias("group"))
    sizes = documents.where("learn AND group IS NOT NULL").groupBy("group").count().orderBy("group").collect()
    words = word_counts(documents, [r["group"] for r in sizes]).checkpoint()
    ends = documents.where("learn").count()
    known = words.where("count > 0")
    seen = known.agg(F.sum("count"), F.count(F.lit(1)), F.count(F.when(F.col("count") == 1, 1)), F.count(F.when(F.col("count") == 2, 1))).first()
    tokens, kinds = (seen[0] or 0) + ends, seen[1] + (ends > 0)
    discount = seen[2] / (seen[2] + 2 * seen[3]) if seen[2] and seen[3] else 0.5
    lattice = fit_lattice(known, pieces_)
    # The part of all tokens that the discount hands to spelling.
    freed = discount * seen[1] / tokens if seen[1] else 1.0

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                count = batch.column("count").to_numpy()
                score = lattice.log_probabilities(*_binary(batch.column("word")), np.maximum(count - discount, 0) / max(tokens, 1), freed) / np.log(10)
                base = np.log10((count + 1) / (tokens + kinds + 1))
                yield pa.RecordBatch.from_arrays([batch.column("hash"), batch.column("count"), pa.array(base), pa.array(score), batch.column("groups")], ["hash", "count", "base", "score", "groups"])

    scored = words.mapInArrow(spell, "hash long, count long, base double, score double, groups array<struct<group: int, count: long>>").checkpoint()
    mass = scored.where("count > 0").agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0] or 0.0
    lengths = dict(scored.select(F.inline("groups")).groupBy("group").agg(F.sum("count")).collect())
    # What a word gains within a group that has it, over one that draws it from all texts.
    shares = F.array(*[F.lit(float((1 - SHARED) / SHARED * mass / lengths.get(g, 1))) for g in range(len(sizes))] or [F.lit(0.0)])

    def gain(group: Column, count: Column) -> Column:
        return F.log10(1 + F.get(shares, group) * count / F.pow(F.lit(10.0), F.col("score")))

    common = scored.where(F.col("count") > F.greatest(F.lit(tokens / frequent) * F.size("groups"), F.lit(max(tokens / frequent, 1))))
    common = common.withColumn("groups", F.transform("groups", lambda x: F.struct(x["group"].alias("group"), gain(x["group"], x["count"]).alias("gain"))))
    gains = common.select("hash", F.inline("groups")).toPandas()
    common = common.select("hash", "base", "score").toPandas().sort_values("hash", key=lambda h: h.to_numpy().view(np.uint64))
    index = SortedHashes(common["hash"].to_numpy().view(np.uint64))
    common_base, common_score = common["base"].to_numpy(), common["score"].to_numpy()
    # The gains of word i are those from gain_bounds[i] to gain_bounds[i + 1].
    owner = index.find(gains["hash"].to_numpy(np.int64).view(np.uint64)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    gain_bounds = np.searchsorted(owner[order], np.arange(len(common) + 1))
    gain_group, gain_value = gains["group"].to_numpy(np.int64)[order], gains["gain"].to_numpy(np.float64)[order]
    prior = np.array([*[r["count"] for r in sizes], 1.0])
    prior = np.log10(prior / prior.sum())
    width = len(sizes)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pieces(batch.column("text")):
                part = batch.slice(start, end - start)
                words = split_words(part.column("text"))
                text = np.repeat(np.arange(len(part)), np.diff(words.bounds))
                place = index.find(words.hashes)
                hit = place >= 0
                sums = [np.bincount(text[hit], x, len(part)) for x in (None, common_base[place[hit]], common_score[place[hit]])]
                first = gain_bounds[place[hit]]
                copies = gain_bounds[place[hit] + 1] - first
                at = np.arange(copies.sum()) + np.repeat(first - np.cumsum(copies) + copies, copies)
                within = np.bincount(np.repeat(text[hit], copies) * width + gain_group[at], gain_value[at], len(part) * width).astype(np.float64)
                within = pa.ListArray.from_arrays((np.arange(len(part) + 1) * width).astype(np.int32), within)
                rare = np.bincount(text[~hit], minlength=len(part))
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(rare)).astype(np.int32), words.hashes[~hit].view(np.int64))
                columns = [part.column("doc_id"), part.column("learn"), pa.array(np.diff(words.bounds).astype(np.int64)), pa.array(sums[0].astype(np.int64)), *[pa.array(s.astype(np.float64)) for s in sums[1:]], within, lists]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "learn", "n_words", "n_common", "base", "score", "within", "rare"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    read = documents.mapInArrow(add_up, f"doc_id {kind}, learn boolean, n_words long, n_common long, base double, score double, within array<double>, rare array<long>")
    read = read.checkpoint().withColumn("row", F.monotonically_increasing_id())
    # A group and the word's count in it travel as one number; sums and logarithms are taken after the shuffle.
    cells = F.transform("groups", lambda x: x["group"] * F.lit(GROUP_STEP) + x["count"]).alias("cells")
    rare = read.select("row", F.explode("rare").alias("hash")).join(scored.select("hash", "count", "score", cells), "hash")
    rare = rare.select("row", "count", "score", "cells").repartition("row").select("row", "count", "score", F.posexplode_outer("cells").alias("place", "cell"))
    rare = rare.withColumn("group", F.floor(F.col("cell") / GROUP_STEP).cast("int"))
    once = F.coalesce("place", F.lit(0)) == 0
    rare = rare.select(
        "row",
        "group",
        gain(F.col("group"), F.col("cell") % GROUP_STEP).alias("gain"),
        F.when(once & (F.col("count") > 0), 1).alias("known"),
        F.when(once, F.log10((F.col("count") + 1) / F.lit(float(tokens + kinds + 1)))).alias("base"),
        F.when(once, F.col("score")).alias("score"),
    )
    # Both sums keep the partitioning by row.
    rare = rare.groupBy("row", "group").agg(*[F.sum(c).alias(c) for c in ("gain", "known", "base", "score")])
    gains = F.collect_list(F.when(F.col("group").isNotNull(), F.struct("group", "gain"))).alias("gains")
    rare = rare.groupBy("row").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(f"rare_{c}") for c in ("known", "base", "score")], gains)

    def mix_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            within = pc.list_flatten(batch.column("within")).to_numpy().reshape(len(batch), width)
            group, value = pc.list_flatten(batch.column("gains")).flatten()
            cell = pc.list_parent_indices(batch.column("gains")).to_numpy().astype(np.int64) * width + group.to_numpy()
            within = within + np.bincount(cell, value.to_numpy(), len(batch) * width).reshape(len(batch), width)
            within += prior[:-1] + np.log10(SHARED) * batch.column("known").to_numpy()[:, None]
            terms = np.column_stack([within, np.full(len(batch), prior[-1])])
            most = terms.max(axis=1)
            score = batch.column("score").to_numpy() + most + np.log10((10 ** (terms - most[:, None])).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in mixed[:-1]], pa.array(score)], mixed)

    end_base, end_score = _log10((ends + 1) / (tokens + kinds + 1)), _log10(ends / tokens if ends else 1.0)
    mixed = ["doc_id", "learn", "n_words", "known", "base", "score"]
    sums = read.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "learn",
        "n_words",
        (F.col("n_common") + F.coalesce("rare_known", F.lit(0))).alias("known"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
        "within",
        "gains",
    )
    return sums.mapInArrow(mix_groups, f"doc_id {kind}, learn boolean, n_words long, known long, base double, score double").select(
        "doc_id",
        "learn",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + end_base).alias("base_score"),
        (F.col("score") + end_score).alias("score"),
    )


def _log10(value: float) -> Column:
    return F.lit(float(np.log10(value)))


def document_scores(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The log-likelihood of every document; a seventh of the documents are held out of the training."""
    documents = load_table(spark, base_dir, "documents").select("doc_id", "text", F.col("lang").alias("group"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_documents(documents.withColumn("learn", ~held_out), vocabulary_pieces(read_tokenizer(tokenizer_path or default_tokenizer())))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
