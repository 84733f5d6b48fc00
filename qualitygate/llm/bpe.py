"""Byte-pair encoding and decoding of text columns with an existing tokenizer file.

Texts are cut into words, and each distinct word of a stretch of a partition is
encoded once, all of them together: an index maps every mergeable pair to all
its positions in these words.  The lowest active rank is merged at all its
positions at once, its neighbours' new pairs enter the index, and so on until no
mergeable pair is left.  Ranks are applied in ascending order over all words, so
each word sees its own merges in the order that plain byte-pair encoding takes.
Letters are those of the ``regex`` package's Unicode tables.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitygate.llm.words import pieces
from qualitygate.sources.tables import load_table

# Text that is encoded together; it bounds a task's memory, except for a longer single text.
PIECE_BYTES = 6 << 20


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters, spare = [], 0x100
    for byte in range(256):
        if byte in printable:
            letters.append(chr(byte))
        else:
            letters.append(chr(spare))
            spare += 1
    return letters


class PairEncoder:
    """The vocabulary, merges and word pattern of a byte-level tokenizer with word ends."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model = spec["model"]
        vocab = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        end = model["end_of_word_suffix"] or ""
        self.tokens = pa.array([t for t, _ in sorted([*vocab.items(), *special.items()], key=lambda t: t[1])], pa.string())
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split["pattern"]["Regex"])
        self.special = special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + end] for c in letters], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = np.int64(len(self.tokens))
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pairs, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.left = (keys // self.size).astype(np.int32)
        self.right = (keys % self.size).astype(np.int32)

    def words(self, text: str) -> list[str]:
        """The words of a text, in composed form and lower case; special tokens stay as they are."""
        if self.cut is None or "<" not in text:
            return self.word.findall(self._normal(text))
        found = []
        for part in self.cut.split(text):
            found += [part] if part in self.special else self.word.findall(self._normal(part))
        return found

    @staticmethod
    def _normal(text: str) -> str:
        text = unicodedata.normalize("NFC", text)
        # str.lower() writes a sigma at a word's end differently; letter by letter it does not.
        return "σ".join(part.lower() for part in text.split("Σ")) if "Σ" in text else text.lower()

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of every pair; -1 where it has none."""
        keys = left * self.size + right
        at = np.searchsorted(self.pairs, keys)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == keys, self.ranks[at], -1)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and the offsets of the words."""
        raw = [w.encode() for w in words]
        ends = np.cumsum([len(w) for w in raw], dtype=np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        after = np.arange(1, len(data) + 1)
        before = np.arange(-1, len(data) - 1)
        after[ends - 1] = -1
        before[np.append(0, ends[:-1])] = -1
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Files positions under the rank of the pair that starts there."""
            ranks = self._ranks_of(symbols[at], symbols[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1]))
            for rank, part in zip(ranks[starts].tolist(), np.split(at, starts[1:])):
                if rank not in places:
                    heapq.heappush(active, rank)
                places[rank].append(part)

        index(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            found = places.pop(rank)
            at = np.unique(np.concatenate(found))
            at = at[(symbols[at] == self.left[rank]) & (after[at] >= 0)]
            at = at[symbols[after[at]] == self.right[rank]]
            if self.left[rank] == self.right[rank] and len(at) > 1:
                # In a run of equal symbols, every other pair overlaps the one before it.
                new_run = np.append(True, at[1:] != after[at[:-1]])
                start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            follows = after[gone]
            symbols[at] = self.merged[rank]
            symbols[gone] = -1
            after[at] = follows
            inner = follows >= 0
            before[follows[inner]] = at[inner]
            ahead = before[at]
            index(np.concatenate((at[inner], ahead[ahead >= 0])))
        stays = symbols >= 0
        counts = np.append(0, np.cumsum(stays))
        return symbols[stays], counts[np.append(0, ends)]

    def encode_texts(self, texts: list[str]) -> pa.Array:
        """The token ids of every text, as a list column."""
        known: dict[str, int] = defaultdict(lambda: len(known))
        rows = [np.fromiter(map(known.__getitem__, self.words(t)), np.int64) for t in texts]
        plain = [w for w in known if w not in self.special]
        ids, offsets = self.encode(plain) if plain else (np.zeros(0, np.int32), np.zeros(1, np.int64))
        if len(plain) < len(known):
            # Special tokens are one id each.
            own = {w: ids[a:b] for w, a, b in zip(plain, offsets[:-1], offsets[1:])} | {w: np.array([i], np.int32) for w, i in self.special.items()}
            parts = [own[w] for w in known]
            ids, offsets = np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))
        words = np.concatenate([*rows, np.zeros(0, np.int64)])
        sizes = np.diff(offsets)[words]
        until = np.append(0, np.cumsum(sizes))
        take = np.arange(until[-1]) + np.repeat(offsets[words] - until[:-1], sizes)
        ends = until[np.append(0, np.cumsum([len(r) for r in rows], dtype=np.int64))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[take], pa.int32()))

    def decode_lists(self, ids: pa.Array) -> pa.Array:
        """The tokens of every list, joined by a space."""
        ids = ids.fill_null([]) if ids.null_count else ids
        offsets = pc.subtract(ids.offsets, ids.offsets[0]) if len(ids) else pa.array([0], pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.tokens.take(ids.flatten())), " ")


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> PairEncoder:
    """The encoder for a tokenizer file's content, built once per process."""
    return PairEncoder(tokenizer)


def default_tokenizer() -> str:
    """The word-end vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_column(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds ``ids``, the token ids of ``text``, by the tokenizer file content ``tokenizer``.

    Text is encoded whole, without added start and end tokens; the strings of
    special tokens in a text become these tokens.  A NULL or empty text has no
    ids.  A column already named like ``ids`` is replaced.  An empty table gives
    an empty result.
    """
    df = df.drop(ids)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text)
            for start, end in pieces(texts, PIECE_BYTES):
                lists = encoder(tokenizer).encode_texts(texts.slice(start, end - start).fill_null("").to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns, lists], [*batch.schema.names, ids])

    return df.mapInArrow(encode, df.withColumn(ids, F.array().cast("array<int>")).schema)


def decode_column(df: DataFrame, tokenizer: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replaces the token ids by ``decoded``: the tokens with their word-end marks, joined by spaces."""
    names = [c for c in df.columns if c not in (ids, decoded)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, len(batch) * PIECE_BYTES // max(1, 8 * len(batch.column(ids).flatten())))
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                yield pa.RecordBatch.from_arrays([*part.select(names).columns, encoder(tokenizer).decode_lists(part.column(ids))], [*names, decoded])

    return df.mapInArrow(decode, df.select(*names, F.lit("").alias(decoded)).schema)


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of the decoded text."""
    tokenizer = read_tokenizer(tokenizer_path or default_tokenizer())
    encoded = encode_column(load_table(spark, base_dir, "documents").select("doc_id", "text"), tokenizer)
    counted = encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        "ids",
    )
    return decode_column(counted, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
