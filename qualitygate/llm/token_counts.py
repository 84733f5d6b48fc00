"""Counts the tokens of texts by finite-state transducers compiled from a byte-level BPE tokenizer file.

Two deterministic transducers work in sequence, and every transition carries an output:

* The *splitter* reads characters and marks where the tokenizer's words start.
  It has eight states, so what a stretch of text does to it is one of a few
  functions from state to state.  A text is cut into chunks, each chunk's function
  is found without knowing its first state, and a parallel prefix scan composes
  them into the state that every chunk starts in.
* The *counter* reads the bytes of a word.  Each transition adds the change in the
  number of tokens of what was read so far; it is negative where a byte completes
  a longer token.  Its states are compiled when a text first needs them.

The counter rests on a property of byte-pair merges: a token sequence is the one that
merging gives exactly if each two neighbours, merged alone, stay as they are.  So the
last token of a prefix follows from the last tokens of shorter prefixes.  A state
keeps them for the places where a longer token could still start.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitygate.llm.bpe import byte_letters, read_tokenizer
from qualitygate.llm.words import pieces, text_buffer
from qualitygate.sources.tables import load_table

CHUNK = 64
# States of the counter that a Python worker keeps, at about 250 bytes each. Beyond them, words are counted without
# keeping states until the text piece ends; then compilation starts anew.
MAX_STATES = 1 << 18
FEW_WORDS = 8
TOKEN_LIMIT = 1024

LETTER, DIGIT, OTHER, SPACE, BLANK = range(5)
# What the splitter reads: a character's class, for white space also whether text follows, for apostrophes the suffix they open.
SHORT_SUFFIX, LONG_SUFFIX, SPACE_WITHIN, LAST_SPACE, LAST_BLANK = range(3, 8)
FIRST, SYMBOLS = 8, 16


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """The next state and whether a word starts, by state and symbol; symbols from FIRST on open a text."""
    closed, letters, digits, others, spaces, prefix, one_left, two_left = range(8)
    runs = {LETTER: letters, DIGIT: digits, OTHER: others, SPACE_WITHIN: spaces}
    following, starts = np.zeros((8, SYMBOLS), np.int64), np.ones((8, SYMBOLS), bool)
    for state in range(8):
        for symbol in range(FIRST):
            joins = state == runs.get(symbol, -1) or (state == prefix and symbol in (LETTER, DIGIT, OTHER))
            target = runs.get(symbol, {LAST_SPACE: prefix, SHORT_SUFFIX: one_left, LONG_SUFFIX: two_left}.get(symbol, closed))
            if symbol in (SHORT_SUFFIX, LONG_SUFFIX) and state in (others, prefix):
                joins, target = True, others
            if state in (one_left, two_left):
                joins, target = True, closed if state == one_left else one_left
            following[state, symbol], starts[state, symbol] = target, not joins
    following[:, FIRST:], starts[:, FIRST:] = following[closed, :FIRST], True
    return following, starts


def _functions(following: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All state functions that symbols compose to, their products (first, then second), and each symbol's; 0 is the identity."""
    known = {tuple(range(len(following))): 0}
    symbols = [known.setdefault(tuple(column), len(known)) for column in following.T.tolist()]
    listed, products = list(known), []
    for first in listed:
        for symbol in following.T.tolist():
            then = tuple(symbol[s] for s in first)
            if then not in known:
                known[then] = len(known)
                listed.append(then)
    for first in listed:
        products.append([known[tuple(second[s] for s in first)] for second in listed])
    return np.array(listed), np.array(products), np.array([*symbols, 0])


FOLLOWING, STARTS = _splitter()
FUNCTIONS, PRODUCTS, SYMBOL_FUNCTIONS = _functions(FOLLOWING)


def word_starts(symbols: np.ndarray) -> np.ndarray:
    """Whether a word starts at each character."""
    chunks = -(-len(symbols) // CHUNK)
    padded = np.full(chunks * CHUNK, SYMBOLS, np.uint8)
    padded[: len(symbols)] = symbols
    columns = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)
    maps = np.zeros(chunks, np.int64)
    for column in columns:
        maps = PRODUCTS[maps, SYMBOL_FUNCTIONS[column]]
    reach = 1
    while reach < chunks:
        maps[reach:] = PRODUCTS[maps[:-reach], maps[reach:]]
        reach *= 2
    state = np.append(0, FUNCTIONS[maps[:-1], 0]) if chunks else maps
    found = np.zeros((CHUNK, chunks), bool)
    following, starts = np.column_stack((FOLLOWING, np.arange(len(FOLLOWING)))), np.column_stack((STARTS, np.zeros(len(STARTS), bool)))
    for k, column in enumerate(columns):
        found[k] = starts[state, column]
        state = following[state, column]
    return found.T.reshape(-1)[: len(symbols)]


def character_classes() -> list[tuple[int, int]]:
    """(first character, class) of every stretch of Unicode, as the tokenizers library's own patterns see it."""
    from tokenizers import Regex
    from tokenizers.normalizers import Replace

    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for others, kind in ((r"\P{L}+", LETTER), (r"\P{N}+", DIGIT), (r"\S+", SPACE)):
        kept = Replace(Regex(others), "").normalize_str(everything)
        classes[np.frombuffer(kept.encode("utf-32-le"), np.uint32)] = kind
    classes[0x20] = BLANK
    cuts = np.flatnonzero(np.append(True, classes[1:] != classes[:-1]))
    return list(zip(cuts.tolist(), classes[cuts].tolist()))


class TokenCounter:
    """Both transducers for one tokenizer file's content."""

    def __init__(self, tokenizer: str, classes: tuple[tuple[int, int], ...], max_states: int = MAX_STATES):
        spec = json.loads(tokenizer)
        vocab, merges = spec["model"]["vocab"], [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        special = [t["content"].encode() for t in spec["added_tokens"]]
        self.special = re.compile(b"|".join(re.escape(s) for s in sorted(special, key=len, reverse=True))) if special else None
        firsts, kinds = zip(*classes)
        self.classes = np.repeat(np.array(kinds, np.uint8), np.diff([*firsts, 0x110000]))
        letters = byte_letters()
        byte_of = {letter: byte for byte, letter in enumerate(letters)}
        self.ranks = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        self.single = [vocab[letter] for letter in letters]
        # The tree of all tokens: (node, byte) to node, the token that ends at a node, and whether longer ones follow.
        self.children: dict[int, int] = {}
        self.token, self.longer, self.bytes = [-1], [True], {}
        for text, token in vocab.items():
            node = 0
            self.bytes[token] = raw = bytes(byte_of[c] for c in text)
            for byte in raw:
                self.longer[node] = True
                node = self.children.setdefault(node << 8 | byte, len(self.token))
                if node == len(self.token):
                    self.token.append(-1)
                    self.longer.append(False)
            self.token[node] = token
        self.max_states = max_states
        self.fits = lru_cache(maxsize=1 << 18)(self._fits)
        self.reset()

    def reset(self) -> None:
        """Forgets all states but the first and the one that counted words stay in."""
        # A state lists, for every start of a possible longer token, its node, the token before it and the tokens since.
        self.states = [array("i", (0, -1, 0)).tobytes(), b""]
        self.places = {state: i for i, state in enumerate(self.states)}
        # Transitions in an open hash table: state and byte, next state and change. A state has two of them on average.
        self.size = 0
        self.keys, self.moves = np.full(1 << 16, -1, np.int64), np.zeros(1 << 16, np.int64)

    def _slots(self, places: np.ndarray) -> np.ndarray:
        """Where each state and byte is in the hash table, or the free slot that it would take."""
        last = len(self.keys) - 1
        slots = (places * 0x9E3779B1 >> 12) & last
        open_ = np.flatnonzero((self.keys[slots] != places) & (self.keys[slots] >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & last
            found = self.keys[slots[open_]]
            open_ = open_[(found != places[open_]) & (found >= 0)]
        return slots

    def _keep(self, place: int, move: int) -> None:
        if 2 * self.size > len(self.keys):
            used = self.keys >= 0
            keys, moves = self.keys[used], self.moves[used]
            self.keys, self.moves, self.size = np.full(2 * len(self.keys), -1, np.int64), np.zeros(2 * len(self.keys), np.int64), 0
            for old in zip(keys.tolist(), moves.tolist()):
                self._keep(*old)
        slot = (place * 0x9E3779B1 >> 12) & (len(self.keys) - 1)
        while self.keys[slot] >= 0:
            slot = (slot + 1) & (len(self.keys) - 1)
        self.keys[slot], self.moves[slot] = place, move
        self.size += 1

    def _fits(self, before: int, token: int) -> bool:
        """Whether two neighbouring tokens stay as they are when their bytes are merged; ``before`` is -1 at a word's start."""
        expected = [token] if before < 0 else [before, token]
        symbols = [self.single[b] for t in expected for b in self.bytes[t]]
        while len(symbols) > 1:
            found = [(self.ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in self.ranks]
            if not found:
                break
            (_, merged), at = min(found)
            symbols[at : at + 2] = [merged]
        return symbols == expected

    def _step(self, state: bytes, byte: int) -> tuple[bytes, int]:
        """The state after one more byte and the change in the number of tokens."""
        own = iter(array("i", state))
        reached = [(self.children.get(node << 8 | byte, -1), before, since) for node, before, since in zip(own, own, own)]
        reached = [part for part in reached if part[0] >= 0]
        ends = ((self.token[node], before, since) for node, before, since in reached if self.token[node] >= 0)
        last, change = next((token, 1 - since) for token, before, since in ends if self.fits(before, token))
        after = array("i")
        for node, before, since in reached:
            if self.longer[node]:
                after.extend((node, before, since + change))
        after.extend((0, last, 0))
        return after.tobytes(), change

    def _compile(self, place: int) -> None:
        """Adds the transition of ``place`` (state and byte), if its target is known or may be kept."""
        state, change = self._step(self.states[place >> 8], place & 255)
        if state not in self.places:
            if len(self.states) == self.max_states:
                return
            self.places[state] = len(self.states)
            self.states.append(state)
        self._keep(place, self.places[state] << 9 | change + 256)

    def _finish(self, state: int, rest: bytes) -> int:
        """The change in the number of tokens over the rest of a word, without keeping states."""
        at, total = self.states[state], 0
        for byte in rest:
            at, change = self._step(at, byte)
            total += change
        return total

    def count_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of tokens of every word; all words take a step at once, longest first."""
        if len(self.states) == self.max_states:
            self.reset()
        order = np.argsort(starts - ends, kind="stable")
        first, last, shortness = starts[order], ends[order], (starts - ends)[order]
        state, total = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        finished, k = 1, 0
        while len(going := np.flatnonzero(state[: int(np.searchsorted(shortness, -k))] != finished)):
            place = state[going] << 8 | data[first[going] + k]
            slots = self._slots(place)
            if (self.keys[slots] < 0).any():
                for missing in np.unique(place[self.keys[slots] < 0]).tolist():
                    self._compile(missing)
                slots = self._slots(place)
            # The last few long words are quicker one by one.
            alone = (self.keys[slots] < 0) | (len(going) < FEW_WORDS)
            for i in going[alone].tolist():
                total[i] += self._finish(state[i], data[first[i] + k : last[i]].tobytes())
                state[i] = finished
            going, move = going[~alone], self.moves[slots[~alone]]
            state[going] = move >> 9
            total[going] += (move & 511) - 256
            k += 1
        counts = np.empty_like(total)
        counts[order] = total
        return counts

    def _segments(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text without special tokens: its bytes, the starts of its parts, the part's text, and the special tokens by text."""
        texts, specials = np.arange(len(offsets) - 1), np.zeros(len(offsets) - 1, np.int64)
        if self.special is None or not self.special.search(raw := data.tobytes()):
            return data, offsets[:-1], texts, specials
        parts, owners = [], []
        for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            own = self.special.split(raw[start:end])
            specials[i] = len(own) - 1
            parts += own
            owners += [i] * len(own)
        return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])[:-1], np.array(owners), specials

    def _symbols(self, data: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """What the splitter reads; ``opens`` marks characters that start a part."""
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        symbols = self.classes[points]
        after = np.append(points[1:], 0)
        after[np.append(opens[1:], True)] = 0
        second = np.append(after[1:], 0)
        second[after == 0] = 0
        followed = (after != 0) & (self.classes[after] < SPACE) | (after == 0) & np.append(~opens[1:], False)
        white = symbols >= SPACE
        symbols[white] = np.where(followed, np.where(symbols == BLANK, LAST_SPACE, LAST_BLANK), SPACE_WITHIN)[white]
        quotes = np.flatnonzero(points == ord("'"))
        pairs = after[quotes].astype(np.int64) << 32 | second[quotes]
        symbols[quotes[np.isin(after[quotes], [*map(ord, "stmd")])]] = SHORT_SUFFIX
        symbols[quotes[np.isin(pairs, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG_SUFFIX
        return symbols + FIRST * opens.astype(np.uint8)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of every text."""
        data, starts, owners, totals = self._segments(*text_buffer(texts))
        if not len(data):
            return totals
        lead = np.flatnonzero(data & 0xC0 != 0x80)
        filled = np.append(starts[1:], len(data)) > starts
        starts, owners = starts[filled], owners[filled]
        opens = np.zeros(len(data), bool)
        opens[starts] = True
        words = lead[word_starts(self._symbols(data, opens[lead]))]
        counts = self.count_words(data, words, np.append(words[1:], len(data)))
        np.add.at(totals, owners, np.add.reduceat(counts, np.searchsorted(words, starts)))
        return totals


@lru_cache(maxsize=2)
def _counter(tokenizer: str, classes: tuple[tuple[int, int], ...]) -> TokenCounter:
    """Built once per Python worker."""
    return TokenCounter(tokenizer, classes)


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Adds ``count``, the number of tokens of ``text``, by the byte-level tokenizer file content ``tokenizer``.

    Texts are counted whole, without added start and end tokens; a special token's
    string in a text is one token.  A NULL or empty text has none.  A column already
    named like ``count`` is replaced.  An empty table gives an empty result.
    """
    df = df.drop(count)
    classes = tuple(character_classes())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pieces(batch.column(text)):
                part = batch.slice(start, end - start)
                counts = _counter(tokenizer, classes).count(part.column(text))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counts, pa.int64())], [*batch.schema.names, count])

    return df.mapInArrow(add, df.withColumn(count, F.lit(0).cast("long")).schema)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    tokenizer = read_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counted = count_tokens(load_table(spark, base_dir, "documents").select("doc_id", "text"), tokenizer)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
