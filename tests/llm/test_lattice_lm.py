"""The lattice against plain recursion, and document scores against plain counting."""

import json
import math
import re
from collections import Counter

import numpy as np

from qualitygate.llm.lattice_lm import Lattice, _piece_hash, fit_lattice, score_documents, vocabulary_pieces

PIECES = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"ca"]


def by_recursion(lattice, word):
    total = [1.0] + [0.0] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(end):
            place = lattice.table.find(np.array([_piece_hash(word[start:end])]))[0]
            if place >= 0:
                total[end] += total[start] * math.exp(lattice.scores[place]) * (1 - lattice.stop)
    return total[-1] * lattice.stop / (1 - lattice.stop)


def test_all_segmentations_count():
    lattice = Lattice.from_pieces(PIECES)
    words = [b"abcabc", b"a", b"cab", b"bbb"]
    found = lattice.log_probabilities(np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words]))
    assert np.allclose(np.exp(found), [by_recursion(lattice, w) for w in words])


def test_long_pieces_count():
    vocabulary = {"international</w>": 0, "<|endoftext|>": 1}
    tokenizer = {"added_tokens": [{"content": "<|endoftext|>", "special": True}], "model": {"end_of_word_suffix": "</w>", "vocab": vocabulary}}
    pieces = vocabulary_pieces(json.dumps(tokenizer))
    assert b"international" in pieces and b"<|endoftext|>" not in pieces
    lattice, word = Lattice.from_pieces(pieces), b"internationally"
    found = lattice.log_probabilities(np.frombuffer(word, np.uint8), np.array([len(word)]))
    assert np.allclose(np.exp(found), by_recursion(lattice, word), atol=0)


def test_counts_and_scores(spark):
    texts = {1: "The cat\tthe CAT", 2: "a cat " * 40, 3: None, 4: "", 5: "unseen cat", 6: "b" * 20_000}
    rows = [(i, t, i not in (5, 6), "en" if i < 3 else None) for i, t in texts.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, group string")
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in texts.items()}
    seen = Counter(w for i, t in tokens.items() if i not in (5, 6) for w in t)
    total, kinds = sum(seen.values()), len(seen)
    pieces = [bytes([b]) for b in range(256)] + PIECES[3:]
    for row in score_documents(df, pieces).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert math.isclose(row.base_score, sum(math.log10((seen[w] + 1) / (total + kinds + 1)) for w in own), rel_tol=1e-9)
        assert -1e6 < row.score <= 0
    assert score_documents(df.limit(0), pieces).count() == 0
    assert score_documents(df.withColumn("learn", df.learn & False), pieces).count() == 6


def test_scores_match_a_plain_model(spark):
    """Without groups, a text's score is the sum over its words; unseen words cost more the longer they are."""
    texts = {1: "abc ab abc", 2: "abc ca b", 3: "abc unseen", 4: "q" * 300, 5: "q" * 3000}
    df = spark.createDataFrame([(i, t, i < 3, None) for i, t in texts.items()], "doc_id long, text string, learn boolean, group string")
    pieces = [bytes([b]) for b in range(256)] + PIECES[3:]
    found = {r.doc_id: r.score for r in score_documents(df, pieces).collect()}
    seen = Counter(w for i in (1, 2) for w in texts[i].split())
    once, twice = (sum(c == n for c in seen.values()) for n in (1, 2))
    discount = once / (once + 2 * twice) if twice else 0.5
    tokens = sum(seen.values()) + 2
    words = spark.createDataFrame([(bytearray(w.encode()),) for w in seen], "word binary")
    lattice = fit_lattice(words, pieces)

    def plain(word):
        spelled = np.frombuffer(word.encode(), np.uint8)
        subwords = lattice.log_probabilities(spelled, np.array([len(spelled)]))[0] + math.log(discount * len(seen) / tokens)
        return max(subwords, math.log(math.exp(subwords) + max(seen[word] - discount, 0) / tokens) if seen[word] else subwords) / math.log(10)

    for i, text in texts.items():
        assert math.isclose(found[i], sum(map(plain, text.split())) + math.log10(2 / tokens), rel_tol=1e-9)
    assert found[5] < found[4] - 1000


def test_every_group_counts_for_frequent_and_rare_words(spark):
    """Twenty made-up languages; the last has the fewest texts."""
    rows = [(100 * g + i, " ".join(f"w{g}x{k}" for k in range(12)), True, f"l{g:02}") for g in range(20) for i in range(22 - g)]
    rows.append((9999, " ".join(f"w19x{k}" for k in range(12)), False, None))
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, group string")
    pieces = [bytes([b]) for b in range(256)]

    def score(documents, **options):
        return score_documents(documents, pieces, **options).where("doc_id = 9999").first().score

    grouped = score(df)
    assert grouped > score(df.withColumn("group", df.group.substr(1, 0))) + 5
    assert math.isclose(grouped, score(df, frequent=1), rel_tol=1e-9)
