"""Passages copied between made-up documents are found and cut out; other text stays."""

import random

import numpy as np

from qualitygate.llm.chunk_dedup import _GEAR, drop_passages, gear_hashes, repeated_passages

RNG = random.Random(3)
WORDS = ["".join(RNG.choice("etaoinshrdlué") for _ in range(RNG.randint(2, 9))) for _ in range(4000)]


def words(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def test_gear_hash_matches_the_rolling_form():
    data = np.random.default_rng(1).integers(0, 256, 300).astype(np.uint8)
    rolling, expected = 0, []
    for byte in data:
        rolling = ((rolling << 1) + int(_GEAR[byte])) & 0xFFFFFFFF
        expected.append(rolling & 0xFFFF)
    assert (gear_hashes(data) & 0xFFFF).tolist() == expected


def test_copied_passages_are_found_wherever_they_stand(spark):
    rows, holders = [], {}
    for i in range(60):
        passage = words(60)
        for _ in range(2):
            holders[len(rows)] = passage
            rows.append((len(rows), f"{words(RNG.randint(0, 90))} {passage} {words(RNG.randint(0, 90))}"))
    rows += [(len(rows) + i, words(200)) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    passages = repeated_passages(df).cache()
    found = {r.doc_id for r in passages.collect()}
    assert found <= set(holders) and len(found) >= 0.97 * len(holders)
    left, given = {r.doc_id: r.text for r in drop_passages(df, passages).collect()}, dict(rows)
    assert all(left[i] == given[i] for i in given if i % 2 == 0 or i not in found)
    shorter = [i for i in found if i % 2]
    assert all(len(given[i]) - len(left[i]) > 80 for i in shorter)
    passages.unpersist()


def test_overlapping_passages_stay_in_one_document(spark):
    text = words(120).split()
    head, tail = " ".join(text[:70]), " ".join(text[80:])
    rows = [(3, f"{words(30)} {head} {words(30)}"), (7, f"{words(30)} {' '.join(text)} {words(30)}"), (9, f"{words(30)} {' '.join(text[50:])} {words(30)}")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in drop_passages(df, repeated_passages(df)).collect()}
    assert head in left[3] and tail in left[7]
    assert head not in left[7] and tail not in left[9]


def test_odd_rows(spark):
    text = words(100)
    rows = [(1, text), (1, text), (None, text), (2, None), (3, ""), (4, "a" * 100_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeated_passages(df).count() == 0
    assert repeated_passages(df.limit(0)).count() == 0
    again = spark.createDataFrame([*rows, (5, text)], "doc_id long, text string")
    assert {(r.doc_id, r.kept) for r in repeated_passages(again).collect()} == {(1, True), (5, False)}


def test_texts_that_share_an_id_stay_whole(spark):
    """Made-up passages, one of them cutting through a letter of the other text with its id."""
    rows = [(1, "abcdef"), (1, "\u00e9\u00e9\u00e9"), (2, "abcdef"), (2, "abcdef"), (3, None), (None, "abc")]
    passages = spark.createDataFrame([(1, 1, 2, False), (2, 1, 2, False), (3, 0, 1, False)], "doc_id long, start long, length long, kept boolean")
    found = drop_passages(spark.createDataFrame(rows, "doc_id long, text string"), passages).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in found) == sorted(
        [("1", "abcdef"), ("1", "\u00e9\u00e9\u00e9"), ("2", "adef"), ("2", "adef"), ("3", "None"), ("None", "abc")]
    )
