"""Near-duplicate groups against all pairs of shingle sets."""

import random
from itertools import combinations

from qualitygate.llm.near_dedup import drop_near_copies, near_duplicate_groups


def brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        n = min(size, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = root(a), root(b)
            group[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in sets}


def texts(seed=5):
    """Made-up texts: families of edited copies around an original, exact copies and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    found = []
    for _ in range(25):
        original = [rng.choice(words) for _ in range(rng.randint(60, 200))]
        found.append(" ".join(original))
        for _ in range(rng.randint(0, 8)):
            copy = list(original)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            found.append(" ".join(copy).upper())
    found += ["one two", "ONE\ttwo", "one", "", None, None, " \n ", "same " * 5000]
    rng.shuffle(found)
    return list(enumerate(found))


def test_groups_match_all_pairs(spark):
    rows = texts()
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_copies_of_a_missing_original(spark):
    """Made-up copies that are all much alike, while only some pairs are near enough to be linked."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    original, rows = [rng.choice(words) for _ in range(120)], []
    for i in range(300):
        copy = list(original)
        for _ in range(3):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append((i, " ".join(copy)))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 4, 80)


def test_odd_rows_and_columns(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text, "a"), (1, text, "a"), (2, text + " end", "b"), (None, text, "c"), (None, "other words stand in this text", "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = drop_near_copies(df)
    assert kept.columns == df.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "None", "None"]
    assert drop_near_copies(df.limit(0)).count() == 0
