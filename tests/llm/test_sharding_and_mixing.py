"""Shards hold the corpus's mixture; mixtures meet their weights."""

from collections import Counter, defaultdict

from qualitygate.llm.mixing import mix_to_weights
from qualitygate.llm.sharding import interleaved_shards


def test_every_shard_has_the_mixture(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 7}") for i in range(3010)]
    rows += [(None, None), (5, None), (5, None)]
    df = spark.createDataFrame(rows, "id long, source string")
    placed = interleaved_shards(df, "source", ["id"], shards=11, buckets=64).collect()
    assert Counter((r.id, r.source) for r in placed) == Counter(rows)
    slots, mixture = defaultdict(list), Counter()
    for row in placed:
        slots[row.shard].append(row.slot)
        mixture[row.shard, row.source] += 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(abs(mixture[s, "big"] - 2006 / 11) <= 1.5 for s in range(11))
    assert interleaved_shards(df.limit(0), "source", ["id"], shards=11).count() == 0


def mixed(spark, sizes, weights, **options):
    """Tokens drawn from each (domain, lang), with ``sizes`` tokens in rows of 10."""
    rows = [(i, d, lang, 10) for (d, lang), n in sizes.items() for i in range(n // 10)]
    df = spark.createDataFrame(rows, "id long, domain string, lang string, tokens long")
    drawn = mix_to_weights(df, ["domain", "lang"], "tokens", ["id"], weights, **options).collect()
    found = Counter()
    for row in drawn:
        found[row.domain, row.lang] += row.tokens
    return found, drawn


def test_siblings_take_a_shortage_before_other_branches(spark):
    sizes = {("web", "en"): 8000, ("web", "fr"): 500, ("book", "en"): 8000, ("book", None): 8000}
    weights = {("web",): 3, ("book",): 1, ("book", None): 3}
    found, _ = mixed(spark, sizes, weights, share=8000 / 24500)
    # The web's part is 6000; French gives all it has and English the rest.
    assert found == {("web", "en"): 5500, ("web", "fr"): 500, ("book", "en"): 500, ("book", None): 1500}


def test_ancestors_take_what_siblings_cannot(spark):
    found, drawn = mixed(spark, {("web", "en"): 1000, ("web", "fr"): 500, ("book", "en"): 9000}, {}, share=8000 / 10500, epochs=2)
    assert found == {("web", "en"): 2000, ("web", "fr"): 1000, ("book", "en"): 5000}
    again = Counter((r.domain, r.lang, r.id, r.epoch) for r in drawn)
    assert max(again.values()) == 1 and {r.epoch for r in drawn} == {0, 1}


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, None, None), (2, "a", "b", 0), (3, "a", "b", 7)], "id long, domain string, epoch string, tokens long")
    assert mix_to_weights(df, ["domain", "epoch"], "tokens", ["id"], {}).count() == 3
    assert mix_to_weights(df.limit(0), ["domain", "epoch"], "tokens", ["id"], {}).count() == 0


def test_columns_named_like_the_result_are_replaced(spark):
    df = spark.createDataFrame([(i, "a", "old", "old") for i in range(9)], "doc_id long, source string, shard string, slot string")
    found = interleaved_shards(df, "source", ["doc_id"], 3)
    assert found.columns == ["doc_id", "source", "shard", "slot"]
    assert sorted((r.shard, r.slot) for r in found.collect()) == [(a, b) for a in range(3) for b in range(3)]
