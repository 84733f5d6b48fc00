"""Exact copies against SQL, with frequent texts, missing ids and repeated rows."""

from compare import assert_same_bag

from qualitygate.llm.exact_dedup import DOCUMENT_COPIES_SQL, document_copies, drop_exact_copies, frequent_digests, mark_exact_copies


def test_document_copies_match_sql(spark, sf001):
    assert assert_same_bag(document_copies(spark, sf001), DOCUMENT_COPIES_SQL, sf001) == 200


def test_every_frequent_digest_is_found(spark):
    rows = [(i, "a" if i % 3 == 0 else "b" if i % 10 == 1 else str(i)) for i in range(3000)]
    digests = spark.createDataFrame(rows, "id long, digest string").repartition(7)
    found = {r.digest for r in frequent_digests(digests, counters=30).collect()}
    assert {"a", "b"} <= found and len(found) < 30


def test_frequent_and_rare_digests_keep_their_first_row(spark):
    rows = [(i, "a" if i % 2 else str(i // 4)) for i in range(400)] + [(None, "a"), (None, "alone")]
    marked = mark_exact_copies(spark.createDataFrame(rows, "id long, digest string"), counters=20).collect()
    assert len(marked) == len(rows)
    kept = {r.digest: r.id for r in marked if r.kept}
    assert kept["a"] == 1 and kept["alone"] is None and kept["0"] == 0
    assert {r.group_size for r in marked if r.digest == "a"} == {201}
    assert sum(r.kept for r in marked) == len({d for _, d in rows})


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a  b", "x"), (4, "a\tb", "x"), (4, "a b", "x"), (None, "a b", "x"), (5, "long " * 100_000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    kept = drop_exact_copies(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 5]
    assert drop_exact_copies(df.limit(0)).count() == 0
