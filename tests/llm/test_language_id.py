"""Languages of held-out documents, and texts that have none."""

from pyspark.sql import functions as F

from qualitygate.llm.language_id import document_languages, fit_languages, identify_languages


def test_held_out_accuracy(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, sf01).where("held_out").join(truth, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert held.where("NOT accepted OR score < 0 OR score > 1").count() == 0


def test_odd_rows(spark, sf001):
    labelled = spark.read.parquet(f"{sf001}/documents.parquet").select(F.col("doc_id").alias("key"), "text", "lang")
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 !? 34", "x"), (4, "the thing " * 50_000, "x"), (5, "q8z" * 300 + " жщ" * 500, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = {r.doc_id: r for r in identify_languages(df, fit_languages(labelled)).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[4].lang_pred == "en"
    assert [found[i].accepted for i in range(1, 6)] == [False, False, False, True, False]
    assert fit_languages(labelled.where("lang = 'none'")) is None
    assert {r.lang_pred for r in identify_languages(df, None).collect()} == {"und"}
    assert identify_languages(df.limit(0), None).count() == 0
