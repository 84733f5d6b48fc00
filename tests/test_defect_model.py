"""The learned defect score ranks held-out steward labels well."""

from pyspark.sql import functions as F

from qualitygate.operators.defect_model import holdout_auc, train_and_score
from qualitygate.plans.model_queries import record_defect_model
from qualitygate.sources.tables import load_table


def test_scores_every_line_in_unit_interval(spark, sf01):
    scores = record_defect_model(spark, sf01)
    feed = load_table(spark, sf01, "employee_feed")
    assert scores.count() == feed.select("src_file", "line_no").distinct().count()
    bounds = scores.agg(F.min("defect_score"), F.max("defect_score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_heldout_auc_at_least_080(spark, sf01):
    reviews = load_table(spark, sf01, "steward_review")
    scores = record_defect_model(spark, sf01)
    auc = holdout_auc(scores, reviews)
    assert auc is not None and auc >= 0.80


def test_model_learns_made_up_defects(spark):
    # Made-up lines: defective ones carry a placeholder name, clean ones a plain name.
    rows, reviews = [], []
    for i in range(200):
        bad = i % 2 == 0
        rows.append((str(1000 + i), "NO_VALUE" if bad else f"Person {i}", "40", "3000", "Sales", "5", "3.1",
                     "Town", "Master", "100", "f.csv", i + 2, "2026-01-01"))
        reviews.append((i + 1, "f.csv", i + 2, 1 if bad else 0))
    feed = spark.createDataFrame(
        rows,
        "id string, name string, age string, salary string, department string, experience_years string, "
        "performance_rating string, location string, education string, bonus string, src_file string, "
        "line_no int, landed_at string",
    ).withColumn("landed_at", F.to_timestamp("landed_at"))
    rv = spark.createDataFrame(reviews, "review_id long, src_file string, line_no int, is_defect int")
    fields = feed.columns[:10]
    scores = train_and_score(feed, rv, fields)
    assert holdout_auc(scores, rv) > 0.95
