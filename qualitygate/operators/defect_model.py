"""A learned defect score per landed line, trained on data stewards' labels.

The fixed rules see NULLs, blanks and two placeholder words.  Stewards also
flag look-alike placeholders, non-numeric numbers, padded values, impossible
experience and the placeholder id.  Each line's record becomes a vector of
such indicators (all built-in column expressions), and a logistic regression
(Spark ML, trained with distributed gradient aggregation) learns their weights
from the labelled lines.  Every line is then scored in one map-only pass.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitygate.functions.records import strip_unicode_space
from qualitygate.functions.rules import BLANK_KEYWORD, INVALID_VALUE, col
from qualitygate.operators.profile import NEAR_MISS_FORMS
from qualitygate.sources.tables import ensure_checkpoint_dir

NUMERIC_FIELDS = ("age", "salary", "experience_years", "performance_rating", "bonus")
# Youngest working age: experience beyond age minus this is impossible.
MIN_WORKING_AGE = 14
LONG_TEXT = 200


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("double")


def _number(c: Column) -> Column:
    return F.when(F.trim(c).rlike(r"^-?[0-9]+(\.[0-9]+)?$"), F.trim(c).cast("double"))


def feature_columns(fields: Sequence[str], key: str = "id") -> list[Column]:
    """Indicator features of one record, one double column each."""
    feats: list[Column] = []
    for f in fields:
        v = col(f)
        t = F.trim(v)
        feats += [
            _flag(v.isNull()).alias(f"null_{f}"),
            _flag(t == "").alias(f"blank_{f}"),
            _flag(t.isin(INVALID_VALUE, BLANK_KEYWORD)).alias(f"placeholder_{f}"),
            _flag(F.lower(strip_unicode_space(v)).isin(*NEAR_MISS_FORMS) & (t != "")).alias(f"lookalike_{f}"),
            _flag(v != strip_unicode_space(v)).alias(f"padded_{f}"),
            _flag(F.length(v) > LONG_TEXT).alias(f"long_{f}"),
        ]
        if f in NUMERIC_FIELDS:
            feats.append(_flag(v.isNotNull() & (t != "") & _number(v).isNull()).alias(f"not_numeric_{f}"))
    if "age" in fields and "experience_years" in fields:
        feats.append(
            _flag(_number(col("experience_years")) > _number(col("age")) - MIN_WORKING_AGE).alias("impossible_experience")
        )
    feats.append(_flag(col(key) == "0").alias("placeholder_key"))
    return feats


def line_records(feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One record per (src_file, line_no): the one of its first delivery."""
    first = feed.groupBy("src_file", "line_no").agg(F.min(F.struct("landed_at", *[col(f) for f in fields])).alias("__r"))
    return first.select("src_file", "line_no", *[F.col("__r").getField(f).alias(f) for f in fields])


def line_features(feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    lines = line_records(feed, fields)
    feats = lines.select("src_file", "line_no", *feature_columns(fields))
    names = [c for c in feats.columns if c not in ("src_file", "line_no")]
    return VectorAssembler(inputCols=names, outputCol="features").transform(feats).select("src_file", "line_no", "features")


def train_and_score(
    feed: DataFrame,
    reviews: DataFrame,
    fields: Sequence[str],
    holdout_every: int = 5,
    reg_param: float = 0.01,
) -> DataFrame:
    """Train on reviews whose review_id is not a multiple of ``holdout_every``; score every line.

    Returns (src_file, line_no, defect_score) with the score in [0, 1].
    """
    ensure_checkpoint_dir(feed.sparkSession)
    features = line_features(feed, fields).checkpoint()
    train = (
        reviews.where(F.col("review_id") % holdout_every != 0)
        .select("src_file", "line_no", F.col("is_defect").cast("double").alias("label"))
        .join(features, ["src_file", "line_no"], "inner")
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg_param).fit(train)
    scored = model.transform(features)
    return scored.select("src_file", "line_no", vector_to_array("probability")[1].alias("defect_score"))


def holdout_auc(scores: DataFrame, reviews: DataFrame, holdout_every: int = 5) -> float | None:
    """Area under the ROC curve of the scores on the held-out reviews (None when a class is absent)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    held = reviews.where(F.col("review_id") % holdout_every == 0).join(scores, ["src_file", "line_no"]).select(
        "defect_score", F.col("is_defect").cast("double").alias("label")
    )
    classes = held.agg(F.countDistinct("label")).first()[0]
    if classes < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="defect_score", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(held)
