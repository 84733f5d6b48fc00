"""A learned defect score for every landed employee line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualitygate.operators.defect_model import train_and_score
from qualitygate.plans.common import EMPLOYEE_FIELDS, STEWARD_REVIEW, employee_feed
from qualitygate.sources.tables import load_table


def record_defect_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every distinct (src_file, line_no) for defects, learned from steward labels.

    Reviews whose review_id is a multiple of five are held out of training.
    """
    reviews = load_table(spark, sf_dir, STEWARD_REVIEW)
    return train_and_score(employee_feed(spark, sf_dir), reviews, list(EMPLOYEE_FIELDS))
