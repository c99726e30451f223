"""Train/test splits and samples of enrollments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators.sampling import hash_split, stratified_sample
from learnlytics.sources import read_table


def learner_split(enrollments: DataFrame, test_share: float = 0.2, seed: int = 17) -> DataFrame:
    """enroll_id, learner_id, split: a fixed function of learner_id alone."""
    return enrollments.select("enroll_id", "learner_id", hash_split(enrollments, "learner_id", test_share, seed)
                              .alias("split"))


def split_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return learner_split(read_table(spark, base_dir, "enrollments"))


def course_sample(enrollments: DataFrame, fraction: float = 0.01, seed: int = 2025) -> DataFrame:
    s = stratified_sample(enrollments.select("enroll_id", "course_id"), "course_id", "enroll_id", fraction, seed)
    return s.select("enroll_id", "course_id", F.col("stratum_size").cast("bigint"))


def stratified_enrollment_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return course_sample(read_table(spark, base_dir, "enrollments"))
