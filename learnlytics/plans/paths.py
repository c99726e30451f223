"""Sequences of courses that many learners take in the same order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.sources import read_table
from learnlytics.sources.sinks import cut_lineage


def common_paths(enrollments: DataFrame, min_learners: int = 3, one_in: int = 500) -> DataFrame:
    """Paths of two or more courses that at least ``min_learners`` learners follow, and one in ``one_in`` of all.

    Each course of a path was started strictly later than the one before.  ``next_share`` is
    the share who follow the whole path among those who follow it up to the last course.

    Common paths grow by one course at a time, and only by steps between two courses that are
    common themselves.  A learner starts each course once, so has no more steps than the
    catalogue has pairs, and follows a path in one way only.
    """
    starts = cut_lineage(enrollments.dropna(subset=["learner_id", "course_id", "enrolled_ts"])
                         .groupBy("learner_id", "course_id").agg(F.min("enrolled_ts").alias("at")))
    least = max(min_learners, -(-starts.select("learner_id").distinct().count() // one_in))
    common = lambda rows, *keys: rows.groupBy(*keys).agg(F.count("*").alias("n_learners")).filter(F.col("n_learners") >= least)

    before = starts.select("learner_id", F.col("course_id").alias("last"), F.col("at").alias("earlier"))
    steps = before.join(starts, "learner_id").filter("earlier < at").select("learner_id", "last", "course_id")
    pair = ["last", "course_id"]
    steps = cut_lineage(steps.join(common(steps, *pair).select(*pair), pair))
    rows = (starts.join(common(starts, "course_id"), "course_id")
            .select("learner_id", F.col("course_id").cast("string").alias("path"), F.col("course_id").alias("last"), "n_learners"))
    found = []
    while not found or not found[-1].isEmpty():
        grown = cut_lineage(rows.join(steps, ["learner_id", "last"]).select(
            "learner_id", F.concat_ws(">", "path", "course_id").alias("path"), F.col("course_id").alias("last"),
            F.col("n_learners").alias("n_start")))
        found.append(cut_lineage(common(grown, "path", "n_start").withColumn("n_courses", F.lit(len(found) + 2))))
        rows = grown.drop("n_start").join(found[-1].select("path", "n_learners"), "path")
    return reduce(DataFrame.union, found).select("path", "n_courses", "n_learners",
                                                 (F.col("n_learners") / F.col("n_start")).alias("next_share"))


def common_course_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return common_paths(read_table(spark, base_dir, "enrollments"))
