"""Learners per course over weeks and months, from small daily summaries kept in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.time import epoch_day, in_span
from learnlytics.session import new_run_dir
from learnlytics.sources import read_table
from learnlytics.sources.sinks import read_parquet, write_table

#: Two to this power registers of a byte each: 4 KB at most for a day and course, and a standard error of 1.6 %.
SKETCH_SIZE = 12


def daily_summaries(activity: DataFrame) -> DataFrame:
    """(day, course_id, learners): a HyperLogLog sketch of each day's learners, of bounded size."""
    return (activity.filter(in_span("event_ts")).groupBy(epoch_day("event_ts").alias("day"), "course_id")
            .agg(F.hll_sketch_agg("learner_id", SKETCH_SIZE).alias("learners"))
            .withColumn("day", F.date_from_unix_date("day")))


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Approximate distinct learners per course and week (from Monday) or month.

    Sketches of several days merge into that of their union, so a learner active on several
    days counts once.  Small counts are exact.
    """
    periods = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start"))
                                  for p in ("week", "month"))))
    return (summaries.select("course_id", "learners", periods.alias("p"))
            .groupBy("p.period", "p.period_start", "course_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("learners")).alias("approx_learners"))
            .select("period", "period_start", "course_id", "approx_learners"))


def course_reach_from_daily_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the daily summaries, then work out weeks and months from that table alone."""
    path = f"{new_run_dir(spark, 'course_reach')}/daily"
    write_table(daily_summaries(read_table(spark, base_dir, "activity")), path)
    return reach_by_period(read_parquet(spark, path))
