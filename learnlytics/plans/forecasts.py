"""Forecasts of daily enrollments by course, with a back-test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.time import date_lit, utc_date
from learnlytics.plans.models import write_metrics
from learnlytics.session import new_run_dir
from learnlytics.sources import read_table
from learnlytics.sources.sinks import cut_lineage

HORIZON = 28
BACK_TEST, FUTURE = "2026-06-03", "2026-07-01"


def demand_from(daily: DataFrame, courses: DataFrame, first_day: str, weeks: int = 12, half_life: float = 28.0) -> DataFrame:
    """(course_id, day, forecast) of the ``HORIZON`` days from ``first_day``, from the days before it.

    A course's level is its mean over the last ``weeks``, where a day counts half as much as one
    ``half_life`` days later.  Weekdays differ by the same factors for all courses, as one
    course has too few enrollments to tell.  A course without enrollments is expected to stay so.
    """
    age = F.date_diff(date_lit(first_day), "day")
    recent = daily.withColumn("age", age).filter(F.col("age").between(1, 7 * weeks))
    weight = lambda days: 0.5 ** ((days - 1) / half_life)
    all_weights = sum(weight(a) for a in range(1, 7 * weeks + 1))
    level = recent.groupBy("course_id").agg((F.sum(F.col("n") * F.pow(F.lit(0.5), (F.col("age") - 1) / half_life)) / all_weights).alias("level"))
    share = recent.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("n").alias("n")).collect()  # seven rows at most
    total = sum(r["n"] for r in share)
    factor = {r["weekday"]: 7 * r["n"] / total for r in share}
    start = dt.date.fromisoformat(first_day)
    ahead = [start + dt.timedelta(days=i) for i in range(HORIZON)]
    calendar = F.array(*(F.struct(F.lit(d).alias("day"), F.lit(factor.get(d.weekday(), 0.0)).alias("factor")) for d in ahead))
    return (courses.select("course_id").distinct().select("course_id", F.explode(calendar).alias("at")).join(level, "course_id", "left")
            .select("course_id", "at.day", (F.coalesce("level", F.lit(0.0)) * F.col("at.factor")).alias("forecast")))


def repeated_week(daily: DataFrame, first_day: str) -> DataFrame:
    """(course_id, day, repeated): the week before ``first_day``, again and again."""
    last = daily.filter(F.date_diff(date_lit(first_day), "day").between(1, 7))
    weeks = F.explode(F.sequence(F.lit(7), F.lit(HORIZON), F.lit(7)))
    return last.select("course_id", "day", F.col("n").alias("repeated"), weeks.alias("later")).select(
        "course_id", F.date_add("day", F.col("later")).alias("day"), "repeated")


def demand_forecast(enrollments: DataFrame, courses: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """(course_id, day, actual, forecast) of both periods, and the back-test's errors.

    The back-test only sees enrollments from before it.  ``actual`` is null for future days.
    """
    daily = cut_lineage(enrollments.filter(F.col("course_id").isNotNull() & F.col("enrolled_ts").isNotNull())
                        .groupBy("course_id", utc_date("enrolled_ts").alias("day")).agg(F.count("*").alias("n")))
    tested = (demand_from(daily, courses, BACK_TEST).join(daily, ["course_id", "day"], "left")
              .select("course_id", "day", F.coalesce("n", F.lit(0)).cast("long").alias("actual"), "forecast"))
    ahead = demand_from(daily, courses, FUTURE).select("course_id", "day", F.lit(None).cast("long").alias("actual"), "forecast")
    error = lambda name: F.sqrt(F.avg(F.pow(F.col("actual") - F.coalesce(name, F.lit(0)), F.lit(2)))).alias(name)
    errors = (tested.join(repeated_week(daily, BACK_TEST), ["course_id", "day"], "left").agg(error("forecast"), error("repeated")).first())
    return tested.unionByName(ahead), {"rmse": errors["forecast"] or 0.0, "repeated_week_rmse": errors["repeated"] or 0.0}


def course_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast of every course, with the back-test's errors stored as metrics."""
    rows, metrics = demand_forecast(read_table(spark, base_dir, "enrollments"), read_table(spark, base_dir, "courses"))
    write_metrics(spark, f"{new_run_dir(spark, 'course_demand_forecast')}/metrics", metrics)
    return rows
