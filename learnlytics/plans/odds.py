"""Factors that go with completing a course, each adjusted for the others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.sources import read_table

COLUMNS = "term string, n long, odds_ratio double, std_error double, lower double, upper double"


def fit_logistic(x: np.ndarray, n: np.ndarray, positive: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood coefficients and standard errors from counts per combination of terms, by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ beta))
        information = x.T @ (x * (n * p * (1 - p))[:, None])
        step = np.linalg.solve(information, x.T @ (positive - n * p))
        beta += step
        if np.abs(step).max() < 1e-10:
            return beta, np.sqrt(np.diag(np.linalg.inv(information)))
    raise ArithmeticError("the likelihood has no maximum: some term separates completed from other enrollments")


def odds_ratios(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """One row per term.  A term that no enrollment has gets n = 0 and nulls.

    The terms are 0 or 1, so Spark counts enrollments per combination, of which there are at most 36.
    """
    source = F.coalesce("source", F.lit("unknown"))
    terms = {f"level_{v}": F.col("course_level") == v for v in ("intermediate", "advanced")}
    terms |= {f"source_{v}": source == v for v in ("ad", "email", "referral", "partner", "unknown")}
    terms["paid"] = F.coalesce(F.col("list_price_usd") > 0, F.lit(False))
    cells = (enrollments.select("course_id", "source", "completed")
             .join(courses.select("course_id", "course_level", "list_price_usd"), "course_id")
             .groupBy(*[c.cast("int").alias(name) for name, c in terms.items()])
             .agg(F.count(F.lit(1)).alias("_n"), F.count_if("completed").alias("_done")).collect())
    names = ["intercept", *terms]
    table = np.array([[1, *row] for row in cells], float).reshape(-1, len(names) + 2)
    x, n, done = table[:, :-2], table[:, -2], table[:, -1]
    counts = n @ x
    used = np.flatnonzero(counts)
    rows = {name: (name, 0, None, None, None, None) for name in names}
    if len(used):
        for i, b, e in zip(used, *fit_logistic(x[:, used], n, done)):
            rows[names[i]] = (names[i], int(counts[i]), *map(float, (np.exp(b), e, np.exp(b - 1.96 * e), np.exp(b + 1.96 * e))))
    return enrollments.sparkSession.createDataFrame(list(rows.values()), COLUMNS)


def completion_odds_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    return odds_ratios(read_table(spark, base_dir, "enrollments"), read_table(spark, base_dir, "courses"))
