"""Demand forecasts against the repeated week, and adjusted quiz difficulty against a dense solver."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlytics.plans.difficulty import adjusted_difficulty
from learnlytics.plans.forecasts import demand_forecast
from learnlytics.sources.tables import read_table
from tests.conftest import data_root


def test_forecast_beats_the_repeated_week(spark):
    base = os.path.join(data_root(), "sf0.1")
    enrollments, courses = read_table(spark, base, "enrollments"), read_table(spark, base, "courses")
    rows, metrics = demand_forecast(enrollments, courses)
    assert metrics["rmse"] <= 0.85 * metrics["repeated_week_rmse"]
    got = rows.groupBy("day").agg(F.count("*").alias("n"), F.count("actual").alias("known"), F.min("forecast").alias("low"),
                                  F.sum("actual").alias("actual")).orderBy("day").collect()
    assert [r.day for r in got] == [dt.date(2026, 6, 3) + dt.timedelta(days=i) for i in range(56)]
    assert all(r.n == courses.count() and r.low >= 0 for r in got) and [r.known > 0 for r in got] == [True] * 28 + [False] * 28
    assert sum(r.actual or 0 for r in got) == enrollments.filter("enrolled_ts >= '2026-06-03' and enrolled_ts < '2026-07-01'").count()
    # what comes after the back-test's start doesn't change its forecast
    early, _ = demand_forecast(enrollments.filter("enrolled_ts < '2026-06-03'"), courses)
    tested = lambda df: sorted((r.course_id, r.day, round(r.forecast, 9)) for r in df.filter("day < '2026-07-01'").collect())
    assert tested(early) == tested(rows)


def test_forecast_without_enrollments(spark, tiny):
    rows, _ = demand_forecast(read_table(spark, tiny, "enrollments").limit(0), read_table(spark, tiny, "courses"))
    assert rows.filter("forecast = 0").count() == 400 * 56


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_difficulty_is_the_least_squares_solution(spark, request, which):
    attempts = read_table(spark, request.getfixturevalue(which), "quiz_attempts")
    rows = attempts.filter("max_score > 0 and score between 0 and max_score").distinct().collect()
    quizzes = sorted({(r.course_id, r.quiz_no) for r in rows}, key=str)
    learners = sorted({r.learner_id for r in rows}, key=str)
    at = {q: 1 + i for i, q in enumerate(quizzes)}
    who = {l: 1 + len(quizzes) + i for i, l in enumerate(learners)}
    size = 1 + len(quizzes) + len(learners)
    normal, right = np.diag(np.append(0.0, np.ones(size - 1))), np.zeros(size)
    for r in rows:
        places = [0, at[r.course_id, r.quiz_no], who[r.learner_id]]
        normal[np.ix_(places, places)] += 1
        right[places] += r.score / r.max_score
    solved = np.linalg.solve(normal, right)
    got = {(r.course_id, r.quiz_no): r for r in adjusted_difficulty(attempts).collect()}
    assert set(got) == set(quizzes)
    for q, r in got.items():
        mine = [x for x in rows if (x.course_id, x.quiz_no) == q]
        assert r.adjusted_frac == pytest.approx(solved[0] + solved[at[q]], abs=1e-8)
        assert (r.n_attempts, r.n_learners) == (len(mine), len({x.learner_id for x in mine} - {None}))
        assert r.mean_frac == pytest.approx(np.mean([x.score / x.max_score for x in mine]))


def test_difficulty_without_attempts(spark, tiny):
    assert adjusted_difficulty(read_table(spark, tiny, "quiz_attempts").limit(0)).count() == 0
