"""Review text, review sentiment and sample ratio on small rows made up for the tests."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest

from learnlytics.plans import experiments, reviews
from learnlytics.sources.tables import SCHEMAS

NOW = datetime(2025, 6, 1, tzinfo=timezone.utc)


def ratings(spark, rows):
    return spark.createDataFrame([(i, learner, 1, stars, text, NOW) for i, (learner, stars, text) in enumerate(rows)],
                                 SCHEMAS["ratings"])


def test_reviews_are_normalized(spark):
    rows = ratings(spark, [(1, 5, "  Ｇｒｅａｔ\n\tCourse "), (2, 4, None), (3, 3, " \n"), (4, 1, "no")])
    got = {r["rating_id"]: (r["review_norm"], r["n_words"], r["n_chars"]) for r in reviews.normalized_reviews(rows).collect()}
    assert got == {0: ("great course", 2, 12), 3: ("no", 1, 2)}


def test_sentiment_is_learned_from_words(spark):
    texts = {5: ["clear and useful", "loved it, useful"], 1: ["boring and slow", "slow, confusing"]}
    rows = ratings(spark, [(i, stars, texts[stars][i // 2 % 2]) for i in range(200) for stars in [5 if i % 2 else 1]])
    predictions, auc = reviews.sentiment_model(rows)
    assert auc > 0.95
    assert all((r["p_positive"] > 0.5) == r["label"] for r in predictions.collect())


def test_sample_ratio(spark):
    rows = [(i, "checkout_page_v2", "control" if i < 300 else "treatment", NOW, "web") for i in range(400)]
    rows += [(1000, "checkout_page_v2", arm, NOW, None) for arm in ("control", "treatment")]  # seen in both arms
    rows += [(i, "reminder_email", ("control", "daily", "weekly")[i % 3], NOW, "ios") for i in range(30)] * 2
    got = {r["experiment"]: r for r in experiments.sample_ratio(
        spark.createDataFrame(rows, SCHEMAS["experiment_assignments"])).collect()}
    skewed, even = got["checkout_page_v2"], got["reminder_email"]
    assert (skewed["n_learners"], skewed["n_contaminated"], skewed["chi2"], skewed["dof"]) == (400, 1, 100.0, 1)
    assert skewed["srm"] and skewed["p_value"] == pytest.approx(math.erfc(math.sqrt(50)), rel=1e-6)
    assert (even["n_learners"], even["chi2"], even["p_value"], even["srm"]) == (30, 0.0, 1.0, False)
