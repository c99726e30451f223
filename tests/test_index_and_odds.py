"""The forum index and the odds ratios against direct calculations on small rows made up for the tests."""

from __future__ import annotations

import math

import pytest

from learnlytics.plans import forum_index, odds


def test_search_index(spark):
    posts = spark.createDataFrame([(1, "Ｈｅｌｐ", "<b>help</b> me&nbsp;now"), (2, None, "me"), (3, None, None)],
                                  "post_id long, title string, body string")
    got = {(r["term"], r["post_id"]): r for r in forum_index.search_index(posts).collect()}
    assert {k: (r["tf"], r["n_posts"]) for k, r in got.items()} == {
        ("help", 1): (2, 1), ("me", 1): (1, 2), ("now", 1): (1, 1), ("me", 2): (1, 2)}
    expected = math.log(1 + 1.5 / 1.5) * 2.2 * 2 / (2 + 1.2 * (0.25 + 0.75 * 4 / 2.5))
    assert got["help", 1]["weight"] == pytest.approx(expected)


def test_odds_ratio_of_one_factor(spark):
    counts = {(1, True): 30, (1, False): 10, (2, True): 20, (2, False): 40}  # course 1 is paid, course 2 free
    enrollments = spark.createDataFrame([(c, "organic", done) for (c, done), n in counts.items() for _ in range(n)],
                                        "course_id long, source string, completed boolean")
    courses = spark.createDataFrame([(1, "intro", 9.0), (2, "intro", 0.0)],
                                    "course_id long, course_level string, list_price_usd double")
    got = {r["term"]: r for r in odds.odds_ratios(enrollments, courses).collect()}
    assert len(got) == 9 and got["intercept"]["n"] == 100 and got["source_ad"]["odds_ratio"] is None
    assert got["paid"]["odds_ratio"] == pytest.approx(30 * 40 / (10 * 20))
    assert got["paid"]["std_error"] == pytest.approx(math.sqrt(1 / 30 + 1 / 10 + 1 / 20 + 1 / 40))
