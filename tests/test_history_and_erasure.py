"""Histories as of a moment, and the erasure of deleted learners."""

from __future__ import annotations

import random

import pytest

from learnlytics.operators.history import totals_before
from learnlytics.plans import erasure, start_features
from learnlytics.sources.sinks import read_parquet
from learnlytics.sources.tables import table_path
from tests.oracle import assert_same


def test_totals_before_equal_a_scan_of_all_changes(spark):
    rng, day = random.Random(4), 86_400_000_000
    moment = lambda: rng.choice([-day - 1, -1, 0, 1, day - 1, day, day + 5, 9 * day])
    changes = [(rng.choice([1, 1, 1, 2, None]), rng.choice([moment(), None]), rng.choice([1, -1, None]), rng.randint(0, 99)) for _ in range(200)]
    moments = [(k, moment()) for k in (1, 2, 3, None) for _ in range(6)]
    got = totals_before(spark.createDataFrame(changes, "k long, at long, n long, top long"),
                        spark.createDataFrame(moments, "k long, at long"), "k", ["n"], ["top"]).collect()
    assert sorted((r.k, r["at"]) for r in got) == sorted({m for m in moments if m[0]})
    for r in got:
        seen = [c for c in changes if c[0] == r.k and c[1] is not None and c[1] < r["at"]]
        added = [c[2] for c in seen if c[2] is not None]
        assert r.n == (sum(added) if added else None) and r.top == max((c[3] for c in seen), default=None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_features_at_start_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(start_features.enrollment_features_at_start(spark, base), start_features.ENROLLMENT_FEATURES_AT_START_SQL, base)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_erasure_report_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(erasure.erase_deleted_learners(spark, base), erasure.ERASE_DELETED_LEARNERS_SQL, base)


def test_erasure_keeps_all_other_rows(spark, tmp_path):
    changes = [(1, 2, "delete"), (1, 1, "insert"), (2, 1, "delete"), (2, 2, "insert"), (1, 2, "delete"), (None, 1, "delete")]
    posts = [(1, "a"), (2, "b"), (2, "b"), (None, "c"), (1, "a")]
    tables = {"profile_changes": spark.createDataFrame(changes, "learner_id long, seq long, op string"),
              "forum_posts": spark.createDataFrame(posts, "learner_id long, extra string")}
    got = {r.table_name: tuple(r[1:]) for r in erasure.erase(tables, f"{tmp_path}/first").collect()}
    assert got == {"profile_changes": (6, 3, 1), "forum_posts": (5, 2, 1)}
    written = {name: read_parquet(spark, table_path(f"{tmp_path}/first", name)) for name in tables}
    assert sorted(map(str, written["forum_posts"].collect())) == sorted(map(str, tables["forum_posts"].filter("extra <> 'a'").collect()))
    assert not any(r.n_removed for r in erasure.erase(written, f"{tmp_path}/second").collect())
