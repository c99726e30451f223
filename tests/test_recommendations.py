"""Course recommendations: against a plain version of the same rules, and against the most popular courses."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random

import pytest

from learnlytics.plans.recommendations import PRIOR_ENROLLMENTS, held_out_hits, hit_rates
from learnlytics.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("again, ratio", [(True, 1.2), (False, 1.15)])
def test_recommendations_beat_the_most_popular(spark, again, ratio):
    base = os.path.join(data_root(), "sf0.1")
    rows, _, _ = held_out_hits(read_table(spark, base, "enrollments"), read_table(spark, base, "courses"), again)
    assert rows.count() >= 1000 and hit_rates(rows)["ratio"] >= ratio


@pytest.mark.parametrize("again", [True, False])
def test_recommendations_equal_a_plain_version(spark, again):
    rng = random.Random(6)
    courses = [(c, rng.choice(["Maths ", "maths", "art", None]), dt.date(2025, 5, 5) if c % 9 == 0 else None) for c in range(1, 41)]
    rows = [(i, rng.choice([1, *range(1, 30), None]), rng.choice([*range(1, 41), 2, 3, None]), dt.datetime(2025, 6, 1) + dt.timedelta(rng.randint(0, 50)))
            for i in range(300)]
    got = held_out_hits(spark.createDataFrame(rows, "enroll_id long, learner_id long, course_id long, enrolled_ts timestamp"),
                        spark.createDataFrame(courses, "course_id long, subject string, retired_date date"), again)[0].collect()

    known = [r for r in rows if r[1] and r[2]]
    last = {l: max((r for r in known if r[1] == l), key=lambda r: (r[3], r[0])) for l in {r[1] for r in known}}
    mine = lambda l: [r[2] for r in known if r[1] == l]
    held = {l: r for l, r in last.items() if len(set(mine(l))) > 1 and (again or mine(l).count(r[2]) == 1)}
    train = [r for r in known if held.get(r[1]) != r]
    subject = {c: (s or "").strip().lower() for c, s, _ in courses}
    active = [c for c, _, retired in courses if not retired]
    n = collections.Counter(r[2] for r in train)
    of_subject = collections.Counter(subject[r[2]] for r in train)
    of_active = collections.Counter(subject[r[2]] for r in train if r[2] in active)
    assert {r.learner_id: r.course_id for r in got} == {l: r[2] for l, r in held.items()}
    for r in got:
        taken = [x[2] for x in train if x[1] == r.learner_id]
        shares = collections.Counter(subject[c] for c in taken)
        def score(c):
            usual = PRIOR_ENROLLMENTS * of_subject[subject[c]] / len(train)
            return n[c] / max(of_active[subject[c]], 1) * (shares[subject[c]] + usual) / (len(taken) + PRIOR_ENROLLMENTS)
        free = [c for c in active if c not in taken]
        best = sorted(map(score, free), reverse=True)[:10]
        assert [score(c) for c in r.recommended] == pytest.approx(best) and len(set(r.recommended)) == len(best)
        assert not set(r.recommended) - set(free) and r.hit == (r.course_id in r.recommended)
        assert r.popular_hit == (r.course_id in sorted(free, key=lambda c: (-n[c], c))[:10])
