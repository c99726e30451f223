"""Course paths and segment agreement against brute force, sketches against exact counts, churn on held-out weeks."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from learnlytics.functions.time import in_span, month_start, week_monday
from learnlytics.plans.churn import churn_risk
from learnlytics.plans.course_effects import COURSE_EFFECT_ON_LATER_GRADES_SQL, course_effect_on_later_grades
from learnlytics.plans.experiments import VIDEO_SPEED_READOUT_SQL, video_speed_experiment_readout
from learnlytics.plans.models import segment_agreement
from learnlytics.plans.paths import common_paths
from learnlytics.plans.reach import course_reach_from_daily_summaries, daily_summaries, reach_by_period
from learnlytics.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [(course_effect_on_later_grades, COURSE_EFFECT_ON_LATER_GRADES_SQL),
                                     (video_speed_experiment_readout, VIDEO_SPEED_READOUT_SQL)],
                         ids=["course_effect_on_later_grades", "video_speed_experiment_readout"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert assert_same(job(spark, base), sql, base) > 0


def paths_by_hand(rows, least):
    """Every ordered choice of a learner's courses, counted."""
    starts = {}
    for learner, course, at in rows:
        mine = starts.setdefault(learner, {})
        mine[course] = min(at, mine.get(course, at))
    counts = Counter()
    for mine in starts.values():
        for n in range(1, len(mine) + 1):
            for path in itertools.permutations(mine, n):
                counts[path] += all(mine[a] < mine[b] for a, b in zip(path, path[1:]))
    return {(">".join(map(str, p)), len(p), n, n / counts[p[:-1]]) for p, n in counts.items() if len(p) > 1 and n >= least}


def test_paths_match_every_choice_of_courses(spark):
    # made-up enrollments: 60 learners, six courses, with repeats and courses started at the same instant
    rows = [(l, (l * 7 + i * i * (l % 4 + 1)) % 6, (l * i * 5 + i) % 9) for l in range(60) for i in range(8)]
    table = spark.createDataFrame(rows, "learner_id long, course_id long, at long").withColumn("enrolled_ts", F.timestamp_seconds("at"))
    got = {tuple(r) for r in common_paths(table).collect()}
    assert got == paths_by_hand(rows, 3) and max(r[1] for r in got) >= 4
    assert {tuple(r) for r in common_paths(table, one_in=6).collect()} == paths_by_hand(rows, 10)
    assert common_paths(table.limit(0)).count() == 0


def test_reach_is_near_exact_counts(spark):
    base = os.path.join(data_root(), "sf0.1")
    rows = read_table(spark, base, "activity").filter(in_span("event_ts"))
    exact = [rows.groupBy(F.lit(name).alias("period"), start("event_ts").alias("period_start"), "course_id")
             .agg(F.count_distinct("learner_id").alias("n")) for name, start in (("week", week_monday), ("month", month_start))]
    exact = exact[0].union(exact[1])
    got = course_reach_from_daily_summaries(spark, base)
    both = exact.join(got, ["period", "period_start", "course_id"], "full").withColumn("off", F.abs(F.col("approx_learners") / F.col("n") - 1))
    r = both.agg(F.count("*").alias("rows"), F.count("off").alias("known"), F.max("off").alias("most"),
                 F.avg((F.col("off") <= 0.05).cast("int")).alias("near"), F.max(F.when(F.col("n") <= 10, F.col("off"))).alias("small")).first()
    assert r.rows == r.known and r.most <= 0.1 and r.near >= 0.95 and r.small == 0


def test_reach_of_large_courses(spark):
    # made-up activity: 60,000 learners of one course, each on three days of a month
    rows = spark.range(180_000).select((F.col("id") % 60_000).alias("learner_id"), F.lit(1).cast("long").alias("course_id"),
                                       F.timestamp_seconds(1_738_400_000 + F.floor(F.col("id") / 60_000) * 86_400).alias("event_ts"))
    months = reach_by_period(daily_summaries(rows)).filter("period = 'month'").collect()
    assert len(months) == 1 and months[0].approx_learners == pytest.approx(60_000, rel=0.08)


def test_agreement_of_segments(spark):
    # made-up runs: the second renames the first's segments, the third deals learners out anew
    runs = [(s, l, x) for l in range(500) for s, x in ((1, l % 5), (2, (l + 2) % 5), (3, l // 5 % 5 if l % 3 else l % 5))]
    got = segment_agreement(spark.createDataFrame(runs, "seed int, learner_id long, segment int"), [1, 2, 3]).collect()
    of = {(s, l): x for s, l, x in runs}
    assert len(got) == 75
    for a, b in ((1, 2), (1, 3), (2, 3)):
        mine = [r for r in got if (r.seed_a, r.seed_b) == (a, b)]
        assert all(r.n_learners == sum(of[a, l] == r.segment_a and of[b, l] == r.segment_b for l in range(500)) for r in mine)
        same = Counter((of[a, i] == of[a, j], of[b, i] == of[b, j]) for i in range(500) for j in range(i))
        both, one, other, neither = same[True, True], same[True, False], same[False, True], same[False, False]
        index = 2 * (both * neither - one * other) / ((both + one) * (one + neither) + (both + other) * (other + neither))
        assert all(r.ari == pytest.approx(index) for r in mine)


def test_churn_on_the_back_test(spark):
    activity = read_table(spark, os.path.join(data_root(), "sf0.1"), "activity")
    rows, quality = churn_risk(activity)
    assert quality["learners"] >= 1000 and quality["roc_auc"] >= 0.8
    assert abs(quality["mean_p_churn"] - quality["share_churned"]) <= 0.05
    # what happened or arrived later doesn't change the back-test's predictions
    early, _ = churn_risk(activity.filter("event_ts < '2026-06-03' and ingest_ts < '2026-06-03'"))
    tested = lambda df: {r.learner_id: round(r.p_churn, 6) for r in df.filter("as_of = '2026-06-03'").collect()}
    assert tested(early) == tested(rows)


def test_churn_without_activity(spark, tiny):
    assert churn_risk(read_table(spark, tiny, "activity").limit(0))[0].count() == 0
