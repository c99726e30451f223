"""Windows cut into pieces (per hour, per block of sequence numbers) and stitched
at the cuts must match one pass over each whole key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import types as T

from learnlytics.operators.sessions import gap_sessions

GAP = 30 * 60


def _brute_force(rows):
    out = {}
    for key in {k for k, _ in rows}:
        times = sorted(t for k, t in rows if k == key)
        start, prev = None, None
        for t in times:
            if prev is None or (t - prev).total_seconds() > GAP:
                start = t
            out.setdefault((key, t), set()).add(start)
            prev = t
    return out


def test_sessions_match_one_pass_per_key(spark):
    base = dt.datetime(2024, 3, 1, 22, 0, 0)
    rows = []
    # one session crossing midnight: 23:50 and 00:10
    rows += [("a", base + dt.timedelta(minutes=110)), ("a", base + dt.timedelta(minutes=130))]
    # a session running for three days with an event every 20 minutes
    rows += [("b", base + dt.timedelta(minutes=20 * i)) for i in range(220)]
    # gap of exactly the threshold continues; one second more starts a new session
    rows += [("c", base), ("c", base + dt.timedelta(seconds=GAP)),
             ("c", base + dt.timedelta(seconds=2 * GAP + 1))]
    # repeated timestamps and a lone event after an idle day
    rows += [("d", base), ("d", base), ("d", base + dt.timedelta(days=2))]
    # a session starting late in the day that carries through a day with no start
    rows += [("e", base + dt.timedelta(minutes=115)), ("e", base + dt.timedelta(minutes=140)),
             ("e", base + dt.timedelta(hours=20)), ("e", base + dt.timedelta(hours=20, minutes=25))]
    rng = random.Random(7)
    t = base
    for _ in range(400):
        t += dt.timedelta(seconds=rng.choice([0, 60, 900, GAP, GAP + 1, 7200, 86400]))
        rows.append(("f", t))

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("ts", T.TimestampType())])
    got = gap_sessions(spark.createDataFrame(rows, schema), "k", "ts", GAP).collect()
    expected = _brute_force(rows)
    assert len(got) == len(rows)
    for r in got:
        assert expected[(r["k"], r["ts"])] == {r["session_start"]}


def test_first_quiz_matches_scan_of_all_submissions(spark):
    from learnlytics.plans.engagement import first_quiz

    base = dt.datetime(2025, 2, 3, 9, 15, 0)
    rng = random.Random(11)
    subs = []
    for learner in ("a", "b", "c"):
        t = base
        for _ in range(150):
            t += dt.timedelta(minutes=rng.choice([0, 5, 50, 70, 600, 3000]))
            subs.append((learner, rng.choice([1, 2]), t, "quiz_submit"))
    # another action at the same instants must not count
    events = subs + [(l, c, t, "video_play") for l, c, t, _ in subs[::7]]
    enr = [(i, rng.choice("abcd"), rng.choice([1, 2]),
            base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 12))) for i in range(200)]
    # an enrollment at the very instant of a submission, repeated enrollments,
    # one without a time and one without a learner
    enr += [(900, subs[40][0], subs[40][1], subs[40][2]), (901, "a", 1, base), (902, "a", 1, base),
            (903, "a", 1, None), (904, None, 1, base)]

    ev_schema = T.StructType([T.StructField("learner_id", T.StringType()), T.StructField("course_id", T.IntegerType()),
                              T.StructField("event_ts", T.TimestampType()), T.StructField("action_type", T.StringType())])
    en_schema = T.StructType([T.StructField("enroll_id", T.LongType()), T.StructField("learner_id", T.StringType()),
                              T.StructField("course_id", T.IntegerType()), T.StructField("enrolled_ts", T.TimestampType())])
    got = {r["enroll_id"]: r["first_quiz_ts"]
           for r in first_quiz(spark.createDataFrame(events, ev_schema), spark.createDataFrame(enr, en_schema)).collect()}

    assert len(got) == len(enr)
    for eid, learner, course, ts in enr:
        later = [t for l, c, t, _ in subs if l == learner and c == course and ts is not None and t >= ts]
        assert got[eid] == (min(later) if later else None), eid


def test_history_blocks_match_one_window_per_learner(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from learnlytics.plans.profiles import history_rows

    base = dt.datetime(2025, 5, 1)
    rng = random.Random(3)
    rows = []
    for learner in (1, 2, None):
        seqs = sorted(rng.sample(range(1, 60), 25))
        for s in seqs:
            ts = None if rng.random() < 0.1 else base + dt.timedelta(hours=s)
            rows.append((learner, s, ts))
    schema = T.StructType([T.StructField("learner_id", T.LongType()), T.StructField("seq", T.LongType()),
                           T.StructField("changed_ts", T.TimestampType())])
    df = spark.createDataFrame(rows, schema)
    got = {(r["learner_id"], r["seq"]): r["valid_to"] for r in history_rows(df, block=3).collect()}
    whole = df.withColumn("valid_to", F.lead("changed_ts").over(Window.partitionBy("learner_id").orderBy("seq")))
    want = {(r["learner_id"], r["seq"]): r["valid_to"] for r in whole.collect()}
    assert got == want


def test_session_summaries_match_one_pass_per_key(spark):
    from collections import Counter

    from learnlytics.plans.engagement import sessions

    base = dt.datetime(2024, 3, 1, 22, 0, 0)
    rng = random.Random(5)
    rows = []
    for learner in ("a", "b"):
        t = base
        for _ in range(300):
            t += dt.timedelta(seconds=rng.choice([0, 60, 900, GAP, GAP + 1, 5000]))
            rows.append((learner, t, rng.choice([1, 2, None]), rng.choice(["video_complete", "quiz_submit"])))
    schema = T.StructType([T.StructField("learner_id", T.StringType()), T.StructField("event_ts", T.TimestampType()),
                           T.StructField("course_id", T.IntegerType()), T.StructField("action_type", T.StringType())])
    got = {(r["learner_id"], r["session_start"]): r for r in sessions(spark.createDataFrame(rows, schema)).collect()}

    starts = _brute_force([(k, t) for k, t, _, _ in rows])
    want_n, want_v, want_end, want_courses = Counter(), Counter(), {}, {}
    for k, t, c, a in rows:
        (s,) = starts[(k, t)]
        want_n[(k, s)] += 1
        want_v[(k, s)] += a == "video_complete"
        want_end[(k, s)] = max(want_end.get((k, s), t), t)
        want_courses.setdefault((k, s), set()).update({c} - {None})
    assert set(got) == set(want_n)
    for s, r in got.items():
        assert (r["n_events"], r["n_video_complete"], r["session_end"], r["n_courses"]) == \
            (want_n[s], want_v[s], want_end[s], len(want_courses[s]))
