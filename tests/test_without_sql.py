"""Jobs whose result SQL cannot state exactly: each is checked against a brute-force
version on small rows built here, or against the laws and quality floors it
promises on the regular tables."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import regex

from learnlytics.plans import engagement, experiments, forum, models, reviews, samples
from learnlytics.sources import read_table
from tests.conftest import data_root
from tests.oracle import duck

# ---------------------------------------------------------------- near duplicates

BASE = ("the course on data cleaning starts with missing values and then moves on to outliers "
        "duplicates joins and finally a long project where every learner builds a pipeline "
        "that loads raw tables and writes tidy ones for the reports of the week").split()


def _shingles(text):
    if text is None:
        return set()
    words = [w for w in regex.split(r"\s+", text.lower()) if w]
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}


def test_near_duplicates_match_brute_force(spark):
    changed = list(BASE)
    changed[20] = "quickly"
    two_changed = list(changed)
    two_changed[5] = "soon"
    bodies = {
        1: " ".join(BASE),
        2: " ".join(BASE).upper(),                 # same words in another case
        3: " ".join(changed),                       # one word replaced
        4: "  ".join(two_changed) + "\n",           # two words replaced, odd spacing
        5: "thanks a lot",                          # under five words: never pairs
        6: "thanks a lot",
        7: None,
        8: " ".join(reversed(BASE)),                # same words, other order
        9: " ".join(BASE[:30]),                     # a prefix of the text
    }
    # many copies of one text and of a near copy: pairs inside and across groups
    bodies.update({pid: " ".join(BASE) for pid in range(10, 15)})
    bodies.update({pid: " ".join(changed) for pid in (15, 16)})
    rows = [(pid, body) for pid, body in bodies.items()] + [(3, bodies[3])]  # one row repeated
    posts = spark.createDataFrame(rows, "post_id long, body string")
    got = {(r.post_a, r.post_b): r.jaccard for r in forum.near_duplicates(posts).collect()}
    want = {}
    for a, b in combinations(sorted(bodies), 2):
        sa, sb = _shingles(bodies[a]), _shingles(bodies[b])
        if sa and sb:
            want[(a, b)] = len(sa & sb) / len(sa | sb)
    for pair, j in got.items():
        assert math.isclose(j, want[pair], rel_tol=1e-12) and j >= 0.7
    assert {p for p, j in want.items() if j >= 0.9} <= set(got)
    assert (1, 2) in got and (1, 3) in got and (10, 14) in got and (12, 16) in got


# ---------------------------------------------------------------- helper rank

def _pagerank(edges: dict[tuple[int, int], float], d: float = 0.85) -> dict[int, float]:
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = Counter()
    for (u, _), w in edges.items():
        out[u] += w
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[v]] for v in nodes if out[v] == 0)
        nxt += d * dangling / n
        for (u, v), w in edges.items():
            nxt[idx[v]] += d * r[idx[u]] * w / out[u]
        if np.abs(nxt - r).sum() < 1e-13:
            r = nxt
            break
        r = nxt
    return {v: r[idx[v]] for v in nodes}


def test_helper_rank_matches_power_iteration(spark):
    # (post_id, thread_id, parent_id, learner_id)
    rows = [(1, 1, None, 10), (2, 1, 1, 11), (3, 1, 1, 12), (4, 1, 2, 10), (5, 1, 4, 10),  # 5: self-reply
            (6, 6, None, 13), (7, 6, 6, 11), (8, 6, 6, 11), (9, 6, 99, 14),                # 9: absent parent
            (10, 10, None, 15), (11, 10, 10, 13), (12, 1, 3, 13)]
    posts = spark.createDataFrame(rows, "post_id long, thread_id long, parent_id long, learner_id long")
    got = {r.learner_id: (r.rank, r.in_weight) for r in forum.helper_rank(posts).collect()}
    author = {p: l for p, _, _, l in rows}
    edges = Counter()
    for _, _, parent, learner in rows:
        if parent in author and author[parent] != learner:
            edges[(learner, author[parent])] += 1
    want = _pagerank(dict(edges))
    assert set(got) == set(want)
    for v, rank in want.items():
        assert math.isclose(got[v][0], rank, abs_tol=1e-8)
        assert got[v][1] == sum(w for (_, dst), w in edges.items() if dst == v)
    assert math.isclose(sum(r for r, _ in got.values()), 1.0, abs_tol=1e-9)


# ---------------------------------------------------------------- redaction

def test_redaction_masks_emails_then_phones(spark):
    # made-up addresses and numbers for the test
    rows = [
        (1, "mail me at John.Doe+x@mail.example.com now", "mail me at [email] now", 1, 0),
        (2, "call +1 555-123-4567 or 5551234.", "call [phone] or [phone].", 0, 2),
        (3, "order 123456 is too short", "order 123456 is too short", 0, 0),
        (4, "id abc1234567 touches letters", "id abc1234567 touches letters", 0, 0),
        (5, "a@b.c.de and x@y then 020 7946 0958", "[email] and x@y then [phone]", 1, 1),
        (6, None, None, None, None),
        (7, "ｆｕｌｌ width text, no contact", "ｆｕｌｌ width text, no contact", 0, 0),
    ]
    posts = spark.createDataFrame([(r[0], r[1]) for r in rows], "post_id long, body string")
    got = {r.post_id: (r.body_redacted, r.n_emails, r.n_phones) for r in forum.redacted(posts).collect()}
    assert set(got) == {r[0] for r in rows if r[1] is not None}
    for pid, _, text, n_e, n_p in rows:
        if pid in got:
            assert got[pid] == (text, n_e, n_p), pid


def test_redaction_masks_titles(spark):
    # made up for the test
    posts = spark.createDataFrame([(1, "ask ann@example.com", "hello")], "post_id long, title string, body string")
    assert forum.redacted(posts).first()["title"] == "ask [email]"


# ---------------------------------------------------------------- review words

def test_top_words_match_brute_force(spark):
    rows = [(1, 1001, "Great course, GREAT teacher!"), (2, 1001, "ｇｒｅａｔ pace; data data data"),
            (3, 1001, None), (4, 1002, "  \n"), (5, 1002, "naïve café 42 café"),
            (6, 1003, " ".join(f"w{i % 25}" for i in range(200)))]
    ratings = spark.createDataFrame(rows, "rating_id long, course_id long, review string")
    got = sorted((r.course_id, r.rank, r.word, r.n) for r in reviews.top_words(ratings).collect())
    want = []
    for course in sorted({c for _, c, _ in rows}):
        counts = Counter()
        for _, c, text in rows:
            if c == course and text is not None:
                counts.update(regex.findall(r"[\p{L}\p{Nd}]+", unicodedata.normalize("NFKC", text).lower()))
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        want += [(course, i + 1, w, n) for i, (w, n) in enumerate(ranked)]
    assert got == sorted(want)


# ---------------------------------------------------------------- split and sample

def test_learner_split_is_a_function_of_learner(spark):
    enrollments = read_table(spark, os.path.join(data_root(), "sf0.1"), "enrollments")
    a = samples.learner_split(enrollments).toPandas()
    b = samples.learner_split(enrollments.repartition(7, "enroll_id")).toPandas()
    assert a.sort_values("enroll_id").reset_index(drop=True).equals(b.sort_values("enroll_id").reset_index(drop=True))
    per_learner = a.groupby("learner_id")["split"].nunique()
    assert (per_learner == 1).all()
    learners = a.drop_duplicates("learner_id")
    # within one point from 10,000 learners; below that, within three binomial standard errors
    tolerance = max(0.01, 3 * math.sqrt(0.2 * 0.8 / len(learners))) if len(learners) < 10_000 else 0.01
    assert abs((learners["split"] == "test").mean() - 0.2) <= tolerance


def test_stratified_sample_counts(spark, sf001):
    enrollments = read_table(spark, sf001, "enrollments")
    got = samples.course_sample(enrollments).toPandas()
    again = samples.course_sample(enrollments.repartition(5)).toPandas()
    assert set(got["enroll_id"]) == set(again["enroll_id"])
    assert not got["enroll_id"].duplicated().any()
    sizes = enrollments.groupBy("course_id").count().toPandas().set_index("course_id")["count"]
    chosen = got.groupby("course_id").size()
    for course, n in sizes.items():
        assert chosen.get(course, 0) == max(1, math.floor(0.01 * n + 0.5))
    assert (got.set_index("course_id")["stratum_size"].groupby(level=0).first() == sizes[chosen.index]).all()
    owners = enrollments.select("enroll_id", "course_id").toPandas().set_index("enroll_id")["course_id"]
    assert (owners[got["enroll_id"]].to_numpy() == got["course_id"].to_numpy()).all()


# ---------------------------------------------------------------- bootstrap

def test_bootstrap_interval_near_normal_interval(spark, sf001):
    got = experiments.bootstrap_grade_interval(spark, sf001).toPandas()
    sd = duck(sf001).execute("""
        SELECT c.course_level, stddev_samp(e.final_grade) AS sd FROM enrollments e JOIN courses c USING (course_id)
        WHERE e.completed AND e.final_grade IS NOT NULL GROUP BY 1""").fetchdf().set_index("course_level")["sd"]
    assert len(got) > 0
    for r in got.itertuples():
        assert r.lower <= r.mean <= r.upper
        if r.n >= 200:
            se = sd[r.course_level] / math.sqrt(r.n)
            assert abs(r.lower - (r.mean - 1.96 * se)) <= 0.2 * se
            assert abs(r.upper - (r.mean + 1.96 * se)) <= 0.2 * se


# ---------------------------------------------------------------- approximate aggregates

CLEAN_VIDEO_SQL = """
SELECT course_id, duration_s FROM activity
WHERE lower(trim(action_type, ' \t\n\r')) IN ('video_play', 'video_pause', 'video_seek', 'video_complete')
  AND event_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  AND duration_s BETWEEN 0 AND 86400
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1
"""


def test_watch_time_quantiles_rank_error(spark, sf001):
    got = engagement.watch_time_quantiles_approx(spark, sf001).toPandas().set_index("course_id")
    exact = duck(sf001).execute(CLEAN_VIDEO_SQL).fetchdf()
    for course, g in exact.groupby("course_id"):
        values = np.sort(g["duration_s"].to_numpy())
        n = len(values)
        assert got.loc[course, "n_events"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got.loc[course, name]
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) > 0, (course, name)
            target = math.ceil(q * n)
            assert np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9, (course, name)
    assert set(got.index) == set(exact["course_id"])


def test_daily_learners_approx_error(spark, sf001):
    got = engagement.daily_learners_approx(spark, sf001).toPandas()
    exact = duck(sf001).execute("""
        SELECT (event_ts AT TIME ZONE 'UTC')::DATE AS day, course_id, count(DISTINCT learner_id) AS n FROM activity
        WHERE event_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-07-01 00:00:00+00'
        GROUP BY 1, 2""").fetchdf()
    got["day"] = pd.to_datetime(got["day"])
    exact["day"] = pd.to_datetime(exact["day"])
    m = exact.merge(got, on=["day", "course_id"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    small = m[m["n"] <= 10]
    assert (small["approx_learners"] == small["n"]).all()
    rel = (m["approx_learners"] - m["n"]).abs() / m["n"]
    assert (rel <= 0.10).all() and (rel <= 0.05).mean() >= 0.95


# ---------------------------------------------------------------- models

def _auc(label: np.ndarray, score: np.ndarray) -> float:
    ranks = pd.Series(score).rank().to_numpy()
    pos = label.astype(bool)
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_completion_model_auc(spark, sf001):
    got = models.completion_model(spark, sf001).toPandas()
    assert got["p_complete"].between(0, 1).all()
    assert not got["enroll_id"].duplicated().any()
    assert _auc(got["label"].to_numpy(), got["p_complete"].to_numpy()) >= 0.65


def test_learner_segments_laws(spark, sf001):
    got = models.learner_segments(spark, sf001).toPandas()
    assert set(got["segment"]) == {0, 1, 2, 3, 4}
    z = got[["z1", "z2", "z3", "z4"]].to_numpy()
    assert np.allclose(z.mean(axis=0), 0, atol=1e-9) and np.allclose(z.std(axis=0, ddof=1), 1, atol=1e-9)
    centers = got.groupby("segment")[["z1", "z2", "z3", "z4"]].mean().sort_index().to_numpy()
    dist = ((z[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(z)), got["segment"].to_numpy()]
    assert (own <= dist.min(axis=1) + 1e-9).all()


def test_rating_prediction_beats_course_mean(spark, sf001):
    got = models.rating_prediction(spark, sf001).toPandas()
    assert got["predicted"].between(1, 5).all()
    ratings = read_table(spark, sf001, "ratings").toPandas()
    ratings = ratings[ratings["stars"].between(1, 5)]
    ratings = (ratings.sort_values(["rated_ts", "rating_id"])
               .drop_duplicates(["learner_id", "course_id"], keep="last"))
    train = ratings[ratings["rating_id"] % 10 != 0]
    test = ratings[ratings["rating_id"] % 10 == 0]
    assert set(got["rating_id"]) == set(test["rating_id"])
    course_mean = train.groupby("course_id")["stars"].mean()
    base = test["course_id"].map(course_mean).fillna(train["stars"].mean())
    base_rmse = math.sqrt(((base - test["stars"]) ** 2).mean())
    rmse = math.sqrt(((got["predicted"] - got["stars"]) ** 2).mean())
    assert rmse <= 0.95 * base_rmse
