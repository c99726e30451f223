"""Clickstream engagement: activity calendars, sessions, streaks, retention, funnels.

All jobs start from the clean events (``functions.prep.clean_events``): events
inside the reporting span, action codes normalized, one row per event_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.functions.prep import (ACTION_TYPES, VIDEO_ACTIONS, clean_events, earliest_delivery, is_video,
                                        plausible_duration)
from learnlytics.functions.text import norm_code
from learnlytics.functions.time import (SPAN_FIRST_DAY, SPAN_LAST_DAY, epoch_day, epoch_hour, in_span,
                                        iso_weekday, seconds_between, utc_date, utc_hour, week_monday)
from learnlytics.operators.quantiles import exact_quantiles
from learnlytics.operators.sessions import hour_starts, join_hour_starts, mark_hour_starts
from learnlytics.sources import read_table
from learnlytics.sources.sinks import cut_lineage

# DuckDB statement of the clean events, shared by the reference statements below.
CLEAN_EVENTS_SQL = """
SELECT event_id, learner_id, course_id, event_ts, ingest_ts, lower(trim(action_type, ' \t\n\r')) AS action_type,
       duration_s, device, (event_ts AT TIME ZONE 'UTC')::DATE AS day
FROM activity
WHERE event_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-07-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1
"""


def _clean(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return clean_events(read_table(spark, base_dir, "activity"), *columns)


# ---------------------------------------------------------------- calendars of activity

WEEKLY_ACTION_PIVOT_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL})
SELECT CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE) AS week,
""" + ",\n".join(f"       count(*) FILTER (WHERE action_type = '{a}')::BIGINT AS {a}" for a in ACTION_TYPES) + f""",
       count(*) FILTER (WHERE action_type NOT IN ({", ".join(repr(a) for a in ACTION_TYPES)}))::BIGINT AS other
FROM c GROUP BY 1
"""


def weekly_actions(events: DataFrame) -> DataFrame:
    known = F.col("action_type").isin(*ACTION_TYPES)
    keyed = events.select(week_monday("event_ts").alias("week"),
                          F.when(known, F.col("action_type")).otherwise(F.lit("other")).alias("a"))
    cols = ACTION_TYPES + ["other"]
    pivot = keyed.groupBy("week").pivot("a", cols).count()
    return pivot.select("week", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def weekly_action_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_actions(_clean(spark, base_dir, "event_ts", "action_type"))


WEEKDAY_HOUR_HEATMAP_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL})
SELECT CAST(isodow(event_ts AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(event_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*)::BIGINT AS n_events, count(DISTINCT learner_id)::BIGINT AS n_learners,
       count(*) / sum(count(*)) OVER () AS share
FROM c GROUP BY 1, 2
"""


def weekday_hour(events: DataFrame) -> DataFrame:
    cells = (events.groupBy(iso_weekday("event_ts").alias("weekday"), utc_hour("event_ts").alias("hour"))
             .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("learner_id").alias("n_learners")))
    # at most 168 cells: the grand total is a window over the whole (tiny) result
    total = F.sum("n_events").over(Window.partitionBy())
    return cells.withColumn("share", F.col("n_events") / total)


def weekday_hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekday_hour(_clean(spark, base_dir, "event_ts", "learner_id"))


VIDEO_DURATION_HISTOGRAM_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
v AS (SELECT lower(trim(device, ' \t\n\r')) AS device,
             CAST(least(floor(duration_s / 60), 60) AS INTEGER) AS bin
      FROM c WHERE action_type IN ('video_play', 'video_pause', 'video_seek', 'video_complete')
        AND duration_s IS NOT NULL AND duration_s BETWEEN 0 AND 86400)
SELECT device, bin, count(*)::BIGINT AS n_events,
       count(*) / sum(count(*)) OVER (PARTITION BY device) AS share
FROM v GROUP BY 1, 2
"""


def clean_video_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("action_type").isin(*VIDEO_ACTIONS) & F.col("duration_s").isNotNull()
                         & plausible_duration())


def duration_histogram(events: DataFrame) -> DataFrame:
    v = clean_video_events(events).select(
        norm_code("device").alias("device"),
        F.least(F.floor(F.col("duration_s") / 60), F.lit(60)).cast("int").alias("bin"))
    bins = v.groupBy("device", "bin").agg(F.count(F.lit(1)).alias("n_events"))
    # at most 61 bins per device
    return bins.withColumn("share", F.col("n_events") / F.sum("n_events").over(Window.partitionBy("device")))


def video_duration_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return duration_histogram(_clean(spark, base_dir, "action_type", "duration_s", "device"))


DAILY_WEEKLY_ACTIVE_LEARNERS_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
cal AS (SELECT DATE '2025-01-01' + CAST(i AS INTEGER) AS day FROM range(0, DATE '2026-06-30' - DATE '2025-01-01' + 1) t(i)),
lt AS (SELECT DISTINCT learner_id, day FROM c)
SELECT cal.day,
       (SELECT count(DISTINCT learner_id) FROM lt WHERE lt.day = cal.day)::BIGINT AS dau,
       (SELECT count(DISTINCT learner_id) FROM lt WHERE lt.day BETWEEN cal.day - 6 AND cal.day)::BIGINT AS wau,
       (SELECT count(*) FROM c WHERE c.day = cal.day)::BIGINT AS n_events
FROM cal
"""


def span_days(spark: SparkSession, first: str = SPAN_FIRST_DAY, last: str = SPAN_LAST_DAY) -> DataFrame:
    """The calendar of the reporting span, one row per day (column ``d``, epoch day)."""
    return spark.range(1).select(
        F.explode(F.sequence(epoch_day(F.lit(first + "T00:00:00Z").cast("timestamp")),
                             epoch_day(F.lit(last + "T00:00:00Z").cast("timestamp")))).alias("d"))


def active_learners(events: DataFrame) -> DataFrame:
    spark = events.sparkSession
    days = events.select("learner_id", epoch_day("event_ts").alias("d"))
    daily = days.groupBy("d").agg(F.count(F.lit(1)).alias("n_events"),
                                  F.count_distinct("learner_id").alias("dau"))
    # each active (learner, day) counts toward the seven days ending on day .. day + 6
    weekly = (days.dropDuplicates(["learner_id", "d"])
              .select("learner_id", F.explode(F.sequence("d", F.col("d") + 6)).alias("d"))
              .groupBy("d").agg(F.count_distinct("learner_id").alias("wau")))
    cal = span_days(spark)
    out = cal.join(daily, "d", "left").join(weekly, "d", "left")
    return out.select(F.date_from_unix_date("d").alias("day"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("dau", "wau", "n_events")])


def daily_weekly_active_learners(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_learners(_clean(spark, base_dir, "learner_id", "event_ts"))


def approx_daily_learners(activity: DataFrame, lg_k: int = 12) -> DataFrame:
    """Distinct active learners per day and course from mergeable HLL sketches.

    Small groups stay exact (the sketch keeps a list of coupons until it fills);
    larger ones have a relative standard error of about 1.04 / sqrt(2**lg_k).
    """
    rows = activity.filter(in_span("event_ts"))
    return (rows.groupBy(utc_date("event_ts").alias("day"), "course_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("learner_id", lg_k)).alias("approx_learners")))


def daily_learners_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_daily_learners(read_table(spark, base_dir, "activity"))


DAILY_ACTIVITY_ANOMALIES_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
d AS (SELECT course_id, day, count(*) AS n FROM c GROUP BY 1, 2),
f AS (SELECT course_id, min(day) AS lo FROM d GROUP BY 1),
cal AS (SELECT course_id, lo + CAST(i AS INTEGER) AS day FROM f, range(0, DATE '2026-06-30' - lo + 1) t(i)),
z AS (SELECT cal.course_id, cal.day, coalesce(d.n, 0) AS n, f.lo,
             avg(coalesce(d.n, 0)) OVER w AS mean28, stddev_samp(coalesce(d.n, 0)) OVER w AS sd28
      FROM cal JOIN f USING (course_id) LEFT JOIN d ON d.course_id = cal.course_id AND d.day = cal.day
      WINDOW w AS (PARTITION BY cal.course_id ORDER BY cal.day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT course_id, day, n::BIGINT AS n, mean28, sd28, (n - mean28) / sd28 AS z, abs((n - mean28) / sd28) > 3 AS anomaly
FROM z WHERE day >= lo + 28 AND sd28 > 0
"""


def activity_anomalies(events: DataFrame, window_days: int = 28, threshold: float = 3.0,
                       last_day: str = SPAN_LAST_DAY) -> DataFrame:
    daily = events.groupBy("course_id", epoch_day("event_ts").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    first = daily.groupBy("course_id").agg(F.min("d").alias("lo"))
    last = epoch_day(F.lit(last_day + "T00:00:00Z").cast("timestamp"))
    cal = first.select("course_id", "lo", F.explode(F.sequence("lo", last)).alias("d"))
    filled = cal.join(daily, ["course_id", "d"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    # a complete calendar per course: the trailing window is the previous 28 rows
    w = Window.partitionBy("course_id").orderBy("d").rowsBetween(-window_days, -1)
    scored = (filled.withColumn("mean28", F.avg("n").over(w))
              .withColumn("sd28", F.stddev_samp("n").over(w))
              .filter((F.col("d") >= F.col("lo") + window_days) & (F.col("sd28") > 0))
              .withColumn("z", (F.col("n") - F.col("mean28")) / F.col("sd28")))
    return scored.select("course_id", F.date_from_unix_date("d").alias("day"), "n", "mean28", "sd28", "z",
                         (F.abs("z") > threshold).alias("anomaly"))


def daily_activity_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity_anomalies(_clean(spark, base_dir, "course_id", "event_ts"))


# ---------------------------------------------------------------- sessions, streaks, retention

SESSIONIZE_ACTIVITY_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY learner_id ORDER BY event_ts) IS NULL
                       OR event_ts - lag(event_ts) OVER (PARTITION BY learner_id ORDER BY event_ts) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_s FROM c),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY learner_id ORDER BY event_ts
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT learner_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*)::BIGINT AS n_events,
       count(DISTINCT course_id)::BIGINT AS n_courses,
       count(*) FILTER (WHERE action_type = 'video_complete')::BIGINT AS n_video_complete
FROM s GROUP BY learner_id, sid
"""


def sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per learner session: a new session starts after ``gap_minutes``
    without events.

    The events are read once: in-hour session starts are marked per (learner,
    hour), and the events fold into session fragments, one row per (learner, hour,
    in-hour start, course), which are kept in the checkpoint folder.  Hours are
    stitched on one row per (learner, hour), and the fragments of one session
    merge into its row.
    """
    gap = gap_minutes * 60
    marked = mark_hour_starts(events.select("learner_id", "event_ts", "course_id", "action_type"),
                              "learner_id", "event_ts", gap)
    frags = cut_lineage(marked.groupBy("learner_id", "_hour", "_in", "course_id")
                        .agg(F.min("event_ts").alias("_min"), F.max("event_ts").alias("_max"),
                             F.count(F.lit(1)).alias("_n"),
                             F.count_if(F.col("action_type") == "video_complete").alias("_v")))
    hours = (frags.groupBy("learner_id", "_hour")
             .agg(F.min("_min").alias("_first"), F.max("_max").alias("_last"), F.max("_in").alias("_inner_last")))
    tagged = (join_hour_starts(frags, hour_starts(hours, "learner_id", gap), "learner_id")
              .withColumn("session_start", F.coalesce(F.col("_in"), F.col("_hour_start"))))
    return (tagged.groupBy("learner_id", "session_start")
            .agg(F.max("_max").alias("session_end"), F.sum("_n").alias("n_events"),
                 F.count_distinct("course_id").alias("n_courses"),
                 F.sum("_v").alias("n_video_complete")))


def sessionize_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions(_clean(spark, base_dir, "learner_id", "event_ts", "course_id", "action_type"))


LONGEST_ACTIVITY_STREAK_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
d AS (SELECT DISTINCT learner_id, day FROM c),
g AS (SELECT learner_id, day, day - CAST(row_number() OVER (PARTITION BY learner_id ORDER BY day) AS INTEGER) AS grp FROM d),
r AS (SELECT learner_id, grp, count(*) AS len, min(day) AS start FROM g GROUP BY 1, 2),
n AS (SELECT learner_id, count(*) AS n_active_days FROM d GROUP BY 1)
SELECT r.learner_id, n.n_active_days::BIGINT AS n_active_days, CAST(r.len AS INTEGER) AS longest_streak,
       r.start AS streak_start
FROM r JOIN n USING (learner_id)
QUALIFY row_number() OVER (PARTITION BY r.learner_id ORDER BY r.len DESC, r.start) = 1
"""


def streaks(events: DataFrame) -> DataFrame:
    days = events.select("learner_id", epoch_day("event_ts").alias("d")).dropDuplicates()
    # a learner has at most one row per calendar day, so each window sorts a bounded list
    w = Window.partitionBy("learner_id").orderBy("d")
    runs = (days.withColumn("_grp", F.col("d") - F.row_number().over(w))
            .groupBy("learner_id", "_grp").agg(F.count(F.lit(1)).alias("_len"), F.min("d").alias("_start")))
    best = F.max(F.struct(F.col("_len"), (-F.col("_start")).alias("_neg_start")))
    return (runs.groupBy("learner_id")
            .agg(F.sum("_len").alias("n_active_days"), best.alias("_b"))
            .select("learner_id", F.col("n_active_days").cast("bigint"),
                    F.col("_b._len").cast("int").alias("longest_streak"),
                    F.date_from_unix_date(-F.col("_b._neg_start")).alias("streak_start")))


def longest_activity_streak(spark: SparkSession, base_dir: str) -> DataFrame:
    return streaks(_clean(spark, base_dir, "learner_id", "event_ts"))


WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
w AS (SELECT DISTINCT learner_id, CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE) AS week FROM c),
f AS (SELECT learner_id, min(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_week, CAST((w.week - f.cohort_week) / 7 AS INTEGER) AS week_offset, s.cohort_size::BIGINT AS cohort_size,
       count(*)::BIGINT AS active, count(*) / s.cohort_size AS retention
FROM w JOIN f USING (learner_id) JOIN s USING (cohort_week)
GROUP BY f.cohort_week, week_offset, s.cohort_size
"""


def retention_cohorts(events: DataFrame) -> DataFrame:
    weeks = events.select("learner_id", week_monday("event_ts").alias("week")).dropDuplicates()
    # at most one row per learner and calendar week, so the per-learner window is bounded
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("learner_id")))
    sizes = (cohorts.filter(F.col("week") == F.col("cohort_week"))
             .groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size")))
    active = (cohorts.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .agg(F.count(F.lit(1)).alias("active")))
    return (active.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def weekly_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention_cohorts(_clean(spark, base_dir, "learner_id", "event_ts"))


# ---------------------------------------------------------------- funnels and first actions

COURSE_ENGAGEMENT_FUNNEL_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
p AS (SELECT course_id, learner_id, bool_or(action_type = 'video_play') AS v,
             bool_or(action_type = 'quiz_start') AS qs, bool_or(action_type = 'quiz_submit') AS qb
      FROM c GROUP BY 1, 2),
e AS (SELECT DISTINCT course_id, learner_id FROM enrollments WHERE completed),
j AS (SELECT p.*, e.learner_id IS NOT NULL AS done FROM p LEFT JOIN e USING (course_id, learner_id))
SELECT course_id, count(*) FILTER (WHERE v)::BIGINT AS watched,
       count(*) FILTER (WHERE v AND qs)::BIGINT AS started,
       count(*) FILTER (WHERE v AND qs AND qb)::BIGINT AS submitted,
       count(*) FILTER (WHERE v AND qs AND qb AND done)::BIGINT AS completed,
       CASE WHEN count(*) FILTER (WHERE v) > 0
            THEN (count(*) FILTER (WHERE v AND qs AND qb AND done)) / count(*) FILTER (WHERE v) END AS conversion
FROM j GROUP BY course_id
"""


def engagement_funnel(events: DataFrame, enrollments: DataFrame) -> DataFrame:
    per = (events.groupBy("course_id", "learner_id")
           .agg(F.bool_or(F.col("action_type") == "video_play").alias("v"),
                F.bool_or(F.col("action_type") == "quiz_start").alias("qs"),
                F.bool_or(F.col("action_type") == "quiz_submit").alias("qb")))
    done = (enrollments.filter(F.col("completed")).select("course_id", "learner_id").dropDuplicates()
            .withColumn("done", F.lit(True)))
    j = per.join(done, ["course_id", "learner_id"], "left")
    watched, started = F.col("v"), F.col("v") & F.col("qs")
    submitted = started & F.col("qb")
    completed = submitted & F.col("done").isNotNull()
    agg = j.groupBy("course_id").agg(F.count_if(watched).alias("watched"), F.count_if(started).alias("started"),
                                     F.count_if(submitted).alias("submitted"), F.count_if(completed).alias("completed"))
    return agg.withColumn("conversion", F.when(F.col("watched") > 0, F.col("completed") / F.col("watched")))


def course_engagement_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement_funnel(_clean(spark, base_dir, "course_id", "learner_id", "action_type"), read_table(spark, base_dir, "enrollments"))


TIME_TO_FIRST_QUIZ_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
q AS (SELECT learner_id, course_id, event_ts FROM c WHERE action_type = 'quiz_submit'),
f AS (SELECT e.enroll_id, min(q.event_ts) AS first_quiz_ts
      FROM enrollments e LEFT JOIN q ON q.learner_id = e.learner_id AND q.course_id = e.course_id
                                    AND q.event_ts >= e.enrolled_ts
      GROUP BY e.enroll_id)
SELECT f.enroll_id, f.first_quiz_ts,
       (epoch_us(f.first_quiz_ts) - epoch_us(e.enrolled_ts)) / 1e6 / 3600 AS hours
FROM f JOIN enrollments e USING (enroll_id)
"""


def first_quiz(events: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Earliest quiz submission at or after each enrollment of the same learner and course.

    An as-of lookup without pairing rows, cut by UTC hour so a very busy learner
    and course spreads over many tasks.  First, enrollments and submissions of one
    (learner, course, hour) are put in one stream; scanning it from the latest
    instant back, the running minimum of submission times is the answer within the
    enrollment's hour.  A submission at the very instant of an enrollment sorts
    first, so it counts.  Failing that, the answer is the earliest submission of
    the first later hour that has one: a second scan over one row per active hour
    of the learner and course.
    """
    keys = ["learner_id", "course_id"]
    subs = (events.filter((F.col("action_type") == "quiz_submit") & F.col("learner_id").isNotNull()
                          & F.col("course_id").isNotNull() & F.col("event_ts").isNotNull())
            .select(*keys, F.col("event_ts").alias("ts"), epoch_hour("event_ts").alias("_h")))
    # kept once, so the in-hour scan and the per-hour table do not each rescan the events
    subs = cut_lineage(subs)
    enr = enrollments.select(*keys, F.col("enrolled_ts").alias("ts"), epoch_hour("enrolled_ts").alias("_h"), "enroll_id")

    in_hour = (Window.partitionBy(*keys, "_h").orderBy(F.desc("ts"), "_kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stream = (subs.select(*keys, "ts", "_h", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("enroll_id"))
              .unionByName(enr.withColumn("_kind", F.lit(1))))
    same_hour = (stream.withColumn("_a", F.min(F.when(F.col("_kind") == 0, F.col("ts"))).over(in_hour))
                 .filter(F.col("_kind") == 1).drop("_kind"))

    # enrollments sort before the submissions of their own hour, so the running
    # minimum at an enrollment covers later hours only
    later = (Window.partitionBy(*keys).orderBy(F.desc("_h"), "_kind")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sub_hours = subs.groupBy(*keys, "_h").agg(F.min("ts").alias("_m"))
    hours = (same_hour.withColumn("_kind", F.lit(0)).withColumn("_m", F.lit(None).cast("timestamp"))
             .unionByName(sub_hours.select(*keys, F.lit(None).cast("timestamp").alias("ts"), "_h",
                                           F.lit(None).cast("long").alias("enroll_id"),
                                           F.lit(None).cast("timestamp").alias("_a"),
                                           F.lit(1).alias("_kind"), "_m")))
    scanned = (hours.withColumn("_b", F.min(F.when(F.col("_kind") == 1, F.col("_m"))).over(later))
               .filter(F.col("_kind") == 0)
               .withColumn("first_quiz_ts", F.when(F.col("ts").isNotNull(), F.coalesce("_a", "_b"))))
    return scanned.select("enroll_id", "first_quiz_ts",
                          (seconds_between("ts", "first_quiz_ts") / 3600.0).alias("hours"))


def time_to_first_quiz(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_quiz(_clean(spark, base_dir, "learner_id", "course_id", "event_ts", "action_type"), read_table(spark, base_dir, "enrollments"))


# ---------------------------------------------------------------- watch time

WATCH_TIME_PERCENTILE_RANK_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
s AS (SELECT course_id, learner_id, sum(duration_s) AS seconds FROM c
      WHERE action_type LIKE 'video\\_%' ESCAPE '\\' AND duration_s BETWEEN 0 AND 86400 GROUP BY 1, 2)
SELECT course_id, learner_id, seconds,
       CAST(rank() OVER (PARTITION BY course_id ORDER BY seconds DESC) AS INTEGER) AS rank,
       CASE WHEN count(*) OVER (PARTITION BY course_id) = 1 THEN 0
            ELSE (rank() OVER (PARTITION BY course_id ORDER BY seconds DESC) - 1)
                 / (count(*) OVER (PARTITION BY course_id) - 1) END AS pct
FROM s
"""


def watch_time_ranks(events: DataFrame, buckets_per_doubling: int = 32) -> DataFrame:
    """Rank each learner's video seconds within the course, most first, ties sharing
    a rank; ``pct`` is (rank - 1) / (learners - 1).

    The rank is 1 + the learners of the course with more seconds.  Seconds fall in
    fine log-scale buckets, so every learner of a higher bucket has more seconds:
    the rank is the count of the course's higher buckets (from a small table of
    course x bucket totals) plus the rank inside the own bucket.  The window runs
    per (course, bucket), so a flagship course spreads over hundreds of tasks.
    """
    # kept once, so the bucket totals and the ranks do not each rescan the events
    secs = cut_lineage(events.filter(is_video() & plausible_duration())
                       .groupBy("course_id", "learner_id").agg(F.sum("duration_s").alias("seconds"))
                       .withColumn("_b", F.floor(F.log2(F.col("seconds") + 1) * buckets_per_doubling)))
    totals = secs.groupBy("course_id", "_b").agg(F.count(F.lit(1)).alias("_m"))
    higher = Window.partitionBy("course_id").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    totals = (totals.select(F.col("course_id").alias("_c"), F.col("_b").alias("_tb"),
                            F.coalesce(F.sum("_m").over(higher), F.lit(0)).alias("_above"),
                            F.sum("_m").over(Window.partitionBy("course_id")).alias("_n")))
    in_bucket = Window.partitionBy("course_id", "_b").orderBy(F.desc("seconds"))
    ranked = secs.withColumn("_r", F.rank().over(in_bucket))
    ranked = ranked.join(totals,
                         ranked["course_id"].eqNullSafe(totals["_c"]) & (ranked["_b"] == totals["_tb"]))
    rank = (F.col("_above") + F.col("_r")).cast("int")
    return ranked.select("course_id", "learner_id", "seconds", rank.alias("rank"),
                         F.when(F.col("_n") == 1, F.lit(0.0))
                         .otherwise((rank - 1) / (F.col("_n") - 1)).alias("pct"))


def watch_time_percentile_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return watch_time_ranks(_clean(spark, base_dir, "course_id", "learner_id", "action_type", "duration_s"))


def watch_time_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """n exact; p50, p90, p99 from ``percentile_approx`` (rank error at most n / accuracy)."""
    v = clean_video_events(events)
    qs = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return (v.groupBy("course_id").agg(F.count(F.lit(1)).alias("n_events"), qs.alias("_q"))
            .select("course_id", "n_events", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def watch_time_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return watch_time_quantiles(_clean(spark, base_dir, "course_id", "action_type", "duration_s"))


DURATION_OUTLIERS_IQR_SQL = """
WITH v AS (SELECT event_id, course_id, duration_s
           FROM activity WHERE lower(trim(action_type, ' \t\n\r')) LIKE 'video\\_%' ESCAPE '\\'
             AND duration_s IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1),
q AS (SELECT course_id, quantile_cont(duration_s, 0.25) AS q1, quantile_cont(duration_s, 0.75) AS q3
      FROM v GROUP BY 1)
SELECT v.event_id, v.course_id, v.duration_s, q.q1, q.q3,
       v.duration_s < q.q1 - 1.5 * (q.q3 - q.q1) OR v.duration_s > q.q3 + 1.5 * (q.q3 - q.q1) AS is_outlier
FROM v JOIN q USING (course_id)
"""


def duration_outliers(activity: DataFrame) -> DataFrame:
    """Video events outside 1.5 interquartile ranges of their course's durations.

    No span filter and no plausibility filter: broken and absurd values are what
    this report looks for.
    """
    v = earliest_delivery(activity.filter(is_video(norm_code("action_type")) & F.col("duration_s").isNotNull())
                          .select("event_id", "ingest_ts", "course_id", "duration_s")).drop("ingest_ts")
    v = cut_lineage(v)  # read for the quartiles and for the events
    q = exact_quantiles(v, ["course_id"], "duration_s", {"q1": 0.25, "q3": 0.75}).drop("n")
    iqr = F.col("q3") - F.col("q1")
    return (v.join(q, "course_id")
            .select("event_id", "course_id", "duration_s", "q1", "q3",
                    ((F.col("duration_s") < F.col("q1") - 1.5 * iqr)
                     | (F.col("duration_s") > F.col("q3") + 1.5 * iqr)).alias("is_outlier")))


def duration_outliers_iqr(spark: SparkSession, base_dir: str) -> DataFrame:
    return duration_outliers(read_table(spark, base_dir, "activity"))


