"""Learner accounts: cleaning, shared e-mails, column profile and per-learner tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.prep import clean_events, is_video, plausible_duration, valid_attempts
from learnlytics.functions.text import norm_upper, strip_ws
from learnlytics.functions.time import epoch_day
from learnlytics.session import new_run_dir, output_root
from learnlytics.sources import read_table
from learnlytics.sources.sinks import read_parquet, read_version, replace_table, write_table

# ---------------------------------------------------------------- clean learners

CLEAN_LEARNERS_SQL = """
WITH l AS (SELECT *, year(signup_ts AT TIME ZONE 'UTC') AS sy,
                  lower(trim(email, ' \t\n\r')) AS em, upper(trim(country, ' \t\n\r')) AS co
           FROM learners),
b AS (SELECT *, CASE WHEN birth_year BETWEEN 1920 AND sy - 10 THEN birth_year END AS byr FROM l)
SELECT learner_id, signup_ts, nullif(trim(display_name, ' \t\n\r'), '') AS display_name,
       CASE WHEN em <> '' AND length(em) - length(replace(em, '@', '')) = 1 THEN em END AS email,
       CASE WHEN regexp_full_match(co, '[A-Z]{2}') THEN co END AS country,
       CAST(byr AS INTEGER) AS birth_year, CAST(sy - byr AS INTEGER) AS age_at_signup, education, referrer
FROM b
"""


def clean_learner_rows(learners: DataFrame) -> DataFrame:
    email = F.lower(strip_ws("email"))
    at_signs = F.length(email) - F.length(F.replace(email, F.lit("@"), F.lit("")))
    country = norm_upper("country")
    name = strip_ws("display_name")
    signup_year = F.year(F.date_from_unix_date(epoch_day("signup_ts")))
    birth = F.when(F.col("birth_year").between(F.lit(1920), signup_year - 10), F.col("birth_year"))
    return learners.select(
        "learner_id", "signup_ts",
        F.when(F.length(name) > 0, name).alias("display_name"),
        F.when((F.length(email) > 0) & (at_signs == 1), email).alias("email"),
        F.when(country.rlike("^[A-Z]{2}$"), country).alias("country"),
        birth.cast("int").alias("birth_year"),
        (signup_year - birth).cast("int").alias("age_at_signup"),
        "education", "referrer")


def clean_learners(spark: SparkSession, base_dir: str) -> DataFrame:
    path = new_run_dir(spark, "learners_clean")
    write_table(clean_learner_rows(read_table(spark, base_dir, "learners")), path)
    return read_parquet(spark, path)


# ---------------------------------------------------------------- shared e-mails

SHARED_EMAIL_ACCOUNTS_SQL = """
WITH l AS (SELECT learner_id, signup_ts, lower(trim(email, ' \t\n\r')) AS email_norm FROM learners
           WHERE email IS NOT NULL AND lower(trim(email, ' \t\n\r')) <> ''),
g AS (SELECT email_norm, count(*) AS group_size,
             arg_min(learner_id, (signup_ts, learner_id)) AS primary_learner_id
      FROM l GROUP BY 1 HAVING count(*) >= 2)
SELECT l.learner_id, l.email_norm, g.group_size::BIGINT AS group_size, g.primary_learner_id
FROM l JOIN g USING (email_norm)
"""


def shared_emails(learners: DataFrame) -> DataFrame:
    l = (learners.select("learner_id", "signup_ts", F.lower(strip_ws("email")).alias("email_norm"))
         .filter(F.col("email_norm").isNotNull() & (F.length("email_norm") > 0)))
    groups = (l.groupBy("email_norm")
              .agg(F.count(F.lit(1)).alias("group_size"),
                   F.min(F.struct("signup_ts", "learner_id")).alias("_p"))
              .filter(F.col("group_size") >= 2)
              .select("email_norm", "group_size", F.col("_p.learner_id").alias("primary_learner_id")))
    return l.join(groups, "email_norm").select("learner_id", "email_norm", "group_size", "primary_learner_id")


def shared_email_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return shared_emails(read_table(spark, base_dir, "learners"))


# ---------------------------------------------------------------- column profile

LEARNER_COLUMNS = ["learner_id", "signup_ts", "display_name", "email", "country", "birth_year",
                   "education", "referrer"]
_INTEGER = {"learner_id", "birth_year"}
_STRING = {"display_name", "email", "country", "education", "referrer"}

LEARNER_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null,
       count(DISTINCT {c})::BIGINT AS n_distinct,
       {f"min({c})::DOUBLE" if c in _INTEGER else "NULL::DOUBLE"} AS min_num,
       {f"max({c})::DOUBLE" if c in _INTEGER else "NULL::DOUBLE"} AS max_num,
       {f"min(length({c}))::INTEGER" if c in _STRING else "NULL::INTEGER"} AS min_len,
       {f"max(length({c}))::INTEGER" if c in _STRING else "NULL::INTEGER"} AS max_len
FROM learners""" for c in LEARNER_COLUMNS)


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Nulls, distinct values, numeric range and text lengths of every column.

    The table is unpivoted into (column, value) cells, so one aggregation covers all
    columns and its distinct counting is spread over (column, value) keys.
    """
    columns = columns or df.columns
    types = dict(df.dtypes)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(c).cast("string").alias("v"),
                 (F.col(c).cast("double") if types[c] in ("int", "bigint", "smallint", "tinyint")
                  else F.lit(None).cast("double")).alias("num"),
                 (F.length(F.col(c)) if types[c] == "string" else F.lit(None).cast("int")).alias("len"))
        for c in columns])
    long = df.select(F.explode(cells).alias("c")).select("c.*")
    prof = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("v").isNull()).alias("n_null"),
        F.count_distinct("v").alias("n_distinct"),
        F.min("num").alias("min_num"), F.max("num").alias("max_num"),
        F.min("len").cast("int").alias("min_len"), F.max("len").cast("int").alias("max_len"))
    return prof


def learner_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_profile(read_table(spark, base_dir, "learners"), LEARNER_COLUMNS)


# ---------------------------------------------------------------- per-learner snapshot

CLEAN_EVENTS_SQL = """
SELECT event_id, learner_id, course_id, event_ts, ingest_ts, lower(trim(action_type, ' \t\n\r')) AS action_type,
       duration_s, device, (event_ts AT TIME ZONE 'UTC')::DATE AS day
FROM activity
WHERE event_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-07-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1
"""

LEARNER_SNAPSHOT_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
e AS (SELECT learner_id, count(*) AS n_enrollments, count(*) FILTER (WHERE completed) AS n_completed
      FROM enrollments GROUP BY 1),
a AS (SELECT learner_id, count(DISTINCT course_id) AS n_courses_active, max(event_ts) AS last_active_ts
      FROM c GROUP BY 1),
p AS (SELECT learner_id, count(DISTINCT payment_id) AS n_paid FROM payments
      WHERE pay_status = 'succeeded' GROUP BY 1),
f AS (SELECT learner_id, count(*) AS n_posts FROM forum_posts GROUP BY 1)
SELECT l.learner_id, l.signup_ts, upper(trim(l.country, ' \t\n\r')) AS country,
       coalesce(e.n_enrollments, 0)::BIGINT AS n_enrollments, coalesce(e.n_completed, 0)::BIGINT AS n_completed,
       coalesce(a.n_courses_active, 0)::BIGINT AS n_courses_active, a.last_active_ts,
       coalesce(p.n_paid, 0)::BIGINT AS n_paid, coalesce(f.n_posts, 0)::BIGINT AS n_posts
FROM learners l LEFT JOIN e USING (learner_id) LEFT JOIN a USING (learner_id)
LEFT JOIN p USING (learner_id) LEFT JOIN f USING (learner_id)
"""


def zero(col: str, dtype: str = "bigint"):
    """A count column that is 0, not null, where the left join found nothing."""
    return F.coalesce(F.col(col), F.lit(0)).cast(dtype).alias(col)


def snapshot(learners: DataFrame, enrollments: DataFrame, activity: DataFrame, payments: DataFrame,
             forum_posts: DataFrame) -> DataFrame:
    """One row per learner.  Every input is reduced to one row per learner_id before
    the joins, so all joins are between tables hash-partitioned on the same key."""
    e = enrollments.groupBy("learner_id").agg(F.count(F.lit(1)).alias("n_enrollments"),
                                             F.count_if(F.col("completed")).alias("n_completed"))
    a = (clean_events(activity, "learner_id", "course_id", "event_ts").groupBy("learner_id")
         .agg(F.count_distinct("course_id").alias("n_courses_active"), F.max("event_ts").alias("last_active_ts")))
    p = (payments.filter(F.col("pay_status") == "succeeded").groupBy("learner_id")
         .agg(F.count_distinct("payment_id").alias("n_paid")))
    f = forum_posts.groupBy("learner_id").agg(F.count(F.lit(1)).alias("n_posts"))
    out = (learners.select("learner_id", "signup_ts", norm_upper("country").alias("country"))
           .join(e, "learner_id", "left").join(a, "learner_id", "left")
           .join(p, "learner_id", "left").join(f, "learner_id", "left"))
    return out.select("learner_id", "signup_ts", "country", zero("n_enrollments"), zero("n_completed"),
                      zero("n_courses_active"), "last_active_ts", zero("n_paid"), zero("n_posts"))


def learner_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the published snapshot and return it; its readers keep the earlier one until the new one is complete."""
    path = f"{output_root(spark)}/learner_snapshot"
    fresh = snapshot(*[read_table(spark, base_dir, t) for t in
                       ("learners", "enrollments", "activity", "payments", "forum_posts")])
    replace_table(fresh, path)
    return read_version(spark, path, fresh.schema)


# ---------------------------------------------------------------- learner x course features

LEARNER_COURSE_FEATURES_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
e AS (SELECT learner_id, course_id, count(*) AS n_enrollments, bool_or(completed) AS completed
      FROM enrollments GROUP BY 1, 2),
a AS (SELECT learner_id, course_id, count(*) AS n_events, count(DISTINCT day) AS n_active_days,
             coalesce(sum(duration_s) FILTER (WHERE action_type LIKE 'video\\_%' ESCAPE '\\'
                                              AND duration_s BETWEEN 0 AND 86400), 0) AS video_seconds
      FROM c GROUP BY 1, 2),
q AS (SELECT learner_id, course_id, count(DISTINCT attempt_id) AS n_attempts FROM quiz_attempts GROUP BY 1, 2),
v AS (SELECT learner_id, course_id, avg(score / max_score) AS mean_frac
      FROM (SELECT DISTINCT * FROM quiz_attempts WHERE score IS NOT NULL AND score >= 0 AND score <= max_score)
      GROUP BY 1, 2),
f AS (SELECT learner_id, course_id, count(*) AS n_posts FROM forum_posts GROUP BY 1, 2)
SELECT e.learner_id, e.course_id, e.n_enrollments::BIGINT AS n_enrollments, e.completed,
       coalesce(a.n_events, 0)::BIGINT AS n_events, coalesce(a.n_active_days, 0)::BIGINT AS n_active_days,
       coalesce(a.video_seconds, 0)::DOUBLE AS video_seconds, coalesce(q.n_attempts, 0)::BIGINT AS n_attempts,
       v.mean_frac, coalesce(f.n_posts, 0)::BIGINT AS n_posts, co.course_level, co.list_price_usd
FROM e LEFT JOIN a USING (learner_id, course_id) LEFT JOIN q USING (learner_id, course_id)
LEFT JOIN v USING (learner_id, course_id) LEFT JOIN f USING (learner_id, course_id)
LEFT JOIN courses co ON co.course_id = e.course_id
"""


def course_features(enrollments: DataFrame, activity: DataFrame, quiz_attempts: DataFrame,
                    forum_posts: DataFrame, courses: DataFrame) -> DataFrame:
    keys = ["learner_id", "course_id"]
    e = enrollments.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_enrollments"),
                                       F.bool_or("completed").alias("completed"))
    ev = clean_events(activity, *keys, "event_ts", "action_type", "duration_s")
    video = F.when(is_video() & plausible_duration(), F.col("duration_s"))
    a = ev.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_events"),
                              F.count_distinct(epoch_day("event_ts")).alias("n_active_days"),
                              F.coalesce(F.sum(video), F.lit(0.0)).alias("video_seconds"))
    q = quiz_attempts.groupBy(*keys).agg(F.count_distinct("attempt_id").alias("n_attempts"))
    v = valid_attempts(quiz_attempts).groupBy(*keys).agg(F.avg("frac").alias("mean_frac"))
    f = forum_posts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_posts"))
    c = courses.select("course_id", "course_level", "list_price_usd")
    out = (e.join(a, keys, "left").join(q, keys, "left").join(v, keys, "left").join(f, keys, "left")
           .join(c, "course_id", "left"))
    return out.select(*keys, "n_enrollments", "completed", zero("n_events"), zero("n_active_days"),
                      zero("video_seconds", "double"), zero("n_attempts"), "mean_frac", zero("n_posts"),
                      "course_level", "list_price_usd")


def learner_course_features(spark: SparkSession, base_dir: str) -> DataFrame:
    path = new_run_dir(spark, "learner_course_features")
    feats = course_features(*[read_table(spark, base_dir, t) for t in
                              ("enrollments", "activity", "quiz_attempts", "forum_posts", "courses")])
    write_table(feats.repartition("learner_id"), path)
    return read_parquet(spark, path)


