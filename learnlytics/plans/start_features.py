"""Training rows for completion models, with only what was known when each enrollment began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.prep import earliest_delivery
from learnlytics.functions.text import norm_upper
from learnlytics.functions.time import MICROS_PER_DAY
from learnlytics.operators.history import totals_before
from learnlytics.session import new_run_dir
from learnlytics.sources import read_table
from learnlytics.sources.sinks import read_parquet, write_table

WINDOW_DAYS = 28

ENROLLMENT_FEATURES_AT_START_SQL = """
WITH ev AS (SELECT event_id, min(learner_id) AS learner_id, min(event_ts) AS event_ts, min(ingest_ts) AS ingest_ts
            FROM activity GROUP BY event_id),
ids AS (SELECT row_number() OVER () AS rid, * FROM enrollments),
prior AS (SELECT e.rid, count(*) AS n, count(*) FILTER (WHERE p.completed AND p.completed_ts < e.enrolled_ts) AS done
          FROM ids e JOIN enrollments p ON p.learner_id = e.learner_id AND p.enrolled_ts < e.enrolled_ts GROUP BY 1),
events AS (SELECT e.rid, count(*) AS n FROM ids e JOIN ev ON ev.learner_id = e.learner_id AND ev.event_ts < e.enrolled_ts
             AND ev.event_ts >= e.enrolled_ts - INTERVAL 28 DAY AND ev.ingest_ts < e.enrolled_ts GROUP BY 1),
quiz AS (SELECT e.rid, avg(q.score / q.max_score) AS mean_frac
         FROM ids e JOIN (SELECT DISTINCT * FROM quiz_attempts WHERE score BETWEEN 0 AND max_score AND max_score > 0) q
           ON q.learner_id = e.learner_id AND q.submitted_ts < e.enrolled_ts GROUP BY 1),
profile AS (SELECT e.rid, arg_max(struct_pack(op := p.op, country := p.country), p.seq) AS last
            FROM ids e JOIN profile_changes p ON p.learner_id = e.learner_id AND p.changed_ts < e.enrolled_ts GROUP BY 1),
course AS (SELECT e.rid, count(*) AS n FROM ids e JOIN enrollments p ON p.course_id = e.course_id
             AND p.enrolled_ts < e.enrolled_ts AND p.enrolled_ts >= e.enrolled_ts - INTERVAL 28 DAY GROUP BY 1)
SELECT e.enroll_id, coalesce(prior.n, 0)::BIGINT AS n_prior, coalesce(prior.done, 0)::BIGINT AS n_prior_completed,
       coalesce(events.n, 0)::BIGINT AS n_events_28d, quiz.mean_frac,
       CASE WHEN profile.last.op <> 'delete' THEN upper(trim(profile.last.country, ' \t\n\r')) END AS country,
       coalesce(course.n, 0)::BIGINT AS n_course_28d, e.completed
FROM ids e LEFT JOIN prior USING (rid) LEFT JOIN events USING (rid) LEFT JOIN quiz USING (rid)
LEFT JOIN profile USING (rid) LEFT JOIN course USING (rid)
"""


def _counted(rows: DataFrame, key: str, name: str, start: str, end: str | None = None) -> DataFrame:
    """Changes that add 1 to ``name`` at ``start``, and take it away at ``end``."""
    added = rows.select(key, F.col(start).alias("at"), F.lit(1).cast("long").alias(name))
    return added if end is None else added.unionByName(rows.select(key, F.col(end).alias("at"), F.lit(-1).cast("long").alias(name)))


def features_at_start(enrollments: DataFrame, activity: DataFrame, quiz_attempts: DataFrame,
                      profile_changes: DataFrame) -> DataFrame:
    """One row per enrollment row with its learner's and course's history before ``enrolled_ts``.

    An event counts from the moment it has both happened and arrived, until 28 days after it
    happened.  Where the learner or the course is null, its counts are 0.
    """
    length = WINDOW_DAYS * MICROS_PER_DAY
    enrolled = enrollments.withColumn("at", F.unix_micros("enrolled_ts")).withColumn("until", F.col("at") + length)
    finished = (enrolled.filter(F.col("completed") & F.col("completed_ts").isNotNull() & F.col("at").isNotNull())
                .withColumn("done", F.greatest("at", F.unix_micros("completed_ts"))))
    events = (earliest_delivery(activity.select("event_id", "ingest_ts", "learner_id", "event_ts"))
              .filter(F.col("event_ts").isNotNull() & F.col("ingest_ts").isNotNull())
              .select("learner_id", F.greatest(F.unix_micros("event_ts"), F.unix_micros("ingest_ts")).alias("known"),
                      (F.unix_micros("event_ts") + length).alias("until")).filter("known < until"))
    attempts = (quiz_attempts.filter(F.col("score").between(0, F.col("max_score")) & (F.col("max_score") > 0)).distinct()
                .select("learner_id", F.unix_micros("submitted_ts").alias("at"), (F.col("score") / F.col("max_score")).alias("frac"),
                        F.lit(1).cast("long").alias("n_frac")))
    profiles = profile_changes.select("learner_id", F.unix_micros("changed_ts").alias("at"),
                                      F.struct("seq", "op", norm_upper("country").alias("country")).alias("profile"))
    changes = _counted(enrolled, "learner_id", "n_prior", "at")
    for more in (_counted(finished, "learner_id", "n_prior_completed", "done"),
                 _counted(events, "learner_id", "n_events_28d", "known", "until"), attempts, profiles):
        changes = changes.unionByName(more, allowMissingColumns=True)
    of_learner = totals_before(changes, enrolled, "learner_id", ["n_prior", "n_prior_completed", "n_events_28d", "frac", "n_frac"],
                               ["profile"])
    of_course = totals_before(_counted(enrolled, "course_id", "n_course_28d", "at", "until"), enrolled, "course_id", ["n_course_28d"])
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (enrolled.join(of_learner, ["learner_id", "at"], "left").join(of_course, ["course_id", "at"], "left")
            .select("enroll_id", count("n_prior"), count("n_prior_completed"), count("n_events_28d"),
                    (F.col("frac") / F.col("n_frac")).alias("mean_frac"),
                    F.when(F.col("profile.op") != "delete", F.col("profile.country")).alias("country"),
                    count("n_course_28d"), "completed"))


def enrollment_features_at_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the training table of all enrollments and read it back."""
    path = new_run_dir(spark, "enrollment_features_at_start")
    write_table(features_at_start(*(read_table(spark, base_dir, t) for t in
                                    ("enrollments", "activity", "quiz_attempts", "profile_changes"))), path)
    return read_parquet(spark, path)
