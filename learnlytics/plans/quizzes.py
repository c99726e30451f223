"""Quiz results: validation, gradebook, standardized scores and per-course statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.prep import valid_attempts
from learnlytics.functions.time import in_span
from learnlytics.operators.quantiles import percentile_table
from learnlytics.session import new_run_dir
from learnlytics.sources import read_table
from learnlytics.sources.sinks import cut_lineage, read_parquet, write_table

VALID_ATTEMPTS_SQL = """
SELECT DISTINCT * FROM quiz_attempts
WHERE score IS NOT NULL AND score >= 0 AND score <= max_score
"""

# ---------------------------------------------------------------- validation

VALIDATE_QUIZ_ATTEMPTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM quiz_attempts),
r AS (SELECT attempt_id, learner_id, course_id,
        CASE WHEN score IS NULL THEN 'score_null'
             WHEN score < 0 THEN 'score_negative'
             WHEN score > max_score THEN 'score_above_max'
             WHEN attempt_no < 1 THEN 'bad_attempt_no'
             WHEN time_spent_s < 0 THEN 'bad_time'
             WHEN submitted_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
               OR submitted_ts >= TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 'bad_ts'
        END AS reason
      FROM d)
SELECT attempt_id, learner_id, course_id, reason IS NULL AS is_valid, reason FROM r
"""

def attempt_rules() -> list:
    """Range rules in the order they are checked; the first failing one is the reason."""
    return [
        ("score_null", F.col("score").isNull()),
        ("score_negative", F.col("score") < 0),
        ("score_above_max", F.col("score") > F.col("max_score")),
        ("bad_attempt_no", F.col("attempt_no") < 1),
        ("bad_time", F.col("time_spent_s") < 0),
        ("bad_ts", ~in_span("submitted_ts")),
    ]


def check_attempts(quiz_attempts: DataFrame) -> DataFrame:
    """Distinct attempts with ``reason`` = first failing rule (null when valid)."""
    reason = F.lit(None).cast("string")
    for name, failing in reversed(attempt_rules()):
        reason = F.when(failing, F.lit(name)).otherwise(reason)
    return (quiz_attempts.dropDuplicates(["attempt_id"])
            .withColumn("reason", reason)
            .withColumn("is_valid", F.col("reason").isNull()))


def split_attempts(checked: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid attempts and quarantined ones (with their reason) as two tables."""
    checked = cut_lineage(checked)
    write_table(checked.filter("is_valid").drop("reason", "is_valid"), valid_path)
    write_table(checked.filter(~F.col("is_valid")).drop("is_valid"), quarantine_path)


def validate_quiz_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "quiz_attempts_checked")
    split_attempts(check_attempts(read_table(spark, base_dir, "quiz_attempts")),
                   f"{run}/valid", f"{run}/quarantine")
    cols = ["attempt_id", "learner_id", "course_id"]
    valid = read_parquet(spark, f"{run}/valid").select(
        *cols, F.lit(True).alias("is_valid"), F.lit(None).cast("string").alias("reason"))
    bad = read_parquet(spark, f"{run}/quarantine").select(*cols, F.lit(False).alias("is_valid"), "reason")
    return valid.unionByName(bad)


# ---------------------------------------------------------------- gradebook

QUIZ_GRADEBOOK_SQL = f"""
WITH v AS ({VALID_ATTEMPTS_SQL}),
f AS (SELECT *, score / max_score AS frac,
        row_number() OVER (PARTITION BY learner_id, course_id, quiz_no
                           ORDER BY attempt_no, submitted_ts, attempt_id) AS r1,
        row_number() OVER (PARTITION BY learner_id, course_id, quiz_no
                           ORDER BY attempt_no DESC, submitted_ts DESC, attempt_id DESC) AS r2
      FROM v)
SELECT learner_id, course_id, quiz_no, count(DISTINCT attempt_id)::BIGINT AS n_attempts,
       max(frac) AS best_frac, max(frac) FILTER (WHERE r1 = 1) AS first_frac,
       max(frac) FILTER (WHERE r2 = 1) AS last_frac, max(submitted_ts) AS last_submitted_ts
FROM f GROUP BY learner_id, course_id, quiz_no
"""


def gradebook(quiz_attempts: DataFrame) -> DataFrame:
    v = valid_attempts(quiz_attempts)
    order = [F.col("attempt_no"), F.col("submitted_ts"), F.col("attempt_id")]
    return (v.groupBy("learner_id", "course_id", "quiz_no")
            .agg(F.count_distinct("attempt_id").alias("n_attempts"),
                 F.max("frac").alias("best_frac"),
                 F.min(F.struct(*order, F.col("frac"))).alias("_first"),
                 F.max(F.struct(*order, F.col("frac"))).alias("_last"),
                 F.max("submitted_ts").alias("last_submitted_ts"))
            .select("learner_id", "course_id", "quiz_no", "n_attempts", "best_frac",
                    F.col("_first.frac").alias("first_frac"), F.col("_last.frac").alias("last_frac"),
                    "last_submitted_ts"))


def quiz_gradebook(spark: SparkSession, base_dir: str) -> DataFrame:
    return gradebook(read_table(spark, base_dir, "quiz_attempts"))


# ---------------------------------------------------------------- standardized scores

STANDARDIZE_QUIZ_SCORES_SQL = f"""
WITH v AS (SELECT *, score / max_score AS frac FROM ({VALID_ATTEMPTS_SQL})),
s AS (SELECT course_id, quiz_no, avg(frac) AS m, stddev_samp(frac) AS sd FROM v GROUP BY 1, 2)
SELECT v.attempt_id, v.course_id, v.quiz_no, v.frac,
       CASE WHEN s.sd IS NULL OR s.sd = 0 THEN NULL ELSE (v.frac - s.m) / s.sd END AS z
FROM v JOIN s ON v.course_id = s.course_id AND v.quiz_no = s.quiz_no
"""


def standardized_scores(quiz_attempts: DataFrame) -> DataFrame:
    v = valid_attempts(quiz_attempts)
    # one row of moments per (course, quiz): reduced with a partial aggregate, then
    # joined back, so a popular course never lands in a single task
    moments = (v.groupBy("course_id", "quiz_no")
               .agg(F.avg("frac").alias("_m"), F.stddev_samp("frac").alias("_sd")))
    return (v.join(moments, ["course_id", "quiz_no"])
            .select("attempt_id", "course_id", "quiz_no", "frac",
                    F.when(F.col("_sd").isNotNull() & (F.col("_sd") != 0),
                           (F.col("frac") - F.col("_m")) / F.col("_sd")).alias("z")))


def standardize_quiz_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return standardized_scores(read_table(spark, base_dir, "quiz_attempts"))


# ---------------------------------------------------------------- per-course statistics

QUIZ_SCORE_DESCRIBE_SQL = f"""
WITH v AS (SELECT course_id, score / max_score AS frac FROM ({VALID_ATTEMPTS_SQL}))
SELECT course_id, count(*)::BIGINT AS n, avg(frac) AS mean, stddev_samp(frac) AS sd,
       min(frac) AS min, quantile_cont(frac, 0.25) AS p25, quantile_cont(frac, 0.5) AS p50,
       quantile_cont(frac, 0.75) AS p75, max(frac) AS max
FROM v GROUP BY course_id
"""


def describe_scores(quiz_attempts: DataFrame) -> DataFrame:
    v = valid_attempts(quiz_attempts)
    # score fractions take few distinct values (half points out of 10, 20 or 100),
    # so the exact one-pass percentile holds a small map per course
    q = percentile_table(v, ["course_id"], "frac", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    m = v.groupBy("course_id").agg(F.avg("frac").alias("mean"), F.stddev_samp("frac").alias("sd"),
                                   F.min("frac").alias("min"), F.max("frac").alias("max"))
    return q.join(m, "course_id").select("course_id", "n", "mean", "sd", "min", "p25", "p50", "p75", "max")


def quiz_score_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe_scores(read_table(spark, base_dir, "quiz_attempts"))


QUIZ_TIME_SCORE_CORRELATION_SQL = f"""
WITH v AS (SELECT course_id, time_spent_s::DOUBLE AS x, score / max_score AS y
           FROM ({VALID_ATTEMPTS_SQL}) WHERE time_spent_s IS NOT NULL)
SELECT course_id, count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS pearson_r,
       CASE WHEN count(*) >= 2 THEN covar_samp(x, y) END AS cov_xy,
       CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope
FROM v GROUP BY course_id
"""


def _fit(x: str, y: str) -> list:
    """Least-squares pieces of y on x; nulls where the variance of x or y is zero."""
    vx, vy = F.var_pop(x), F.var_pop(y)
    return [vx.alias("_vx"), vy.alias("_vy"), F.covar_pop(x, y).alias("_cxy"),
            F.covar_samp(x, y).alias("_cs"),
            F.avg(x).alias("_mx"), F.avg(y).alias("_my"), F.count(F.lit(1)).alias("n")]


def _with_r(moments: DataFrame) -> DataFrame:
    """Pearson r from the moments; ``try_divide`` keeps zero variance a null."""
    return moments.withColumn("_r", F.try_divide(F.col("_cxy"), F.sqrt(F.col("_vx") * F.col("_vy"))))


def time_score_correlation(quiz_attempts: DataFrame) -> DataFrame:
    v = (valid_attempts(quiz_attempts).filter(F.col("time_spent_s").isNotNull())
         .select("course_id", F.col("time_spent_s").cast("double").alias("x"), F.col("frac").alias("y")))
    s = _with_r(v.groupBy("course_id").agg(*_fit("x", "y")))
    return s.select(
        "course_id", "n",
        F.when((F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r")).alias("pearson_r"),
        F.when(F.col("n") >= 2, F.col("_cs")).alias("cov_xy"),
        F.when(F.col("_vx") > 0, F.try_divide("_cxy", "_vx")).alias("slope"))


def quiz_time_score_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_score_correlation(read_table(spark, base_dir, "quiz_attempts"))


ATTEMPT_LEARNING_REGRESSION_SQL = f"""
WITH v AS (SELECT course_id, attempt_no::DOUBLE AS x, score / max_score AS y FROM ({VALID_ATTEMPTS_SQL})),
s AS (SELECT course_id, count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
             avg(x) AS mx, avg(y) AS my, corr(x, y) AS r FROM v GROUP BY course_id)
SELECT course_id, n::BIGINT AS n,
       CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN vx > 0 AND vy > 0 THEN r * r END AS r2
FROM s
"""


def learning_regression(quiz_attempts: DataFrame) -> DataFrame:
    v = valid_attempts(quiz_attempts).select(
        "course_id", F.col("attempt_no").cast("double").alias("x"), F.col("frac").alias("y"))
    s = _with_r(v.groupBy("course_id").agg(*_fit("x", "y")))
    slope = F.try_divide("_cxy", "_vx")
    ok = F.col("_vx") > 0
    return s.select("course_id", "n",
                    F.when(ok, slope).alias("slope"),
                    F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                    F.when(ok & (F.col("_vy") > 0), F.col("_r") * F.col("_r")).alias("r2"))


def attempt_learning_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return learning_regression(read_table(spark, base_dir, "quiz_attempts"))
