"""Experiments and statistical tests: A/B readouts, sample ratio, t and chi-square
tests, bootstrap intervals and survival curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.functions.prep import exposures, is_video
from learnlytics.functions.stats import chi2_sf_udf, normal_p_udf, t_p_udf
from learnlytics.functions.text import norm_code
from learnlytics.functions.time import SPAN_END, epoch_day, seconds_between, ts_lit
from learnlytics.operators.bootstrap import replicate_means
from learnlytics.sources import read_table

# The arms each experiment was designed with; the intended split is equal.
EXPERIMENT_ARMS = {
    "checkout_page_v2": ["control", "treatment"],
    "reminder_email": ["control", "daily", "weekly"],
    "video_speed_default": ["control", "treatment"],
}


def arms(assignments: DataFrame, experiment: str) -> DataFrame:
    """Uncontaminated learners of one experiment with their arm and first exposure."""
    return (exposures(assignments)
            .filter((F.col("experiment") == experiment) & ~F.col("contaminated"))
            .select("learner_id", "variant", "first_ts"))


# ---------------------------------------------------------------- checkout readout

def conversion_readout(arm_rows: DataFrame, payments: DataFrame, days: int = 14,
                       control: str = "control", treatment: str = "treatment") -> DataFrame:
    ok = payments.filter(F.col("pay_status") == "succeeded").select(F.col("learner_id").alias("_pl"), "created_ts")
    cond = ((arm_rows["learner_id"] == ok["_pl"]) & (ok["created_ts"] >= arm_rows["first_ts"])
            & (ok["created_ts"] < arm_rows["first_ts"] + F.make_interval(days=F.lit(days))))
    converted = arm_rows.join(ok, cond, "left_semi").select("learner_id", F.lit(1).alias("_c"))
    per_arm = (arm_rows.filter(F.col("variant").isin(control, treatment))
               .join(converted, "learner_id", "left")
               .groupBy("variant").agg(F.count(F.lit(1)).alias("n"), F.count("_c").alias("n_converted"))
               .withColumn("rate", F.col("n_converted") / F.col("n")))
    # two rows: the control figures are carried to the treatment row by a window over both
    whole = Window.partitionBy()

    def c(col: str):
        return F.max(F.when(F.col("variant") == control, F.col(col))).over(whole)

    pooled = (F.col("n_converted") + c("n_converted")) / (F.col("n") + c("n"))
    se = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / c("n")))
    is_t = F.col("variant") == treatment
    out = (per_arm.withColumn("lift", F.when(is_t, F.col("rate") - c("rate")))
           .withColumn("z", F.when(is_t, F.try_divide(F.col("rate") - c("rate"), se))))
    return out.select("variant", "n", "n_converted", "rate", "lift", "z",
                      F.when(is_t & F.col("z").isNotNull(), normal_p_udf("z")).alias("p_value"))


EXPOSURE_SQL = """
SELECT experiment, learner_id, min(assigned_ts) AS first_ts, min(variant) AS variant,
       count(DISTINCT variant) > 1 AS contaminated
FROM (SELECT DISTINCT * FROM experiment_assignments) GROUP BY 1, 2
"""

# Everything but the p-value (DuckDB has no normal tail function).
CHECKOUT_READOUT_STATS_SQL = f"""
WITH e AS ({EXPOSURE_SQL}),
a AS (SELECT * FROM e WHERE experiment = 'checkout_page_v2' AND NOT contaminated
        AND variant IN ('control', 'treatment')),
c AS (SELECT a.variant, a.learner_id,
             EXISTS (SELECT 1 FROM payments p WHERE p.learner_id = a.learner_id AND p.pay_status = 'succeeded'
                     AND p.created_ts >= a.first_ts AND p.created_ts < a.first_ts + INTERVAL 14 DAY) AS conv
      FROM a),
r AS (SELECT variant, count(*)::BIGINT AS n, count(*) FILTER (WHERE conv)::BIGINT AS n_converted,
             (count(*) FILTER (WHERE conv)) / count(*) AS rate FROM c GROUP BY variant),
k AS (SELECT * FROM r WHERE variant = 'control')
SELECT r.variant, r.n, r.n_converted, r.rate,
       CASE WHEN r.variant = 'treatment' THEN r.rate - k.rate END AS lift,
       CASE WHEN r.variant = 'treatment' THEN (r.rate - k.rate) /
            sqrt(((r.n_converted + k.n_converted) / (r.n + k.n)) * (1 - (r.n_converted + k.n_converted) / (r.n + k.n))
                 * (1.0 / r.n + 1.0 / k.n)) END AS z,
       NULL::DOUBLE AS p_value
FROM r, k
"""


def checkout_experiment_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversion_readout(arms(read_table(spark, base_dir, "experiment_assignments"), "checkout_page_v2"),
                              read_table(spark, base_dir, "payments"))


# ---------------------------------------------------------------- video speed readout

VIDEO_SPEED_READOUT_SQL = f"""
WITH e AS ({EXPOSURE_SQL}),
a AS (SELECT * FROM e WHERE experiment = 'video_speed_default' AND NOT contaminated),
v AS (SELECT learner_id, event_ts FROM activity WHERE lower(trim(action_type, ' \t\n\r')) LIKE 'video\\_%' ESCAPE '\\'),
d AS (SELECT a.learner_id, any_value(a.variant) AS variant,
             count(DISTINCT v.event_ts::DATE) FILTER (WHERE v.event_ts >= a.first_ts) AS after,
             count(DISTINCT v.event_ts::DATE) FILTER (WHERE v.event_ts < a.first_ts) AS before
      FROM a LEFT JOIN v ON v.learner_id = a.learner_id AND v.event_ts >= a.first_ts - INTERVAL 28 DAY
        AND v.event_ts < a.first_ts + INTERVAL 28 DAY GROUP BY a.learner_id),
s AS (SELECT CASE WHEN var_samp(before) > 0 THEN covar_samp(after, before) / var_samp(before) ELSE 0 END AS slope,
             avg(before) AS mean_before FROM d),
j AS (SELECT d.*, after - slope * (before - mean_before) AS adjusted FROM d, s)
SELECT variant, count(*) AS n_learners, avg(before) AS mean_before, avg(after) AS mean_after, avg(adjusted) AS mean_adjusted,
       stddev_samp(adjusted) / sqrt(count(*)) AS std_error
FROM j GROUP BY 1
"""


def adjusted_video_days(arm_rows: DataFrame, activity: DataFrame, days: int = 28) -> DataFrame:
    """Days with video in the four weeks after exposure, adjusted for those in the four weeks before.

    One regression slope for all arms tells how much of a learner's days afterwards their earlier
    habit explains.  Taking that off leaves the mean difference as it is and its error smaller.
    """
    # a day holds one edge of a span at most, so its first and last event tell whether it counts
    watched = (activity.filter(is_video(norm_code("action_type")))
               .groupBy("learner_id", epoch_day("event_ts").alias("day"))
               .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last")))
    span = F.make_interval(days=F.lit(days))
    after = (F.col("last") >= F.col("first_ts")) & (F.col("first") < F.col("first_ts") + span)
    before = (F.col("first") < F.col("first_ts")) & (F.col("last") >= F.col("first_ts") - span)
    each = (arm_rows.join(watched, "learner_id", "left").groupBy("variant", "learner_id")
            .agg(F.count_if(after).alias("after"), F.count_if(before).alias("before")))
    moments = each.rollup("variant").agg(
        F.grouping("variant").alias("all_arms"), F.count("*").alias("n_learners"), F.avg("before").alias("mean_before"),
        F.avg("after").alias("mean_after"), F.var_samp("before").alias("var_before"), F.var_samp("after").alias("var_after"),
        F.covar_samp("before", "after").alias("cov"))
    # one row for each arm and one for all, whose figures every row needs
    of_all = lambda c: F.max(F.when(F.col("all_arms") == 1, c)).over(Window.partitionBy())
    slope = F.coalesce(F.try_divide(of_all(F.col("cov")), of_all(F.col("var_before"))), F.lit(0.0))
    left = F.col("var_after") + F.col("slope") ** 2 * F.col("var_before") - 2 * F.col("slope") * F.col("cov")
    return (moments.withColumn("slope", slope).withColumn("mean_all", of_all(F.col("mean_before"))).filter("all_arms = 0")
            .select("variant", "n_learners", "mean_before", "mean_after",
                    (F.col("mean_after") - F.col("slope") * (F.col("mean_before") - F.col("mean_all"))).alias("mean_adjusted"),
                    F.when(F.col("n_learners") > 1, F.sqrt(F.greatest(left, F.lit(0.0)) / F.col("n_learners"))).alias("std_error")))


def video_speed_experiment_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjusted_video_days(arms(read_table(spark, base_dir, "experiment_assignments"), "video_speed_default"),
                               read_table(spark, base_dir, "activity"))


# ---------------------------------------------------------------- sample ratio

def sample_ratio(assignments: DataFrame, design: dict[str, list[str]] = EXPERIMENT_ARMS,
                 alpha: float = 0.001) -> DataFrame:
    spark = assignments.sparkSession
    exp = exposures(assignments)
    design_rows = spark.createDataFrame([(e, v) for e, vs in design.items() for v in vs], "experiment string, variant string")
    counts = (exp.filter(~F.col("contaminated")).groupBy("experiment", "variant")
              .agg(F.count(F.lit(1)).alias("obs")))
    cells = design_rows.join(counts, ["experiment", "variant"], "left").fillna(0, ["obs"])
    per_exp = cells.groupBy("experiment").agg(
        F.sum("obs").alias("n_learners"), F.count(F.lit(1)).alias("k"),
        F.collect_list("obs").alias("_obs"))
    expected = F.col("n_learners") / F.col("k")
    chi2 = F.aggregate("_obs", F.lit(0.0), lambda acc, o: acc + (o - expected) * (o - expected) / expected)
    contaminated = (exp.filter(F.col("contaminated")).groupBy("experiment")
                    .agg(F.count(F.lit(1)).alias("n_contaminated")))
    out = (per_exp.join(contaminated, "experiment", "left")
           .select("experiment", F.col("n_learners").cast("bigint"),
                   F.coalesce("n_contaminated", F.lit(0)).cast("bigint").alias("n_contaminated"),
                   F.when(F.col("n_learners") > 0, chi2).alias("chi2"), (F.col("k") - 1).cast("int").alias("dof")))
    out = out.withColumn("p_value", chi2_sf_udf("chi2", F.col("dof").cast("double")))
    return out.withColumn("srm", F.col("p_value") < alpha)


def sample_ratio_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_ratio(read_table(spark, base_dir, "experiment_assignments"))


# ---------------------------------------------------------------- reminder e-mail effect

REMINDER_EMAIL_EFFECT_SQL = f"""
WITH e AS ({EXPOSURE_SQL}),
a AS (SELECT * FROM e WHERE experiment = 'reminder_email' AND NOT contaminated),
j AS (SELECT a.variant, a.learner_id, en.enroll_id, en.completed, en.final_grade
      FROM a LEFT JOIN enrollments en ON en.learner_id = a.learner_id AND en.enrolled_ts >= a.first_ts)
SELECT variant, count(DISTINCT learner_id)::BIGINT AS n_learners, count(enroll_id)::BIGINT AS n_enrollments,
       count(*) FILTER (WHERE completed)::BIGINT AS n_completed,
       CASE WHEN count(enroll_id) > 0 THEN (count(*) FILTER (WHERE completed)) / count(enroll_id) END AS completion_rate,
       avg(final_grade) FILTER (WHERE completed) AS mean_grade
FROM j GROUP BY variant
"""


def reminder_effect(assignments: DataFrame, enrollments: DataFrame) -> DataFrame:
    a = arms(assignments, "reminder_email")
    n_learners = a.groupBy("variant").agg(F.count(F.lit(1)).alias("n_learners"))
    e = enrollments.select(F.col("learner_id").alias("_el"), "enrolled_ts", "completed", "final_grade")
    after = a.join(e, (a["learner_id"] == e["_el"]) & (e["enrolled_ts"] >= a["first_ts"]))
    per = after.groupBy("variant").agg(
        F.count(F.lit(1)).alias("n_enrollments"), F.count_if("completed").alias("n_completed"),
        F.avg(F.when(F.col("completed"), F.col("final_grade"))).alias("mean_grade"))
    out = n_learners.join(per, "variant", "left")
    return out.select("variant", "n_learners",
                      F.coalesce("n_enrollments", F.lit(0)).cast("bigint").alias("n_enrollments"),
                      F.coalesce("n_completed", F.lit(0)).cast("bigint").alias("n_completed"),
                      F.when(F.col("n_enrollments") > 0, F.col("n_completed") / F.col("n_enrollments"))
                      .alias("completion_rate"), "mean_grade")


def reminder_email_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return reminder_effect(read_table(spark, base_dir, "experiment_assignments"),
                           read_table(spark, base_dir, "enrollments"))


# ---------------------------------------------------------------- Welch t-test

# Everything but the p-value (DuckDB has no Student t tail function).
WELCH_STATS_SQL = """
WITH g AS (SELECT c.course_level, c.list_price_usd > 0 AS paid, e.final_grade AS x
           FROM enrollments e JOIN courses c ON e.course_id = c.course_id
           WHERE e.completed AND e.final_grade IS NOT NULL),
s AS (SELECT course_level,
             count(*) FILTER (WHERE paid) AS n1, count(*) FILTER (WHERE NOT paid) AS n0,
             avg(x) FILTER (WHERE paid) AS m1, avg(x) FILTER (WHERE NOT paid) AS m0,
             var_samp(x) FILTER (WHERE paid) AS v1, var_samp(x) FILTER (WHERE NOT paid) AS v0
      FROM g GROUP BY 1)
SELECT course_level, n1::BIGINT AS n_paid, n0::BIGINT AS n_free, m1 AS mean_paid, m0 AS mean_free,
       CASE WHEN n1 >= 2 AND n0 >= 2 AND v1 / n1 + v0 / n0 > 0 THEN (m1 - m0) / sqrt(v1 / n1 + v0 / n0) END AS t,
       CASE WHEN n1 >= 2 AND n0 >= 2 AND v1 / n1 + v0 / n0 > 0 THEN power(v1 / n1 + v0 / n0, 2) /
            (power(v1 / n1, 2) / (n1 - 1) + power(v0 / n0, 2) / (n0 - 1)) END AS df,
       NULL::DOUBLE AS p_value
FROM s
"""


def welch_by_level(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    g = (enrollments.filter(F.col("completed") & F.col("final_grade").isNotNull()).select("course_id", "final_grade")
         .join(courses.select("course_id", "course_level", (F.col("list_price_usd") > 0).alias("paid")), "course_id"))
    x = F.col("final_grade")
    s = g.groupBy("course_level").agg(
        F.count_if("paid").alias("n_paid"), F.count_if(~F.col("paid")).alias("n_free"),
        F.avg(F.when(F.col("paid"), x)).alias("mean_paid"), F.avg(F.when(~F.col("paid"), x)).alias("mean_free"),
        F.var_samp(F.when(F.col("paid"), x)).alias("_v1"), F.var_samp(F.when(~F.col("paid"), x)).alias("_v0"))
    a, b = F.col("_v1") / F.col("n_paid"), F.col("_v0") / F.col("n_free")
    ok = (F.col("n_paid") >= 2) & (F.col("n_free") >= 2) & (a + b > 0)
    t = F.when(ok, (F.col("mean_paid") - F.col("mean_free")) / F.sqrt(a + b))
    df = F.when(ok, (a + b) * (a + b) / (a * a / (F.col("n_paid") - 1) + b * b / (F.col("n_free") - 1)))
    out = s.withColumn("t", t).withColumn("df", df)
    return out.select("course_level", "n_paid", "n_free", "mean_paid", "mean_free", "t", "df",
                      t_p_udf("t", "df").alias("p_value"))


def paid_vs_free_grade_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return welch_by_level(read_table(spark, base_dir, "enrollments"), read_table(spark, base_dir, "courses"))


# ---------------------------------------------------------------- chi-square independence

# Everything but the p-value (DuckDB has no chi-square tail function).
CHI_SQUARE_STATS_SQL = """
WITH j AS (SELECT c.course_level, e.completed FROM enrollments e JOIN courses c ON e.course_id = c.course_id),
o AS (SELECT course_level, count(*) FILTER (WHERE completed) AS o1, count(*) FILTER (WHERE NOT completed) AS o0,
             count(*) AS r FROM j GROUP BY 1),
t AS (SELECT sum(o1) AS c1, sum(o0) AS c0, sum(r) AS n, count(*) AS k FROM o)
SELECT t.n::BIGINT AS n,
       sum(power(o.o1 - o.r * t.c1 / t.n, 2) / (o.r * t.c1 / t.n)
           + power(o.o0 - o.r * t.c0 / t.n, 2) / (o.r * t.c0 / t.n)) AS chi2,
       CAST(any_value(t.k) - 1 AS INTEGER) AS dof, NULL::DOUBLE AS p_value,
       sqrt(sum(power(o.o1 - o.r * t.c1 / t.n, 2) / (o.r * t.c1 / t.n)
           + power(o.o0 - o.r * t.c0 / t.n, 2) / (o.r * t.c0 / t.n)) / t.n) AS cramers_v
FROM o, t GROUP BY t.n
"""


def level_completion_test(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    j = (enrollments.select("course_id", "completed")
         .join(courses.select("course_id", "course_level"), "course_id"))
    o = j.groupBy("course_level").agg(F.count_if("completed").alias("o1"), F.count_if(~F.col("completed")).alias("o0"),
                                      F.count(F.lit(1)).alias("r"))
    whole = Window.partitionBy()
    c1, c0, n = F.sum("o1").over(whole), F.sum("o0").over(whole), F.sum("r").over(whole)
    e1, e0 = F.col("r") * c1 / n, F.col("r") * c0 / n
    cells = o.select("r", (F.try_divide((F.col("o1") - e1) ** 2, e1) + F.try_divide((F.col("o0") - e0) ** 2, e0)).alias("_x"))
    out = cells.agg(F.sum("r").alias("n"), F.sum("_x").alias("chi2"), F.count(F.lit(1)).alias("_k"))
    out = out.select(F.col("n").cast("bigint"), "chi2", (F.col("_k") - 1).cast("int").alias("dof"),
                     F.sqrt(F.col("chi2") / F.col("n")).alias("cramers_v"))
    return out.select("n", "chi2", "dof", chi2_sf_udf("chi2", F.col("dof").cast("double")).alias("p_value"),
                      "cramers_v")


def level_completion_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    return level_completion_test(read_table(spark, base_dir, "enrollments"), read_table(spark, base_dir, "courses"))


# ---------------------------------------------------------------- bootstrap interval

def bootstrap_interval(enrollments: DataFrame, courses: DataFrame, replicates: int = 1000,
                       seed: int = 7) -> DataFrame:
    g = (enrollments.filter(F.col("completed") & F.col("final_grade").isNotNull()).select("course_id", "final_grade")
         .join(courses.select("course_id", "course_level"), "course_id"))
    exact = g.groupBy("course_level").agg(F.count(F.lit(1)).alias("n"), F.avg("final_grade").alias("mean"))
    reps = replicate_means(g, "course_level", "final_grade", replicates, seed)
    # at most `replicates` means per level: the exact percentile is cheap here
    bounds = reps.groupBy("course_level").agg(F.percentile("mean", 0.025).alias("_lo"),
                                              F.percentile("mean", 0.975).alias("_hi"))
    return (exact.join(bounds, "course_level", "left")
            .select("course_level", "n", "mean", F.least("_lo", "mean").alias("lower"),
                    F.greatest("_hi", "mean").alias("upper")))


def bootstrap_grade_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    return bootstrap_interval(read_table(spark, base_dir, "enrollments"), read_table(spark, base_dir, "courses"))


# ---------------------------------------------------------------- Kaplan-Meier

COMPLETION_SURVIVAL_BY_LEVEL_SQL = """
WITH j AS (SELECT c.course_level,
                  (e.completed AND e.completed_ts IS NOT NULL) AS ev,
                  CAST(floor((epoch_us(CASE WHEN e.completed AND e.completed_ts IS NOT NULL THEN e.completed_ts
                                            ELSE TIMESTAMPTZ '2026-07-01 00:00:00+00' END)
                              - epoch_us(e.enrolled_ts)) / 86400e6) AS INTEGER) AS t
           FROM enrollments e JOIN courses c ON e.course_id = c.course_id),
g AS (SELECT course_level, t, count(*) FILTER (WHERE ev) AS d, count(*) FILTER (WHERE NOT ev) AS c, count(*) AS m
      FROM j GROUP BY 1, 2),
r AS (SELECT *, sum(m) OVER (PARTITION BY course_level ORDER BY t DESC) AS at_risk,
             coalesce(sum(c) OVER (PARTITION BY course_level ORDER BY t
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS censored_before
      FROM g)
SELECT course_level, t, at_risk::BIGINT AS at_risk, d::BIGINT AS events, censored_before::BIGINT AS censored_before,
       exp(sum(ln(1 - d / at_risk)) OVER (PARTITION BY course_level ORDER BY t)) AS survival
FROM r WHERE d > 0
QUALIFY true
"""


def kaplan_meier(enrollments: DataFrame, courses: DataFrame, censor_at: str = SPAN_END) -> DataFrame:
    event = F.col("completed") & F.col("completed_ts").isNotNull()
    end = F.when(event, F.col("completed_ts")).otherwise(ts_lit(censor_at))
    j = (enrollments.select(event.alias("ev"),
                            F.floor(seconds_between("enrolled_ts", end) / 86400.0).cast("int").alias("t"),
                            "course_id")
         .join(courses.select("course_id", "course_level"), "course_id"))
    g = j.groupBy("course_level", "t").agg(F.count_if("ev").alias("d"), F.count_if(~F.col("ev")).alias("c"),
                                           F.count(F.lit(1)).alias("m"))
    # one row per level and whole day: the windows sort a bounded list
    later = Window.partitionBy("course_level").orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("course_level").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    r = (g.withColumn("at_risk", F.sum("m").over(later))
         .withColumn("censored_before", F.coalesce(F.sum("c").over(earlier), F.lit(0))))
    ev = r.filter(F.col("d") > 0).withColumn("_f", 1 - F.col("d") / F.col("at_risk"))
    upto = Window.partitionBy("course_level").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    zero_seen = F.max(F.when(F.col("_f") <= 0, 1).otherwise(0)).over(upto)
    log_sum = F.sum(F.when(F.col("_f") > 0, F.log(F.col("_f"))).otherwise(0.0)).over(upto)
    surv = F.when(zero_seen == 1, F.lit(0.0)).otherwise(F.exp(log_sum))
    return ev.select("course_level", "t", F.col("at_risk").cast("bigint"), F.col("d").cast("bigint").alias("events"),
                     F.col("censored_before").cast("bigint"), surv.alias("survival"))


def completion_survival_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return kaplan_meier(read_table(spark, base_dir, "enrollments"), read_table(spark, base_dir, "courses"))


