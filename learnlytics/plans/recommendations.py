"""Course recommendations from the subjects that learners take and the courses that others take in them.

The model has one factor for each subject.  A learner's factors are their shares of
enrollments by subject, drawn towards those of all learners.  A course has one factor, its
share of the enrollments in its subject.  Their product is the chance that a learner's next
enrollment is in that course.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.text import norm_code
from learnlytics.functions.time import SPAN_LAST_DAY, date_lit
from learnlytics.plans.models import write_metrics
from learnlytics.session import new_run_dir
from learnlytics.sources import read_table
from learnlytics.sources.sinks import cut_lineage, write_table

#: How many enrollments the shares of all learners count for in a learner's own.
PRIOR_ENROLLMENTS = 4.0


def split_latest(enrollments: DataFrame, again: bool) -> tuple[DataFrame, DataFrame]:
    """Hold out the latest enrollment of each learner who also has one in another course.

    Returns (learner_id, course_id) of those held out, and (learner_id, course_id, n) of all
    others.  With ``again``, a learner's return to an earlier course is held out too; without it,
    such a learner has nothing held out.  Rows without a learner or course are left out.
    """
    last = F.max(F.struct("enrolled_ts", "enroll_id")).alias("last")
    pairs = cut_lineage(enrollments.filter(F.col("learner_id").isNotNull() & F.col("course_id").isNotNull())
                        .groupBy("learner_id", "course_id").agg(F.count("*").alias("n"), last))
    latest = (pairs.groupBy("learner_id").agg(F.max(F.struct("last", "course_id", "n")).alias("top"), F.count("*").alias("courses"))
              .filter((F.col("courses") > 1) & (F.lit(again) | (F.col("top.n") == 1)))
              .select("learner_id", F.col("top.course_id").alias("held")))
    n = F.col("n") - F.when(F.col("course_id") == F.col("held"), 1).otherwise(0)
    train = pairs.join(latest, "learner_id", "left").select("learner_id", "course_id", n.alias("n")).filter("n > 0")
    return latest.withColumnRenamed("held", "course_id"), cut_lineage(train)


def course_factors(train: DataFrame, courses: DataFrame, subject: Column) -> DataFrame:
    """(course_id, subject, active, share): each course's share of its subject's enrollments in active courses."""
    taken = train.groupBy("course_id").agg(F.sum("n").alias("n"))
    active = F.col("retired_date").isNull() | (F.col("retired_date") > date_lit(SPAN_LAST_DAY))
    known = (courses.select("course_id", F.coalesce(subject, F.lit("")).alias("subject"), active.alias("active"))
             .join(taken, "course_id", "left").withColumn("n", F.coalesce("n", F.lit(0))))
    totals = known.groupBy("subject").agg(F.sum("n").alias("of_subject"), F.sum(F.when(F.col("active"), F.col("n"))).alias("of_active"))
    return cut_lineage(known.join(totals, "subject").select(
        "course_id", "subject", "active", "of_subject", F.coalesce(F.try_divide("n", "of_active"), F.lit(0.0)).alias("share")))


def rank_courses(learners: DataFrame, train: DataFrame, factors: DataFrame, k: int = 10) -> DataFrame:
    """(learner_id, recommended): the ``k`` best active courses that a learner has no training enrollment in.

    Inside a subject, the order is the same for everyone.  So a learner meets a short list for each
    subject, not every course.
    """
    total = factors.select("subject", "of_subject").distinct().agg(F.sum("of_subject")).first()[0] or 1
    best = F.array_sort(F.collect_list(F.struct((-F.col("share")).alias("share"), "course_id")))
    subjects = (factors.filter("active").groupBy("subject", "of_subject").agg(best.alias("courses"))
                .withColumn("usual", F.col("of_subject") / total))
    names = [r["subject"] for r in subjects.select("subject").collect()]  # as many as the catalogue has subjects
    history = (train.join(learners.select("learner_id"), "learner_id", "left_semi").join(factors.select("course_id", "subject"), "course_id", "left")
               .groupBy("learner_id").agg(F.collect_list(F.struct("subject", "n")).alias("subjects"), F.collect_list("course_id").alias("taken"),
                                          F.sum("n").alias("all")))
    mine = F.aggregate(F.filter("subjects", lambda s: s["subject"] == F.col("subject")), F.lit(0).cast("long"), lambda a, s: a + s["n"])
    chance = (mine + PRIOR_ENROLLMENTS * F.col("usual")) / (F.col("all") + PRIOR_ENROLLMENTS)
    open_ = F.filter(F.slice("courses", F.lit(1), F.size("taken") + k), lambda c: ~F.array_contains("taken", c["course_id"]))
    scored = F.transform(F.slice(open_, 1, k), lambda c: F.struct((c["share"] * F.col("chance")).alias("order"), c["course_id"].alias("course_id")))
    lists = (history.withColumn("subject", F.explode(F.array(*map(F.lit, names)))).join(subjects, "subject")
             .withColumn("chance", chance).select("learner_id", scored.alias("scored")))
    return lists.groupBy("learner_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("scored"))), 1, k)["course_id"].alias("recommended"))


def held_out_hits(enrollments: DataFrame, courses: DataFrame, again: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Recommendations of each learner with a held-out enrollment, and whether they contain its course.

    ``popular_hit`` tells the same of the most popular courses that the learner hasn't taken.
    The course and learner factors come second and third.
    """
    held, train = split_latest(enrollments, again)
    factors = course_factors(train, courses, norm_code("subject"))
    popular = rank_courses(held, train, course_factors(train, courses, F.lit("any"))).withColumnRenamed("recommended", "popular")
    hit = lambda names: F.array_contains(names, F.col("course_id"))
    rows = (held.join(rank_courses(held, train, factors), "learner_id").join(popular, "learner_id")
            .select("learner_id", "course_id", "recommended", hit("recommended").alias("hit"), hit("popular").alias("popular_hit")))
    of_learner = (train.join(factors.select("course_id", "subject"), "course_id").groupBy("learner_id", "subject").agg(F.sum("n").alias("n")))
    return cut_lineage(rows), factors, of_learner


def hit_rates(rows: DataFrame) -> dict[str, float]:
    found = rows.agg(F.avg(F.col("hit").cast("int")).alias("a"), F.avg(F.col("popular_hit").cast("int")).alias("b")).first()
    mine, popular = found["a"] or 0.0, found["b"] or 0.0
    return {"hit_rate": mine, "popularity_hit_rate": popular, "ratio": mine / popular if popular else 0.0}


def course_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten courses for each learner with a held-out enrollment; the factors and hit rates are stored."""
    run = new_run_dir(spark, "course_recommendations")
    rows, factors, of_learner = held_out_hits(read_table(spark, base_dir, "enrollments"), read_table(spark, base_dir, "courses"), again=True)
    write_table(factors, f"{run}/course_factors")
    write_table(of_learner, f"{run}/learner_factors")
    write_metrics(spark, f"{run}/metrics", hit_rates(rows))
    return rows.select("learner_id", F.posexplode("recommended").alias("rank", "course_id")).withColumn("rank", F.col("rank") + 1)


def course_recommendations_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommendations against the most popular courses, by held-out enrollment; the hit rates are stored."""
    rows, _, _ = held_out_hits(read_table(spark, base_dir, "enrollments"), read_table(spark, base_dir, "courses"))
    write_metrics(spark, f"{new_run_dir(spark, 'course_recommendations_holdout')}/metrics", hit_rates(rows))
    return rows
