"""Course-level summaries: completion, ratings, catalogue, grades and enrollment trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.functions.text import norm_code
from learnlytics.functions.time import SPAN_LAST_DAY, date_lit, epoch_day, seconds_between
from learnlytics.operators.joins import join_on_keys
from learnlytics.operators.quantiles import exact_quantiles
from learnlytics.operators.similarity import jaccard_pairs
from learnlytics.session import new_run_dir
from learnlytics.sources import read_table
from learnlytics.sources.sinks import read_parquet, write_table

# ---------------------------------------------------------------- completion

COURSE_COMPLETION_SUMMARY_SQL = """
SELECT c.course_id, c.course_level, c.list_price_usd,
       count(e.enroll_id)::BIGINT AS n_enrollments,
       count(DISTINCT e.learner_id)::BIGINT AS n_learners,
       count(*) FILTER (WHERE e.completed)::BIGINT AS n_completed,
       CASE WHEN count(e.enroll_id) > 0
            THEN (count(*) FILTER (WHERE e.completed)) / count(e.enroll_id) END AS completion_rate,
       avg(e.final_grade) FILTER (WHERE e.completed) AS mean_grade
FROM courses c LEFT JOIN enrollments e ON e.course_id = c.course_id
GROUP BY c.course_id, c.course_level, c.list_price_usd
"""


def completion_summary(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    per_course = enrollments.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n_enrollments"),
        F.count_distinct("learner_id").alias("n_learners"),
        F.count_if(F.col("completed")).alias("n_completed"),
        F.avg(F.when(F.col("completed"), F.col("final_grade"))).alias("mean_grade"))
    out = (courses.select("course_id", "course_level", "list_price_usd")
           .join(per_course, "course_id", "left"))
    counts = ["n_enrollments", "n_learners", "n_completed"]
    return out.select(
        "course_id", "course_level", "list_price_usd",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.when(F.col("n_enrollments") > 0,
               F.col("n_completed") / F.col("n_enrollments")).alias("completion_rate"),
        "mean_grade")


def course_completion_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return completion_summary(read_table(spark, base_dir, "enrollments"),
                              read_table(spark, base_dir, "courses"))


# ---------------------------------------------------------------- ratings

LATEST_RATINGS_SQL = """
SELECT * FROM ratings
QUALIFY row_number() OVER (PARTITION BY learner_id, course_id
                           ORDER BY rated_ts DESC, rating_id DESC) = 1
"""

COURSE_RATING_SUMMARY_SQL = f"""
WITH latest AS ({LATEST_RATINGS_SQL})
SELECT course_id, count(*)::BIGINT AS n_ratings, avg(stars) AS mean_stars,
       count(*) FILTER (WHERE stars = 1)::BIGINT AS n1,
       count(*) FILTER (WHERE stars = 2)::BIGINT AS n2,
       count(*) FILTER (WHERE stars = 3)::BIGINT AS n3,
       count(*) FILTER (WHERE stars = 4)::BIGINT AS n4,
       count(*) FILTER (WHERE stars = 5)::BIGINT AS n5,
       count(*) FILTER (WHERE review IS NOT NULL AND regexp_matches(review, '\\S'))::BIGINT AS n_reviews
FROM latest WHERE stars BETWEEN 1 AND 5
GROUP BY course_id
"""


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each learner's latest rating of each course (greatest rated_ts, then rating_id).

    A grouped ``max`` over a struct, so the reduction is partial on the map side.
    """
    last = F.max(F.struct("rated_ts", "rating_id", "stars", "review")).alias("_r")
    return (ratings.groupBy("learner_id", "course_id").agg(last)
            .select("learner_id", "course_id", "_r.rated_ts", "_r.rating_id", "_r.stars", "_r.review"))


def kept_ratings(ratings: DataFrame) -> DataFrame:
    """Latest ratings whose stars are 1 to 5 (a bad latest rating is not replaced)."""
    return latest_ratings(ratings).filter(F.col("stars").between(1, 5))


def rating_summary(ratings: DataFrame) -> DataFrame:
    kept = kept_ratings(ratings)
    return kept.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("stars").alias("mean_stars"),
        *[F.count_if(F.col("stars") == s).alias(f"n{s}") for s in range(1, 6)],
        F.count_if(F.col("review").isNotNull() & F.col("review").rlike(r"\S")).alias("n_reviews"))


def course_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_summary(read_table(spark, base_dir, "ratings"))


# ---------------------------------------------------------------- catalogue export

COURSE_CATALOGUE_EXPORT_SQL = f"""
WITH latest AS ({LATEST_RATINGS_SQL}),
stars AS (SELECT course_id, avg(stars) AS mean_stars FROM latest
          WHERE stars BETWEEN 1 AND 5 GROUP BY course_id),
learners AS (SELECT course_id, count(DISTINCT learner_id) AS n FROM enrollments GROUP BY course_id)
SELECT c.course_id, c.title, lower(trim(c.subject, ' \t\n\r')) AS subject, c.course_level,
       c.list_price_usd = 0 AS is_free,
       (c.retired_date IS NULL OR c.retired_date > DATE '2026-06-30') AS active,
       CAST(len(list_distinct(list_transform(c.tags, lambda t: lower(trim(t, ' \t\n\r'))))) AS INTEGER) AS n_tags,
       coalesce(l.n, 0)::BIGINT AS n_learners, s.mean_stars
FROM courses c LEFT JOIN learners l USING (course_id) LEFT JOIN stars s USING (course_id)
"""


def catalogue(courses: DataFrame, enrollments: DataFrame, ratings: DataFrame) -> DataFrame:
    learners = enrollments.groupBy("course_id").agg(F.count_distinct("learner_id").alias("n_learners"))
    stars = kept_ratings(ratings).groupBy("course_id").agg(F.avg("stars").alias("mean_stars"))
    tags = F.array_distinct(F.transform(F.array_compact("tags"), lambda t: norm_code(t)))
    return (courses.join(learners, "course_id", "left").join(stars, "course_id", "left")
            .select("course_id", "title", norm_code("subject").alias("subject"), "course_level",
                    (F.col("list_price_usd") == 0).alias("is_free"),
                    (F.col("retired_date").isNull()
                     | (F.col("retired_date") > date_lit(SPAN_LAST_DAY))).alias("active"),
                    F.size(tags).cast("int").alias("n_tags"),
                    F.coalesce("n_learners", F.lit(0)).cast("bigint").alias("n_learners"),
                    "mean_stars"))


CATALOGUE_COLUMNS = ["course_id", "title", "subject", "course_level", "is_free", "active",
                     "n_tags", "n_learners", "mean_stars"]


def export_catalogue(catalogue_df: DataFrame, path: str) -> None:
    """Write the catalogue as a Parquet table partitioned by subject."""
    write_table(catalogue_df.repartition("subject"), path, partition_by=["subject"])


def course_catalogue_export(spark: SparkSession, base_dir: str) -> DataFrame:
    path = new_run_dir(spark, "course_catalogue")
    export_catalogue(catalogue(*[read_table(spark, base_dir, t)
                                 for t in ("courses", "enrollments", "ratings")]), path)
    return read_parquet(spark, path).select(*CATALOGUE_COLUMNS)


# ---------------------------------------------------------------- top courses

TOP_COURSES_PER_SUBJECT_SQL = """
WITH n AS (SELECT course_id, count(DISTINCT learner_id) AS n FROM enrollments GROUP BY course_id),
ranked AS (
  SELECT lower(trim(c.subject, ' \t\n\r')) AS subject, c.course_id, c.title,
         coalesce(n.n, 0)::BIGINT AS n_learners
  FROM courses c LEFT JOIN n USING (course_id))
SELECT subject,
       CAST(row_number() OVER (PARTITION BY subject ORDER BY n_learners DESC, course_id) AS INTEGER) AS rank_in_subject,
       course_id, title, n_learners
FROM ranked
QUALIFY rank_in_subject <= 3
"""


def top_courses(enrollments: DataFrame, courses: DataFrame, k: int = 3) -> DataFrame:
    n = enrollments.groupBy("course_id").agg(F.count_distinct("learner_id").alias("n_learners"))
    ranked = (courses.select("course_id", "title", norm_code("subject").alias("subject"))
              .join(n, "course_id", "left")
              .withColumn("n_learners", F.coalesce("n_learners", F.lit(0)).cast("bigint")))
    # one row per catalogue course: the window sorts at most the catalogue
    w = Window.partitionBy("subject").orderBy(F.desc("n_learners"), "course_id")
    return (ranked.withColumn("rank_in_subject", F.row_number().over(w).cast("int"))
            .filter(F.col("rank_in_subject") <= k)
            .select("subject", "rank_in_subject", "course_id", "title", "n_learners"))


def top_courses_per_subject(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_courses(read_table(spark, base_dir, "enrollments"), read_table(spark, base_dir, "courses"))


# ---------------------------------------------------------------- grades

GRADE_BY_LEVEL_SUBJECT_SQL = """
SELECT c.course_level, lower(trim(c.subject, ' \t\n\r')) AS subject, count(*)::BIGINT AS n,
       avg(e.final_grade) AS mean_grade, quantile_cont(e.final_grade, 0.5) AS median_grade,
       stddev_samp(e.final_grade) AS sd_grade, min(e.final_grade) AS min_grade,
       max(e.final_grade) AS max_grade
FROM enrollments e JOIN courses c ON e.course_id = c.course_id
WHERE e.final_grade IS NOT NULL
GROUP BY 1, 2
"""


def grade_stats(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    graded = (enrollments.filter(F.col("final_grade").isNotNull()).select("course_id", "final_grade")
              .join(courses.select("course_id", "course_level", norm_code("subject").alias("subject")), "course_id"))
    keys = ["course_level", "subject"]
    stats = graded.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("final_grade").alias("mean_grade"),
        F.stddev_samp("final_grade").alias("sd_grade"),
        F.min("final_grade").alias("min_grade"), F.max("final_grade").alias("max_grade"))
    med = exact_quantiles(graded, keys, "final_grade", {"median_grade": 0.5}).drop("n")
    return (join_on_keys(stats, med, keys, "left")
            .select(*keys, "n", "mean_grade", "median_grade", "sd_grade", "min_grade", "max_grade"))


def grade_by_level_subject(spark: SparkSession, base_dir: str) -> DataFrame:
    return grade_stats(read_table(spark, base_dir, "enrollments"), read_table(spark, base_dir, "courses"))


IMPUTE_GRADE_COURSE_MEAN_SQL = """
WITH m AS (SELECT course_id, avg(final_grade) AS course_mean FROM enrollments
           WHERE completed GROUP BY course_id)
SELECT e.enroll_id, e.course_id, e.final_grade,
       CASE WHEN e.final_grade IS NOT NULL THEN e.final_grade
            WHEN e.completed THEN m.course_mean END AS grade_filled,
       (e.final_grade IS NULL AND
        (CASE WHEN e.final_grade IS NOT NULL THEN e.final_grade
              WHEN e.completed THEN m.course_mean END) IS NOT NULL) AS imputed
FROM enrollments e LEFT JOIN m ON e.course_id = m.course_id
"""


def impute_course_mean(enrollments: DataFrame) -> DataFrame:
    means = (enrollments.filter(F.col("completed")).groupBy("course_id")
             .agg(F.avg("final_grade").alias("course_mean")))
    filled = F.coalesce(F.col("final_grade"), F.when(F.col("completed"), F.col("course_mean")))
    return (enrollments.join(means, "course_id", "left")
            .select("enroll_id", "course_id", "final_grade", filled.alias("grade_filled"),
                    (F.col("final_grade").isNull() & filled.isNotNull()).alias("imputed")))


def impute_grade_course_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return impute_course_mean(read_table(spark, base_dir, "enrollments"))


# ---------------------------------------------------------------- enrollment mix and trends

ENROLLMENT_STATUSES = ["completed", "active", "dropped", "refunded"]

SOURCE_STATUS_CROSSTAB_SQL = """
SELECT coalesce(source, 'unknown') AS source,
       count(*) FILTER (WHERE lower(trim(status, ' \t\n\r')) = 'completed')::BIGINT AS completed,
       count(*) FILTER (WHERE lower(trim(status, ' \t\n\r')) = 'active')::BIGINT AS active,
       count(*) FILTER (WHERE lower(trim(status, ' \t\n\r')) = 'dropped')::BIGINT AS dropped,
       count(*) FILTER (WHERE lower(trim(status, ' \t\n\r')) = 'refunded')::BIGINT AS refunded,
       count(*)::BIGINT AS total
FROM enrollments GROUP BY 1
"""


def source_status(enrollments: DataFrame) -> DataFrame:
    df = enrollments.select(F.coalesce("source", F.lit("unknown")).alias("source"),
                            norm_code("status").alias("status"))
    pivot = df.groupBy("source").pivot("status", ENROLLMENT_STATUSES).count()
    totals = df.groupBy("source").agg(F.count(F.lit(1)).alias("total"))
    return (pivot.join(totals, "source")
            .select("source", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s)
                                for s in ENROLLMENT_STATUSES], "total"))


def source_status_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_status(read_table(spark, base_dir, "enrollments"))


ROLLING_ENROLLMENTS_7D_SQL = """
WITH d AS (SELECT course_id, (enrolled_ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n
           FROM enrollments GROUP BY 1, 2),
span AS (SELECT course_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
cal AS (SELECT course_id, lo + CAST(i AS INTEGER) AS day FROM span, range(0, hi - lo + 1) t(i))
SELECT cal.course_id, cal.day, coalesce(d.n, 0)::BIGINT AS n,
       (SELECT coalesce(sum(d2.n), 0) FROM d d2 WHERE d2.course_id = cal.course_id
          AND d2.day BETWEEN cal.day - 6 AND cal.day)::BIGINT AS n_7d
FROM cal LEFT JOIN d ON d.course_id = cal.course_id AND d.day = cal.day
"""


def rolling_7d(enrollments: DataFrame) -> DataFrame:
    daily = (enrollments.groupBy("course_id", epoch_day("enrolled_ts").alias("d"))
             .agg(F.count(F.lit(1)).alias("n")))
    spans = daily.groupBy("course_id").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = spans.select("course_id", F.explode(F.sequence("lo", "hi")).alias("d"))
    filled = (calendar.join(daily, ["course_id", "d"], "left")
              .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint")))
    # the calendar is complete, so the trailing week is the last seven rows
    w = Window.partitionBy("course_id").orderBy("d").rowsBetween(-6, 0)
    return filled.select("course_id", F.date_from_unix_date("d").alias("day"), "n",
                         F.sum("n").over(w).cast("bigint").alias("n_7d"))


def rolling_enrollments_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_7d(read_table(spark, base_dir, "enrollments"))


TIME_TO_COMPLETE_BY_COURSE_SQL = """
WITH t AS (SELECT course_id, (epoch_us(completed_ts) - epoch_us(enrolled_ts)) / 1e6 / 86400 AS days
           FROM enrollments
           WHERE completed AND completed_ts IS NOT NULL AND completed_ts >= enrolled_ts)
SELECT course_id, count(*)::BIGINT AS n_completed, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.9) AS p90_days, avg(days) AS mean_days
FROM t GROUP BY course_id
"""


def completion_times(enrollments: DataFrame) -> DataFrame:
    done = (enrollments
            .filter(F.col("completed") & F.col("completed_ts").isNotNull()
                    & (F.col("completed_ts") >= F.col("enrolled_ts")))
            .select("course_id", (seconds_between("enrolled_ts", "completed_ts") / 86400.0).alias("days")))
    q = exact_quantiles(done, ["course_id"], "days", {"median_days": 0.5, "p90_days": 0.9})
    mean = done.groupBy("course_id").agg(F.avg("days").alias("mean_days"))
    return (q.join(mean, "course_id")
            .select("course_id", F.col("n").alias("n_completed"), "median_days", "p90_days", "mean_days"))


def time_to_complete_by_course(spark: SparkSession, base_dir: str) -> DataFrame:
    return completion_times(read_table(spark, base_dir, "enrollments"))




# ---------------------------------------------------------------- course pairs

COURSE_CO_ENROLLMENT_SQL = """
WITH p AS (SELECT DISTINCT learner_id, course_id FROM enrollments),
s AS (SELECT course_id, count(*) AS n FROM p GROUP BY 1),
l AS (SELECT count(DISTINCT learner_id) AS n FROM p),
b AS (SELECT a.course_id AS course_a, c.course_id AS course_b, count(*) AS n_both
      FROM p a JOIN p c ON a.learner_id = c.learner_id AND a.course_id < c.course_id GROUP BY 1, 2)
SELECT b.course_a, b.course_b, b.n_both::BIGINT AS n_both, sa.n::BIGINT AS n_a, sb.n::BIGINT AS n_b,
       b.n_both * l.n / (sa.n * sb.n) AS lift
FROM b JOIN s sa ON sa.course_id = b.course_a JOIN s sb ON sb.course_id = b.course_b, l
WHERE b.n_both >= 20
"""


def co_enrollment(enrollments: DataFrame, min_shared: int = 20) -> DataFrame:
    """Course pairs with at least ``min_shared`` common learners, with support and lift.

    Pairs are formed per learner from that learner's distinct courses, so a
    learner contributes at most C(catalogue, 2) pairs however many enrollment rows
    they have; pair counts are reduced map-side before the shuffle.
    """
    pairs_src = enrollments.select("learner_id", "course_id").dropDuplicates()
    sizes = pairs_src.groupBy("course_id").agg(F.count(F.lit(1)).alias("n"))
    n_learners = pairs_src.select("learner_id").distinct().count()
    a = pairs_src.select("learner_id", F.col("course_id").alias("course_a"))
    b = pairs_src.select("learner_id", F.col("course_id").alias("course_b"))
    both = (a.join(b, "learner_id").filter(F.col("course_a") < F.col("course_b"))
            .groupBy("course_a", "course_b").agg(F.count(F.lit(1)).alias("n_both"))
            .filter(F.col("n_both") >= min_shared))
    sa = sizes.select(F.col("course_id").alias("course_a"), F.col("n").alias("n_a"))
    sb = sizes.select(F.col("course_id").alias("course_b"), F.col("n").alias("n_b"))
    return (both.join(sa, "course_a").join(sb, "course_b")
            .select("course_a", "course_b", "n_both", "n_a", "n_b",
                    (F.col("n_both") * F.lit(float(n_learners)) / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def course_co_enrollment(spark: SparkSession, base_dir: str) -> DataFrame:
    return co_enrollment(read_table(spark, base_dir, "enrollments"))


COURSE_TAG_SIMILARITY_SQL = """
WITH t AS (SELECT course_id, list_distinct(list_filter(list_transform(tags, lambda x: lower(trim(x, ' \t\n\r'))),
                                                        lambda x: x IS NOT NULL)) AS s
           FROM courses),
t2 AS (SELECT * FROM t WHERE len(s) > 0),
p AS (SELECT a.course_id AS course_a, b.course_id AS course_b,
             len(list_intersect(a.s, b.s)) AS n_shared,
             len(list_intersect(a.s, b.s)) / (len(a.s) + len(b.s) - len(list_intersect(a.s, b.s))) AS jaccard
      FROM t2 a JOIN t2 b ON a.course_id < b.course_id)
SELECT course_a, course_b, CAST(n_shared AS INTEGER) AS n_shared, jaccard FROM p WHERE jaccard >= 0.5
"""


def tag_similarity(courses: DataFrame, threshold: float = 0.5) -> DataFrame:
    tags = F.array_distinct(F.transform(F.array_compact("tags"), lambda t: norm_code(t)))
    sets = courses.select("course_id", tags.alias("tag_set"))
    pairs = jaccard_pairs(sets, "course_id", "tag_set", threshold)
    return pairs.select(F.col("id_a").alias("course_a"), F.col("id_b").alias("course_b"), "n_shared", "jaccard")


def course_tag_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_similarity(read_table(spark, base_dir, "courses"))
