"""What having taken a course does to grades in later ones, among otherwise similar enrollments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.sources import read_table

COURSE_EFFECT_ON_LATER_GRADES_SQL = """
WITH started AS (SELECT learner_id, course_id, min(enrolled_ts) AS at FROM enrollments GROUP BY ALL),
outcomes AS MATERIALIZED (
  SELECT row_number() OVER () AS id, e.learner_id, e.course_id, e.enrolled_ts, e.final_grade AS grade,
         c.course_level, c.list_price_usd > 0 AS paid
  FROM enrollments e JOIN courses c USING (course_id) WHERE e.completed AND e.final_grade BETWEEN 0 AND 100),
earlier AS MATERIALIZED (
  SELECT o.id, s.course_id FROM outcomes o JOIN started s
    ON s.learner_id = o.learner_id AND s.at < o.enrolled_ts AND s.course_id <> o.course_id),
banded AS (SELECT o.*, CASE WHEN n IS NULL THEN -1 ELSE floor(log2(n + 0.5)) END AS band
           FROM outcomes o LEFT JOIN (SELECT id, count(*) AS n FROM earlier GROUP BY 1) USING (id)),
judged AS (SELECT c.course_id AS c, course_level, paid, band, grade, e.id IS NOT NULL AS after
           FROM banded o JOIN (SELECT DISTINCT course_id FROM earlier) c ON c.course_id <> o.course_id
           LEFT JOIN earlier e ON e.id = o.id AND e.course_id = c.course_id),
shares AS (SELECT *, avg(after::INT) OVER (PARTITION BY c, course_level, paid, band) AS p FROM judged)
SELECT c AS course_id, count(*) FILTER (WHERE after) AS n_after, count(*) FILTER (WHERE NOT after) AS n_without,
       avg(grade) FILTER (WHERE after) AS mean_after, avg(grade) FILTER (WHERE NOT after) AS mean_without,
       sum(grade * p / (1 - p)) FILTER (WHERE NOT after) / sum(p / (1 - p)) FILTER (WHERE NOT after) AS weighted_without
FROM shares WHERE p > 0 AND p < 1 GROUP BY 1
"""


def effect_on_later_grades(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """One row per course with the later grades of those who took it before, and of those who didn't.

    Graded completions are compared within groups of equal level, free or paid, and a similar
    number of other courses taken before.  ``weighted_without`` gives the grades without the
    course the groups' weights of those with it.  A group that has only one kind is left out.

    Completions without the course are never listed: their sums are what remains of the
    group's, once those in the course itself and those after it are taken off.
    """
    # a learner has each course once here, so the array is no longer than the catalogue
    taken = (enrollments.groupBy("learner_id", "course_id").agg(F.min("enrolled_ts").alias("at"))
             .groupBy("learner_id").agg(F.collect_list(F.struct("course_id", "at")).alias("taken")))
    outcomes = (enrollments.filter(F.col("completed") & F.col("final_grade").between(0, 100))
                .select("learner_id", "course_id", "enrolled_ts", F.col("final_grade").alias("grade"))
                .join(courses.select("course_id", "course_level", (F.col("list_price_usd") > 0).alias("paid")), "course_id")
                .join(taken, "learner_id"))
    earlier = F.filter("taken", lambda t: (t["at"] < F.col("enrolled_ts")) & (t["course_id"] != F.col("course_id")))
    n = F.size("earlier")
    group = ["course_level", "paid", "band"]
    rows = (outcomes.withColumn("earlier", earlier["course_id"])
            .withColumn("band", F.when(n == 0, 0).otherwise(F.length(F.bin(n))))
            .select(*group, "grade", F.posexplode(F.concat(F.array("course_id"), "earlier")).alias("place", "c")))
    own, after = F.col("place") == 0, F.col("place") > 0
    cells = rows.groupBy(*group, "c").agg(
        F.count_if(own).alias("n_own"), F.coalesce(F.sum(F.when(own, F.col("grade"))), F.lit(0.0)).alias("sum_own"),
        F.count_if(after).alias("n_after"), F.coalesce(F.sum(F.when(after, F.col("grade"))), F.lit(0.0)).alias("sum_after"))
    # one row for each group and course by now
    whole = Window.partitionBy(*group)
    rest = lambda what: F.sum(f"{what}_own").over(whole) - F.col(f"{what}_own") - F.col(f"{what}_after")
    compared = (cells.withColumn("n_without", rest("n")).withColumn("sum_without", rest("sum"))
                .filter((F.col("n_after") > 0) & (F.col("n_without") > 0)))
    total = {k: F.sum(k) for k in ("n_after", "n_without", "sum_after", "sum_without")}
    # p / (1 - p) is n_after / n_without in every group
    weighted = F.sum(F.col("n_after") * F.col("sum_without") / F.col("n_without"))
    return compared.groupBy(F.col("c").alias("course_id")).agg(
        total["n_after"].alias("n_after"), total["n_without"].alias("n_without"),
        (total["sum_after"] / total["n_after"]).alias("mean_after"),
        (total["sum_without"] / total["n_without"]).alias("mean_without"),
        (weighted / total["n_after"]).alias("weighted_without"))


def course_effect_on_later_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    return effect_on_later_grades(read_table(spark, base_dir, "enrollments"), read_table(spark, base_dir, "courses"))
