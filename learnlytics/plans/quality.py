"""Data-quality reports over the raw tables: duplicates, nulls, orphans, delivery lag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.time import SPAN_START, seconds_between, ts_lit, utc_date
from learnlytics.operators.joins import join_on_keys
from learnlytics.operators.quantiles import exact_quantiles
from learnlytics.sources import SCHEMAS, read_table
from learnlytics.sources.tables import PLATFORM_TABLES

# ---------------------------------------------------------------- scorecard


def _scorecard_sql(name: str) -> str:
    cols = SCHEMAS[name].fieldNames()
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    return (f"SELECT '{name}' AS table_name, count(*)::BIGINT AS n_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))::BIGINT AS n_distinct_rows, "
            f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})))::BIGINT AS n_duplicates, "
            f"count(DISTINCT {cols[0]})::BIGINT AS n_keys, "
            f"count(*) FILTER (WHERE {any_null})::BIGINT AS n_rows_with_null FROM {name}")


TABLE_QUALITY_SCORECARD_SQL = "\nUNION ALL\n".join(_scorecard_sql(t) for t in PLATFORM_TABLES)


def table_scorecard(name: str, df: DataFrame) -> DataFrame:
    """One row for a table, from a single grouping of the table on all its columns.

    Exact copies collapse in the map-side partial aggregate, so even a row repeated
    many times costs one shuffled record per task.
    """
    cols = df.columns
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return rows.agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_distinct(cols[0]).alias("n_keys"),
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).alias("n_rows_with_null"),
    ).select(F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint"),
             F.col("n_distinct_rows").cast("bigint"),
             (F.col("n_rows") - F.col("n_distinct_rows")).cast("bigint").alias("n_duplicates"),
             F.col("n_keys").cast("bigint"), F.col("n_rows_with_null").cast("bigint"))


def table_quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = [table_scorecard(t, read_table(spark, base_dir, t)) for t in PLATFORM_TABLES]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- referential integrity

# (table, column, target table, target column) of each reference that is checked.
REFERENCES = (
    [(t, "learner_id", "learners", "learner_id")
     for t in ("enrollments", "activity", "quiz_attempts", "ratings", "forum_posts", "payments",
               "experiment_assignments", "profile_changes")]
    + [(t, "course_id", "courses", "course_id")
       for t in ("enrollments", "activity", "quiz_attempts", "ratings", "forum_posts", "payments")]
    + [("forum_posts", "parent_id", "forum_posts", "post_id")])

REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER (WHERE s.{c} IS NULL)::BIGINT AS n_null, "
    f"count(*) FILTER (WHERE s.{c} IS NOT NULL AND s.{c} NOT IN (SELECT {tc} FROM {tt} WHERE {tc} IS NOT NULL))::BIGINT "
    f"AS n_orphan FROM {t} s" for t, c, tt, tc in REFERENCES)


def reference_check(table: str, column: str, source: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Rows, nulls and orphans of ``source[column]`` against the key set ``target_keys``.

    The source column is first reduced to (value, count), so the lookup join moves one
    record per distinct value instead of one per row.
    """
    values = source.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = (target_keys.select(F.col(target_keys.columns[0]).alias("_v")).filter(F.col("_v").isNotNull())
            .distinct().withColumn("_hit", F.lit(True)))
    marked = values.join(keys, "_v", "left")
    orphan = F.col("_v").isNotNull() & F.col("_hit").isNull()
    return marked.agg(
        F.sum("_n").alias("n_rows"), F.sum(F.when(F.col("_v").isNull(), F.col("_n"))).alias("n_null"),
        F.sum(F.when(orphan, F.col("_n"))).alias("n_orphan"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
             *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_null", "n_orphan")])


def referential_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = []
    for t, c, tt, tc in REFERENCES:
        parts.append(reference_check(t, c, read_table(spark, base_dir, t).select(c),
                                     read_table(spark, base_dir, tt).select(tc)))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- delivery lag

INGEST_LAG_REPORT_SQL = """
WITH a AS (SELECT *, (ingest_ts AT TIME ZONE 'UTC')::DATE AS day,
                  (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS lag,
                  (event_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' OR event_ts > ingest_ts) AS bad
           FROM activity)
SELECT day, count(*)::BIGINT AS n_rows, count(DISTINCT event_id)::BIGINT AS n_distinct_events,
       count(*) FILTER (WHERE lag > 3600)::BIGINT AS n_late_1h,
       count(*) FILTER (WHERE lag > 86400)::BIGINT AS n_late_1d,
       count(*) FILTER (WHERE bad)::BIGINT AS n_bad_clock,
       quantile_cont(lag, 0.99) FILTER (WHERE NOT bad) AS p99_lag_s
FROM a GROUP BY day
"""


def ingest_lag(activity: DataFrame) -> DataFrame:
    a = activity.select("event_id", utc_date("ingest_ts").alias("day"),
                        seconds_between("event_ts", "ingest_ts").alias("lag"),
                        ((F.col("event_ts") < ts_lit(SPAN_START))
                         | (F.col("event_ts") > F.col("ingest_ts"))).alias("bad"))
    counts = a.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("event_id").alias("n_distinct_events"),
        F.count_if(F.col("lag") > 3600).alias("n_late_1h"), F.count_if(F.col("lag") > 86400).alias("n_late_1d"),
        F.count_if("bad").alias("n_bad_clock"))
    p99 = exact_quantiles(a.filter(~F.col("bad")), ["day"], "lag", {"p99_lag_s": 0.99}).drop("n")
    return join_on_keys(counts, p99, ["day"], "left")


def ingest_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_lag(read_table(spark, base_dir, "activity"))
