"""Privacy erasure: every table that names learners, written anew without those who deleted their profile."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.session import new_run_dir
from learnlytics.sources.sinks import cut_lineage, read_parquet, write_table
from learnlytics.sources.tables import table_path

LEARNER_TABLES = ["profile_changes", "learners", "enrollments", "activity", "quiz_attempts", "ratings", "forum_posts",
                  "payments", "experiment_assignments"]

ERASE_DELETED_LEARNERS_SQL = """
WITH erased AS (SELECT learner_id FROM profile_changes WHERE learner_id IS NOT NULL
                GROUP BY learner_id HAVING arg_max(op, seq) = 'delete')
""" + " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, count(*)::BIGINT AS n_rows, count(e.learner_id)::BIGINT AS n_removed,
       count(DISTINCT e.learner_id)::BIGINT AS n_learners
FROM {name} t LEFT JOIN erased e ON e.learner_id = t.learner_id""" for name in LEARNER_TABLES)


def deleted_learners(profile_changes: DataFrame) -> DataFrame:
    """(learner_id): those whose change with the greatest ``seq`` is a deletion."""
    return (profile_changes.filter(F.col("learner_id").isNotNull() & F.col("seq").isNotNull())
            .groupBy("learner_id").agg(F.max(F.struct("seq", "op"))["op"].alias("op")).filter("op = 'delete'").select("learner_id"))


def removal_counts(table: DataFrame, erased: DataFrame) -> DataFrame:
    """(n_rows, n_removed, n_learners) of one table.  Only its learner ids are read."""
    rows = table.groupBy("learner_id").agg(F.count("*").alias("n"))
    marked = rows.join(erased.withColumn("gone", F.lit(True)), "learner_id", "left")
    count = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    return marked.agg(count("n").alias("n_rows"), count(F.when(F.col("gone"), F.col("n"))).alias("n_removed"),
                      F.count_if("gone").alias("n_learners"))


def erase(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each table below ``target`` without the deleted learners' rows, and report what was left out.

    The tables are written as they are otherwise: all columns, repeated rows, and rows without a
    learner.  Afterwards the written tables are read again.  It is an error if one still names a
    deleted learner or lost any other row.
    """
    erased = cut_lineage(deleted_learners(tables["profile_changes"]))
    spark = erased.sparkSession
    for name, table in tables.items():
        write_table(table.join(erased, "learner_id", "left_anti").select(table.columns), table_path(target, name))

    def report(of: dict[str, DataFrame]) -> DataFrame:
        return functools.reduce(DataFrame.union, (
            removal_counts(table, erased).select(F.lit(name).alias("table_name"), "*") for name, table in of.items()))

    before = cut_lineage(report(tables))
    after = report({name: read_parquet(spark, table_path(target, name), table.schema) for name, table in tables.items()})
    wrong = (before.join(after.select("table_name", F.col("n_rows").alias("left"), F.col("n_removed").alias("remain")), "table_name")
             .filter("remain > 0 OR left <> n_rows - n_removed").collect())  # one row for each table at most
    if wrong:
        raise RuntimeError(f"erasure is incomplete: {wrong}")
    return before


def erase_deleted_learners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Erase deleted learners from all nine tables that name learners."""
    # read without a declared schema, so that no column is lost
    return erase({name: spark.read.parquet(table_path(base_dir, name)) for name in LEARNER_TABLES},
                 new_run_dir(spark, "erased"))
