"""Learner profiles from the change-capture feed: current table and version history.

Both stored tables keep delete markers (``op`` = 'delete'), so applying batches in
any order, or a batch twice, converges to the same table: every merge re-decides
each touched learner from all the changes it has seen, by ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.functions.text import norm_upper, strip_ws
from learnlytics.functions.time import ts_lit
from learnlytics.session import new_run_dir
from learnlytics.sources import read_table
from learnlytics.sources.sinks import cut_lineage, read_version, replace_table

CHANGE_SCHEMA = T.StructType([
    T.StructField("learner_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()), T.StructField("changed_ts", T.TimestampType()),
    T.StructField("country", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("marketing_opt_in", T.BooleanType())])


def normalized_changes(changes: DataFrame) -> DataFrame:
    """Distinct changes with country and e-mail normalized (replays count once)."""
    return (changes.select(*CHANGE_SCHEMA.fieldNames()).dropDuplicates(["learner_id", "seq"])
            .withColumn("country", norm_upper("country"))
            .withColumn("email", F.lower(strip_ws("email"))))


def _split_batches(changes: DataFrame, cut: str = "2025-10-01T00:00:00Z") -> list[DataFrame]:
    """The feed as two batches by change time, later batch first (order must not matter)."""
    early = F.col("changed_ts") < ts_lit(cut)
    return [changes.filter(~early), changes.filter(early)]


# ---------------------------------------------------------------- current profile

MERGE_PROFILE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM profile_changes),
w AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY learner_id ORDER BY seq DESC) = 1)
SELECT learner_id, upper(trim(country, ' \t\n\r')) AS country, lower(trim(email, ' \t\n\r')) AS email,
       marketing_opt_in, seq AS version, changed_ts AS last_changed_ts
FROM w WHERE op <> 'delete'
"""


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """New stored state: per learner, the change with the greatest seq seen so far."""
    both = state.select(*CHANGE_SCHEMA.fieldNames()).unionByName(normalized_changes(changes))
    last = F.max(F.struct("seq", *[c for c in CHANGE_SCHEMA.fieldNames() if c not in ("learner_id", "seq")]))
    return (both.groupBy("learner_id").agg(last.alias("_w"))
            .select("learner_id", *[F.col(f"_w.{c}").alias(c) for c in CHANGE_SCHEMA.fieldNames()
                                    if c != "learner_id"]))


def current_profiles(state: DataFrame) -> DataFrame:
    return (state.filter(F.col("op") != "delete")
            .select("learner_id", "country", "email", "marketing_opt_in",
                    F.col("seq").alias("version"), F.col("changed_ts").alias("last_changed_ts")))


def apply_profile_changes(spark: SparkSession, table_path: str, changes: DataFrame) -> None:
    """Merge a batch of changes (upserts and deletes) into the stored profile state."""
    state = read_version(spark, table_path, CHANGE_SCHEMA)
    replace_table(merge_changes(state, changes), table_path)


def merge_profile_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    table = new_run_dir(spark, "learner_profiles") + "/state"
    changes = read_table(spark, base_dir, "profile_changes")
    batches = _split_batches(changes)
    for batch in batches:
        apply_profile_changes(spark, table, batch)
    return current_profiles(read_version(spark, table, CHANGE_SCHEMA))


# ---------------------------------------------------------------- version history

PROFILE_HISTORY_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM profile_changes),
h AS (SELECT *, lead(changed_ts) OVER (PARTITION BY learner_id ORDER BY seq) AS valid_to FROM d)
SELECT learner_id, seq, upper(trim(country, ' \t\n\r')) AS country, lower(trim(email, ' \t\n\r')) AS email,
       marketing_opt_in, changed_ts AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM h WHERE op IN ('insert', 'update')
"""

HISTORY_SCHEMA = T.StructType(CHANGE_SCHEMA.fields + [T.StructField("valid_to", T.TimestampType())])


def history_rows(changes: DataFrame, block: int = 4096) -> DataFrame:
    """All changes (deletes kept as markers) with ``valid_to`` = next change's time.

    The window runs per (learner, block of ``block`` sequence numbers), so a
    learner with a great many changes spreads over many tasks.  The last change of
    a block takes the time of the first change of the learner's next block, from a
    small table with one row per (learner, block).
    """
    # kept once, so the window and the per-block table do not each rebuild the input
    rows = cut_lineage(changes.withColumn("_blk", F.floor(F.col("seq") / block)))
    w = Window.partitionBy("learner_id", "_blk").orderBy("seq")
    rows = (rows.withColumn("_next", F.lead("changed_ts").over(w))
            .withColumn("_last", F.lead(F.lit(1)).over(w).isNull()))
    by_block = Window.partitionBy("learner_id").orderBy("_blk")
    firsts = (rows.groupBy("learner_id", "_blk").agg(F.min_by("changed_ts", "seq").alias("_first_ts"))
              .select(F.col("learner_id").alias("_l"), F.col("_blk").alias("_b"),
                      F.lead("_first_ts").over(by_block).alias("_next_block_ts")))
    same = rows["learner_id"].eqNullSafe(firsts["_l"]) & rows["_blk"].eqNullSafe(firsts["_b"])
    return (rows.join(firsts, same)
            .withColumn("valid_to", F.when(F.col("_last"), F.col("_next_block_ts")).otherwise(F.col("_next")))
            .drop("_blk", "_next", "_last", "_l", "_b", "_next_block_ts"))


def merge_history(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge new changes into the stored history, reopening only touched learners."""
    new = normalized_changes(changes)
    touched = new.select("learner_id").distinct()
    old_touched = stored.join(touched, "learner_id", "left_semi").select(*CHANGE_SCHEMA.fieldNames())
    untouched = stored.join(touched, "learner_id", "left_anti")
    redone = history_rows(old_touched.unionByName(new).dropDuplicates(["learner_id", "seq"]))
    return untouched.select(*HISTORY_SCHEMA.fieldNames()).unionByName(redone.select(*HISTORY_SCHEMA.fieldNames()))


def history_view(stored: DataFrame) -> DataFrame:
    return (stored.filter(F.col("op").isin("insert", "update"))
            .select("learner_id", "seq", "country", "email", "marketing_opt_in",
                    F.col("changed_ts").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def apply_history_changes(spark: SparkSession, table_path: str, changes: DataFrame) -> None:
    stored = read_version(spark, table_path, HISTORY_SCHEMA)
    replace_table(merge_history(stored, changes), table_path)


def profile_history_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    table = new_run_dir(spark, "learner_profile_history") + "/history"
    changes = read_table(spark, base_dir, "profile_changes")
    for batch in _split_batches(changes):
        apply_history_changes(spark, table, batch)
    return history_view(read_version(spark, table, HISTORY_SCHEMA))
