"""Proportional stratified interleaving of sources into shards.

The rows of each source are shuffled by a seeded hash and ranked.  Rank divided by
the source's row count spreads every source evenly over 0 to 1.  Ordering all rows
by that fraction and cutting the order into equal parts gives each shard the
mixture of the whole.

Ranks need no global sort: rows are counted by hash bucket, running sums over the
buckets, and over stretches of buckets, give each bucket its first rank, and only rows
inside one bucket are ordered.  The number of buckets follows the number of rows, so a source that holds
most of the table is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.llm.common import group_key, read_table, store

BUCKET_ROWS = 2_000
#: Buckets of which one task computes the running sum.
STRETCH = 4_096
HASH_BITS = 60


def _ranked(rows: DataFrame, group: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Adds ``name``, the rank (from 0) by ``bucket`` and then ``order`` among rows equal in ``group``."""
    rows = rows.withColumn("bucket", bucket)
    earlier = lambda *keys: F.sum("n").over(Window.partitionBy(*keys[:-1]).orderBy(keys[-1])) - F.col("n")
    counts = rows.groupBy(*group, "bucket").agg(F.count("*").alias("n")).withColumn("stretch", F.floor(F.col("bucket") / STRETCH))
    stretches = (counts.groupBy(*group, "stretch").agg(F.sum("n").alias("n"))
                 .select(*group, "stretch", earlier(*group, "stretch").alias("before")))
    first = (counts.withColumn("inside", earlier(*group, "stretch", "bucket")).join(stretches, [*group, "stretch"])
             .select(*group, "bucket", (F.col("before") + F.col("inside")).alias("first")))
    within = F.row_number().over(Window.partitionBy(*group, "bucket").orderBy(*order))
    return (rows.withColumn("within", within).join(first, [*group, "bucket"])
            .withColumn(name, F.col("first") + F.col("within") - 1).drop("bucket", "within", "first"))


def cut(placed: DataFrame, total: int, n_shards: int) -> DataFrame:
    """Replaces ``place``, a row's number from 0 among ``total``, by its shard and its slot there."""
    # whole numbers of 64 bits, as doubles and 32 bits are too short for large tables
    shard = F.expr(f"(place * {n_shards}L) div {max(total, 1)}L")
    first = F.expr(f"(shard * {total}L + {n_shards - 1}L) div {n_shards}L")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("place") - first)
            .withColumn("shard", F.col("shard").cast("int")).drop("place"))


def interleave(docs: DataFrame, n_shards: int, doc_id: str = "doc_id", text: str = "text", source: str = "source",
               seed: int = 5) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    Shards differ by one row at most.  ``slot`` counts from 0 within a shard.  A null
    source is a source of its own; a null text has the size 1 and checksum 0.
    Repeated rows get slots of their own.
    """
    binary = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = store(docs.select(
        F.col(doc_id).alias("doc_id"), group_key(source).alias("key"),
        (F.octet_length(binary) + 1).cast("long").alias("size"), F.crc32(binary).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 64 - HASH_BITS).alias("hash")), "shard-rows")
    total = rows.count()
    buckets = max(1, total // BUCKET_ROWS)
    by_hash = F.floor(F.col("hash") / F.lit(2.0 ** HASH_BITS) * buckets)
    counts = rows.groupBy("key").agg(F.count("*").alias("of_source"))
    ranked = store(_ranked(rows, ["key"], by_hash, ["hash", "doc_id", "text_crc32", "size"], "rank").join(counts, "key")
                   .withColumn("part", (F.col("rank") + 0.5) / F.col("of_source")), "shard-ranks")
    placed = _ranked(ranked.withColumn("all", F.lit(0)), ["all"], F.floor(F.col("part") * buckets), ["part", "key"],
                     "place")
    return cut(placed, total, n_shards).select("doc_id", "size", "text_crc32", "shard", "slot")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, in eight shards that hold equally many rows."""
    placed = interleave(read_table(spark, base_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
