"""Corpus preparation in stages, from raw documents to shards ready for training.

Each stage takes (spark, documents, folder of the raw tables) and returns documents with
the same columns.  The last one adds each document's shard and slot.  ``run`` writes every
stage's result to shared storage and starts the next stage from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.llm import decontaminate, language, mixing, near_dup, sharding
from learnlytics.llm.common import read_table, store


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with a main language: those without letters, or without a language that fills half, go."""
    model = language.train(docs)
    judged = language.identify(docs, model, pred="_language", score="_share")
    return judged.filter((F.col("_language") != language.UNKNOWN) & (F.col("_share") >= 0.5)).select(docs.columns)


def with_key(docs: DataFrame) -> DataFrame:
    """Adds ``_row``, a hash of id and text, as ids may be null or repeat."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates.  Of rows that repeat id and text, one stays too."""
    rows = with_key(docs)
    kept = near_dup.find_near_duplicates(rows, k=5, percent=80, doc_id="_row").filter("kept").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, short ones aside."""
    found = decontaminate.find_leaks(docs, read_table(spark, base_dir, "benchmark"), leaks="_leaks")
    return found.filter(decontaminate.is_clean("_leaks")).select(docs.columns)


def to_target_mixture(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the source mixture takes them: not at all, once or twice."""
    rows = with_key(docs)
    times = (mixing.mix(rows, [3, 1, 2], doc_id="_row").filter("times > 0")
             .select(F.col("doc_id").alias("_row"), F.col("times").alias("_times")).dropDuplicates(["_row"]))
    return (rows.join(times, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(docs.columns))


def to_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with their shard and slot in eight shards of equal mixture."""
    rows = with_key(docs)
    placed = sharding.interleave(rows, 8, doc_id="_row").withColumnRenamed("doc_id", "_row")
    # copies of a document are alike, so any copy can take any of the document's slots
    slots = placed.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias("_slots"))
    copy = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    place = F.element_at("_slots", F.col("_copy"))
    return (rows.drop("shard", "slot").withColumn("_copy", copy).join(slots, "_row")
            .withColumns({"shard": place["shard"], "slot": place["slot"]}).drop("_copy", "_slots", "_row"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark items", without_benchmarks),
    ("source mixture", to_target_mixture),
    ("shards", to_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, base_dir), f"stage-{name.replace(' ', '-')}")
    return docs
