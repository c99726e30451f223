"""Mix sources to target weights with hash thresholds.

Every document has a fixed hash.  A source's budget becomes a threshold on that
hash: documents below it are taken.  The threshold comes from histograms of words
by hash bucket.  Only the bucket that the budget falls into is cut further, so
nothing is sorted, and a larger budget always takes a superset of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.llm.common import WORD, group_key, read_table, store

HASH_BITS = 60
STEP_BITS = 10


def source_targets(sized: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """(key, source_size, target): ``share`` times all words, dealt to sources by weight.

    Sources take the weights in code point order, repeating.  No target exceeds
    ``most`` times its source; what is above goes to the other sources by weight.
    """
    everything = Window.orderBy("fills_at", "key")
    sources = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy("key")) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")).cast("double")
    # With all sources ordered by the level at which they fill up, the common level is
    # that of the first source that the rest of the budget does not fill.
    ordered = (sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
               .withColumn("fills_at", F.col("cap") / F.col("weight"))
               .withColumn("full", F.sum("cap").over(everything) - F.col("cap"))
               .withColumn("open", F.sum("weight").over(everything.rowsBetween(0, Window.unboundedFollowing)))
               .withColumn("budget", share * F.sum("source_size").over(Window.partitionBy())))
    level = (F.col("budget") - F.col("full")) / F.col("open")
    common = F.min(F.when(F.col("fills_at") >= level, F.struct("fills_at", "key", level.alias("level")))).over(
        Window.partitionBy())
    target = F.least("cap", F.coalesce(common["level"], F.col("fills_at")) * F.col("weight"))
    return ordered.select("key", "source_size", target.alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """(key, whole, below): full passes over a source, then the hash below which one more is taken."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.select("key", whole.cast("int").alias("whole"), F.lit(0).cast("long").alias("prefix"),
                           (F.col("target") - whole * F.col("source_size")).alias("rest"))
    used = 0
    while used < HASH_BITS:
        inside = F.shiftright("hash", HASH_BITS - used) == F.col("prefix") if used else F.lit(True)
        used += STEP_BITS
        by_bucket = Window.partitionBy("key").orderBy("bucket")
        cells = (sized.join(state.select("key", "prefix", "rest"), "key").filter(inside)
                 .groupBy("key", F.shiftright("hash", HASH_BITS - used).alias("bucket"), "rest")
                 .agg(F.sum("size").alias("words"), F.count("*").alias("n"))
                 .withColumn("before", F.sum("words").over(by_bucket) - F.col("words"))
                 .withColumn("last", F.max("bucket").over(Window.partitionBy("key"))))
        hit = (cells.filter((F.col("before") + F.col("words") > F.col("rest")) | (F.col("bucket") == F.col("last")))
               .groupBy("key").agg(F.min(F.struct("bucket", "before", "words", "n")).alias("hit")))
        state = store(state.join(hit, "key").select(
            "key", "whole", F.col("hit.bucket").alias("prefix"), (F.col("rest") - F.col("hit.before")).alias("rest"),
            F.col("hit.words").alias("words"), F.col("hit.n").alias("n")), "mix-thresholds")
        if not state.filter("n > 1").limit(1).count():
            break
    # one document is left in the boundary bucket: take it if that comes nearer to the target
    below = F.col("prefix") + F.when((F.col("rest") > 0) & (2 * F.col("rest") >= F.col("words")), 1).otherwise(0)
    return state.select("key", "whole", F.shiftleft(below, HASH_BITS - used).alias("below"))


def mix(docs: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0, doc_id: str = "doc_id",
        text: str = "text", source: str = "source", seed: int = 11) -> DataFrame:
    """(doc_id, size, source_size, target, times, taken) for every row of ``docs``.

    ``size`` counts the words of the text (null: none), and ``times`` says how often
    the mix repeats the document.  A null source is a source of its own.  Rows with
    equal ids share a hash, so they are taken together.
    """
    sized = store(docs.select(
        F.col(doc_id).alias("doc_id"), group_key(source).alias("key"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 64 - HASH_BITS).alias("hash")), "mix-sizes")
    targets = store(source_targets(sized, weights, share, most), "mix-targets")
    plan = targets.join(_thresholds(sized, targets), "key")
    times = F.col("whole") + F.when(F.col("hash") < F.col("below"), 1).otherwise(0)
    return (sized.join(plan, "key").withColumn("times", times)
            .select("doc_id", "size", "source_size", "target", "times", (F.col("size") * F.col("times")).alias("taken")))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes; sources weigh 3, 1, 2, repeating."""
    return (mix(read_table(spark, base_dir, "documents"), [3, 1, 2])
            .select("doc_id", "size", "source_size", "target", "taken"))
