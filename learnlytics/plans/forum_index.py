"""Weighted word index of the discussion forum, to find and rank posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.text import nfkc_lower
from learnlytics.plans.reviews import WORD_PATTERN
from learnlytics.session import new_run_dir
from learnlytics.sources import read_table
from learnlytics.sources.sinks import cut_lineage, read_parquet, write_table


def search_index(posts: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """(term, post_id, tf, n_posts, weight) with BM25 weights over title and body; tags and entities don't count."""
    body = F.regexp_replace(F.coalesce("body", F.lit("")), "<[^>]*>", " ")
    body = F.regexp_replace(body, "&(nbsp|amp|lt|gt|quot|#39);", " ")
    text = nfkc_lower(F.concat(F.coalesce("title", F.lit("")), F.lit(" "), body))
    terms = (posts.select("post_id", text.alias("_text"))
             .select("post_id", F.regexp_extract_all("_text", F.lit(WORD_PATTERN), 0).alias("_terms"))
             .select("post_id", F.size("_terms").alias("_len"), F.explode("_terms").alias("term")))
    found = cut_lineage(terms.groupBy("term", "post_id", "_len").agg(F.count(F.lit(1)).alias("tf")))
    total = found.agg(F.count_distinct("post_id").alias("posts"), F.sum("tf").alias("terms")).first()
    n, mean_len = total["posts"], (total["terms"] or 0) / max(total["posts"], 1)
    spread = found.groupBy("term").agg(F.count(F.lit(1)).alias("n_posts"))
    rarity = F.log(1 + (F.lit(n) - F.col("n_posts") + 0.5) / (F.col("n_posts") + 0.5))
    weight = rarity * (k1 + 1) * F.col("tf") / (F.col("tf") + k1 * (1 - b + b * F.col("_len") / F.lit(mean_len)))
    return found.join(spread, "term").select("term", "post_id", "tf", "n_posts", weight.alias("weight"))


def forum_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the index in order of terms, so a search reads few row groups, and return it."""
    path = new_run_dir(spark, "forum_search_index")
    index = search_index(read_table(spark, base_dir, "forum_posts"))
    write_table(index.repartitionByRange("term", "post_id").sortWithinPartitions("term", "post_id"), path)
    return read_parquet(spark, path)
