"""Draw documents that resemble a target collection, by importance resampling of hashed n-grams.

Every run of up to ``max_words`` words is a feature, counted in one of a fixed number of
buckets.  A bucket's gain tells how much more often the target has it than the documents do.
A document's weight is the mean gain of its features.  Adding Gumbel noise to the weights and
taking the highest sums draws documents in proportion to their weight, without replacement.

Texts are counted with Arrow's own kernels: words become dictionary indices, neighbouring
indices form the longer features, and only distinct features are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.llm.common import read_table, size_slices, store

#: What parts words, once A-Z are lower-cased: all ASCII characters but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLICE = 1 << 21


def feature_buckets(texts: pa.Array, max_words: int, n_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket, row) of every feature of 1, 2, ... ``max_words`` words, in the order of the rows."""
    words = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    coded = pc.list_flatten(words).dictionary_encode()
    names, codes = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False), coded.indices.to_numpy()
    real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes]
    codes, rows = codes[real].astype(np.int64), rows[real]
    feature, hashes = codes, np.fromiter(map(zlib.crc32, names), np.int64, len(names))
    yield hashes[feature] % n_buckets, rows
    for n in range(2, max_words + 1):
        # a longer feature is a shorter one and the word behind it
        inside = rows[n - 1:] == rows[:len(rows) - n + 1]
        pairs = (feature[:len(inside)] * len(names) + codes[n - 1:])[inside]
        distinct, found = np.unique(pairs, return_inverse=True)
        shorter, word = np.divmod(distinct, max(len(names), 1))
        hashes = np.array([zlib.crc32(b" " + names[w], h) for w, h in zip(word.tolist(), hashes[shorter].tolist())], np.int64)
        feature = np.zeros(len(inside), np.int64)
        feature[inside] = found
        yield hashes[found] % n_buckets, rows[:len(inside)][inside]


def count_buckets(texts: DataFrame, text: str, max_words: int, n_buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; the driver gets one row for each bucket."""
    def run(batches):
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            column = batch.column(0).fill_null("")
            for a, b in size_slices(pc.binary_length(column).to_numpy(), SLICE):
                for buckets, _ in feature_buckets(column.slice(a, b - a), max_words, n_buckets):
                    total += np.bincount(buckets, minlength=n_buckets)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.arange(n_buckets), pa.int32()), "n": total})

    found = texts.select(text).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(n_buckets, np.int64)
    for bucket, n in found:
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the source, rounded down."""
    s_all, t_all, n = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weighed(docs: DataFrame, gains: np.ndarray, max_words: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row of (doc_id, text)."""
    def run(batches):
        for batch in batches:
            column = batch.column(1).fill_null("")
            for a, b in size_slices(pc.binary_length(column).to_numpy(), SLICE):
                n_words, n_features, total = np.zeros((3, b - a), np.int64)
                for n, (buckets, rows) in enumerate(feature_buckets(column.slice(a, b - a), max_words, len(gains))):
                    present, starts = np.unique(rows, return_index=True)
                    if len(present):
                        total[present] += np.add.reduceat(gains.take(buckets), starts)
                    n_features += np.bincount(rows, minlength=b - a)
                    if n == 0:
                        n_words = n_features.copy()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), *map(pa.array, (n_words, n_features, total // np.maximum(n_features, 1)))],
                    names=["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, max_words: int = 2, n_buckets: int = 10_000,
             min_words: int = 20, seed: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn: those
    with the highest scores, ties to the smaller id.  ``rank`` counts them from 1 and is null for
    all others.  A null text has no words.  Noise depends on ``seed`` and the id alone, so rows
    that repeat an id share it.  An empty target makes frequent features weigh less.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    gains = bucket_gains(count_buckets(docs, "text", max_words, n_buckets), count_buckets(target, text, max_words, n_buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000.0 * F.log(-F.log(uniform)))
    scored = store(_weighed(docs, gains, max_words).withColumn("score", F.col("weight") + noise), "importance-scores")

    # Scores are whole numbers of a narrow range: noise spans 26,000 values, and gains grow with
    # the logarithm of the counts.  So this table stays small however many documents there are.
    enough = F.col("n_words") >= min_words
    counts = scored.filter(enough).groupBy("score").count().orderBy(F.desc("score")).collect()
    n_drawn, above, first = sum(r["count"] for r in counts) * percent // 100, 0, []
    for row in counts:
        if above < n_drawn:
            first.append((row["score"], above))
            above += row["count"]
    starts = docs.sparkSession.createDataFrame(first, "score long, above long")
    within = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    places = scored.filter(enough).join(F.broadcast(starts), "score").withColumn("rank", F.col("above") + within)
    lowest = first[-1][0] if first else None
    others = scored.filter(~enough | (F.col("score") < lowest) if first else F.lit(True))
    rank = F.when(F.col("rank") <= n_drawn, F.col("rank")).cast("long")
    columns = ["doc_id", "n_features", "weight", "score"]
    return places.select(*columns, rank.alias("rank")).union(others.select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight and score of every document, and the rank of the tenth that resembles the benchmark texts most."""
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), max_words=1, seed=2024)
