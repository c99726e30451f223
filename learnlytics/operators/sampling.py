"""Reproducible splits and samples, decided by hashes of ids rather than by
random draws, so reruns, other partitionings and added rows never move a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_BUCKETS = 10_000
_RANGES = 1 << 16


def unit_hash(col: str, seed: int) -> Column:
    """A number in [0, 1) that is a fixed function of (seed, value)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(col)), F.lit(1 << 53)) / F.lit(float(1 << 53))


def hash_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 17) -> Column:
    """'test' for about ``test_share`` of the distinct ``key`` values, else 'train'."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_BUCKETS))
    return F.when(bucket < F.lit(int(round(test_share * _BUCKETS))), F.lit("test")).otherwise(F.lit("train"))


def stratified_sample(df: DataFrame, stratum: str, id_col: str, fraction: float, seed: int) -> DataFrame:
    """Exactly max(1, round_half_up(fraction * n)) rows of each stratum of n rows,
    every subset of that size equally likely, fixed by ``seed``.

    Rows are ordered by a hash of (seed, id) and the smallest ones kept.  Counts per
    range of hashes show which ranges are kept whole and which one is cut; rows are
    ordered inside their range only, so no task sorts a large stratum.
    """
    u = df.withColumn("_u", unit_hash(id_col, seed)).withColumn("_range", F.floor(F.col("_u") * _RANGES))
    whole = Window.partitionBy(stratum)
    size = F.sum("_m").over(whole)
    wanted = F.greatest(F.lit(1), F.floor(F.col("stratum_size") * fraction + 0.5))
    ranges = (u.groupBy(stratum, "_range").agg(F.count(F.lit(1)).alias("_m"))
              .withColumn("stratum_size", size)
              .withColumn("_left", wanted - F.sum("_m").over(whole.orderBy("_range")) + F.col("_m"))
              .filter(F.col("_left") > 0).drop("_m"))
    rank = F.row_number().over(Window.partitionBy(stratum, "_range").orderBy("_u", id_col))
    return (u.join(ranges, [stratum, "_range"]).withColumn("_r", rank)
            .filter(F.col("_r") <= F.col("_left")).drop("_u", "_range", "_left", "_r"))
