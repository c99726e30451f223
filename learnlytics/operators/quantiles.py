"""Exact grouped quantiles by linear interpolation, without one task per hot group.

Spark's ``percentile`` keeps every distinct value of a group in one buffer, so a group
holding a third of a large table would not fit.  ``exact_quantiles`` counts each value of
a group once, so ties cost nothing, and sums the counts over fine ranges of values.  The
running sums show which range holds each wanted rank, and only those ranges are sorted.

``percentile_table`` is the one-pass form for values of low cardinality (grades, score
fractions), where ``percentile`` holds just a few distinct values per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.operators.joins import join_on_keys
from learnlytics.sources.sinks import cut_lineage

#: Ranges of values for each doubling of 1 + |value|.
RANGES = 1024


def percentile_table(df: DataFrame, keys: list[str], value: str,
                     probs: dict[str, float]) -> DataFrame:
    """keys, n, and one column per quantile, by Spark's exact ``percentile``."""
    v = F.col(value)
    aggs = [F.count(v).alias("n")]
    aggs += [F.percentile(v, q).alias(name) for name, q in probs.items()]
    return df.filter(v.isNotNull()).groupBy(*keys).agg(*aggs)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """keys, n, and one column per quantile (exact, linear interpolation); nulls don't count."""
    v = F.col("_v")
    # rises with the value; NaN comes last, as in Spark's order
    part = F.when(F.isnan(v), F.lit((1 << 63) - 1)).otherwise(
        (F.signum(v) * F.floor(F.log2(F.abs(v) + 1) * RANGES)).cast("long"))
    counts = cut_lineage(df.select(*keys, F.col(value).cast("double").alias("_v")).filter(v.isNotNull())
                         .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")).withColumn("_part", part))

    group = Window.partitionBy(*keys)
    parts = (counts.groupBy(*keys, "_part").agg(F.sum("_c").alias("_m"))
             .withColumn("n", F.sum("_m").over(group))
             .withColumn("_before", F.sum("_m").over(group.orderBy("_part")) - F.col("_m")))

    def holds(q: float, step: int, before, size):
        """Whether the rows after the first ``before`` hold the order statistic below (0) or above (1) the quantile."""
        rank = F.least(F.floor(F.lit(q) * (F.col("n") - 1)) + step, F.col("n") - 1)
        return (rank >= before) & (rank < before + size)

    wanted = F.lit(False)
    for q in probs.values():
        for step in (0, 1):
            wanted = wanted | holds(q, step, F.col("_before"), F.col("_m"))
    rows = join_on_keys(counts, parts.filter(wanted).drop("_m"), keys + ["_part"])
    rows = rows.withColumn("_at", F.col("_before") - F.col("_c")
                           + F.sum("_c").over(Window.partitionBy(*keys, "_part").orderBy("_v")))

    picks = [F.max(F.when(holds(q, step, F.col("_at"), F.col("_c")), v)).alias(f"_q{i}_{step}")
             for i, q in enumerate(probs.values()) for step in (0, 1)]
    found = rows.groupBy(*keys, "n").agg(*picks)

    def between(i: int, q: float):
        low, high, position = F.col(f"_q{i}_0"), F.col(f"_q{i}_1"), F.lit(q) * (F.col("n") - 1)
        share = position - F.floor(position)
        return F.when(share == 0, low).otherwise(low + share * (high - low))

    return found.select(*keys, "n", *[between(i, q).alias(name) for i, (name, q) in enumerate(probs.items())])
