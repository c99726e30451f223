"""Poisson bootstrap of a grouped mean, computed where the data lies.

Each row enters every replicate with a Poisson(1) weight, which approximates
resampling n rows with replacement and needs no group to be gathered in one
place.  Each task draws the weights for its own rows with numpy and emits, per
group and replicate, the weighted sum and total weight; Spark then adds those up
per (group, replicate).  Seeds derive from the task's partition, so a retried
task redraws the same weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK = 2_000


def replicate_means(df: DataFrame, key: str, value: str, replicates: int = 1000, seed: int = 7) -> DataFrame:
    """(key, b, mean) for each group and replicate b in 0..replicates-1."""
    data = df.select(F.col(key).alias("k"), F.col(value).cast("double").alias("x")).filter(F.col("x").isNotNull())

    def partial_sums(batches):
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        rng = np.random.default_rng([seed, part])
        acc: dict = {}
        for pdf in batches:
            for k, grp in pdf.groupby("k", dropna=False, sort=False):
                x = grp["x"].to_numpy()
                sx, sw = acc.get(k, (np.zeros(replicates), np.zeros(replicates)))
                for start in range(0, len(x), _CHUNK):
                    chunk = x[start:start + _CHUNK]
                    w = rng.poisson(1.0, size=(replicates, len(chunk)))
                    sx = sx + w @ chunk
                    sw = sw + w.sum(axis=1)
                acc[k] = (sx, sw)
        for k, (sx, sw) in acc.items():
            yield pd.DataFrame({"k": [k] * replicates, "b": np.arange(replicates, dtype="int32"),
                                "sx": sx, "sw": sw})

    sums = data.mapInPandas(partial_sums, "k string, b int, sx double, sw double")
    return (sums.groupBy("k", "b").agg(F.sum("sx").alias("sx"), F.sum("sw").alias("sw"))
            .filter(F.col("sw") > 0)
            .select(F.col("k").alias(key), "b", (F.col("sx") / F.col("sw")).alias("mean")))
