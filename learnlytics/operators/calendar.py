"""Daily calendars: carry the last observation forward over missing days.

Each observation is expanded over the days until the next observation of the
same key (``lead`` over the observations, then ``sequence`` + ``explode``), so
no calendar has to be joined against the data and the only sort is over the
observations themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_forward_daily(obs: DataFrame, keys: list[str], date_col: str, end: Column) -> DataFrame:
    """One row per key and day from the key's first ``date_col`` to ``end``.

    ``obs`` holds at most one row per (keys, date_col).  Output columns: keys,
    ``day``, ``source_date`` (the observation used) and the other columns of
    ``obs`` taken from that observation.
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    nxt = F.lead(date_col).over(w)
    spans = (obs.filter(F.col(date_col) <= end)
             .withColumn("_until", F.coalesce(F.date_sub(nxt, 1), end)))
    others = [c for c in obs.columns if c not in keys and c != date_col]
    return spans.select(*keys, F.explode(F.sequence(date_col, F.least("_until", end))).alias("day"),
                        F.col(date_col).alias("source_date"), *others)
