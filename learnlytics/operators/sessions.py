"""Gap-based sessionization: a new session starts where the gap to the previous
event of the same key exceeds a threshold.

The window runs per (key, UTC hour), never over a key's whole history, so a very
busy key (a load-test account, a bot reposting one text) is spread over as many
tasks as it has active hours.  Sessions that cross an hour boundary are stitched
with a second, small window over one row per (key, hour): the first event of an
hour continues the previous session when it follows the last event of the key's
previous active hour within the gap, and an hour without a session start of its
own carries the previous hour's last start.  Events with the same timestamp have
a gap of zero and share a session.  Keys may be null; null keys form one group,
as in a SQL ``PARTITION BY``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.time import epoch_hour


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def mark_hour_starts(events: DataFrame, key, ts: str, gap_seconds: int) -> DataFrame:
    """Add ``_hour`` and ``_in``: the latest session start at or before the row
    within its (key, hour), or null for rows before the hour's first in-hour start
    (their start is found by :func:`hour_starts`)."""
    keys = _keys(key)
    in_hour = Window.partitionBy(*keys, "_hour").orderBy(ts)
    prev = F.lag(ts).over(in_hour)
    gap_us = F.lit(gap_seconds * 1_000_000)
    rows = (events.withColumn("_hour", epoch_hour(ts))
            .withColumn("_inner", prev.isNotNull() & (F.unix_micros(F.col(ts)) - F.unix_micros(prev) > gap_us)))
    upto = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_in", F.max(F.when(F.col("_inner"), F.col(ts))).over(upto)).drop("_inner")


def hour_starts(hours: DataFrame, key, gap_seconds: int) -> DataFrame:
    """Session start of each (key, hour)'s first rows.

    ``hours`` has one row per (key, ``_hour``) with ``_first`` and ``_last`` (the
    hour's first and last instants) and ``_inner_last`` (its last in-hour start).
    Returns the keys renamed ``_k0, _k1, ...``, ``_h`` and ``_hour_start``.
    """
    keys = _keys(key)
    gap_us = F.lit(gap_seconds * 1_000_000)
    by_hour = Window.partitionBy(*keys).orderBy("_hour")
    prev_last = F.lag("_last").over(by_hour)
    hours = hours.withColumn("_first_new", prev_last.isNull()
                             | (F.unix_micros(F.col("_first")) - F.unix_micros(prev_last) > gap_us))
    own_last = F.coalesce(F.col("_inner_last"), F.when(F.col("_first_new"), F.col("_first")))
    carried = F.last(own_last, ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, 0))
    return (hours.withColumn("_carried", carried)
            .withColumn("_hour_start", F.when(F.col("_first_new"), F.col("_first"))
                        .otherwise(F.lag("_carried").over(by_hour)))
            .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                    F.col("_hour").alias("_h"), "_hour_start"))


def join_hour_starts(df: DataFrame, starts: DataFrame, key) -> DataFrame:
    """Join ``df`` (keys and ``_hour``) with :func:`hour_starts` output, null keys matching."""
    keys = _keys(key)
    match = reduce(lambda a, b: a & b,
                   [df[k].eqNullSafe(starts[f"_k{i}"]) for i, k in enumerate(keys)],
                   df["_hour"] == starts["_h"])
    return df.join(starts, match).drop("_h", *[f"_k{i}" for i in range(len(keys))])


def gap_sessions(events: DataFrame, key, ts: str, gap_seconds: int) -> DataFrame:
    """Add ``session_start``: the first timestamp of the row's session.

    ``key`` is a column name or a list of them.
    """
    keys = _keys(key)
    rows = mark_hour_starts(events, keys, ts, gap_seconds)
    hours = (rows.groupBy(*keys, "_hour")
             .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max("_in").alias("_inner_last")))
    return (join_hour_starts(rows, hour_starts(hours, keys, gap_seconds), keys)
            .withColumn("session_start", F.coalesce(F.col("_in"), F.col("_hour_start")))
            .drop("_hour", "_in", "_hour_start"))
