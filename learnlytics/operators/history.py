"""What had happened to a key before given moments, without a range join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.time import MICROS_PER_DAY
from learnlytics.sources.sinks import cut_lineage


def totals_before(changes: DataFrame, moments: DataFrame, key: str, sums: list[str], latest: list[str] = ()) -> DataFrame:
    """(key, at, and the named columns) for each distinct (key, at) of ``moments``.

    Each column in ``sums`` is added up, and of each in ``latest`` the greatest value is taken,
    over the changes of the same key with a strictly smaller ``at`` (microseconds).  Columns
    are null where there is none.  Null keys match nothing.

    A value that only counts for a while is a change that adds it and a later one that takes
    it away.  Running totals are kept by key and day, and one ordered scan covers one day of
    one key, so a key with very many changes is spread over tasks.
    """
    columns = [*sums, *latest]
    marked = moments.select(key, "at").distinct().withColumn("_asked", F.lit(True))
    rows = (changes.select(key, "at", *columns).unionByName(marked, allowMissingColumns=True)
            .filter(F.col(key).isNotNull() & F.col("at").isNotNull())
            .withColumn("_day", F.floor(F.col("at") / MICROS_PER_DAY)))
    rows = cut_lineage(rows)
    total = {c: F.sum if c in sums else F.max for c in columns}
    by_day = rows.groupBy(key, "_day").agg(*(total[c](c).alias(c) for c in columns))
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_day.select(key, "_day", *(total[c](c).over(earlier_days).alias(f"_before_{c}") for c in columns))
    same_day = Window.partitionBy(key, "_day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.select(key, "_day", "at", "_asked", *(total[c](c).over(same_day).alias(c) for c in columns)).filter("_asked")

    def both(name: str):
        now, before = F.col(name), F.col(f"_before_{name}")
        return (F.coalesce(now + before, now, before) if name in sums else F.greatest(now, before)).alias(name)

    return found.join(carried, [key, "_day"]).select(key, "at", *map(both, columns))
