"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on same-named key columns where null keys match each other.

    Group keys of a summary may be null (a null segment is a group of its own);
    a plain equi-join would drop those groups.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])
