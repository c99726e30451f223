"""Set-similarity joins.

* ``jaccard_pairs``: every pair of sets with Jaccard similarity at least ``t``,
  exactly, by prefix filtering: under any fixed global order of elements, two
  sets with J >= t must share an element among the first |S| - ceil(t |S|) + 1
  elements of each set.  Only sets sharing such a prefix element become
  candidates; the size bound |B| >= t |A| prunes further, and each candidate is
  then verified exactly.  The element order is by hash, which needs no global sort.
* ``minhash_candidates``: pairs of sets likely to be similar, by MinHash with
  banding (``bands`` bands of ``rows`` hashes; a pair with similarity J becomes
  a candidate with probability 1 - (1 - J**rows)**bands).  The hashes are
  seeded ``xxhash64`` values reduced by grouped ``min`` aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_jaccard(a: str, b: str):
    inter = F.size(F.array_intersect(F.col(a), F.col(b)))
    return inter, inter / F.size(F.array_union(F.col(a), F.col(b)))


def jaccard_pairs(sets: DataFrame, id_col: str, set_col: str, threshold: float) -> DataFrame:
    """(id_a, id_b, n_shared, jaccard) with id_a < id_b and jaccard >= threshold.

    ``set_col`` holds arrays of distinct elements; empty sets are left out.
    """
    s = (sets.select(F.col(id_col).alias("id"), F.col(set_col).alias("s"))
         .filter(F.size("s") > 0)
         .withColumn("n", F.size("s")))
    ordered = F.transform(F.array_sort(F.transform("s", lambda x: F.struct(F.xxhash64(x).alias("h"), x.alias("x")))),
                          lambda p: p["x"])
    prefix_len = F.col("n") - F.ceil(F.lit(threshold) * F.col("n")).cast("int") + 1
    prefixes = s.select("id", "n", F.explode(F.slice(ordered, F.lit(1), prefix_len)).alias("tok"))
    left = prefixes.select(F.col("id").alias("id_a"), F.col("n").alias("n_a"), "tok")
    right = prefixes.select(F.col("id").alias("id_b"), F.col("n").alias("n_b"), "tok")
    cand = (left.join(right, "tok")
            .filter((F.col("id_a") < F.col("id_b"))
                    & (F.least("n_a", "n_b") >= F.lit(threshold) * F.greatest("n_a", "n_b")))
            .select("id_a", "id_b").distinct())
    sa = s.select(F.col("id").alias("id_a"), F.col("s").alias("sa"))
    sb = s.select(F.col("id").alias("id_b"), F.col("s").alias("sb"))
    inter, jac = exact_jaccard("sa", "sb")
    return (cand.join(sa, "id_a").join(sb, "id_b")
            .select("id_a", "id_b", inter.cast("int").alias("n_shared"), jac.alias("jaccard"))
            .filter(F.col("jaccard") >= threshold))


def minhash_signatures(sets: DataFrame, id_col: str, set_col: str, k: int) -> DataFrame:
    """(id, m): ``k`` MinHash values per non-empty set.

    The sets are exploded to one row per element and reduced with ``k`` grouped
    ``min`` aggregates of seeded ``xxhash64`` values, all in generated code.
    """
    elems = (sets.select(F.col(id_col).alias("id"), F.explode(F.col(set_col)).alias("x")))
    hashed = elems.select("id", *[F.xxhash64("x", F.lit(i)).alias(f"h{i}") for i in range(k)])
    mins = hashed.groupBy("id").agg(*[F.min(f"h{i}").alias(f"h{i}") for i in range(k)])
    return mins.select("id", F.array(*[F.col(f"h{i}") for i in range(k)]).alias("m"))


def minhash_candidates(sets: DataFrame, id_col: str, set_col: str, bands: int = 10, rows: int = 5) -> DataFrame:
    """(id_a, id_b) with id_a < id_b that agree on all hashes of at least one band."""
    sig = minhash_signatures(sets, id_col, set_col, bands * rows)
    band_keys = F.array(*[F.struct(F.lit(b).alias("band"),
                                   F.xxhash64(*[F.col("m")[b * rows + j] for j in range(rows)]).alias("h"))
                          for b in range(bands)])
    buckets = sig.select("id", F.explode(band_keys).alias("k")).select("id", "k.band", "k.h")
    left = buckets.select(F.col("id").alias("id_a"), "band", "h")
    right = buckets.select(F.col("id").alias("id_b"), "band", "h")
    return (left.join(right, ["band", "h"]).filter(F.col("id_a") < F.col("id_b"))
            .select("id_a", "id_b").distinct())
