"""Graph algorithms as iterated DataFrame joins.

* ``tree_depth``: depth and root of every node of a forest given parent links,
  by pointer jumping; each round doubles how far every pointer reaches, so the
  number of rounds grows with the logarithm of the deepest chain.
* ``pagerank``: weighted PageRank by power iteration.

Round states are checkpointed to the shared checkpoint folder (every round for
the depth walk, every few rounds for PageRank, which persists the rounds in
between), keeping plans short and letting a lost executor's work be recomputed
from a recent round.  The driver only sees one small row per round (rows still
pending, or the change of the rank vector and the dangling mass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.sources.sinks import cut_lineage

PENDING, DONE, BROKEN = 0, 1, 2


def tree_depth(nodes: DataFrame, node: str = "id", parent: str = "parent", max_rounds: int = 30) -> DataFrame:
    """(node, depth, broken, root_id): links followed up to a node without parent.

    A chain that reaches a parent missing from ``nodes`` is broken (null depth and
    root).  Each round doubles the reach, so nodes still pending after ``max_rounds``
    lie on a cycle, which raises an error.
    """
    n = nodes.select(F.col(node).alias("id"), F.col(parent).alias("parent")).dropDuplicates(["id"])
    ids = n.select(F.col("id").alias("parent"), F.lit(True).alias("_present"))
    state = (n.join(ids, "parent", "left")
             .select("id",
                     F.when(F.col("parent").isNull(), F.lit(DONE))
                     .when(F.col("_present").isNull(), F.lit(BROKEN)).otherwise(F.lit(PENDING)).alias("status"),
                     F.col("parent").alias("jump"),
                     F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
                     F.when(F.col("parent").isNull(), F.col("id")).alias("root")))
    state = cut_lineage(state)
    for _ in range(max_rounds):
        if state.filter(F.col("status") == PENDING).limit(1).count() == 0:
            break
        target = state.select(F.col("id").alias("jump"), F.col("status").alias("t_status"),
                              F.col("jump").alias("t_jump"), F.col("dist").alias("t_dist"),
                              F.col("root").alias("t_root"))
        pending = state.filter(F.col("status") == PENDING).join(target, "jump", "left")
        advanced = pending.select(
            "id", F.col("t_status").alias("status"),
            F.when(F.col("t_status") == PENDING, F.col("t_jump")).alias("jump"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.when(F.col("t_status") == DONE, F.col("t_root")).alias("root"))
        state = cut_lineage(state.filter(F.col("status") != PENDING).unionByName(advanced))
    else:
        raise ValueError(f"parent links form a cycle: nodes are still pending after {max_rounds} rounds")
    broken = F.col("status") != DONE
    return state.select(F.col("id").alias(node), F.when(~broken, F.col("dist")).cast("int").alias("depth"),
                        broken.alias("broken"), F.when(~broken, F.col("root")).alias("root_id"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iter: int = 300,
             checkpoint_every: int = 10) -> DataFrame:
    """(node, rank) of the weighted graph ``edges`` (src, dst, weight).

    rank(v) = (1 - d) / N + d * (sum over u -> v of rank(u) * w(u, v) / out(u)
    + dangling mass / N); ranks sum to 1.  Nodes are the endpoints of the edges.

    All joins are merge joins: a broadcast would pass the ranks through the driver in every round.
    """
    e = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    out = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = cut_lineage(e.join(out.hint("merge"), "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    node_ids = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    nodes = cut_lineage(node_ids.join(out.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
                                      .hint("merge"), "node", "left")
                        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    ranks = cut_lineage(nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.filter(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for i in range(max_iter):
        contrib = (links.join(ranks.select(F.col("node").alias("src"), "rank").hint("merge"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        # the next ranks come from the fixed node table and this round's contributions,
        # so each round adds one join to the plan
        new = (nodes.join(contrib.withColumnRenamed("dst", "node").hint("merge"), "node", "left")
               .select("node", "has_out", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank")))
        # persist each round; every `checkpoint_every` rounds cut the lineage in reliable storage
        new = cut_lineage(new) if (i + 1) % checkpoint_every == 0 else new.persist()
        stats = (new.join(ranks.select("node", F.col("rank").alias("old")).hint("merge"), "node")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                      F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")).first())
        ranks.unpersist()
        ranks = new
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {tol} or more after {max_iter} rounds")
    return ranks.select("node", "rank")
