"""Tree depth and PageRank on small graphs: loops that can't finish raise an error."""

from __future__ import annotations

import pytest

from learnlytics.operators.graph import pagerank, tree_depth


def test_tree_depth_finds_cycles(spark):
    chain = spark.createDataFrame([(1, None), (2, 1), (3, 2), (9, 8)], "id long, parent long")
    assert {r.id: (r.depth, r.root_id) for r in tree_depth(chain).collect()} == {1: (0, 1), 2: (1, 1), 3: (2, 1), 9: (None, None)}
    with pytest.raises(ValueError, match="cycle"):
        tree_depth(spark.createDataFrame([(1, 2), (2, 1)], "id long, parent long"), max_rounds=4)


def test_pagerank_reports_unfinished_ranks(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 2, 1.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError, match="still change"):
        pagerank(edges, max_iter=2)


def test_pagerank_passes_no_table_through_the_driver(spark, capfd):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (3, 1, 1.0)], "src long, dst long, weight double")
    ranks = pagerank(edges, tol=1.0)
    assert {r.node for r in ranks.collect()} == {1, 2, 3}
    ranks.explain(True)
    plan = capfd.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
