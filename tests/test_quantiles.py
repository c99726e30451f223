"""Exact quantiles against numpy, with many ties, one dominant group and odd values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlytics.operators.quantiles import exact_quantiles

PROBS = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(5)
    return {"ties": np.repeat([3.0, 4.0], [60_000, 5]), "spread": rng.normal(0, 50, 4_001), "one": np.array([7.5]),
            "two": np.array([-1.0, 2.0]), "tiny": rng.random(300) * 1e-6, None: rng.exponential(1e9, 500)}


def test_quantiles_match_numpy(spark, groups):
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs] + [("ties", None), ("only null", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", PROBS).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert got[key]["n"] == len(values)
        np.testing.assert_allclose([got[key][name] for name in PROBS], np.quantile(values, list(PROBS.values())), rtol=1e-12)


def test_no_rows(spark):
    empty = spark.range(0).select(F.lit("a").alias("g"), F.col("id").cast("double").alias("v"))
    assert exact_quantiles(empty, ["g"], "v", PROBS).count() == 0
