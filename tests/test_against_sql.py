"""Each job with a SQL statement of its result is compared with DuckDB running that
statement over the same Parquet files, on the regular tables and on the copy
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from learnlytics.plans import ( experiments
                               )
from tests.oracle import assert_same

# Jobs whose p-value DuckDB cannot compute: every other column is compared.
WITHOUT_P_VALUE = [
    (experiments.checkout_experiment_readout, experiments.CHECKOUT_READOUT_STATS_SQL),
    (experiments.paid_vs_free_grade_test, experiments.WELCH_STATS_SQL),
    (experiments.level_completion_chi_square, experiments.CHI_SQUARE_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", WITHOUT_P_VALUE, ids=[c[0].__name__ for c in WITHOUT_P_VALUE])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_statistics_match_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    df = job(spark, base)
    cols = [c for c in df.columns if c != "p_value"]
    wrapped = f"SELECT {', '.join(cols)} FROM ({sql})"
    assert_same(df.select(*cols), wrapped, base)
