"""Tail probabilities against values from standard statistical tables."""

import math

import pytest

from learnlytics.functions.stats import chi2_sf, normal_two_sided_p, t_two_sided_p


@pytest.mark.parametrize("z,p", [(1.959963985, 0.05), (2.575829304, 0.01), (0.0, 1.0)])
def test_normal(z, p):
    assert normal_two_sided_p(z) == pytest.approx(p, abs=1e-9)


@pytest.mark.parametrize("x,k,p", [(3.841458821, 1, 0.05), (5.991464547, 2, 0.05), (11.07049769, 5, 0.05),
                                   (6.634896601, 1, 0.01), (0.0, 3, 1.0), (100.0, 2, math.exp(-50))])
def test_chi2(x, k, p):
    assert chi2_sf(x, k) == pytest.approx(p, rel=1e-7)


@pytest.mark.parametrize("t,df,p", [(2.228138852, 10, 0.05), (12.70620474, 1, 0.05), (1.959963985, 1e9, 0.05),
                                    (2.093024054, 19, 0.05), (0.0, 5, 1.0), (-2.228138852, 10, 0.05)])
def test_t(t, df, p):
    assert t_two_sided_p(t, df) == pytest.approx(p, rel=1e-6)


def test_missing_inputs_give_none():
    assert normal_two_sided_p(None) is None
    assert chi2_sf(None, 1) is None
    assert t_two_sided_p(1.0, None) is None
