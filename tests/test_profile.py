"""Profiles against numpy: exact quantiles, histogram bins and approximate quantiles."""

from __future__ import annotations

import numpy as np

from kickstat.operators import profile


def long_df(spark, values):
    return spark.createDataFrame([("x", float(v)) for v in values] + [("k", 3.0)] * 5,
                                 "feature string, value double")


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.normal(size=3000), np.zeros(1500)])  # a heavy repeated value
    got = {r.p: r.q for r in profile.exact_quantiles(long_df(spark, vals), [0.1, 0.25, 0.5, 0.75, 0.99])
           .where("feature = 'x'").collect()}
    for p, q in got.items():
        assert abs(q - float(np.quantile(vals, p))) < 1e-12


def test_histogram_integrates_to_one_and_constant_has_one_bin(spark):
    vals = np.random.default_rng(2).gamma(2.0, size=500)
    rows = profile.histograms(long_df(spark, vals)).collect()
    xs = [r for r in rows if r.feature == "x"]
    assert abs(sum(r.density * (r.upper - r.lower) for r in xs) - 1.0) < 1e-9
    assert sum(r.rows for r in xs) == 500
    ks = [r for r in rows if r.feature == "k"]
    assert len(ks) == 1 and ks[0].rows == 5 and ks[0].density is None


def test_approximate_quantiles_rank_error_within_one_percent(spark):
    vals = np.random.default_rng(4).exponential(size=5000)
    srt = np.sort(vals)
    for r in profile.approx_quantiles(long_df(spark, vals)).where("feature = 'x'").collect():
        lo = np.searchsorted(srt, r.value, side="left") + 1
        hi = np.searchsorted(srt, r.value, side="right")
        best = min(abs(rank - r.p * len(vals)) for rank in (lo, hi))
        assert best <= 0.01 * len(vals)


def test_densities_integrate_to_about_one(spark):
    vals = np.random.default_rng(5).normal(size=400)
    rows = profile.densities(long_df(spark, vals)).collect()
    xs = sorted((r for r in rows if r.feature == "x"), key=lambda r: r.point)
    area = sum((b.x - a.x) * (a.density + b.density) / 2 for a, b in zip(xs, xs[1:]))
    assert len(xs) == 100 and abs(area - 1.0) < 0.02
    assert not [r for r in rows if r.feature == "k"]  # a constant column has no curve
