"""Jobs over all countries at once, checked country by country against pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from panelkit.plans import correlation, mobility, prediction


@pytest.fixture(scope="module")
def changes(spark, sf001):
    rows = mobility.features(spark, sf001).toPandas()
    return rows[rows.Confirmed_change >= 0]


def test_correlations_of_every_country(spark, sf001, changes):
    got = {}
    for r in correlation.mobility_correlation_by_country(spark, sf001).collect():
        got[r.Country, r.measure, r.method, r.col_a, r.col_b] = r.corr
    assert len(got) == 144 * changes.Country.nunique()
    for country, rows in changes.groupby("Country"):
        for measure in ("Confirmed", "Deaths"):
            cols = correlation.measure_columns(measure)
            for method in ("pearson", "spearman"):
                data = rows[cols].astype(float)
                want = (data if method == "pearson" else data.rank()).corr()
                for a in cols:
                    for b in cols:
                        found = got[country, measure, method, a, b]
                        if len(rows) < 2 or rows[a].nunique() < 2 or rows[b].nunique() < 2:
                            assert found is None
                        else:
                            assert found == pytest.approx(want.loc[a, b], rel=1e-6, abs=1e-8)


def test_density_of_every_country(spark, sf001, changes):
    got = {(r.Country, r.i): r for r in correlation.daily_change_density(spark, sf001).collect()}
    varied = {c: g.Confirmed_change.to_numpy(float) for c, g in changes.groupby("Country")}
    varied = {c: x for c, x in varied.items() if x.min() < x.max()}
    assert set(got) == {(c, i) for c in varied for i in range(100)}
    for country, x in varied.items():
        h = 1.06 * x.std() * len(x) ** -0.2
        p = x.min() + 41 * (x.max() - x.min()) / 100
        want = np.mean(np.exp(-0.5 * ((p - x) / h) ** 2) / (np.sqrt(2 * np.pi) * h))
        assert got[country, 41].density == pytest.approx(want, rel=1e-9, abs=1e-300)


def test_poisson_fits_solve_the_score_equations(spark, sf001, changes):
    fits = prediction.mobility_poisson_fit(spark, sf001).collect()
    assert fits
    for fit in fits:
        rows = changes[changes.Country == fit.Country]
        x = np.column_stack([np.ones(len(rows)), rows[prediction.FEATURES].to_numpy(float)])
        y = rows.Confirmed_change.to_numpy(float)
        rate = np.exp(x @ [fit.intercept, fit.b_mobility, fit.b_mobility_week, fit.b_mobility_month])
        assert fit.n == len(rows)
        assert np.all(np.abs(x.T @ (y - rate)) <= 1e-6 * (np.abs(x).T @ (y + 1)))
