"""Jobs without reference SQL, checked against brute-force computations in Python.

The inputs are small at this size, so the tests collect them and recompute the
answer directly (NumPy solves, breadth-first search, pandas ranks).
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict, deque

import numpy as np
import pytest

from panelkit.plans import correlation, mobility, prediction, proximity
from panelkit.sources.readers import read_place_lookup


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _exact_pagerank(edges):
    nodes = sorted({u for e in edges for u in e})
    index = {v: i for i, v in enumerate(nodes)}
    out = defaultdict(int)
    for u, _ in edges:
        out[u] += 1
    m = np.zeros((len(nodes), len(nodes)))
    for u, v in edges:
        m[index[v], index[u]] += 1.0 / out[u]
    r = np.linalg.solve(np.eye(len(nodes)) - 0.85 * m, np.full(len(nodes), 0.15))
    r *= len(nodes) / r.sum()
    return dict(zip(nodes, r))


def _bfs_to(edges, target):
    back = defaultdict(list)
    for u, v in edges:
        back[v].append(u)
    seen = {target: 0}
    queue = deque([target])
    while queue:
        v = queue.popleft()
        for u in back[v]:
            if u not in seen:
                seen[u] = seen[v] + 1
                queue.append(u)
    return seen


def test_country_pagerank_within_one_percent(spark, data_dir):
    edges = [(r.Country1, r.Country2) for r in proximity.edges(spark, data_dir).collect()]
    exact = _exact_pagerank(edges)
    got = {r.id: r.pagerank for r in proximity.country_pagerank(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[v] - exact[v]) <= 0.01 * exact[v] for v in exact)
    top = proximity.country_centrality(spark, data_dir, k=2).orderBy("position").collect()
    if not exact:
        assert top == []
        return
    kth = sorted(exact.values(), reverse=True)[min(2, len(exact)) - 1]
    assert all(exact[r.id] >= 0.99 * kth for r in top)


def test_hops_match_breadth_first_search(spark, data_dir):
    edges = [(r.Country1, r.Country2) for r in proximity.edges(spark, data_dir).collect()]
    vertices = {u for e in edges for u in e}
    got = {(r.src, r.dst): r.hops for r in proximity.all_pairs_hops(spark, data_dir).collect()}
    want = {}
    for t in vertices:
        for s, h in _bfs_to(edges, t).items():
            if s != t:
                want[(s, t)] = h
    assert got == want
    landmark = sorted(vertices)[0] if vertices else "none"
    marks = {(r.Country, r.hops) for r in proximity.hops_to_landmarks(spark, data_dir, [landmark]).collect()}
    assert marks == (set(_bfs_to(edges, landmark).items()) if vertices else set())


def _features(spark, data_dir):
    return mobility.features(spark, data_dir).toPandas()


def test_mobility_correlation_matches_pandas(spark, data_dir):
    f = _features(spark, data_dir)
    rows = f[(f.Country == "New Valdoria") & (f.Confirmed_change >= 0)]
    got = {(r.measure, r.method, r.col_a, r.col_b): r.corr
           for r in correlation.mobility_correlation(spark, data_dir).collect()}
    assert len(got) == 144
    for measure in ["Confirmed", "Deaths"]:
        cols = correlation.measure_columns(measure)
        for method in ["pearson", "spearman"]:
            data = rows[cols].astype(float)
            if method == "spearman":
                data = data.rank(method="average")
            want = data.corr()
            for a in cols:
                for b in cols:
                    g, w = got[(measure, method, a, b)], want.loc[a, b]
                    if g is None:
                        assert np.isnan(w) or rows[a].nunique() < 2 or rows[b].nunique() < 2
                    else:
                        assert g == pytest.approx(w, rel=1e-6, abs=1e-9)


def test_place_measure_correlation_matches_pandas(spark, data_root):
    from panelkit.sources.readers import read_mobility_report
    from panelkit.sources.schemas import MOBILITY_MEASURES, MOBILITY_PLACES

    data_dir = os.path.join(data_root, "sf0.001")
    report = read_mobility_report(spark, data_dir).toPandas().dropna(subset=MOBILITY_MEASURES)
    got = {(r.method, r.col_a, r.col_b): r.corr
           for r in correlation.place_measure_correlation(spark, data_dir).collect()}
    for method in ["pearson", "spearman"]:
        data = report[MOBILITY_MEASURES].astype(float)
        if method == "spearman":
            data = data.rank(method="average")
        want = data.corr()
        for i, a in enumerate(MOBILITY_MEASURES):
            for j, b in enumerate(MOBILITY_MEASURES):
                assert got[(method, MOBILITY_PLACES[i], MOBILITY_PLACES[j])] == pytest.approx(want.loc[a, b], rel=1e-6)


def test_density_matches_numpy(spark, data_dir):
    f = _features(spark, data_dir)
    got = {r.i: r for r in correlation.label_density(spark, data_dir).collect()}
    x = f[(f.Country == "New Valdoria") & (f.Confirmed_change >= 0)].Confirmed_change.to_numpy(float)
    h = 1.06 * x.std() * len(x) ** -0.2
    for i in (0, 37, 99):
        p = x.min() + i * (x.max() - x.min()) / 100
        want = np.mean(np.exp(-0.5 * ((p - x) / h) ** 2) / (np.sqrt(2 * np.pi) * h))
        assert got[i].point == pytest.approx(p) and got[i].density == pytest.approx(want, rel=1e-9)


def test_linear_fits_match_lstsq(spark, data_dir):
    f = _features(spark, data_dir)
    f = f[f.Confirmed_change >= 0]
    got = {r.Country: r for r in prediction.mobility_linear_fit(spark, data_dir).collect()}
    for country, part in f.groupby("Country"):
        x = np.column_stack([np.ones(len(part)), part[prediction.FEATURES].to_numpy(float)])
        y = part.Confirmed_change.to_numpy(float)
        if len(part) < 4 or np.linalg.matrix_rank(x) < 4:
            assert country not in got
            continue
        coef = np.linalg.lstsq(x, y, rcond=None)[0]
        r = got[country]
        assert [r.intercept, r.b_mobility, r.b_mobility_week, r.b_mobility_month] == pytest.approx(
            list(coef), rel=1e-5, abs=1e-6)


def test_holdout_predictions_and_metrics(spark, data_dir):
    rows = prediction.holdout_predictions(spark, data_dir).toPandas()
    split = prediction.train_test_split(spark, data_dir).toPandas()
    assert len(rows) == len(split)
    f = _features(spark, data_dir)
    merged = rows.merge(f, on=["CC", "Country", "Date"])
    train = merged[merged.split == "train"]
    x = np.column_stack([np.ones(len(train)), train[prediction.FEATURES].to_numpy(float)])
    coef = np.linalg.lstsq(x, train.label.to_numpy(float), rcond=None)[0]
    xa = np.column_stack([np.ones(len(merged)), merged[prediction.FEATURES].to_numpy(float)])
    assert merged.prediction.to_numpy() == pytest.approx(xa @ coef, rel=1e-6, abs=1e-6)
    m = prediction.holdout_metrics(spark, data_dir).first()
    test = merged[merged.split == "test"]
    err = test.label - test.prediction
    assert m.n == len(test) and m.mae == pytest.approx(err.abs().mean())
    assert m.rmse == pytest.approx(np.sqrt((err ** 2).mean()))
    n = len(split)
    assert abs((split.split == "test").mean() - 0.2) <= 3 * np.sqrt(0.16 / n)


def test_tuning_marks_the_least_rmse(spark, data_dir):
    table = prediction.model_tuning(spark, data_dir).toPandas()
    assert len(table) == 36
    for model, part in table.groupby("model"):
        assert part.best.sum() == 1
        assert part[part.best].mean_rmse.iloc[0] == part.mean_rmse.min()


def test_backtest_matches_lstsq_on_earlier_months(spark, data_dir):
    f = _features(spark, data_dir)
    f = f[f.Confirmed_change >= 0]
    f = f.assign(month=[d.replace(day=1) for d in f.Date])
    got = {(r.Country, r.month): r for r in prediction.prediction_backtest(spark, data_dir).collect()}
    count = 0
    for country, rows in f.groupby("Country"):
        for month, tested in rows.groupby("month"):
            past = rows[rows.month < month]
            x = np.column_stack([np.ones(len(past)), past[prediction.FEATURES].to_numpy(float)])
            if len(past) < 4 or np.linalg.matrix_rank(x) < 4:
                assert (country, month) not in got
                continue
            count += 1
            coef = np.linalg.lstsq(x, past.Confirmed_change.to_numpy(float), rcond=None)[0]
            xt = np.column_stack([np.ones(len(tested)), tested[prediction.FEATURES].to_numpy(float)])
            y = tested.Confirmed_change.to_numpy(float)
            r = got[country, month]
            assert (r.n_train, r.n_test) == (len(past), len(tested))
            assert r.mae == pytest.approx(np.abs(y - xt @ coef).mean(), rel=1e-5, abs=2e-6)
            assert r.baseline_mae == pytest.approx(np.abs(y - past.Confirmed_change.mean()).mean())
            assert (r.r2 is None) == (y.min() == y.max())
    assert len(got) == count
