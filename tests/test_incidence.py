"""Mended totals against a table of all costs, over made-up rows and whole tables."""

from __future__ import annotations

import os
import random
import unicodedata

import numpy as np
import pytest

from panelkit.functions.dates import day_columns
from panelkit.operators.repair import closest_rising
from panelkit.plans.incidence import clean_incidence
from panelkit.sources.readers import read_place_lookup, read_series


def by_table(values):
    """The same sequence from the least cost of every (day, last value)."""
    levels = np.unique(values)
    costs, best = [], np.zeros(len(levels))
    for value in values:
        costs.append(best + np.abs(levels - value))
        best = np.minimum.accumulate(costs[-1])
    chosen, top = [], len(levels)
    for cost in reversed(costs):
        top = max(i for i in range(top) if cost[i] == cost[:top].min()) + 1
        chosen.append(int(levels[top - 1]))
    return chosen[::-1]


def test_closest_rising_sequence():
    draw = random.Random(3)
    for _ in range(500):
        values = [draw.randint(-3, 9) for _ in range(draw.randint(1, 12))]
        assert closest_rising(values) == by_table(values), values
    assert closest_rising([]) == []
    assert closest_rising([1, 5, 2, 6]) == [1, 5, 5, 6]


def number(cell):
    try:
        return int(float(cell)) if cell is not None and not any(c in cell.lower() for c in "_nf") else None
    except ValueError:
        return None


def key(name):
    return unicodedata.normalize("NFC", name.strip()).lower()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_clean_incidence_row_by_row(spark, data_root, name):
    data_dir = os.path.join(data_root, name)
    names = {}
    for r in read_place_lookup(spark, data_dir).where("Province_State IS NULL").collect():
        names[key(r.Country_Region)] = min(names.get(key(r.Country_Region), r.Country_Region), r.Country_Region)
    totals, days = {}, []
    for table, label in (("confirmed_series", "Confirmed"), ("death_series", "Deaths")):
        series = read_series(spark, data_dir, table)
        days = sorted(day_columns(series.columns), key=lambda d: d[1])
        rows = {
            (names[key(r.Country_Region)], r.Province_State, tuple(r[c] for c, _ in days))
            for r in series.collect() if key(r.Country_Region) in names
        }
        for country in {r[0] for r in rows}:
            mine = [r for r in rows if r[0] == country]
            mine = [r for r in mine if r[1] is None] or mine
            total = np.zeros(len(days), dtype=int)
            for _, _, cells in mine:
                last = 0
                for i, cell in enumerate(cells):
                    last = last if number(cell) is None else number(cell)
                    total[i] += last
            totals[country, label] = by_table(total.tolist())
    want = set()
    for country in {c for c, _ in totals}:
        for i, (_, day) in enumerate(days):
            both = [totals.get((country, label)) for label in ("Confirmed", "Deaths")]
            now = [t and t[i] for t in both]
            new = [t and t[i] - (t[i - 1] if i else 0) for t in both]
            want.add((country, day, *now, *new))
    got = [tuple(r) for r in clean_incidence(spark, data_dir).collect()]
    assert len(got) == len(want) and set(got) == want
