"""Stored tables: found by later applications, and out of date once a new panel is published."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from panelkit.plans.cases import first_death_order
from panelkit.plans.panel import KEY_COLUMNS, panel, publish_panel
from panelkit.session import Workspace
from panelkit.sources.tables import KeyedTable

PANEL = (
    "CC string, Date date, Country string, Confirmed long, Deaths long, Recovered long, "
    "Population long, Lat double, Long double, WHOCases long"
)


@pytest.fixture
def lasting(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.conf.set("spark.panelkit.tables.dir", folder)
    yield folder
    spark.conf.unset("spark.panelkit.tables.dir")


def test_another_application_finds_the_newest_version(spark, lasting):
    first, second = (Workspace(spark, tempfile.mkdtemp(prefix="run-")) for _ in range(2))
    assert second.current("t", scope="data") is None
    first.store(spark.range(3), "t", scope="data")
    first.store(spark.range(5), "t", scope="data")
    first.store(spark.range(7), "derived", scope="data|700")
    assert second.current("t", scope="data").count() == 5
    assert second.current("derived", scope="data|700").count() == 7
    assert second.current("t", scope="elsewhere") is None
    second.forget("data")
    assert first.current("t", scope="data") is None
    assert first.current("derived", scope="data|700") is None
    second.store(spark.range(2), "t", scope="data")
    assert first.current("t", scope="data").count() == 2


def test_later_jobs_see_a_merged_day(spark):
    def day(number, deaths):
        return spark.createDataFrame(
            [("AA", dt.date(2020, 5, number), "Aland", 10, deaths, 0, 100, 1.0, 1.0, 10)], PANEL
        )

    table = KeyedTable(spark, tempfile.mkdtemp(prefix="run-") + "/t", KEY_COLUMNS)
    table.merge(day(1, 0))
    publish_panel(spark, "made-up", table.read())
    assert first_death_order(spark, "made-up").count() == 0
    table.merge(day(2, 1))
    publish_panel(spark, "made-up", table.read())
    assert panel(spark, "made-up").count() == 2
    assert [r["Date"] for r in first_death_order(spark, "made-up").collect()] == [dt.date(2020, 5, 2)]
