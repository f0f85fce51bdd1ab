"""Daily report files: layouts change, unfit lines are kept apart with their text."""

from __future__ import annotations

import datetime as dt

import pytest

from panelkit.plans.daily_reports import daily_report_intake, rejected_report_lines


def write(folder, day, text):
    path = folder / f"report_day={day}"
    path.mkdir()
    (path / "report.csv").write_text(text, encoding="utf-8", newline="")


def test_columns_are_found_by_name_and_unfit_lines_are_listed(spark, tmp_path):
    # Made-up lines, some spoiled on purpose.
    old = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
    write(tmp_path, "2020-03-01", f'\ufeff{old}\r\nNorth,Aland,3/1/20,5,,2\r\n"So\nuth",Aland,3/1/20,7.0,,1\r\n,Bland,2020-03-01,1,1,1\r\n')
    new = "Deaths,Country_Region,Province_State,Confirmed,Last_Update,Recovered"
    write(tmp_path, "2020-03-02", f'{new}\n1,Aland,North,9,2020-03-02,\n1,"Cland, ""old""",,n/a,2020-03-02,3\n1,"B\nland",,4\n1,Dland,,4,2020-02-30,x\n1,Dland,,4,2020-03-02,1,1\n')
    first, second = dt.date(2020, 3, 1), dt.date(2020, 3, 2)
    assert {tuple(r) for r in daily_report_intake(spark, str(tmp_path)).collect()} == {
        ("Aland", first, 12, None, 3),
        ("Aland", second, 9, 1, None),
    }
    assert {tuple(r) for r in rejected_report_lines(spark, str(tmp_path)).collect()} == {
        (first, "date", ",Bland,2020-03-01,1,1,1"),
        (second, "count", '1,"Cland, ""old""",,n/a,2020-03-02,3'),
        (second, "fields", '1,"B\nland",,4'),
        (second, "date", "1,Dland,,4,2020-02-30,x"),
        (second, "fields", "1,Dland,,4,2020-03-02,1,1"),
    }


def test_a_file_with_an_unknown_header_is_an_error(spark, tmp_path):
    write(tmp_path, "2020-03-01", "Place,Day,Cases\nAland,3/1/20,5\n")
    with pytest.raises(ValueError, match="known headers"):
        daily_report_intake(spark, str(tmp_path))
