"""A second export takes the place of the first, and both stay readable."""

from panelkit.plans.export import exported, stage_csv_export
from panelkit.plans.proximity import edges
from panelkit.session import workspace


def test_second_export_becomes_the_current_one(spark, sf0001):
    data = sf0001 + "/"  # a name of its own, so that other tests' exports don't count
    assert exported(spark, data, "edges") is None
    first = sorted(map(str, stage_csv_export(spark, data).collect()))
    paths = workspace(spark).current_paths(("csv_edges", data), ("csv_panel", data))
    again = stage_csv_export(spark, data)
    newer = workspace(spark).current_paths(("csv_edges", data), ("csv_panel", data))
    assert None not in newer and not set(paths) & set(newer)
    assert sorted(map(str, again.collect())) == first
    found = exported(spark, data, "edges")
    assert newer[0] in found.inputFiles()[0]
    stored = edges(spark, data)
    assert found.columns == stored.columns
    assert sorted(map(tuple, found.collect())) == sorted(
        (r.Country1, r.Country2, str(r.Distance)) for r in stored.collect()
    )
