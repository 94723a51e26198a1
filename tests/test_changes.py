"""Changes between versions of a table. All rows are made up for the test."""

from fleethealth.operators.changes import apply_changes, table_changes

from .rows import NAN


def test_changes_name_columns_and_rebuild_the_new_version(spark):
    schema = "k long, a double, b string, c array<int>"
    old = spark.createDataFrame([(1, NAN, None, [1]), (2, 1.0, "x", [1]), (3, None, "x", None), (4, 1.0, "x", [2]), (5, 0.5, "gone", None)], schema)
    new = spark.createDataFrame([(1, NAN, None, [1]), (2, 1.0, "X ", [1]), (3, 2.0, None, []), (4, 1.0, "x", [2]), (6, None, None, None)], schema)
    changes = table_changes(old, new, "k")
    got = {r["k"]: (r["change"], r["changed_columns"]) for r in changes.collect()}
    assert got == {2: ("changed", ["b"]), 3: ("changed", ["a", "b", "c"]), 5: ("deleted", None), 6: ("inserted", None)}
    rebuilt = apply_changes(old, changes, "k")
    assert rebuilt.exceptAll(new).count() == 0 and new.exceptAll(rebuilt).count() == 0
    assert table_changes(new, new, "k").count() == 0 and table_changes(old.limit(0), old, "k").count() == 5
