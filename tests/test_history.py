"""Row versions over small exports that the tests make up."""

from __future__ import annotations

from datetime import date

import pytest

from starmart.plans.history import ExportRefused, apply_export, read_history
from starmart.session import unique_name
from starmart.sources.publish import qualified

FIRST, SECOND, THIRD = date(2018, 1, 1), date(2018, 2, 1), date(2018, 3, 1)
COLUMNS = "id string, status string, note string"


def _versions(spark, database):
    rows = read_history(spark, "orders", database).collect()
    return sorted(((r.id, r.status, r.note, r.valid_from, r.valid_to) for r in rows), key=str)


def test_versions_begin_and_end_with_exports(spark):
    db = unique_name("history_")
    exports = {
        FIRST: [("a", "new", None), ("b", "new", "x"), ("c", "new", None)],
        SECOND: [("a", "new", None), ("b", "new", None), ("d", "new", "y")],
        THIRD: [("a", "done", None), ("b", "new", None), ("c", "new", None)],
    }
    for day, rows in exports.items():
        apply_export(spark, spark.createDataFrame(rows, COLUMNS), day, "orders", db, "id")
    expected = sorted([
        ("a", "new", None, FIRST, THIRD), ("a", "done", None, THIRD, None),
        ("b", "new", "x", FIRST, SECOND), ("b", "new", None, SECOND, None),
        ("c", "new", None, FIRST, SECOND), ("c", "new", None, THIRD, None),
        ("d", "new", "y", SECOND, THIRD)], key=str)
    assert _versions(spark, db) == expected

    apply_export(spark, spark.createDataFrame(exports[THIRD][::-1], COLUMNS), THIRD, "orders", db, "id")
    assert _versions(spark, db) == expected

    for day, rows in ((SECOND, exports[SECOND]), (THIRD, exports[FIRST]), (date(2018, 4, 1), [])):
        with pytest.raises(ExportRefused):
            apply_export(spark, spark.createDataFrame(rows, COLUMNS), day, "orders", db, "id")
    assert _versions(spark, db) == expected


def test_an_export_that_stopped_halfway_is_not_seen(spark, monkeypatch):
    db = unique_name("history_")
    first, second = [("a", "new", None)], [("a", "done", None)]
    apply_export(spark, spark.createDataFrame(first, COLUMNS), FIRST, "orders", db, "id")
    with monkeypatch.context() as broken:
        broken.setattr("starmart.plans.history.publish_table", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            apply_export(spark, spark.createDataFrame(second, COLUMNS), SECOND, "orders", db, "id")
    assert _versions(spark, db) == [("a", "new", None, FIRST, None)]
    apply_export(spark, spark.createDataFrame(second, COLUMNS), SECOND, "orders", db, "id")
    assert _versions(spark, db) == [("a", "done", None, SECOND, None), ("a", "new", None, FIRST, SECOND)]
    assert spark.table(qualified(db, "orders")).count() == 1
