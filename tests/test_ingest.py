"""Edge cases of CSV scanning, type inference and raw-table loading.

The small CSV files here are written by the tests themselves.
"""

from __future__ import annotations

import os
import uuid

import pytest


def _write(folder: str, name: str, data: bytes) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def _db() -> str:
    return f"raw_{uuid.uuid4().hex[:8]}"


def test_refresh_stops_at_a_failing_load(spark, scratch_dir):
    from starmart.plans.refresh import refresh
    _write(scratch_dir, "sellers_dataset.csv", b"seller_id,seller_zip_code_prefix,seller_city,"
           b"seller_state\ns1,notanumber,city,SP\n")
    staging_db = f"staging_{uuid.uuid4().hex[:8]}"
    with pytest.raises(Exception):
        refresh(spark, scratch_dir, _db(), staging_db, f"analytics_{uuid.uuid4().hex[:8]}")
    assert not spark.catalog.databaseExists(staging_db)


def test_changed_definition_retires_the_old_table(spark):
    from starmart.sources.publish import publish_table
    db = _db()
    spark.sql(f"CREATE DATABASE {db}")
    spark.createDataFrame([(1,)], "a int").write.saveAsTable(f"{db}.t")
    publish_table(spark.createDataFrame([("x",)], "b string"), "t", db)
    assert [r.b for r in spark.table(f"{db}.t").collect()] == ["x"]
    retired = [t.name for t in spark.catalog.listTables(db) if t.name.startswith("t__superseded_")]
    assert len(retired) == 1 and spark.table(f"{db}.{retired[0]}").count() == 1
