"""Streaming jobs on small export files written by the tests."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from starmart.plans import staging
from starmart.session import unique_name
from starmart.sources.publish import qualified
from starmart.sources.schemas import RAW_SCHEMAS
from starmart.streaming import bounded_facts
from starmart.streaming.bounded_facts import build_bounded_fact_stream, read_fact
from starmart.streaming.daily import count_orders_per_day
from starmart.streaming.ingest import ingest_files

ITEMS_HEADER = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
ORDERS_HEADER = ("order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
                 "order_delivered_carrier_date,order_delivered_customer_date,"
                 "order_estimated_delivery_date\n")


def _land(folder: str, name: str, text: str, order: int) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path + ".tmp", "w", encoding="utf-8") as fh:
        fh.write(text)
    os.rename(path + ".tmp", path)
    stamp = 1_700_000_000 + order
    os.utime(path, (stamp, stamp))


def _item(i: int) -> str:
    return f"o{i},1,p{i},s1,2018-01-01 00:00:00,{i}.5,1.0\n"


def test_ingest_reads_each_file_once_across_restarts(spark, scratch_dir):
    landing, target = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    cp = f"{scratch_dir}/checkpoint"
    db = f"raw_{uuid.uuid4().hex[:8]}"
    for i in range(3):
        _land(landing, f"items-{i}.csv", ITEMS_HEADER + _item(i), i)
    ingest_files(spark, landing, "order_items", target, cp, db, max_files_per_trigger=1)
    ingest_files(spark, landing, "order_items", target, cp, db)
    for i in range(3, 5):
        _land(landing, f"items-{i}.csv", ITEMS_HEADER + _item(i) + _item(i), i)
    ingest_files(spark, landing, "order_items", target, cp, db, max_files_per_trigger=1)
    got = sorted(r.order_id for r in spark.table(qualified(db, "order_items")).collect())
    assert got == ["o0", "o1", "o2", "o3", "o3", "o4", "o4"]


def test_ingest_fails_on_a_malformed_file(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    _land(landing, "bad.csv", ITEMS_HEADER + "o1,1,p1\n", 0)
    with pytest.raises(Exception):
        ingest_files(spark, landing, "order_items", f"{scratch_dir}/t", f"{scratch_dir}/cp")


def _order(i: int, ts: str) -> str:
    return f"o{i},c{i},delivered,{ts},,,,2018-02-01 00:00:00\n"


def test_daily_counts_drop_rows_beyond_the_allowance(spark, scratch_dir):
    landing, cp = f"{scratch_dir}/landing", f"{scratch_dir}/cp"
    db = f"live_{uuid.uuid4().hex[:8]}"
    _land(landing, "a.csv", ORDERS_HEADER + _order(1, "2018-01-01 10:00:00")
          + _order(2, "2018-01-10 10:00:00"), 0)
    # Made-up late rows: one within three days of the latest time, one far behind it.
    _land(landing, "b.csv", ORDERS_HEADER + _order(3, "2018-01-08 12:00:00")
          + _order(4, "2018-01-02 10:00:00"), 1)
    _land(landing, "c.csv", ORDERS_HEADER + _order(5, "2018-01-03 10:00:00"), 2)
    count_orders_per_day(spark, landing, "daily", db, cp, max_files_per_trigger=1)
    got = {str(r.purchase_date): r.n_orders for r in spark.table(qualified(db, "daily")).collect()}
    # On-time rows are all counted; a late row may be counted only while the
    # watermark that decides lateness has not yet caught up (one batch later it has).
    assert {d: got.get(d) for d in ("2018-01-01", "2018-01-08", "2018-01-10")} == \
        {"2018-01-01": 1, "2018-01-08": 1, "2018-01-10": 1}
    assert got.get("2018-01-02", 0) <= 1
    assert "2018-01-03" not in got


REVIEWS_HEADER = ("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                  "review_creation_date,review_answer_timestamp\n")


def _review(rid: str, order: str, created: str, message: str) -> str:
    return f"{rid},{order},5,,{message},{created},2018-03-01 00:00:00\n"


def test_review_upsert_rule_across_batches(spark, scratch_dir, monkeypatch):
    from starmart.streaming.reviews import current_reviews, upsert_review_stream
    landing, cp = f"{scratch_dir}/landing", f"{scratch_dir}/cp"
    db = f"live_{uuid.uuid4().hex[:8]}"
    # Made-up reviews for the test: each id exercises one replacement rule.
    _land(landing, "1.csv", REVIEWS_HEADER + _review("a", "o1", "2018-01-01 00:00:00", "first")
          + _review("b", "o2", "2018-01-05 00:00:00", "dated")
          + _review("c", "o3", "", "undated")
          + _review("d", "o4", "2018-01-01 00:00:00", "kept"), 0)
    _land(landing, "2.csv", REVIEWS_HEADER + _review("a", "o5", "2018-02-01 00:00:00", "later")
          + _review("b", "o6", "", "undated wins")
          + _review("c", "o7", "2018-02-01 00:00:00", "dated loses")
          + _review("d", "o8", "2018-01-01 00:00:00", "tie"), 1)
    upsert_review_stream(spark, landing, "reviews", db, cp, max_files_per_trigger=1,
                         compact_every=0)
    got = {r.review_id: r.comment_message
           for r in spark.table(qualified(db, "reviews")).collect()}
    assert got == {"a": "later", "b": "undated wins", "c": "undated", "d": "kept"}
    # A later file is visible through the pending batches before compaction.
    _land(landing, "3.csv", REVIEWS_HEADER + _review("a", "o9", "2018-03-01 00:00:00", "newest"), 2)
    from starmart.streaming import reviews as module
    with monkeypatch.context() as patch:
        patch.setattr(module, "compact", lambda *args, **kwargs: None)
        upsert_review_stream(spark, landing, "reviews", db, cp, compact_every=0)
    assert {r.review_id: r.comment_message
            for r in current_reviews(spark, "reviews", db).collect()}["a"] == "newest"
    assert {r.review_id: r.comment_message
            for r in spark.table(qualified(db, "reviews")).collect()}["a"] == "later"


class _FailOnce:
    """Wraps a function so that its n-th call raises, as a crash would."""

    def __init__(self, fn, fail_on_call: int):
        self.fn, self.calls, self.fail_on_call = fn, 0, fail_on_call

    def __call__(self, *args, **kwargs):
        self.calls += 1
        if self.calls == self.fail_on_call:
            raise RuntimeError("injected crash")
        return self.fn(*args, **kwargs)


def test_review_stream_survives_a_crash_inside_a_batch(spark, scratch_dir, monkeypatch):
    from starmart.streaming import reviews as module
    landing, cp = f"{scratch_dir}/landing", f"{scratch_dir}/cp"
    db = f"live_{uuid.uuid4().hex[:8]}"
    # Made-up reviews for the test.
    _land(landing, "1.csv", REVIEWS_HEADER + _review("a", "o1", "2018-01-01 00:00:00", "one"), 0)
    _land(landing, "2.csv", REVIEWS_HEADER + _review("a", "o2", "2018-02-01 00:00:00", "two")
          + _review("b", "o3", "2018-02-01 00:00:00", "bee"), 1)
    with monkeypatch.context() as patch:
        # The second compaction runs after batch 1 has written its changes, then crashes.
        patch.setattr(module, "compact", _FailOnce(module.compact, 2))
        with pytest.raises(Exception):
            module.upsert_review_stream(spark, landing, "reviews", db, cp,
                                        max_files_per_trigger=1, compact_every=1)
    module.upsert_review_stream(spark, landing, "reviews", db, cp, max_files_per_trigger=1,
                                compact_every=1)
    got = {r.review_id: r.comment_message for r in spark.table(qualified(db, "reviews")).collect()}
    assert got == {"a": "two", "b": "bee"}


def test_daily_counts_survive_a_crash_inside_a_batch(spark, scratch_dir, monkeypatch):
    from starmart.streaming import daily as module
    landing, cp = f"{scratch_dir}/landing", f"{scratch_dir}/cp"
    db = f"live_{uuid.uuid4().hex[:8]}"
    _land(landing, "a.csv", ORDERS_HEADER + _order(1, "2018-01-01 10:00:00"), 0)
    _land(landing, "b.csv", ORDERS_HEADER + _order(2, "2018-01-01 11:00:00")
          + _order(3, "2018-01-02 10:00:00"), 1)
    with monkeypatch.context() as patch:
        patch.setattr(module, "publish_table", _FailOnce(module.publish_table, 2))
        with pytest.raises(Exception):
            module.count_orders_per_day(spark, landing, "daily", db, cp, max_files_per_trigger=1)
    module.count_orders_per_day(spark, landing, "daily", db, cp, max_files_per_trigger=1)
    got = {str(r.purchase_date): r.n_orders for r in spark.table(qualified(db, "daily")).collect()}
    assert got == {"2018-01-01": 2, "2018-01-02": 1}


def test_reviews_of_a_stream_with_a_new_checkpoint_are_kept(spark, scratch_dir):
    from starmart.streaming.reviews import upsert_review_stream
    db = unique_name("reviews_")
    # Made-up reviews for the test.
    for k, rid in enumerate(("a", "b")):
        landing = f"{scratch_dir}/landing{k}"
        os.makedirs(landing)
        _land(landing, "1.csv", REVIEWS_HEADER + _review(rid, "o1", "2018-01-01 00:00:00", rid), 0)
        upsert_review_stream(spark, landing, "reviews", db, f"{scratch_dir}/checkpoint{k}")
    assert {r.review_id for r in spark.table(qualified(db, "reviews")).collect()} == {"a", "b"}


def test_ingest_refuses_a_table_with_another_folder(spark, scratch_dir):
    from starmart.sources.publish import publish_table
    from starmart.streaming.ingest import ingest_files
    db = unique_name("ingest_")
    spark.sql(f"CREATE DATABASE {db}")
    publish_table(spark.range(1), "order_items", db)
    with pytest.raises(ValueError, match="order_items"):
        ingest_files(spark, scratch_dir, "order_items", f"{scratch_dir}/table", f"{scratch_dir}/checkpoint", db)


def test_new_fact_rows_replace_stored_ones_whatever_their_position(spark):
    from starmart.plans.incremental import merge_fact_rows
    from starmart.sources.publish import publish_table
    db = unique_name("merge_")
    spark.sql(f"CREATE DATABASE {db}")
    schema = "sales_key string, price double, position bigint"
    publish_table(spark.createDataFrame([("k", 1.0, 7), ("k", 2.0, 9), ("m", 3.0, 8)], schema), "fact", db)
    merge_fact_rows(spark, spark.createDataFrame([("k", 5.0, 0)], schema), "fact", db, "position")
    rows = spark.table(qualified(db, "fact")).select("sales_key", "price").collect()
    assert sorted(map(tuple, rows)) == [("k", 5.0), ("m", 3.0)]


def test_a_file_with_columns_in_another_order_fails(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    swapped = "order_id,order_item_id,seller_id,product_id,shipping_limit_date,freight_value,price\n"
    _land(landing, "swapped.csv", swapped + _item(1), 0)
    with pytest.raises(StreamingQueryException):
        ingest_files(spark, landing, "order_items", f"{scratch_dir}/t", f"{scratch_dir}/cp")


def _dated_item(order: int, ts: str) -> str:
    return f"o{order},1,p,s,{ts},1.5,1.0\n"


@pytest.fixture()
def lagging(spark, scratch_dir):
    """Orders and items that arrive in waves, some far apart in arrival, in event time, or in both."""
    orders, items = f"{scratch_dir}/orders", f"{scratch_dir}/items"
    waves = [
        [(orders, ORDERS_HEADER + _order(1, "2018-01-01 00:00:00") + _order(2, "2018-01-02 00:00:00")),
         (items, ITEMS_HEADER + _dated_item(1, "2018-01-03 00:00:00") + _dated_item(5, "2018-01-04 00:00:00"))],
        [(orders, ORDERS_HEADER + _order(3, "2018-06-01 00:00:00")), (items, ITEMS_HEADER + _dated_item(3, "2018-01-05 00:00:00"))],
        # Order 2 is forgotten by now; order 5 comes months after its item.
        [(items, ITEMS_HEADER + _dated_item(2, "2018-06-02 00:00:00") * 2 + _dated_item(9, "2018-06-02 00:00:00")),
         (orders, ORDERS_HEADER + _order(5, "2018-01-01 00:00:00"))],
        [(items, ITEMS_HEADER + _dated_item(1, "2018-06-03 00:00:00"))],
    ]
    landed = []

    def land(wave: int) -> None:
        for folder, text in waves[wave]:
            landed.append(text)
            _land(folder, f"{len(landed)}.csv", text, len(landed))

    def run() -> list[str]:
        build_bounded_fact_stream(spark, orders, items, f"{scratch_dir}/fact", f"{scratch_dir}/cp", max_files_per_trigger=1)
        return sorted(r.order_id for r in read_fact(spark, f"{scratch_dir}/fact").collect())
    return land, run


def test_bounded_stream_finds_every_match_before_each_run_ends(lagging):
    land, run = lagging
    expected = [["o1"], ["o1", "o3"], ["o1", "o2", "o2", "o3", "o5"], ["o1", "o1", "o2", "o2", "o3", "o5"]]
    for wave, rows in enumerate(expected):
        land(wave)
        assert run() == rows
    assert run() == expected[-1]


@pytest.mark.parametrize("stop_at", [1, 2, 3])
def test_bounded_stream_emits_nothing_twice_after_a_crash(lagging, monkeypatch, stop_at):
    land, run = lagging
    land(0)
    run()
    land(1)
    land(2)
    write, calls = bounded_facts._Rows.write_step, []

    def stop_after_writing(self, *step):
        write(self, *step)
        calls.append(step)
        if len(calls) == stop_at:
            raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(bounded_facts._Rows, "write_step", stop_after_writing)
        with pytest.raises(Exception, match="stopped"):
            run()
    land(3)
    assert run() == ["o1", "o1", "o2", "o2", "o3", "o5"]


def test_bounded_stream_forgets_rows_beyond_the_lag(spark, lagging, scratch_dir):
    land, run = lagging
    for wave in range(3):
        land(wave)
    run()
    rows = bounded_facts._Rows(spark, f"{scratch_dir}/fact", f"{scratch_dir}/cp", 30, stg_orders_schema(spark))
    last = rows.last_batch()
    since = rows.event_time(last) - rows.lag
    assert [r.order_id for r in rows.orders(last, since).collect()] == ["o3"]
    assert [r.order_id for r in rows.items(last, set_aside=False).collect()] == ["o9"]


def stg_orders_schema(spark):
    return staging.stg_orders(spark.createDataFrame([], RAW_SCHEMAS["shop_orders"])).schema
