"""The sales fact from an order stream and an item stream that remembers little.

Items usually arrive near their order, so a row need not wait for its match for ever.
Event time is the latest time seen in either stream: purchase time for orders,
shipping limit for items.  Once it has moved more than ``max_lag_days`` past a row,
micro-batches no longer look at that row:

* Orders are appended once to a log with a folder for each purchase month.  A batch joins its items to
  the recent orders only; older folders are pruned from the scan.
* Items without an order wait in a small table that each batch writes anew.  Items that
  waited too long are set aside.

Before a run ends, ``_match_late`` joins the waiting items and those set aside to the whole log.  So the lag
bounds what each batch reads, and never what the fact contains.  An item that
found its order is in neither table any more and can't be emitted twice.

Every batch and every final match writes folders of its own, named after the batch's number.
A batch that is repeated after a crash starts from the same rows and replaces
what its first attempt wrote.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.columns import month_start
from starmart.plans import marts, staging
from starmart.sources.publish import hadoop_path
from starmart.streaming.sources import csv_stream, run_to_completion

MAX_LAG_DAYS = 30
_BATCH, _LATE = "batch", "late"


def _names(spark: SparkSession, folder: str) -> list[str]:
    path, fs = hadoop_path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def _is_complete(spark: SparkSession, folder: str) -> bool:
    path, fs = hadoop_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(path)


def _wall_clock(time: datetime | None) -> Column:
    return F.lit(None if time is None else time.isoformat(sep=" ")).cast("timestamp_ntz")


class _Rows:
    """What the stream remembers: the order log, unmatched items, and event time after each step."""

    def __init__(self, spark: SparkSession, target: str, checkpoint: str, max_lag_days: int,
                 order_schema: T.StructType):
        self.spark, self.target, self.checkpoint = spark, target, checkpoint
        self.lag, self.order_schema = timedelta(days=max_lag_days), order_schema
        self.order_log = f"{checkpoint}/rows/orders"

    def _folder(self, kind: str, step: str, batch_id: int) -> str:
        return f"{self.checkpoint}/rows/{kind}/{step}-{batch_id}"

    def last_batch(self) -> int:
        """The last batch that the stream has committed, or -1."""
        return max((int(n) for n in _names(self.spark, f"{self.checkpoint}/commits") if n.isdigit()), default=-1)

    def _last_late_match(self, up_to: int) -> int:
        done = [int(n.removeprefix(f"{_LATE}-")) for n in _names(self.spark, f"{self.checkpoint}/rows/items")
                if n.startswith(_LATE) and _is_complete(self.spark, f"{self.checkpoint}/rows/items/{n}")]
        return max((n for n in done if n <= up_to), default=-1)

    def event_time(self, batch_id: int) -> datetime | None:
        if batch_id < 0:
            return None
        return self.spark.read.parquet(self._folder("event_time", _BATCH, batch_id)).first()["event_time"]

    def orders(self, up_to: int, since: datetime | None = None) -> DataFrame:
        """The logged orders of all batches up to one, or only those bought since a time."""
        schema = T.StructType([*self.order_schema.fields, T.StructField("batch_id", T.LongType()),
                               T.StructField("purchase_month", T.DateType())])
        log = self.spark.read.schema(schema).parquet(self.order_log).where(F.col("batch_id") <= up_to)
        if since is not None:
            log = log.where((F.col("purchase_month") >= F.lit(since.date().replace(day=1))) & (F.col("purchased_at") >= _wall_clock(since)))
        return log.select(self.order_schema.names)

    def items(self, batch_id: int, set_aside: bool) -> DataFrame | None:
        """The items that wait after a batch, or those set aside since the last final match, which it left."""
        late = self._last_late_match(batch_id)
        if set_aside:
            folders = [self._folder("items", _BATCH, n) for n in range(late + 1, batch_id + 1)]
            folders += [self._folder("items", _LATE, late)] if late >= 0 else []
        else:
            folders = [self._folder("items", _LATE if late == batch_id else _BATCH, batch_id)] if batch_id >= 0 else []
        parts = [self.spark.read.parquet(f).where(F.col("set_aside") == set_aside) for f in folders]
        if not parts:
            return None
        found = parts[0]
        for part in parts[1:]:
            found = found.unionByName(part)
        return found.drop("set_aside")

    def write_step(self, step: str, batch_id: int, items: DataFrame, orders: DataFrame,
                   event_time: datetime | None) -> None:
        """Append the facts that items and orders give; keep the items without an order."""
        marts.fact_sales(items, orders).write.mode("overwrite").parquet(f"{self.target}/step={step}-{batch_id}")
        left = items.join(orders.select("order_id"), "order_id", "left_anti").select(items.columns)
        expired = F.lit(True) if event_time is None else F.coalesce(
            F.col("shipping_limit_date") < _wall_clock(event_time - self.lag), F.lit(True))
        left.withColumn("set_aside", expired).write.mode("overwrite").parquet(self._folder("items", step, batch_id))

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Log the batch's orders and match its items, and those that wait, with recent orders."""
        before = self.event_time(batch_id - 1)
        batch.persist()
        try:
            times = batch.agg(F.max(F.greatest("order.purchased_at", "item.shipping_limit_date"))).first()[0]
            now = max((t for t in (before, times) if t is not None), default=None)
            (batch.where("order IS NOT NULL").select("order.*")
             .withColumn("purchase_month", month_start("purchased_at"))
             .write.mode("overwrite").partitionBy("purchase_month")
             .parquet(f"{self.order_log}/batch_id={batch_id}"))
            items = batch.where("item IS NOT NULL").select("item.*")
            waiting = self.items(batch_id - 1, set_aside=False)
            if waiting is not None:
                items = items.unionByName(waiting)
            # This batch's orders count however old they are.
            orders = batch.where("order IS NOT NULL").select("order.*")
            if batch_id:
                orders = orders.unionByName(self.orders(batch_id - 1, before - self.lag if before else None))
            self.write_step(_BATCH, batch_id, items, orders, now)
            self.spark.range(1).select(_wall_clock(now).alias("event_time")).write.mode(
                "overwrite").parquet(self._folder("event_time", _BATCH, batch_id))
        finally:
            batch.unpersist()

    def match_late(self) -> None:
        """Match every item without an order with the whole order log, once after the last batch."""
        last = self.last_batch()
        if last < 0 or self._last_late_match(last) == last:
            return
        items = self.items(last, set_aside=False).unionByName(self.items(last, set_aside=True))
        self.write_step(_LATE, last, items, self.orders(last), self.event_time(last))


def build_bounded_fact_stream(spark: SparkSession, orders_folder: str, items_folder: str, target_path: str,
                              checkpoint: str, max_lag_days: int = MAX_LAG_DAYS,
                              max_files_per_trigger: int | None = None) -> None:
    """Append the fact rows of all files that have arrived to the table at ``target_path``.

    When the call returns, every item whose order has arrived has its fact row, whatever the lag between
    them.  The next call, with the same ``checkpoint``, goes on from there.  An order_id
    stands for one order.  Read the table with :func:`read_fact`.
    """
    orders = staging.stg_orders(csv_stream(spark, orders_folder, "shop_orders", max_files_per_trigger))
    items = staging.stg_order_items(csv_stream(spark, items_folder, "order_items", max_files_per_trigger))
    rows = _Rows(spark, target_path, checkpoint, max_lag_days, orders.schema)
    if rows.last_batch() < 0 and any(n.startswith(f"step={_LATE}") for n in _names(spark, target_path)):
        raise ValueError(f"{target_path} holds the rows of a stream with another checkpoint")
    # A run that was stopped may have left its final match undone, or half done.
    rows.match_late()
    arrivals = orders.select(F.struct("*").alias("order")).unionByName(
        items.select(F.struct("*").alias("item")), allowMissingColumns=True)
    run_to_completion(arrivals.writeStream.foreachBatch(rows.add_batch)
                      .option("checkpointLocation", checkpoint)
                      .queryName("bounded_fact_stream")
                      .trigger(availableNow=True)
                      .start())
    rows.match_late()


def read_fact(spark: SparkSession, target_path: str) -> DataFrame:
    """The fact rows appended so far."""
    return spark.read.parquet(target_path).select(marts.FACT_SALES_COLUMNS)
