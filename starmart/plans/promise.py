"""Delivery dates to promise at purchase: early enough to please, late enough to keep.

A day too late costs nine times as much as a day too early, so the best promise is the number of
days within which nine of ten comparable orders arrived.  Which orders are comparable is
decided by a test on the past: all of them, those to the same state, or those on the same route.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.suite import union_all
from starmart.plans.warehouse import Warehouse

LATE_DAY_COST, EARLY_DAY_COST = 9, 1
GROUPINGS: tuple[tuple[str, ...], ...] = ((), ("customer_state",), ("customer_state", "seller_state"))
# A smaller group says little about its slowest tenth; its orders count as part of the whole.
MIN_GROUP = 100
# By how much a finer grouping must be cheaper in the test, as chance alone can make it a little cheaper.
FINER_GAIN = 0.02
# Of orders bought shortly before a day, only the fast ones have arrived by then.
SETTLED_AFTER = timedelta(days=60)
TEST_PERIOD = timedelta(days=90)


def _with_route(wh: Warehouse) -> DataFrame:
    """Every order with its dates and the states it goes to and comes from; several sellers: the least id."""
    customers = wh.stg_customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    sellers = wh.stg_sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    senders = (wh.stg_order_items.groupBy("order_id").agg(F.min("seller_id").alias("seller_id"))
               .join(sellers, "seller_id", "left").select("order_id", "seller_state"))
    return (wh.stg_orders.join(customers, "customer_id", "left").join(senders, "order_id", "left")
            .select("order_id", "customer_state", "seller_state", F.to_date("purchased_at").alias("bought"),
                    F.to_date("delivered_to_customer_at").alias("delivered"),
                    F.to_date("estimated_delivery_at").alias("estimated")))


def promise_cost(promised: Column, delivered: Column) -> Column:
    """What a promised date costs, given the date of delivery."""
    late = F.datediff(delivered, promised)
    return F.when(late > 0, late * LATE_DAY_COST).otherwise(-late * EARLY_DAY_COST)


def _promised(orders: DataFrame, past: DataFrame, origin: date, grouping: tuple[str, ...]) -> DataFrame:
    """Add ``promised`` to ``orders``, from orders of ``past`` delivered before ``origin``."""
    share = LATE_DAY_COST / (LATE_DAY_COST + EARLY_DAY_COST)
    days = F.ceil(F.percentile(F.datediff("delivered", "bought"), F.lit(share))).cast("int")
    known = past.where((F.col("delivered") < F.lit(origin)) & (F.col("bought") < F.lit(origin - SETTLED_AFTER)))
    timed = orders.withColumn("days", known.agg(days).scalar())
    if grouping:
        groups = known.groupBy(*grouping).agg(days.alias("group_days"), F.count(F.lit(1)).alias("n"))
        timed = timed.join(groups.where(F.col("n") >= MIN_GROUP).drop("n"), list(grouping), "left")
        timed = timed.withColumn("days", F.coalesce("group_days", "days"))
    date_or_estimate = F.coalesce(F.date_add("bought", F.col("days")), F.col("estimated"))
    return timed.withColumn("promised", F.greatest(date_or_estimate, F.col("bought")))


def best_grouping(past: DataFrame, origin: date) -> tuple[str, ...]:
    """The grouping whose promises would have cost least in the months before ``origin``."""
    start = origin - SETTLED_AFTER - TEST_PERIOD
    tests = past.where((F.col("bought") >= F.lit(start)) & (F.col("bought") < F.lit(origin - SETTLED_AFTER))
                       & (F.col("delivered") < F.lit(origin)))
    costs = [_promised(tests, past, start, g).agg(F.sum(promise_cost(F.col("promised"), F.col("delivered")))
                                                  .alias("cost"))
             .select(F.lit(i).alias("i"), (F.col("cost") * (1 + FINER_GAIN * i)).alias("cost"))
             for i, g in enumerate(GROUPINGS)]
    best = union_all(costs).where("cost IS NOT NULL").orderBy("cost", "i").first()
    return GROUPINGS[best["i"]] if best else ()


def delivery_promises(wh: Warehouse, origin: date) -> DataFrame:
    """(order_id, promised_date) for every order bought on or after ``origin``.

    Of earlier orders only deliveries before ``origin`` count, so nothing that happens from then
    on changes a promise.  Without any, the shop's own estimate is promised.
    """
    orders = _with_route(wh)
    past = orders.where(F.col("bought") < F.lit(origin))
    new = orders.where(F.col("bought") >= F.lit(origin))
    return (_promised(new, past, origin, best_grouping(past, origin))
            .select("order_id", F.col("promised").alias("promised_date")))
