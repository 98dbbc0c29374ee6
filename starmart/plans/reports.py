"""Reports over the star schema.

Each report is a function from the warehouse's models to a DataFrame.  The
plans follow a few rules that keep them fast at scale:

* aggregate to the coarsest grain the report allows before joining, so joins
  move orders or sellers rather than items;
* rely on map-side partial aggregation for skewed keys (one seller holds a
  tenth of all items) instead of windows over raw rows;
* use windows only over aggregated rows (per seller, per state, per day),
  and never an unpartitioned window over rows that grow with the data;
* let the optimizer pick broadcast joins from measured sizes.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.columns import (
    days_between,
    haversine_km,
    hours_between,
    month_start,
    wall_clock,
)
from starmart.operators.components import connected_components, with_component_sizes
from starmart.operators.dedup import distinct_rows
from starmart.operators.ranking import (
    global_positions,
    order_statistics,
    quantile_score,
)
from starmart.plans.warehouse import Warehouse
from starmart.session import ensure_checkpoint_dir

DEC28 = "decimal(28,2)"
DEC29 = "decimal(29,2)"
DEC38 = "decimal(38,2)"


# Building blocks shared by several reports.
def order_delivery_times(stg_orders: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per delivered order: days to deliver, days against the estimate, lateness.

    ``carry`` names extra order columns to keep at the end.
    """
    delivered = stg_orders.where(F.col("purchased_at").isNotNull() &
                                 F.col("delivered_to_customer_at").isNotNull())
    vs_estimate = F.datediff(F.to_date("delivered_to_customer_at"),
                             F.to_date("estimated_delivery_at"))
    return delivered.select(
        "order_id", "purchased_at", "delivered_to_customer_at",
        days_between("delivered_to_customer_at", "purchased_at").alias("delivery_days"),
        vs_estimate.cast("int").alias("days_vs_estimate"),
        (vs_estimate > 0).alias("is_late"), *carry)


def order_totals(fact: DataFrame) -> DataFrame:
    """Per order in the fact: its customer and the sum of its item totals."""
    return fact.groupBy("order_id", "customer_id").agg(
        F.sum("total_amount").alias("order_total"))


def person_orders(stg_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders with the person (customer_unique_id) who placed them.

    Orders whose customer is missing from the dimension are left out.
    """
    people = dim_customers.select("customer_id", "customer_unique_id")
    return stg_orders.select("order_id", "customer_id", "purchased_at").join(
        people, "customer_id", "inner")


def review_rows(order_reviews: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Distinct raw review rows (an exact repeat counts once), projected onto ``keep``.

    Only row hashes are shuffled for the de-duplication, not the review text.
    """
    return distinct_rows(order_reviews, keep)


def order_categories(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Distinct (order_id, category_name_english) over the fact's products."""
    products = dim_products.select("product_id", "category_name_english")
    return (fact.select("order_id", "product_id").join(products, "product_id", "inner")
            .select("order_id", "category_name_english").distinct())


# Sales reports.
def monthly_sales(wh: Warehouse) -> DataFrame:
    """Orders, items, merchandise value, freight and total per purchase month."""
    return (wh.fact_sales.groupBy(month_start("purchased_date").alias("month"))
            .agg(F.countDistinct("order_id").alias("n_orders"),
                 F.count(F.lit(1)).alias("n_items"),
                 F.sum("price").cast(DEC28).alias("revenue"),
                 F.sum("freight_value").cast(DEC28).alias("freight"),
                 F.sum("total_amount").cast(DEC29).alias("total")))


def category_sales(wh: Warehouse) -> DataFrame:
    """Items, orders and money per English category (NULL for unknown products)."""
    products = wh.dim_products.select("product_id", "category_name_english")
    per_product = wh.fact_sales.groupBy("product_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue"),
        F.sum("total_amount").alias("total"))
    joined = per_product.join(products, "product_id", "left")
    return (joined.groupBy("category_name_english")
            .agg(F.sum("n").alias("n_items"), F.countDistinct("order_id").alias("n_orders"),
                 F.sum("revenue").cast(DEC28).alias("revenue"),
                 F.sum("total").cast(DEC29).alias("total")))


def seller_sales(wh: Warehouse) -> DataFrame:
    """Per seller: items, orders, money, first and last sale date, state."""
    per_seller = wh.fact_sales.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.countDistinct("order_id").alias("n_orders"),
        F.sum("price").cast(DEC28).alias("revenue"),
        F.sum("freight_value").cast(DEC28).alias("freight"),
        F.min("purchased_date").alias("first_sale_date"),
        F.max("purchased_date").alias("last_sale_date"))
    states = wh.dim_sellers.select("seller_id", "seller_state")
    return per_seller.join(states, "seller_id", "left").select(
        "seller_id", "seller_state", "n_items", "n_orders", "revenue", "freight",
        "first_sale_date", "last_sale_date")


def top_sellers_by_state(wh: Warehouse, top: int = 10) -> DataFrame:
    """The ``top`` sellers by merchandise revenue within each seller state."""
    revenue = wh.fact_sales.groupBy("seller_id").agg(F.sum("price").cast(DEC28).alias("revenue"))
    states = wh.dim_sellers.where(F.col("seller_state").isNotNull()).select(
        "seller_id", "seller_state")
    ranked = revenue.join(states, "seller_id", "inner").withColumn(
        "rank", F.row_number().over(Window.partitionBy("seller_state").orderBy(
            F.col("revenue").desc_nulls_last(), F.col("seller_id").asc())))
    return ranked.where(F.col("rank") <= top).select("seller_state", "rank", "seller_id",
                                                     "revenue")


def customer_state_sales(wh: Warehouse) -> DataFrame:
    """Orders, buyers and money per customer state, with the average order total."""
    orders = order_totals(wh.fact_sales)
    people = wh.dim_customers.select("customer_id", "customer_unique_id", "customer_state")
    joined = orders.join(people, "customer_id", "left")
    total = F.sum("order_total").cast(DEC29)
    return (joined.groupBy("customer_state")
            .agg(F.countDistinct("order_id").alias("n_orders"),
                 F.countDistinct("customer_unique_id").alias("n_persons"),
                 total.alias("total"))
            .withColumn("avg_order_total",
                        F.col("total").cast("double") / F.col("n_orders")))


def category_pairs(wh: Warehouse) -> DataFrame:
    """Pairs of categories bought in the same order, by number of orders.

    Each order contributes pairs of its distinct categories only, so an
    order's output is bounded by the square of the category vocabulary, not
    by its item count.
    """
    cats = order_categories(wh.fact_sales, wh.dim_products)
    a = cats.select("order_id", F.col("category_name_english").alias("category_a"))
    b = cats.select("order_id", F.col("category_name_english").alias("category_b"))
    pairs = a.join(b, "order_id").where(F.col("category_a") < F.col("category_b"))
    return pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("n_orders"))


def sales_rollup(wh: Warehouse) -> DataFrame:
    """Totals by month, quarter, year and overall in one result."""
    d = F.col("purchased_date")
    rolled = (wh.fact_sales
              .select(F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                      F.month(d).alias("month"), "total_amount")
              .rollup("year", "quarter", "month")
              .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n_items"),
                   F.sum("total_amount").cast(DEC29).alias("total")))
    level = (F.when(F.col("gid") == 0, "month").when(F.col("gid") == 1, "quarter")
             .when(F.col("gid") == 3, "year").otherwise("all"))
    return rolled.select(level.alias("level"), F.col("year").cast("int").alias("year"),
                         F.col("quarter").cast("int").alias("quarter"),
                         F.col("month").cast("int").alias("month"), "n_items", "total")


def daily_revenue_running(wh: Warehouse) -> DataFrame:
    """Daily totals with a running total and a trailing seven-day total.

    The windows run over one row per day (bounded by the calendar, not by
    the data volume).
    """
    daily = wh.fact_sales.groupBy("purchased_date").agg(
        F.sum("total_amount").cast(DEC29).alias("daily_total"))
    day_no = F.unix_date(F.col("purchased_date"))
    running = Window.orderBy("purchased_date").rowsBetween(Window.unboundedPreceding, 0)
    trailing = Window.orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "purchased_date", "daily_total",
        F.sum("daily_total").over(running).cast(DEC38).alias("running_total"),
        F.sum("daily_total").over(trailing).cast(DEC38).alias("trailing_7d_total"))


def top_products_by_category(wh: Warehouse, top: int = 10) -> DataFrame:
    """The ``top`` products by units sold within each English category."""
    per_product = wh.fact_sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("price").cast(DEC28).alias("revenue"))
    products = wh.dim_products.select("product_id", "category_name_english")
    order = Window.partitionBy("category_name_english").orderBy(
        F.col("n_items").desc(), F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
    ranked = per_product.join(products, "product_id", "inner").withColumn(
        "rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        "category_name_english", "rank", "product_id", "n_items", "revenue")


def seller_monthly_revenue(wh: Warehouse) -> DataFrame:
    """Seller revenue per month with the previous calendar month's revenue."""
    monthly = wh.fact_sales.groupBy("seller_id", month_start("purchased_date").alias("month")) \
        .agg(F.sum("price").cast(DEC28).alias("revenue"))
    previous = monthly.select("seller_id", F.add_months("month", 1).alias("month"),
                              F.col("revenue").alias("prev_revenue"))
    return monthly.join(previous, ["seller_id", "month"], "left").select(
        "seller_id", "month", "revenue", "prev_revenue",
        (F.col("revenue") - F.col("prev_revenue")).cast(DEC29).alias("change"))


# Customer reports.
def repeat_customers(wh: Warehouse) -> DataFrame:
    """Persons with two or more orders, with first and last purchase and spend."""
    po = person_orders(wh.stg_orders, wh.dim_customers)
    spent = order_totals(wh.fact_sales).select("order_id", "order_total")
    joined = po.join(spent, "order_id", "left")
    return (joined.groupBy("customer_unique_id")
            .agg(F.countDistinct("order_id").alias("n_orders"),
                 F.min("purchased_at").alias("first_purchase_at"),
                 F.max("purchased_at").alias("last_purchase_at"),
                 F.sum("order_total").cast(DEC29).alias("total_spent"))
            .where(F.col("n_orders") >= 2))


def customer_cohorts(wh: Warehouse) -> DataFrame:
    """Persons per first-order month, counted in each later month they order."""
    po = person_orders(wh.stg_orders, wh.dim_customers).where(
        F.col("purchased_at").isNotNull())
    active = po.select("customer_unique_id", month_start("purchased_at").alias("month")).distinct()
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sized = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    counted = (active.join(first, "customer_unique_id")
               .groupBy("cohort_month", months_since.alias("months_since"))
               .agg(F.count(F.lit(1)).alias("n_persons")))
    return counted.join(sized, "cohort_month").select(
        "cohort_month", "months_since", "n_persons", "cohort_size")


def customer_rfm(wh: Warehouse) -> DataFrame:
    """Recency, frequency and monetary quintile scores per buying person.

    The scores need each person's exact position among all persons; the
    positions come from :func:`global_positions`, which sorts in parallel
    instead of funnelling every person through one task.
    """
    ensure_checkpoint_dir(wh.stg_orders.sparkSession)
    po = person_orders(wh.stg_orders, wh.dim_customers).where(
        F.col("purchased_at").isNotNull())
    spent = order_totals(wh.fact_sales).select("order_id", "order_total")
    per_person = (po.join(spent, "order_id", "left")
                  .groupBy("customer_unique_id")
                  .agg(F.max(F.to_date("purchased_at")).alias("last_date"),
                       F.countDistinct("order_id").alias("frequency"),
                       F.coalesce(F.sum("order_total"), F.lit(0)).cast(DEC29)
                       .alias("monetary"))
                  .checkpoint(eager=True))
    # Written once: the latest date and the three rankings all read these rows.
    latest = per_person.agg(F.max("last_date")).first()[0]
    measured = per_person.select(
        "customer_unique_id",
        F.datediff(F.lit(latest), F.col("last_date")).cast("int").alias("recency_days"),
        "frequency", "monetary")
    pid = F.col("customer_unique_id").asc()
    scored = measured
    for score, key in (("r_score", F.col("recency_days").desc()),
                       ("f_score", F.col("frequency").asc()),
                       ("m_score", F.col("monetary").asc())):
        scored = global_positions(scored, [key, pid], f"__{score}_pos", total="__n")
        scored = scored.withColumn(score, quantile_score(F.col(f"__{score}_pos"),
                                                         F.col("__n"), 5)) \
            .drop(f"__{score}_pos", "__n")
    return scored.select("customer_unique_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


@F.pandas_udf(T.StringType())
def city_key(cities: pd.Series) -> pd.Series:
    """A city's name trimmed, in lower case and without accents.

    Unicode decomposition has no Spark built-in.  Each spelling is folded once
    per Arrow batch, however many customers share it.
    """
    def fold(text):
        if text is None:
            return None
        decomposed = unicodedata.normalize("NFD", text.strip().lower())
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    keys = {city: fold(city) for city in cities.unique()}
    return pd.Series([keys[city] for city in cities], dtype=object)


def city_sales(wh: Warehouse) -> DataFrame:
    """Orders and money per (customer state, city) with spelling variants merged."""
    people = wh.dim_customers.select("customer_id", "customer_state",
                                     city_key("customer_city").alias("city_key"))
    return (order_totals(wh.fact_sales).join(people, "customer_id", "inner")
            .groupBy("customer_state", "city_key")
            .agg(F.countDistinct("order_id").alias("n_orders"),
                 F.sum("order_total").cast(DEC29).alias("total")))


# Delivery and service reports.
def delivery_performance(wh: Warehouse) -> DataFrame:
    """Delivered orders, late share and average delivery days per purchase month."""
    odt = order_delivery_times(wh.stg_orders)
    return (odt.groupBy(month_start("purchased_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_delivered"),
                 F.count_if(F.col("is_late")).alias("n_late"),
                 F.avg("delivery_days").alias("avg_delivery_days"))
            .select("month", "n_delivered", "n_late",
                    (F.col("n_late") / F.col("n_delivered")).alias("late_share"),
                    "avg_delivery_days"))


def open_orders_daily(wh: Warehouse) -> DataFrame:
    """Per day, the orders still undelivered at its end and those of them past their estimated date.

    An order adds one on the day it opens and takes one away on the day it closes; running
    sums over the calendar give the counts, so no order is spread over its days.
    Cancelled and unavailable orders, and delivered ones without a delivery time, are left out.
    """
    status = F.lower("order_status")
    opened, due, closed = (F.to_date(c) for c in ("purchased_at", "estimated_delivery_at", "delivered_to_customer_at"))
    orders = wh.stg_orders.where(
        ~status.isin("canceled", "unavailable") & ~((status == "delivered") & F.col("delivered_to_customer_at").isNull())
    ).select(opened.alias("opened"), F.greatest(opened, F.date_add(due, 1)).alias("overdue"), closed.alias("closed"))

    def change(day: str, n_open: int, n_overdue: int, from_day: str) -> Column:
        lasts = F.col("closed").isNull() | (F.col("closed") > F.col(from_day))
        return F.struct(F.when(lasts, F.col(day)).alias("day"), F.lit(n_open).alias("n_open"),
                        F.lit(n_overdue).alias("n_overdue"))

    changes = (orders.select("opened", F.inline(F.array(
        change("opened", 1, 0, "opened"), change("closed", -1, 0, "opened"),
        change("overdue", 0, 1, "overdue"), change("closed", 0, -1, "overdue"))))
        .where("day IS NOT NULL").groupBy("day").agg(F.sum("n_open").alias("n_open"), F.sum("n_overdue").alias("n_overdue")))
    days = (orders.agg(F.min("opened").alias("first"), F.max("opened").alias("last")).where("first IS NOT NULL")
            .select(F.explode(F.sequence("first", "last")).alias("day")))
    # One row for each day of the calendar.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in ("n_open", "n_overdue")])


def order_status_funnel(wh: Warehouse) -> DataFrame:
    """Per order status: orders reaching approval, carrier, delivery, with items."""
    with_items = wh.stg_order_items.select("order_id").distinct().withColumn("has_items", F.lit(True))
    orders = wh.stg_orders.join(with_items, "order_id", "left")
    per_status = orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count("approved_at").alias("n_approved"),
        F.count("delivered_to_carrier_at").alias("n_to_carrier"),
        F.count("delivered_to_customer_at").alias("n_delivered"),
        F.count("has_items").alias("n_with_items"))
    # One row per status: the share's denominator is a window over that tiny result.
    return per_status.withColumn(
        "share", F.col("n_orders") / F.sum("n_orders").over(Window.partitionBy()))


def seller_shipping_sla(wh: Warehouse) -> DataFrame:
    """Per seller: items handed to the carrier after their shipping limit."""
    orders = wh.stg_orders.select("order_id", "delivered_to_carrier_at")
    items = wh.stg_order_items.select("order_id", "seller_id", "shipping_limit_date")
    joined = items.join(orders, "order_id", "inner")
    per_seller = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count("delivered_to_carrier_at").alias("n_handed_over"),
        F.count_if(F.col("delivered_to_carrier_at") > F.col("shipping_limit_date"))
        .alias("n_late_handover"))
    share = F.when(F.col("n_handed_over") > 0,
                   F.col("n_late_handover") / F.col("n_handed_over"))
    return per_seller.withColumn("late_share", share)


def seller_handover_times(wh: Warehouse) -> DataFrame:
    """Per seller: how long its orders take from purchase to carrier handover.

    Over the distinct (seller, order) pairs of the items whose order reached
    the carrier: n_orders, the median (mean of the two middle values), the
    nearest-rank 90th percentile and the maximum of the hours from purchase
    to handover.  The order statistics are exact and computed without
    gathering a seller's orders in one task (one seller holds a tenth of all
    items).
    """
    orders = wh.stg_orders.where(F.col("delivered_to_carrier_at").isNotNull()).select(
        "order_id", hours_between("delivered_to_carrier_at", "purchased_at").alias("hours"))
    pairs = wh.stg_order_items.select("seller_id", "order_id").distinct().join(orders, "order_id")
    return order_statistics(pairs, "seller_id", "hours",
                            {"median_hours": None, "p90_hours": 0.9, "max_hours": 1.0},
                            rows="n_orders").select("seller_id", "n_orders", "median_hours",
                                                    "p90_hours", "max_hours")


def order_approval_delays(wh: Warehouse) -> DataFrame:
    """Approval delay per purchase month and main payment type."""
    main_type = wh.stg_payments.groupBy("order_id").agg(
        F.min(F.struct("payment_sequential", "payment_type")).alias("first_payment")) \
        .select("order_id", F.col("first_payment.payment_type").alias("payment_type"))
    approved = wh.stg_orders.where(F.col("purchased_at").isNotNull() &
                                   F.col("approved_at").isNotNull())
    joined = approved.join(main_type, "order_id", "left").withColumn(
        "hours", hours_between("approved_at", "purchased_at"))
    return (joined.groupBy(month_start("purchased_at").alias("month"), "payment_type")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.avg("hours").alias("avg_hours"),
                 F.max("hours").alias("max_hours"),
                 F.count_if(F.col("hours") < 0).alias("n_negative")))


def review_response_times(wh: Warehouse) -> DataFrame:
    """Reviews per creation month with the median and maximum hours to answer."""
    reviews = review_rows(wh.raw("order_reviews"),
                          ["review_creation_date", "review_answer_timestamp"])
    timed = reviews.select(wall_clock("review_creation_date").alias("created_at"),
                           wall_clock("review_answer_timestamp").alias("answered_at")) \
        .where(F.col("created_at").isNotNull() & F.col("answered_at").isNotNull()) \
        .select(month_start("created_at").alias("month"),
                hours_between("answered_at", "created_at").alias("hours"))
    return order_statistics(timed, "month", "hours", {"median_hours": None, "max_hours": 1.0},
                            rows="n_reviews").select("month", "n_reviews", "median_hours",
                                                     "max_hours")


def review_scores_by_category(wh: Warehouse) -> DataFrame:
    """Average review score and low-score share per English category."""
    reviews = (review_rows(wh.raw("order_reviews"), ["order_id", "review_score"])
               .where(F.col("review_score").isNotNull())
               .groupBy("order_id", "review_score").agg(F.count(F.lit(1)).alias("n")))
    cats = order_categories(wh.fact_sales, wh.dim_products)
    pairs = reviews.join(cats, "order_id")
    n = F.sum("n")
    return (pairs.groupBy("category_name_english")
            .agg(n.alias("n_reviews"),
                 (F.sum(F.col("n") * F.col("review_score")) / n).alias("avg_score"),
                 (F.sum(F.when(F.col("review_score") <= 2, F.col("n")).otherwise(0)) / n)
                 .alias("share_low")))


def review_words(wh: Warehouse) -> DataFrame:
    """Per word of the review titles and messages, how many reviews use it and how they score.

    A word is a run of letters and combining marks, in lower case.  Each review counts once for a word.
    """
    def words(text: str) -> Column:
        found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
        return F.transform(found, lambda word: F.lower(word))

    reviews = review_rows(wh.raw("order_reviews"), ["review_score", "review_comment_title", "review_comment_message"])
    used = F.array_union(words("review_comment_title"), words("review_comment_message"))
    return (reviews.select("review_score", F.explode(used).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_reviews"),
                                 F.count_if(F.col("review_score") <= 2).alias("n_low"),
                                 F.avg("review_score").alias("avg_score")))


def seller_scorecard(wh: Warehouse) -> DataFrame:
    """Per seller: sales, review scores of the orders served, late-delivery share.

    Reviews and deliveries are first reduced to one row per order, then joined
    to the distinct (seller, order) pairs, so the hot seller's many items are
    never joined to reviews one by one.
    """
    fact = wh.fact_sales
    sales = fact.groupBy("seller_id").agg(F.countDistinct("order_id").alias("n_orders"),
                                          F.sum("price").cast(DEC28).alias("revenue"))
    served = fact.select("seller_id", "order_id").distinct()
    per_order_reviews = (review_rows(wh.raw("order_reviews"), ["order_id", "review_score"])
                         .groupBy("order_id")
                         .agg(F.count(F.lit(1)).alias("r_n"),
                              F.count("review_score").alias("r_scored"),
                              F.sum("review_score").alias("r_sum")))
    delivered = order_delivery_times(wh.stg_orders).select(
        "order_id", F.lit(True).alias("delivered"), "is_late")
    per_seller = (served.join(per_order_reviews, "order_id", "left")
                  .join(delivered, "order_id", "left")
                  .groupBy("seller_id")
                  .agg(F.coalesce(F.sum("r_n"), F.lit(0)).cast("long").alias("n_reviews"),
                       F.when(F.sum("r_scored") > 0, F.sum("r_sum") / F.sum("r_scored"))
                       .alias("avg_review_score"),
                       F.count("delivered").alias("n_delivered"),
                       F.count_if(F.col("is_late")).alias("n_late")))
    late_share = F.when(F.col("n_delivered") > 0, F.col("n_late") / F.col("n_delivered"))
    return sales.join(per_seller, "seller_id").select(
        "seller_id", "n_orders", "revenue", "n_reviews", "avg_review_score", "n_delivered",
        late_share.alias("late_share"))


# Payment reports.
def payment_mix(wh: Warehouse) -> DataFrame:
    """Payments per method: count, orders, value and average installments."""
    return wh.stg_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_payments"), F.countDistinct("order_id").alias("n_orders"),
        F.sum("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"))


def order_payment_reconciliation(wh: Warehouse) -> DataFrame:
    """Orders whose payments and item totals differ by more than one cent.

    Both sides are reduced to one row per order before a full outer join,
    so orders with items but no payment, and the reverse, both appear.
    Payment values are summed as exact decimals, which makes the result
    independent of summation order.
    """
    items = wh.fact_sales.groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).alias("items_total"))
    paid = wh.stg_payments.groupBy("order_id").agg(
        F.round(F.sum(F.col("payment_value").cast("decimal(30,10)")), 2)
        .alias("payments_total"))
    joined = items.join(paid, "order_id", "full_outer").select(
        "order_id",
        F.coalesce("items_total", F.lit(0)).cast("decimal(38,2)").alias("items_total"),
        F.coalesce("payments_total", F.lit(0)).cast("decimal(38,2)").alias("payments_total"))
    cents = F.abs(F.col("payments_total") - F.col("items_total")) * 100
    return joined.where(cents > 1).select(
        "order_id", F.col("items_total").cast("double").alias("items_total"),
        F.col("payments_total").cast("double").alias("payments_total"),
        (F.col("payments_total") - F.col("items_total")).cast("double").alias("difference"))


# Geography reports.
def freight_by_route(wh: Warehouse) -> DataFrame:
    """Average freight and freight-to-price ratio per (seller state, customer state).

    Items are first summed per order and seller, where the fact's join has
    already placed them: no shuffle is needed, and the dimension joins move
    one row for each seller of an order.
    """
    ratio = F.when((F.col("price") > 0) & F.col("freight_value").isNotNull(),
                   F.col("freight_value").cast("double") / F.col("price").cast("double"))
    pairs = wh.fact_sales.groupBy("order_id", "seller_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(F.col("freight_value").cast("double")).alias("freight_sum"),
        F.count("freight_value").alias("freight_n"),
        F.sum(ratio).alias("ratio_sum"), F.count(ratio).alias("ratio_n"))
    sellers = wh.dim_sellers.where(F.col("seller_state").isNotNull()).select(
        "seller_id", "seller_state")
    customers = wh.dim_customers.where(F.col("customer_state").isNotNull()).select(
        "customer_id", "customer_state")
    routes = (pairs.join(sellers, "seller_id").join(customers, "customer_id")
              .groupBy("seller_state", "customer_state")
              .agg(F.sum("n_items").alias("n_items"), F.sum("freight_sum").alias("freight_sum"),
                   F.sum("freight_n").alias("freight_n"), F.sum("ratio_sum").alias("ratio_sum"),
                   F.sum("ratio_n").alias("ratio_n")))
    return routes.select(
        "seller_state", "customer_state", "n_items",
        F.when(F.col("freight_n") > 0, F.col("freight_sum") / F.col("freight_n"))
        .alias("avg_freight"),
        F.when(F.col("ratio_n") > 0, F.col("ratio_sum") / F.col("ratio_n"))
        .alias("avg_freight_ratio"))


def geolocation_outliers(wh: Warehouse, max_km: float = 100.0) -> DataFrame:
    """Geolocation points far from their zip prefix's median point.

    Each prefix is placed at the exact median of its points' latitudes and
    longitudes (a median is not pulled by the outliers it should expose);
    every distinct point more than ``max_km`` from it is reported with its
    number of rows and its distance.
    """
    geo = wh.stg_geolocation
    lat = order_statistics(geo, "zip_code_prefix", "latitude", {"median_latitude": None})
    lng = order_statistics(geo, "zip_code_prefix", "longitude", {"median_longitude": None})
    points = geo.groupBy("zip_code_prefix", "latitude", "longitude", "city", "state").agg(
        F.count(F.lit(1)).alias("n_rows"))
    placed = points.join(lat, "zip_code_prefix").join(lng, "zip_code_prefix").withColumn(
        "distance_km", haversine_km(F.col("latitude"), F.col("longitude"),
                                    F.col("median_latitude"), F.col("median_longitude")))
    return placed.where(F.col("distance_km") > max_km).select(
        "zip_code_prefix", "latitude", "longitude", "city", "state", "n_rows",
        "median_latitude", "median_longitude", "distance_km")


def seller_customer_distance(wh: Warehouse) -> DataFrame:
    """Great-circle distance between seller and customer for every item sold.

    Sellers and customers are placed at their zip prefix's centroid first
    (dimension-sized joins); the fact then joins each placed dimension once.
    """
    geo = wh.dim_geography.select("zip_code_prefix", "latitude", "longitude")
    sellers = wh.dim_sellers.join(geo, "zip_code_prefix", "left").select(
        "seller_id", "seller_state", F.col("latitude").alias("s_lat"),
        F.col("longitude").alias("s_lng"))
    customers = wh.dim_customers.join(geo, "zip_code_prefix", "left").select(
        "customer_id", "customer_state", F.col("latitude").alias("c_lat"),
        F.col("longitude").alias("c_lng"))
    rows = (wh.fact_sales.select("sales_key", "seller_id", "customer_id")
            .join(sellers, "seller_id", "left").join(customers, "customer_id", "left"))
    distance = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    return rows.select("sales_key", "seller_id", "customer_id", "seller_state",
                       "customer_state", distance.alias("distance_km"))


# Approximate reports: sketches keep their memory fixed whatever the volume.
def approx_monthly_buyers(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying persons per purchase month (HyperLogLog++)."""
    po = person_orders(wh.stg_orders, wh.dim_customers).where(
        F.col("purchased_at").isNotNull())
    return po.groupBy(month_start("purchased_at").alias("month")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("n_persons_est"))


def approx_delivery_quantiles(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per state."""
    delivered = order_delivery_times(wh.stg_orders, carry=("customer_id",)).select(
        "customer_id", "delivery_days")
    states = wh.dim_customers.where(F.col("customer_state").isNotNull()).select(
        "customer_id", "customer_state")
    rows = delivered.join(states, "customer_id")
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("n_orders"), q.alias("q"))
            .select("customer_state", "n_orders", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def heavy_sellers(wh: Warehouse, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all item rows, with their counts.

    A grouped count combines each seller's rows map-side before the shuffle,
    so the hot seller costs no more than any other; the counts are exact,
    which is within any error bound an approximate answer would allow.
    """
    items = wh.raw("order_items").select("seller_id")
    total = items.count()
    counts = (items.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
              .agg(F.count(F.lit(1)).alias("n_items_est")))
    return counts.where(F.col("n_items_est") >= F.lit(share * total))


# Graph reports.
def seller_buyer_components(wh: Warehouse) -> DataFrame:
    """Trading communities: persons and sellers linked by purchases.

    Nodes are 'p:' + person and 's:' + seller; an edge joins a person and a
    seller when the person bought from the seller.  Each node is labelled
    with the smallest node of its connected component and the component's
    size.
    """
    people = wh.dim_customers.select("customer_id", "customer_unique_id")
    edges = (wh.fact_sales.select("customer_id", "seller_id").join(people, "customer_id")
             .select(F.concat(F.lit("p:"), "customer_unique_id").alias("src"),
                     F.concat(F.lit("s:"), "seller_id").alias("dst"))
             .distinct())
    return with_component_sizes(connected_components(edges))
