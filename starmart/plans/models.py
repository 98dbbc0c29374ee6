"""Predictive scores for service follow-up, trained and applied with Spark ML.

Two gradient-boosted tree classifiers over order-level features:

* ``late_delivery_scores``: will a delivered order arrive after its estimate?
  Only what is known at purchase time is used (dates, estimate, places,
  items, prices, freight, product sizes); the outcome never is.
* ``low_review_scores``: will the order's review score be 1 or 2?  Uses the
  order's delivery and item facts, never the review text or score.

Orders whose id ends in 'e' or 'f' are held out from training and scored
like every other order.  Features are built with grouped aggregates (one row
per order) and joins; training and scoring run on the executors, and only
the fitted trees reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import days_between, hours_between
from starmart.plans.reports import order_delivery_times
from starmart.plans.warehouse import Warehouse
from starmart.session import ensure_checkpoint_dir


def in_holdout() -> Column:
    """Orders held out from training: ids ending in 'e' or 'f'."""
    return F.substring(F.col("order_id"), -1, 1).isin("e", "f")


def _item_features(wh: Warehouse) -> DataFrame:
    """Per order: item counts, money, product sizes and the main seller."""
    products = wh.stg_products.select(
        "product_id", "weight_g",
        (F.col("length_cm") * F.col("height_cm") * F.col("width_cm")).alias("volume"),
        "photos_quantity")
    items = (wh.stg_order_items.select("order_id", "product_id", "seller_id", "price", "freight_value")
             .join(products, "product_id", "left"))
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.countDistinct("seller_id").alias("n_sellers"),
        F.sum(F.col("price").cast("double")).alias("items_price"),
        F.sum(F.col("freight_value").cast("double")).alias("items_freight"),
        F.sum("weight_g").alias("weight"),
        F.max("volume").alias("max_volume"),
        F.avg("photos_quantity").alias("photos"),
        F.min("seller_id").alias("main_seller"))


def _order_features(wh: Warehouse) -> DataFrame:
    """Features of every order from its own row, its items and their products."""
    p = F.col("purchased_at")
    return wh.stg_orders.join(_item_features(wh), "order_id", "left").select(
        "order_id", "customer_id", "main_seller", "order_status",
        F.datediff(F.to_date("estimated_delivery_at"), F.to_date(p)).alias("lead_days"),
        F.month(p).alias("month"), F.dayofweek(p).alias("weekday"), F.hour(p).alias("hour"),
        F.unix_date(F.to_date(p)).alias("day_number"),
        "n_items", "n_sellers", "items_price", "items_freight", "weight", "max_volume", "photos",
        "approved_at", "delivered_to_carrier_at", "delivered_to_customer_at",
        "estimated_delivery_at", "purchased_at")


def _with_places(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Add state and zip prefix of each order's customer and main seller."""
    zip_code = F.min("zip_code_prefix").cast("double")
    customers = wh.dim_customers.groupBy("customer_id").agg(
        F.min("customer_state").alias("customer_state"), zip_code.alias("customer_zip"))
    sellers = wh.dim_sellers.groupBy(F.col("seller_id").alias("main_seller")).agg(
        F.min("seller_state").alias("seller_state"), zip_code.alias("seller_zip"))
    return orders.join(customers, "customer_id", "left").join(sellers, "main_seller", "left")


PURCHASE_FEATURES = ["lead_days", "month", "weekday", "hour", "day_number", "n_items", "n_sellers",
                     "items_price", "items_freight", "weight", "max_volume", "photos"]


def _fit_and_score(examples: DataFrame, label: str, numeric: list[str], categorical: list[str],
                   max_iter: int = 40, max_depth: int = 4, step_size: float = 0.15,
                   seed: int = 7) -> DataFrame:
    """Train on non-holdout rows with a known label; add ``p`` to every row."""
    spark = examples.sparkSession
    ensure_checkpoint_dir(spark)
    # The features come from several joins; writing them once to the shared
    # checkpoint folder saves recomputing them for every fitting pass.
    filled = (examples.fillna(-1.0, subset=numeric).fillna("unknown", subset=categorical)
              .checkpoint(eager=True))
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in categorical]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_idx" for c in categorical],
                                outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="__label", featuresCol="features", maxIter=max_iter,
                        maxDepth=max_depth, stepSize=step_size, subsamplingRate=1.0, seed=seed,
                        maxBins=64, checkpointInterval=10)
    labelled = filled.withColumn("__label", F.col(label).cast("double"))
    train = labelled.where(~in_holdout() & F.col("__label").isNotNull())
    model = Pipeline(stages=[*indexers, assembler, gbt]).fit(train)
    scored = model.transform(labelled)
    return scored.withColumn("p", vector_to_array("probability")[1])


def late_delivery_scores(wh: Warehouse) -> DataFrame:
    """p_late for every delivered order, from purchase-time facts only."""
    outcome = order_delivery_times(wh.stg_orders).select("order_id", "is_late")
    examples = outcome.join(_with_places(wh, _order_features(wh)), "order_id", "left")
    scored = _fit_and_score(examples, "is_late", [*PURCHASE_FEATURES, "customer_zip", "seller_zip"],
                            ["customer_state", "seller_state"])
    return scored.select("order_id", F.col("p").alias("p_late"), in_holdout().alias("in_holdout"))


def low_review_scores(wh: Warehouse) -> DataFrame:
    """p_low for every distinct (order, review score) of a known order."""
    reviews = (wh.raw("order_reviews").select("order_id", "review_score").distinct()
               .join(wh.stg_orders.select("order_id"), "order_id", "inner"))
    feats = _order_features(wh).select(
        "*",
        F.datediff(F.to_date("delivered_to_customer_at"), F.to_date("estimated_delivery_at"))
        .alias("days_vs_estimate"),
        days_between("delivered_to_customer_at", "purchased_at").alias("delivery_days"),
        hours_between("approved_at", "purchased_at").alias("approval_hours"),
        days_between("delivered_to_carrier_at", "purchased_at").alias("carrier_days"),
        F.col("delivered_to_customer_at").isNotNull().cast("double").alias("delivered"))
    examples = reviews.join(feats, "order_id", "left").withColumn(
        "low", (F.col("review_score") <= 2).cast("double"))
    numeric = PURCHASE_FEATURES + ["days_vs_estimate", "delivery_days", "approval_hours",
                                   "carrier_days", "delivered"]
    scored = _fit_and_score(examples, "low", numeric, ["order_status"])
    return scored.select("order_id", "review_score", F.col("p").alias("p_low"),
                         in_holdout().alias("in_holdout"))
