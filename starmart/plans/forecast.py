"""Weekly demand by product category, forecast by exponential smoothing.

A category's forecast is the mean of its past weeks, with weights that halve every so many
weeks.  The half-life is the one that would have done best before: forecasts are
made for a few earlier weeks too and held against what was sold in the weeks after them.

Everything runs on one row for each category and week, after sales have been added up.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.warehouse import Warehouse

WEEKS_AHEAD = 8
HALF_LIVES = (1.0, 2.0, 4.0, 8.0, 16.0, 32.0)
# How many weeks before the forecast's start the test forecasts start.
TEST_ORIGINS = (8, 12, 16, 20)


def weekly_units(wh: Warehouse, before: date) -> DataFrame:
    """(category_name_english, age, units): units sold in every week before a Monday, 0 where none were.

    ``age`` is 1 for the last week, 2 for the one before it, and so on to the first week with sales.
    """
    categories = wh.dim_products.select("product_id", "category_name_english")
    sold = (wh.fact_sales.where(F.col("purchased_date") < F.lit(before))
            .select("product_id", (F.floor((F.datediff(F.lit(before), "purchased_date") - 1) / 7) + 1)
                    .cast("int").alias("age"))
            .groupBy("product_id", "age").agg(F.count(F.lit(1)).alias("units"))
            .join(categories, "product_id")
            .groupBy("category_name_english", "age").agg(F.sum("units").alias("units")))
    everything = Window.partitionBy()  # one row per category by now
    weeks = (sold.groupBy("category_name_english")
             .agg(F.max("age").alias("oldest"), F.map_from_entries(F.collect_list(F.struct("age", "units"))).alias("by_age"))
             .withColumn("oldest", F.max("oldest").over(everything)))
    return (weeks.select("category_name_english", "by_age", F.explode(F.sequence(F.lit(1), "oldest")).alias("age"))
            .select("category_name_english", "age",
                    F.coalesce(F.try_element_at("by_age", "age"), F.lit(0)).cast("double").alias("units")))


def smoothed(weeks: DataFrame, origins: tuple[int, ...]) -> DataFrame:
    """(category_name_english, origin, half_life, level) for forecasts that start ``origin`` weeks ago."""
    settings = F.array(*[F.struct(F.lit(o).alias("origin"), F.lit(h).alias("half_life"))
                         for o in origins for h in HALF_LIVES])
    weight = F.pow(F.lit(0.5), (F.col("age") - F.col("origin")) / F.col("half_life"))
    return (weeks.select("*", F.inline(settings)).where("age > origin")
            .groupBy("category_name_english", "origin", "half_life")
            .agg((F.sum(F.col("units") * weight) / F.sum(weight)).alias("level")))


def best_half_life(weeks: DataFrame) -> float:
    """The half-life whose test forecasts had the least squared error over all categories."""
    tests = smoothed(weeks, TEST_ORIGINS)
    later = weeks.select("category_name_english", F.col("age").alias("week"), "units")
    errors = (tests.join(later, "category_name_english")
              .where((F.col("week") <= F.col("origin")) & (F.col("week") > F.col("origin") - WEEKS_AHEAD))
              .groupBy("half_life").agg(F.sum(F.pow(F.col("units") - F.col("level"), 2)).alias("error"))
              .orderBy("error", F.col("half_life").desc()).first())
    return errors["half_life"] if errors else HALF_LIVES[-1]


def category_demand(wh: Warehouse, origin: date) -> DataFrame:
    """(category_name_english, week_start, units_forecast) for the eight weeks from Monday ``origin`` on.

    Only sales before ``origin`` count; categories without any have no rows.
    """
    if origin.weekday():
        raise ValueError(f"{origin} is not a Monday")
    weeks = weekly_units(wh, origin)
    starts = F.array(*[F.lit(origin + timedelta(weeks=k)) for k in range(WEEKS_AHEAD)])
    return (smoothed(weeks, (0,)).where(F.col("half_life") == best_half_life(weeks))
            .select("category_name_english", F.explode(starts).alias("week_start"),
                    F.col("level").alias("units_forecast")))
