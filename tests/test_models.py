"""Staging models and marts against their reference SQL, on the regular and
the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from raw_tables import data_dir
from helpers import assert_matches_reference

from starmart.plans.warehouse import MART_MODELS, STAGING_MODELS, Warehouse

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("model", STAGING_MODELS + MART_MODELS)
def test_model_matches_reference(spark, model, folder):
    path = data_dir(folder)
    wh = Warehouse.from_parquet(spark, path)
    assert_matches_reference(wh.model(model), model, path)


def test_fact_sales_schema(spark, sf001):
    wh = Warehouse.from_parquet(spark, sf001)
    assert wh.fact_sales.schema.simpleString() == (
        "struct<sales_key:string,order_id:string,customer_id:string,product_id:string,"
        "seller_id:string,purchased_date:date,delivered_date:date,"
        "estimated_delivery_date:date,order_item_id:bigint,order_status:string,"
        "purchased_at:timestamp_ntz,delivered_to_customer_at:timestamp_ntz,"
        "price:decimal(18,2),freight_value:decimal(18,2),total_amount:decimal(19,2)>")
