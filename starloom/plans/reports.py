"""The three warehouse reports, over the published warehouse tables.

These read what the loads published (parsed web logs, both sales facts and
the catalogue dimension), as a scheduled reporting job would.  The
``sales``/``traffic`` jobs of the same names compute the same reports
straight from a raw extract.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.clock import ntz_literal
from starloom.functions.dates import year_month_label
from starloom.plans.warehouse import Warehouse


def device_ranking(parsed_weblogs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent devices (ties by name) over parsed log rows."""
    per_device = parsed_weblogs.groupBy("device").agg(F.count(F.lit(1)).alias("used_count"))
    return per_device.orderBy(F.desc("used_count"), F.asc("device")).limit(k)


def product_popularity(b2b_facts: DataFrame, b2c_facts: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and units per catalogue version over both channels' facts, most bought first."""
    rows = b2b_facts.select("product_id", "quantity").unionByName(b2c_facts.select("product_id", "quantity"))
    counted = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("number_of_times_purchased"), F.sum("quantity").alias("quantity")
    )
    names = products.select(F.col("row_key").alias("product_id"), "product_name")
    return counted.join(names, "product_id", "inner").orderBy(
        F.desc("number_of_times_purchased"), F.desc_nulls_last("quantity"), F.asc("product_id")
    ).select("product_id", "product_name", "number_of_times_purchased", "quantity")


def sales_by_month(b2b_facts: DataFrame, b2c_facts: DataFrame, year: int, grain: str = "line") -> DataFrame:
    """Monthly sales of ``year``; ``grain="line"`` sums the order total once per fact line
    (an n-line order counts n times), ``grain="order"`` once per (channel, order)."""
    if grain not in ("line", "order"):
        raise ValueError("grain must be 'line' or 'order'")
    lo, hi = ntz_literal(dt.datetime(year, 1, 1)), ntz_literal(dt.datetime(year + 1, 1, 1))
    rows = None
    for facts in (b2b_facts, b2c_facts):
        part = facts.where((F.col("datetime_of_order") >= lo) & (F.col("datetime_of_order") < hi))
        if grain == "order":
            part = part.groupBy("order_id").agg(
                F.first("datetime_of_order").alias("datetime_of_order"),
                F.first("total_order_value").alias("total_order_value"),
            )
        part = part.select("datetime_of_order", "total_order_value")
        rows = part if rows is None else rows.unionByName(part)
    monthly = rows.groupBy(
        F.year("datetime_of_order").alias("y"), F.month("datetime_of_order").alias("m")
    ).agg(F.sum("total_order_value").alias("sales"))
    return monthly.orderBy("y", "m").select(year_month_label(F.col("y"), F.col("m")).alias("year_month"), "sales")


def top_devices(warehouse: Warehouse, k: int = 5) -> DataFrame:
    return device_ranking(warehouse.store.read("dwh_weblogs"), k)


def popular_products(warehouse: Warehouse) -> DataFrame:
    store = warehouse.store
    return product_popularity(
        store.read("fact_b2b_sales"), store.read("fact_b2c_sales"), store.read("dim_company_products")
    )


def monthly_sales(warehouse: Warehouse, year: int = 2021, grain: str = "line") -> DataFrame:
    """Monthly sales of ``year``; only the files of its months are read."""
    months = F.col("order_month").between(year * 100 + 1, year * 100 + 12)
    facts = [warehouse.store.read(table).where(months) for table in ("fact_b2b_sales", "fact_b2c_sales")]
    return sales_by_month(*facts, year, grain)
