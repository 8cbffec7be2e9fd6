"""Order pricing and roll-ups shared by both sales channels.

An order is identified by (channel, order_id): the two channels number their
orders independently.  Item extracts may deliver a line more than once (exact
copies with the same ``order_item_id``); every job counts such a line once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Channel:
    """Where a sales channel keeps its orders, lines, buyer and seller."""

    name: str
    orders_table: str
    items_table: str
    buyer_col: str
    seller_col: str


B2B = Channel("b2b", "b2b_orders", "b2b_order_items", "company_id", "supplier_id")
B2C = Channel("b2c", "b2c_orders", "b2c_order_items", "customer_id", "company_id")
CHANNELS = (B2B, B2C)


def line_value(price: str | Column = "price", quantity: str | Column = "quantity") -> Column:
    """price * quantity in 64 bits; NULL when either input is NULL."""
    price = F.col(price) if isinstance(price, str) else price
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    return price.cast("bigint") * quantity.cast("bigint")


def distinct_lines(items: DataFrame) -> DataFrame:
    """One row per order_item_id.

    Repeated deliveries are exact copies, so any copy will do.  The aggregate
    combines copies map-side before the shuffle, so even a very large group of
    copies sends at most one row per input partition.  A line travels as one
    value: jobs that use the lines twice, for totals and for themselves, then ask
    for the same columns, and Spark scans and shuffles them only once.
    """
    line = F.first(F.struct(*[c for c in items.columns if c != "order_item_id"]))
    return items.groupBy("order_item_id").agg(line.alias("line")).select("order_item_id", "line.*").select(items.columns)


def price_lines(items: DataFrame) -> DataFrame:
    """Distinct lines with total_item_value recomputed as price * quantity."""
    return distinct_lines(items.drop("total_item_value")).withColumn("total_item_value", line_value())


def order_line_sums(priced_lines: DataFrame) -> DataFrame:
    """Per order: sum of non-NULL line values (NULL if none) and line count."""
    return priced_lines.groupBy("order_id").agg(
        F.sum("total_item_value").alias("line_sum"),
        F.count(F.lit(1)).alias("line_count"),
    )


def backfill_order_totals(orders: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """Order headers whose total is the sum of their recomputed lines.

    Orders without lines keep their delivered total (possibly NULL); lines
    whose order has no header are ignored.  Adds ``line_count``.
    """
    sums = order_line_sums(priced_lines)
    joined = orders.join(sums, "order_id", "left")
    return joined.select(
        *[c for c in orders.columns if c != "total_order_value"],
        F.when(F.col("line_count").isNotNull(), F.col("line_sum"))
        .otherwise(F.col("total_order_value"))
        .alias("total_order_value"),
        F.coalesce(F.col("line_count"), F.lit(0).cast("bigint")).alias("line_count"),
    )


def order_lines(orders: DataFrame, priced_lines: DataFrame, channel: Channel) -> DataFrame:
    """Lines joined to their headers, the recomputed order total on every line.

    Orders without lines and lines without headers drop out (inner join).
    Totals are aggregated first (one row per order), so the line-to-header join is
    many-to-one.  Adaptive execution splits a very large order over tasks only if
    both sides of that join come straight from a shuffle.  The headers' key is
    therefore computed anew: Spark then doesn't rely on how they already lie, and
    deals these narrow rows out once more.
    """
    key = F.bitwise_not(F.bitwise_not("order_id")).alias("__order")
    headers = backfill_order_totals(orders, priced_lines).select(
        key, channel.buyer_col, "datetime_of_order", "total_order_value"
    )
    return priced_lines.join(headers, F.col("order_id") == F.col("__order")).select(
        "order_item_id", "order_id", channel.buyer_col, "datetime_of_order",
        "total_order_value", channel.seller_col, "product_id", "price", "quantity",
        "total_item_value",
    )


def tag_channel_lines(lines: DataFrame, channel: Channel) -> DataFrame:
    """Channel-neutral view of order lines: buyer_id and seller_id renamed."""
    return lines.select(
        F.lit(channel.name).alias("channel"),
        "order_item_id", "order_id",
        F.col(channel.buyer_col).alias("buyer_id"),
        F.col(channel.seller_col).alias("seller_id"),
        "product_id", "datetime_of_order", "quantity", "total_item_value", "total_order_value",
    )
