"""B2C sales facts from streams of order lines and order headers.

Lines and headers may arrive in any order.  A streaming query joins each line to
its header if both arrive within ``wait`` of each other.  A line that has waited
longer leaves the stream's state for a table of parked lines, so the state holds
what arrived lately and doesn't grow with the history.  Parked lines are joined to
all headers that have arrived since whenever the matched lines are read.

Both kinds of lines are committed by a file sink together with the query's offsets,
so restarts resume exactly once.  Fact rows are then derived from the matched
lines: order totals over the order's matched lines and the dimension versions valid
at order time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.orders import B2C, line_value
from starloom.plans.warehouse import _fact_projection
from starloom.operators.lookup import lookup_version
from starloom.schemas import SOURCE_SCHEMAS
from starloom.streaming.weblogs import file_stream


LINE = ["order_item_id", "order_id", "company_id", "product_id", "price", "quantity", "total_item_value"]
LINES_SCHEMA = (
    "order_item_id long, order_id long, company_id long, product_id long, price int, quantity int, total_item_value long, "
    "customer_id long, datetime_of_order timestamp_ntz, parked boolean"
)


def run_line_header_join(
    spark: SparkSession, items_path: str, orders_path: str, out_root: str, files_per_batch: int | None = None,
    wait: str = "3 days",
) -> str:
    """Match lines that have arrived with their headers; returns the folder of matched and parked lines."""
    def stream(path: str, table: str, arrived: str) -> DataFrame:
        # The time of the micro-batch: it never runs backwards, so no row is late, and a repeated batch has the same.
        rows = file_stream(spark, path, SOURCE_SCHEMAS[table], files_per_batch)
        return rows.withColumn(arrived, F.current_timestamp()).withWatermark(arrived, "0 seconds")

    lines = stream(items_path, "b2c_order_items", "line_arrived").withColumn("total_item_value", line_value())
    headers = stream(orders_path, "b2c_orders", "header_arrived").select(
        F.col("order_id").alias("header_id"), "customer_id", "datetime_of_order", "header_arrived"
    )
    together = F.expr(
        f"order_id = header_id AND header_arrived BETWEEN line_arrived - INTERVAL {wait} AND line_arrived + INTERVAL {wait}"
    )
    joined = lines.dropDuplicatesWithinWatermark(["order_item_id"]).join(headers, together, "left_outer").select(
        *LINE, "customer_id", "datetime_of_order", F.col("header_id").isNull().alias("parked")
    )
    target = f"{out_root}/lines"
    q = (
        joined.writeStream.format("parquet").partitionBy("parked")
        .option("checkpointLocation", f"{out_root}/_checkpoints/lines")
        .trigger(availableNow=True)
        .start(target)
    )
    q.awaitTermination()
    return target


def matched_lines(spark: SparkSession, lines_path: str, orders_path: str) -> DataFrame:
    """All lines whose header has arrived, one row per line; parked lines are looked up among all headers."""
    lines = spark.read.schema(LINES_SCHEMA).parquet(lines_path)
    headers = spark.read.schema(SOURCE_SCHEMAS["b2c_orders"]).parquet(orders_path)
    late = lines.where("parked").select(*LINE).join(headers.select("order_id", "customer_id", "datetime_of_order"), "order_id")
    return lines.where("NOT parked").drop("parked").unionByName(late).dropDuplicates(["order_item_id"])


def facts_from_matched(matched: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Resolvable B2C fact rows from matched lines (one per order_item_id)."""
    lines = matched.dropDuplicates(["order_item_id"])
    totals = lines.groupBy("order_id").agg(F.sum("total_item_value").alias("total_order_value"))
    with_totals = lines.join(totals, "order_id")
    with_buyer = lookup_version(
        with_totals, customers_dim, ["customer_id"], ["document_id"], "datetime_of_order", "__buyer_key"
    )
    with_product = lookup_version(
        with_buyer, products_dim, ["company_id", "product_id"], ["company_cuit", "product_id"],
        "datetime_of_order", "__product_key",
    )
    resolved = F.col("__buyer_key").isNotNull() & F.col("__product_key").isNotNull()
    return _fact_projection(with_product, B2C, resolved).where("resolved").drop("resolved")
