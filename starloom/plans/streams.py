"""Streaming jobs over the raw tables, run to completion on what is available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.orders import B2C
from starloom.plans.warehouse import DEFAULT_RUN, first_load_dims
from starloom.session import new_run_dir
from starloom.sources.tables import Sources, source_path
from starloom.streaming.facts import facts_from_matched, matched_lines, run_line_header_join
from starloom.streaming.weblogs import current_counts, run_hourly_device_counts, run_parse_stream


def stream_weblogs_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the raw log table as a stream; the parsed table it appended to."""
    out = new_run_dir(spark, "stream-weblogs")
    parsed, _ = run_parse_stream(spark, source_path(source_dir, "weblogs"), out)
    return spark.read.parquet(parsed)


def stream_device_counts_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly requests per device over the log stream, three days of lateness accepted."""
    out = new_run_dir(spark, "stream-hourly")
    final, running = run_hourly_device_counts(spark, source_path(source_dir, "weblogs"), out)
    return current_counts(spark, final, running).select("hour", "device", "requests")


def stream_b2c_fact_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """B2C facts from line and header streams (dimensions as first loaded at the run date)."""
    out = new_run_dir(spark, "stream-facts")
    orders = source_path(source_dir, "b2c_orders")
    lines = run_line_header_join(spark, source_path(source_dir, "b2c_order_items"), orders, out)
    dims = first_load_dims(Sources(spark, source_dir), DEFAULT_RUN)
    return facts_from_matched(matched_lines(spark, lines, orders), dims["dim_customers"], dims["dim_company_products"])
