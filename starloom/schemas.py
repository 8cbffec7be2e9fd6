"""Declared schemas of the raw source tables and the warehouse tables.

Readers apply these instead of inferring, so a scan over many files needs no
footer-merging job and every job sees the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.ByteType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "categories": struct(("category_id", L), ("category_name", S)),
    "products": struct(("product_id", L), ("product_name", S), ("product_category", L)),
    "companies": struct(("cuit_number", L), ("name", S)),
    "customers": struct(
        ("document_id", L), ("full_name", S), ("date_of_birth", D), ("phone", S),
        ("email", S), ("address", S), ("country", S), ("region", S), ("city", S),
    ),
    "company_products": struct(
        ("company_cuit", L), ("product_id", L), ("uom", S), ("stock_quantity", I), ("price", I),
    ),
    "b2b_orders": struct(
        ("order_id", L), ("company_id", L), ("datetime_of_order", TS), ("total_order_value", L),
    ),
    "b2b_order_items": struct(
        ("order_item_id", L), ("order_id", L), ("supplier_id", L), ("product_id", L),
        ("price", I), ("quantity", I), ("total_item_value", L),
    ),
    "b2c_orders": struct(
        ("order_id", L), ("customer_id", L), ("datetime_of_order", TS), ("total_order_value", L),
    ),
    "b2c_order_items": struct(
        ("order_item_id", L), ("order_id", L), ("company_id", L), ("product_id", L),
        ("price", I), ("quantity", I), ("total_item_value", L),
    ),
    "weblogs": struct(("logs", S)),
    "agent_pool": struct(("agent_id", L), ("user_agent", S)),
    "events": struct(("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S)),
}

SCD_FIELDS = (
    ("start_date", D), ("end_date", D), ("is_active", B), ("created_at", TS),
    ("created_by", S), ("updated_at", TS), ("updated_by", S),
)

FACT_FIELDS_B2B = (
    ("row_key", L), ("order_id", L), ("order_item_id", L), ("company_id", L),
    ("datetime_of_order", TS), ("total_order_value", L), ("supplier_id", L),
    ("product_id", L), ("price", I), ("quantity", I), ("total_item_value", L),
)
FACT_FIELDS_B2C = (
    ("row_key", L), ("order_id", L), ("order_item_id", L), ("customer_id", L),
    ("datetime_of_order", TS), ("total_order_value", L), ("company_id", L),
    ("product_id", L), ("price", I), ("quantity", I), ("total_item_value", L),
)

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_companies": struct(("row_key", L), ("cuit_number", L), ("name", S), *SCD_FIELDS),
    "dim_customers": struct(
        ("row_key", L),
        *[(f.name, f.dataType) for f in SOURCE_SCHEMAS["customers"].fields],
        *SCD_FIELDS,
    ),
    "dim_company_products": struct(
        ("row_key", L), ("company_cuit", L), ("product_id", L), ("product_name", S),
        ("product_category", S), ("uom", S), ("stock_quantity", I), ("price", I), *SCD_FIELDS,
    ),
    "fact_b2b_sales": struct(*FACT_FIELDS_B2B),
    "fact_b2c_sales": struct(*FACT_FIELDS_B2C),
    "dwh_weblogs": struct(
        ("client_ip", S), ("user_name", S), ("time", TS), ("request", S), ("url", S),
        ("response", L), ("request_size", L), ("user_agent", S), ("device", S), ("logs", S),
    ),
    "etl_process_log": struct(
        ("job_id", L), ("job_name", S), ("log_date", D), ("etl_start_time", TS),
        ("etl_end_time", TS), ("status", S),
    ),
    "job_details_log": struct(
        ("step_id", L), ("step_name", S), ("step_index", I), ("job_id", L), ("job_name", S),
        ("log_date", D), ("step_start_time", TS), ("step_end_time", TS), ("status", S),
        ("rows_affected", L),
    ),
    "etl_exceptions": struct(
        ("exception_id", L), ("error_code", S), ("error_message", S), ("job_id", L),
        ("job_name", S), ("step_id", L), ("step_name", S), ("log_date", D),
    ),
}
