"""Full warehouse refresh and the jobs that report on it.

A refresh runs the six loads in order: companies, customers and catalogue
dimensions, web logs, then the B2B and B2C facts.  Each load is an audited
job; a failure is logged and the refresh goes on with the loads that do not
depend on the failed one, then raises at the end.  Every load builds its
table from the sources and publishes it atomically, so a refresh that stopped
midway can simply be run again: reloading a dimension from the same snapshot
changes nothing, and the other tables are rebuilt whole.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.orders import B2B, B2C, CHANNELS
from starloom.operators.scd2 import DIM_COMPANIES, DIM_COMPANY_PRODUCTS, DIM_CUSTOMERS, LoadRun
from starloom.plans.warehouse import (
    BUYER_DIMENSION,
    DEFAULT_RUN,
    FACT_TABLES,
    LoadOutcome,
    Warehouse,
    catalogue_snapshot,
    company_snapshot,
    customer_snapshot,
    staging_table,
)
from starloom.session import new_run_dir
from starloom.sources.tables import Sources

LOAD_ORDER = (
    "load_dim_companies", "load_dim_customers", "load_dim_company_products",
    "load_weblogs", "load_fact_b2b_sales", "load_fact_b2c_sales",
)
WAREHOUSE_TABLES = (
    "dim_companies", "dim_customers", "dim_company_products", "dwh_weblogs",
    "fact_b2b_sales", "fact_b2c_sales",
)
# Dimension loads each fact load reads.
FACT_DEPENDENCIES = {
    "load_fact_b2b_sales": ("load_dim_companies", "load_dim_company_products"),
    "load_fact_b2c_sales": ("load_dim_customers", "load_dim_company_products"),
}


class RefreshFailed(RuntimeError):
    """Raised at the end of a refresh in which at least one load failed."""

    def __init__(self, outcomes: list[LoadOutcome]):
        failed = [o.job_name for o in outcomes if o.status == "Failed"]
        super().__init__(f"refresh finished with failed loads: {', '.join(failed)}")
        self.outcomes = outcomes


@dataclass
class RefreshStopped(Exception):
    """Raised when a refresh is told to stop after a number of loads."""

    completed: int


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    stop_after: int | None = None,
    raise_on_failure: bool = True,
) -> list[LoadOutcome]:
    """Run the six loads in order against ``warehouse``."""
    src = Sources(spark, source_dir)
    outcomes: dict[str, LoadOutcome] = {}
    steps = {
        "load_dim_companies": lambda: warehouse.load_dimension(
            "load_dim_companies", DIM_COMPANIES, company_snapshot(src)),
        "load_dim_customers": lambda: warehouse.load_dimension(
            "load_dim_customers", DIM_CUSTOMERS, customer_snapshot(src)),
        "load_dim_company_products": lambda: warehouse.load_dimension(
            "load_dim_company_products", DIM_COMPANY_PRODUCTS, catalogue_snapshot(src)),
        "load_weblogs": lambda: warehouse.load_weblogs(src.weblogs),
        "load_fact_b2b_sales": lambda: warehouse.load_fact(src, B2B),
        "load_fact_b2c_sales": lambda: warehouse.load_fact(src, B2C),
    }
    for i, name in enumerate(LOAD_ORDER, start=1):
        deps = FACT_DEPENDENCIES.get(name, ())
        if any(outcomes[d].status != "Completed" for d in deps):
            outcomes[name] = warehouse.skip(name)
        else:
            outcomes[name] = steps[name]()
        if stop_after is not None and i >= stop_after:
            raise RefreshStopped(i)
    result = [outcomes[n] for n in LOAD_ORDER]
    if raise_on_failure and any(o.status == "Failed" for o in result):
        raise RefreshFailed(result)
    return result


def _run_refresh(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> list[LoadOutcome]:
    try:
        return refresh_warehouse(spark, source_dir, warehouse)
    except RefreshFailed as failed:
        return failed.outcomes


def job_summary(warehouse: Warehouse) -> DataFrame:
    """One row per load of the latest refresh: order, name, status, rows published."""
    jobs = warehouse.audit.job_log()
    latest = jobs.groupBy("job_name").agg(F.max("job_id").alias("job_id"))
    jobs = jobs.join(latest, ["job_name", "job_id"], "left_semi")
    written = warehouse.audit.step_log().where(F.col("step_index") == 4).select(
        "job_id", F.col("rows_affected").alias("rows")
    )
    order = F.array_position(F.array(*[F.lit(n) for n in LOAD_ORDER]), F.col("job_name")).cast("int")
    status = (
        F.when(F.col("status") == "Completed", "Completed")
        .when(F.col("status") == "Skipped", "Skipped")
        .otherwise("Failed")
    )
    return jobs.join(written, "job_id", "left").select(
        order.alias("job_order"), "job_name", status.alias("status"),
        F.when(F.col("status") == "Completed", F.col("rows")).alias("rows_written"),
    )


def refresh_warehouse_job(spark: SparkSession, source_dir: str, run: LoadRun = DEFAULT_RUN) -> DataFrame:
    """Run one refresh into a fresh warehouse folder and report its six jobs.

    The refresh itself raises when a load failed; this report catches that
    and returns the job table instead.
    """
    warehouse = Warehouse.fresh(spark, run)
    _run_refresh(spark, source_dir, warehouse)
    return job_summary(warehouse)


def load_job_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The job audit table after one refresh on an empty audit log."""
    warehouse = Warehouse.fresh(spark)
    _run_refresh(spark, source_dir, warehouse)
    return warehouse.audit.job_log().select(
        "job_id", "job_name", "log_date", "etl_start_time", "etl_end_time", "status"
    )


def load_step_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The step audit table after one refresh: four steps per load that ran."""
    warehouse = Warehouse.fresh(spark)
    _run_refresh(spark, source_dir, warehouse)
    return warehouse.audit.step_log().select(
        "job_name", "step_index", "step_name", "status", "rows_affected", "step_start_time",
        "step_end_time",
    )


def load_exception_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exception audit table after one refresh: one row per failed load."""
    warehouse = Warehouse.fresh(spark)
    _run_refresh(spark, source_dir, warehouse)
    return warehouse.audit.exception_log().select(
        "job_name", "step_name", "error_code", "error_message", "log_date"
    )


def latest_job_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest run and status per job name after refreshes on two consecutive days."""
    warehouse = Warehouse.fresh(spark)
    for day in (dt.datetime(2023, 1, 15), dt.datetime(2023, 1, 16)):
        warehouse.run = LoadRun(day, "etl")
        _run_refresh(spark, source_dir, warehouse)
    return warehouse.audit.latest_runs()


def table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Rows in the published version of every warehouse table (0 when never published)."""
    counts = [(name, warehouse.store.current_rows(name)) for name in WAREHOUSE_TABLES]
    return warehouse.spark.createDataFrame(counts, "table_name string, row_count bigint")


def restart_after_failure(spark: SparkSession, source_dir: str, stop_after: int = 3) -> DataFrame:
    """Stop a refresh after ``stop_after`` loads, run it again in full, count the tables."""
    warehouse = Warehouse.fresh(spark)
    try:
        refresh_warehouse(spark, source_dir, warehouse, stop_after=stop_after)
    except RefreshStopped:
        pass
    _run_refresh(spark, source_dir, warehouse)
    return table_row_counts(warehouse)


def _single_load(spark: SparkSession, source_dir: str, job: str, table: str) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    src = Sources(spark, source_dir)
    spec, snap = {
        "load_dim_companies": (DIM_COMPANIES, company_snapshot),
        "load_dim_customers": (DIM_CUSTOMERS, customer_snapshot),
        "load_dim_company_products": (DIM_COMPANY_PRODUCTS, catalogue_snapshot),
    }[job]
    outcome = warehouse.load_dimension(job, spec, snap(src))
    if outcome.status != "Completed":
        raise RuntimeError(outcome.error)
    return warehouse.store.read(table)


def load_dim_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the company dimension, published and read back."""
    return _single_load(spark, source_dir, "load_dim_companies", "dim_companies")


def load_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the customer dimension, published and read back."""
    return _single_load(spark, source_dir, "load_dim_customers", "dim_customers")


def load_dim_company_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the seller-catalogue dimension, published and read back."""
    return _single_load(spark, source_dir, "load_dim_company_products", "dim_company_products")


def load_weblogs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audited load of the parsed web-log table, read back from its published version."""
    warehouse = Warehouse.fresh(spark)
    outcome = warehouse.load_weblogs(Sources(spark, source_dir).weblogs)
    if outcome.status != "Completed":
        raise RuntimeError(outcome.error)
    return warehouse.store.read("dwh_weblogs").select(
        "client_ip", "user_name", "time", "request", "url", "response", "request_size",
        "user_agent", "device", "logs",
    )


def _fact_load(spark: SparkSession, source_dir: str, channel) -> DataFrame:
    """Load the dimensions the fact needs, then the fact; return its resolvable rows.

    When lines are unresolved the load fails and publishes nothing; the
    resolvable rows are still read back from the unpublished candidate,
    which this job therefore keeps.
    """
    warehouse = Warehouse.fresh(spark, keep_failed_candidates=True)
    src = Sources(spark, source_dir)
    buyer = (DIM_COMPANIES, company_snapshot) if channel is B2B else (DIM_CUSTOMERS, customer_snapshot)
    for spec, snap in (buyer, (DIM_COMPANY_PRODUCTS, catalogue_snapshot)):
        outcome = warehouse.load_dimension(f"load_{spec.name}", spec, snap(src))
        if outcome.status != "Completed":
            raise RuntimeError(outcome.error)
    warehouse.load_fact(src, channel)
    cols = ("row_key", "order_id", "order_item_id") + (
        ("company_id", "datetime_of_order", "total_order_value", "supplier_id")
        if channel is B2B else
        ("customer_id", "datetime_of_order", "total_order_value", "company_id")
    ) + ("product_id", "price", "quantity", "total_item_value")
    return warehouse.store.read_candidate(warehouse.last_fact_candidate).select(*cols)


def load_fact_b2b_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """B2B facts: lines with the buyer and product versions valid at order time."""
    return _fact_load(spark, source_dir, B2B)


def load_fact_b2c_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """B2C facts: lines with the customer and product versions valid at order time."""
    return _fact_load(spark, source_dir, B2C)


def staged_extracts(spark: SparkSession, source_dir: str, run: LoadRun | None = None) -> DataFrame:
    """Rows that each load of a refresh read from its staging table, with the refresh's date and user."""
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"), run)
    _run_refresh(spark, source_dir, warehouse)
    counts = [
        warehouse.store.read(staging_table(table)).agg(F.count(F.lit(1)).alias("staged_rows")).select(
            F.lit(staging_table(table)).alias("table_name"), "staged_rows",
            F.lit(warehouse.run.run_date).alias("log_date"), F.lit(warehouse.run.user).alias("run_user"),
        )
        for table in WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def load_facts_inferring_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the facts of both channels in full and return each line's dimension keys.

    Buyers and listings that no dimension knows get placeholder members first,
    so that no sale is missing from the totals while master data is late.
    """
    warehouse, src = Warehouse.fresh(spark), Sources(spark, source_dir)
    outcomes = [
        warehouse.load_dimension(f"load_{spec.name}", spec, snapshot(src))
        for spec, snapshot in (
            (DIM_COMPANIES, company_snapshot), (DIM_CUSTOMERS, customer_snapshot),
            (DIM_COMPANY_PRODUCTS, catalogue_snapshot),
        )
    ]
    known = warehouse.infer_members(src)
    outcomes += [warehouse.load_fact(src, channel, date_undated=True) for channel in CHANNELS]
    if any(o.status != "Completed" for o in outcomes):
        raise RefreshFailed(outcomes)
    facts = []
    for channel in CHANNELS:
        buyer = F.col(channel.buyer_col)
        facts.append(warehouse.store.read(FACT_TABLES[channel.name]).select(
            F.lit(channel.name).alias("channel"), "order_item_id", "order_id", "datetime_of_order",
            buyer.alias("buyer_key"), (buyer > known[BUYER_DIMENSION[channel.name][0].name]).alias("buyer_inferred"),
            F.col("product_id").alias("product_key"),
            (F.col("product_id") > known[DIM_COMPANY_PRODUCTS.name]).alias("product_inferred"), "total_item_value",
        ))
    return reduce(DataFrame.unionByName, facts)


# -- DuckDB SQL stating what the first loads publish ------------------------------------
_SCD_FIRST_LOAD = """DATE '1900-01-01' AS start_date, DATE '9999-12-31' AS end_date, CAST(1 AS TINYINT) AS is_active,
       TIMESTAMP '2023-01-15 00:00:00' AS created_at, 'etl' AS created_by,
       CAST(NULL AS TIMESTAMP) AS updated_at, CAST(NULL AS VARCHAR) AS updated_by"""

DIM_COMPANIES_FIRST_LOAD_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY cuit_number) AS row_key, cuit_number, name, {_SCD_FIRST_LOAD}
FROM companies
"""

DIM_CUSTOMERS_FIRST_LOAD_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY document_id) AS row_key, document_id, full_name, date_of_birth, phone, email,
       address, country, region, city, {_SCD_FIRST_LOAD}
FROM customers
"""


def _catalogue_first_load_sql() -> str:
    from starloom.plans.sales import CATALOGUE_SQL

    return f"""
SELECT ROW_NUMBER() OVER (ORDER BY company_cuit, product_id) AS row_key, company_cuit, product_id, product_name,
       product_category, uom, stock_quantity, price, {_SCD_FIRST_LOAD}
FROM ({CATALOGUE_SQL})
"""


DIM_COMPANY_PRODUCTS_FIRST_LOAD_SQL = _catalogue_first_load_sql()


def _facts_with_inferred_members_sql() -> str:
    from starloom.plans.sales import CATALOGUE_SQL

    return f"""
WITH lines AS (
    SELECT DISTINCT 'b2b' AS channel, order_item_id, order_id, datetime_of_order, o.company_id AS buyer,
           supplier_id AS seller, product_id, CAST(price AS BIGINT) * quantity AS total_item_value
    FROM b2b_order_items JOIN b2b_orders o USING (order_id)
    UNION ALL
    SELECT DISTINCT 'b2c', order_item_id, order_id, datetime_of_order, customer_id, i.company_id, product_id,
           CAST(price AS BIGINT) * quantity
    FROM b2c_order_items i JOIN b2c_orders USING (order_id)
), buyers AS (
    SELECT DISTINCT 'b2b' AS channel, cuit_number AS buyer, false AS inferred FROM companies
    UNION ALL SELECT DISTINCT 'b2c', document_id, false FROM customers
    UNION ALL SELECT DISTINCT channel, buyer, true FROM lines
    WHERE (channel, buyer) NOT IN (SELECT ('b2b', cuit_number) FROM companies UNION ALL SELECT ('b2c', document_id) FROM customers)
), listings AS (
    SELECT company_cuit AS seller, product_id, false AS inferred FROM ({CATALOGUE_SQL})
    UNION ALL SELECT DISTINCT seller, product_id, true FROM lines
    WHERE (seller, product_id) NOT IN (SELECT (company_cuit, product_id) FROM ({CATALOGUE_SQL}))
), buyer_keys AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY channel ORDER BY inferred, buyer) AS buyer_key FROM buyers
), product_keys AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY inferred, seller, product_id) AS product_key FROM listings
)
SELECT channel, order_item_id, order_id, datetime_of_order, buyer_key, b.inferred AS buyer_inferred, product_key,
       p.inferred AS product_inferred, total_item_value
FROM lines JOIN buyer_keys b USING (channel, buyer) JOIN product_keys p USING (seller, product_id)
"""


FACTS_WITH_INFERRED_MEMBERS_SQL = _facts_with_inferred_members_sql()
