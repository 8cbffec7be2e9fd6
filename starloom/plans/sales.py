"""Order and sales jobs over the raw order extracts of both channels.

Every job counts a line delivered more than once a single time, recomputes
line values as price * quantity in 64 bits, and treats (channel, order_id)
as the order identity.  Aggregations are written so that Spark combines
map-side before each shuffle; no job orders a whole table in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.clock import ntz_literal, seconds_between
from starloom.functions.dates import sunday_week, year_month_label
from starloom.operators.catalog import flatten_catalog
from starloom.operators.orders import (
    B2B,
    B2C,
    CHANNELS,
    Channel,
    backfill_order_totals,
    line_value,
    order_lines,
    price_lines,
    tag_channel_lines,
)
from starloom.operators.ranking import attach_total
from starloom.plans.calendar import build_dim_date
from starloom.plans.warehouse import DEFAULT_RUN, first_load_dims, sales_facts, fact_candidates
from starloom.plans.reports import product_popularity, sales_by_month
from starloom.session import new_run_dir
from starloom.sources.tables import Sources


# -- building blocks over the sources --------------------------------------------
def channel_lines(src: Sources, channel: Channel) -> DataFrame:
    """Distinct priced lines joined to their headers, recomputed order total on each."""
    return order_lines(src.table(channel.orders_table), price_lines(src.table(channel.items_table)), channel)


def channel_orders(src: Sources, channel: Channel) -> DataFrame:
    """Order headers with recomputed totals and line counts."""
    return backfill_order_totals(src.table(channel.orders_table), price_lines(src.table(channel.items_table)))


def both_channels_orders(src: Sources) -> DataFrame:
    """Headers of both channels: channel, order_id, buyer_id, time, total, line_count."""
    parts = [
        channel_orders(src, ch).select(
            F.lit(ch.name).alias("channel"), "order_id", F.col(ch.buyer_col).alias("buyer_id"),
            "datetime_of_order", "total_order_value", "line_count",
        )
        for ch in CHANNELS
    ]
    return parts[0].unionByName(parts[1])


# -- jobs ----------------------------------------------------------------------------
def price_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct line of both channels with its value recomputed."""
    src = Sources(spark, source_dir)
    parts = [
        price_lines(src.table(ch.items_table)).select(
            F.lit(ch.name).alias("channel"), "order_item_id", "order_id",
            F.col(ch.seller_col).alias("seller_id"), "product_id", "price", "quantity",
            "total_item_value",
        )
        for ch in CHANNELS
    ]
    return parts[0].unionByName(parts[1])


def backfill_order_totals_job(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Rewrite both channels' order headers with totals summed from their lines.

    The updated headers are written to ``target_dir`` (a fresh folder by
    default) and read back.
    """
    src = Sources(spark, source_dir)
    target = target_dir or new_run_dir(spark, "order-headers")
    both_channels_orders(src).write.mode("errorifexists").partitionBy("channel").parquet(target)
    return spark.read.parquet(target).select(
        "channel", "order_id", "buyer_id", "datetime_of_order", "total_order_value", "line_count"
    )


def order_lines_b2c(spark: SparkSession, source_dir: str) -> DataFrame:
    """B2C lines joined to their headers, recomputed order total on every line."""
    return channel_lines(Sources(spark, source_dir), B2C)


def all_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both channels' lines in one table, buyer and seller key spaces kept apart by channel."""
    src = Sources(spark, source_dir)
    parts = [tag_channel_lines(channel_lines(src, ch), ch) for ch in CHANNELS]
    return parts[0].unionByName(parts[1])


def flatten_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return flatten_catalog(src.company_products, src.products, src.categories)


def order_total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose delivered total disagrees with the sum of their recomputed lines."""
    src = Sources(spark, source_dir)
    parts = []
    for ch in CHANNELS:
        sums = price_lines(src.table(ch.items_table)).groupBy("order_id").agg(
            F.sum("total_item_value").alias("line_sum")
        )
        headers = src.table(ch.orders_table).select(
            "order_id", F.col("total_order_value").alias("delivered_total")
        )
        j = headers.join(sums, "order_id", "inner")
        parts.append(
            j.where(F.col("delivered_total").isNull() | ~F.col("delivered_total").eqNullSafe(F.col("line_sum")))
            .select(
                F.lit(ch.name).alias("channel"), "order_id", "delivered_total", "line_sum",
                (F.col("delivered_total") - F.col("line_sum")).alias("difference"),
            )
        )
    return parts[0].unionByName(parts[1])


def repeated_item_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line ids delivered in more than one item row; whether those rows are identical.

    Identical copies collapse in a first, map-side-combined aggregate over the
    whole row, so a huge group of copies never reaches one task as rows.
    """
    src = Sources(spark, source_dir)
    parts = []
    for ch in CHANNELS:
        items = src.table(ch.items_table)
        variants = items.groupBy(*items.columns).count()
        per_id = variants.groupBy("order_item_id").agg(
            F.sum("count").alias("copies"), F.count(F.lit(1)).alias("variants")
        )
        parts.append(
            per_id.where(F.col("copies") > 1).select(
                F.lit(ch.name).alias("channel"), "order_item_id", "copies",
                (F.col("variants") == 1).alias("identical"),
            )
        )
    return parts[0].unionByName(parts[1])


def monthly_sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel and month: orders, lines, units and sales (each order counted once)."""
    src = Sources(spark, source_dir)
    parts = []
    for ch in CHANNELS:
        lines = channel_lines(src, ch).where(F.col("datetime_of_order").isNotNull())
        per_order = lines.groupBy("order_id").agg(
            F.first(F.trunc(F.to_date("datetime_of_order"), "month")).alias("month"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.first("total_order_value").alias("total"),
        )
        parts.append(
            per_order.groupBy("month").agg(
                F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"),
                F.sum("units").alias("units"), F.sum("total").alias("sales"),
            ).select(F.lit(ch.name).alias("channel"), "month", "orders", "lines", "units", "sales")
        )
    return parts[0].unionByName(parts[1])


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly lines, units and value per product category over both channels."""
    src = Sources(spark, source_dir)
    lines = None
    for ch in CHANNELS:
        part = channel_lines(src, ch).where(F.col("datetime_of_order").isNotNull()).select(
            F.year("datetime_of_order").alias("year"), "product_id", "quantity", "total_item_value"
        )
        lines = part if lines is None else lines.unionByName(part)
    cats = src.products.select("product_id", F.col("product_category").alias("category_id")).join(
        src.categories, "category_id", "inner"
    )
    return lines.join(cats, "product_id", "inner").groupBy("year", "category_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("total_item_value").alias("value"),
    )


def top_sellers_by_revenue(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` sellers with the highest line value over both channels."""
    src = Sources(spark, source_dir)
    lines = None
    for ch in CHANNELS:
        part = price_lines(src.table(ch.items_table)).select(
            F.col(ch.seller_col).alias("seller_id"), "total_item_value"
        )
        lines = part if lines is None else lines.unionByName(part)
    per_seller = lines.groupBy("seller_id").agg(
        F.sum("total_item_value").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    top = per_seller.orderBy(F.desc_nulls_last("revenue"), F.asc("seller_id")).limit(k)
    names = src.companies.select(F.col("cuit_number").alias("seller_id"), "name")
    ranked = top.join(names, "seller_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("revenue"), F.asc("seller_id")))
    )
    return ranked.select(F.col("rank").cast("int"), "seller_id", "name", "revenue", "lines")


def top_b2b_buyers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` business buyers with the highest order value."""
    src = Sources(spark, source_dir)
    orders = channel_orders(src, B2B)
    per_buyer = orders.groupBy("company_id").agg(
        F.sum("total_order_value").alias("value"), F.count(F.lit(1)).alias("orders")
    )
    top = per_buyer.orderBy(F.desc_nulls_last("value"), F.asc("company_id")).limit(k)
    names = src.companies.select(F.col("cuit_number").alias("company_id"), "name")
    ranked = top.join(names, "company_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("value"), F.asc("company_id")))
    )
    return ranked.select(F.col("rank").cast("int"), "company_id", "name", "orders", "value")


def revenue_by_country_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """B2C order value by customer country and region, spelling variants merged."""
    src = Sources(spark, source_dir)
    orders = channel_orders(src, B2C)
    customers = src.customers.select(
        F.col("document_id").alias("customer_id"),
        F.upper(F.trim("country")).alias("country"),
        F.upper(F.trim("region")).alias("region"),
    )
    j = orders.join(customers, "customer_id", "inner")
    return j.groupBy("country", "region").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_order_value").alias("value"),
    )


def customer_purchase_summary(
    spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2023, 1, 1)
) -> DataFrame:
    """Per customer: order count, first and last order, spend, days since the last order."""
    src = Sources(spark, source_dir)
    per_customer = channel_orders(src, B2C).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("datetime_of_order").alias("first_order"),
        F.max("datetime_of_order").alias("last_order"),
        F.sum("total_order_value").alias("spend"),
    )
    customers = src.customers.select(F.col("document_id"))
    j = customers.join(per_customer, customers.document_id == per_customer.customer_id, "left")
    return j.select(
        "document_id",
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        "first_order", "last_order",
        F.coalesce("spend", F.lit(0).cast("bigint")).alias("spend"),
        F.datediff(F.lit(as_of), F.to_date("last_order")).alias("days_since_last"),
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str, horizon: int = 12) -> DataFrame:
    """Share of each first-purchase month's customers who buy in each later month."""
    src = Sources(spark, source_dir)
    months = (
        src.b2c_orders.where(F.col("datetime_of_order").isNotNull())
        .select("customer_id", F.trunc(F.to_date("datetime_of_order"), "month").alias("month"))
        .distinct()
    )
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = months.join(cohorts, "customer_id").withColumn(
        "months_after", F.months_between("month", "cohort").cast("int")
    ).where(F.col("months_after").between(0, horizon))
    buyers = active.groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("buyers"))
    return buyers.join(sizes, "cohort").select(
        "cohort", "months_after", "buyers", "cohort_size",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"),
    )


def stock_value_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings, units in stock and stock value at list price per seller."""
    src = Sources(spark, source_dir)
    per_seller = src.company_products.groupBy("company_cuit").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("stock_quantity").alias("units"),
        F.sum(line_value("stock_quantity", "price")).alias("stock_value"),
    )
    names = src.companies.select(F.col("cuit_number").alias("company_cuit"), "name")
    return per_seller.join(names, "company_cuit", "left").select(
        "company_cuit", "name", "listings", "units", "stock_value"
    )


def late_arriving_orders(spark: SparkSession, source_dir: str, bucket_width: int = 100_000) -> DataFrame:
    """Orders placed before an order with a smaller id, and by how many days.

    The running maximum of order time over the id sequence is computed in two
    levels: orders fall into fixed-width id buckets (at most ``bucket_width``
    orders each, since ids are unique); a small per-bucket summary gives the
    maximum over all earlier buckets, and a window inside each bucket gives
    the rest.  No task ever sees a whole channel.
    """
    src = Sources(spark, source_dir)
    parts = []
    for ch in CHANNELS:
        orders = src.table(ch.orders_table).where(F.col("datetime_of_order").isNotNull()).select(
            "order_id", "datetime_of_order",
            F.floor(F.col("order_id") / bucket_width).alias("bucket"),
        )
        bucket_max = orders.groupBy("bucket").agg(F.max("datetime_of_order").alias("bmax"))
        prior = bucket_max.select(
            "bucket",
            F.max("bmax").over(
                Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
            ).alias("prior_max"),
        )
        within = orders.withColumn(
            "inner_max",
            F.max("datetime_of_order").over(
                Window.partitionBy("bucket").orderBy("order_id").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        j = within.join(prior, "bucket", "left")
        hw = F.greatest("prior_max", "inner_max")
        late = j.withColumn("high_water", hw).where(F.col("datetime_of_order") < F.col("high_water"))
        lag = F.floor(
            seconds_between(F.col("datetime_of_order"), F.col("high_water")) / 86400
        ).cast("int")
        parts.append(late.select(
            F.lit(ch.name).alias("channel"), "order_id", "datetime_of_order", "high_water",
            lag.alias("lag_days"),
        ))
    return parts[0].unionByName(parts[1])


def product_copurchase_pairs(spark: SparkSession, source_dir: str, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` B2C orders.

    A pair can only reach the threshold if each product alone does, so the
    self-join on order_id runs only over products with enough orders.
    """
    src = Sources(spark, source_dir)
    baskets = src.b2c_order_items.select("order_id", "product_id").distinct()
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))
    frequent = support.where(F.col("support") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders
    )
    sa = frequent.select(F.col("product_id").alias("product_a"), F.col("support").alias("support_a"))
    sb = frequent.select(F.col("product_id").alias("product_b"), F.col("support").alias("support_b"))
    return counted.join(sa, "product_a").join(sb, "product_b").select(
        "product_a", "product_b", "orders", "support_a", "support_b"
    )


def weekday_weekend_sales(
    spark: SparkSession, source_dir: str, calendar_end: dt.date = dt.date(2023, 1, 15)
) -> DataFrame:
    """Orders and sales by day type and weekday name, through the calendar dimension."""
    src = Sources(spark, source_dir)
    orders = both_channels_orders(src).where(F.col("datetime_of_order").isNotNull()).withColumn(
        "date", F.to_date("datetime_of_order")
    )
    cal = build_dim_date(spark, end=calendar_end).select("date", "weekend", "day")
    return orders.join(cal, "date", "inner").groupBy("weekend", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_order_value").alias("sales")
    )


def weekly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and sales per Sunday-based week (year label of the order date)."""
    src = Sources(spark, source_dir)
    orders = both_channels_orders(src).where(F.col("datetime_of_order").isNotNull())
    d = F.to_date("datetime_of_order")
    return orders.groupBy(F.date_format(d, "yyyy").alias("year"), sunday_week(d).alias("week_of_year")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_order_value").alias("sales")
    )


# -- reports over the sales facts ------------------------------------------------------
def _facts_both(src: Sources, numbered: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    dims = first_load_dims(src, DEFAULT_RUN, numbered=numbered)
    return sales_facts(src, B2B, dims), sales_facts(src, B2C, dims), dims


def monthly_sales(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    """Monthly sales of one year over both channels' fact lines.

    An order's total is summed once per line, so an order of n lines counts n times.
    """
    b2b, b2c, _ = _facts_both(Sources(spark, source_dir))
    return sales_by_month(b2b, b2c, year, grain="line")


def monthly_sales_by_order(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    """Monthly sales of one year, each (channel, order) counted once."""
    b2b, b2c, _ = _facts_both(Sources(spark, source_dir))
    return sales_by_month(b2b, b2c, year, grain="order")


def popular_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and units per product dimension version over both channels, most bought first.

    Both channels are unioned and aggregated before the single join to the
    dimension, instead of joining the dimension once per channel.
    """
    b2b, b2c, dims = _facts_both(Sources(spark, source_dir), numbered=("dim_company_products",))
    return product_popularity(b2b, b2c, dims["dim_company_products"])


def fact_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """B2C facts star-joined to the product dimension on its surrogate key."""
    src = Sources(spark, source_dir)
    dims = first_load_dims(src, DEFAULT_RUN, numbered=("dim_company_products",))
    facts = sales_facts(src, B2C, dims)
    dim = dims["dim_company_products"].select(
        F.col("row_key").alias("product_row_key"), "company_cuit", "product_name", "product_category"
    )
    return facts.join(dim, facts.product_id == dim.product_row_key, "inner").select(
        "order_item_id", "product_row_key", "company_cuit", "product_name", "product_category",
        "quantity", "total_item_value",
    )


def fact_source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel and order month: source lines, lines the fact load resolves, the rest.

    Lines without a header belong to the month-less row of their channel,
    where ``header_missing`` counts them as well.
    """
    src = Sources(spark, source_dir)
    dims = first_load_dims(src, DEFAULT_RUN, numbered=())
    parts = []
    for ch in CHANNELS:
        buyer = dims["dim_companies" if ch is B2B else "dim_customers"]
        cands = fact_candidates(src, ch, buyer, dims["dim_company_products"]).select(
            F.trunc(F.to_date("datetime_of_order"), "month").alias("order_month"),
            F.col("resolved").cast("int").alias("resolved"),
            F.lit(0).alias("missing"),
        )
        headerless = price_lines(src.table(ch.items_table)).join(
            src.table(ch.orders_table).select("order_id"), "order_id", "left_anti"
        ).select(
            F.lit(None).cast("date").alias("order_month"), F.lit(None).cast("int").alias("resolved"),
            F.lit(1).alias("missing"),
        )
        grouped = cands.unionByName(headerless).groupBy("order_month").agg(
            F.count(F.lit(1)).alias("source_lines"),
            F.coalesce(F.sum("resolved"), F.lit(0)).cast("bigint").alias("fact_lines"),
            F.sum("missing").cast("bigint").alias("header_missing"),
        )
        parts.append(grouped.select(
            F.lit(ch.name).alias("channel"), "order_month", "source_lines", "fact_lines",
            (F.col("source_lines") - F.col("fact_lines")).alias("unresolved_lines"), "header_missing",
        ))
    return parts[0].unionByName(parts[1])


# -- DuckDB SQL stating what the jobs above return ---------------------------
_LINES_CTE = """
WITH b2b_l AS (
  SELECT order_item_id, order_id, supplier_id AS seller_id, product_id, price, quantity,
         CAST(price AS BIGINT) * CAST(quantity AS BIGINT) AS total_item_value
  FROM (SELECT DISTINCT ON (order_item_id) * FROM b2b_order_items)
), b2c_l AS (
  SELECT order_item_id, order_id, company_id AS seller_id, product_id, price, quantity,
         CAST(price AS BIGINT) * CAST(quantity AS BIGINT) AS total_item_value
  FROM (SELECT DISTINCT ON (order_item_id) * FROM b2c_order_items)
), b2b_h AS (
  SELECT o.order_id, o.company_id AS buyer_id, o.datetime_of_order,
         CASE WHEN s.n IS NOT NULL THEN s.line_sum ELSE o.total_order_value END AS total_order_value,
         COALESCE(s.n, 0) AS line_count
  FROM b2b_orders o LEFT JOIN (
    SELECT order_id, CAST(SUM(total_item_value) AS BIGINT) AS line_sum, COUNT(*) AS n FROM b2b_l GROUP BY order_id
  ) s USING (order_id)
), b2c_h AS (
  SELECT o.order_id, o.customer_id AS buyer_id, o.datetime_of_order,
         CASE WHEN s.n IS NOT NULL THEN s.line_sum ELSE o.total_order_value END AS total_order_value,
         COALESCE(s.n, 0) AS line_count
  FROM b2c_orders o LEFT JOIN (
    SELECT order_id, CAST(SUM(total_item_value) AS BIGINT) AS line_sum, COUNT(*) AS n FROM b2c_l GROUP BY order_id
  ) s USING (order_id)
), all_h AS (
  SELECT 'b2b' AS channel, * FROM b2b_h UNION ALL SELECT 'b2c' AS channel, * FROM b2c_h
), all_l AS (
  SELECT 'b2b' AS channel, l.*, h.buyer_id, h.datetime_of_order, h.total_order_value
  FROM b2b_l l JOIN b2b_h h USING (order_id)
  UNION ALL
  SELECT 'b2c' AS channel, l.*, h.buyer_id, h.datetime_of_order, h.total_order_value
  FROM b2c_l l JOIN b2c_h h USING (order_id)
)
"""

PRICED_LINES_SQL = _LINES_CTE + """
SELECT 'b2b' AS channel, order_item_id, order_id, seller_id, product_id, price, quantity, total_item_value FROM b2b_l
UNION ALL
SELECT 'b2c', order_item_id, order_id, seller_id, product_id, price, quantity, total_item_value FROM b2c_l
"""

ORDER_TOTALS_SQL = _LINES_CTE + """
SELECT channel, order_id, buyer_id, datetime_of_order, total_order_value, CAST(line_count AS BIGINT) AS line_count FROM all_h
"""

B2C_ORDER_LINES_SQL = _LINES_CTE + """
SELECT order_item_id, order_id, buyer_id AS customer_id, datetime_of_order, total_order_value,
       seller_id AS company_id, product_id, price, quantity, total_item_value
FROM all_l WHERE channel = 'b2c'
"""

ALL_SALES_LINES_SQL = _LINES_CTE + """
SELECT channel, order_item_id, order_id, buyer_id, seller_id, product_id, datetime_of_order, quantity,
       total_item_value, total_order_value
FROM all_l
"""

CATALOGUE_SQL = """
SELECT cp.company_cuit, cp.product_id, p.product_name, c.category_name AS product_category, cp.uom,
       cp.stock_quantity, cp.price
FROM (SELECT DISTINCT ON (company_cuit, product_id) * FROM company_products) cp
JOIN products p ON p.product_id = cp.product_id
JOIN categories c ON c.category_id = p.product_category
"""

ORDER_TOTAL_MISMATCH_SQL = _LINES_CTE + """
SELECT channel, order_id, delivered_total, line_sum, delivered_total - line_sum AS difference FROM (
  SELECT 'b2b' AS channel, o.order_id, o.total_order_value AS delivered_total, CAST(s.line_sum AS BIGINT) AS line_sum
  FROM b2b_orders o JOIN (SELECT order_id, SUM(total_item_value) AS line_sum FROM b2b_l GROUP BY order_id) s USING (order_id)
  UNION ALL
  SELECT 'b2c', o.order_id, o.total_order_value, CAST(s.line_sum AS BIGINT)
  FROM b2c_orders o JOIN (SELECT order_id, SUM(total_item_value) AS line_sum FROM b2c_l GROUP BY order_id) s USING (order_id)
) WHERE delivered_total IS NULL OR delivered_total IS DISTINCT FROM line_sum
"""

REPEATED_ITEM_ROWS_SQL = """
SELECT 'b2b' AS channel, order_item_id, COUNT(*) AS copies,
       COUNT(DISTINCT (order_id, supplier_id, product_id, price, quantity, total_item_value)) = 1 AS identical
FROM b2b_order_items GROUP BY order_item_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'b2c', order_item_id, COUNT(*),
       COUNT(DISTINCT (order_id, company_id, product_id, price, quantity, total_item_value)) = 1
FROM b2c_order_items GROUP BY order_item_id HAVING COUNT(*) > 1
"""

MONTHLY_SALES_BY_CHANNEL_SQL = _LINES_CTE + """
SELECT channel, month, COUNT(*) AS orders, CAST(SUM(lines) AS BIGINT) AS lines,
       CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(total) AS BIGINT) AS sales
FROM (
  SELECT channel, order_id, CAST(date_trunc('month', datetime_of_order) AS DATE) AS month, COUNT(*) AS lines,
         SUM(quantity) AS units, ANY_VALUE(total_order_value) AS total
  FROM all_l WHERE datetime_of_order IS NOT NULL GROUP BY channel, order_id, 3
) GROUP BY channel, month
"""

SALES_BY_CATEGORY_SQL = _LINES_CTE + """
SELECT CAST(year(l.datetime_of_order) AS INTEGER) AS year, c.category_name, COUNT(*) AS lines,
       CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(SUM(l.total_item_value) AS BIGINT) AS value
FROM all_l l JOIN products p ON p.product_id = l.product_id JOIN categories c ON c.category_id = p.product_category
WHERE l.datetime_of_order IS NOT NULL
GROUP BY 1, 2
"""

TOP_SELLERS_BY_REVENUE_SQL = _LINES_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, seller_id) AS INTEGER) AS rank, seller_id,
       (SELECT name FROM companies WHERE cuit_number = seller_id) AS name, revenue, lines
FROM (
  SELECT seller_id, CAST(SUM(total_item_value) AS BIGINT) AS revenue, COUNT(*) AS lines
  FROM (SELECT seller_id, total_item_value FROM b2b_l UNION ALL SELECT seller_id, total_item_value FROM b2c_l)
  GROUP BY seller_id
) ORDER BY revenue DESC NULLS LAST, seller_id LIMIT 20
"""

TOP_B2B_BUYERS_SQL = _LINES_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY value DESC NULLS LAST, company_id) AS INTEGER) AS rank, company_id,
       (SELECT name FROM companies WHERE cuit_number = company_id) AS name, orders, value
FROM (SELECT buyer_id AS company_id, COUNT(*) AS orders, CAST(SUM(total_order_value) AS BIGINT) AS value
      FROM b2b_h GROUP BY buyer_id)
ORDER BY value DESC NULLS LAST, company_id LIMIT 20
"""

REVENUE_BY_COUNTRY_REGION_SQL = _LINES_CTE + """
SELECT upper(trim(c.country)) AS country, upper(trim(c.region)) AS region, COUNT(DISTINCT h.buyer_id) AS customers,
       COUNT(*) AS orders, CAST(SUM(h.total_order_value) AS BIGINT) AS value
FROM b2c_h h JOIN customers c ON c.document_id = h.buyer_id
GROUP BY 1, 2
"""

CUSTOMER_PURCHASE_SUMMARY_SQL = _LINES_CTE + """
SELECT c.document_id, COALESCE(s.orders, 0) AS orders, s.first_order, s.last_order,
       COALESCE(s.spend, 0) AS spend,
       CAST(date_diff('day', CAST(s.last_order AS DATE), DATE '2023-01-01') AS INTEGER) AS days_since_last
FROM customers c LEFT JOIN (
  SELECT buyer_id, COUNT(*) AS orders, MIN(datetime_of_order) AS first_order, MAX(datetime_of_order) AS last_order,
         CAST(SUM(total_order_value) AS BIGINT) AS spend
  FROM b2c_h GROUP BY buyer_id
) s ON s.buyer_id = c.document_id
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', datetime_of_order) AS DATE) AS month
  FROM b2c_orders WHERE datetime_of_order IS NOT NULL
), c AS (SELECT customer_id, MIN(month) AS cohort FROM m GROUP BY customer_id),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort),
a AS (
  SELECT c.cohort, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS months_after, COUNT(*) AS buyers
  FROM m JOIN c USING (customer_id) GROUP BY 1, 2
)
SELECT a.cohort, a.months_after, a.buyers, s.cohort_size, a.buyers / s.cohort_size AS retention
FROM a JOIN s USING (cohort) WHERE a.months_after BETWEEN 0 AND 12
"""

STOCK_VALUE_BY_SELLER_SQL = """
SELECT cp.company_cuit, (SELECT name FROM companies WHERE cuit_number = cp.company_cuit) AS name,
       COUNT(*) AS listings, CAST(SUM(stock_quantity) AS BIGINT) AS units,
       CAST(SUM(CAST(stock_quantity AS BIGINT) * CAST(price AS BIGINT)) AS BIGINT) AS stock_value
FROM company_products cp GROUP BY cp.company_cuit
"""

LATE_ARRIVING_ORDERS_SQL = """
WITH o AS (
  SELECT 'b2b' AS channel, order_id, datetime_of_order FROM b2b_orders WHERE datetime_of_order IS NOT NULL
  UNION ALL
  SELECT 'b2c', order_id, datetime_of_order FROM b2c_orders WHERE datetime_of_order IS NOT NULL
), w AS (
  SELECT *, MAX(datetime_of_order) OVER (PARTITION BY channel ORDER BY order_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM o
)
SELECT channel, order_id, datetime_of_order, high_water,
       CAST(floor(date_diff('second', datetime_of_order, high_water) / 86400) AS INTEGER) AS lag_days
FROM w WHERE datetime_of_order < high_water
"""

PRODUCT_COPURCHASE_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM b2c_order_items),
s AS (SELECT product_id, COUNT(*) AS support FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders,
       ANY_VALUE(sa.support) AS support_a, ANY_VALUE(sb.support) AS support_b
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN s sa ON sa.product_id = x.product_id JOIN s sb ON sb.product_id = y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""

WEEKDAY_WEEKEND_SALES_SQL = _LINES_CTE + """
SELECT CASE WHEN dayofweek(datetime_of_order) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS weekend,
       strftime(datetime_of_order, '%A') AS day, COUNT(*) AS orders, CAST(SUM(total_order_value) AS BIGINT) AS sales
FROM all_h
WHERE datetime_of_order IS NOT NULL AND CAST(datetime_of_order AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2023-01-15'
GROUP BY 1, 2
"""

WEEKLY_SALES_SQL = _LINES_CTE + """
SELECT strftime(datetime_of_order, '%Y') AS year,
       lpad(CAST(CAST(floor((dayofyear(CAST(datetime_of_order AS DATE) - CAST(dayofweek(datetime_of_order) AS INTEGER)) - 1) / 7) + 1 AS INTEGER) AS VARCHAR), 2, '0') AS week_of_year,
       COUNT(*) AS orders, CAST(SUM(total_order_value) AS BIGINT) AS sales
FROM all_h WHERE datetime_of_order IS NOT NULL GROUP BY 1, 2
"""

# Facts as a first load at 2023-01-15 resolves them: every snapshot key has one
# version valid from 1900-01-01, keyed 1..n in business-key order.
_FACTS_CTE = _LINES_CTE + """
, cat AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY company_cuit, product_id) AS rk FROM (""" + CATALOGUE_SQL + """)
), comp AS (
  SELECT cuit_number, ROW_NUMBER() OVER (ORDER BY cuit_number) AS rk FROM (SELECT DISTINCT cuit_number FROM companies)
), cust AS (
  SELECT document_id, ROW_NUMBER() OVER (ORDER BY document_id) AS rk FROM (SELECT DISTINCT document_id FROM customers)
), f_b2b AS (
  SELECT l.order_item_id AS row_key, l.order_id, l.order_item_id, comp.rk AS company_id, l.datetime_of_order,
         l.total_order_value, l.seller_id AS supplier_id, cat.rk AS product_id, l.price, l.quantity, l.total_item_value
  FROM all_l l JOIN comp ON comp.cuit_number = l.buyer_id
  JOIN cat ON cat.company_cuit = l.seller_id AND cat.product_id = l.product_id
  WHERE l.channel = 'b2b' AND l.datetime_of_order IS NOT NULL
), f_b2c AS (
  SELECT l.order_item_id AS row_key, l.order_id, l.order_item_id, cust.rk AS customer_id, l.datetime_of_order,
         l.total_order_value, l.seller_id AS company_id, cat.rk AS product_id, l.price, l.quantity, l.total_item_value
  FROM all_l l JOIN cust ON cust.document_id = l.buyer_id
  JOIN cat ON cat.company_cuit = l.seller_id AND cat.product_id = l.product_id
  WHERE l.channel = 'b2c' AND l.datetime_of_order IS NOT NULL
)
"""

FACT_B2B_SQL = _FACTS_CTE + "SELECT * FROM f_b2b"
FACT_B2C_SQL = _FACTS_CTE + "SELECT * FROM f_b2c"

FACT_SOURCE_RECONCILIATION_SQL = _FACTS_CTE + """
, source AS (
  SELECT 'b2b' AS channel, order_item_id, order_id, date_trunc('month', datetime_of_order) AS order_month, o.order_id IS NULL AS missing
  FROM b2b_l l LEFT JOIN b2b_orders o USING (order_id)
  UNION ALL
  SELECT 'b2c', order_item_id, order_id, date_trunc('month', datetime_of_order), o.order_id IS NULL
  FROM b2c_l l LEFT JOIN b2c_orders o USING (order_id)
), fact AS (SELECT 'b2b' AS channel, row_key FROM f_b2b UNION ALL SELECT 'b2c', row_key FROM f_b2c)
SELECT s.channel, CAST(order_month AS DATE) AS order_month, COUNT(*) AS source_lines, COUNT(row_key) AS fact_lines,
       COUNT(*) - COUNT(row_key) AS unresolved_lines, COUNT_IF(missing) AS header_missing
FROM source s LEFT JOIN fact f ON f.channel = s.channel AND row_key = order_item_id GROUP BY ALL
"""

MONTHLY_SALES_2021_SQL = _FACTS_CTE + """
SELECT CAST(y AS VARCHAR) || '-' || CAST(m AS VARCHAR) AS year_month, CAST(sales AS BIGINT) AS sales FROM (
  SELECT year(datetime_of_order) AS y, month(datetime_of_order) AS m, SUM(total_order_value) AS sales
  FROM (SELECT datetime_of_order, total_order_value FROM f_b2b UNION ALL SELECT datetime_of_order, total_order_value FROM f_b2c)
  WHERE datetime_of_order >= TIMESTAMP '2021-01-01' AND datetime_of_order < TIMESTAMP '2022-01-01'
  GROUP BY 1, 2
) ORDER BY y, m
"""

MONTHLY_SALES_BY_ORDER_2021_SQL = _FACTS_CTE + """
SELECT CAST(y AS VARCHAR) || '-' || CAST(m AS VARCHAR) AS year_month, CAST(sales AS BIGINT) AS sales FROM (
  SELECT year(datetime_of_order) AS y, month(datetime_of_order) AS m, SUM(total_order_value) AS sales FROM (
    SELECT DISTINCT 'b2b' AS c, order_id, datetime_of_order, total_order_value FROM f_b2b
    UNION ALL
    SELECT DISTINCT 'b2c', order_id, datetime_of_order, total_order_value FROM f_b2c
  ) WHERE datetime_of_order >= TIMESTAMP '2021-01-01' AND datetime_of_order < TIMESTAMP '2022-01-01'
  GROUP BY 1, 2
) ORDER BY y, m
"""

POPULAR_PRODUCTS_SQL = _FACTS_CTE + """
SELECT f.product_id, ANY_VALUE(cat.product_name) AS product_name, COUNT(*) AS number_of_times_purchased,
       CAST(SUM(f.quantity) AS BIGINT) AS quantity
FROM (SELECT product_id, quantity FROM f_b2b UNION ALL SELECT product_id, quantity FROM f_b2c) f
JOIN cat ON cat.rk = f.product_id
GROUP BY f.product_id
ORDER BY number_of_times_purchased DESC, quantity DESC NULLS LAST, product_id
"""

FACT_PRODUCT_LINES_SQL = _FACTS_CTE + """
SELECT f.order_item_id, cat.rk AS product_row_key, cat.company_cuit, cat.product_name, cat.product_category,
       f.quantity, f.total_item_value
FROM f_b2c f JOIN cat ON cat.rk = f.product_id
"""


# -- approximate and model-based reports ---------------------------------------------------
def approx_top_products(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most-ordered (seller, product) pairs with at least 0.5% of all delivered item rows.

    One pass over the lines with map-side combining: the number of distinct
    pairs is bounded by the seller catalogue, so the per-pair counts are
    exact; they meet any error bound an approximate counter would promise.
    """
    src = Sources(spark, source_dir)
    rows = None
    for ch in CHANNELS:
        part = src.table(ch.items_table).select(F.col(ch.seller_col).alias("seller_id"), "product_id")
        rows = part if rows is None else rows.unionByName(part)
    counted = rows.groupBy("seller_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))
    common = attach_total(counted, counted.agg(F.sum("lines").alias("__total"))).where("lines * 200 >= __total")
    return common.drop("__total").orderBy(F.desc("lines"), "seller_id", "product_id").limit(k)


def customer_segments_kmeans(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Four consumer segments by order count and spend (k-means on scaled log features).

    Spark ML's k-means runs distributed over the customer summary; segments
    are renumbered 1..k by ascending mean spend so that labels are stable.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    summary = customer_purchase_summary(spark, source_dir).select("document_id", "orders", "spend")
    feats = summary.withColumns({
        "f_orders": F.log1p(F.col("orders").cast("double")),
        "f_spend": F.log1p(F.greatest(F.col("spend"), F.lit(0)).cast("double")),
    })
    vec = VectorAssembler(inputCols=["f_orders", "f_spend"], outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled).select("document_id", "orders", "spend", "cluster")
    order = assigned.groupBy("cluster").agg(F.avg("spend").alias("mean_spend"))
    ranked = order.withColumn("segment", F.row_number().over(Window.orderBy("mean_spend", "cluster")).cast("int"))
    return assigned.join(F.broadcast(ranked.select("cluster", "segment")), "cluster").select(
        "document_id", "orders", "spend", "segment"
    )


def forecast_monthly_sales(spark: SparkSession, source_dir: str, horizon: int = 3, history: int = 24) -> DataFrame:
    """Next ``horizon`` months of sales per channel from a linear trend.

    The trend is fitted per channel over the last ``history`` months with the
    built-in regression aggregates, so each channel's fit is one grouped
    aggregation, whatever the number of orders.
    """
    monthly = monthly_sales_by_channel(spark, source_dir).select("channel", "month", "sales")
    idx = monthly.withColumn("t", F.months_between("month", F.lit("2000-01-01").cast("date")).cast("int"))
    last = idx.groupBy("channel").agg(F.max("t").alias("t_last"), F.max("month").alias("month_last"))
    recent = idx.join(last, "channel").where(F.col("t") > F.col("t_last") - history)
    fit = recent.groupBy("channel").agg(
        F.regr_slope("sales", "t").alias("slope"), F.regr_intercept("sales", "t").alias("intercept"),
        F.first("t_last").alias("t_last"), F.first("month_last").alias("month_last"),
    )
    ahead = fit.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.select(
        "channel",
        F.add_months("month_last", F.col("h")).alias("month"),
        F.round(F.col("intercept") + F.col("slope") * (F.col("t_last") + F.col("h"))).cast("bigint").alias("forecast_sales"),
        F.col("h").cast("int").alias("months_ahead"),
    )


APPROX_TOP_PRODUCTS_SQL = """
SELECT seller_id, product_id, COUNT(*) AS lines FROM (
  SELECT supplier_id AS seller_id, product_id FROM b2b_order_items
  UNION ALL SELECT company_id, product_id FROM b2c_order_items
) GROUP BY 1, 2
HAVING 200 * COUNT(*) >= (SELECT COUNT(*) FROM b2b_order_items) + (SELECT COUNT(*) FROM b2c_order_items)
ORDER BY lines DESC, seller_id, product_id LIMIT 20
"""


def assign_surrogate_keys(spark: SparkSession, source_dir: str, offset: int = 1000) -> DataFrame:
    """Dense surrogate keys for customers in document_id order, continuing after ``offset``."""
    from starloom.operators.keys import assign_keys

    customers = Sources(spark, source_dir).customers.select("document_id")
    return assign_keys(customers, ["document_id"], offset=offset).select("document_id", "row_key")


SURROGATE_KEYS_SQL = """
SELECT document_id, 1000 + ROW_NUMBER() OVER (ORDER BY document_id) AS row_key FROM customers
"""
