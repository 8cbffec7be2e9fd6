"""What sellers and buyers need next: stock that runs out, sales by where customers lived, recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.clock import ntz_literal
from starloom.operators.keys import assign_keys
from starloom.operators.lookup import lookup_in_history
from starloom.operators.matching import best_items
from starloom.operators.orders import B2C, CHANNELS, distinct_lines
from starloom.operators.validity import rebuild_history
from starloom.plans.sales import channel_orders
from starloom.session import stored
from starloom.sources.tables import Sources


def stock_days_left(
    spark: SparkSession, source_dir: str, first_day: dt.date = dt.date(2022, 10, 1), end_day: dt.date = dt.date(2023, 1, 1)
) -> DataFrame:
    """How many days each listing's stock lasts if both channels go on selling as from ``first_day`` to before ``end_day``.

    ``days_left`` is NULL where the stock is unknown or nothing was sold on balance.
    """
    src = Sources(spark, source_dir)
    start, end = (ntz_literal(dt.datetime.combine(day, dt.time())) for day in (first_day, end_day))
    sold = []
    for channel in CHANNELS:
        orders = src.table(channel.orders_table).where((F.col("datetime_of_order") >= start) & (F.col("datetime_of_order") < end))
        lines = src.table(channel.items_table).select("order_item_id", "order_id", channel.seller_col, "product_id", "quantity")
        lines = distinct_lines(lines.join(orders.select("order_id"), "order_id", "left_semi"))
        sold.append(lines.select(F.col(channel.seller_col).alias("company_cuit"), "product_id", "quantity"))
    units = sold[0].unionByName(sold[1]).groupBy("company_cuit", "product_id").agg(F.sum("quantity").alias("units_sold"))
    listed = src.company_products.select("company_cuit", "product_id", "stock_quantity")
    total = F.coalesce("units_sold", F.lit(0).cast("long"))
    days = F.col("stock_quantity") * F.lit(float((end_day - first_day).days)) / F.col("units_sold")
    return listed.join(units, ["company_cuit", "product_id"], "left").withColumn("units_sold", total).withColumn(
        "days_left", F.when(F.col("units_sold") > 0, days)
    )


def sales_by_region_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly consumer sales by the region where each customer lived at the time of the order.

    Spellings that differ in case or outer spaces are one region.  Orders of
    customers without a history are left out.
    """
    versions = spark.read.parquet(f"{source_dir}/customer_versions.parquet")
    history = rebuild_history(versions, ["document_id"], ["phone", "region", "city"])
    orders = channel_orders(Sources(spark, source_dir), B2C).where("datetime_of_order IS NOT NULL")
    placed = lookup_in_history(
        orders, history, ["customer_id"], ["document_id"], "datetime_of_order", "version", carry=[("region", "region")]
    ).where("version IS NOT NULL")
    return placed.groupBy(F.year("datetime_of_order").alias("year"), F.upper(F.trim("region")).alias("region")).agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("orders"),
        F.sum("total_order_value").alias("value"),
    )


# -- recommendations --------------------------------------------------------------------
def recommend_items(
    purchases: DataFrame, customers: DataFrame, user: str, item: list[str], per_customer: int = 10, rank: int = 16, seed: int = 11
) -> DataFrame:
    """``user, rank, *item, score``: items that each customer has not bought and others of similar taste have.

    ``purchases`` holds one row per purchase.  Customers and items get factors by
    alternating least squares on how often who bought what.  Each customer is
    compared only with items that can be among the best (``best_items``).
    Customers without a purchase get the items bought most often, with a NULL
    score; customers who have bought every item get none.
    """
    purchases = purchases.where(" AND ".join(f"{c} IS NOT NULL" for c in (user, *item)))
    bought = stored(purchases.groupBy(user, *item).agg(F.count("*").cast("float").alias("times")), "bought")
    items = stored(assign_keys(bought.groupBy(*item).agg(F.sum("times").alias("sold")), item, key_col="item_key"), "items")
    if items.isEmpty():
        return customers.select(user).limit(0).crossJoin(items.select(*item)).selectExpr(user, "1 AS rank", *item, "CAST(NULL AS float) AS score")
    people = stored(assign_keys(bought.select(user).distinct(), [user], key_col="user_key"), "buyers")
    ratings = bought.join(items, item).join(people, user)
    ratings = stored(ratings.select(F.col("user_key").cast("int"), F.col("item_key").cast("int"), "times"), "ratings")
    model = ALS(
        rank=rank, maxIter=8, implicitPrefs=True, alpha=10.0, regParam=0.1, seed=seed,
        userCol="user_key", itemCol="item_key", ratingCol="times",
    ).fit(ratings)

    best = best_items(model.userFactors, model.itemFactors, ratings, per_customer)
    chosen = best.groupBy("user_key").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("score", (-F.col("item_key")).alias("order"))), False), 1, per_customer)
        .alias("best")
    )
    chosen = chosen.select("user_key", F.posexplode("best").alias("at", "b")).select(
        "user_key", (F.col("at") + 1).alias("rank"), (-F.col("b.order")).alias("item_key"), "b.score"
    )
    known = chosen.join(people.select("user_key", user), "user_key").join(items.select("item_key", *item), "item_key")
    columns = [user, "rank", *item, "score"]

    top = items.orderBy(F.desc("sold"), *item).limit(per_customer).select(*item).collect()
    popular = F.array(*[F.struct(F.lit(n).alias("rank"), *[F.lit(r[c]).alias(c) for c in item]) for n, r in enumerate(top, start=1)])
    new = customers.select(user).distinct().join(people, user, "left_anti").select(user, F.inline(popular))
    return known.select(columns).unionByName(new.withColumn("score", F.lit(None).cast("float")).select(columns))


def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten listings for each consumer that they have not bought yet, learned from all consumers' purchases."""
    src = Sources(spark, source_dir)
    lines = distinct_lines(src.b2c_order_items.select("order_item_id", "order_id", "company_id", "product_id"))
    listed = src.company_products.select(F.col("company_cuit").alias("company_id"), "product_id").distinct()
    purchases = lines.join(src.b2c_orders.select("order_id", "customer_id"), "order_id").join(listed, ["company_id", "product_id"], "left_semi")
    customers = src.customers.select(F.col("document_id").alias("customer_id"))
    purchases = purchases.join(customers.distinct(), "customer_id", "left_semi")
    return recommend_items(purchases, customers, "customer_id", ["company_id", "product_id"])


# -- DuckDB SQL stating what the jobs above return ------------------------------------------
STOCK_DAYS_LEFT_SQL = """
WITH sold AS (
  SELECT supplier_id AS company_cuit, product_id, quantity
  FROM (SELECT DISTINCT ON (order_item_id) * FROM b2b_order_items) JOIN b2b_orders USING (order_id)
  WHERE datetime_of_order >= TIMESTAMP '2022-10-01' AND datetime_of_order < TIMESTAMP '2023-01-01'
  UNION ALL
  SELECT i.company_id, product_id, quantity
  FROM (SELECT DISTINCT ON (order_item_id) * FROM b2c_order_items) i JOIN b2c_orders USING (order_id)
  WHERE datetime_of_order >= TIMESTAMP '2022-10-01' AND datetime_of_order < TIMESTAMP '2023-01-01'
), units AS (SELECT company_cuit, product_id, SUM(quantity) AS units FROM sold GROUP BY ALL)
SELECT company_cuit, product_id, stock_quantity, COALESCE(units, 0) AS units_sold,
       CASE WHEN units > 0 THEN stock_quantity * 92.0::DOUBLE / units END AS days_left
FROM company_products LEFT JOIN units USING (company_cuit, product_id)
"""


def _region_sql() -> str:
    from starloom.plans.quality import REBUILT_CUSTOMER_HISTORY_SQL
    from starloom.plans.sales import ORDER_TOTALS_SQL

    return f"""
WITH history AS ({REBUILT_CUSTOMER_HISTORY_SQL}), totals AS ({ORDER_TOTALS_SQL})
SELECT year(datetime_of_order) AS year, upper(trim(region)) AS region, COUNT(DISTINCT buyer_id) AS customers,
       COUNT(*) AS orders, SUM(total_order_value) AS value
FROM totals JOIN history ON document_id = buyer_id AND start_date <= datetime_of_order AND datetime_of_order < end_date
WHERE channel = 'b2c' GROUP BY ALL
"""


SALES_BY_REGION_AT_ORDER_SQL = _region_sql()
