"""The calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_parts

CALENDAR_START = dt.date(2000, 1, 1)


def build_dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date | None = None
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (default: today).

    Days come from a distributed ``range``, not from exploding one array, so
    no single row or task holds the whole calendar.
    """
    end = end or dt.date.today()
    days = (end - start).days + 1
    base = spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("d")
    )
    return base.select(*[c.alias(n) for n, c in date_parts(F.col("d")).items()])


def order_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension over every year in which either channel has orders.

    The range (1 January of the first order year to 31 December of the last)
    is one small aggregate over the order headers; the days themselves come
    from a distributed range.
    """
    from starloom.sources.tables import Sources

    src = Sources(spark, source_dir)
    times = src.b2b_orders.select("datetime_of_order").unionByName(src.b2c_orders.select("datetime_of_order"))
    bounds = times.agg(F.min("datetime_of_order").alias("lo"), F.max("datetime_of_order").alias("hi")).first()
    if bounds["lo"] is None:
        return build_dim_date(spark, CALENDAR_START, CALENDAR_START - dt.timedelta(days=1))
    return build_dim_date(spark, dt.date(bounds["lo"].year, 1, 1), dt.date(bounds["hi"].year, 12, 31))


ORDER_CALENDAR_SQL = """
WITH r AS (
  SELECT MIN(datetime_of_order) AS lo, MAX(datetime_of_order) AS hi FROM (
    SELECT datetime_of_order FROM b2b_orders UNION ALL SELECT datetime_of_order FROM b2c_orders)
), d AS (
  SELECT CAST(g.generate_series AS DATE) AS date
  FROM r, generate_series(CAST(make_date(year(r.lo), 1, 1) AS TIMESTAMP), CAST(make_date(year(r.hi), 12, 31) AS TIMESTAMP),
                          INTERVAL 1 DAY) g
)
SELECT date, strftime(date, '%Y') AS year, strftime(date, '%B') AS month, strftime(date, '%m') AS month_of_year,
       strftime(date, '%d') AS day_of_month, strftime(date, '%A') AS day, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS weekend,
       strftime(date, '%j') AS day_of_year,
       lpad(CAST(CAST(floor((dayofyear(date - CAST(dayofweek(date) AS INTEGER)) - 1) / 7) + 1 AS INTEGER) AS VARCHAR), 2, '0') AS week_of_year,
       CAST(quarter(date) AS INTEGER) AS quarter
FROM d
"""
