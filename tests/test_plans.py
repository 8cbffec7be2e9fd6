"""Physical-plan checks: built-in expressions only, pushed filters, no nested loops."""

from starloom.operators.lookup import lookup_version
from starloom.plans import sales, traffic
from starloom.plans.warehouse import first_load_dims
from starloom.sources.tables import Sources


# Small tables count as large, so that adaptive execution shows what it does with them.
SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_hot_paths(spark, sf_small):
    for df in (traffic.top_devices(spark, sf_small), sales.monthly_sales(spark, sf_small),
               traffic.sessionize_weblogs(spark, sf_small), sales.late_arriving_orders(spark, sf_small)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_scans_are_pruned_and_filtered(spark, sf_small):
    plan = _plan(sales.monthly_sales(spark, sf_small))
    assert "PushedFilters: [IsNotNull(datetime_of_order), GreaterThanOrEqual(datetime_of_order" in plan
    assert "ReadSchema: struct<logs:string>" in _plan(traffic.top_devices(spark, sf_small))


def test_version_lookup_is_an_equi_join(spark, sf_small):
    src = Sources(spark, sf_small)
    dims = first_load_dims(src)
    facts = src.b2b_orders
    plan = _plan(lookup_version(facts, dims["dim_companies"], ["company_id"], ["cuit_number"],
                                "datetime_of_order", "k"))
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


def test_hot_buyer_is_split_by_adaptive_skew_join(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    settings = SKEW_SETTINGS
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # A third of the facts name one buyer.
        facts = spark.range(0, 60000).select(
            F.col("id").alias("fid"),
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 1000).alias("buyer"),
            F.lit(dt.datetime(2021, 1, 1)).cast("timestamp_ntz").alias("ts"),
        )
        dim = spark.range(0, 1000).select(
            F.col("id").alias("cuit"), (F.col("id") + 1).alias("row_key"),
            F.lit(dt.date(1900, 1, 1)).alias("start_date"), F.lit(dt.date(9999, 12, 31)).alias("end_date"),
        )
        out = lookup_version(facts, dim, ["buyer"], ["cuit"], "ts", "k")
        rows = out.collect()
        assert len(rows) == 60000 and all(r.k == r.buyer + 1 for r in rows)
        assert "skew=true" in _plan(out)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_clock_arithmetic_ignores_the_session_zone(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from starloom.functions.clock import add_seconds, seconds_between, trunc_hour

    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on 2021-03-14 does not exist in New York; as a clock reading it is fine.
        df = spark.createDataFrame([(dt.datetime(2021, 3, 14, 2, 30),)], "t timestamp_ntz")
        r = df.select(trunc_hour(F.col("t")).alias("h"), add_seconds(F.col("t"), -3600).alias("a"),
                      seconds_between(F.lit("2021-03-14 01:30:00").cast("timestamp_ntz"), F.col("t")).alias("d")
                      ).first()
        assert r.h == dt.datetime(2021, 3, 14, 2, 0) and r.a == dt.datetime(2021, 3, 14, 1, 30) and r.d == 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)


def test_order_lines_are_scanned_and_deduplicated_once_and_a_huge_order_is_split(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from starloom.operators.orders import B2C, order_lines, price_lines

    # Made-up orders, one of which holds a third of all lines.
    lines = spark.range(0, 60_000).select(
        F.col("id").alias("order_item_id"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 20_000).alias("order_id"),
        F.lit(5).cast("long").alias("company_id"), F.col("id").alias("product_id"), F.lit(2).alias("price"), F.lit(3).alias("quantity"),
        F.lit(None).cast("long").alias("total_item_value"),
    ).repartition(4)
    orders = spark.range(0, 20_000).select(
        F.col("id").alias("order_id"), F.lit(1).cast("long").alias("customer_id"),
        F.lit(dt.datetime(2021, 1, 1)).cast("timestamp_ntz").alias("datetime_of_order"), F.lit(None).cast("long").alias("total_order_value"),
    )
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    try:
        for k, v in SKEW_SETTINGS.items():
            spark.conf.set(k, v)
        priced = order_lines(orders, price_lines(lines), B2C)
        huge = [r.total_order_value for r in priced.collect() if r.order_id == 7]
        plan = _plan(priced).split("== Initial Plan ==")[0]
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(huge) >= 20_000 and set(huge) == {6 * len(huge)}
    assert "ReusedExchange" in plan and "skew=true" in plan
