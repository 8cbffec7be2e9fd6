import datetime as dt

from conftest import write_source_dir
from starloom.plans import sales

T = dt.datetime(2021, 3, 10, 12, 0)


def test_line_values_and_backfill(spark):
    src = write_source_dir(spark, {
        "b2b_orders": [(1, 7, T, 5), (2, 7, T, 99), (3, 7, T, None)],
        "b2b_order_items": [
            (10, 1, 5, 1, 100000, 100000, 1),   # 10^10 needs 64 bits
            (11, 1, 5, 2, None, 3, 7),          # NULL price -> NULL value
            (11, 1, 5, 2, None, 3, 7),          # delivered twice
            (12, 3, 5, 2, None, 1, None),       # order whose only value is NULL
            (13, 8, 5, 2, 1, 1, 1),             # no header
        ],
    })
    lines = {r.order_item_id: r.total_item_value for r in sales.price_order_lines(spark, src).collect()}
    assert lines == {10: 10_000_000_000, 11: None, 12: None, 13: 1}
    heads = {(r.channel, r.order_id): (r.total_order_value, r.line_count)
             for r in sales.backfill_order_totals_job(spark, src).collect()}
    assert heads[("b2b", 1)] == (10_000_000_000, 2)
    assert heads[("b2b", 2)] == (99, 0)         # no lines: delivered total kept
    assert heads[("b2b", 3)] == (None, 1)       # lines but no value: NULL, not the delivered value
    assert ("b2b", 8) not in heads


def test_line_grain_against_order_grain(spark):
    src = write_source_dir(spark, {
        "companies": [(5, "S"), (7, "B")],
        "customers": [(70, "C", dt.date(1990, 1, 1), None, None, None, None, None, None)],
        "categories": [(1, "cat")],
        "products": [(1, "p", 1)],
        "company_products": [(5, 1, "unit", 1, 1)],
        "b2b_orders": [(1, 7, T, None)],
        "b2b_order_items": [(10, 1, 5, 1, 10, 2, None), (11, 1, 5, 1, 5, 4, None)],
        "b2c_orders": [(1, 70, T, None)],
        "b2c_order_items": [(20, 1, 5, 1, 7, 1, None)],
    })
    assert [tuple(r) for r in sales.monthly_sales(spark, src, year=2021).collect()] == [("2021-3", 87)]
    assert [tuple(r) for r in sales.monthly_sales_by_order(spark, src, year=2021).collect()] == [("2021-3", 47)]
    pop = [tuple(r) for r in sales.popular_products(spark, src).collect()]
    assert pop == [(1, "p", 3, 7)]


def test_late_orders_across_buckets(spark):
    orders = [(1, 1, dt.datetime(2021, 1, 5), 1), (2, 1, dt.datetime(2021, 1, 1), 1),
              (3, 1, None, 1), (4, 1, dt.datetime(2021, 1, 7), 1), (5, 1, dt.datetime(2021, 1, 6, 12), 1),
              (6, 1, dt.datetime(2020, 12, 30), 1)]
    src = write_source_dir(spark, {"b2b_orders": orders})
    got = sorted((r.order_id, r.high_water, r.lag_days)
                 for r in sales.late_arriving_orders(spark, src, bucket_width=2).collect())
    assert got == [(2, dt.datetime(2021, 1, 5), 4), (5, dt.datetime(2021, 1, 7), 0),
                   (6, dt.datetime(2021, 1, 7), 8)]


def test_defaults_fill_only_omitted_columns(spark):
    import tempfile

    from starloom.schemas import WAREHOUSE_SCHEMAS
    from starloom.sources.tables import append_rows, create_tables

    root = tempfile.mkdtemp(prefix="starloom-layer-")
    paths = create_tables(spark, root, {"dim_companies": WAREHOUSE_SCHEMAS["dim_companies"]})
    assert spark.read.parquet(paths["dim_companies"]).count() == 0
    rows = spark.createDataFrame([(1, 10, None)], "row_key long, cuit_number long, name string")
    append_rows(rows, paths["dim_companies"], WAREHOUSE_SCHEMAS["dim_companies"],
                {"start_date": dt.date(1900, 1, 1), "end_date": dt.date(9999, 12, 31), "is_active": 1})
    got = spark.read.parquet(paths["dim_companies"]).collect()[0]
    assert got.name is None and got.start_date == dt.date(1900, 1, 1) and got.is_active == 1
    assert got.created_at is None
