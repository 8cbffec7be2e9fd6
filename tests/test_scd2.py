import datetime as dt

from pyspark.sql import functions as F

from starloom.operators.lookup import lookup_version
from starloom.operators.scd2 import DIM_COMPANIES, LoadRun
from starloom.plans.warehouse import Warehouse

SNAPSHOTS = [
    (dt.datetime(2021, 1, 10), [(1, "Ash"), (2, "Birch"), (3, None)], 0, 3),
    (dt.datetime(2021, 6, 1), [(1, "Alder"), (3, "Cedar"), (4, "Elm")], 2, 3),
    (dt.datetime(2021, 6, 2), [(1, "Alder"), (3, "Cedar"), (4, "Elm")], 0, 0),
    (dt.datetime(2021, 9, 1), [(1, "Ash"), (3, "Cedar"), (4, "Elm")], 1, 1),
]

EXPECTED = [
    (1, 1, "Ash", dt.date(1900, 1, 1), dt.date(2021, 6, 1), 0),
    (2, 2, "Birch", dt.date(1900, 1, 1), dt.date(9999, 12, 31), 1),
    (3, 3, None, dt.date(1900, 1, 1), dt.date(2021, 6, 1), 0),
    (4, 1, "Alder", dt.date(2021, 6, 1), dt.date(2021, 9, 1), 0),
    (5, 3, "Cedar", dt.date(2021, 6, 1), dt.date(9999, 12, 31), 1),
    (6, 4, "Elm", dt.date(1900, 1, 1), dt.date(9999, 12, 31), 1),
    (7, 1, "Ash", dt.date(2021, 9, 1), dt.date(9999, 12, 31), 1),
]


def _history(spark):
    wh = Warehouse.fresh(spark)
    for when, rows, expired, inserted in SNAPSHOTS:
        wh.run = LoadRun(when, "etl")
        snap = spark.createDataFrame(rows, "cuit_number bigint, name string")
        out = wh.load_dimension("load_dim_companies", DIM_COMPANIES, snap)
        assert out.status == "Completed" and out.rows_written == inserted
    return wh


def test_multi_run_history(spark):
    wh = _history(spark)
    dim = wh.store.read("dim_companies")
    got = sorted(
        (r.row_key, r.cuit_number, r.name, r.start_date, r.end_date, r.is_active) for r in dim.collect()
    )
    assert got == EXPECTED
    steps = wh.audit.step_log().where(F.col("step_name") == "expire changed versions").orderBy("job_id")
    assert [r.rows_affected for r in steps.collect()] == [s[2] for s in SNAPSHOTS]
    # one active version per key, no overlapping validity
    assert dim.where("is_active = 1").groupBy("cuit_number").count().where("count > 1").count() == 0
    a, b = dim.alias("a"), dim.alias("b")
    overlaps = a.join(b, (F.col("a.cuit_number") == F.col("b.cuit_number")) & (F.col("a.row_key") < F.col("b.row_key"))
                      & (F.col("a.start_date") < F.col("b.end_date")) & (F.col("b.start_date") < F.col("a.end_date")))
    assert overlaps.count() == 0


def test_point_in_time_lookup(spark):
    dim = _history(spark).store.read("dim_companies")
    facts = spark.createDataFrame(
        [(1, 1, dt.datetime(2021, 5, 31, 23, 59, 59)), (2, 1, dt.datetime(2021, 6, 1, 0, 0, 0)),
         (3, 4, dt.datetime(2019, 3, 1)), (4, 9, dt.datetime(2021, 1, 1)), (5, 1, None)],
        "id long, company_id long, ts timestamp_ntz",
    )
    got = dict(
        (r.id, r.key) for r in lookup_version(facts, dim, ["company_id"], ["cuit_number"], "ts", "key").collect()
    )
    assert got == {1: 1, 2: 4, 3: 6, 4: None, 5: None}
    plan = lookup_version(facts, dim, ["company_id"], ["cuit_number"], "ts", "key")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_new_product_of_known_seller_loads(spark):
    from starloom.operators.scd2 import DIM_COMPANY_PRODUCTS

    wh = Warehouse.fresh(spark)
    cols = "company_cuit bigint, product_id bigint, product_name string, product_category string, " \
           "uom string, stock_quantity int, price int"
    wh.load_dimension("load_dim_company_products", DIM_COMPANY_PRODUCTS,
                      spark.createDataFrame([(1, 10, "p", "c", "u", 1, 1)], cols))
    wh.run = LoadRun(dt.datetime(2023, 2, 1))
    wh.load_dimension("load_dim_company_products", DIM_COMPANY_PRODUCTS,
                      spark.createDataFrame([(1, 10, "p", "c", "u", 1, 1), (1, 11, "q", "c", "u", 1, 1)], cols))
    dim = {(r.company_cuit, r.product_id): r for r in wh.store.read("dim_company_products").collect()}
    assert dim[(1, 11)].start_date == dt.date(1900, 1, 1) and dim[(1, 11)].row_key == 2
