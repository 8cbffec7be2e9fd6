import datetime as dt
import os

from pyspark.sql import functions as F

from starloom.operators.orders import B2B
from starloom.operators.scd2 import LoadRun
from starloom.plans.refresh import (
    LOAD_ORDER,
    RefreshFailed,
    job_summary,
    refresh_warehouse,
    table_row_counts,
)
from starloom.plans.warehouse import Warehouse
from starloom.sources.tables import Sources


def test_refresh_audits_and_keeps_previous_fact_version(spark, sf_small):
    wh = Warehouse.fresh(spark)
    # An earlier fact version, published before the refresh.
    earlier = spark.createDataFrame([(1,)], "row_key long")
    wh.store.publish("fact_b2b_sales", wh.store.write_candidate("fact_b2b_sales", earlier))
    try:
        refresh_warehouse(spark, sf_small, wh)
        raised = False
    except RefreshFailed as failed:
        raised = True
        outcomes = failed.outcomes
    assert raised
    assert [o.job_name for o in outcomes] == list(LOAD_ORDER)
    summary = {r.job_name: (r.job_order, r.status, r.rows_written) for r in job_summary(wh).collect()}
    assert summary["load_dim_companies"][1] == "Completed"
    assert summary["load_fact_b2b_sales"][1] == "Failed" and summary["load_fact_b2b_sales"][2] is None
    assert wh.store.read("fact_b2b_sales").count() == 1        # previous version still published
    # the failed loads' candidate folders are removed; only the earlier published version stays
    tables = f"{wh.root}/tables"
    assert [f"fact_b2b_sales/{v}" for v in os.listdir(f"{tables}/fact_b2b_sales")] == list(wh.store.current("fact_b2b_sales").folders())
    assert not os.path.exists(f"{tables}/fact_b2c_sales") or not os.listdir(f"{tables}/fact_b2c_sales")
    exc = wh.audit.exception_log().collect()
    assert sorted(r.job_name for r in exc) == ["load_fact_b2b_sales", "load_fact_b2c_sales"]
    assert all(r.error_code and r.error_message and r.step_name == "fill target" for r in exc)
    steps = wh.audit.step_log()
    assert steps.count() == 24
    cleared = {r.job_name: r.rows_affected for r in steps.where("step_name = 'clear target'").collect()}
    assert cleared["load_fact_b2b_sales"] == 0  # its one row is still there
    assert steps.where(F.col("status") == "Failed").where(F.col("rows_affected").isNotNull()).count() == 0
    jobs = wh.audit.job_log().orderBy("job_id").collect()
    assert [r.job_id for r in jobs] == [1, 2, 3, 4, 5, 6]
    assert [r.status for r in jobs][-2:] == ["Failed - Rolling back changes"] * 2


def test_rerun_changes_no_dimension(spark, sf_small):
    wh = Warehouse.fresh(spark)
    for day in (15, 16):
        wh.run = LoadRun(dt.datetime(2023, 1, day))
        try:
            refresh_warehouse(spark, sf_small, wh)
        except RefreshFailed:
            pass
    counts = {r.table_name: r.row_count for r in table_row_counts(wh).collect()}
    src = Sources(spark, sf_small)
    assert counts["dim_companies"] == src.companies.count()
    assert counts["dim_customers"] == src.customers.count()
    latest = {r.job_name: r.latest_job_id for r in wh.audit.latest_runs().collect()}
    assert latest == {name: 7 + i for i, name in enumerate(LOAD_ORDER)}


def test_fact_load_of_fully_resolvable_lines_publishes(spark, sf_small):
    from conftest import write_source_dir

    t = dt.datetime(2021, 1, 1)
    src_dir = write_source_dir(spark, {
        "companies": [(5, "S"), (7, "B")], "categories": [(1, "c")], "products": [(1, "p", 1)],
        "company_products": [(5, 1, "u", 1, 1)],
        "b2b_orders": [(1, 7, t, None)], "b2b_order_items": [(10, 1, 5, 1, 2, 3, None)],
    })
    wh = Warehouse.fresh(spark)
    from starloom.operators.scd2 import DIM_COMPANIES, DIM_COMPANY_PRODUCTS
    from starloom.plans.warehouse import catalogue_snapshot, company_snapshot
    src = Sources(spark, src_dir)
    wh.load_dimension("load_dim_companies", DIM_COMPANIES, company_snapshot(src))
    wh.load_dimension("load_dim_company_products", DIM_COMPANY_PRODUCTS, catalogue_snapshot(src))
    out = wh.load_fact(src, B2B)
    assert out.status == "Completed" and out.rows_written == 1
    fact = wh.store.read("fact_b2b_sales").collect()
    assert [(r.row_key, r.company_id, r.product_id, r.total_item_value, r.order_month) for r in fact] == \
        [(10, 2, 1, 6, 202101)]


def test_reports_over_the_published_warehouse_match_the_source_reports(spark):
    from conftest import write_source_dir
    from starloom.plans import reports, sales, traffic

    t1, t2 = dt.datetime(2021, 2, 3, 4, 5), dt.datetime(2021, 3, 1)
    line = '10.0.0.1 - u [01/Jan/2021 00:00:0{i} +0000] "GET / HTTP/1.1" 200 1 "-" "A/1 ({d}; x)"'
    src_dir = write_source_dir(spark, {
        "companies": [(5, "S"), (7, "B")],
        "customers": [(70, "C", dt.date(1990, 1, 1), None, None, None, None, None, None)],
        "categories": [(1, "c")], "products": [(1, "p", 1), (2, "q", 1)],
        "company_products": [(5, 1, "u", 1, 1), (5, 2, "u", 1, 1)],
        "b2b_orders": [(1, 7, t1, None), (2, 7, t2, None)],
        "b2b_order_items": [(10, 1, 5, 1, 2, 3, None), (11, 1, 5, 2, 1, 1, None), (12, 2, 5, 2, 4, 4, None)],
        "b2c_orders": [(1, 70, t2, None)],
        "b2c_order_items": [(20, 1, 5, 2, 7, 1, None)],
        "weblogs": [(line.format(i=i, d=d),) for i, d in enumerate("abcab")],
    })
    wh = Warehouse.fresh(spark)
    outcomes = refresh_warehouse(spark, src_dir, wh)
    assert all(o.status == "Completed" for o in outcomes)

    def rows(df):
        return [tuple(r) for r in df.collect()]

    assert rows(reports.top_devices(wh)) == rows(traffic.top_devices(spark, src_dir))
    assert rows(reports.popular_products(wh)) == rows(sales.popular_products(spark, src_dir))
    assert rows(reports.monthly_sales(wh)) == rows(sales.monthly_sales(spark, src_dir)) == \
        [("2021-2", 14), ("2021-3", 23)]
    assert rows(reports.monthly_sales(wh, grain="order")) == [("2021-2", 7), ("2021-3", 23)]
