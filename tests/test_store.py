"""Versions that share data, writers that meet, and what loads rewrite; all rows are made up."""

import datetime as dt
import glob

import pytest
from conftest import write_source_dir
from pyspark.sql import functions as F

from starloom.operators.orders import B2B, B2C
from starloom.operators.scd2 import DIM_COMPANIES, DIM_COMPANY_PRODUCTS, DIM_CUSTOMERS, LoadRun
from starloom.plans import reports
from starloom.plans.warehouse import (
    Warehouse,
    catalogue_snapshot,
    company_snapshot,
    customer_snapshot,
    upsert_facts,
)
from starloom.session import shared_dir
from starloom.sources.records import RecordFolder
from starloom.sources.tables import Sources

FACT = "order_item_id long, datetime_of_order timestamp_ntz, total_order_value long"


def _facts(spark, *rows):
    """Facts from (id, month of 2021 or None, value)."""
    return spark.createDataFrame([(i, m and dt.datetime(2021, m, 5), v) for i, m, v in rows], FACT)


def _rows(df):
    return sorted((r.order_item_id, r.datetime_of_order and r.datetime_of_order.month, r.total_order_value) for r in df.collect())


def test_a_number_is_given_once(spark):
    folder = RecordFolder(spark, f"{shared_dir(spark)}/records-{dt.datetime.now().timestamp()}")
    other = RecordFolder(spark, folder.path)
    assert folder.last() == 0 and folder.rows("n int").count() == 0
    assert folder.append(lambda n: {"n": n}) == 1 and not other.add(1, {"n": 7}) and other.append(lambda n: {"n": n}) == 2
    folder.attach(1, [{"n": 10}, {"n": 11}])
    assert sorted(r.n for r in folder.rows("n int").collect()) == [1, 2, 10, 11] and folder.numbers() == [1, 2]


def test_a_batch_of_one_month_leaves_the_other_files_alone(spark):
    warehouse = Warehouse.fresh(spark)
    upsert_facts(warehouse, B2B, _facts(spark, (1, 1, 10), (2, 2, 20), (3, 3, 30), (4, None, 40)), "first")
    before = warehouse.store.current("fact_b2b_sales")
    upsert_facts(warehouse, B2B, _facts(spark, (2, 2, 21), (5, 2, 50), (5, 2, 50)), "second")
    after = warehouse.store.current("fact_b2b_sales")
    changed = {part for part in after.loads if after.loads[part] != before.loads.get(part)}
    assert changed == {"order_month=202102"} and after.rows["order_month=202102"] == 2
    expected = [(1, 1, 10), (2, 2, 21), (3, 3, 30), (4, None, 40), (5, 2, 50)]
    assert _rows(warehouse.store.read("fact_b2b_sales")) == expected
    assert upsert_facts(warehouse, B2B, _facts(spark, (1, 1, 99)), "second").rows_written == 0  # a batch is applied once
    upsert_facts(warehouse, B2B, _facts(spark, (1, 3, 11), (4, 1, 41)), "moved")  # lines whose order time was corrected
    assert _rows(warehouse.store.read("fact_b2b_sales")) == [(1, 3, 11), (2, 2, 21), (3, 3, 30), (4, 1, 41), (5, 2, 50)]


def test_two_writers_lose_nothing(spark):
    one = Warehouse.fresh(spark)
    two, jobs = Warehouse(spark, one.root), []
    for turn in range(3):
        base = one.store.current("fact_b2b_sales")
        for writer, number in ((one, 2 * turn), (two, 2 * turn + 1)):
            jobs.append(upsert_facts(writer, B2B, _facts(spark, (number, 1, number)), f"batch {number}", base).job_id)
    assert _rows(one.store.read("fact_b2b_sales")) == [(n, 1, n) for n in range(6)]
    assert len(set(jobs)) == 6 and {r.job_id for r in two.audit.job_log().where("status = 'Completed'").collect()} == set(jobs)


def test_restating_a_month_replaces_only_its_rows(spark):
    warehouse = Warehouse.fresh(spark)
    upsert_facts(warehouse, B2C, _facts(spark, (1, 1, 10), (2, 2, 20), (3, 2, 30), (4, 3, 40)), "first")
    before = warehouse.store.current("fact_b2c_sales")
    for _ in range(2):
        outcome = warehouse.restate_month(B2C, 202102, _facts(spark, (3, 2, 31), (9, 2, 90), (1, 1, 99), (10, None, 5)))
        assert (outcome.status, outcome.rows_written) == ("Completed", 2)
        assert _rows(warehouse.store.read("fact_b2c_sales")) == [(1, 1, 10), (3, 2, 31), (4, 3, 40), (9, 2, 90)]
    after = warehouse.store.current("fact_b2c_sales")
    assert all(after.loads[part] == before.loads[part] for part in ("order_month=202101", "order_month=202103"))
    assert [r.rows_affected for r in warehouse.audit.step_log().where("step_index = 2").orderBy("step_id").collect()][-2:] == [2, 2]
    warehouse.restate_month(B2C, 202102, _facts(spark))
    assert _rows(warehouse.store.read("fact_b2c_sales")) == [(1, 1, 10), (4, 3, 40)]


def test_a_load_writes_active_and_newly_expired_versions_only(spark):
    warehouse = Warehouse.fresh(spark)
    rows = spark.createDataFrame([(i, f"c{i}") for i in range(6)], "cuit_number long, name string")
    for day, renamed in enumerate((0, 2, 3), start=1):
        warehouse.run = LoadRun(dt.datetime(2024, 1, day))
        name = F.when(F.col("cuit_number") < renamed, F.concat("name", F.lit(f" {day}"))).otherwise(F.col("name"))
        warehouse.load_dimension("load", DIM_COMPANIES, rows.withColumn("name", name))
    first, second, third = (warehouse.store._version("dim_companies", n) for n in (1, 2, 3))
    closed, active = "is_active=0", "is_active=1"
    assert closed not in first.loads and third.loads[closed][:1] == second.loads[closed] and len(third.loads[closed]) == 2
    assert [v.rows for v in (second, third)] == [{active: 6, closed: 2}, {active: 6, closed: 5}]
    history = warehouse.store.read("dim_companies")
    assert history.columns == list(DIM_COMPANIES.columns) and dict(history.dtypes)["is_active"] == "tinyint"
    assert sorted((r.cuit_number, r.name) for r in history.where("is_active = 0").collect()) == [
        (0, "c0"), (0, "c0 2"), (1, "c1"), (1, "c1 2"), (2, "c2")
    ]
    plan = history.where("is_active = 1")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(is_active" in plan


def test_monthly_sales_read_only_the_files_of_their_year(spark):
    warehouse = Warehouse.fresh(spark)
    old = _facts(spark, (7, 1, 70)).withColumn("datetime_of_order", F.lit(dt.datetime(2019, 1, 1)).cast("timestamp_ntz"))
    for channel in (B2B, B2C):
        upsert_facts(warehouse, channel, _facts(spark, (1, 1, 10), (2, 2, 20)).unionByName(old), "first")
    report = reports.monthly_sales(warehouse, 2021)
    assert [tuple(r) for r in report.collect()] == [("2021-1", 20), ("2021-2", 40)]
    assert report._jdf.queryExecution().executedPlan().toString().count("order_month") > 0


@pytest.fixture(scope="module")
def shop(spark):
    """A source with three customers, made up for the test, who each bought one thing."""
    day = dt.datetime(2021, 1, 1)
    people = [(i, f"Name{i} Surname{i}", dt.date(1990, 1, 1), "555", f"mail{i}@x.example", "Road", "X", "Y", "Z") for i in (71, 72, 73)]
    return Sources(spark, write_source_dir(spark, {
        "companies": [(5, "S"), (7, "B")], "customers": people, "categories": [(1, "c")], "products": [(1, "p", 1)],
        "company_products": [(5, 1, "u", 1, 1)], "b2c_orders": [(i - 70, i, day, None) for i in (71, 72, 73)],
        "b2c_order_items": [(10 * i, i - 70, 5, 1, 2, 3, None) for i in (71, 72, 73)],
    }))


def test_sales_load_again_after_an_erasure_and_no_name_is_left(spark, shop):
    warehouse = Warehouse.fresh(spark)
    loads = [(DIM_COMPANIES, company_snapshot), (DIM_CUSTOMERS, customer_snapshot), (DIM_COMPANY_PRODUCTS, catalogue_snapshot)]
    for spec, snapshot in loads:
        assert warehouse.load_dimension(spec.name, spec, snapshot(shop)).status == "Completed"
    assert warehouse.load_fact(shop, B2C).status == "Completed"
    facts = sorted(map(tuple, warehouse.store.read("fact_b2c_sales").collect()))
    known = set(glob.glob(f"{shared_dir(spark)}/**/*.parquet", recursive=True))
    assert warehouse.erase_customers(spark.createDataFrame([(71,)], "document_id long")).status == "Completed"
    erased = sorted(warehouse.store.read("dim_customers").collect())
    for _ in range(2):
        assert warehouse.load_dimension("again", DIM_CUSTOMERS, customer_snapshot(shop)).rows_written == 0
        assert sorted(warehouse.store.read("dim_customers").collect()) == erased and len(erased) == 3
        assert warehouse.load_fact(shop, B2C).status == "Completed"
        assert sorted(map(tuple, warehouse.store.read("fact_b2c_sales").collect())) == facts
        assert set(warehouse.infer_members(shop)) and sorted(warehouse.store.read("dim_customers").collect()) == erased
    files = set(glob.glob(f"{shared_dir(spark)}/**/*.parquet", recursive=True)) - known
    files |= set(glob.glob(f"{warehouse.root}/**/*.parquet", recursive=True))
    for file in files:  # all columns of all files, so that compression hides nothing
        text = str(spark.read.parquet(file).collect())
        assert not any(value in text for value in ("Surname72", "mail73", "=72,", "=73,")), file
