"""What loads leave behind when they are rerun, fail or find no valid row; all rows are made up."""

import datetime as dt
import getpass

import pytest
from compare import compare, duckdb_views
from conftest import write_source_dir
from pyspark.sql import functions as F

from starloom.operators.orders import B2B
from starloom.operators.scd2 import DIM_COMPANIES, DIM_COMPANY_PRODUCTS, DIM_CUSTOMERS, LoadRun
from starloom.operators.validity import history_faults
from starloom.operators.weblogs import parse_lines
from starloom.plans import quality, refresh
from starloom.plans.warehouse import Warehouse, first_load_dims, publish_if_valid, upsert_order_lines
from starloom.session import shared_dir
from starloom.sources.tables import Sources

LINE = '10.0.0.1 {mid} [{time} +0000] "GET / HTTP/1.1" {status} {size} "-" "A/1 (Phone; x)"'


def _line(mid="- ann", time="01/Jan/2021 10:00:00", status="200", size="5"):
    return LINE.format(mid=mid, time=time, status=status, size=size)


def test_log_lines_at_the_edges(spark):
    big = str(2**63 - 1)
    lines = {
        _line(mid="- [bot]"): (True, "[bot]", None),
        _line(time="01/Jan/2021 10:00:60"): (False, None, "time"),
        _line(mid="ident ann"): (False, None, "layout"),
        _line(size=big): (True, "ann", None),
        _line(status="9" * 25): (False, None, "number"),
    }
    got = {r.logs: r for r in parse_lines(spark.createDataFrame([(x,) for x in lines], "logs string")).collect()}
    for line, (valid, user, reason) in lines.items():
        assert (got[line].valid, got[line].reason) == (valid, reason) and (not valid or got[line].user_name == user)
    assert got[_line(size=big)].request_size == 2**63 - 1


def test_rerun_at_the_same_time_inserts_nothing(spark):
    warehouse = Warehouse.fresh(spark)
    rows = spark.createDataFrame([(i, f"c{i}") for i in range(15)], "cuit_number long, name string")
    assert warehouse.load_dimension("load", DIM_COMPANIES, rows).rows_written == 15
    assert warehouse.load_dimension("load", DIM_COMPANIES, rows).rows_written == 0
    changed = rows.withColumn("name", F.when(F.col("cuit_number") < 2, "new").otherwise(F.col("name")))
    assert warehouse.load_dimension("load", DIM_COMPANIES, changed).rows_written == 2
    assert warehouse.store.read("stg_dim_companies").count() == 15
    assert warehouse.store.read("dim_companies").count() == 17


def test_failure_between_steps_is_logged(spark):
    warehouse = Warehouse.fresh(spark)
    outcome = warehouse.load_fact(Sources(spark, write_source_dir(spark, {})), B2B)  # no dimension yet
    assert outcome.status == "Failed" and warehouse.audit.exception_log().count() == 1


@pytest.mark.parametrize("lines, valid", [([_line()], 1), (["broken"], 0), ([], 0)])
def test_log_tables_are_readable_without_rows(spark, lines, valid):
    warehouse = Warehouse.fresh(spark)
    assert warehouse.load_weblogs(spark.createDataFrame([(x,) for x in lines], "logs string")).status == "Completed"
    assert warehouse.store.read("dwh_weblogs").count() == valid
    assert warehouse.store.read("weblog_quarantine").count() == len(lines) - valid


def test_facts_without_a_resolvable_line(spark):
    source = write_source_dir(spark, {
        "b2b_orders": [(1, 7, dt.datetime(2021, 1, 1), None)], "b2b_order_items": [(10, 1, 5, 1, 2, 3, None)],
    })
    warehouse = Warehouse.fresh(spark, keep_failed_candidates=True)
    for spec in (DIM_COMPANIES, DIM_COMPANY_PRODUCTS, DIM_CUSTOMERS):
        fields = ", ".join(f"{c} {spec.types[c]}" for c in spec.business_columns)
        assert warehouse.load_dimension(spec.name, spec, spark.createDataFrame([], fields)).status == "Completed"
    assert warehouse.load_fact(Sources(spark, source), B2B).status == "Failed"
    assert warehouse.store.read_candidate(warehouse.last_fact_candidate).count() == 0


def test_open_readers_see_new_versions(spark):
    writer = Warehouse.fresh(spark)
    reader = Warehouse(spark, writer.root)
    for n in (2, 3):
        assert publish_if_valid(writer, "t", spark.range(n).withColumnRenamed("id", "row_key"))
        assert reader.store.read("t").count() == n


def test_loads_run_now_unless_told_otherwise(spark):
    run = Warehouse(spark, f"{shared_dir(spark)}/unused").run
    assert abs(run.run_ts - dt.datetime.now()) < dt.timedelta(minutes=1) and run.user == getpass.getuser()


def test_history_faults(spark, sf_small, odd_dir):
    day = dt.date
    versions = [(1, day(1900, 1, 1), day(2020, 1, 1)), (1, day(2020, 1, 5), day(9999, 12, 31)),
                (1, day(2021, 1, 1), day(2021, 2, 1)), (2, day(1900, 1, 1), day(2000, 1, 1)),
                (2, day(2000, 1, 1), day(9999, 12, 31)), (3, day(2000, 1, 2), day(2000, 1, 1))]
    df = spark.createDataFrame(versions, "document_id long, start_date date, end_date date")
    assert {tuple(r) for r in history_faults(df, ["document_id"]).collect()} == {
        (1, "gap", day(2020, 1, 1), day(2020, 1, 5)), (1, "overlap", day(2021, 1, 1), day(2021, 2, 1)),
        (3, "gap", day(1900, 1, 1), day(9999, 12, 31)),
    }
    for folder in (sf_small, odd_dir):
        same, why = compare(
            quality.customer_history_faults(spark, folder), duckdb_views(folder), quality.CUSTOMER_HISTORY_FAULTS_SQL
        )
        assert same, why
    faulty = df.withColumn("row_key", F.monotonically_increasing_id())
    assert not publish_if_valid(Warehouse.fresh(spark), "history", faulty, history_of=("document_id",))


def test_an_order_split_over_two_batches_has_one_total(spark):
    lines = [(10, 1, 5, 1, 10, 1, None), (11, 1, 5, 1, 7, 1, None)]
    source = Sources(spark, write_source_dir(spark, {
        "companies": [(5, "S"), (7, "B")], "categories": [(1, "c")], "products": [(1, "p", 1)],
        "company_products": [(5, 1, "u", 1, 1)], "b2b_orders": [(1, 7, dt.datetime(2021, 1, 1), None)],
        "b2b_order_items": lines,
    }))
    warehouse, dims = Warehouse.fresh(spark), first_load_dims(source)
    for item in (10, 11, 11):  # the last batch is delivered twice
        batch = source.b2b_order_items.where(F.col("order_item_id") == item)
        applied = upsert_order_lines(
            warehouse, source.b2b_orders, batch, B2B, dims["dim_companies"], dims["dim_company_products"], f"batch {item}"
        )
    assert not applied
    facts = warehouse.store.read("fact_b2b_sales").collect()
    assert sorted((r.order_item_id, r.total_order_value) for r in facts) == [(10, 17), (11, 17)]


def test_superseded_versions_go_and_the_current_one_stays(spark):
    warehouse = Warehouse.fresh(spark)
    rows = spark.createDataFrame([(i, f"c{i}") for i in range(5)], "cuit_number long, name string")
    for name in ("a", "b", "b"):
        warehouse.load_dimension("load", DIM_COMPANIES, rows.withColumn("name", F.lit(name)))
    before = sorted(warehouse.store.read("dim_companies").collect())
    other = Warehouse(spark, warehouse.root)  # wrote none of these versions, so it removes none
    assert other.drop_superseded("dim_companies") == 0
    assert warehouse.drop_superseded("dim_companies") == 4  # two versions, and two of the staging table
    assert warehouse.drop_superseded("dim_companies") == 0
    assert other.store.stored_versions("dim_companies") == [3]
    assert sorted(other.store.read("dim_companies").collect()) == before and len(before) == 10


def test_erased_customers_keep_their_versions_only(spark):
    fields = ", ".join(f"{c} {DIM_CUSTOMERS.types[c]}" for c in DIM_CUSTOMERS.business_columns)
    # Made-up people; the first two share a phone.
    people = [(i, f"Name {i}", dt.date(1990, 1, i), "555" if i < 3 else None, None, "Road", "X", "Y", "Z") for i in (1, 2, 3)]
    warehouse, snapshot = Warehouse.fresh(spark), spark.createDataFrame(people, fields)
    warehouse.load_dimension("load", DIM_CUSTOMERS, snapshot)
    warehouse.load_dimension("load", DIM_CUSTOMERS, snapshot.withColumn("city", F.lit("New")))
    before = {r.row_key: r for r in warehouse.store.read("dim_customers").collect()}
    keep = spark.createDataFrame([(1,), (1,), (9,)], "document_id long")
    for erased in (2, 0):
        assert warehouse.erase_customers(keep).status == "Completed"
        steps = warehouse.audit.step_log().where("step_name = 'erase customers'").orderBy(F.desc("step_id"))
        assert steps.first().rows_affected == erased
        after = {r.row_key: r for r in warehouse.store.read("dim_customers").collect()}
        assert after.keys() == before.keys()
        for key, old in before.items():
            blank = dict.fromkeys(DIM_CUSTOMERS.business_columns) if old.document_id != 1 else {}
            assert after[key].asDict() == old.asDict() | blank
    for table in ("dim_customers", "stg_dim_customers"):
        assert len(warehouse.store.stored_versions(table)) == 1
    assert [r.document_id for r in warehouse.store.read("stg_dim_customers").collect()] == [1]


def test_extracts_stay_readable_and_are_replaced(spark, odd_dir):
    run = LoadRun(dt.datetime(2024, 5, 6), "ann")
    rows = {r.table_name: r for r in refresh.staged_extracts(spark, odd_dir, run).collect()}
    con = duckdb_views(odd_dir)
    assert len(rows) == 6 and {(r.log_date, r.run_user) for r in rows.values()} == {(dt.date(2024, 5, 6), "ann")}
    assert rows["stg_dwh_weblogs"].staged_rows == con.sql("SELECT count(*) FROM weblogs").fetchall()[0][0]
    for channel in ("b2b", "b2c"):
        lines = f"SELECT count(DISTINCT order_item_id) FROM {channel}_order_items JOIN {channel}_orders USING (order_id)"
        assert rows[f"stg_fact_{channel}_sales"].staged_rows == con.sql(lines).fetchall()[0][0]
