import datetime as dt
import tempfile
import time

from pyspark.sql import functions as F

from starloom.operators.scd2 import DIM_COMPANIES, LoadRun, first_load, replay_snapshots, scd2_merge
from starloom.streaming.weblogs import run_parse_stream

# Made-up dated snapshots of (cuit_number, name); key 3 disappears and comes back,
# key 2 reverts to an earlier name, key 4 arrives late.
SNAPS = {
    dt.date(2021, 1, 1): [(1, "a"), (2, "b"), (3, None)],
    dt.date(2021, 2, 1): [(1, "a"), (2, "c")],
    dt.date(2021, 3, 1): [(1, "a2"), (2, "b"), (3, None), (4, "d")],
    dt.date(2021, 4, 1): [(1, "a2"), (3, "x"), (4, "d")],
}


def _fields(rows):
    return sorted((r.row_key, r.cuit_number, r.name, r.start_date, r.end_date, r.is_active,
                   r.created_at, r.updated_at) for r in rows)


def test_replay_equals_one_merge_per_date(spark):
    dim = None
    for day in sorted(SNAPS):
        run = LoadRun(dt.datetime.combine(day, dt.time()), "etl")
        snap = spark.createDataFrame(SNAPS[day], "cuit_number bigint, name string")
        if dim is None:
            dim = first_load(snap, DIM_COMPANIES, run)
        else:
            dim = scd2_merge(dim, snap, DIM_COMPANIES, run).dimension.checkpoint(eager=True)
    sequential = _fields(dim.collect())
    rows = [(k, n, d) for d, snap in SNAPS.items() for k, n in snap]
    replayed = replay_snapshots(spark.createDataFrame(rows, "cuit_number bigint, name string, d date"),
                                DIM_COMPANIES, "d")
    assert _fields(replayed.collect()) == sequential


def test_log_stream_restart_neither_loses_nor_repeats(spark, sf_small):
    out = tempfile.mkdtemp(prefix="starloom-stream-")
    raw = f"{sf_small}/weblogs.parquet"
    parsed, quarantine = run_parse_stream(spark, raw, out)
    first = spark.read.parquet(parsed).count()
    run_parse_stream(spark, raw, out)  # restart with nothing new
    assert spark.read.parquet(parsed).count() == first
    total = spark.read.parquet(raw).count()
    assert first + spark.read.parquet(quarantine).count() == total
    assert spark.read.parquet(parsed).where(F.col("time").isNull()).count() == 0


def test_fact_stream_waits_for_late_headers_and_drops_redelivered_lines(spark):
    from starloom.schemas import SOURCE_SCHEMAS
    from starloom.streaming.facts import facts_from_matched, matched_lines, run_line_header_join

    root = tempfile.mkdtemp(prefix="starloom-factstream-")
    items, orders, out = f"{root}/items", f"{root}/orders", f"{root}/out"
    t = dt.datetime(2021, 5, 1, 10, 0)

    def matched():
        return matched_lines(spark, run_line_header_join(spark, items, orders, out), orders)

    # Made-up lines: order 1 arrives with its header, order 2's header comes a batch later,
    # line 11 is delivered twice, order 3 never gets a header.
    spark.createDataFrame([(10, 1, 5, 1, 2, 3, None), (11, 2, 5, 1, 4, 1, None), (12, 3, 5, 1, 1, 1, None)],
                          SOURCE_SCHEMAS["b2c_order_items"]).write.parquet(items)
    spark.createDataFrame([(1, 70, t, None)], SOURCE_SCHEMAS["b2c_orders"]).write.parquet(orders)
    assert sorted(r.order_item_id for r in matched().collect()) == [10]
    spark.createDataFrame([(2, 70, t, None)], SOURCE_SCHEMAS["b2c_orders"]).write.mode("append").parquet(orders)
    spark.createDataFrame([(11, 2, 5, 1, 4, 1, None)], SOURCE_SCHEMAS["b2c_order_items"]) \
        .write.mode("append").parquet(items)
    rows = matched()
    assert sorted(r.order_item_id for r in rows.collect()) == [10, 11]
    customers = spark.createDataFrame([(1, 70, dt.date(1900, 1, 1), dt.date(9999, 12, 31))],
                                      "row_key long, document_id long, start_date date, end_date date")
    products = spark.createDataFrame([(9, 5, 1, dt.date(1900, 1, 1), dt.date(9999, 12, 31))],
                                     "row_key long, company_cuit long, product_id long, start_date date, end_date date")
    facts = {r.order_item_id: (r.customer_id, r.product_id, r.total_order_value)
             for r in facts_from_matched(rows, customers, products).collect()}
    assert facts == {10: (1, 9, 6), 11: (1, 9, 4)}


def test_lines_that_waited_too_long_leave_the_stream_and_are_still_matched(spark):
    from starloom.schemas import SOURCE_SCHEMAS
    from starloom.streaming.facts import LINES_SCHEMA, matched_lines, run_line_header_join

    root = tempfile.mkdtemp(prefix="starloom-parked-")
    items, orders, out = f"{root}/items", f"{root}/orders", f"{root}/out"
    day = dt.datetime(2021, 5, 1)
    for turn in range(5):  # the header of each order, made up for the test, arrives two runs after its line
        spark.createDataFrame([(turn, turn, 5, 1, 2, 3, None)], SOURCE_SCHEMAS["b2c_order_items"]).write.mode("append").parquet(items)
        header = [(turn - 2, 70, day, None)] if turn > 1 else []
        spark.createDataFrame(header, SOURCE_SCHEMAS["b2c_orders"]).write.mode("append").parquet(orders)
        lines = run_line_header_join(spark, items, orders, out, wait="1 second")
        time.sleep(1.5)
        got = [r.order_item_id for r in matched_lines(spark, lines, orders).collect()]
        assert set(got) <= set(range(turn - 1)) and len(got) == len(set(got))
    spark.createDataFrame([(99, 99, 5, 1, 2, 3, None)], SOURCE_SCHEMAS["b2c_order_items"]).write.mode("append").parquet(items)
    spark.createDataFrame([(98, 70, day, None)], SOURCE_SCHEMAS["b2c_orders"]).write.mode("append").parquet(orders)
    lines = run_line_header_join(spark, items, orders, out, wait="1 second")
    assert sorted(r.order_item_id for r in matched_lines(spark, lines, orders).collect()) == [0, 1, 2]
    parked = [r.order_item_id for r in spark.read.schema(LINES_SCHEMA).parquet(lines).where("parked").collect()]
    assert {0, 1, 2, 3} <= set(parked) and len(parked) == len(set(parked))  # so they are in the state no more


def test_hourly_stream_final_and_open_hours_cover_the_batch_count(spark, sf_small):
    from starloom.operators.weblogs import valid_parsed
    from starloom.functions.clock import trunc_hour
    from starloom.sources.tables import Sources
    from starloom.streaming.weblogs import current_counts, run_hourly_device_counts

    out = tempfile.mkdtemp(prefix="starloom-hourly-")
    raw = f"{sf_small}/weblogs.parquet"
    final, running = run_hourly_device_counts(spark, raw, out)
    run_hourly_device_counts(spark, raw, out)  # restart: nothing new, nothing repeated
    got = {(r.hour, r.device): r.requests for r in current_counts(spark, final, running).collect()}
    batch = valid_parsed(Sources(spark, sf_small).weblogs).groupBy(trunc_hour(F.col("time")).alias("h"), "device").count()
    assert got == {(r.h, r.device): r["count"] for r in batch.collect()}
    finals = spark.read.parquet(final).collect()
    assert len(finals) == len({(r.hour, r.device) for r in finals})
