"""Approximate reports against exact brute force over the odd rows."""

from pyspark.sql import functions as F

from starloom.operators.weblogs import valid_parsed
from starloom.plans import traffic
from starloom.sources.tables import Sources


def test_daily_visitors_within_five_percent(spark, odd_dir):
    v = valid_parsed(Sources(spark, odd_dir).weblogs)
    exact = {r.day: (r.n, r.q) for r in v.groupBy(F.to_date("time").alias("day")).agg(
        F.countDistinct("client_ip").alias("n"), F.count(F.lit(1)).alias("q")).collect()}
    got = {r.day: (r.visitors, r.requests) for r in traffic.approx_distinct_visitors_daily(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for day, (n, q) in exact.items():
        assert got[day][1] == q and abs(got[day][0] - n) <= 0.05 * n


def test_size_quantiles_within_one_percent_of_rank(spark, odd_dir):
    v = valid_parsed(Sources(spark, odd_dir).weblogs).where(F.col("request_size").isNotNull())
    sizes = {}
    for r in v.select("device", "request_size").collect():
        sizes.setdefault(r.device, []).append(r.request_size)
    rows = traffic.approx_request_size_quantiles(spark, odd_dir).collect()
    assert {r.device for r in rows} == set(sizes)
    for r in rows:
        xs = sorted(sizes[r.device])
        n = len(xs)
        assert r.requests == n
        for q, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in xs if x < val)
            upto = sum(1 for x in xs if x <= val)
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def test_segments_cover_every_customer_once(spark, sf_small):
    from starloom.plans import sales

    seg = sales.customer_segments_kmeans(spark, sf_small)
    rows = seg.collect()
    assert len(rows) == Sources(spark, sf_small).customers.count()
    assert len({r.document_id for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= {1, 2, 3, 4}
    # segments are numbered by mean spend
    means = {s: sum(r.spend for r in rows if r.segment == s) / max(1, sum(1 for r in rows if r.segment == s))
             for s in {r.segment for r in rows}}
    ordered = [means[s] for s in sorted(means)]
    assert ordered == sorted(ordered)


def test_forecast_follows_a_linear_history(spark):
    import datetime as dt

    from conftest import write_source_dir
    from starloom.plans import sales

    # Made-up B2B orders whose monthly sales grow by 10 a month.
    orders, items = [], []
    for m in range(12):
        orders.append((m + 1, 7, dt.datetime(2021, 1 + m, 15), None))
        items.append((100 + m, m + 1, 5, 1, 100 + 10 * m, 1, None))
    src = write_source_dir(spark, {"b2b_orders": orders, "b2b_order_items": items})
    got = [(r.channel, r.month, r.forecast_sales) for r in
           sales.forecast_monthly_sales(spark, src).orderBy("month").collect()]
    assert got == [("b2b", dt.date(2022, 1, 1), 220), ("b2b", dt.date(2022, 2, 1), 230),
                   ("b2b", dt.date(2022, 3, 1), 240)]
