import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.operators.scd2 import DIM_COMPANIES, LoadRun, first_load, replay_snapshots, scd2_merge

names = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " b", ""]))
snapshot = st.dictionaries(st.integers(1, 6), names, max_size=6)


def _rows(dim):
    return sorted(tuple(r) for r in dim.select(
        "row_key", "cuit_number", "name", "start_date", "end_date", "is_active", "updated_at").collect())


@settings(max_examples=4, deadline=None)
@given(snaps=st.lists(snapshot, min_size=1, max_size=4))
def test_merge_laws(spark, snaps):
    days = [dt.datetime(2021, 1, 1) + dt.timedelta(days=30 * i) for i in range(len(snaps))]
    dim = None
    for day, snap in zip(days, snaps):
        df = spark.createDataFrame(sorted(snap.items()), "cuit_number bigint, name string")
        run = LoadRun(day)
        dim = first_load(df, DIM_COMPANIES, run) if dim is None else \
            scd2_merge(dim, df, DIM_COMPANIES, run).dimension
        dim = dim.checkpoint(eager=True)
    # one active version per key ever seen, and it holds the latest staged value
    seen = {}
    for snap in snaps:
        seen.update(snap)
    active = {r.cuit_number: r.name for r in dim.where("is_active = 1").collect()}
    assert active == seen
    # versions of a key never overlap and leave no gap
    for key in seen:
        spans = sorted((r.start_date, r.end_date) for r in dim.where(F.col("cuit_number") == key).collect())
        for (s1, e1), (s2, e2) in zip(spans, spans[1:]):
            assert e1 == s2
        assert spans[0][0] == dt.date(1900, 1, 1) and spans[-1][1] == dt.date(9999, 12, 31)
    # keys are dense
    keys = sorted(r.row_key for r in dim.collect())
    assert keys == list(range(1, len(keys) + 1))
    # rerunning the last snapshot the next day changes nothing
    again = scd2_merge(dim, spark.createDataFrame(sorted(snaps[-1].items()), "cuit_number bigint, name string"),
                       DIM_COMPANIES, LoadRun(days[-1] + dt.timedelta(days=1))).dimension
    assert _rows(again) == _rows(dim)
    # the one-pass replay builds the same history
    rows = [(k, n, day.date()) for day, snap in zip(days, snaps) for k, n in snap.items()]
    if rows:
        replayed = replay_snapshots(spark.createDataFrame(rows, "cuit_number bigint, name string, d date"),
                                    DIM_COMPANIES, "d")
        assert _rows(replayed) == _rows(dim)
