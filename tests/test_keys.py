from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.operators.keys import assign_keys


@settings(max_examples=5, deadline=None)
@given(keys=st.lists(st.integers(-10**12, 10**12), min_size=0, max_size=60, unique=True),
       parts=st.integers(1, 7), offset=st.integers(0, 1000))
def test_keys_are_dense_rank_whatever_the_partitioning(spark, keys, parts, offset):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = {r.k: r.row_key for r in assign_keys(df, ["k"], offset=offset, partitions=parts).collect()}
    assert got == {k: offset + i + 1 for i, k in enumerate(sorted(keys))}
