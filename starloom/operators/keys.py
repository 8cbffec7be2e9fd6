"""Dense, repeatable surrogate keys without a single-task global window.

``row_number() over (order by key)`` would pull every row into one task.
Instead the rows are range-partitioned on the business key and sorted within
each partition, so partition i holds a contiguous key range.  Within a
partition, ``monotonically_increasing_id`` counts rows in sorted order; the
number of rows per partition (one small row each) gives each partition its
starting offset.  The range bounds come from sampling, so the partitioned rows
are written once to the shared folder: the counting job and the final
projection then see the very same partitions, also after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import stored

_PART = "__key_part"
_LOCAL = "__key_local"


def assign_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    offset: int = 0,
    key_col: str = "row_key",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = offset + 1-based rank in ``order_by`` order.

    Keys are dense and unique.  For a unique ``order_by`` key they do not
    depend on partitioning, file order or cluster size.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mid = F.monotonically_increasing_id()
    ranged = stored(
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_PART, F.shiftright(mid, 33))
        .withColumn(_LOCAL, mid - F.shiftleft(F.shiftright(mid, 33), 33)),
        "ranked-rows",
    )
    # One row per non-empty partition: bounded by the partition count.
    counts = dict(ranged.groupBy(_PART).count().collect())
    starts = [0, *accumulate(counts.get(i, 0) for i in range(max(counts, default=0)))]
    keyed = ranged.withColumn(
        key_col, (F.get(F.lit(starts), F.col(_PART).cast("int")) + F.col(_LOCAL) + F.lit(offset + 1)).cast("bigint")
    )
    return keyed.drop(_PART, _LOCAL)
