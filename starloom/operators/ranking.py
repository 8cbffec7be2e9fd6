"""Top-k helpers that never rank a whole table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    spread_col: str,
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_cols`` order, with a 1-based rank.

    Two stages: rows are first ranked inside (group, hash bucket of
    ``spread_col``) and only each bucket's first ``k`` survive; the final
    ranking runs over at most ``k * buckets`` rows per group.  A group with
    very many rows is thus spread over ``buckets`` tasks.
    """
    bucket = F.pmod(F.hash(F.col(spread_col)), F.lit(buckets))
    staged = df.withColumn("__bucket", bucket)
    w1 = Window.partitionBy(*group_cols, "__bucket").orderBy(*order_cols)
    survivors = staged.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols) if group_cols else Window.orderBy(*order_cols)
    ranked = survivors.withColumn(rank_col, F.row_number().over(w2).cast("int"))
    return ranked.where(F.col(rank_col) <= k).drop("__bucket", "__r")


def attach_total(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of a small result.

    Joined on a constant key with the one-row side broadcast: one row, so
    the output has exactly as many rows as ``df``.
    """
    return df.withColumn("__one", F.lit(1)).join(
        F.broadcast(totals.withColumn("__one", F.lit(1))), "__one"
    ).drop("__one")
