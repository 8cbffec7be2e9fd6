"""Gaps and overlaps in the validity of versioned rows, and their repair."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(9999, 12, 31)


def history_faults(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, every longest run of days that no version covers ('gap') or several do ('overlap').

    A version covers the days from ``start_date`` up to, not including,
    ``end_date``.  Days outside ``FIRST_DAY`` to ``LAST_DAY`` are no gap.
    Versions are first summed up to one row per key and day on which their
    number changes.
    """
    keys = list(keys)
    covering = F.col("end_date") > F.col("start_date")
    changes = F.array(
        F.struct(F.lit(FIRST_DAY).alias("day"), F.lit(0).alias("change")),
        F.struct(F.lit(LAST_DAY).alias("day"), F.lit(0).alias("change")),
        F.struct(F.when(covering, F.col("start_date")).alias("day"), F.lit(1).alias("change")),
        F.struct(F.when(covering, F.col("end_date")).alias("day"), F.lit(-1).alias("change")),
    )
    days = versions.select(*keys, F.inline(changes)).where("day IS NOT NULL").groupBy(*keys, "day").agg(
        F.sum("change").alias("change")
    )
    by_day = Window.partitionBy(*keys).orderBy("day")
    open_versions = F.sum("change").over(by_day)
    inside = (F.col("day") >= F.lit(FIRST_DAY)) & (F.col("day") < F.lit(LAST_DAY))
    issue = F.when(open_versions >= 2, "overlap").when((open_versions == 0) & inside, "gap").otherwise("none")
    runs = (
        days.withColumn("issue", issue)
        .withColumn("before", F.lag("issue", 1, "none").over(by_day))
        .where("issue <> before")
        .withColumn("to_date", F.lead("day").over(by_day))
    )
    return runs.where("issue <> 'none'").select(*keys, "issue", F.col("day").alias("from_date"), "to_date")


def rebuild_history(versions: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Versions with validity derived anew from when each was loaded, one for every day of a key.

    Only the last row loaded on a day counts (``created_at``, then
    ``row_key``), and only if a tracked column differs from the row before it.
    A version is valid from its load day, a key's first one from ``FIRST_DAY``,
    until the next version starts.
    """
    keys, tracked = list(keys), list(tracked)
    last = F.max(F.struct("created_at", "row_key", *tracked)).alias("last")
    daily = versions.groupBy(*keys, F.to_date("created_at").alias("day")).agg(last).select(*keys, "day", "last.*")
    by_day = Window.partitionBy(*keys).orderBy("day")
    values = F.struct(*tracked)
    before = F.lag(values).over(by_day)
    changed = daily.withColumn("changed", before.isNull() | ~values.eqNullSafe(before)).where("changed")
    first, following = F.lag("day").over(by_day).isNull(), F.lead("day").over(by_day)
    return changed.select(
        "row_key", *keys, *tracked,
        F.when(first, F.least("day", F.lit(FIRST_DAY))).otherwise(F.col("day")).alias("start_date"),
        F.coalesce(following, F.lit(LAST_DAY)).alias("end_date"),
        following.isNull().cast("tinyint").alias("is_active"),
        "created_at",
    )
