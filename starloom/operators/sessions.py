"""Sessionization of request streams, split by inactivity gaps.

A visitor's requests are cut into sessions where the gap to the previous
request exceeds the limit.  Done naively, a window over each visitor puts a
heavy visitor (a crawler) into one task.  Here requests are first sessionized
inside (visitor, hour) buckets in parallel; the per-bucket sessions, far fewer
than requests, are then stitched across bucket edges: consecutive pieces
merge when the gap between one's end and the next one's start is within the
limit.  Inside a bucket consecutive pieces are already further apart than the
limit, so one rule serves both cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.clock import seconds_between, trunc_hour


def sessionize(
    events: DataFrame,
    visitor_cols: Sequence[str],
    ts_col: str = "time",
    gap_seconds: int = 1800,
    bucket: str = "hour",
) -> DataFrame:
    """One row per session: visitor columns, session_index, session_start, session_end, requests."""
    v = list(visitor_cols)
    if bucket != "hour":
        raise ValueError("sessions are bucketed by hour")
    ev = events.select(*v, F.col(ts_col).alias("__t")).withColumn("__b", trunc_hour(F.col("__t")))
    w = Window.partitionBy(*v, "__b").orderBy("__t")
    gap = seconds_between(F.lag("__t").over(w), F.col("__t"))
    flagged = ev.withColumn("__new", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0))
    pieces = flagged.withColumn(
        "__piece", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).groupBy(*v, "__b", "__piece").agg(
        F.min("__t").alias("__start"), F.max("__t").alias("__end"), F.count(F.lit(1)).alias("__n")
    )
    w2 = Window.partitionBy(*v).orderBy("__start", "__b", "__piece")
    gap2 = seconds_between(F.lag("__end").over(w2), F.col("__start"))
    stitched = pieces.withColumn(
        "__new", F.when(gap2.isNull() | (gap2 > gap_seconds), 1).otherwise(0)
    ).withColumn("session_index", F.sum("__new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return stitched.groupBy(*v, "session_index").agg(
        F.min("__start").alias("session_start"),
        F.max("__end").alias("session_end"),
        F.sum("__n").alias("requests"),
    ).select(*v, F.col("session_index").cast("int"), "session_start", "session_end", "requests")
