"""Point-in-time lookup of the dimension version valid at an event time.

Validity is half-open, ``start_date <= t < end_date``, with the dates read as
midnight; that is the same as comparing the event's calendar date.  The join
is an equi-join on the business key with the range as a residual predicate,
so Spark plans a hash or sort-merge join, never a nested loop.  Versions of
one key never overlap, so a fact row matches at most one version.  A hot key
on the fact side is split by adaptive execution's skew-join handling (left
outer join, fact side preserved); a small dimension is broadcast by adaptive
execution once its real size is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lookup_version(
    facts: DataFrame,
    dimension: DataFrame,
    fact_keys: Sequence[str],
    dim_keys: Sequence[str],
    ts_col: str,
    out_col: str,
    carry: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Left join ``facts`` to the version valid at ``facts[ts_col]``.

    Adds ``out_col`` = the version's row_key (NULL when none matches, or the
    time is NULL) and each ``(dim_col, alias)`` of ``carry``.
    """
    prefix = f"__{out_col}_"
    dim = dimension.select(
        *[F.col(k).alias(prefix + k) for k in dim_keys],
        F.col("start_date").alias(prefix + "start"),
        F.col("end_date").alias(prefix + "end"),
        F.col("row_key").alias(out_col),
        *[F.col(c).alias(alias) for c, alias in carry],
    )
    day = F.to_date(F.col(ts_col))
    cond = [F.col(fk) == F.col(prefix + dk) for fk, dk in zip(fact_keys, dim_keys)]
    cond += [day >= F.col(prefix + "start"), day < F.col(prefix + "end")]
    joined = facts.join(dim, cond, "left")
    return joined.drop(*[prefix + k for k in dim_keys], prefix + "start", prefix + "end")


def lookup_in_history(
    facts: DataFrame,
    dimension: DataFrame,
    fact_keys: Sequence[str],
    dim_keys: Sequence[str],
    ts_col: str,
    out_col: str,
    carry: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """``lookup_version`` for keys with very many versions.

    Comparing each fact with all versions of its key grows with their product.
    Here a key's days with facts and its versions are put in order once, and the
    latest version that has started is carried forward to each day.  A key has at
    most one row a day and one a version in this order, however many facts it has.
    The facts then join on key and day.
    """
    keys = [f"__{out_col}_{i}" for i in range(len(dim_keys))]
    day, found = f"__{out_col}_day", f"__{out_col}_version"
    version = F.struct("end_date", F.col("row_key").alias(out_col), *[F.col(c).alias(alias) for c, alias in carry])
    started = dimension.select(*[F.col(d).alias(k) for d, k in zip(dim_keys, keys)], F.col("start_date").alias(day), version.alias(found))
    days = facts.select(*[F.col(f).alias(k) for f, k in zip(fact_keys, keys)], F.to_date(ts_col).alias(day)).distinct()
    asked = days.withColumn("__asked", F.lit(True))
    in_order = Window.partitionBy(*keys).orderBy(day, F.col("__asked").asc_nulls_first())
    latest = F.last(found, ignorenulls=True).over(in_order)
    known = started.unionByName(asked, allowMissingColumns=True).withColumn(found, latest)
    known = known.where(F.col("__asked") & (F.col(day) < F.col(f"{found}.end_date"))).drop("__asked")
    match = [F.col(f) == F.col(k) for f, k in zip(fact_keys, keys)] + [F.to_date(ts_col) == F.col(day)]
    values = [F.col(f"{found}.{c}").alias(c) for c in (out_col, *(alias for _, alias in carry))]
    return facts.join(known, match, "left").select(*[facts[c] for c in facts.columns], *values)
