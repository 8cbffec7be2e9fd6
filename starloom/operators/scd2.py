"""Type-2 slowly changing dimension merge.

A load compares a full source snapshot with the *active* versions of the
dimension:

* key active and staged with equal tracked columns (null-safe, exact): kept;
* key active and staged with a difference: the active row is expired
  (is_active 0, end_date = load date, updated_at/by stamped) and a new version
  opens on the load date;
* key staged but never seen: its first version opens on 1900-01-01, so that
  orders placed before the first load still resolve;
* key active but missing from the snapshot: stays active.

Expired history passes through untouched.  One full outer join of active
versions against the snapshot classifies every key, so the merge costs one
shuffle of the active rows and the snapshot, whatever the history size.
New versions get surrogate keys continuing after the current maximum, numbered
in business-key order.  Rerunning the same snapshot changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.clock import ntz_literal

from starloom.operators.keys import assign_keys
from starloom.session import stored

FIRST_START = dt.date(1900, 1, 1)
OPEN_END = dt.date(9999, 12, 31)
SCD_COLUMNS = (
    "start_date", "end_date", "is_active", "created_at", "created_by", "updated_at", "updated_by",
)


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension's business key and the columns whose change opens a version."""

    name: str
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    types: dict[str, str] = field(default_factory=dict)

    @property
    def business_columns(self) -> tuple[str, ...]:
        return self.keys + self.tracked

    @property
    def columns(self) -> tuple[str, ...]:
        return ("row_key",) + self.business_columns + SCD_COLUMNS


@dataclass(frozen=True)
class LoadRun:
    """When and by whom a load runs; read once per run and passed down."""

    run_ts: dt.datetime
    user: str = "etl"

    @property
    def run_date(self) -> dt.date:
        return self.run_ts.date()


DIM_COMPANIES = DimensionSpec(
    "dim_companies", ("cuit_number",), ("name",), {"cuit_number": "bigint", "name": "string"},
)
DIM_CUSTOMERS = DimensionSpec(
    "dim_customers",
    ("document_id",),
    ("full_name", "date_of_birth", "phone", "email", "address", "country", "region", "city"),
    {
        "document_id": "bigint", "full_name": "string", "date_of_birth": "date",
        "phone": "string", "email": "string", "address": "string", "country": "string",
        "region": "string", "city": "string",
    },
)
DIM_COMPANY_PRODUCTS = DimensionSpec(
    "dim_company_products",
    ("company_cuit", "product_id"),
    ("product_name", "product_category", "uom", "stock_quantity", "price"),
    {
        "company_cuit": "bigint", "product_id": "bigint", "product_name": "string",
        "product_category": "string", "uom": "string", "stock_quantity": "int", "price": "int",
    },
)


def any_changed(old: str, new: str, columns: Sequence[str]) -> Column:
    """OR of null-safe inequality over the tracked columns (NULL -> value is a change)."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}"))
    return cond


def empty_dimension(spark, spec: DimensionSpec) -> DataFrame:
    """A dimension with no rows, typed like a loaded one."""
    fields = ["row_key bigint"] + [f"{c} {spec.types[c]}" for c in spec.business_columns] + [
        "start_date date", "end_date date", "is_active tinyint", "created_at timestamp_ntz",
        "created_by string", "updated_at timestamp_ntz", "updated_by string",
    ]
    return spark.createDataFrame([], ", ".join(fields))


def _stamp_new(df: DataFrame, start: Column, run: LoadRun) -> DataFrame:
    return df.withColumns({
        "start_date": start,
        "end_date": F.lit(OPEN_END),
        "is_active": F.lit(1).cast("tinyint"),
        "created_at": ntz_literal(run.run_ts),
        "created_by": F.lit(run.user),
        "updated_at": F.lit(None).cast("timestamp_ntz"),
        "updated_by": F.lit(None).cast("string"),
    })


@dataclass
class MergeResult:
    """Next dimension state, the part of it that is new or active, and the pieces a load audits."""

    dimension: DataFrame
    written: DataFrame
    expired: DataFrame
    inserted: DataFrame
    expired_rows: int
    inserted_rows: int


def classify_snapshot(active: DataFrame, staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Full outer join of active versions and the snapshot, one row per key.

    Adds ``change_kind``: 'unchanged', 'changed', 'new' or 'absent'.
    """
    a = active.select(
        *[F.col(c) for c in spec.keys],
        F.struct(*[F.col(c) for c in ("row_key",) + spec.tracked + SCD_COLUMNS]).alias("a"),
    )
    s = staged.select(
        *[F.col(c) for c in spec.keys],
        F.struct(*[F.col(c) for c in spec.tracked]).alias("s"),
    )
    joined = a.join(s, list(spec.keys), "full_outer")
    differs = F.lit(False)
    for c in spec.tracked:
        differs = differs | ~F.col(f"a.{c}").eqNullSafe(F.col(f"s.{c}"))
    kind = (
        F.when(F.col("a").isNull(), F.lit("new"))
        .when(F.col("s").isNull(), F.lit("absent"))
        .when(differs, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.withColumn("change_kind", kind)


def scd2_merge(
    dimension: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    run: LoadRun,
    key_offset: int | None = None,
) -> MergeResult:
    """Apply one full source snapshot to a type-2 dimension.

    ``key_offset`` is the current maximum row_key; it is computed from the
    dimension when not given.
    """
    staged = snapshot.select(*spec.business_columns).dropDuplicates(list(spec.keys))
    active = dimension.where(F.col("is_active") == 1)
    history = dimension.where(F.col("is_active") != 1).select(*spec.columns)
    classified = classify_snapshot(active, staged, spec)

    def version(side: str, change: str, **stamps: Column) -> Column:
        """One version of the key, with values from the active row (a) or the snapshot (s)."""
        values = {c: F.col(c) for c in spec.keys} | {c: F.col(f"{side}.{c}") for c in spec.tracked} | stamps
        types = empty_dimension(dimension.sparkSession, spec).schema
        return F.struct(
            *[values.get(c, F.col(f"a.{c}")).cast(types[c].dataType).alias(c) for c in spec.columns],
            F.lit(change).alias("__change"),
        )

    def opened(start) -> Column:
        return version(
            "s", "opened", row_key=F.lit(None), start_date=F.lit(start), end_date=F.lit(OPEN_END), is_active=F.lit(1),
            created_at=ntz_literal(run.run_ts), created_by=F.lit(run.user), updated_at=F.lit(None), updated_by=F.lit(None),
        )

    expired = version(
        "a", "expired", end_date=F.lit(run.run_date), is_active=F.lit(0),
        updated_at=ntz_literal(run.run_ts), updated_by=F.lit(run.user),
    )
    kind = F.col("change_kind")
    versions = (
        F.when(kind == "changed", F.array(expired, opened(run.run_date)))
        .when(kind == "new", F.array(opened(FIRST_START)))
        .otherwise(F.array(version("a", "kept")))
    )
    # The join runs once; the parts of the next state are read from its result.
    versions = stored(classified.select(F.inline(versions)), "merged-versions")
    counts = dict(versions.groupBy("__change").count().collect())
    if key_offset is None:
        key_offset = dimension.agg(F.max("row_key")).first()[0] or 0
    new = versions.where("__change = 'opened'").select(*spec.columns)
    inserted = assign_keys(new.drop("row_key"), list(spec.keys), offset=key_offset).select(*spec.columns)
    kept = versions.where("__change <> 'opened'").select(*spec.columns)
    written = kept.unionByName(inserted)
    return MergeResult(
        history.unionByName(written), written,
        versions.where("__change = 'expired'").select(*spec.columns), inserted,
        counts.get("expired", 0), counts.get("opened", 0),
    )


def first_load(
    snapshot: DataFrame, spec: DimensionSpec, run: LoadRun, dense_keys: bool = True
) -> DataFrame:
    """Initial load of an empty dimension: every key opens at 1900-01-01, keyed 1..n.

    ``dense_keys=False`` gives unique but not dense keys without any job,
    for readers that only need to know which version matches, not its number.
    """
    staged = snapshot.select(*spec.business_columns).dropDuplicates(list(spec.keys))
    opened = _stamp_new(staged, F.lit(FIRST_START), run)
    if not dense_keys:
        return opened.withColumn("row_key", F.monotonically_increasing_id()).select(*spec.columns)
    return assign_keys(opened, list(spec.keys), offset=0).select(*spec.columns)


def placeholder_members(
    dimension: DataFrame, named: DataFrame, spec: DimensionSpec, run: LoadRun, offset: int
) -> DataFrame:
    """A member for each key of ``named`` that the dimension lacks, valid at all times, with no attributes."""
    missing = named.select(*spec.keys).distinct().join(dimension, list(spec.keys), "left_anti")
    members = missing.select(*spec.keys, *[F.lit(None).cast(spec.types[c]).alias(c) for c in spec.tracked])
    return assign_keys(_stamp_new(members, F.lit(FIRST_START), run), list(spec.keys), offset).select(*spec.columns)


def active_versions(dimension: DataFrame) -> DataFrame:
    """The current version of every key."""
    return dimension.where(F.col("is_active") == 1)


def changed_active_versions(dimension: DataFrame, staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Active versions whose staged row differs in a tracked column (inner join)."""
    a = active_versions(dimension).alias("a")
    s = staged.select(*spec.business_columns).alias("s")
    cond = [F.col(f"a.{k}") == F.col(f"s.{k}") for k in spec.keys]
    return a.join(s, cond, "inner").where(any_changed("a", "s", spec.tracked))


def new_or_changed(dimension: DataFrame, staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Staged rows that are new keys or differ from their active version.

    Adds ``change_kind`` 'new' or 'changed'.
    """
    a = active_versions(dimension).select(
        *spec.keys, F.struct(*spec.tracked).alias("a"), F.lit(True).alias("__has_active")
    )
    s = staged.select(*spec.business_columns)
    j = s.join(a, list(spec.keys), "left")
    differs = F.lit(False)
    for c in spec.tracked:
        differs = differs | ~F.col(f"a.{c}").eqNullSafe(F.col(c))
    kind = F.when(F.col("__has_active").isNull(), F.lit("new")).when(differs, F.lit("changed"))
    return j.withColumn("change_kind", kind).where(F.col("change_kind").isNotNull()).drop(
        "a", "__has_active"
    )


def unseen_keys(dimension: DataFrame, staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Staged rows whose whole key has no active version (anti-join on the full key)."""
    return staged.join(active_versions(dimension).select(*spec.keys), list(spec.keys), "left_anti")


def reverted_to_history(dimension: DataFrame, staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Staged rows that differ from some expired version of their key.

    Each tracked value of the expired version is compared as text after
    turning NULL into '' (the operational database's history comparison);
    a NULL staged value never qualifies.  Semi-join: each staged row at most once.
    """
    expired = dimension.where(F.col("is_active") == 0).alias("h")
    s = staged.alias("s")
    cond = [F.col(f"s.{k}") == F.col(f"h.{k}") for k in spec.keys]
    differs = F.lit(False)
    for c in spec.tracked:
        differs = differs | (
            F.col(f"s.{c}").cast("string") != F.coalesce(F.col(f"h.{c}").cast("string"), F.lit(""))
        )
    return s.join(expired, [*cond, differs], "left_semi")


def replay_snapshots(snapshots: DataFrame, spec: DimensionSpec, date_col: str, user: str = "etl") -> DataFrame:
    """The history a series of dated snapshots builds, one merge per date, computed at once.

    ``snapshots`` holds the business columns plus ``date_col`` (the load
    date of the snapshot each row belongs to; a key appears at most once per
    date).  Applying the merges in date order opens a version whenever a
    key's tracked values differ from its previous appearance; keys absent
    from a snapshot stay active.  The same history is derived here in one
    pass: windows per key, ordered by load date, find where values change.
    Each key holds at most one row per date, so no window grows with the
    data beyond the number of dates.  Surrogate keys follow the sequential
    numbering: by load date, then business key.
    """
    keys = list(spec.keys)
    wv = Window.partitionBy(*keys).orderBy("__load")
    previous = F.struct(*[F.lag(c).over(wv) for c in spec.tracked])
    current = F.struct(*[F.col(c) for c in spec.tracked])
    opened = (
        snapshots.select(*spec.business_columns, F.col(date_col).cast("date").alias("__load"))
        .withColumn("__opens", (F.row_number().over(wv) == 1) | ~previous.eqNullSafe(current))
        .where("__opens")
    )
    versions = opened.withColumns({
        "__next": F.lead("__load").over(wv),
        "__first": F.row_number().over(wv) == 1,
    })
    stamped = versions.select(
        *spec.business_columns, "__load",
        F.when(F.col("__first"), F.lit(FIRST_START)).otherwise(F.col("__load")).alias("start_date"),
        F.coalesce(F.col("__next"), F.lit(OPEN_END)).alias("end_date"),
        F.when(F.col("__next").isNull(), 1).otherwise(0).cast("tinyint").alias("is_active"),
        F.col("__load").cast("timestamp_ntz").alias("created_at"),
        F.lit(user).alias("created_by"),
        F.col("__next").cast("timestamp_ntz").alias("updated_at"),
        F.when(F.col("__next").isNotNull(), F.lit(user)).alias("updated_by"),
    )
    return assign_keys(stamped, ["__load", *keys]).select(*spec.columns)
