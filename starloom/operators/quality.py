"""Integrity constraints of the source database, re-aimed as data-quality reports.

The source rejects a bad row as it is inserted; these checks instead return
the violating rows of whole tables, so a refresh can be gated on them.  Each
check is one scan (plus a shuffle for keys and references) per table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UINT32_LIMIT = 4294967296


def key_text(cols: Sequence[str]) -> Column:
    """A key as text, composite parts joined by '|'; NULL when any part is NULL."""
    parts = [F.col(c).cast("string") for c in cols]
    if len(parts) == 1:
        return parts[0]
    joined = []
    for i, p in enumerate(parts):
        if i:
            joined.append(F.lit("|"))
        joined.append(p)
    return F.concat(*joined)


def check_not_null(df: DataFrame, table: str, required: Sequence[str], row_id: Sequence[str]) -> DataFrame:
    """One row per (row, required column that is NULL)."""
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return df.where(any_null).select(
        F.lit(table).alias("table_name"),
        F.explode(names).alias("column_name"),
        key_text(row_id).alias("row_id"),
    )


def check_primary_key(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, plus all rows with a NULL key part (key_value NULL).

    Rows are grouped by the key's own values; only what is reported becomes text.
    """
    whole = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    counted = df.groupBy(*[F.when(whole, F.col(k)).alias(k) for k in keys]).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col(keys[0]).isNull() | (F.col("occurrences") > 1)).select(
        F.lit(table).alias("table_name"), key_text(keys).alias("key_value"), "occurrences"
    )


def check_unique(df: DataFrame, column: str, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Non-NULL values shared by several rows, compared under ``collation``.

    The reported value is the lowest variant in binary order; repeated NULLs
    are never reported.
    """
    vals = df.where(F.col(column).isNotNull()).select(
        F.col(column).alias("value"), F.collate(F.col(column), collation).alias("__k")
    )
    grouped = vals.groupBy("__k").agg(
        F.min(F.collate(F.col("value"), "UTF8_BINARY")).alias("value"),
        F.count(F.lit(1)).alias("customers"),
    )
    return grouped.where(F.col("customers") > 1).select(
        F.lit(column).alias("column_name"), F.col("value").cast("string"), "customers"
    )


@dataclass(frozen=True)
class Reference:
    child: str
    child_cols: tuple[str, ...]
    parent: str
    parent_cols: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.child}." + "+".join(self.child_cols)


def check_foreign_key(child: DataFrame, parent: DataFrame, ref: Reference, row_id: str) -> DataFrame:
    """Child rows with a non-NULL key that matches no parent row (anti-join)."""
    present = F.lit(True)
    for c in ref.child_cols:
        present = present & F.col(c).isNotNull()
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(ref.parent_cols, ref.child_cols)])
    orphans = child.where(present).join(keys, list(ref.child_cols), "left_anti")
    return orphans.select(
        F.lit(ref.name).alias("reference"),
        F.col(row_id).cast("string").alias("row_id"),
        key_text(ref.child_cols).alias("missing_value"),
    )


@dataclass(frozen=True)
class DomainRule:
    column: str
    kind: str  # 'uint32', 'non_negative' or 'max_length'
    limit: int = 0

    def violated(self) -> Column:
        c = F.col(self.column)
        if self.kind == "uint32":
            return (c < 0) | (c >= UINT32_LIMIT)
        if self.kind == "non_negative":
            return c < 0
        return F.length(c) > self.limit


def check_domain(df: DataFrame, table: str, rules: Sequence[DomainRule], row_id: str) -> DataFrame:
    """One row per (row, column) whose non-NULL value breaks its rule."""
    hit = F.lit(False)
    for r in rules:
        hit = hit | F.coalesce(r.violated(), F.lit(False))
    cells = F.array_compact(F.array(*[
        F.when(F.coalesce(r.violated(), F.lit(False)),
               F.struct(F.lit(r.column).alias("column_name"), F.col(r.column).cast("string").alias("value")))
        for r in rules
    ]))
    return df.where(hit).select(
        F.lit(table).alias("table_name"), F.col(row_id).cast("string").alias("row_id"),
        F.explode(cells).alias("cell"),
    ).select("table_name", "cell.column_name", "row_id", "cell.value")


def count_row_faults(df: DataFrame, table: str, required: Sequence[str], rules: Sequence[DomainRule]) -> DataFrame:
    """``table_name, check_name, violations`` of the 'not_null' and 'domain' checks, both from one scan."""
    def total(faults: Sequence[Column]) -> Column:
        return F.coalesce(F.sum(reduce(Column.__add__, [F.coalesce(f, F.lit(False)).cast("long") for f in faults], F.lit(0))), F.lit(0))

    counts = df.agg(total([F.col(c).isNull() for c in required]).alias("not_null"), total([r.violated() for r in rules]).alias("domain"))
    checks = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("violations")) for c in ("not_null", "domain")])
    return counts.select(F.lit(table).alias("table_name"), F.inline(checks))
