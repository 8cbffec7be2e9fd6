"""Shards that keep rows with similar metadata together, by a Hilbert curve.

Several columns are quantised to cells that hold about equally many rows, the
cells are numbered along a Hilbert curve, and the sorted rows are cut into
runs of equal length.  Each shard then covers a small range of every one of
these columns, so a filter on any of them can skip most files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import assign_keys

BITS = 4


def _text_cuts(df: DataFrame, column: str, cells: int) -> list[str]:
    """Strings that cut the column into runs of about equally many rows.

    Rows are counted by value first, so that a frequent value is one row; Spark then
    deals the values out by range, and whole ranges are put together.
    """
    values = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    ranges = values.repartitionByRange(16 * cells, column).groupBy(F.spark_partition_id()).agg(F.min(column), F.sum("n")).collect()
    lowest = sorted((low, n) for _, low, n in ranges)
    before, total = accumulate((n for _, n in lowest), initial=0), sum(n for _, n in lowest)
    places = [(low, rows * cells // total) for (low, _), rows in zip(lowest, before)]
    return [low for (low, cell), (_, last) in zip(places[1:], places) if cell > last]


def _cell(value: Column, cuts: list, from_cut: bool) -> Column:
    """How many cuts lie below the value, or at it with ``from_cut``; NULL is in the first cell."""
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= value if from_cut else c < value))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def hilbert_index(cells: Sequence[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell with ``bits`` bits an axis."""
    n = len(cells)
    down = range(bits - 1, -1, -1)

    def unfold(x: Column, q: int, i: int) -> Column:
        """Undo one reflection, or exchange of axis i with the first, in the bits below q."""
        own, first = x[i], x[0]
        swap = own.bitwiseXOR(first).bitwiseAND(F.lit(q - 1))
        hit = own.bitwiseAND(F.lit(q)) > 0
        new = [x[k] for k in range(n)]
        if i:
            new[i] = F.when(hit, own).otherwise(own.bitwiseXOR(swap))
            new[0] = first.bitwiseXOR(F.when(hit, F.lit(q - 1)).otherwise(swap))
        else:
            new[0] = F.when(hit, own.bitwiseXOR(F.lit(q - 1))).otherwise(own)
        return F.array(*new)

    def number(x: Column) -> Column:
        """Gray-code the axes and weave their bits into one number."""
        gray = [x[0]]
        for k in range(1, n):
            gray.append(gray[-1].bitwiseXOR(x[k]))
        turn = F.lit(0)
        for b in range(bits - 1, 0, -1):
            turn = turn.bitwiseXOR(F.when(gray[-1].bitwiseAND(F.lit(1 << b)) > 0, F.lit((1 << b) - 1)).otherwise(F.lit(0)))
        return _let(F.array(*[g.bitwiseXOR(turn) for g in gray]), lambda y: reduce(
            Column.__add__,
            [F.when(y[i].bitwiseAND(F.lit(1 << b)) > 0, F.lit(1 << (b * n + n - 1 - i)).cast("long")).otherwise(F.lit(0).cast("long"))
             for b in down for i in range(n)],
        ))

    x = F.array(*[c.cast("int") for c in cells])
    for b in range(bits - 1, 0, -1):
        for i in range(n):
            x = _let(x, partial(lambda q, i, v: unfold(v, q, i), 1 << b, i))
    return _let(x, number)


def hilbert_shards(
    df: DataFrame, dimensions: Sequence[str], order_by: Sequence[str], shards: int = 16, bits: int = BITS
) -> DataFrame:
    """``df`` with ``curve`` (position), ``shard`` from 0 and ``slot``, the gapless position in the shard.

    The shards' row counts differ by one at most.  Rows in one cell are
    ordered by ``order_by``; rows that tie there too are told apart at random,
    once.  NULLs share the lowest cell of their dimension.  An empty table
    gives an empty result.
    """
    texts = {c for c in dimensions if dict(df.dtypes)[c] == "string"}
    share = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = {c: F.coalesce(F.col(c).cast("double"), F.lit(float("-inf"))) for c in dimensions if c not in texts}
    found = df.agg(F.count("*").alias("rows"), *[F.percentile_approx(x, share, 1000).alias(c) for c, x in numbers.items()]).first()
    cells = []
    for c in dimensions:
        cuts = _text_cuts(df, c, 1 << bits) if c in texts else found[c]
        cells.append(_cell(F.col(c) if c in texts else numbers[c], sorted(set(cuts or [])), c in texts))
    ranked = assign_keys(df.withColumn("curve", hilbert_index(cells, bits)), ["curve", *order_by], offset=-1, key_col="__place")
    total = ranked.count()
    return (
        ranked.withColumn("shard", F.expr(f"cast(__place * {shards} div {max(total, 1)} as int)"))
        .withColumn("slot", F.expr(f"__place - (cast(shard as long) * {total} + {shards - 1}) div {shards}"))
        .drop("__place")
    )
