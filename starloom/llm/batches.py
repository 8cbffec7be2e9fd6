"""Adds columns computed in Python, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def with_columns(
    df: DataFrame, inputs: str | list[str], fields: str, compute: Callable[..., list[pa.Array]]
) -> DataFrame:
    """``df`` with the columns ``fields`` (as DDL), which ``compute`` makes from lists of the ``inputs``.

    The other columns pass through untouched, so NULLs and large numbers stay
    exact; one that has the name of a new column is replaced.
    """
    added = StructType.fromDDL(fields)
    kept = [i for i, c in enumerate(df.columns) if c not in added.names]
    names = [*(df.columns[i] for i in kept), *added.names]
    at = [df.columns.index(c) for c in ([inputs] if isinstance(inputs, str) else inputs)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = compute(*(batch.column(i).to_pylist() for i in at))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *arrays], names=names)

    return df.mapInArrow(run, StructType([*(df.schema.fields[i] for i in kept), *added.fields]))
