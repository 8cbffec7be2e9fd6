"""Typed scans of the raw source tables.

Each table is one Parquet dataset ``<source_dir>/<name>.parquet``.  Reading
with the declared schema skips inference and lets Catalyst push filters and
column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import SOURCE_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Full extract of one raw table under its declared schema."""
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(source_path(source_dir, name))


class Sources:
    """Lazy accessor for the raw tables of one extract folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return read_source(self.spark, self.source_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)



def apply_defaults(df: DataFrame, schema, defaults: dict | None = None) -> DataFrame:
    """Shape ``df`` to ``schema``: omitted columns get their default (else NULL).

    Only columns missing from ``df`` are filled; explicit NULLs stay NULL.
    """
    from pyspark.sql import functions as F

    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append_rows(df: DataFrame, path: str, schema, defaults: dict | None = None) -> None:
    """Bulk insert by column list: append ``df`` to the table at ``path`` with defaults."""
    apply_defaults(df, schema, defaults).write.mode("append").parquet(path)


def create_tables(spark: SparkSession, root: str, schemas: dict) -> dict[str, str]:
    """Create a typed, empty Parquet table per schema under ``root``; returns their paths."""
    paths = {}
    for name, schema in schemas.items():
        path = f"{root.rstrip('/')}/{name}"
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths
