"""Raw access-log files: quoted one-column CSV in and out, and the raw log table.

A log line contains commas and double quotes, so the CSV form quotes every
value and doubles embedded quotes; the reader applies the same rules and a
declared one-column schema, so nothing is ever split on a comma.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "logs string"
_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "false"}
# Field separator for reading one-column files: a control character that never
# occurs in text, so a value is never split on a comma, quoted or not.
_NO_SPLIT = "\u0001"


def write_log_csv(lines: DataFrame, path: str) -> str:
    """Write raw lines as CSV; returns ``path``, a folder of part files that each have the header ``logs``."""
    (lines.select("logs").write.mode("errorifexists").options(**_CSV_OPTIONS).option("quoteAll", "true")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
    return path


def read_lookup_csv(spark: SparkSession, path: str, column: str, header: bool) -> DataFrame:
    """Read a one-column text file (optionally quoted CSV) as column ``column``.

    ``header`` says whether the first line is a header; a list without one
    keeps its first entry.  Values are never split on commas.
    """
    opts = dict(_CSV_OPTIONS, header="true" if header else "false", sep=_NO_SPLIT)
    # Empty lines are empty strings, not NULLs: no text value reads as NULL.
    return (spark.read.schema(f"`{column}` string").options(**opts)
            .option("emptyValue", "").option("nullValue", "\u0000").csv(path))


def read_log_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a CSV of raw lines with the declared one-column schema."""
    return read_lookup_csv(spark, path, "logs", header)


def append_raw_logs(lines: DataFrame, table_path: str) -> None:
    """Append lines unchanged to the raw log table (created by the first append)."""
    lines.select("logs").write.mode("append").parquet(table_path)


def ingest_log_file(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Read a CSV log file, or a folder of its parts, and append every data line to the raw log table.

    No deduplication and no trimming: repeated, blank and malformed lines are
    appended as they are.  Returns the raw table after the append.
    """
    append_raw_logs(read_log_csv(spark, csv_path), table_path)
    return spark.read.schema(LOG_SCHEMA).parquet(table_path)
