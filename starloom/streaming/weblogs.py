"""Continuous web-log parsing and hourly device counts.

Raw lines arrive as files in a folder of the raw log table.  The parsed
table and the quarantine are written by two streaming queries with file
sinks: each sink commits a micro-batch's files together with its offsets
in the query's checkpoint, so a query that is stopped and restarted resumes
exactly where it stopped, neither losing nor repeating a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.clock import epoch_seconds, from_epoch_seconds
from starloom.operators.weblogs import PARSED_COLUMNS, line_fields, rejection_reason
from starloom.sources.logfiles import LOG_SCHEMA


def file_stream(
    spark: SparkSession, path: str, schema, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the Parquet files of a table folder.

    A table stored as a single file is streamed from its parent folder with a
    file-name filter, since the file source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    clean = path.rstrip("/")
    parent, name = clean.rsplit("/", 1)
    files = spark.read.schema(schema).parquet(clean).inputFiles()
    if len(files) == 1 and files[0].endswith("/" + name):
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(clean)


def raw_log_stream(spark: SparkSession, raw_path: str, files_per_batch: int | None = None) -> DataFrame:
    return file_stream(spark, raw_path, LOG_SCHEMA, files_per_batch)


def _instant(ntz):
    """The instant whose UTC clock reads the zone-less time (for watermarks and windows)."""
    return F.timestamp_seconds(epoch_seconds(ntz))


def _clock(instant):
    """Back from such an instant to the zone-less UTC clock time."""
    return from_epoch_seconds(F.unix_seconds(instant))


def _parsed(stream: DataFrame) -> DataFrame:
    f = line_fields(F.col("logs"))
    return stream.where(f["valid"]).select(*[f[c].alias(c) for c in PARSED_COLUMNS[:-1]], "logs")


def _quarantine(stream: DataFrame) -> DataFrame:
    f = line_fields(F.col("logs"))
    return stream.where(~f["valid"]).select("logs", rejection_reason(F.col("logs")).alias("reason"))


def run_parse_stream(
    spark: SparkSession, raw_path: str, out_root: str, files_per_batch: int | None = None
) -> tuple[str, str]:
    """Process every line available now; returns (parsed path, quarantine path).

    Calling it again with the same ``out_root`` resumes from the checkpoints.
    """
    targets = {"parsed": _parsed, "quarantine": _quarantine}
    queries = []
    for name, shape in targets.items():
        q = (
            shape(raw_log_stream(spark, raw_path, files_per_batch))
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{out_root}/_checkpoints/{name}")
            .trigger(availableNow=True)
            .start(f"{out_root}/{name}")
        )
        queries.append(q)
    for q in queries:
        q.awaitTermination()
    return f"{out_root}/parsed", f"{out_root}/quarantine"


def _hourly_counts(spark: SparkSession, raw_path: str, lateness: str, files_per_batch: int | None) -> DataFrame:
    return (
        _parsed(raw_log_stream(spark, raw_path, files_per_batch))
        .withColumn("event_time", _instant(F.col("time")))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "device")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(_clock(F.col("w.start")).alias("hour"), "device", "requests")
    )


def run_hourly_device_counts(
    spark: SparkSession, raw_path: str, out_root: str, lateness: str = "3 days",
    files_per_batch: int | None = None,
) -> tuple[str, str]:
    """Hourly request counts per device; returns (final hours path, running counts path).

    The watermark (latest event time seen minus ``lateness``) bounds the
    state.  Two queries share the source: in append mode each hour is
    written once, when the watermark passes it and its count is final; in
    update mode every micro-batch emits the hours whose counts changed,
    tagged with the batch id, so hours still open are visible too (an hour's
    current count is its latest emission).  Both sinks resume exactly once
    from their checkpoints.
    """
    final_path = f"{out_root}/final"
    final_q = (
        _hourly_counts(spark, raw_path, lateness, files_per_batch)
        .writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{out_root}/_checkpoints/final")
        .trigger(availableNow=True)
        .start(final_path)
    )
    running = f"{out_root}/emitted"

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(running)

    running_q = (
        _hourly_counts(spark, raw_path, lateness, files_per_batch)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_root}/_checkpoints/hourly")
        .foreachBatch(emit)
        .trigger(availableNow=True)
        .start()
    )
    final_q.awaitTermination()
    running_q.awaitTermination()
    return final_path, running


def current_counts(spark: SparkSession, final_path: str, running_path: str) -> DataFrame:
    """Every (hour, device): its final count, or for hours still open the latest emission."""
    final = spark.read.parquet(final_path).select("hour", "device", "requests")
    latest = spark.read.parquet(running_path).groupBy("hour", "device").agg(
        F.max_by("requests", "batch_id").alias("requests")
    )
    still_open = latest.join(final.select("hour", "device"), ["hour", "device"], "left_anti")
    return final.unionByName(still_open)
