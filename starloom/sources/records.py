"""Small numbered records on the shared file system.

A record is a JSON file named by its number.  It is written apart and moved into
place, which fails if the number is taken, so two writers never share a number
and readers never see half a record.  Neither needs a Spark job.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system takes it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _text(value) -> str:
    return value.isoformat(timespec="microseconds") if isinstance(value, dt.datetime) else value.isoformat()


class RecordFolder:
    """A folder of JSON records, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _create(self, name: str, rows: list[dict]) -> bool:
        """Write one file; False if it exists already."""
        fs, folder = file_system(self.spark, self.path)
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        unfinished, target = hadoop.Path(folder, f"_{uuid.uuid4().hex}"), hadoop.Path(folder, name)
        out = fs.create(unfinished)
        try:
            out.write("".join(json.dumps(row, default=_text) + "\n" for row in rows).encode())
        finally:
            out.close()
        options = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        context = hadoop.FileContext.getFileContext(fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        try:
            context.rename(fs.makeQualified(unfinished), fs.makeQualified(target), options)
        except Exception:
            taken = fs.exists(target)
            fs.delete(unfinished, False)
            if not taken:
                raise
            return False
        return True

    def numbers(self) -> list[int]:
        fs, folder = file_system(self.spark, self.path)
        if not fs.exists(folder):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(folder))
        return sorted(int(name.removesuffix(".json")) for name in names if name.removesuffix(".json").isdigit())

    def last(self) -> int:
        """The highest number given so far, 0 for none."""
        return max(self.numbers(), default=0)

    def read(self, number: int) -> dict:
        fs, file = file_system(self.spark, f"{self.path}/{number:09d}.json")
        stream = fs.open(file)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def add(self, number: int, record: dict) -> bool:
        """Write a record under ``number``; False if another writer has taken it."""
        return self._create(f"{number:09d}.json", [record])

    def append(self, record: Callable[[int], dict]) -> int:
        """Write ``record(number)`` under the next free number and return that number."""
        number = self.last() + 1
        while not self.add(number, record(number)):
            number += 1
        return number

    def attach(self, number: int, rows: list[dict]) -> None:
        """Add rows that belong to a number of this writer."""
        if rows:
            self._create(f"{number:09d}-{uuid.uuid4().hex}.json", rows)

    def rows(self, schema: str) -> DataFrame:
        """All records as a table."""
        fs, folder = file_system(self.spark, self.path)
        if not fs.exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(self.path)
