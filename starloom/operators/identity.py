"""Groups of records that share contact details."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.components import connected_components


def shared_value_groups(
    records: DataFrame, key: str, contacts: Sequence[str], collation: str = "UNICODE_CI_AI"
) -> DataFrame:
    """``(key, group_id, group_size)`` for every record; linked records share a group.

    Two records are linked if they have the same value in the same contact
    column, compared under ``collation``; links carry on over any number of
    records.  NULL and blank values link nothing.  The group's id is its lowest
    key.  Each record is linked to the lowest key that has its value, so a value
    that many records share makes no more links than it has records.
    """
    values = F.explode(
        F.array(*[F.struct(F.lit(c).alias("contact"), F.col(c).cast("string").alias("value")) for c in contacts])
    )
    held = records.select(F.col(key).alias("a"), values.alias("held")).select("a", "held.*").where(
        F.col("value").rlike(r"\S")
    ).withColumn("value", F.collate("value", collation))
    lowest = held.groupBy("contact", "value").agg(F.min("a").alias("b"), F.max("a").alias("last"))
    links = held.join(lowest.where("b <> last").drop("last"), ["contact", "value"]).select("a", "b")
    found = connected_components(links)
    groups = records.select(F.col(key).alias("node")).distinct().join(found, "node", "left").select(
        F.col("node").alias(key), F.coalesce("component_id", "node").alias("group_id")
    )
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select(key, "group_id", "group_size")
