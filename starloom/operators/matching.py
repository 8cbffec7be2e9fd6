"""The items that suit each customer best by their factors, without comparing every customer with every item.

A score is the inner product of two factors, so it can't exceed the product of
their lengths.  Items are ordered by the length of their factors.  Every customer
is compared with the longest; further items are compared only with those
customers for whom they can still beat what was found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import assign_keys
from starloom.session import stored

HEAD = 2_048  # items with the longest factors, which every customer is compared with
PART = 65_536  # further items, and
TURN = 4_096  # customers, that one task compares at a time
_SCORES = 1 << 22  # scores held at a time
_ROUNDING = 1 + 1e-5  # scores have single precision
_FOUND = "user_key int, item_key int, score float"


def _vectors(table: pa.Table) -> np.ndarray:
    return table["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _compare(items: pa.Table, people: pa.Table, n: int) -> pa.Table:
    """The ``n`` best of ``items`` for each of ``people`` that they don't have and that score over their ``least``."""
    out = [[np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]]
    if len(items) and len(people):
        order = np.argsort(places := items["place"].to_numpy())
        keys, places, offered = items["item_key"].to_numpy()[order], places[order], _vectors(items)[order].T
        step = max(1, _SCORES // len(keys))
        for some in (people.slice(i, step) for i in range(0, len(people), step)):
            scores = _vectors(some) @ offered
            has = some["has"].combine_chunks()
            owners = np.repeat(np.arange(len(some)), has.value_lengths().to_numpy(zero_copy_only=False))
            bought = has.flatten().to_numpy(zero_copy_only=False)
            here = (bought >= places[0]) & (bought <= places[-1])
            scores[owners[here], bought[here] - places[0]] = -np.inf
            best = np.argpartition(-scores, n - 1, axis=1)[:, :n] if n < len(keys) else np.tile(np.arange(len(keys)), (len(some), 1))
            values = np.take_along_axis(scores, best, axis=1)
            row, at = np.nonzero(values > some["least"].to_numpy()[:, None])
            for column, found in zip(out, (some["user_key"].to_numpy()[row], keys[best[row, at]], values[row, at]), strict=True):
                column.append(found)
    return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in out], names=["user_key", "item_key", "score"])


def open_visits(people: DataFrame, found: DataFrame, parts: DataFrame, n: int) -> DataFrame:
    """``people`` once for each of ``parts`` that may hold an item better than the ``n`` found, with ``least``, the score to beat."""
    worst = found.groupBy("user_key").agg(F.when(F.count("*") >= n, F.min("score")).alias("worst"))
    least = F.coalesce("worst", F.lit(float("-inf")).cast("float"))
    people = people.join(worst, "user_key", "left").withColumn("least", least).drop("worst")
    return people.join(F.broadcast(parts), F.col("length") * F.col("longest") * _ROUNDING > F.col("least"))


def best_items(people: DataFrame, items: DataFrame, bought: DataFrame, n: int, head: int = HEAD, part: int = PART) -> DataFrame:
    """``user_key, item_key, score``: at least the ``n`` items with the highest scores that each customer hasn't bought.

    ``people`` and ``items`` hold ``id, features``; ``bought`` holds each ``user_key, item_key`` once.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    placed = assign_keys(items.select(F.col("id").alias("item_key"), "features", length.alias("length")), [F.desc("length"), "item_key"], key_col="place")
    placed = placed.withColumn("part", F.greatest(F.lit(0), F.ceil((F.col("place") - head) / part)))
    has = bought.join(placed.select("item_key", "place"), "item_key").groupBy("user_key").agg(F.collect_list("place").alias("has"))
    people = stored(people.select(F.col("id").alias("user_key"), "features", length.alias("length")).join(has, "user_key"), "factors")

    longest = placed.where("part = 0").select("item_key", "place", "features").toArrow()
    lowest = F.lit(float("-inf")).cast("float").alias("least")
    found = people.select("user_key", "features", "has", lowest).mapInArrow(
        lambda batches: (b for batch in batches for b in _compare(longest, pa.Table.from_batches([batch]), n).to_batches()), _FOUND
    )
    found = stored(found, "found")
    parts = stored(placed.where("part > 0").groupBy("part").agg(F.max("length").alias("longest")), "parts")
    if parts.isEmpty():
        return found

    own = F.filter("has", lambda place: F.ceil((place - head) / part) == F.col("part"))
    visits = stored(open_visits(people, found, parts, n).select("user_key", "features", own.alias("has"), "least", "part"), "visits")
    turns = stored(visits.groupBy("part").agg(F.ceil(F.count("*") / TURN).alias("turns")), "turns")
    asking = visits.join(F.broadcast(turns), "part").withColumn("turn", F.pmod(F.xxhash64("user_key"), "turns")).drop("turns")
    offered = placed.select("item_key", "place", "features", "part").join(F.broadcast(turns), "part")
    offered = offered.withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1))).drop("turns")
    more = offered.groupBy("part", "turn").cogroup(asking.groupBy("part", "turn")).applyInArrow(lambda i, p: _compare(i, p, n), _FOUND)
    return found.unionByName(more)
