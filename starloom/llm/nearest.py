"""Nearest neighbours by several shifted Hilbert orderings.

Each ordering projects the vectors to a few random directions, shifts them and
sorts them along a Hilbert curve.  Spark deals the sorted rows out by range; a
query is compared with the ranges in its window on every curve, and what the
windows find is merged and ranked by the true distance.  How wide the windows
must be depends on the data, so it is measured on a bounded sample: the
narrowest windows that find ``TARGET`` of the true neighbours there are used
for all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import with_columns
from starloom.session import stored

CURVES = 4
AXES, BITS = 8, 7  # projected dimensions of a curve and bits of each
SAMPLE = 20_000  # vectors that the curves are fitted on
TARGET = 0.96
RANGE_ROWS = 4_096  # rows, and queries, that one task compares at a time


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of unsigned ``cells`` with ``bits`` bits an axis."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(n):
            set_, swap = (x[i] & q) > 0, (x[0] ^ x[i]) & (q - 1)
            x[0] ^= np.where(set_, q - 1, swap)
            if i:
                x[i] ^= np.where(set_, 0, swap)
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where((x[-1] & q) > 0, q - 1, 0)
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | (((x[i] ^ turn) >> b) & 1)
    return key


@dataclass
class Curves:
    """Fitted orderings: ``keys[c]`` are the sample's sorted keys, ``width`` the share of rows in a window."""

    directions: list[np.ndarray]
    low: list[np.ndarray]
    high: list[np.ndarray]
    keys: list[np.ndarray]
    width: float = 1.0

    def _keys(self, c: int, vectors: np.ndarray) -> np.ndarray:
        scaled = (vectors @ self.directions[c] - self.low[c]) / (self.high[c] - self.low[c])
        return hilbert_keys((np.clip(scaled, 0, 1 - 1e-9) * (1 << BITS)).astype(np.int64), BITS)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Share of the rows that come before each vector, by curve."""
        return np.stack([np.searchsorted(k, self._keys(c, vectors)) / max(len(k), 1) for c, k in enumerate(self.keys)], 1)


def distances(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((queries**2).sum(1)[:, None] + (rows**2).sum(1) - 2 * queries @ rows.T, 0))


def fit_curves(sample: np.ndarray, neighbours: int, curves: int = CURVES, seed: int = 7) -> Curves:
    random = np.random.default_rng(seed)
    model = Curves([], [], [], [])
    for c in range(curves):
        axes = min(AXES, sample.shape[1])
        turned = np.linalg.qr(random.normal(size=(sample.shape[1], axes)))[0]
        seen = sample @ turned
        spread = np.ptp(seen, axis=0) + 1e-9
        low = seen.min(axis=0) - spread * random.uniform(0.02, 0.5, axes)  # the shift moves the cells' edges
        model.directions.append(turned)
        model.low.append(low)
        model.high.append(seen.max(axis=0) + 0.02 * spread)
        model.keys.append(np.sort(model._keys(c, sample)))
    asked = random.permutation(len(sample))[:200]
    gaps = distances(sample[asked], sample)
    gaps[np.arange(len(asked)), asked] = np.inf
    near = np.argsort(gaps, axis=1)[:, : max(1, min(neighbours, len(sample) - 1))]
    place = model.places(sample)
    apart = np.abs(place[near] - place[asked][:, None, :]).min(axis=2)  # on the curve where the two are closest
    model.width = float(min(1.0, 2 * np.quantile(apart, TARGET) + 2 / len(sample)))
    return model


def _compare(neighbours: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(rows) and len(queries):
            ids, asked = rows["id"].to_numpy(), queries["id"].to_numpy()
            x = np.array(rows["vector"].to_pylist(), np.float64)
            q = np.array(queries["vector"].to_pylist(), np.float64)
            near, far = x - x.mean(axis=0), q - x.mean(axis=0)  # far from the origin, rounding would hide small distances
            rough = distances(far, near) ** 2
            rough[asked[:, None] == ids] = np.inf
            k = min(neighbours, len(ids)) - 1
            rounding = 1e-13 * ((near**2).sum(axis=1).max() + (far**2).sum(axis=1))
            limit = np.partition(rough, k, axis=1)[:, k] + rounding
            found = []
            for i, row in enumerate(rough):
                own = np.flatnonzero((row <= limit[i]) & np.isfinite(row))
                exact = np.sqrt(((x[own] - q[i]) ** 2).sum(axis=1))
                best = np.lexsort((ids[own], exact))[:neighbours]
                found.append((np.full(len(best), asked[i]), ids[own][best], exact[best]))
            out = [np.concatenate(c) for c in zip(*found, strict=True)]
        return pa.Table.from_arrays([pa.array(c) for c in out], names=["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(
    vectors: DataFrame, asked: Column, neighbours: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest rows of each row for which ``asked`` is true.

    The score is the Euclidean distance of the original vectors; ties go to
    the smaller id.  A row isn't its own neighbour.  Rows whose id or vector is
    NULL, whose vector is all zeros or holds NULL, NaN or infinity, or whose
    length isn't the most frequent one take no part.  Rows that share an id
    count as one; the result has that id once, at its smallest distance.
    """
    v = F.col("vector")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(asked, F.lit(False)).alias("asked"),
    ).where(F.col("id").isNotNull() & sound)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    result = "query_id long, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, total = lengths
    rows = rows.where(F.size("vector") == length)
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / total) * (1 << 30)) + 1
    sample = rows.where(part).select("vector").toArrow()["vector"].to_pylist()
    if not sample:
        sample = [rows.first()["vector"]]
    model = fit_curves(np.array(sample), neighbours)
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    placed = stored(
        with_columns(rows, "vector", "places array<double>", lambda x: [
            pa.array(list(shared.value.places(np.array(x))) if x else [], pa.list_(pa.float64()))
        ]), "placed-vectors",
    )
    ranges = -(-total // RANGE_ROWS)

    def at(place):
        return F.least(F.greatest(F.floor(place * ranges), F.lit(0)), F.lit(ranges - 1))

    ranged = placed.select("id", "vector", F.posexplode("places").alias("curve", "place")).withColumn("range", at(F.col("place")))
    # Equal keys can fill a range; it is then cut into several parts, and so are the queries that visit it.
    parts = stored(ranged.groupBy("curve", "range").agg(F.ceil(F.count("*") / RANGE_ROWS).alias("parts")), "ranges")
    half = model.width / 2
    visits = (
        placed.where("asked")
        .select("id", "vector", F.posexplode("places").alias("curve", "place"))
        .withColumn("range", F.explode(F.sequence(at(F.col("place") - half), at(F.col("place") + half))))
    )
    groups = parts.join(visits.groupBy("curve", "range").agg(F.ceil(F.count("*") / RANGE_ROWS).alias("turns")), ["curve", "range"])
    groups = stored(groups, "visits")

    def spread(side: DataFrame, own: str, other: str) -> DataFrame:
        return (
            side.join(groups, ["curve", "range"])
            .withColumn(own[:-1], F.pmod(F.xxhash64("id"), F.col(own)))
            .withColumn(other[:-1], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
            .select(*[F.col(c).alias(c) for c in ("id", "vector", "curve", "range", "part", "turn")])
            .groupBy("curve", "range", "part", "turn")
        )

    found = spread(ranged, "parts", "turns").cogroup(spread(visits, "turns", "parts")).applyInArrow(_compare(neighbours), result)
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
