"""Near-duplicate documents by an inverted join of MinHash coordinates.

Every distinct set of word shingles gets a signature of ``COORDINATES``
minima.  A document is posted under each (coordinate, value) pair.  Two sets
of the wanted similarity agree on at least ``match_floor`` coordinates, but
for about one pair in a million, so

* pairs held by one document only are skipped, and with them every document
  that has fewer than ``match_floor`` pairs left;
* of the rest, only the rarest ones are posted: two documents that agree on
  ``match_floor`` pairs share one of these prefixes.

The documents under one posting meet at its most central member.  Those that
meet at the same member are compared on their full shingle sets, in blocks of
bounded size, and each block returns a spanning forest of its links: a group
of thousands of near copies never becomes a list of all its pairs.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import with_columns
from starloom.llm.words import hash_words, mixed, shingle_hashes, signed, split_words
from starloom.operators.components import connected_components
from starloom.session import stored

COORDINATES = 48
MISS = 1e-6  # chance that a pair just at the threshold is not compared
BLOCK_LOAD = 400_000  # shingles, plus 200 for each document, compared in one task

_SEEDS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def match_floor(percent: int, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """The most agreeing coordinates that a pair of this similarity reaches but for a chance of ``miss``."""
    p, below = percent / 100, 0.0
    for m in range(coordinates + 1):
        below += comb(coordinates, m) * p**m * (1 - p) ** (coordinates - m)
        if below > miss:
            return max(m, 1)
    return coordinates


def shingle_set(text: str | None, words: int) -> np.ndarray:
    return np.unique(shingle_hashes(hash_words(split_words(text)), words))


def _signature(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):  # bounds the memory of very long texts
        lowest = np.minimum(lowest, (_SEEDS[:, None] * shingles[None, at : at + 2048]).min(axis=1))
    return mixed(lowest ^ _SEEDS)  # one number for coordinate and value


def _signatures(words: int):
    def compute(texts: list[str | None]) -> list[pa.Array]:
        sets = [shingle_set(t, words) for t in texts]
        sums = [(int(signed(s).sum()), int(signed(mixed(s)).sum())) if len(s) else (None, None) for s in sets]
        return [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([a for a, _ in sums], pa.int64()),
            pa.array([b for _, b in sums], pa.int64()),
            pa.array([signed(_signature(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
        ]

    return compute


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index it is linked with, directly or through others."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = count[column] > 1  # what one set alone has can't be in an intersection
    row, column = row[shared], np.cumsum(count > 1)[column[shared]] - 1
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((n, n), np.float32)
    width = max(256, 16_000_000 // max(n, 1))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (at, at + width))
        part = np.zeros((n, int(column[b - 1]) - at + 1), np.float32)
        part[row[a:b], column[a:b] - at] = 1
        both += part @ part.T
    label = np.arange(n)
    for i in range(n):
        common = both[i].astype(np.int64)
        near = 100 * common >= percent * (sizes[i] + sizes - common)
        near[i] = True
        met = np.unique(label[near])
        if len(met) > 1:
            label[np.isin(label, met)] = met[0]
    return label


def _compare(words: int, percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        label = linked_rows([shingle_set(t, words) for t in group["text"]], percent)
        moved = label != np.arange(len(label))
        return pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})

    return run


def _meetings(reps: DataFrame, percent: int) -> DataFrame:
    """``(pivot, id, n_shingles)``: any two similar sets have a pivot in common."""
    floor = match_floor(percent)
    posted = reps.select("id", F.explode("coordinates").alias("key"))
    counts = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = (
        posted.join(counts, "key")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("keys"), F.sum("n").alias("central"))
        .where(F.size("keys") >= floor)
    )
    prefix = F.slice("keys", F.lit(1), F.size("keys") - floor + 1)
    postings = stored(shared.select("id", "central", F.explode(prefix["key"]).alias("key")), "postings")
    pivots = (
        postings.groupBy("key")
        .agg(F.max(F.struct("central", "id"))["id"].alias("pivot"), F.count("*").alias("n"))
        .where("n > 1")
        .select("key", "pivot")
    )
    return postings.join(pivots, "key").select("pivot", "id").distinct().join(reps.select("id", "n_shingles"), "id")


def _blocks(meetings: DataFrame) -> DataFrame:
    """Split large meetings; every two members still share a block."""
    load = meetings.groupBy("pivot").agg(
        F.ceil(F.sum(F.col("n_shingles") + 200) / BLOCK_LOAD).cast("int").alias("parts"), F.count("*").alias("n")
    )
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: x != F.col("own"))
    return (
        meetings.join(load.where("n > 1"), "pivot")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(others)))
        .select("pivot", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``words``-word shingles have
    ``100 * intersection >= percent * union``.  ``component_id`` is the
    smallest id reachable over links, and the document with that id is kept.
    A text with fewer words is one shingle; a NULL or blank text has none and
    stands alone.  Equal texts form one class, whatever their number.  Rows
    that share an id count as one document.  A row without an id stands alone
    too: it has no component and is kept.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(texts.dtypes)["id"]
    marked = with_columns(
        texts, "text", "n_shingles long, set_a long, set_b long, coordinates array<long>", _signatures(words)
    )
    marked = stored(marked.drop("text"), "signatures")
    same = (
        marked.where("id IS NOT NULL AND n_shingles > 0")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("id").alias("rep"), F.any_value("coordinates").alias("coordinates"))
    )
    same = stored(same, "classes")
    reps = same.select(F.col("rep").alias("id"), "n_shingles", "coordinates")
    blocks = _blocks(_meetings(reps, percent))
    links = blocks.join(texts, "id").groupBy("pivot", "low", "high").applyInPandas(
        _compare(words, percent), f"a {kind}, b {kind}"
    )
    # An id whose rows differ in text ties their classes together.
    tied = marked.where("id IS NOT NULL AND n_shingles > 0").join(
        same.drop("coordinates"), ["set_a", "set_b", "n_shingles"]
    )
    several = tied.groupBy("id").agg(F.min("rep").alias("a"), F.max("rep").alias("last")).where("a <> last").select("id", "a")
    ties = tied.select("id", F.col("rep").alias("b")).distinct().join(several, "id").where("a <> b").select("a", "b")
    groups = connected_components(stored(links.union(ties), "links"))
    classes = same.select("set_a", "set_b", "n_shingles", "rep").join(
        groups, F.col("rep") == F.col("node"), "left"
    ).select("set_a", "set_b", "n_shingles", F.coalesce("component_id", "rep").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (
        marked.drop("coordinates")
        .join(classes, ["set_a", "set_b", "n_shingles"], "left")
        .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """``docs`` with one row for each group of near duplicates, and for each distinct text among rows without an id.

    Of rows that share the id of a kept document, any one stays.
    """
    gone = near_duplicates(docs, id_col, text_col, **how).where("NOT kept").select(id_col).distinct()
    own_text = F.when(F.col(id_col).isNull(), F.col(text_col))
    return docs.join(gone, id_col, "left_anti").withColumn("__text", own_text).dropDuplicates([id_col, "__text"]).drop("__text")
