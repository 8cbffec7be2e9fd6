"""Finds benchmark items inside documents.

The documents are read once.  A window can only be similar to an item if they
share a shingle, so windows as long as an item are laid around the shared ones
at every offset.  Each window gets a SimHash fingerprint.  The fingerprints of
the items are indexed by ``BLOCKS`` blocks of bits: two fingerprints within
``RADIUS`` bits differ by at most two bits in one of them, so looking up every
block misses none.  The candidates are then compared exactly, by the weights
of the shingles they share.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import with_columns
from starloom.llm.words import hash_words, shingle_hashes, signed, split_words
from starloom.session import stored

BLOCKS, RADIUS = 8, 23
PASS_BYTES = 32_000_000  # benchmark text that the tasks hold at a time; a larger benchmark takes more passes
_SCREEN = 1 << 20


@dataclass
class Item:
    id: object
    length: int  # in words
    size: int  # of its shingles
    shingles: dict[int, float]
    total: float


@dataclass
class BenchmarkIndex:
    items: list[Item]
    holders: dict[int, list[int]]  # items with a shingle
    weights: dict[int, float]  # of shingles that several items of the whole benchmark have
    most: float  # weight of any other shingle
    screens: dict[int, np.ndarray] = field(default_factory=dict)  # by shingle size
    prints: np.ndarray | None = None
    blocks: list[dict[int, list[int]]] = field(default_factory=list)


def fingerprints(shingles: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every run of ``length`` shingles, as rows of ``BLOCKS`` bytes."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(len(shingles), 8), axis=1)
    sums = np.concatenate([np.zeros((1, 64)), np.cumsum((2.0 * bits - 1) * weights[:, None], axis=0)])
    return np.packbits(sums[length:] - sums[:-length] > 1e-9, axis=1)


def build_index(rows: list[tuple[object, str]], words: int, total: int, shared: dict[int, int]) -> BenchmarkIndex:
    """Index of some items of a benchmark of ``total`` items; ``shared`` counts the items of each shingle that several have."""
    items, order = [], []
    for item_id, text in rows:
        hashes = hash_words(split_words(text))
        if len(hashes):
            order.append(shingle_hashes(hashes, words))
            items.append(Item(item_id, len(hashes), min(words, len(hashes)), dict.fromkeys(order[-1].tolist(), 0.0), 0.0))
    holders: dict[int, list[int]] = {}
    for i, item in enumerate(items):
        for s in item.shingles:
            holders.setdefault(s, []).append(i)
    weights = {s: float(np.log1p(total / n)) for s, n in shared.items()}
    index = BenchmarkIndex(items, holders, weights, float(np.log1p(total)))
    for item in items:
        item.shingles = {s: weights.get(s, index.most) for s in item.shingles}
        item.total = sum(item.shingles.values())
        screen = index.screens.setdefault(item.size, np.zeros(_SCREEN, bool))
        screen[np.array(list(item.shingles), np.uint64) % np.uint64(_SCREEN)] = True
    if items:
        index.prints = np.concatenate([
            fingerprints(s, np.array([weights.get(x, index.most) for x in s.tolist()]), len(s)) for s in order
        ])
        flips = [0, *(1 << a for a in range(8)), *((1 << a) | (1 << b) for a, b in combinations(range(8), 2))]
        for b in range(BLOCKS):
            block: dict[int, list[int]] = {}
            for i, value in enumerate(index.prints[:, b].tolist()):
                for flip in flips:
                    block.setdefault(value ^ flip, []).append(i)
            index.blocks.append({k: np.array(v) for k, v in block.items()})
    return index


def _within(index: BenchmarkIndex, prints: np.ndarray, length: int):
    """(window, item, bits apart) of all items of that length within ``RADIUS``, nearest first."""
    found = []
    distinct, where = np.unique(prints, axis=0, return_inverse=True)
    for k, one in enumerate(distinct):
        near = [index.blocks[b][v] for b, v in enumerate(one.tolist()) if v in index.blocks[b]]
        if near:
            items = np.unique(np.concatenate(near))
            apart = np.bitwise_count(index.prints[items] ^ one).sum(axis=1)
            for i, d in zip(items[apart <= RADIUS].tolist(), apart[apart <= RADIUS].tolist(), strict=True):
                if index.items[i].length == length:
                    found += [(d, w, i) for w in np.flatnonzero(where.ravel() == k).tolist()]
    return sorted(found)


def _leaks(index: BenchmarkIndex, shingles: np.ndarray, size: int, hits: np.ndarray, percent: int) -> dict:
    """Best window of each item found in one document, whose shingles of ``size`` words are given."""
    found: dict[int, tuple[float, int]] = {}
    starts: dict[int, set[int]] = {}
    for at in hits.tolist():
        for i in index.holders.get(int(shingles[at]), ()):
            if index.items[i].size == size:
                run = index.items[i].length - size + 1
                starts.setdefault(index.items[i].length, set()).update(range(max(0, at - run + 1), at + 1))
    for length, own in starts.items():
        run = min(length - size + 1, len(shingles))  # a document shorter than the item is one window
        ordered = np.array(sorted(s for s in own if s + run <= len(shingles)))
        for part in np.split(ordered, np.flatnonzero(np.diff(ordered) > 1) + 1) if len(ordered) else ():
            piece = shingles[part[0] : part[-1] + run]
            weights = np.array([index.weights.get(s, index.most) for s in piece.tolist()])
            for _, w, i in _within(index, fingerprints(piece, weights, run), length):
                item = index.items[i]
                if found.get(i, (0,))[0] >= 1:
                    continue
                window = dict(zip(piece[w : w + run].tolist(), weights[w : w + run].tolist(), strict=True))
                common = sum(x for s, x in window.items() if s in item.shingles)
                score = common / (item.total + sum(window.values()) - common)
                if 100 * score >= percent - 1e-9 and score > found.get(i, (0,))[0]:
                    found[i] = (min(score, 1.0), int(part[0]) + w)
    return found


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", words: int = 5, percent: int = 80, leaks_col: str = "leaks", pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """``docs`` with ``leaks_col``: array of (item, similarity, start, words) for the benchmark items it contains.

    ``start`` counts words.  An item is contained if a window of its length,
    or the whole of a document that is shorter, has a weighted similarity of ``percent`` or more in shingles of ``words``
    words; an item with fewer words is one shingle.  NULL and blank texts, of
    documents or items, never match.  Repeated rows are each judged.  A column
    of the name ``leaks_col`` is replaced.

    A benchmark of more than ``pass_bytes`` is compared part by part, with one
    stored result after each.  Weights come from the whole benchmark, so the parts
    don't change what is found.
    """
    kind = benchmark.schema[item_col].dataType.simpleString()
    items = benchmark.where(F.length(F.trim(item_text_col)) > 0).select(
        F.col(item_col).alias("item"), F.col(item_text_col).alias("text")
    )
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = 1 + size // pass_bytes
    total, shared_counts = _shingle_counts(items, words)
    fields = f"array<struct<item: {kind}, similarity: double, start: int, words: int>>"
    out = docs.withColumn(leaks_col, F.lit([]).cast(fields))
    for turn in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == turn).collect()
        shared = docs.sparkSession.sparkContext.broadcast(build_index([tuple(r) for r in rows], words, total, shared_counts))

        def compute(texts, shared=shared):
            index, out = shared.value, []
            for text in texts:
                hashes, leaks = hash_words(split_words(text)), []
                for size, screen in index.screens.items():
                    if len(hashes) >= size:
                        shingles = shingle_hashes(hashes, size)
                        hits = np.flatnonzero(screen[shingles % np.uint64(_SCREEN)])
                        if len(hits):
                            leaks += _leaks(index, shingles, size, hits, percent).items()
                out.append([
                    {"item": index.items[i].id, "similarity": s, "start": at, "words": min(index.items[i].length, len(hashes))}
                    for i, (s, at) in sorted(leaks)
                ])
            return [pa.array(out, element)]

        element = _arrow_type(fields)
        out = with_columns(out, text_col, f"__more {fields}", compute)
        out = out.withColumn(leaks_col, F.concat(leaks_col, "__more")).drop("__more")
        if passes > 1:  # one part of the benchmark in memory at a time
            out = stored(out, "leaks")
    return out


def _shingle_counts(items: DataFrame, words: int) -> tuple[int, dict[int, int]]:
    """How many items have words, and in how many items each shingle occurs that several have."""

    def shingles(texts: list[str]) -> list[pa.Array]:
        found = [np.unique(shingle_hashes(hash_words(split_words(t)), words)) for t in texts]
        return [pa.array([signed(s) for s in found], pa.list_(pa.int64()))]

    sets = with_columns(items.select("text"), "text", "shingles array<long>", shingles).where(F.size("shingles") > 0)
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    return sets.count(), {shingle % (1 << 64): n for shingle, n in counts.collect()}


def _arrow_type(ddl: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    return to_arrow_type(StructType.fromDDL(f"x {ddl}")["x"].dataType)


def decontaminate(docs: DataFrame, benchmark: DataFrame, **how) -> DataFrame:
    """The documents that contain no benchmark item."""
    return find_leaks(docs, benchmark, leaks_col="__leaks", **how).where(F.size("__leaks") == 0).drop("__leaks")
