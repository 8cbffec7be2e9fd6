"""Scores texts with a smoothed n-gram model as a weighted backoff automaton.

The n-grams seen in training, shorter than ``order``, are the automaton's states,
beside its root.  In the state of history h, an arc for w carries log P(w | h) and
leads to the longest ending of h w that is a state.  Where no arc leaves for w, the
failure arc pays the state's backoff weight and leads to the history without its
first word.  Each text is read once from left to right; the reader carries its state
along and adds up the weights.  The counts are smoothed with a Dirichlet prior:

    P(w)     = (c(w) + 0.1) / (N + 0.1 * (V + 1))
    P(w | h) = (c(h w) + prior * P(w | h')) / (c(h) + prior)      h' = h without its first word

which sums to one for every state.  The model is as large as the corpus and
is never gathered in one place.  Texts are packed into blocks; each block asks
for the counts of its own n-grams, and gets back the part of the automaton that its
texts can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starloom.llm.words import hash_words, mixed, split_words
from starloom.session import stored

BLOCK_TOKENS = 1_000_000
ORDER = 2
PRIOR = 100.0
PIECE = 256  # tokens that one reader reads; a text's readers run side by side
END = b""  # no word is empty, so this stands for the end of a text, and as a history for its start


def _packed(x: np.ndarray) -> bytes:
    """Bytes of integers, all lowest bytes first: the high bytes are mostly zero and compress to nothing."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T).tobytes()


def _unpacked(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def _block(ids: list, train: list[bool], words: list[np.ndarray]) -> dict:
    vocabulary, tokens, count = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")  # small numbers for frequent words
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order), dtype=np.uint32)
    return {
        "block": uuid.uuid4().hex, "ids": ids, "train": train, "lengths": [len(w) for w in words],
        "vocabulary": vocabulary[order].tobytes(), "tokens": _packed(place[tokens]),
    }


def _blocks(rows: DataFrame) -> DataFrame:
    """Texts as word numbers, packed into blocks of about ``BLOCK_TOKENS``; a text is never cut."""
    kind = rows.schema["id"].dataType
    fields = (
        f"block string, ids array<{kind.simpleString()}>, train array<boolean>, lengths array<int>, "
        "vocabulary binary, tokens binary"
    )
    schema = pa.schema([
        ("block", pa.string()), ("ids", pa.list_(to_arrow_type(kind))), ("train", pa.list_(pa.bool_())),
        ("lengths", pa.list_(pa.int32())), ("vocabulary", pa.binary()), ("tokens", pa.binary()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, train, words, size = [], [], [], 0
        for batch in batches:
            for i, t, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids.append(i)
                train.append(bool(t))
                words.append(hash_words([*split_words(text), END]))
                size += len(words[-1])
                if size >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_pylist([_block(ids, train, words)], schema)
                    ids, train, words, size = [], [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([_block(ids, train, words)], schema)

    return rows.mapInArrow(run, fields)


@dataclass
class Grams:
    """The distinct n-grams of one length in a block."""

    keys: np.ndarray
    at: np.ndarray  # of each token, the n-gram that it ends; -1 if the text has fewer words before it
    history: np.ndarray | None = None  # the n-gram without its last word
    ending: np.ndarray | None = None  # the n-gram without its first word
    word: np.ndarray | None = None


class _Read:
    """A block, unpacked: its tokens, and its distinct n-grams by length."""

    def __init__(self, row: dict, order: int):
        self.ids, self.lengths = row["ids"], np.array(row["lengths"])
        self.train = np.repeat(np.array(row["train"], bool), self.lengths)
        words = np.frombuffer(row["vocabulary"], np.uint64)
        self.tokens = _unpacked(row["tokens"], np.uint32).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.end = int(self.tokens[-1])  # every text closes with it, and the first word has it for a history
        place = np.arange(len(self.tokens)) - np.repeat(self.starts, self.lengths)
        self.grams = [Grams(words, self.tokens)]
        for n in range(2, order + 1):
            shorter = self.grams[-1]
            before = np.roll(shorter.at, 1)
            if n == 2:
                before[self.starts] = self.end
            whole = place >= n - 2
            distinct, which = np.unique(before[whole] * len(words) + self.tokens[whole], return_inverse=True)
            history, word = np.divmod(distinct, len(words))
            at, ending = np.full(len(self.tokens), -1), np.zeros(len(distinct), np.int64)
            at[whole], ending[which] = which, shorter.at[whole]
            self.grams.append(Grams(mixed(mixed(shorter.keys[history]) + words[word]), at, history, ending, word))
        self.keys = np.concatenate([g.keys for g in self.grams])


def _buckets(keys: np.ndarray, buckets: int):
    """Positions of the keys of each bucket."""
    bucket = (keys >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))


def _requests(buckets: int, order: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                b = _Read(row, order)
                n = len(b.grams[0].keys)
                counts = np.concatenate([np.bincount(g.at[b.train & (g.at >= 0)], minlength=len(g.keys)) for g in b.grams])
                counts = counts.astype(np.uint32)
                dealt, edges = _buckets(b.keys, buckets)
                rows = [
                    {"bucket": k, "block": row["block"], "words": int((own < n).sum()),
                     "keys": b.keys[own].tobytes(), "counts": _packed(counts[own])}
                    for k in range(buckets)
                    if len(own := dealt[edges[k] : edges[k + 1]])
                ]
                yield pa.RecordBatch.from_pylist(rows)

    return run


def _totals(group: pa.Table) -> pa.Table:
    """Sum the counts of a bucket's keys over all blocks and send each block its own."""
    rows = group.to_pylist()
    keys = [np.frombuffer(r["keys"], np.uint64) for r in rows]
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(where, np.concatenate([_unpacked(r["counts"], np.uint32) for r in rows]), len(distinct))
    is_word = np.zeros(len(distinct), bool)
    out, at = [], 0
    for r, k in zip(rows, keys, strict=True):
        own = where[at : at + len(k)]
        is_word[own[: r["words"]]] = True
        out.append({"block": r["block"], "bucket": r["bucket"], "totals": _packed(total[own].astype(np.uint64)),
                    "all_tokens": 0, "all_words": 0})
        at += len(k)
    out[0]["all_tokens"], out[0]["all_words"] = int(total[is_word].sum()), int((total[is_word] > 0).sum())
    return pa.Table.from_pylist(out)


@dataclass
class Automaton:
    """State 0 is the root, which has an arc for every word; ``start`` is the state before a text's first word."""

    words: int
    root: np.ndarray  # weight of each word's arc from the root
    after_root: np.ndarray
    arcs: np.ndarray  # state * words + word of all other arcs, ascending
    weights: np.ndarray
    targets: np.ndarray
    failure: np.ndarray  # where each state's failure arc leads
    penalty: np.ndarray  # and what it costs
    start: int


def build_automaton(grams: list[Grams], counts: list[np.ndarray], end: int, total: int, distinct: int, prior: float) -> Automaton:
    """The automaton of n-grams with their training ``counts``; n-grams that were not seen give no state and no arc."""
    chance = (counts[0] + 0.1) / (total + 0.1 * (distinct + 1))
    root, size, failure, penalty = np.log10(chance), 1, [np.zeros(1, np.int64)], [np.zeros(1)]
    shorter, states, arcs = np.zeros(len(chance), np.int64), [], []  # shorter: state of each n-gram's ending
    for n, (g, c) in enumerate(zip(grams, counts, strict=True)):
        seen = c > 0
        if n:
            chance = (c + prior * chance[g.ending]) / (counts[n - 1][g.history] + prior)
            shorter = states[-1][g.ending]
        if n < len(grams) - 1:  # the longest n-grams are no history of anything
            own = np.where(seen, size + np.cumsum(seen) - 1, shorter)
            size += int(seen.sum())
            failure.append(shorter[seen])
            penalty.append(np.log10(prior / (c[seen] + prior)))
        else:
            own = shorter
        if n:
            arcs.append((states[-1][g.history[seen]] * len(root) + g.word[seen], np.log10(chance[seen]), own[seen]))
        states.append(own)
    keys, weights, targets = (np.concatenate(x) for x in zip(*arcs, strict=True))
    order = np.argsort(keys)
    return Automaton(
        len(root), root, states[0], keys[order], weights[order], targets[order], np.concatenate(failure), np.concatenate(penalty),
        int(states[0][end]),
    )


def traverse(automaton: Automaton, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Weight of each token on its text's path through the automaton.

    A state holds less than ``order`` words.  So a reader that begins inside a
    text first reads that many words before its piece, which gives it the state of
    one that has read the whole text.  All readers take each step together.
    """
    pieces = -(-lengths // PIECE)
    text = np.repeat(np.arange(len(starts)), pieces)
    number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = starts[text] + number * PIECE
    last = np.minimum(first + PIECE, (starts + lengths)[text])
    begin = np.maximum(first - (order - 1), starts[text])
    longest = np.argsort(begin - last, kind="stable")
    first, last, begin, text = first[longest], last[longest], begin[longest], text[longest]
    state = np.where(begin == starts[text], automaton.start, 0)
    path, steps = np.zeros(len(tokens)), last - begin
    for step in range(int(steps[0]) if len(steps) else 0):
        reading = int(np.searchsorted(-steps, -step))  # the readers with words left
        at = begin[:reading] + step
        word, weight, waiting = tokens[at], np.zeros(reading), np.arange(reading)
        while len(waiting):
            own, next_word = state[waiting], word[waiting]
            key = own * automaton.words + next_word
            arc = np.minimum(np.searchsorted(automaton.arcs, key), len(automaton.arcs) - 1)
            found, at_root = (own > 0) & (automaton.arcs[arc] == key), own == 0
            weight[waiting] += np.where(found, automaton.weights[arc], np.where(at_root, automaton.root[next_word], automaton.penalty[own]))
            state[waiting] = np.where(
                found, automaton.targets[arc], np.where(at_root, automaton.after_root[next_word], automaton.failure[own])
            )
            waiting = waiting[~(found | at_root)]
        counted = at >= first[:reading]
        path[at[counted]] = weight[counted]
    return path


def _scores(buckets: int, total: int, distinct: int, order: int, prior: float, schema: pa.Schema):
    def run(block: pa.Table, replies: pa.Table) -> pa.Table:
        b = _Read(block.to_pylist()[0], order)
        dealt, edges = _buckets(b.keys, buckets)
        counts = np.zeros(len(b.keys))
        for r in replies.to_pylist():
            counts[dealt[edges[r["bucket"]] : edges[r["bucket"] + 1]]] = _unpacked(r["totals"], np.uint64)
        counts = np.split(counts, np.cumsum([len(g.keys) for g in b.grams])[:-1])
        automaton = build_automaton(b.grams, counts, b.end, total, distinct, prior)
        path = traverse(automaton, b.tokens, b.starts, b.lengths, order)
        known = (counts[0][b.tokens] > 0).astype(np.int64)
        return pa.Table.from_arrays(
            [
                pa.array(b.ids, schema.field(0).type), pa.array(~b.train[b.starts]), pa.array(b.lengths, pa.int64()),
                pa.array(np.add.reduceat(known, b.starts)), pa.array([total] * len(b.ids), pa.int64()),
                pa.array(np.add.reduceat(automaton.root[b.tokens], b.starts)), pa.array(np.add.reduceat(path, b.starts)),
            ],
            schema=schema,
        )

    return run


def score_texts(
    docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER, prior: float = PRIOR
) -> DataFrame:
    """``id_col, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every row.

    The model learns from the rows for which ``train`` is true, and looks at up to
    ``order`` words at a time (2 or more).  Tokens are
    the words of the text, A-Z lower-cased, and one end.  ``base_score`` is the
    text's log10 probability by word counts alone, ``score`` that by the whole
    automaton.  A NULL or blank text is an end only.  Repeated rows count and
    are scored like any other.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text_col))
    blocks = stored(_blocks(rows), "text-blocks")
    buckets = max(1, blocks.count())
    replies = (
        blocks.mapInArrow(_requests(buckets, order), "bucket long, block string, words long, keys binary, counts binary")
        .groupBy("bucket")
        .applyInArrow(_totals, "block string, bucket long, totals binary, all_tokens long, all_words long")
    )
    replies = stored(replies, "block-counts")
    total, distinct = replies.agg(F.coalesce(F.sum("all_tokens"), F.lit(0)), F.coalesce(F.sum("all_words"), F.lit(0))).first()
    kind = rows.schema["id"].dataType
    schema = pa.schema([
        (id_col, to_arrow_type(kind)), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
        ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()),
    ])
    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(
            _scores(buckets, total, distinct, order, prior, schema),
            f"`{id_col}` {kind.simpleString()}, held_out boolean, n_tokens long, n_known long, "
            "train_tokens long, base_score double, score double",
        )
    )
