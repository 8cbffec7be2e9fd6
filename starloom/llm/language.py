"""Languages of mixed texts: script ranges, word scores and a Viterbi path.

A model holds, for each language, the log-probabilities of hashed character
trigrams and the scripts it is written in, counted over all training rows.
Every word is scored for the languages whose scripts it uses.  The best path
over the words pays a penalty for each change of language, so that a single
odd word doesn't start a span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import with_columns

# First code point of each script range in which letters are told apart; a range ends where the next one starts.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "other indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "other"),
]
BUCKETS = 1 << 16
SWITCH = 12.0  # natural log units that a change of language costs
SCRIPT_SHARE = 0.001  # of a language's letters, from which a script belongs to it
SPACE = 32

_STARTS = np.array([s for s, _ in SCRIPTS], np.uint32)
_NAMES = sorted({n for _, n in SCRIPTS})
_SCRIPT_OF = np.array([_NAMES.index(n) for _, n in SCRIPTS])


def has_letter(text: str | None) -> bool:
    return bool(text) and (bool(re.search("[A-Za-z]", text)) or any(map(str.isalpha, text)))


def _lowered(text: str) -> str:
    """Lower case with every character at its old position."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower()[:1] for c in text)


def _characters(texts: list[str]) -> np.ndarray:
    """Code points of the lower-cased texts, a space after each; white space, digits and most signs become spaces."""
    points = np.frombuffer((" ".join(map(_lowered, texts)) + "  ").encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((points < 65) | (points == 0xA0), np.uint32(SPACE), points)


def _trigrams(points: np.ndarray) -> np.ndarray:
    """Bucket of the three characters that end at each position."""
    a = np.concatenate([[SPACE, SPACE], points]).astype(np.uint32)
    return ((a[:-2] * np.uint32(0x85EBCA6B) ^ a[1:-1] * np.uint32(0xC2B2AE35)) + a[2:] * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _scripts(points: np.ndarray) -> np.ndarray:
    """Script of each character; -1 for white space, digits and ASCII signs."""
    out = np.full(len(points), _NAMES.index("latin"), np.int8)
    high = points >= 0x370
    out[high] = _SCRIPT_OF[np.searchsorted(_STARTS, points[high], "right") - 1]
    letter = (points >= 0xC0) | np.isin(points, [ord(c) for c in "ªµº"])
    out[(points == SPACE) | (points < 97) | ((points > 122) & ~letter)] = -1
    return out


@dataclass
class LanguageModel:
    """``scores[bucket, language]`` are log-probabilities; ``uses[script, language]`` tells who writes what."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count trigrams and scripts over all rows that have a text and a language.

    The counts are summed by Spark; what reaches the driver is bounded by
    languages times buckets.
    """
    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_pylist()
            for lang in set(langs):
                points = _characters([t for t, x in zip(texts, langs, strict=True) if x == lang])
                both = np.concatenate([
                    np.bincount(_trigrams(points), minlength=BUCKETS),
                    np.bincount(_scripts(points) + 1, minlength=len(_NAMES) + 1),
                ])
                totals[lang] = totals.get(lang, 0) + both
        for lang, both in totals.items():
            at = np.flatnonzero(both)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(both[at], pa.int64())],
                names=["lang", "at", "n"],
            )

    found = rows.mapInArrow(count, "lang string, at int, n long").groupBy("lang", "at").agg(F.sum("n").alias("n"))
    table = found.toArrow()
    langs = table["lang"].to_pylist()
    languages = sorted(set(langs))
    column = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((BUCKETS + len(_NAMES) + 1, len(languages)))
    counts[table["at"].to_numpy(), [column[x] for x in langs]] = table["n"].to_numpy()
    grams, letters = counts[:BUCKETS] + 0.5, counts[BUCKETS + 1 :]
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(axis=0)).astype(np.float32),
        letters >= SCRIPT_SHARE * letters.sum(axis=0) + 1e-9,
    )


def best_paths(scores: np.ndarray, lengths: np.ndarray, switch: float) -> np.ndarray:
    """Viterbi over the words of many texts at once: the language index of every word.

    ``scores`` holds the words of all texts one after the other.  The texts
    advance together, one word a step, the longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    start = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), "right")
    n = scores.shape[1]
    best = np.zeros((len(lengths), n), scores.dtype)
    jumped = np.zeros(scores.shape, bool)  # the path to this word and language came from the best other one
    top = np.zeros(len(scores), np.int16)
    for step, k in enumerate(active):
        at, b = start[:k] + step, best[:k]
        if step:
            top[at] = lead = b.argmax(axis=1)
            change = b[np.arange(k), lead][:, None] - switch
            jumped[at] = change > b
            b = np.maximum(b, change)
        b = b + scores[at]
        best[:k] = b - b.max(axis=1, keepdims=True)
    path = np.zeros(len(scores), np.int16)
    now = best.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        k = active[step]
        at = start[:k] + step
        path[at] = now[:k]
        if step:
            now[:k] = np.where(jumped[at, now[:k]], top[at], now[:k])
    return path


def label_words(texts: list[str], model: LanguageModel, switch: float = SWITCH):
    """Start, end, letters and language index of every word, and the number of words of each text."""
    points = _characters(texts)
    word = points != SPACE
    edge = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).astype(np.int8)))
    first, last = edge[::2], edge[1::2]
    offset = np.cumsum([0] + [len(t) + 1 for t in texts])
    if not len(first):
        return first, last, first, first, np.zeros(len(texts), np.int64), offset
    ends = np.stack([first, last + 1], 1).ravel()  # the space after a word counts: it marks its ending
    sums = np.add.reduceat(model.scores[_trigrams(points)], ends)[::2]
    script = _scripts(points)
    letters = np.add.reduceat((script >= 0).astype(np.int32), ends)[::2]
    main = np.maximum.reduceat(script, ends)[::2]
    allowed = model.uses[main] | ~model.uses[main].any(axis=1, keepdims=True) | (main < 0)[:, None]
    sums = np.where(allowed, sums, sums.min(axis=1, keepdims=True) - 2 * switch)
    sums[letters == 0] = 0
    lengths = np.diff(np.searchsorted(first, offset))
    return first, last, letters, best_paths(sums, lengths, switch), lengths, offset


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", switch: float = SWITCH) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans``.

    ``spans`` lists the runs of words in one language as (start, end, lang),
    by position in the text.  ``lang_pred`` has most letters and ``score`` is
    its share of them.  Texts that are NULL or have no letter are ``und``,
    with score 0 and no span.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def one(first, last, letters, path, offset, names):
        if not letters.sum():
            return "und", 0.0, []
        share = np.bincount(path, letters, len(names))
        turn = np.flatnonzero(np.diff(path)) + 1
        begin, end = np.concatenate([[0], turn]), np.concatenate([turn, [len(path)]]) - 1
        spans = [
            {"start": int(first[i] - offset), "end": int(last[j] - offset), "lang": names[path[i]]}
            for i, j in zip(begin, end, strict=True)
        ]
        best = int(share.argmax())
        return names[best], float(share[best] / letters.sum()), spans

    def compute(texts: list[str | None]) -> list[pa.Array]:
        m, out = shared.value, []
        if not m.languages:
            out = [("und", 0.0, [])] * len(texts)
        at = 0
        while len(out) < len(texts):  # a few million characters at a time
            stop, size = at, 0
            while stop < len(texts) and (size < 2_000_000 or stop == at):
                size += len(texts[stop] or "")
                stop += 1
            part = [t if has_letter(t) else "" for t in texts[at:stop]]
            first, last, letters, path, lengths, offset = label_words(part, m, switch)
            end = np.cumsum(lengths)
            for i, n in enumerate(lengths):
                own = slice(end[i] - n, end[i])
                out.append(one(first[own], last[own], letters[own], path[own], offset[i], m.languages))
            at = stop
        return [
            pa.array([x[0] for x in out], pa.string()),
            pa.array([x[1] for x in out], pa.float64()),
            pa.array([x[2] for x in out], pa.list_(span)),
        ]

    fields = "lang_pred string, score double, spans array<struct<start: int, `end`: int, lang: string>>"
    return with_columns(docs, text_col, fields, compute)
