"""A quality classifier trained without labels.

Heuristic labellers vote for or against each document: by its signs, capitals,
separators, repetition, insults and threats.  None is reliable alone.
Expectation-maximisation over the votes on all distinct texts estimates how
often each labeller is right about fit and unfit ones, and so how likely a text
is unfit given all its votes.  These posteriors label a bounded sample of
distinct texts, on which a linear scorer over hashed words and shape features
is trained.  The scorer judges every document.  Copies count once and blank
texts are one known case, so neither can crowd out the rest of the sample.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.abuse import CONTEMPT, DISGUST, INSULTS, NAME_CALLING, threatens
from starloom.llm.batches import with_columns
from starloom.llm.words import hash_words

SAMPLE = 10_000  # distinct texts, about so many at most, that the scorer is trained on
BLANK_SHARE = 0.02  # of the sample, that the blank text weighs, however many documents are blank
FEATURES = 1 << 18
ROUNDS = 100

SIGNS = "$%&*#@^~=<>{}\\"
CAPITALS = bytes(range(65, 91))
STEPS = (0.01, 0.02, 0.03, 0.05, 0.1, 0.2, 0.3, 0.5)

_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Described:
    """A text's distinct words, their number with repeats, shares that tell how it is built, and if it threatens."""

    words: set[str]
    count: int
    shape: dict[str, float]
    threat: bool


def describe(text: str | None) -> Described:
    """NULL counts as empty."""
    text = text or ""
    words = _WORD.findall(text.lower())
    distinct, count, size = set(words), max(len(words), 1), max(len(text), 1)
    plain = text.encode("ascii", "ignore")
    return Described(distinct, len(words), {
        "signs": sum(map(text.count, SIGNS)) / size,
        "bursts": sum(text.count(3 * c) for c in SIGNS) / count,
        "bangs": text.count("!") / count,
        "bars": (text.count("|") + text.count("\t")) / count,
        "capitals": (len(plain) - len(plain.translate(None, CAPITALS))) / size,
        "same": 1 - len(distinct) / count if words else 0.0,
        "repeats": sum(map(eq, words, words[1:])) / count,
    }, threatens(words, distinct))


def votes(seen: Described) -> list[bool]:
    """Each labeller's vote: true for unfit."""
    shape, words = seen.shape, seen.words
    insults = words & INSULTS
    return [
        not words,
        shape["signs"] > 0.03,
        shape["bursts"] > 0.1,
        shape["capitals"] > 0.3 and seen.count > 3,
        shape["bangs"] > 0.2,
        shape["bars"] > 0.2,
        shape["bars"] > 0.05,
        shape["repeats"] > 0.2,
        seen.count > 20 and len(words) < 0.3 * seen.count / (1 + seen.count / 2000),
        not insults.isdisjoint(NAME_CALLING),
        not insults.isdisjoint(CONTEMPT),
        not insults.isdisjoint(DISGUST),
        seen.threat,
        seen.threat or bool(insults),  # backs the four before, each of which may be rare
    ]


def features(seen: Described) -> np.ndarray:
    """Numbers of the hashed features of a text.

    These are its words, the steps its shape has passed, the votes against it
    and one that all have.  Votes let words that mean the same, such as
    insults, weigh as one where each alone is rare.
    """
    terms = [b""]
    terms += [w.encode("utf-8", "surrogatepass") for w in seen.words]
    terms += [b"%s>%g" % (name.encode(), s) for name, share in seen.shape.items() for s in STEPS if share > s]
    terms += [b"vote %d" % j for j, against in enumerate(votes(seen)) if against]
    return (hash_words(terms) % np.uint64(FEATURES)).astype(np.int32)


@dataclass
class LabelModel:
    """``unfit[j]`` and ``fit[j]``: how often labeller j votes against unfit and fit documents."""

    share: float
    unfit: np.ndarray
    fit: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that documents with these votes are unfit."""
        a = np.log(self.share) + votes @ np.log(self.unfit) + (1 - votes) @ np.log(1 - self.unfit)
        b = np.log(1 - self.share) + votes @ np.log(self.fit) + (1 - votes) @ np.log(1 - self.fit)
        return 1 / (1 + np.exp(np.clip(b - a, -700, 700)))


def fit_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS) -> LabelModel:
    """Expectation-maximisation over distinct vote patterns and how many texts have each."""
    unfit = np.clip(votes.any(axis=1) * 0.9, 0.02, 0.9)  # to begin with, any vote is believed
    for _ in range(rounds):
        a, b = counts * unfit, counts * (1 - unfit)
        model = LabelModel(
            (a.sum() + 1) / (counts.sum() + 2), (a @ votes + 1) / (a.sum() + 2), (b @ votes + 0.01) / (b.sum() + 2)
        )
        before, unfit = unfit, model.posterior(votes)
        if np.abs(before - unfit).max() < 1e-6:
            break
    return model


def fit_scorer(
    rows: list[np.ndarray], unfit: np.ndarray, counts: np.ndarray,
    rounds: int = 150, rate: float = 0.2, ridge: float = 3e-4,
) -> np.ndarray:
    """Weights of a logistic regression on ``rows`` of feature numbers; unsure rows count less.

    Each row stands for as many as ``counts`` says.  Features of fewer than 3
    in 1,000 are left out: they would explain the sample and nothing else.
    """
    at = np.concatenate(rows)
    held = np.bincount(at, np.repeat(counts, [len(r) for r in rows]), FEATURES)
    common = held >= max(1, 0.003 * counts.sum())
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])[common[at]]
    used, at = np.unique(at[common[at]], return_inverse=True)
    starts = np.searchsorted(row, np.arange(len(rows)))  # no row is empty: all have the first feature
    sure, wanted = np.abs(2 * unfit - 1) * counts / counts.sum(), unfit >= 0.5
    weights, mean, square = np.zeros((3, len(used)))
    for k in range(1, rounds + 1):  # Adam over all rows
        judged = 1 / (1 + np.exp(-np.clip(np.add.reduceat(weights[at], starts), -50, 50)))
        slope = np.bincount(at, ((judged - wanted) * sure)[row], len(used)) + ridge * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-9)
    out = np.zeros(FEATURES, np.float32)
    out[used] = weights
    return out


def train_classifier(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE) -> np.ndarray:
    """The scorer's weights, learned from the votes on all distinct texts and a sample of these."""
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike(r"(?U)\S"))  # not NULL nor blank

    def pattern(batch: list[str]) -> list[pa.Array]:
        return [pa.array(["".join("01"[v] for v in votes(describe(t))) for t in batch], pa.string())]

    # At most two to the number of labellers.
    voted = with_columns(texts, "text", "votes string", pattern).select("votes", F.xxhash64("text").alias("key"))
    found = voted.distinct().groupBy("votes").count().collect()
    unfit, share = {}, 1.0
    if found:
        matrix = np.array([list(map(int, r["votes"])) for r in found], float)
        counts = np.array([r["count"] for r in found], float)
        unfit = dict(zip([r["votes"] for r in found], fit_labels(matrix, counts).posterior(matrix), strict=True))
        share = min(1.0, sample / counts.sum())
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).distinct()

    def hashed(batch: list[str]) -> list[pa.Array]:
        seen = [describe(t) for t in batch]
        patterns = ["".join("01"[v] for v in votes(x)) for x in seen]
        return [
            pa.array([features(x).tobytes() for x in seen], pa.binary()),
            pa.array([float(unfit.get(p, 0.5)) for p in patterns]),
        ]

    rows = with_columns(chosen, "text", "features binary, unfit double", hashed).select("features", "unfit").toArrow()
    return fit_scorer(
        [*(np.frombuffer(r, np.int32) for r in rows["features"].to_pylist()), features(describe(None))],
        np.append(rows["unfit"].to_numpy(), 1.0),
        np.append(np.ones(len(rows)), max(1.0, BLANK_SHARE * len(rows))),
    )


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality``, from 0 to 1, and ``accepted`` (0.5 or more)."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def judge(batch: list[str | None]) -> list[pa.Array]:
        sums = np.array([shared.value[features(describe(t))].sum() for t in batch], float)
        quality = 1 / (1 + np.exp(np.clip(sums, -50, 50)))
        return [pa.array(quality), pa.array(quality >= 0.5)]

    return with_columns(docs, text_col, "quality double, accepted boolean", judge)


def classify_quality(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE) -> DataFrame:
    """Train on ``docs`` and judge them.

    Equal texts get equal scores.  A NULL text is judged like an empty one,
    which has no words and is unfit.
    """
    return score_quality(docs, train_classifier(docs, text_col, sample), text_col)
