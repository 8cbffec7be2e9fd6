"""Scores of the backoff automaton against the smoothing formula, word by word; all texts are made up."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm.language_model import score_texts


def brute_force(texts: dict[int, str | None], train: set[int], order: int, prior: float) -> dict[int, float]:
    words = {i: [*(t or "").lower().split(), "</s>"] for i, t in texts.items()}
    counts = Counter()
    for i in train:
        padded = ["</s>", *words[i]]
        counts.update((w,) for w in words[i])
        for n in range(2, order + 1):
            counts.update(tuple(padded[a : a + n]) for a in range(len(padded) - n + 1))
    total = sum(n for gram, n in counts.items() if len(gram) == 1)
    distinct = sum(len(gram) == 1 for gram in counts)

    def chance(history: tuple, word: str) -> float:
        if not history:
            return (counts[word,] + 0.1) / (total + 0.1 * (distinct + 1))
        return (counts[*history, word] + prior * chance(history[1:], word)) / (counts[history] + prior)

    scores = {}
    for i, text in words.items():
        padded = ["</s>", *text]
        scores[i] = sum(math.log10(chance(tuple(padded[max(0, a + 1 - order + 1) : a + 1]), w)) for a, w in enumerate(text))
    return scores


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_follow_the_formula(spark, order):
    chance = random.Random(order)
    texts = {i: " ".join(chance.choices("abcdefgh", [8, 7, 6, 5, 4, 3, 2, 1], k=chance.choice([1, 3, 30, 900]))) for i in range(60)}
    texts |= {100: None, 101: "", 102: "unseen words only", 103: "A b A b", 104: "a unseen b c"}
    train = {i for i in texts if i % 5}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in score_texts(df, F.col("doc_id") % 5 != 0, order=order, prior=3.0).collect()}
    expected = brute_force(texts, train, order, 3.0)
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[i].score, expected[i], rel_tol=1e-9) for i in expected)
    assert all(got[i].held_out == (i not in train) for i in expected)
