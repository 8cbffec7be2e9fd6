"""Results that must not depend on the size of a table, the spelling of a prefix or the distance from the origin.

All texts and numbers are made up for the tests.
"""

import random
import sys

import numpy as np
from pyspark.sql import functions as F

from starloom.llm.decontamination import decontaminate, find_leaks
from starloom.llm.language import _characters, _scripts
from starloom.llm.near_duplicates import near_duplicates
from starloom.llm.nearest import nearest_neighbours
from starloom.llm.personal_data import _nearby, find_identifiers
from starloom.llm.sharding import hilbert_shards

CHANCE = random.Random(6)
WORDS = [f"word{i}" for i in range(400)]


def _text(n: int) -> str:
    return " ".join(CHANCE.choices(WORDS, k=n))


def _leaks(docs, benchmark, **how):
    return {r.doc_id: sorted((x.item, round(x.similarity, 9), x.start) for x in r.leaks) for r in find_leaks(docs, benchmark, **how).collect()}


def test_leaks_do_not_depend_on_the_parts_of_the_benchmark(spark):
    opening = _text(12)  # many items start alike
    items = [(i, f"{opening if i % 2 else ''} {_text(30)}") for i in range(60)]
    docs = []
    for i, text in items:
        words = text.split()
        for at in CHANCE.sample(range(len(words)), i % 4):  # near the threshold, where weights decide
            words[at] = "changed"
        docs.append((i, f"{_text(20)} {' '.join(words)} {_text(20)}"))
    docs = spark.createDataFrame([*docs, (100, opening), (101, None)], "doc_id long, text string").withColumn("leaks", F.lit("own"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = _leaks(docs, benchmark)
    assert whole == _leaks(docs, benchmark, pass_bytes=2_000) and not whole[100]
    assert sum(map(bool, whole.values())) > 15 and any(leak[1] < 1 for leaks in whole.values() for leak in leaks)
    kept = decontaminate(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, found in whole.items() if not found}
    assert {r.leaks for r in kept.collect()} == {"own"}


def test_long_common_prefixes_get_cells_of_their_own(spark):
    rows = spark.range(800).select("id", F.concat(F.lit("https://site.example/"), (F.col("id") % 8).cast("string")).alias("source"))
    shards = hilbert_shards(rows, ["source"], ["id"], shards=8)
    assert shards.select("source", "curve").distinct().count() == 8 == shards.select("curve").distinct().count()
    assert shards.select("source", "shard").distinct().count() == 8


def test_long_words_near_an_identifier_count():
    words = [c * 300 for c in "abcdefghij"]
    text = f"{' '.join(words)} ann@mail.example {' '.join(words)}"
    (start, end, _), = found = find_identifiers(text)
    assert [text[a] for a, _ in _nearby(text, start, end, found)] == [*"cdefghij", *"abcdefgh"]


def test_every_letter_belongs_to_a_script():
    letters = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isalpha()]
    scripts = _scripts(_characters(["".join(letters)]))[: len(letters)]
    assert [c for c, s in zip(letters, scripts, strict=True) if s < 0] == []


def test_all_texts_of_an_id_are_tied(spark):
    texts = {c: " ".join(f"{c}{i}" for i in range(12)) for c in "abc"}
    rows = [(1, texts["a"]), (2, texts["b"]), (3, texts["c"]), (5, texts["a"]), (5, texts["b"]), (5, texts["c"])]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(i, 1) for i in (1, 2, 3, 5)}


def test_neighbours_far_from_the_origin(spark):
    x = np.random.default_rng(1).normal(size=(300, 6)) * 1e-3 + 1e4
    got = nearest_neighbours(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>"), F.col("vec_id") < 40)
    found = {(r.query_id, r.vec_id) for r in got.collect()}
    gaps = np.sqrt(((x[:40, None] - x[None]) ** 2).sum(axis=2))
    gaps[np.arange(40), np.arange(40)] = np.inf
    true = {(q, int(v)) for q in range(40) for v in np.argsort(gaps[q])[:10]}
    assert len(found & true) / len(true) >= 0.9
