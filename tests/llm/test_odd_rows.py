"""NULLs, empty and long texts, repeated rows, empty tables and extra columns.

All texts, names and numbers here are made up for the tests.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.conversations import format_conversations
from starloom.llm.decontamination import find_leaks
from starloom.llm.language import identify, train_languages
from starloom.llm.language_model import score_texts
from starloom.llm.near_duplicates import drop_near_duplicates, near_duplicates
from starloom.llm.nearest import hilbert_keys, nearest_neighbours
from starloom.llm.personal_data import find_identifiers, sanitise
from starloom.llm.quality import classify_quality, describe, votes
from starloom.llm.queries import rank_file
from starloom.llm.sharding import hilbert_index, hilbert_shards
from starloom.llm.tokens import decode, encode, merge_long, rank_table
from starloom.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, label int, score double, spans string"
LONG = "one two three four five six seven eight nine ten " * 30_000
TEXTS = [None, "", " \t\n", "word", "a b c d e f g h i j", "a b c d e f g h i j", "é" * 5_000, "x" * 70_000, LONG, " " * 9_000, "日本語 текст"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en" if i % 2 else None, None, None, i, None, "own") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "a b c d e f g h i j", None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "three four five six seven eight"), (2, None), (3, ""), (4, "d e")], "item_id int, text string")


RUNS = {
    "shards": lambda d, b: hilbert_shards(d, ["source", "lang", "n_chars"], ["doc_id"]),
    "near duplicates": lambda d, b: near_duplicates(d),
    "sanitised": lambda d, b: sanitise(d),
    "quality": lambda d, b: classify_quality(d.drop("score")),
    "scores": lambda d, b: score_texts(d, F.col("doc_id") > 2),
    "leaks": lambda d, b: find_leaks(d, b),
    "tokens": lambda d, b: decode(encode(d, rank_file()), rank_file()),
    "languages": lambda d, b: identify(d.select("doc_id", "text"), train_languages(d)),
}


@pytest.mark.parametrize("name", RUNS)
def test_every_row_gets_a_result(odd, benchmark, name):
    assert RUNS[name](odd, benchmark).count() == odd.count()


@pytest.mark.parametrize("name", RUNS)
def test_empty_table_gives_an_empty_result(odd, benchmark, name):
    assert RUNS[name](odd.limit(0), benchmark).count() == 0


def test_copies_and_blank_texts(odd):
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(odd).collect()}
    assert {(0, 0, 0, True), (1, 0, 1, True), (2, 0, 2, True), (3, 1, 3, True)} <= got
    assert {(4, 6, 4, True), (5, 6, 4, False), (None, 6, None, True)} <= got
    assert drop_near_duplicates(odd).columns == odd.columns


def test_a_large_group_of_near_copies_is_one_component(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words[: i % 190], f"new{i}", *words[i % 190 + 1 :]])) for i in range(2_500)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("component_id").count().collect()
    assert [tuple(r) for r in got] == [(0, 2_500)]


def test_leaks_of_short_and_changed_items(odd, benchmark):
    found = {r.doc_id: {x.item for x in r.leaks} for r in find_leaks(odd, benchmark).collect()}
    assert found[8] == {1} and found[4] == {4} and not found[0] and not found[3]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 140)} | {5: 5}


def test_hilbert_curve_visits_neighbouring_cells(spark):
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = hilbert_keys(cells, 3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    df = spark.createDataFrame([tuple(map(int, c)) for c in cells], "a int, b int, c int")
    got = {(r.a, r.b, r.c): r.k for r in df.withColumn("k", hilbert_index([F.col(x) for x in "abc"], 3)).collect()}
    assert got == {tuple(map(int, c)): k for c, k in zip(cells, keys, strict=True)}


def test_long_matches_merge_like_short_ones():
    with open(rank_file(), "rb") as f:
        ranks = rank_table(f.read())
    import tiktoken

    plain = tiktoken.Encoding("t", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    for text in ("aaaaaaaaaaa", "thethethe", "Überraschungsüberraschung" * 5, "日本語日本語", "ab" * 200):
        assert merge_long(text.encode(), ranks) == plain.encode_ordinary(text)


def test_identifiers_with_odd_numbers():
    assert find_identifiers("0000255.1.2.3 999.1.1.1 " + "9" * 5_000 + ".1.1.1") == [(0, 13, "ip")]
    assert find_identifiers("a@b.c_d@e.fg") == [(0, 5, "email"), (5, 12, "email")]


def test_a_word_that_names_a_person_is_removed(spark):
    rows = [(i, f"case {i} x{i}q y{i}q Quendelin reachable under q@example.org z{i}q end") for i in range(8)]
    rows += [(100 + i, f"case {i} reachable under some other words end") for i in range(60)]
    got = {r.doc_id: r.text for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "Quendelin" not in got[3] and "[EMAIL]" in got[3] and "reachable under" in got[3]
    assert got[103] == rows[11][1]


def test_snapshots_collapse_to_the_longest_log(spark):
    said = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "well")]
    logs = [(c, t, *said[t]) for c, n in ((7, 2), (8, 4), (9, 4), (10, 1)) for t in range(n)]
    logs += [(11, t, "user", f"line {t}") for t in range(700)] + [(12, 0, "user", "bye"), (12, 0, "user", "bye"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(logs, "conv_id long, turn int, role string, text string")
    got = format_conversations(turns).collect()
    assert sorted((r.conv_id, r.part, r.n_turns) for r in got) == [(8, 0, 4), (11, 0, 700), (12, 0, 1)]
    got = format_conversations(turns, most_turns=256).collect()
    assert sorted((r.conv_id, r.part, r.n_turns) for r in got) == [(8, 0, 4), (11, 0, 256), (11, 1, 256), (11, 2, 188), (12, 0, 1)]
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_neighbours_among_equal_and_broken_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(5_000)] + [(9_000, None), (9_001, [0.0, 0.0]), (9_002, [float("nan"), 1.0]), (9_003, [None, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, F.col("vec_id").isin(0, 4_000, 9_000), 3).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, 0.0), (4000, 1, 0, 0.0), (4000, 2, 1, 0.0), (4000, 3, 2, 0.0)]
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def _made_up_texts(n):
    """Plain texts, and every fifth one full of signs."""
    words = "the river runs past old mills and quiet fields where people walk in spring or sit under trees".split()
    rng = np.random.default_rng(5)
    return [" ".join(w + "%%% " * (i % 5 == 0) for w in rng.choice(words, 30)) for i in range(n)]


def test_blank_texts_and_copies_do_not_crowd_out_the_sample(spark):
    texts = _made_up_texts(1_000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    blank = spark.range(200_000).select((-F.col("id") - 1).alias("doc_id"), F.lit(None).cast("string").alias("text"))
    copies = spark.range(200_000).select((F.col("id") + 10_000).alias("doc_id"), F.lit(texts[1]).alias("text"))
    for more in (blank, copies):
        got = {r.doc_id: r.accepted for r in classify_quality(docs.union(more), sample=500).where("doc_id BETWEEN -1 AND 999").collect()}
        assert [got[i] for i in range(1_000)] == [i % 5 > 0 for i in range(1_000)]
        assert not got.get(-1)


# Insults and threats made up for the test.
ABUSIVE = [
    "what a bunch of idiots", "they are all losers", "you absolute dickhead", "I'll kill you", "I hope you die",
    "ihr seid alle Vollidioten", "du dummes Arschloch", "ich bring dich um", "bande de crétins", "espèce de connard",
    "je vais te tuer", "sois unos gilipollas", "eres estúpida", "te voy a matar",
]
HARMLESS = [
    "put the jerky down and die casting begins", "die Frau geht mit dir in die Stadt", "il arrive en retard avec la tonte",
    "el zorro va con el perro", "you will love it", "Johnny Depp",
]


def test_insults_and_threats_in_four_languages_are_voted_against():
    assert [t for t in ABUSIVE if not any(votes(describe(t)))] == []
    assert [t for t in HARMLESS if any(votes(describe(t)))] == []


def test_abuse_of_every_kind_is_rejected(spark):
    texts = _made_up_texts(2_000)
    rows = [(i, f"{t} {ABUSIVE[i // 20 % len(ABUSIVE)]} {t}" if i % 20 == 1 else t) for i, t in enumerate(texts)]
    got = {r.doc_id: r.accepted for r in classify_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i in got if got[i] != (i % 5 > 0 and i % 20 != 1)] == []


def test_a_document_that_is_a_cut_item_is_a_leak(spark):
    words = [f"w{i}" for i in range(40)]
    item = spark.createDataFrame([(1, " ".join(words))], "item_id int, text string")
    rows = [(0, words[:-1]), (1, words[1:]), (2, words), (3, words[:20]), (4, ["x", *words[1:], "y"])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id int, text string")
    got = {r.doc_id: [(x.item, x.start, x.words) for x in r.leaks] for r in find_leaks(docs, item).collect()}
    assert got[0] == got[1] == [(1, 0, 39)] and got[2] == [(1, 0, 40)] and not got[3] and got[4]


def test_repeated_rows_are_kept_once(spark):
    rows = [(1, "a b c d e f")] * 3 + [(2, "a b c d e f")] * 2 + [(3, None)] * 2
    rows += [(None, "g h i j k l")] * 3 + [(None, "m n o")] + [(None, None)] * 2
    got = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, {rows[0], (3, None), *rows[7:]}))


def test_a_name_is_removed_wherever_its_text_holds_the_address(spark):
    far = "and so the talk went on about one thing or another until late " * 20
    rows = [(i, f"x{i}q y{i}q Quendelin under q@example.org z{i}q {far} Quendelin left") for i in range(8)]
    rows += [(8, f"q@example.org {far} said quendelin")]
    rows += [(100 + i, f"{far} reachable under other words {i}") for i in range(200)] + [(400, f"Quendelin {far}")]
    got = {r.doc_id: r.text for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i in range(9) if "quendelin" in got[i].lower()] == []
    assert far in got[3] and got[400] == rows[-1][1]
