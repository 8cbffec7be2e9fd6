"""Each operator over a whole table, against a brute-force version of its definition."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from starloom.llm import queries
from starloom.llm.tokens import SPLIT_PATTERN, rank_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_document_shards(spark, folder, docs):
    got = _rows(queries.document_shards(spark, folder))
    texts = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in docs)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == texts
    counts = Counter(r["shard"] for r in got)
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    for s in counts:
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(counts[s]))


def _shingles(text, n):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicate_documents(spark, folder, docs):
    sets = [_shingles(t, 4) for _, t, _ in docs]
    root = {i: i for i, _, _ in docs if i is not None}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for x, (i, _, _) in enumerate(docs):
        for y in range(x):
            j, both = docs[y][0], len(sets[x] & sets[y])
            if both and 100 * both >= 80 * (len(sets[x]) + len(sets[y]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    want = sorted((i, len(s), find(i), find(i) == i) for (i, _, _), s in zip(docs, sets, strict=True))
    got = sorted(tuple(r) for r in queries.near_duplicate_documents(spark, folder).collect())
    assert got == want


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if k % 2 else d for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def identifiers(text):
    found = [
        (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
        for k, (kind, p) in enumerate(PATTERNS.items())
        for m in re.finditer(p, text or "")
        if _valid(kind, m[0])
    ]
    return [s for _, _, s in sorted(found)]


def test_personal_data_spans(spark, folder, docs):
    got = _rows(queries.personal_data_spans(spark, folder))
    want = []
    for i, t, _ in docs:
        found = identifiers(t)
        kinds = Counter(s.split(":")[0] for s in found)
        want.append((i, *(kinds[k] for k in PATTERNS), hashlib.sha256(",".join(found).encode()).hexdigest()))
    columns = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"]
    assert sorted(tuple(r[c] for c in columns) for r in got) == sorted(want)
    for r in got:
        assert not r["spans"] or sum(r[f"n_{k}"] for k in PATTERNS) > 0  # texts without personal data stay as they are


def test_nearest_embeddings(spark, folder):
    rows = {}
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        v = r.embedding
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            rows[r.vec_id] = np.array(v, float)
    found = wanted = 0
    got = {}
    for r in _rows(queries.nearest_embeddings(spark, folder)):
        got.setdefault(r["query_id"], []).append(r)
        assert r["score"] == pytest.approx(np.linalg.norm(rows[r["query_id"]] - rows[r["vec_id"]]), abs=1e-12)
    assert set(got) == {i for i in rows if i % 100 == 0}
    for i, own in got.items():
        own.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert own == sorted(own, key=lambda r: (r["score"], r["vec_id"]))
        true = sorted((np.linalg.norm(rows[i] - v), j) for j, v in rows.items() if j != i)[:10]
        wanted += 10
        found += len({j for _, j in true} & {r["vec_id"] for r in own})
    assert found >= 0.9 * wanted


def test_document_log_probabilities(spark, folder, docs):
    train, tokens = Counter(), {}
    for i, t, _ in docs:
        words = [*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()), None]
        tokens.setdefault(i, []).append(words)
        if zlib.crc32(str(i).encode()) % 10:
            train.update(words)
    total, distinct = sum(train.values()), len(train)
    got = _rows(queries.document_log_probabilities(spark, folder))
    assert len(got) == len(docs)
    for r in got:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 10 == 0) and r["train_tokens"] == total
        assert any(
            r["n_tokens"] == len(w) and r["n_known"] == sum(train[x] > 0 for x in w)
            and r["base_score"] == pytest.approx(sum(np.log10((train[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in w))
            for w in tokens[r["doc_id"]]
        )
    # On texts it hasn't seen, the automaton does better than word counts alone.
    assert sum(r["score"] for r in got if r["held_out"]) > sum(r["base_score"] for r in got if r["held_out"])


def test_leaked_benchmark_items(spark, folder, docs):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = {(r["doc_id"], r["item_id"]) for r in _rows(queries.leaked_benchmark_items(spark, folder))}
    whole = {(i, j) for i, t, _ in docs for j, text in items if text and t and text in t}
    assert whole <= got
    for i, j in got:  # and nothing without most of an item's shingles
        want = set().union(*(_shingles(text, 5) for k, text in items if k == j))
        have = set().union(*(_shingles(t, 5) for k, t, _ in docs if k == i))
        assert len(want & have) >= 0.7 * len(want)


def test_document_tokens(spark, folder, docs):
    with open(queries.rank_file(), "rb") as f:
        plain = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=rank_table(f.read()), special_tokens={})
    want = []
    for i, t, _ in docs:
        ids = plain.encode_ordinary(t or "")
        packed = np.array(ids, "<u4").tobytes()
        want.append((i, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest()))
    assert sorted(map(tuple, queries.document_tokens(spark, folder).collect())) == sorted(want)


def test_document_languages(spark, folder, docs):
    truth = {i: lang for i, _, lang in docs}
    got = _rows(queries.document_languages(spark, folder))
    assert len(got) == len(docs) and all(0 <= r["score"] <= 1 for r in got)
    judged = [r for r in got if r["held_out"] and truth[r["doc_id"]] and r["lang_pred"] != "und"]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in judged) >= 0.95 * len(judged) > 10


INSULTS = "trash scum idiot clown worthless moron pathetic loser stupid disgusting".split()


def test_document_quality(spark, folder, docs):
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rude = {i for i, t, _ in docs if set(INSULTS) & set(re.findall(r"[^\W\d_]+", (t or "").lower()))}
    got = {r["doc_id"]: r["accepted"] for r in _rows(queries.document_quality(spark, folder))}
    clean = [i for i, label in labels.items() if label == (1, 0) and i not in rude]
    bad = [i for i, (quality, toxic) in labels.items() if quality == 0 or (toxic == 1 and i in rude)]
    assert sum(got[i] for i in clean) >= 0.97 * len(clean)
    assert sum(not got[i] for i in bad) >= 0.9 * len(bad)


def test_training_conversations(spark, folder):
    logs = {}
    for r in spark.read.parquet(f"{folder}/conversations.parquet").distinct().collect():
        logs.setdefault(r.conv_id, set()).add((-1 if r.turn is None else r.turn, r.role or "user", r.text or ""))
    by_turn = {c: [t for t, _, _ in sorted(v)] for c, v in logs.items()}
    got = {}
    for r in sorted(_rows(queries.training_conversations(spark, folder)), key=lambda r: r["part"]):
        got[r["conv_id"]] = got.get(r["conv_id"], "") + r["text"]
    plain = {c: sorted(v) for c, v in logs.items() if len(set(by_turn[c])) == len(by_turn[c])}
    texts = {c: "".join(f"<|{role}|>\n{text}\n<|end|>\n" for _, role, text in v) for c, v in plain.items()}
    for c, text in texts.items():
        snapshot = any(o != c and t.startswith(text) and (len(t) > len(text) or o < c) for o, t in texts.items())
        if c in got:
            assert got[c] == text and not snapshot
        elif len(plain) == len(logs):
            assert snapshot
