"""Finds personal data and the words that give it away, and sanitises texts.

Direct identifiers (e-mail and IP addresses, payment cards, phone numbers) are
found by pattern.  Each distinct one is a protected entity.  Over the whole
corpus, the words around its mentions are weighed by how much of the entity's
information they disclose: pointwise mutual information of word and entity,
as a share of the entity's own information content.  A word over the lower
threshold is replaced by what kind of word it is, one over the higher
threshold is removed.  This happens wherever the word stands in a text that
holds the entity.  In other texts it stays, as nothing there links it to one.
"""

from __future__ import annotations

import re
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import with_columns
from starloom.llm.words import hash_words, signed, split_words
from starloom.session import stored

KINDS = ("email", "ip", "card", "phone")
CONTEXT = 8  # words on either side of a mention that may disclose it
REACH = 400  # characters in which the words before a mention are looked for first
SUPPORT = 3  # differing contexts in which word and entity must meet
GENERALISE, REMOVE = 0.8, 0.95  # disclosed share of the entity's information
FILTER_BITS = 1 << 20

# Each pattern also takes the runs that can't start a match, so that no run is read twice.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]{3,}")


def _folded(word: str) -> bytes:
    return word.lower().encode("utf-8", "surrogatepass")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def find_identifiers(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every direct identifier, by start and then by kind as in ``KINDS``."""
    if not text:
        return []
    found = []
    if "@" in text:
        found += [(*m.span(), 0) for m in _EMAIL.finditer(text) if m[1]]
    for m in _IP.finditer(text):
        if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append((*m.span(), 2))
    if "+" in text:
        found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))]


def _nearby(text: str, start: int, end: int, taken: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Whole words of three letters or digits and more within ``CONTEXT`` words of a mention."""
    left, low, reach = [], start, REACH
    while low and len(left) < CONTEXT:  # long words lie further back
        low, reach = max(0, start - reach), 8 * reach
        left = [m.span() for m in _WORD.finditer(text, low, start) if m.start() > low or not low]
    right = [m.span() for m in islice(_WORD.finditer(text, end), CONTEXT)]
    return [(a, b) for a, b in left[-CONTEXT:] + right if not any(a < y and x < b for x, y, _ in taken)]


def _long(value: int) -> int:
    return value - (1 << 63)


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
_NEAR = pa.list_(
    pa.struct([
        ("entity", pa.int64()), ("context", pa.int64()), ("word", pa.int64()), ("new_pair", pa.bool_()),
        ("new_entity", pa.bool_()),
    ])
)
_HELD = pa.list_(pa.struct([("entity", pa.int64()), ("word", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))
_SPANS_DDL = "array<struct<start: int, `end`: int, kind: string>>"
_NEAR_DDL = "array<struct<entity: long, context: long, word: long, new_pair: boolean, new_entity: boolean>>"
_HELD_DDL = "array<struct<entity: long, word: long, start: int, `end`: int>>"


def _entity(identifier: str) -> int:
    return _long(xxhash.xxh3_64_intdigest(identifier.lower()))


def _words_near_identifiers(texts: list[str | None]) -> list[pa.Array]:
    """Of each text, the words around its identifiers; the first of a pair or entity in a text is marked as new."""
    out = []
    for text in texts:
        found, near, seen = find_identifiers(text), [], set()
        for a, b, _ in found:
            around = _nearby(text, a, b, found)
            words = signed(hash_words([_folded(text[x:y]) for x, y in around]))
            entity = _entity(text[a:b])
            context = _long(xxhash.xxh3_64_intdigest(words.tobytes()))
            for word in words.tolist():
                near.append((entity, context, word, (entity, word) not in seen, entity not in seen))
                seen |= {entity, (entity, word)}
        out.append([dict(zip(_NEAR.value_type.names, x, strict=True)) for x in near])
    return [pa.array(out, _NEAR)]


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A filter of fixed size that lets through every ``key`` and some other numbers."""
    cells = keys.groupBy(F.shiftright(F.pmod("key", F.lit(FILTER_BITS)), 5).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(key, 32) as int))")).alias("bits")
    )
    bitmap = np.zeros(FILTER_BITS // 32, np.int64)
    for cell, bits in cells.collect():
        bitmap[cell] = bits
    return np.unpackbits(bitmap.astype("<u4").view(np.uint8), bitorder="little").astype(bool)


def _document_frequency(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``(word, n)``: in how many rows of ``texts`` each of ``words`` occurs.

    A bitmap of fixed size goes to the tasks and lets through every word asked
    for and some others; the join afterwards is exact.
    """
    wanted = _bitmap(words.select(F.col("word").alias("key")))
    if not wanted.any():
        return words.withColumn("n", F.lit(0).cast("long"))
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches):
        for batch in batches:
            hits = []
            for text in batch.column(0).to_pylist():
                if text:
                    own = set(map(_folded, _WORD.findall(text)))
                    h = signed(hash_words(list(own)))
                    hits.append(h[shared.value[np.mod(h, FILTER_BITS)]])
            word, n = np.unique(np.concatenate(hits) if hits else np.zeros(0, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], names=["word", "n"])

    return (
        texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).join(words, "word")
    )


def _free_words(text: str, taken: list[tuple[int, int, str]]) -> np.ndarray:
    """(start, end) of the words of ``text`` that no identifier overlaps; ``taken`` is in order of start."""
    spans = np.array([m.span() for m in _WORD.finditer(text)], np.int64).reshape(-1, 2)
    reach = np.maximum.accumulate([0, *(b for _, b, _ in taken)])
    before = np.searchsorted([a for a, _, _ in taken], spans[:, 1])  # identifiers that start before the word ends
    return spans[reach[before] <= spans[:, 0]]


def _occurrences(texts: DataFrame, telling: DataFrame) -> DataFrame:
    """``(text_key, entity, word, start, end)``: all places of telling words in texts that hold their entity.

    A bitmap of the pairs goes to the tasks and lets through some others.
    """
    wanted = _bitmap(telling.select(F.col("entity").bitwiseXOR(F.col("word")).alias("key")))
    if not wanted.any():
        texts = texts.limit(0)
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def find(batch: list[str]) -> list[pa.Array]:
        out = []
        for text in batch:
            found, held = find_identifiers(text), []
            if found:
                free = _free_words(text, found)
                words = signed(hash_words([_folded(text[a:b]) for a, b in free.tolist()]))
                for entity in {_entity(text[a:b]) for a, b, _ in found}:
                    for k in np.flatnonzero(shared.value[np.mod(words ^ np.int64(entity), FILTER_BITS)]).tolist():
                        held.append({"entity": entity, "word": int(words[k]), "start": free[k][0], "end": free[k][1]})
            out.append(held)
        return [pa.array(out, _HELD)]

    held = with_columns(texts, "text", f"held {_HELD_DDL}", find).where(F.size("held") > 0)
    return held.select(_text_key("text").alias("text_key"), F.inline("held"))


def _text_key(text_col: str):
    """Equal texts have equal spans, so a text stands for its row."""
    return F.struct(F.xxhash64(text_col).alias("a"), F.xxhash64(F.lit(1), text_col).alias("b"))


def disclosing_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(text_key, words)``: in each distinct text, the spans of words that disclose an identifier it holds."""
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    near = with_columns(texts, "text", f"near {_NEAR_DDL}", _words_near_identifiers).where(F.size("near") > 0)
    near = stored(near.select(F.inline("near")), "near-identifiers")
    pairs = near.groupBy("entity", "word").agg(
        F.count_if("new_pair").alias("together"), F.count_distinct("context").alias("contexts")
    ).where(F.col("contexts") >= SUPPORT)
    pairs = stored(pairs, "identifier-words")
    entities = near.groupBy("entity").agg(F.count_if("new_entity").alias("mentions"))
    words = _document_frequency(texts, pairs.select("word").distinct())
    rows = texts.count()
    information = F.log(F.lit(float(rows)) / F.col("mentions"))
    shared = F.log(F.col("together") * F.lit(float(rows)) / (F.col("mentions") * F.col("n")))
    telling = (
        pairs.join(entities, "entity").join(words, "word")
        .withColumn("disclosed", F.when(information > 0, shared / information))
        .where(F.col("disclosed") >= GENERALISE)
        .select("entity", "word", F.when(F.col("disclosed") >= REMOVE, "remove").otherwise("generalise").alias("kind"))
    )
    telling = stored(telling, "telling-words")
    return _occurrences(texts, telling).join(telling, ["entity", "word"]).groupBy("text_key").agg(
        F.collect_set(F.struct("start", "end", "kind")).alias("words")
    )


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` with ``spans_col``: array of (start, end, kind), by start.

    Kinds are those of ``KINDS``, and ``generalise`` and ``remove`` for words
    that disclose an identifier of the same text.  Positions count characters.  A
    NULL or empty text has no span.  Every row counts, repeated ones too, but
    only differing contexts support a word.
    """
    base = with_columns(docs, text_col, f"__found {_SPANS_DDL}", lambda texts: [
        pa.array([[dict(zip(("start", "end", "kind"), x, strict=True)) for x in find_identifiers(t)] for t in texts], _SPANS)
    ])
    order = F.array(*map(F.lit, (*KINDS, "generalise", "remove")))

    def by_start(x, y):
        a = F.struct(x["start"], F.array_position(order, x["kind"]), x["end"])
        b = F.struct(y["start"], F.array_position(order, y["kind"]), y["end"])
        return F.when(a < b, -1).when(a > b, 1).otherwise(0)

    words = F.coalesce("__words", F.lit([]).cast(_SPANS_DDL))
    telling = disclosing_words(docs, text_col).select(F.col("text_key").alias("__key"), F.col("words").alias("__words"))
    return (
        base.withColumn("__key", _text_key(text_col))
        .join(telling, "__key", "left")
        .withColumn(spans_col, F.when(F.col("__words").isNull(), F.col("__found")).otherwise(
            F.array_sort(F.concat("__found", words), by_start)
        ))
        .select(*[c for c in docs.columns if c != spans_col], spans_col)
    )


def _general(word: str) -> str:
    return "[NUMBER]" if word.isdigit() else "[NAME]" if word[:1].isupper() else "[WORD]"


def sanitise_text(text: str | None, spans: list[dict]) -> str | None:
    """``text`` with each span replaced; of spans that overlap, the first names the whole."""
    if not text or not spans:
        return text
    parts, at = [], 0
    for s in spans:
        start, end, kind = s["start"], s["end"], s["kind"]
        if start >= at:
            new = "" if kind == "remove" else _general(text[start:end]) if kind == "generalise" else f"[{kind.upper()}]"
            parts += [text[at:start], new]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing words replaced or removed in ``text_col``; NULL stays NULL."""
    found = find_personal_data(docs, text_col, "__spans")
    clean = with_columns(found, [text_col, "__spans"], "__clean string", lambda texts, spans: [
        pa.array(map(sanitise_text, texts, spans), pa.string())
    ])
    return clean.select(*[F.col("__clean").alias(c) if c == text_col else F.col(c) for c in docs.columns])
