"""Byte-level BPE encoding and decoding with a rank file.

The rank file and split pattern are those of a published tokenizer; nothing is
trained here.  Texts are encoded whole.  Long texts are first cut at places
where the split pattern always starts a new match (a space between two
letters or digits), which keeps the regular expression's work small without
changing an id.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from functools import cache

import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from starloom.llm.batches import with_columns

# The pattern that belongs to the published rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART = 20_000  # characters after which a long text is cut at the next safe place
LONG_PIECE = 2_000  # bytes from which a single match is merged by merge_long

_SAFE = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
_LONG_RUN = re.compile(r"\S{600,}|\s{600,}")


def rank_table(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the content of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


@cache
def _encoding(name: str, pattern: str) -> tiktoken.Encoding:
    with open(SparkFiles.get(name), "rb") as f:
        ranks = rank_table(f.read())
    return tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, size: int = PART) -> list[str]:
    """``text`` in parts of about ``size`` characters that encode independently of each other."""
    parts, start = [], 0
    while len(text) - start > size and (cut := _SAFE.search(text, start + size)):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Byte-pair merges of one match, lowest rank and then leftmost first, in n log n steps."""
    if piece in ranks:
        return [ranks[piece]]
    end = list(range(1, len(piece) + 1))  # of the token that starts here; 0: merged into an earlier one
    before = list(range(-1, len(piece) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and end[i] < len(piece) and (rank := ranks.get(piece[i : end[end[i]]])) is not None:
            heapq.heappush(heap, (rank, i, end[end[i]]))

    for i in range(len(piece) - 1):
        offer(i)
    while heap:
        _, i, stop = heapq.heappop(heap)
        if not end[i] or end[i] >= stop or end[end[i]] != stop:
            continue  # one of the two tokens has changed since
        end[end[i]], end[i] = 0, stop
        if stop < len(piece):
            before[stop] = i
        offer(i)
        offer(before[i])
    ids, i = [], 0
    while i < len(piece):
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


def encode_text(text: str | None, encoding: tiktoken.Encoding) -> list[int]:
    ids: list[int] = []
    for part in safe_parts(text or ""):
        if _LONG_RUN.search(part):
            for match in regex.findall(encoding._pat_str, part):
                piece = match.encode()
                if len(piece) < LONG_PIECE:
                    ids += encoding.encode_ordinary(match)
                else:
                    ids += merge_long(piece, encoding._mergeable_ranks)
        else:
            ids += encoding.encode_ordinary(part)
    return ids


def _packed(ids: list[int]) -> bytes:
    return pa.array(ids, pa.uint32()).buffers()[1].to_pybytes()[: 4 * len(ids)] if ids else b""


def encode(docs: DataFrame, rank_file: str, text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_ids``, packed as little-endian unsigned 32-bit integers.

    A NULL text counts as empty and has no tokens.  No string is treated as a
    special token.  ``rank_file`` is any path that Spark can fetch; it is sent
    to the executors once.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def compute(texts: list[str | None]) -> list[pa.Array]:
        encoding = _encoding(name, pattern)
        counts, packed = [], []
        for text in texts:
            ids = encode_text(text, encoding)
            counts.append(len(ids))
            packed.append(_packed(ids))
        return [pa.array(counts, pa.int64()), pa.array(packed, pa.binary())]

    return with_columns(docs, text_col, "n_tokens long, token_ids binary", compute)


def decode(tokens: DataFrame, rank_file: str, ids_col: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``tokens`` with ``decoded``: the raw bytes of the packed ids, which need not be valid UTF-8; NULL for NULL."""
    tokens.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def compute(packed: list[bytes | None]) -> list[pa.Array]:
        encoding = _encoding(name, pattern)
        return [
            pa.array(
                [None if p is None else encoding.decode_bytes(memoryview(p).cast("I").tolist()) for p in packed],
                pa.binary(),
            )
        ]

    return with_columns(tokens, ids_col, "decoded binary", compute)
