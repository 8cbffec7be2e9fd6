"""Words, shingles and stable 64-bit hashes, as used inside Python tasks."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd multipliers for combining hashes; any fixed odd numbers would do.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def split_words(text: str | None) -> list[bytes]:
    """Words of ``text`` with A-Z lower-cased; only ASCII white space separates words."""
    if not text:
        return []
    return text.encode("utf-8", "surrogatepass").lower().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words in order; fewer words count as one run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * _STEP + mixed(words[i : i + n])
    return mixed(total)


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as a Spark ``long``."""
    return x.view(np.int64)
