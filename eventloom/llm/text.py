"""Word and shingle hashes of whole texts, computed per Arrow batch with numpy."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lowered and other letters untouched."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, tokens), np.uint64, len(tokens))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` consecutive words; none when there are fewer words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, n):
        out *= _MULTIPLIER
        out += hashes[k:k + count]
    return mix(out)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct ``n``-word shingle hashes; a shorter text is one shingle, an empty one none."""
    hashes = word_hashes(words(text))
    return np.unique(ngram_hashes(hashes, min(n, len(hashes)))) if len(hashes) else hashes
