"""Texts as arrays of 64-bit word hashes, the same on every machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BLOCK_WORDS = 400_000


def words_of(text: str | None, fold: bool = True) -> list[bytes]:
    """Words between ASCII white space; `fold` lower-cases A to Z and nothing else. Null has none."""
    data = (text or "").encode("utf-8", "replace")
    return (data.lower() if fold else data).split()


def hash_words(words: Iterable[bytes], count: int) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, count)


def text_blocks(
    texts: Iterable[str | None], fold: bool = True, block: int = BLOCK_WORDS
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash texts in blocks of about `block` words: (first text, word hashes end to end, words per text)."""
    first, held, total = 0, [], 0
    for at, text in enumerate(texts):
        words = words_of(text, fold)
        held.append(hash_words(words, len(words)))
        total += len(words)
        if total >= block:
            yield first, np.concatenate(held), np.array([len(w) for w in held])
            first, held, total = at + 1, [], 0
    if held:
        yield first, np.concatenate(held), np.array([len(w) for w in held])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their high bits serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of hashes."""
    return mix(left * MULTIPLIER + right)


def shingles(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of `width` neighbouring words; a shorter text is one shingle as a whole."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = words[: len(words) - width + 1].copy()
    for k in range(1, width):
        out = out * MULTIPLIER + words[k : len(words) - width + 1 + k]
    return np.unique(mix(out + np.uint64(width)))
