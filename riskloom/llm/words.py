"""Hash all words and word shingles of many texts at once with numpy.

Words are runs of bytes other than space and ``\\x09-\\x0D``; A-Z count as a-z.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_RANDOM = np.random.default_rng(20250101)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts; text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray  # lower-cased bytes of all words, without gaps
    letter_offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts."""
    _, offsets, data = texts.cast(pa.string()).buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.empty(0, np.uint8)
    return content, ends - ends[0]


def hash_words(texts: pa.Array) -> Words:
    return hash_spans(*text_bytes(texts))


def hash_spans(content: np.ndarray, starts: np.ndarray, letter=_LOWER, in_word=_IN_WORD) -> Words:
    """Words of the spans of ``content`` that begin at ``starts`` (the last entry is the end).

    ``letter`` maps bytes to those that are hashed; ``in_word`` says which belong to words.
    """
    inside = in_word[content]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = starts[:-1][starts[:-1] < len(content)]
    opens[firsts] |= inside[firsts]
    begin = np.flatnonzero(opens)
    letters = letter[content[inside]]
    at = np.cumsum(inside)[begin] - 1 if len(begin) else np.empty(0, np.int64)
    letter_offsets = np.append(at, len(letters))
    sizes = np.diff(letter_offsets)
    if not len(begin):
        return Words(np.empty(0, np.uint64), np.zeros(len(starts), np.int64), letters, np.zeros(1, np.int64))
    powers = np.cumprod(np.full(int(sizes.max()), _STEP), dtype=np.uint64)
    place = np.arange(len(letters)) - np.repeat(at, sizes)
    hashes = mix(np.add.reduceat(_BYTE[letters] * powers[place], at))
    return Words(hashes, np.searchsorted(begin, starts), letters, letter_offsets)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words.

    A text with fewer words has one hash, of them all; one without words has none.
    """
    words = hash_words(texts)
    n = len(words.hashes)
    joined = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        joined += words.hashes[k : k + len(joined)] * _PLACE[k]
    joined = mix(joined)
    sets = []
    for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if stop - start >= size:
            sets.append(np.unique(joined[start : stop - size + 1]))
        elif stop > start:
            few = words.hashes[start:stop] * _PLACE[: stop - start]
            sets.append(mix(few.sum(dtype=np.uint64, keepdims=True) + np.uint64(stop - start)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
