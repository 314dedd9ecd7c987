"""Hashes of words and of word runs for whole texts at once, without an object for each word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = 0x9E3779B97F4A7C15
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# Bytes between words that hold ASCII letters (and digits) and all characters beyond ASCII.
NO_LETTERS = np.ones(256, bool)
NO_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
NO_LETTERS_OR_DIGITS = NO_LETTERS.copy()
NO_LETTERS_OR_DIGITS[[*b"0123456789"]] = False
PART = 1 << 20
# A random number for each byte; capitals A to Z have those of small letters.
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * U(2) + U(1)
BYTES[65:91] = BYTES[97:123]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all its bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def powers(base: int, count: int) -> np.ndarray:
    found = np.full(count, base % (1 << 64), np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins and ends; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), borders


def word_borders(text: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text begins and ends: a run of bytes that are no separators."""
    apart = np.concatenate(([True], separators[text], [True]))
    borders = np.flatnonzero(apart[1:] != apart[:-1])
    return borders[::2], borders[1::2]


def hashes_between(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, given where it begins and ends.

    A word's hash is a polynomial in its bytes.  It comes from the difference of
    two running sums, divided by the power of the base at which the word starts.
    Long texts are taken in parts, so the tables of powers stay small.
    """
    if len(text) > PART and len(starts) > 1:
        cuts = [0, *(np.flatnonzero(np.diff(starts // PART)) + 1).tolist(), len(starts)]
        if len(cuts) > 2:
            return np.concatenate(
                [hashes_between(text[starts[a] : ends[b - 1]], starts[a:b] - starts[a], ends[a:b] - starts[a]) for a, b in zip(cuts, cuts[1:])]
            )
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[text] * _table(BASE, len(text)))))
    inverse = _table(pow(BASE, -1, 1 << 64), len(text))
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a text: a run of bytes that are not ASCII white space."""
    return hashes_between(text, *word_borders(text))


def words_of(texts: pa.StringArray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a column of texts: its bytes, where each word begins and ends, and its text's row.

    ``separators`` must hold the byte 0, which is put between the texts.
    """
    data, borders = text_bytes(texts)
    joined = np.insert(data[borders[0] : borders[-1]], borders[1:-1] - borders[0], 0)
    starts, ends = word_borders(joined, separators)
    firsts = np.searchsorted(starts, borders - borders[0] + np.arange(len(borders)))
    return joined, starts, ends, np.repeat(np.arange(len(texts)), np.diff(firsts))


_TABLES: dict[int, np.ndarray] = {}


def _table(base: int, count: int) -> np.ndarray:
    if base not in _TABLES or len(_TABLES[base]) < count:
        _TABLES[base] = powers(base, max(count, 1 << 16))
    return _TABLES[base][:count]


def shingles(text: np.ndarray, width: int) -> np.ndarray:
    """The distinct hashes, in rising order, of all runs of ``width`` words.

    A text with fewer words has one, of all its words; one without words has none.
    """
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return words
    count = len(words) - width + 1
    found = np.full(count, width, np.uint64)
    for i in range(width):
        found = found * U(BASE) + words[i : i + count]
    return np.unique(mixed(found))
