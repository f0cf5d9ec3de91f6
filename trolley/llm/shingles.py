"""Sets of word shingles, hashed with numpy straight from Arrow string buffers.

A word is a run of bytes other than space and the five ASCII control blanks
(tab to carriage return); A-Z count as a-z. A text with at least ``WIDTH``
words has one shingle per window of ``WIDTH`` words, a shorter one has its
whole word sequence as its only shingle, and a text without words has none.
Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
CHUNK_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BLANKS = [0x20, *range(0x09, 0x0E)]
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[_BLANKS] = False
#: The bytes of terms: digits, letters and all of UTF-8 beyond ASCII.
TERM_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection)."""
    x = x ^ (x >> _U(32))
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(29)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(32)
    return x


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_BYTE_VALUE = _byte_values()
_PLACE = mix(np.arange(11, 11 + WIDTH, dtype=np.uint64) * _U(_BASE)) | _U(1)
_powers: list[np.ndarray] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into pieces of about ``CHUNK_BYTES`` of text.

    Yields the first row, the bytes and the rows' offsets into them. NULL
    counts as the empty text.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray,
               word_byte: np.ndarray = _WORD_BYTE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of a chunk and the bytes where they start and end.

    ``word_byte`` says for each byte whether it belongs to words.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    is_word = word_byte[data]
    first = is_word.copy()
    first[1:] &= ~is_word[:-1]
    edges = offsets[offsets < len(data)]
    first[edges] = is_word[edges]
    last = is_word.copy()
    last[:-1] &= ~is_word[1:]
    edges = offsets[offsets > 0] - 1
    last[edges] = is_word[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts, ends


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of each span of an integer array."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(mix(values.astype(np.uint64) + _U(salt << 40)) * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text of a chunk, sorted within a text, and their offsets."""
    words, starts, _ = find_words(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    counts = np.diff(bounds)
    if not len(words):
        return words, np.zeros(len(offsets), np.int64)
    padded = np.concatenate([words, np.zeros(WIDTH - 1, np.uint64)])
    position = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    left = np.repeat(counts, counts) - position
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(WIDTH):
        # words past the end of a short text count as zero
        total += np.where(left > k, padded[k:k + len(words)], _U(0)) * _PLACE[k]
    short = np.repeat(counts < WIDTH, counts)
    valid = (left >= WIDTH) | (short & (position == 0))
    total += np.where(short, left, 0).astype(np.uint64)
    shingles = mix(total[valid])
    ends = np.cumsum(np.where(counts >= WIDTH, counts - WIDTH + 1, np.minimum(counts, 1)))
    begins = np.concatenate([[0], ends[:-1]])
    for a, b in zip(begins.tolist(), ends.tolist()):
        shingles[a:b].sort()
    keep = np.ones(len(shingles), dtype=bool)
    keep[1:] = shingles[1:] != shingles[:-1]
    keep[begins[begins < ends]] = True
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return shingles[keep], np.concatenate([[0], kept_before[ends]])
