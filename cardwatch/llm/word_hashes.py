"""Hashes of words and word shingles for whole columns of text at once.

Words are runs of anything but ASCII white space, compared with A-Z in lower
case. All steps are array operations over the bytes of an Arrow batch, so no
Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text makes a piece of its own.
PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size`` (kept up to a few pieces' size)."""
    known = _powers.get(int(base))
    if known is None or len(known) < size:
        known = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if size <= 4 * PIECE_BYTES:
            _powers[int(base)] = known
    return known[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_pieces(column: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges of about ``max_bytes`` of text.

    Yields (first row, end row, UTF-8 bytes, offsets of the rows in them); a
    null counts as an empty text.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    bytes_ = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(ends, ends[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, stop, bytes_[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def _cuts(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of a few pieces' length at most, unless a word is longer; each cut is at white space."""
    start = 0
    while start < len(data):
        end = start + 4 * PIECE_BYTES
        while end < len(data):
            space = np.flatnonzero(_SPACE[data[end:end + PIECE_BYTES]])
            if len(space):
                end += int(space[0])
                break
            end += PIECE_BYTES
        end = min(end, len(data))
        yield start, end
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of several texts, and where each text's words start.

    The second array has one entry more than there are texts. A word's hash is
    a polynomial in its bytes, taken from sums over up to a few pieces at once, so
    that a very long text takes little more memory than its hashes. With
    ``fold_case``, A-Z count as a-z.
    """
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, end in _cuts(data):
        part = data[start:end]
        space = _SPACE[part]
        begins = np.empty(len(part), dtype=bool)
        begins[0] = True
        begins[1:] = space[:-1]
        begins[offsets[(offsets >= start) & (offsets < end)] - start] = True
        starts = np.flatnonzero(begins & ~space)
        if len(starts):
            values = (_LOWER[part] if fold_case else part).astype(np.uint64) + np.uint64(1)
            values[space] = 0
            values *= _power_table(_BASE, len(part))
            sums = np.add.reduceat(values, starts)
            sums *= _power_table(_INVERSE, len(part))[starts]
            hashes.append(mix(sums))
            places.append(starts + start)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    factors = [np.uint64(2 * i + 3) * _BASE for i in range(width)]
    for _, _, data, offsets in text_pieces(column):
        words, bounds = word_hashes(data, offsets)
        rolled = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
        for i, factor in enumerate(factors):
            rolled += words[i:i + len(rolled)] * factor
        rolled = mix(rolled)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= width:
                yield np.unique(rolled[a:b - width + 1])
            elif b > a:
                short = np.uint64(b - a)
                for i in range(a, b):
                    short = short + words[i] * factors[i - a]
                yield mix(np.array([short], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
