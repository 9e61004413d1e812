"""Words and byte hashes of many texts at once, as numpy arrays over Arrow string buffers.

A word is a maximal run of bytes other than ASCII white space (0x20, 0x09 to 0x0D). All work is
done on the concatenated bytes of a slice of rows, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_USUAL = 2 * SLICE_BYTES
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole output (splitmix64's last steps)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def _powers(n: int, inverse: bool) -> np.ndarray:
    out = np.full(n, _INVERSE if inverse else _ODD, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_usual_powers = cache(_powers)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse, modulo 2**64.

    Those for slices of the usual size are kept; longer ones last as long as their text is worked on.
    """
    return _usual_powers(_USUAL, inverse)[:n] if n <= _USUAL else _powers(n, inverse)


class Slice:
    """The texts of some rows as one byte array; ``offsets[i]:offsets[i + 1]`` is row ``i``."""

    def __init__(self, rows: pa.RecordBatch | None, data: np.ndarray, offsets: np.ndarray):
        self.rows, self.data, self.offsets = rows, data, offsets

    def hash_sums(self) -> np.ndarray:
        """Running sums from which ``span_hashes`` reads the hash of any span."""
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * powers(len(self.data)), out=sums[1:])
        return sums

    def words(self, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every word, in text order; ``space`` marks the bytes between words."""
        inside = ~space[self.data]
        before = np.zeros(len(inside), dtype=bool)
        before[1:] = inside[:-1]
        after = np.zeros(len(inside), dtype=bool)
        after[:-1] = inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        before[edges] = False
        after[edges - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1


    def pieces(self, breaks: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
        """The slice itself, or a single long text in pieces of about ``limit`` bytes, each cut before a byte of ``breaks``."""
        if len(self.data) <= 2 * limit or len(self.offsets) != 2:
            yield self
            return
        start = 0
        while start < len(self.data):
            end = start + limit
            while end < len(self.data):
                found = np.flatnonzero(breaks[self.data[end : end + limit]])
                if len(found):
                    end += int(found[0])
                    break
                end += limit
            end = min(end, len(self.data))
            yield Slice(self.rows, self.data[start:end], np.array([0, end - start]))
            start = end

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and row of every word, in text order. Long texts take no more memory at once than a slice."""
        found = []
        for piece in self.pieces(SPACE):
            starts, ends, rows = piece.words()
            found.append((span_hashes(piece.hash_sums(), starts, ends), rows))
        hashes, rows = zip(*found, strict=True) if found else ([np.zeros(0, np.uint64)], [np.zeros(0, np.int64)])
        return np.concatenate(hashes), np.concatenate(rows)


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``starts:ends``: equal bytes give equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def value_hashes(values: list[bytes]) -> np.ndarray:
    """64-bit hashes of separate byte strings, equal to ``span_hashes`` of the same bytes."""
    data = np.frombuffer(b"".join(values), dtype=np.uint8)
    offsets = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum([len(value) for value in values], out=offsets[1:])
    return span_hashes(Slice(None, data, offsets).hash_sums(), offsets[:-1], offsets[1:])


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Order-sensitive hashes of every ``length`` neighbouring values."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        total = mix(total * _ODD + hashes[i : i + n])
    return total


def slices(
    batches: Iterator[pa.RecordBatch], column: str, lower: bool = False, limit: int = SLICE_BYTES
) -> Iterator[Slice]:
    """Cut batches into slices of about ``limit`` text bytes; a longer text is a slice of its own.

    NULL texts are empty. ``lower`` lower-cases A to Z.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        if not len(texts):
            continue
        _, at, values = texts.buffers()
        offsets = np.frombuffer(at, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            part = data[offsets[first] : offsets[last]]
            yield Slice(
                batch.slice(first, last - first),
                LOWER[part] if lower else part,
                offsets[first : last + 1] - offsets[first],
            )
            first = last
