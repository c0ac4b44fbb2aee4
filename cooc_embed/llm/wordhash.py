"""64-bit codes of words and word sequences, computed on whole texts with numpy.

A word's code is a polynomial hash of its UTF-8 bytes, taken from one running sum
over the text, so a text costs a few array operations however many words it has.
Texts are read in pieces of about a megabyte, which bounds memory for long ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15
SEQUENCE = 0xD6E8FEB86659FD93
WHITE_SPACE = bytes([32, *range(9, 14)])
#: Everything in ASCII but letters and digits.
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit codes, so that their order is as good as random."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sequence_codes(words: np.ndarray, length: int) -> np.ndarray:
    """Codes of every run of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, factor = np.zeros(n, np.uint64), 1
    for k in range(length):
        total += words[k : k + n] * np.uint64(factor)
        factor = factor * SEQUENCE % 2**64
    return mix(total)


class WordHasher:
    """Splits UTF-8 text at the bytes ``breaks``; ``fold`` equates A-Z with a-z."""

    def __init__(self, breaks: bytes = WHITE_SPACE, fold: bool = False):
        self.value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        if fold:
            self.value[65:91] = self.value[97:123]
        self.breaks = np.zeros(256, bool)
        self.breaks[list(breaks)] = True
        self.power = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.power):
            size = 1 << int(n).bit_length()
            for name, base in (("power", BASE), ("inverse", pow(BASE, -1, 2**64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))

    def words(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code, first byte and end byte of every word of ``text`` (an array of bytes)."""
        found, at = [], 0
        while at < len(text):
            end = min(at + PIECE, len(text))
            if end < len(text):
                inside = np.flatnonzero(self.breaks[text[at:end]])
                while not len(inside) and end < len(text):
                    start, end = end, min(end + PIECE, len(text))
                    inside = np.flatnonzero(self.breaks[text[start:end]]) + (start - at)
                end = at + int(inside[-1]) + 1 if len(inside) else len(text)
            codes, starts, ends = self._piece(text[at:end])
            found.append((codes, starts + at, ends + at))
            at = end
        if not found:
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        return found[0] if len(found) == 1 else tuple(map(np.concatenate, zip(*found)))

    def _piece(self, text: np.ndarray):
        self._grow(len(text) + 1)
        inside = np.zeros(len(text) + 2, np.int8)
        inside[1:-1] = ~self.breaks[text]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.value[text] * self.power[: len(text)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverse[starts]), starts, ends


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each value of a string column, without copies; null is empty."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    missing = column.is_null().to_numpy(zero_copy_only=False)
    for k in range(len(column)):
        yield data[0:0] if missing[k] else data[offsets[k] : offsets[k + 1]]


def longs(codes: np.ndarray) -> pa.Array:
    """Codes as Spark's signed ``long``."""
    return pa.array(np.ascontiguousarray(codes, np.uint64).view(np.int64))


def nested(parts: list[np.ndarray]) -> pa.Array:
    """One array of longs per row."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), longs(flat))
