"""Vectorised word scanning of Arrow text columns.

Tasks that read every word of a corpus cannot afford a Python object per word.
A :class:`WordScanner` finds all words of a batch of texts with array operations
on the column's own bytes and gives each word a 64-bit hash.  Equal words have
equal hashes; two different words share one with probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_SLACK = 1 << 16  # a block grows to the end of its last word
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> _SHIFT)) * _MIX
    x = (x ^ (x >> _SHIFT)) * _MIX
    return x ^ (x >> _SHIFT)


@dataclass
class Words:
    """The words of consecutive texts: text number, byte range in ``data`` and hash of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


class WordScanner:
    """Finds maximal runs of the given bytes; ``fold_case`` makes A-Z equal to a-z.

    In UTF-8 every byte of a character beyond ASCII is 0x80 or more, so a class of
    characters that holds all or none of those is the same class of bytes.
    """

    def __init__(self, word_bytes: np.ndarray, fold_case: bool):
        self.is_word = word_bytes
        codes = np.arange(256)
        if fold_case:
            codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
        self.value = mix(codes.astype(np.uint64) + np.uint64(0x1234567))
        self._power = powers(_BASE, BLOCK_BYTES + _SLACK)
        self._inverse = powers(_BASE_INVERSE, BLOCK_BYTES + _SLACK)

    def scan(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        """Words of the texts ``data[bounds[i]:bounds[i + 1]]``; no word crosses a bound."""
        parts = []
        lo, stop = int(bounds[0]), int(bounds[-1])
        while lo < stop:
            hi = min(lo + BLOCK_BYTES, stop)
            while hi < stop and self.is_word[data[hi]] and self.is_word[data[hi - 1]]:
                gaps = np.flatnonzero(~self.is_word[data[hi : hi + 4096]])
                hi = hi + int(gaps[0]) if len(gaps) else min(hi + 4096, stop)
            parts.append(self._block(data, lo, hi, bounds))
            lo = hi
        if not parts:
            none = np.zeros(0, dtype=np.int64)
            return Words(none, none, none, none.astype(np.uint64))
        start, end, hashes = (np.concatenate(x) for x in zip(*parts))
        return Words(np.searchsorted(bounds, start, side="right") - 1, start, end, hashes)

    def _block(self, data, lo, hi, bounds):
        block = data[lo:hi]
        inside = self.is_word[block]
        before = np.empty(len(block), dtype=bool)
        before[0] = False
        before[1:] = inside[:-1]
        cuts = bounds[np.searchsorted(bounds, lo) : np.searchsorted(bounds, hi)] - lo
        first = inside & ~before
        first[cuts] = inside[cuts]
        after = np.zeros(len(block), dtype=bool)
        after[:-1] = inside[1:] & ~first[1:]
        start = np.flatnonzero(first)
        end = np.flatnonzero(inside & ~after) + 1
        n = len(block)
        power = self._power if n < len(self._power) else powers(_BASE, n + 1)
        inverse = self._inverse if n < len(self._inverse) else powers(_BASE_INVERSE, n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.value[block] * power[:n], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
        return start + lo, end + lo, hashes


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask of the bytes in the given closed ranges."""
    mask = np.zeros(256, dtype=bool)
    for lo, hi in ranges:
        mask[lo : hi + 1] = True
    return mask


def alphanumeric_scanner() -> WordScanner:
    """Words of digits, letters and characters beyond ASCII, A-Z equal to a-z."""
    return WordScanner(byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)), fold_case=True)


def unspaced_scanner() -> WordScanner:
    """Words of anything but blanks, tabs and line ends, compared exactly."""
    return WordScanner(~byte_class((0x20, 0x20), (0x09, 0x0D)), fold_case=False)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text begins and ends; null is empty."""
    column = column.fill_null("")
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offset_type = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=offset_type)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw, bounds.astype(np.int64)


def text_runs(bounds: np.ndarray, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``max_bytes`` together; a longer text stands alone."""
    lo, n = 0, len(bounds) - 1
    while lo < n:
        hi = int(np.searchsorted(bounds, bounds[lo] + max_bytes, side="right")) - 1
        hi = min(max(hi, lo + 1), n)
        yield lo, hi
        lo = hi


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` consecutive words inside a text, and the number of its first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    first = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    total = np.zeros(n, dtype=np.uint64)
    for k, weight in enumerate(powers(_BASE, size)):
        total += words.hash[k : k + n] * weight
    return mix(total[first]), first
