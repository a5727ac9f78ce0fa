"""Counting quotient filters over phrases of two and three words.

A phrase is three word numbers, the last of them 0 for two words.  Their bits
are mixed by steps that can be undone and cut into a quotient, as long as one
word number, and a remainder, as long as two.  A filter holds each phrase once,
in the order of quotient and remainder, with its count.  Quotients take next to
no room, as only the distances between them are kept; remainders are kept in
full, so no two phrases are ever taken for one another.  Filters of several texts
are merged like sorted lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from readerlens.llm.text_blocks import scrambled

MERGED_AT_ONCE = 1 << 20
_SALT = np.uint64(0x9E3779B97F4A7C15)
_WORD = np.uint64(64)


def mixed(words: list[np.ndarray], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotients and remainders of phrases, given as three columns of numbers below 2**bits, at most 2**32."""
    width = np.uint64(bits)
    quotient, second, third = (column.astype(np.uint64) for column in words)
    remainder = (second << width | third) ^ scrambled(quotient + _SALT) >> (_WORD - width - width)
    return quotient ^ scrambled(remainder) >> (_WORD - width), remainder


def unmixed(quotient: np.ndarray, remainder: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrases that :func:`mixed` turned into these quotients and remainders."""
    width = np.uint64(bits)
    first = quotient ^ scrambled(remainder) >> (_WORD - width)
    rest = remainder ^ scrambled(first + _SALT) >> (_WORD - width - width)
    return first, rest >> width, rest & np.uint64((1 << bits) - 1)


@dataclass
class QuotientFilter:
    """Different phrases in order, and how often each occurs."""

    quotients: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        """Sort phrases and add up the counts of equal ones."""
        order = np.lexsort((remainders, quotients))
        quotients, remainders, counts = quotients[order], remainders[order], counts[order]
        new = np.ones(len(order), bool)
        new[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
        first = np.flatnonzero(new)
        return cls(quotients[first], remainders[first], np.add.reduceat(counts, first) if len(first) else counts)

    def parts(self, n: int, bits: int) -> Iterator[tuple[int, QuotientFilter]]:
        """Cut the filter by equal ranges of quotients into ``n`` parts; yields those that hold phrases, with their numbers."""
        ends = np.array([-(-(i << bits) // n) for i in range(n + 1)], np.uint64)
        borders = np.searchsorted(self.quotients, ends)
        for part in np.flatnonzero(np.diff(borders)).tolist():
            span = slice(borders[part], borders[part + 1])
            yield part, QuotientFilter(self.quotients[span], self.remainders[span], self.counts[span])

    def packed(self, bits: int) -> bytes:
        """The filter as compressed bytes, with the number of phrases in front."""
        columns = np.diff(self.quotients, prepend=np.uint64(0)), self.counts, self.remainders
        data = b"".join(_bytes_apart(c, size) for c, size in zip(columns, _sizes(bits), strict=True))
        return len(self.counts).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)

    @classmethod
    def unpacked(cls, data: bytes, bits: int) -> QuotientFilter:
        n, sizes = int.from_bytes(data[:8], "little"), _sizes(bits)
        whole = np.frombuffer(pa.decompress(data[8:], n * sum(sizes), "zstd"), np.uint8)
        gaps, counts, remainders = (_joined(part, n) for part in np.split(whole, np.cumsum(sizes)[:-1] * n))
        return cls(np.cumsum(gaps, dtype=np.uint64), remainders, counts)


def _sizes(bits: int) -> tuple[int, int, int]:
    """Bytes of a distance, a count and a remainder."""
    return -(-bits // 8), 4, -(-2 * bits // 8)


def _bytes_apart(values: np.ndarray, size: int) -> bytes:
    """All lowest bytes, then all second ones and so on, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _joined(data: np.ndarray, n: int) -> np.ndarray:
    values = np.zeros((n, 8), np.uint8)
    values[:, :len(data) // max(n, 1)] = data.reshape(-1, n).T
    return values.view("<u8").ravel()


def merged(filters: list[QuotientFilter]) -> Iterator[QuotientFilter]:
    """Merge filters that aren't empty, some quotients at a time; yields filters with rising quotients."""
    if not filters:
        return
    steps = sum(len(f.counts) for f in filters) // MERGED_AT_ONCE + 1
    low, high = min(int(f.quotients[0]) for f in filters), max(int(f.quotients[-1]) for f in filters) + 1
    ends = np.array([low + (high - low) * i // steps for i in range(steps + 1)], np.uint64)
    borders = [np.searchsorted(f.quotients, ends) for f in filters]
    for i in range(steps):
        spans = [slice(b[i], b[i + 1]) for b in borders]
        yield QuotientFilter.of(*(np.concatenate([getattr(f, name)[span] for f, span in zip(filters, spans, strict=True)])
                                  for name in ("quotients", "remainders", "counts")))
