"""Whole Arrow columns of text as byte arrays, with hashes of any substring.

Operators that look at every word or every byte of a corpus work on blocks of
consecutive documents.  A block holds the documents' UTF-8 bytes, each followed
by a line feed, so no word or line spans two documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18  # working on a block takes some hundred bytes of memory per byte of text
SLICE_ROWS = 2000
WORD_BREAKS = b" \t\n\v\f\r"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(WORD_BREAKS)] = True
_IS_TOKEN = np.zeros(256, bool)
_IS_TOKEN[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_IS_TOKEN[128:] = True
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash multiplier, kept for the next block."""
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, BLOCK_BYTES + 1), _MULTIPLIER)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers[:n]


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class TextBlock:
    """Consecutive documents: ``data[offsets[i]:offsets[i + 1] - 1]`` holds document ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each word, in order; words are runs without ASCII white space."""
        return self._runs(~_IS_BREAK[self.data])

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`words`, for runs of letters and digits without ASCII punctuation."""
        return self._runs(_IS_TOKEN[self.data])

    @staticmethod
    def _runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            edges = np.concatenate(([0], edges))
        return edges[::2], edges[1::2]

    def counts_before(self, positions: np.ndarray) -> np.ndarray:
        """For each document border, how many of the sorted positions lie before it."""
        return np.searchsorted(positions, self.offsets)

    def prefix_hashes(self, fold_case: bool = False) -> np.ndarray:
        codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[self.data]
        codes *= powers(len(codes))
        sums = np.empty(len(codes) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(codes, out=sums[1:])
        return sums


def span_codes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code of the bytes of each span, the same for equal bytes in any block; its high bits are well spread."""
    return (prefix[ends] - prefix[starts]) * inverse_powers(len(prefix))[starts]


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Like :func:`span_codes`, with all bits well spread."""
    return scrambled(span_codes(prefix, starts, ends))


_inverse = np.ones(1, np.uint64)


def inverse_powers(n: int) -> np.ndarray:
    """Powers of the multiplier's inverse modulo 2**64, which shift a span's hash to the origin."""
    global _inverse
    if len(_inverse) < n:
        grown = np.full(max(n, BLOCK_BYTES + 1), np.uint64(pow(int(_MULTIPLIER), -1, 2**64)))
        grown[0] = 1
        _inverse = np.multiply.accumulate(grown)
    return _inverse[:n]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about ``block_bytes``; a null text is an empty one."""
    text = pa.large_string()
    for top in range(0, len(column), max(SLICE_ROWS, block_bytes >> 10)):
        part = column.slice(top, max(SLICE_ROWS, block_bytes >> 10)).cast(text)
        ended = pc.binary_join_element_wise(pc.fill_null(part, ""), pa.scalar("\n", text), pa.scalar("", text))
        _, offset_buffer, data_buffer = ended.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[ended.offset:ended.offset + len(ended) + 1]
        data = np.frombuffer(data_buffer, np.uint8)
        row = 0
        while row < len(ended):
            last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
            yield TextBlock(top + row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
            row = last
