"""Packing of token sequences into windows of several lengths.

Documents are cut into whole windows of the longest size; what is left of each
is routed to the smallest window size that holds it.  Each size is packed in
turn, from the longest, and the gap that a document leaves in its window is
filled from the shorter sizes.  Windows are then dealt into training steps that
hold the same number of tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from readerlens.llm.text_blocks import TextBlock, span_hashes, text_blocks

WINDOW = 4096
WINDOW_SIZES = (4096, 2048, 1024, 512)
STEP_TOKENS = 16 * WINDOW
POOL_BYTES = 4 << 20
MAX_KNOWN_WORDS = 2_000_000

_IS_STOP = np.isin(np.arange(256), list(b".,"))
_IS_LETTER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))


class WordEncoder:
    """A tokenizer that remembers the ids of words by their hashes.

    It fits lower-casing tokenizers that split at white space, and between a
    letter and a full stop or comma, before anything else.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each Spark task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, sizes.sum())))

    @staticmethod
    def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and hashes of words; a last full stop or comma after a letter is a word of its own."""
        starts, ends = block.words()
        marked = np.flatnonzero((ends - starts > 1) & _IS_STOP[block.data[ends - 1]] & _IS_LETTER[block.data[ends - 2]])
        cut = ends[marked] - 1
        starts, ends = np.insert(starts, marked + 1, cut), np.insert(ends, marked, cut)
        ascii_only = np.diff(np.concatenate(([0], np.cumsum(block.data >= 128)))[np.stack((starts, ends))], axis=0)[0] == 0
        hashes = span_hashes(block.prefix_hashes(), starts, ends)
        hashes[ascii_only] = span_hashes(block.prefix_hashes(fold_case=True), starts[ascii_only], ends[ascii_only])
        return starts, ends, hashes

    def __call__(self, block: TextBlock, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, each text followed by ``end_id``, and the border of each text in them."""
        if len(self.hashes) > MAX_KNOWN_WORDS:
            self._forget()
        starts, ends, hashes = self._words(block)
        distinct, example, word = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        unknown = np.append(self.hashes, np.uint64(0))[at] != distinct
        unknown[at == len(self.hashes)] = True
        if unknown.any():
            data, spans = block.data.tobytes(), example[unknown]
            self._learn(distinct[unknown], [data[a:b].decode() for a, b in zip(starts[spans].tolist(), ends[spans].tolist(), strict=True)])
            at = np.searchsorted(self.hashes, distinct)
        first, sizes = self.first[at][word], self.sizes[at][word]
        before = np.concatenate(([0], np.cumsum(sizes)))
        text_borders = before[block.counts_before(starts)]
        ids = self.ids[np.repeat(first - before[:-1], sizes) + np.arange(before[-1])]
        return np.insert(ids, text_borders[1:], end_id), text_borders + np.arange(len(text_borders))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder that a Python worker keeps from task to task."""
    return WordEncoder(tokenizer_json)


def _pools(texts: pa.Array, encode: WordEncoder, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids of about ``POOL_BYTES`` of text at a time: the first text's row, all ids, and the border of each text in them."""
    first, size, found = 0, 0, []
    for block in text_blocks(texts):
        found.append(encode(block, end_id))
        size += len(block.data)
        if size >= POOL_BYTES or block.first + len(block) == len(texts):
            ids = np.concatenate([ids for ids, _ in found])
            borders = np.cumsum(np.concatenate([[0], *(np.diff(borders) for _, borders in found)]))
            yield first, ids, borders
            first, size, found = block.first + len(block), 0, []


def pack(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place documents of these lengths into windows without padding.

    Returns the pieces as rows (document, start in it, length, window, offset in
    the window), and the windows' sizes.  Every size is a power of two: the last
    tokens go to ever smaller windows.
    """
    pieces, sizes = [], []
    waiting: dict[int, list[tuple[int, int, int]]] = {size: [] for size in WINDOW_SIZES}

    def route(doc: int, start: int, length: int) -> None:
        waiting[next(size for size in reversed(WINDOW_SIZES) if length <= size)].append((doc, start, length))

    for doc, length in enumerate(lengths.tolist()):
        start = 0
        while length - start >= WINDOW:
            pieces.append((doc, start, WINDOW, len(sizes), 0))
            sizes.append(WINDOW)
            start += WINDOW
        if start < length:
            route(doc, start, length - start)

    left = sum(length for pile in waiting.values() for _, _, length in pile)
    for size in WINDOW_SIZES:
        fillers = [s for s in WINDOW_SIZES if s < size] + [s for s in reversed(WINDOW_SIZES) if s >= size]
        while waiting[size]:
            room = size if left >= size else 1 << (left.bit_length() - 1)
            offset, number = 0, len(sizes)
            pile = waiting[size]
            while offset < room:
                pile = pile if pile else next(waiting[s] for s in fillers if waiting[s])
                doc, start, length = pile.pop()
                taken = min(length, room - offset)
                pieces.append((doc, start, taken, number, offset))
                if taken < length:
                    route(doc, start + taken, length - taken)
                offset += taken
                pile = next((waiting[s] for s in fillers if waiting[s]), [])
            sizes.append(room)
            left -= room
    return np.array(pieces, np.int64).reshape(-1, 5), np.array(sizes, np.int64)


def balanced_steps(sizes: np.ndarray) -> np.ndarray:
    """Deal windows into steps of ``STEP_TOKENS``; sorted powers of two fill every step but the last exactly."""
    longest_first = np.argsort(-sizes, kind="stable")
    steps = np.empty(len(sizes), np.int64)
    steps[longest_first] = (np.cumsum(sizes[longest_first]) - 1) // STEP_TOKENS
    return steps


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, with_ids: bool = True) -> DataFrame:
    """Tokenize documents and pack them into windows of at most 4096 tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_json`` is a ``tokenizers`` file's content, of a tokenizer as
    :class:`WordEncoder` expects.  A document is its ids and ``end_id``;
    a null text has ``end_id`` only.  Returns one row per piece of a document:

    * ``doc_id``, ``start`` and ``length`` in the document, ``doc_tokens`` in all;
    * ``ids_crc32`` of the piece's ids as little-endian unsigned 32-bit numbers;
    * ``sequence_id`` and ``offset``: its window and its place there;
    * ``window_size``, a power of two that the window's pieces fill, and ``step_id``;
    * with ``with_ids``, ``token_ids``.

    Documents are packed with others of their input partition, a few thousand at
    a time, so nothing is shuffled and a lost task is simply run again.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_json)
        next_window = next_step = TaskContext.get().partitionId() << 40
        for batch in batches:
            for row, ids, borders in _pools(batch.column(1), encode, end_id):
                lengths = np.diff(borders)
                pieces, sizes = pack(lengths)
                doc, start, length, window, offset = pieces.T
                steps = balanced_steps(sizes)
                first = borders[doc] + start
                spans = list(zip(first.tolist(), (first + length).tolist(), strict=True))
                little = np.ascontiguousarray(ids, "<u4")
                columns = {
                    "doc_id": batch.column(0).slice(row, len(lengths)).take(pa.array(doc)), "start": start, "length": length,
                    "ids_crc32": np.fromiter((zlib.crc32(little[a:b]) for a, b in spans), np.int64, len(spans)),
                    "doc_tokens": lengths[doc], "sequence_id": next_window + window, "offset": offset,
                    "window_size": sizes[window], "step_id": next_step + steps[window],
                }
                if with_ids:
                    at = np.repeat(first - (np.cumsum(length) - length), length) + np.arange(length.sum())
                    columns["token_ids"] = pa.ListArray.from_arrays(
                        pa.array(np.concatenate(([0], np.cumsum(length))), pa.int32()), pa.array(ids[at].astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)
                next_window += len(sizes)
                next_step += int(steps.max(initial=-1)) + 1

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
              "window_size long, step_id long" + ", token_ids array<int>" * with_ids)
    return docs.select("doc_id", "text").mapInArrow(packed, schema)
