"""Quality rules: counts per document, and boilerplate found by labelling its lines.

A linear-chain conditional random field labels each line as content or
boilerplate from how the line looks and how its neighbours are labelled.  The
likeliest label sequence, by the Viterbi algorithm, gives the share of words in
content lines, which decides whether the document stays.

Labels are given for documents, not lines.  The lines to learn from are labelled
by looks that many bad documents have and hardly any good ones, wherever such a
line stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerlens.llm.chain_fields import best_labels, fit
from readerlens.llm.learning import labelled_sample
from readerlens.llm.text_blocks import TextBlock, scrambled, span_hashes, text_blocks

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
SAMPLES_PER_CLASS = 1500
LEVELS = 8
TELLING_SHARE = 0.02  # of bad documents have a line that looks so
MAX_GOOD_SHARE = 0.1  # good documents with such a line for each bad one, both as shares

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_UPPER = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
_IS_MARK = np.isin(np.arange(256), list(b"!?.,;:"))


@dataclass
class Lines:
    """The lines with words of a block: their document, words, equal earlier line, and features."""

    doc: np.ndarray
    words: np.ndarray
    repeated: np.ndarray
    features: np.ndarray


def _sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[borders]
    return total[1:] - total[:-1]


def _seen_before(groups: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether an equal key came earlier in its group, and whether one comes at all."""
    order = np.lexsort((keys, groups))
    same = (groups[order][1:] == groups[order][:-1]) & (keys[order][1:] == keys[order][:-1])
    earlier, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return earlier, any_other


def document_lines(block: TextBlock) -> tuple[Lines, dict[str, np.ndarray]]:
    """The lines of a block's documents, and the counts of :data:`COUNTS` per document."""
    data = block.data
    starts, ends = block.words()
    prefix = block.prefix_hashes()
    border = block.counts_before(starts)
    words = span_hashes(prefix, starts, ends)
    doc_of_word = np.repeat(np.arange(len(block)), np.diff(border))
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] = 1
    in_word[ends] -= 1
    letters = (np.cumsum(in_word[:-1]) > 0) & ((data & 0xC0) != 0x80)

    whole = np.flatnonzero(border[doc_of_word + 1] - np.arange(len(words)) >= WINDOW_WORDS)
    windows = sum(words[whole + i] * np.uint64(2 * i + 3) ** np.uint64(9) for i in range(WINDOW_WORDS))
    _, repeated = _seen_before(doc_of_word[whole], scrambled(windows))
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, whole[repeated], 1)
    np.add.at(cover, whole[repeated] + WINDOW_WORDS, -1)
    in_repeat = np.cumsum(cover[:-1]) > 0

    line_ends = np.flatnonzero(data == ord("\n"))
    borders = np.concatenate(([0], line_ends + 1))
    n_words = np.diff(np.searchsorted(starts, borders))
    full = n_words > 0
    doc = np.searchsorted(block.offsets, borders[:-1], "right") - 1
    earlier = np.zeros(len(line_ends), bool)
    earlier[full], _ = _seen_before(doc[full], span_hashes(prefix, borders[:-1][full], line_ends[full]))

    chars = np.maximum(_sums(letters, borders), 1)
    word_border = np.searchsorted(starts, borders)
    repeated_next = np.concatenate((words[1:] == words[:-1], [False]))[:len(words)]
    shares = np.stack([
        np.log2(n_words + 1) / 8, chars / np.maximum(n_words, 1) / 16, _sums(_IS_SYMBOL[data], borders) / chars * 4,
        _sums(_IS_UPPER[data], borders) / chars, _sums(_IS_MARK[data], borders) / np.maximum(n_words, 1) / 2,
        _sums(repeated_next, word_border) / np.maximum(n_words, 1), _sums(in_repeat, word_border) / np.maximum(n_words, 1),
        earlier.astype(float),
    ], axis=1)
    levels = np.minimum((shares * LEVELS).astype(np.int64), LEVELS - 1) + np.arange(shares.shape[1]) * LEVELS
    counts = {
        "n_words": np.diff(border), "word_chars": _sums(letters, block.offsets), "n_symbols": _sums(_IS_SYMBOL[data], block.offsets),
        "n_dup_lines": np.bincount(doc[earlier], minlength=len(block)), "n_repeat_words": _sums(in_repeat, border),
    }
    return Lines(doc[full], n_words[full], earlier[full], levels[full]), counts


def _begins(doc: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], doc[1:] != doc[:-1]))[:len(doc)]


def boilerplate_looks(lines: Lines, good: np.ndarray) -> np.ndarray:
    """For each feature, whether it tells boilerplate: common in bad documents and rare in good ones."""
    size = lines.features.shape[1] * LEVELS
    pairs = np.unique(np.repeat(lines.doc, lines.features.shape[1]) * size + lines.features.ravel())
    in_good, feature = good[pairs // size], pairs % size
    good_share = np.bincount(feature[in_good], minlength=size) / good.sum()
    bad_share = np.bincount(feature[~in_good], minlength=size) / (~good).sum()
    return (bad_share >= TELLING_SHARE) & (good_share <= MAX_GOOD_SHARE * bad_share)


def train(texts: pa.Array, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label the lines of sample documents as content (1) or boilerplate (0) and fit the field to them."""
    (block,) = text_blocks(texts, block_bytes=2**62)
    lines, _ = document_lines(block)
    content = ~boilerplate_looks(lines, good)[lines.features].any(axis=1)
    return fit(lines.features, lines.features.shape[1] * LEVELS, content.astype(np.int64), _begins(lines.doc), rounds=200)


def content_lines(lines: Lines, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The likeliest labels of a block's lines: 1 for content, 0 for boilerplate."""
    weights, follows = model
    return best_labels(weights[lines.features].sum(axis=1), _begins(lines.doc), follows)


def apply_line_rules(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count what the quality rules need and decide which documents stay.

    Words are runs without ASCII white space.  Returns per row ``doc_id`` and

    * ``n_words`` and ``word_chars``, the characters in them;
    * ``n_symbols``, the characters ``#*$%&|<>``;
    * ``n_dup_lines``, the lines with a word that equal an earlier one;
    * ``n_repeat_words``, the words in five-word windows that the text holds twice or more;
    * ``base_failed``: fewer than 10 words, or over 20 percent of them repeated so;
    * ``content_share``: the share of words in lines labelled as content;
    * ``kept``: the base rules hold and at least half the words are content.

    ``labels`` (``doc_id``, ``label`` 0 or 1) names good (1) and bad documents of
    ``labelled_docs`` to learn from; without both kinds every line counts as
    content.  Null and empty texts have no words and fail.  Rows that repeat are
    judged one by one, and an empty table gives an empty table.
    """
    sample = labelled_sample(labelled_docs, labels, SAMPLES_PER_CLASS)
    good = sample["label"].to_numpy().astype(bool)
    model = train(sample["text"].combine_chunks(), good) if good.any() and not good.all() else None

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                lines, counts = document_lines(block)
                content = content_lines(lines, model) if model else np.ones(len(lines.doc))
                share = np.bincount(lines.doc, lines.words * content, len(block)) / np.maximum(counts["n_words"], 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), *(pa.array(counts[c], pa.int64()) for c in COUNTS), pa.array(share)],
                    names=["doc_id", *COUNTS, "content_share"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(
        judged, f"doc_id {id_type}, {', '.join(f'{c} long' for c in COUNTS)}, content_share double")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("content_share") >= MIN_CONTENT_SHARE))
