"""Document quality by supervised subword embeddings.

Every word, word pair and character n-gram of a text has a learned vector,
found by its hash.  The mean vector of a document goes through a softmax over
the two classes.  Vectors and output weights are trained by stochastic gradient
descent in numpy on a bounded labelled sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from readerlens.llm.learning import labelled_sample
from readerlens.llm.text_blocks import TextBlock, span_codes, text_blocks

BUCKET_BITS = 18
GRAM_LENGTHS = (3, 5)
DIMENSIONS = 8
EPOCHS = 6
LEARNING_RATE = 0.4

_PAIR_WEIGHT = np.uint64(0xC2B2AE3D27D4EB4F)
_REPEATED = np.uint64(0x165667B19E3779F9)


def _buckets(codes: np.ndarray) -> np.ndarray:
    return (codes * _PAIR_WEIGHT >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def features(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per kind of feature: its buckets in text order, and where each document's begin and end.

    A word that equals the one before it makes the same pair whatever the word.
    """
    starts, ends = block.words()
    prefix = block.prefix_hashes()
    words = span_codes(prefix, starts, ends)
    border = block.counts_before(starts)
    yield _buckets(words), border[:-1], border[1:]
    pairs = np.where(words[1:] == words[:-1], _REPEATED, words[1:] * np.uint64(3) + words[:-1])
    yield _buckets(pairs), border[:-1], np.maximum(border[1:] - 1, border[:-1])
    for n in GRAM_LENGTHS:
        at = np.arange(max(0, len(block.data) - n))
        first, last = np.minimum(block.offsets[:-1], len(at)), np.minimum(block.offsets[1:] - n, len(at))
        yield _buckets(span_codes(prefix, at, at + n) + np.uint64(n)), first, np.maximum(last, first)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 1) -> np.ndarray:
    """Log odds of class 1 that each feature bucket adds, before the mean over a document's features.

    The vectors and the output weights stay apart while they are learned; their
    product is all that scoring needs.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((DIMENSIONS, 2), np.float32)
    bags = []
    for block in text_blocks(texts):
        kinds = list(features(block))
        for i in range(len(block)):
            ids, counts = np.unique(np.concatenate([b[s[i]:e[i]] for b, s, e in kinds]), return_counts=True)
            bags.append((ids, (counts / max(1, counts.sum())).astype(np.float32)[:, None]))
    steps, done = EPOCHS * len(bags), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(bags)):
            ids, share = bags[i]
            rate = LEARNING_RATE * (1 - done / steps)
            done += 1
            mean = (vectors[ids] * share).sum(axis=0)
            odds = mean @ output
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= rate * np.outer(mean, error)
            vectors[ids] -= rate * len(ids) ** 0.5 * share * back
    return vectors @ (output[:, 1] - output[:, 0])


def score_texts(texts: pa.Array, odds: np.ndarray) -> np.ndarray:
    """Probability of class 1 for each text; one without features scores 0.5."""
    scores = []
    for block in text_blocks(texts):
        total, count = np.zeros(len(block)), np.zeros(len(block))
        for buckets, start, end in features(block):
            sums = np.concatenate(([0.0], np.cumsum(odds[buckets], dtype=np.float64)))
            total += sums[end] - sums[start]
            count += end - start
        scores.append(1 / (1 + np.exp(-total / np.maximum(count, 1))))
    return np.concatenate(scores) if scores else np.zeros(0)


def score_quality(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for quality.

    ``labels`` (``doc_id``, ``label`` 0 or 1) names the documents of
    ``labelled_docs`` to learn from.  ``docs`` has ``doc_id`` and ``text``; other
    columns are ignored.  Returns per row ``doc_id`` and ``score``, from 0 to 1,
    higher where label 1 is likelier.  Null and empty texts, and all texts when
    there is nothing to learn from, score 0.5.
    """
    sample = labelled_sample(labelled_docs, labels)
    odds = np.zeros(1 << BUCKET_BITS, np.float32)
    if len(sample):
        odds = train(sample["text"].combine_chunks(), sample["label"].to_numpy()).astype(np.float32)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score_texts(batch.column(1), odds))],
                                             names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {id_type}, score double")
