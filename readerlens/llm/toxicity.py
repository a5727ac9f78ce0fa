"""Toxic spans by a linear-chain conditional random field over tokens.

Each token of a text is tagged toxic or not from its letters and its
neighbours' tags.  The probabilities of the tags, from the forward-backward
algorithm, add up to a score of the document and show which characters offend.

Labels are given for documents, not tokens.  The tokens to learn from are
labelled by words and word beginnings that hardly occur in the other
documents: those common in toxic documents, and as few more as account for the
rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from readerlens.llm.chain_fields import feature_marginals, fit, marginals
from readerlens.llm.learning import in_order, sample_rows
from readerlens.llm.text_blocks import TextBlock, span_codes, text_blocks

BUCKET_BITS = 18
BEGINNINGS = (4, 5, 6)
SAMPLES_PER_CLASS = 1500
COMMON_SHARE = 0.03
PICKED_SHARE = 0.01
MIN_DOCUMENTS = 4
MAX_CLEAN_SHARE = 0.02
SPAN_PROBABILITY = 0.5

_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class ToxicityModel:
    """Weights of the hashed token features, scores of following tags, and the line from expected toxic tokens to odds."""

    weights: np.ndarray
    follows: np.ndarray
    slope: float
    offset: float


def _token_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, feature buckets (whole token, its beginnings, its ending) and first-of-text marks of all tokens."""
    starts, ends = block.tokens()
    prefix = block.prefix_hashes(fold_case=True)
    parts = [(starts, ends)] + [(starts, np.minimum(starts + n, ends)) for n in BEGINNINGS] + [(np.maximum(ends - 4, starts), ends)]
    found = np.stack([span_codes(prefix, a, b) + np.uint64(k) for k, (a, b) in enumerate(parts)], axis=1)
    begins = np.zeros(len(starts), bool)
    first = block.counts_before(starts)
    begins[first[:-1][first[:-1] < first[1:]]] = True
    return starts, ends, (found * _MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), begins


def _document_features(features: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Each document's different features but the endings, as document times the number of buckets plus feature."""
    kinds = features[:, :len(BEGINNINGS) + 1]
    return np.unique(np.repeat(doc, kinds.shape[1]).astype(np.int64) * (1 << BUCKET_BITS) + kinds.ravel())


def _toxic_features(pairs: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """From pairs of :func:`_document_features`, mark the features that tell toxic documents from others.

    Common ones are all marked.  For documents without any, the feature that
    explains most of them is picked, again and again.
    """
    size = 1 << BUCKET_BITS
    in_doc, feature = pairs // size, pairs % size
    clean = np.bincount(feature[~toxic[in_doc]], minlength=size)
    dirty = np.bincount(feature[toxic[in_doc]], minlength=size)
    telling = toxic[in_doc] & (clean <= MAX_CLEAN_SHARE * dirty)[feature]
    in_doc, feature = in_doc[telling], feature[telling]
    chosen = np.bincount(feature, minlength=size) >= max(COMMON_SHARE * toxic.sum(), MIN_DOCUMENTS)
    rest = ~np.isin(in_doc, in_doc[chosen[feature]])
    in_doc, feature = in_doc[rest], feature[rest]
    while len(feature):
        new = np.bincount(feature, minlength=size)
        if new.max() < max(PICKED_SHARE * toxic.sum(), MIN_DOCUMENTS):
            break
        best = new.argmax()
        chosen[best] = True
        rest = ~np.isin(in_doc, in_doc[feature == best])
        in_doc, feature = in_doc[rest], feature[rest]
    return chosen


def _expected_toxic(probability: np.ndarray, border: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0.0], np.cumsum(np.where(probability > 0.2, probability, 0))))
    return np.log(np.maximum(sums[border[1:]] - sums[border[:-1]], 0) + 0.01)


def train(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Label the tokens of the sample, fit the field to them and calibrate the document score."""
    found, pairs = [], []
    for block in text_blocks(texts):
        starts, _, features, begins = _token_features(block)
        n_tokens = np.diff(block.counts_before(starts))
        found.append((features, begins, n_tokens))
        pairs.append(_document_features(features, np.repeat(np.arange(len(block)) + block.first, n_tokens)))
    features, begins, n_tokens = (np.concatenate(column) for column in zip(*found, strict=True))
    border = np.concatenate(([0], np.cumsum(n_tokens)))
    doc = np.repeat(np.arange(len(n_tokens)), n_tokens)
    chosen = _toxic_features(np.concatenate(pairs), toxic)
    tags = (chosen[features[:, :len(BEGINNINGS) + 1]].any(axis=1) & toxic[doc]).astype(np.int64)
    weights, follows = fit(features, 1 << BUCKET_BITS, tags, begins)
    amount = _expected_toxic(feature_marginals(weights, features, begins, follows), border)
    slope, offset = 1.0, 0.0
    for _ in range(2000):
        error = toxic - 1 / (1 + np.exp(-slope * amount - offset))
        slope += 0.5 * (error * amount).mean()
        offset += 0.5 * error.mean()
    return ToxicityModel(weights.astype(np.float32), follows, slope, offset)


def _char_positions(block: TextBlock) -> np.ndarray:
    """How many characters of its document come before each byte."""
    chars = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
    return chars[:-1] - np.repeat(chars[block.offsets[:-1]], np.diff(block.offsets))


def tag_texts(texts: pa.Array, model: ToxicityModel) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
    """For blocks of texts: document scores and lists of toxic spans."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    for block in text_blocks(texts):
        starts, ends, features, begins = _token_features(block)
        border = block.counts_before(starts)
        probability = marginals(model.weights[features].sum(axis=1), begins, model.follows)
        score = 1 / (1 + np.exp(-model.slope * _expected_toxic(probability, border) - model.offset))
        score[border[1:] == border[:-1]] = 0
        tagged = np.flatnonzero(probability >= SPAN_PROBABILITY)
        chars = _char_positions(block)
        spans = pa.StructArray.from_arrays([pa.array(chars[starts[tagged]], pa.int32()), pa.array(chars[ends[tagged]], pa.int32())],
                                           fields=list(span))
        yield score, pa.ListArray.from_arrays(pa.array(np.searchsorted(tagged, border), pa.int32()), spans)


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on all rows of a task; gives no row unless both labels occur."""
    batches = list(batches)
    if batches:
        sample = in_order(pa.Table.from_batches(batches))
        toxic = sample["label"].to_numpy().astype(bool)
        if toxic.any() and not toxic.all():
            model = train(sample["text"].combine_chunks(), toxic)
            yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "follows": [model.follows.tobytes()],
                                              "slope": [float(model.slope)], "offset": [float(model.offset)]})


def fit_toxicity(labelled_docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of the documents that ``labels`` (``doc_id``, ``label`` 0 or 1) names.

    The sample, a few thousand documents, is learned from in one task, which
    returns the model.  Without labels of both kinds, the model finds nothing toxic.
    """
    sample = sample_rows(labelled_docs, labels, SAMPLES_PER_CLASS)
    found = sample.repartition(1).mapInArrow(_fitted, "weights binary, follows binary, slope double, offset double").first()
    if found:
        return ToxicityModel(np.frombuffer(found["weights"], np.float32), np.frombuffer(found["follows"]).reshape(2, 2), found["slope"], found["offset"])
    return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), np.array([[0.0, -30.0], [0.0, 0.0]]), 1.0, -30.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every document for toxicity and point at the offending words.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns per
    row ``doc_id``, ``score`` from 0 to 1, and ``toxic_spans``, a list of
    character positions (``start``, ``end``) of toxic words.  Null texts and
    texts without letters or digits score 0.
    """
    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for score, spans in tag_texts(batch.column(1), model):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(score)), pa.array(score), spans],
                                                 names=["doc_id", "score", "toxic_spans"])
                row += len(score)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        tagged, f"doc_id {id_type}, score double, toxic_spans array<struct<start:int,end:int>>")


def without_toxic(docs: DataFrame, model: ToxicityModel, least_score: float) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below ``least_score``."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score for score, _ in tag_texts(batch.column("text"), model)]
            yield batch.filter(pa.array(np.concatenate(scores) < least_score)) if scores else batch

    return docs.mapInArrow(clean, docs.schema)
