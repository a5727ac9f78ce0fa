"""Language of a text by its nearest centroid.

A text becomes a normalised TF-IDF vector of hashed n-grams of one to three
bytes.  Each language is described by several centroids, found by clustering
its sample texts, because texts of one language fall into kinds.  A text gets
the language of the centroid with the largest cosine; it is rejected when it
lies further away than that centroid's own texts do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerlens.llm.learning import labelled_sample
from readerlens.llm.text_blocks import span_codes, text_blocks

DIMENSION_BITS = 12
GRAM_LENGTHS = (1, 2, 3)
CENTROIDS_PER_LANGUAGE = 4
SAMPLES_PER_LANGUAGE = 600
CLUSTER_ROUNDS = 10
REJECTED_SHARE = 0.01

_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class LanguageModel:
    """Languages of the centroids, their unit vectors, the cosine each accepts, and the n-gram weights."""

    languages: list[str]
    centroids: np.ndarray
    least_cosine: np.ndarray
    weights: np.ndarray


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed n-grams, one row per text, for a block of texts at a time."""
    size = 1 << DIMENSION_BITS
    for block in text_blocks(texts, block_bytes=1 << 19):
        prefix, counts = block.prefix_hashes(fold_case=True), np.zeros((len(block), size), np.float32)
        row = np.repeat(np.arange(len(block)) * size, np.diff(block.offsets))
        ends = np.repeat(block.offsets[1:], np.diff(block.offsets))
        for n in GRAM_LENGTHS:
            at = np.flatnonzero(np.arange(len(block.data)) + n < ends)
            buckets = (span_codes(prefix, at, at + n) * _MIX >> np.uint64(64 - DIMENSION_BITS)).astype(np.int64)
            counts += np.bincount(row[at] + buckets, minlength=counts.size).reshape(counts.shape)
        yield counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def train(texts: pa.Array, languages: np.ndarray, seed: int = 3) -> LanguageModel:
    """Cluster each language's texts by cosine."""
    rng = np.random.default_rng(seed)
    counts = np.concatenate(list(gram_counts(texts)))
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = _unit(np.log1p(counts) * weights)
    names, centroids, least = [], [], []
    for language in sorted(set(languages)):
        own = vectors[languages == language]
        centres = own[rng.permutation(len(own))[:CENTROIDS_PER_LANGUAGE]]
        for _ in range(CLUSTER_ROUNDS):
            nearest = (own @ centres.T).argmax(axis=1)
            centres = _unit(np.stack([own[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k]
                                      for k in range(len(centres))]))
        cosines = own @ centres.T
        nearest = cosines.argmax(axis=1)
        for k, centre in enumerate(centres):
            names.append(language)
            centroids.append(centre)
            close = cosines[nearest == k, k]
            least.append(np.quantile(close, REJECTED_SHARE) if len(close) else 1.0)
    return LanguageModel(names, np.stack(centroids), np.array(least), weights)


def identify_language(docs: DataFrame, labelled_docs: DataFrame) -> DataFrame:
    """Name the language of every document.

    ``labelled_docs`` has ``doc_id``, ``text`` and ``lang``; a bounded sample of
    each language is learned from.  ``docs`` has ``doc_id`` and ``text``; other
    columns are ignored.  Returns per row ``doc_id``, ``lang_pred`` (the nearest
    learned language, or ``und`` if the text is null or has no letter, or there
    is nothing to learn from), ``score`` (cosine to the nearest centroid) and
    ``rejected`` (the text is unlike any text of that language learned from, so
    the prediction should not be relied on).
    """
    sample = labelled_sample(labelled_docs, labelled_docs.select("doc_id", labelled_docs["lang"].alias("label")),
                             SAMPLES_PER_LANGUAGE)
    model = train(sample["text"].combine_chunks(), np.array(sample["label"].to_pylist())) if len(sample) else None

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, cosine = [], []
            for counts in gram_counts(batch.column("text")):
                cosines = _unit(np.log1p(counts) * model.weights) @ model.centroids.T
                best.append(cosines.argmax(axis=1))
                cosine.append(cosines.max(axis=1))
            best = np.concatenate(best) if best else np.zeros(0, int)
            cosine = np.concatenate(cosine) if cosine else np.zeros(0)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("has_letter"), pa.array(model.languages).take(pa.array(best)),
                pa.array(np.clip(cosine, 0, 1).astype(float)), pa.array(cosine < model.least_cosine[best]),
            ], names=["doc_id", "has_letter", "lang", "cosine", "far"])

    read = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    if model is None:
        return read.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = read.mapInArrow(nearest, f"doc_id {id_type}, has_letter boolean, lang string, cosine double, far boolean")
    known = F.col("has_letter")
    return found.select("doc_id", F.when(known, F.col("lang")).otherwise("und").alias("lang_pred"),
                        F.when(known, F.col("cosine")).otherwise(0.0).alias("score"), (~known | F.col("far")).alias("rejected"))
