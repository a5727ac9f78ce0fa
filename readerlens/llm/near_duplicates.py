"""Near-duplicate documents by one-permutation MinHash.

Documents are compared as sets of five-word shingles.  Every set is hashed
once; the smallest hash in each of a fixed number of bins is its signature, and
an empty bin borrows from another bin in an order that all documents share.
Runs of signature values (bands) put similar documents into the same buckets.
In a bucket every document is first paired with a few centres only, which joins
most groups with few pairs.  Which documents are the centres differs from bucket
to bucket.  Where buckets still span several groups, all their documents from
different groups are compared.  Pairs are always judged on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerlens.llm.components import connected_components, join_rows
from readerlens.llm.storage import stored
from readerlens.llm.text_blocks import TextBlock, scrambled, span_hashes, text_blocks

SHINGLE_WORDS = 5
BANDS, BAND_WIDTH = 48, 5
BINS = BANDS * BAND_WIDTH
MIN_PERCENT = 75
CENTRES = (range(1), range(1, 5))
PAIRED_MEMBERS = 32  # larger families are compared in blocks
BLOCK_SHINGLES = 1 << 19
LEAST_WEIGHT = 512  # shingles that a short document counts as, so a block has about a thousand documents at most
COMPARED_SHINGLES = 2048

_EMPTY = np.uint64(2**64 - 1)
_random = np.random.default_rng(5)
_BORROW_ORDER = np.argsort(_random.random((BINS, BINS)), axis=1).T
_WORD_WEIGHTS = _random.integers(1, 2**62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_WEIGHTS = _random.integers(1, 2**62, BAND_WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SALTS = _random.integers(1, 2**62, BANDS, dtype=np.uint64)


def shingle_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, shingle hash) pairs of a block, ordered by document.

    ASCII letters are folded to lower case.  A document with one to four words
    has its whole word sequence as its only shingle, one without words has none.
    """
    starts, ends = block.words()
    words = span_hashes(block.prefix_hashes(fold_case=True), starts, ends)
    border = block.counts_before(starts)
    n_words = np.diff(border)
    padded = np.concatenate((words, np.zeros(SHINGLE_WORDS - 1, np.uint64)))
    sums = sum(padded[i:len(words) + i] * _WORD_WEIGHTS[i] for i in range(SHINGLE_WORDS))
    doc = np.repeat(np.arange(len(block)), n_words)
    whole = border[doc + 1] - np.arange(len(words)) >= SHINGLE_WORDS
    for i in np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS)):
        first, last = border[i], border[i + 1]
        sums[first] = (words[first:last] * _WORD_WEIGHTS[:last - first]).sum() + np.uint64(last - first)
        whole[first] = True
    doc, hashes = doc[whole], scrambled(sums[whole])
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return doc[new], hashes[new]


def _signatures(n_docs: int, doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One row of bin minima per document; documents without shingles keep empty bins."""
    found = np.full((n_docs, BINS), _EMPTY)
    bins = ((hashes >> np.uint64(40)) * np.uint64(BINS) >> np.uint64(24)).astype(np.int64)
    np.minimum.at(found.reshape(-1), doc * BINS + bins, scrambled(hashes) >> np.uint64(1))
    filled = found.copy()
    rows = np.flatnonzero((found == _EMPTY).any(axis=1) & (found != _EMPTY).any(axis=1))
    for source in _BORROW_ORDER:
        if not len(rows):
            break
        part = filled[rows]
        part = np.where(part == _EMPTY, found[rows][:, source], part)
        filled[rows] = part
        rows = rows[(part == _EMPTY).any(axis=1)]
    return filled


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for block in text_blocks(batch.column(1)):
            doc, hashes = shingle_hashes(block)
            size = np.bincount(doc, minlength=len(block))
            border = np.concatenate(([0], np.cumsum(size)))

            def total(x, border=border):
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(x)))
                return (sums[border[1:]] - sums[border[:-1]]).view(np.int64)

            bands = _signatures(len(block), doc, hashes).reshape(len(block), BANDS, BAND_WIDTH)
            keys = scrambled((bands * _BAND_WEIGHTS).sum(axis=2, dtype=np.uint64) ^ _BAND_SALTS).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                ids.slice(block.first, len(block)), pa.array(size),
                pa.array(total(hashes)), pa.array(total(scrambled(hashes ^ np.uint64(SHINGLE_WORDS)))),
                pa.ListArray.from_arrays(np.arange(len(block) + 1, dtype=np.int32) * BANDS, keys.reshape(-1)),
            ], names=["doc_id", "n_shingles", "set_key1", "set_key2", "bands"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets overlap enough."""
    for batch in batches:
        texts = pa.chunked_array([batch.column("a_text"), batch.column("b_text")]).combine_chunks()
        order = np.arange(2 * len(batch)).reshape(2, -1).T.reshape(-1)  # a pair's two texts side by side
        for start in range(0, len(order), 512):
            part = order[start:start + 512]
            sizes, shared = np.zeros(len(part), np.int64), np.zeros(len(part) // 2, np.int64)
            for block in text_blocks(texts.take(pa.array(part)), block_bytes=2**62):
                doc, hashes = shingle_hashes(block)
                sizes += np.bincount(doc, minlength=len(part))
                by_pair = np.lexsort((hashes, doc // 2))
                pair, hashes = doc[by_pair] // 2, hashes[by_pair]
                twice = (pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1])
                shared += np.bincount(pair[1:][twice], minlength=len(shared))
            union = sizes[::2] + sizes[1::2] - shared
            linked = np.flatnonzero((100 * shared >= MIN_PERCENT * union) & (union > 0)) + start // 2
            yield batch.select(["a", "b"]).take(pa.array(linked))


def _confirm_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs (a, b) of class ids whose texts overlap enough."""
    a, b = (members.select(F.col("class_id").alias(side), F.col("text").alias(f"{side}_text"),
                           F.col("n_shingles").alias(f"{side}_size")) for side in "ab")
    return (pairs.join(a, "a").join(b, "b")
            .where(F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * MIN_PERCENT)
            .select("a", "b", "a_text", "b_text").mapInArrow(_confirmed, "a long, b long"))


def _grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each member's group as ``component``."""
    return (members.join(groups.select(F.col("node").alias("class_id"), "component"), "class_id", "left")
            .withColumn("component", F.coalesce("component", "class_id")))


def _star_pairs(meetings: DataFrame, groups: DataFrame, centres: range) -> DataFrame:
    """Pair every member of a bucket with the bucket's centres, unless they are in one group already.

    Flipping the ids' bits by a mask makes a different member the smallest one
    in each bucket, and for each of the bucket's centres.
    """
    grouped = _grouped(meetings, groups)
    masks = [F.xxhash64("bucket", F.lit(i)) for i in centres]
    least = [F.min(F.struct(F.col("class_id").bitwiseXOR(mask).alias("turned"), "component")).alias(f"least{i}")
             for i, mask in enumerate(masks)]
    found = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), *least)
    chosen = F.array(*(F.struct(F.col(f"least{i}.turned").bitwiseXOR(mask).alias("centre"),
                                F.col(f"least{i}.component").alias("centre_component")) for i, mask in enumerate(masks)))
    stars = found.where("low != high").select("bucket", F.inline(F.array_distinct(chosen)))
    return (grouped.join(stars, "bucket").where("component != centre_component")
            .select(F.least("class_id", "centre").alias("a"), F.greatest("class_id", "centre").alias("b")).distinct())


def _families(meetings: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """Documents that are connected over buckets which span several groups.

    ``seeks`` is false for the family's largest group, whose members needn't be
    compared with each other.  ``rows`` and ``columns`` are the numbers of blocks
    for those that seek and for all.
    """
    grouped = _grouped(meetings, groups)
    spanning = (grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("class_id").alias("first"))
                .where("low != high").select("bucket", "first"))
    met = connected_components(grouped.join(spanning, "bucket").select(F.col("first").alias("a"), F.col("class_id").alias("b")))
    family = _grouped(met.select(F.col("node").alias("class_id"), F.col("component").alias("family")), groups).join(
        members.select("class_id", F.greatest("n_shingles", F.lit(LEAST_WEIGHT)).alias("weight")), "class_id")
    sizes = (family.groupBy("family", "component").agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
             .groupBy("family").agg(F.max(F.struct("weight", "component")).alias("largest"), F.sum("weight").alias("whole"), F.sum("n").alias("n")))
    return (family.join(sizes, "family")
            .select("family", "class_id", "component", "n", (F.col("component") != F.col("largest.component")).alias("seeks"),
                    F.ceil((F.col("whole") - F.col("largest.weight")) / BLOCK_SHINGLES).alias("rows"),
                    F.ceil(F.col("whole") / BLOCK_SHINGLES).alias("columns")))


def _linked_blocks(blocks: pa.Table) -> pa.Table:
    """Compare all documents of one block with all of another; each linked one is returned with the smallest id of its group there."""
    text, seeks = blocks["text"].combine_chunks(), blocks["seeks"].to_numpy()
    docs, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for block in text_blocks(text):
        doc, found = shingle_hashes(block)
        docs.append(doc + block.first)
        hashes.append(found)
    doc, hashes = np.concatenate(docs), np.concatenate(hashes)
    size = np.bincount(doc, minlength=len(text))
    order = np.argsort(hashes, kind="stable")
    doc, hashes = doc[order], hashes[order]
    code = np.cumsum(np.concatenate(([False], hashes[1:] != hashes[:-1])))
    both = (np.bincount(code, seeks[doc]) > 0) & (np.bincount(code, ~seeks[doc]) > 0)
    doc, code = doc[both[code]], (np.cumsum(both) - 1)[code[both[code]]]
    sides = np.flatnonzero(seeks), np.flatnonzero(~seeks)
    place = np.where(seeks, np.cumsum(seeks), np.cumsum(~seeks)) - 1
    shared = np.zeros((len(sides[0]), len(sides[1])), np.int64)
    for first in range(0, np.count_nonzero(both), COMPARED_SHINGLES):
        a, b = np.searchsorted(code, (first, first + COMPARED_SHINGLES))
        holds = [np.zeros((len(side), COMPARED_SHINGLES), np.float32) for side in sides]
        for held, chosen in zip(holds, (seeks[doc[a:b]], ~seeks[doc[a:b]]), strict=True):
            held[place[doc[a:b][chosen]], code[a:b][chosen] - first] = 1
        shared += (holds[0] @ holds[1].T).astype(np.int64)
    union = size[sides[0]][:, None] + size[sides[1]] - shared
    i, j = np.nonzero(100 * shared >= MIN_PERCENT * union)
    ids, row = np.unique(blocks["class_id"].to_numpy(), return_inverse=True)
    least = np.arange(len(ids))
    join_rows(least, row[sides[0][i]], row[sides[1][j]])
    linked = least != np.arange(len(ids))
    return pa.table({"a": ids[least[linked]], "b": ids[linked]})


def _remaining_links(meetings: DataFrame, groups: DataFrame, members: DataFrame, compared: DataFrame) -> DataFrame:
    """Links between the groups that buckets still span, from comparing all their documents except the ``compared`` pairs."""
    families = stored(_families(meetings, groups, members), "families")
    small = families.where(F.col("n") <= PAIRED_MEMBERS)
    seeking = small.where("seeks").select("family", F.col("class_id").alias("seeker"), F.col("component").alias("seeker_component"))
    pairs = (seeking.join(small, "family").where("component != seeker_component")
             .select(F.least("class_id", "seeker").alias("a"), F.greatest("class_id", "seeker").alias("b")).distinct()
             .join(compared, ["a", "b"], "left_anti"))

    def numbers(count: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("class_id"), F.col(count))

    as_row = F.transform(numbers("columns"), lambda x: F.struct(own("rows").alias("row"), x.alias("column"), F.lit(True).alias("seeks")))
    as_column = F.transform(numbers("rows"), lambda x: F.struct(x.alias("row"), own("columns").alias("column"), F.lit(False).alias("seeks")))
    blocks = (families.where(F.col("n") > PAIRED_MEMBERS).join(members.select("class_id", "text"), "class_id")
              .select("family", "class_id", "text", F.inline(F.when(F.col("seeks"), F.concat(as_row, as_column)).otherwise(as_column))))
    return _confirm_pairs(pairs, members).union(
        blocks.groupBy("family", "row", "column").applyInArrow(_linked_blocks, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose five-word shingle sets overlap by 75 percent or more.

    ``docs`` has an integer ``doc_id`` without nulls and a ``text``; other
    columns are ignored.  Returns for each row ``doc_id``, ``n_shingles`` (size
    of its set), ``component_id`` (smallest id reachable over such overlaps) and
    ``kept`` (whether the document is the one that stays of its group).  Null
    and empty texts have no shingles and stay.  Repeated rows are returned as
    often as they come; an empty table gives an empty table.

    Documents with equal sets form one class, which enters the search once.  A
    pair of 75 percent overlap shares no bucket in about two of a million cases.
    Buckets whose members are still in several groups after the first turn get
    more centres in a second one, and are compared as a whole after that.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    sketches = stored(texts.mapInArrow(
        _sketches, "doc_id long, n_shingles long, set_key1 long, set_key2 long, bands array<long>"), "sketches")
    set_columns = ["n_shingles", "set_key1", "set_key2"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(*set_columns)
                     .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                     .select(*set_columns, F.col("first.doc_id").alias("class_id"), F.col("first.bands").alias("bands")),
                     "classes")
    buckets = classes.select(F.explode("bands").alias("bucket"), "class_id")
    shared = (buckets.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
              .where("low != high").select("bucket"))
    meetings = stored(buckets.join(shared, "bucket"), "meetings")
    met = meetings.select("class_id").distinct().join(classes.select("class_id", "n_shingles"), "class_id")
    members = stored(texts.join(met, texts["doc_id"] == met["class_id"]).select("class_id", "n_shingles", "text")
                     .dropDuplicates(["class_id"]), "members")

    def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
        return connected_components(links.union(groups.select(F.col("component").alias("a"), F.col("node").alias("b"))))

    groups = docs.sparkSession.createDataFrame([], "node long, component long")
    compared = docs.sparkSession.createDataFrame([], "a long, b long")
    for centres in CENTRES:
        pairs = stored(_star_pairs(meetings, groups, centres), "pairs")
        groups, compared = joined(groups, _confirm_pairs(pairs, members)), compared.union(pairs)
    groups = joined(groups, _remaining_links(meetings, groups, members, compared))

    named = classes.drop("bands").join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
    component = F.coalesce("component", "class_id", "doc_id")
    return (sketches.drop("bands").join(named, set_columns, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))
