"""A Merkle tree over a dataset, to prove that single documents are unchanged.

Every document has a digest of its columns.  The digests of a language are
joined in pairs, level by level, until one is left; the languages' digests are
joined to the dataset's root in the same way.

The tree is stored as records that lead from a digest to its descendants ten
levels below, about a thousand of them.  A request for a document descends from
the root by the digits of the document's position: each digit opens one record,
picks the child to go on with and collects the nodes beside the way.  Read from
the document upwards, these are its proof.  A document, its proof and the root
are enough to check it; the dataset needn't be read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from readerlens.llm.numbering import numbered
from readerlens.llm.storage import stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
DIGIT_BITS = 10  # levels that a record spans
_PROOF = "proof array<struct<left:string,right:string>>"
_PROOF_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


@dataclass
class Manifest:
    """A dataset's tree.

    ``leaves`` has ``doc_id``, ``copy`` (which of the rows with this id), ``tree``
    (the language's), ``position`` in it and the ``leaf`` digest.  ``languages``
    has each ``tree`` and its ``position`` under the ``top``.  ``records`` lead from
    digests to children within languages, ``top_records`` from the root to the
    languages, the lowest first.  ``root`` is None for a dataset without rows.
    """

    leaves: DataFrame
    languages: DataFrame
    records: list[DataFrame]
    top_records: list[DataFrame]
    root: str | None


def leaf_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """SHA-256 of a row's columns, each with its length in bytes in front, or ``-`` for a null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _leaves(docs: DataFrame) -> DataFrame:
    """Small rows with the digest of each document; rows that share an id are told apart by ``copy``."""
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    copies = Window.partitionBy("doc_id").orderBy("tree", "leaf")
    return docs.select("doc_id", tree.alias("tree"), leaf_digest().alias("leaf")).withColumn("copy", F.row_number().over(copies))


def _levels(children: list[str], levels: int) -> list[list[str]]:
    """The children and the nodes above them, level by level."""
    found = [children]
    for _ in range(levels):
        below = found[-1]
        found.append([hashlib.sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return found


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the digest at the top of each run of children."""
    for batch in batches:
        levels = [min(DIGIT_BITS, (size - 1).bit_length()) for size in batch.column("size").to_pylist()]
        tops = [_levels(children, n)[-1][0] for children, n in zip(batch.column("children").to_pylist(), levels, strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.select(["tree", "number", "children"]).columns, pa.array(levels, pa.int32()), pa.array(tops, pa.string())],
                                         names=["tree", "number", "children", "levels", "digest"])


def _joined(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Join the nodes (``tree``, ``position``, ``digest``) of each tree until one is left; returns all records and the last nodes."""
    heights = []
    while True:
        run = F.sort_array(F.collect_list(F.struct("position", "digest")))["digest"]
        runs = nodes.groupBy("tree", F.shiftright("position", DIGIT_BITS).alias("number")).agg(run.alias("children"))
        sizes = nodes.groupBy("tree").agg(F.count("*").alias("size"))
        heights.append(stored(runs.join(sizes, "tree").mapInArrow(
            _records, "tree string, number long, children array<string>, levels int, digest string"), "records"))
        nodes = heights[-1].select("tree", F.col("number").alias("position"), "digest")
        if heights[-1].where("number > 0").isEmpty():
            return heights, nodes


def build_manifest(docs: DataFrame) -> Manifest:
    """Build the tree over ``docs``, which has the columns :data:`COLUMNS`; others are ignored.

    Documents without a language form a language of their own, the first one.
    Every row is a leaf, also if it repeats another.  Texts are hashed where they
    are read; only digests move between tasks.
    """
    leaves = numbered(_leaves(docs), "tree", "doc_id", "leaf", "copy")
    records, tops = _joined(leaves.select("tree", "position", F.col("leaf").alias("digest")))
    languages = numbered(tops.select(F.lit("").alias("top"), "tree", "digest"), "top", "tree")
    top_records, root = _joined(languages.select(F.lit("").alias("tree"), "position", "digest"))
    found = root.first()
    return Manifest(leaves, languages.select("top", "tree", "position"), records, top_records, found and found["digest"])


def _picked(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pick the asked children of each record, and collect the nodes beside the way to them."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            levels = _levels(row.column("children")[0].as_py(), row.column("levels")[0].as_py())
            above, asked = row.column("proof").flatten(), row.column("asked").flatten()
            nodes = pa.concat_arrays([pa.array([node for level in levels for node in level] + [""], pa.string()), *above.flatten()])
            border = np.cumsum([0, *map(len, levels)])
            none, height = border[-1], len(levels) - 1
            position = asked.field("position").to_numpy()
            place = position & (1 << DIGIT_BITS) - 1
            left = np.full((len(place), height + len(above)), none)
            right = left.copy()
            for k in range(height):
                node = place >> k
                beside = node ^ 1
                left[:, k] = np.where(node & 1, border[k] + beside, none)
                right[:, k] = np.where((node & 1 == 0) & (beside < len(levels[k])), border[k] + beside, none)
            left[:, height:] = none + 1 + np.arange(len(above))
            right[:, height:] = none + 1 + len(above) + np.arange(len(above))
            steps = pa.StructArray.from_arrays([nodes.take(pa.array(side.ravel())) for side in (left, right)], fields=list(_PROOF_TYPE.value_type))
            proof = pa.ListArray.from_arrays(pa.array(np.arange(len(place) + 1) * left.shape[1], pa.int32()), steps)
            same = pa.array(np.zeros(len(place), np.int64))
            yield pa.RecordBatch.from_arrays(
                [row.column("tree").take(same), pa.array(position), nodes.take(pa.array(place)), row.column("subroot").take(same),
                 proof.cast(schema.field("proof").type), asked.field("request").cast(schema.field("request").type)], schema=schema)


def _descended(nodes: DataFrame, records: DataFrame, asked: DataFrame) -> DataFrame:
    """Go from ``nodes`` to those of their children that ``asked`` (``tree``, ``position``, ``request``) names."""
    digits = asked.groupBy("tree", F.shiftright("position", DIGIT_BITS).alias("number")).agg(
        F.collect_list(F.struct("position", "request")).alias("asked"))
    opened = (nodes.withColumnRenamed("position", "number").drop("request").join(digits, ["tree", "number"])
              .join(records.select("digest", "tree", "number", "levels", "children"), ["digest", "tree", "number"]))
    schema = f"tree string, position long, digest string, subroot string, {_PROOF}, request {asked.schema['request'].dataType.simpleString()}"
    arrow = to_arrow_schema(records.sparkSession.createDataFrame([], schema).schema)
    return opened.select("tree", "subroot", "proof", "levels", "children", "asked").mapInArrow(lambda batches: _picked(batches, arrow), schema)


def proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """The way from the root to the leaves that ``requests`` (``tree``, ``position``, ``request``) asks for.

    Returns ``request``, the leaf's ``digest``, its language's ``subroot`` and the
    ``proof``: for each level from the leaf up, the digests to the ``left`` and
    ``right`` of the way, empty where there is none.
    """
    spark = requests.sparkSession
    start = [("", 0, manifest.root, None, [])] if manifest.root else []
    nodes = spark.createDataFrame(start, f"tree string, position long, digest string, subroot string, {_PROOF}")

    def descend(nodes: DataFrame, records: list[DataFrame], asked: DataFrame) -> DataFrame:
        for height in reversed(range(len(records))):
            prefixes = asked.select("tree", F.shiftright("position", DIGIT_BITS * height).alias("position")).distinct()
            nodes = _descended(nodes, records[height], prefixes.withColumn("request", F.lit(True)) if height else asked)
        return nodes

    languages = manifest.languages.select(F.col("top").alias("tree"), "position", F.col("tree").alias("request"))
    tops = descend(nodes, manifest.top_records, languages)
    tops = tops.select(F.col("request").alias("tree"), F.lit(0).cast("long").alias("position"), "digest", F.col("digest").alias("subroot"), "proof")
    return descend(tops, manifest.records, requests).select("request", "digest", "subroot", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Check documents, as they are now, against a manifest.

    Returns for each row of ``docs`` its ``doc_id``, the ``leaf`` digest that the
    manifest holds, the ``subroot`` of its language, the ``root``, ``proof_sha256``
    of all digests in its proof, ``folded_root``, which follows from the row and
    the proof, and ``verified``, whether that is the root.  Rows that share an id
    are compared in the order of their digests.  Rows that the manifest doesn't
    know aren't verified and have nulls instead of digests.
    """
    known = manifest.leaves
    now = _leaves(docs).select(F.col("doc_id").alias("now_id"), F.col("copy").alias("now_copy"), F.col("leaf").alias("now"))
    requests = stored(now.join(known, F.col("now_id").eqNullSafe(known["doc_id"]) & (F.col("now_copy") == known["copy"]), "left")
                      .select(F.struct(F.col("now_id").alias("doc_id"), "now").alias("request"), "tree", "position"), "requests")
    found = proofs(manifest, requests.where("position is not null"))
    beside = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    checked = found.select("request.doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).cast("string").alias("root"),
                           F.sha2(beside, 256).alias("proof_sha256"), folded_root(F.col("request.now"), F.col("proof")).alias("folded_root"))
    unknown = requests.where("position is null").select("request.doc_id", *(F.lit(None).cast("string").alias(c) for c in checked.columns[1:]))
    return checked.union(unknown).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
