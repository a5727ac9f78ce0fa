"""Near-duplicate vectors by a forest of random-projection trees.

Vectors of a label that share a leaf of some tree are compared.  A leaf that
holds many vectors, such as a dense cluster, is dealt into blocks, and every pair
of its blocks is compared by a task of its own, so its links are all found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from readerlens.llm.components import connected_components, join_rows
from readerlens.llm.projection_forest import SAMPLE_ROWS, Forest, fit_forest, leaves_of, unit_vectors
from readerlens.llm.storage import stored

MIN_COSINE = 0.98
LEAF_ROWS = 512
BLOCK_NUMBERS = 1 << 18  # numbers in the vectors of a block
COMPARED_ROWS = 1024
HASH_RANGE = 1 << 30


def _earlier_leaves(leaves: pa.ChunkedArray, leaf: int) -> np.ndarray:
    """For each vector, which of the leaves with smaller numbers it is in as well."""
    lists = leaves.combine_chunks()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    numbers = lists.flatten().to_numpy()
    before = numbers < leaf
    names, column = np.unique(numbers[before], return_inverse=True)
    member = np.zeros((len(lists), len(names)), np.float32)
    member[row[before], column] = 1
    return member


def _compared(pair: pa.Table) -> pa.Table:
    """Per vector of two blocks of a leaf: its links with the other block, and the smallest id of its group there.

    A link is counted in the first leaf that has both vectors.
    """
    pair = pair.sort_by("class_id")
    ids, copies, block = (pair[k].to_numpy() for k in ("class_id", "copies", "block"))
    unit = unit_vectors(pair["vector"].to_numpy(zero_copy_only=False))
    earlier = _earlier_leaves(pair["leaves"], pair["leaf"][0].as_py())
    low, high = pair["low"][0].as_py(), pair["high"][0].as_py()
    rows, others = np.flatnonzero(block == low), np.flatnonzero(block == high)
    links, least = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for a in range(0, len(rows), COMPARED_ROWS):
        for b in range(a if low == high else 0, len(others), COMPARED_ROWS):
            left, right = rows[a:a + COMPARED_ROWS], others[b:b + COMPARED_ROWS]
            i, j = np.nonzero((unit[left] @ unit[right].T >= MIN_COSINE) & (earlier[left] @ earlier[right].T == 0))
            i, j = left[i], right[j]
            if low == high:
                i, j = i[i < j], j[i < j]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            join_rows(least, i, j)
    linked = links > 0
    return pa.table({"class_id": ids[linked], "links": links[linked], "least": ids[least[linked]]})


def _fitted(classes: DataFrame) -> Forest:
    """A forest for about :data:`SAMPLE_ROWS` vectors, drawn by their ids."""
    share = min(1.0, SAMPLE_ROWS / max(classes.count(), 1))
    drawn = F.pmod(F.xxhash64("class_id"), F.lit(HASH_RANGE)) < int(share * HASH_RANGE)
    sample = classes.where(drawn).select("class_id", F.col("vector").cast("array<float>").alias("vector")).toArrow().sort_by("class_id")
    return fit_forest(unit_vectors(sample["vector"].to_numpy()), MIN_COSINE)


def _placed(classes: DataFrame, forest: Forest) -> DataFrame:
    """Add to every vector the ``leaves`` it belongs to."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = unit_vectors(batch.column("vector").to_numpy(zero_copy_only=False), len(forest.directions))
            leaves = leaves_of(unit, batch.column("label_rows").to_numpy(), forest, LEAF_ROWS)
            yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    sized = classes.withColumn("length", F.size("vector"))
    counts = sized.groupBy("label", "length").agg(F.count("*").alias("label_rows"))
    sized = sized.join(counts, ["label", "length"])
    return sized.mapInArrow(place, StructType([*sized.schema.fields, StructField("leaves", ArrayType(LongType()))]))


def _block_pairs(placed: DataFrame) -> DataFrame:
    """Every vector once for each block of each of its leaves, with the ``low`` and ``high`` number of the two blocks."""
    key = ["label", "length", "leaf"]
    members = placed.withColumn("leaf", F.explode("leaves"))
    blocks = F.ceil(F.count("*") * F.col("length") / BLOCK_NUMBERS).alias("blocks")
    return (members.join(members.groupBy(*key).agg(blocks), key)
            .withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "class_id", "copies", "vector", "leaves"))


def near_duplicate_vectors(rows: DataFrame) -> DataFrame:
    """Link vectors of the same label whose cosine is 0.98 or more.

    ``rows`` has an integer ``vec_id`` without nulls, an ``embedding`` (array of
    numbers) and a ``label``; other columns are ignored.  Returns for each row
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable over links) and ``kept`` (whether that is its own).
    A vector that is null, empty, zero or holds a null or non-finite number, or
    has no label, is linked with nothing, as are vectors of different length.

    Equal rows of ``rows`` count as vectors of their own; an empty table gives an
    empty table.  Equal vectors form one class with a count, so copies are never
    compared.  Others are compared if they share a leaf of the forest, which nearly
    all vectors with such a cosine do; labels of up to :data:`LEAF_ROWS` vectors are
    compared whole.  The forest is fitted to a sample of bounded size, and every
    vector is placed in it.
    """
    whole = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.forall(whole, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
              & F.exists(whole, lambda x: x != 0))
    vectors = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.when(usable, F.transform(whole, lambda x: x + F.lit(0.0))).alias("vector"))
    classes = stored(vectors.where("vector is not null").groupBy("label", "vector")
                     .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "vectors")
    placed = stored(_placed(classes, _fitted(classes)), "leaves")
    found = stored(_block_pairs(placed).groupBy("label", "length", "leaf", "low", "high").applyInArrow(
        _compared, "class_id long, links long, least long"), "compared")
    groups = connected_components(found.select(F.col("class_id").alias("a"), F.col("least").alias("b")))
    linked = (classes.join(found.groupBy("class_id").agg(F.sum("links").alias("links")), "class_id", "left")
              .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left"))
    component = F.coalesce("component", "class_id", "vec_id")
    return (vectors.join(linked, ["label", "vector"], "left")
            .select("vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))
