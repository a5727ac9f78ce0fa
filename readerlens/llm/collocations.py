"""Phrases whose words occur together more often than apart.

Texts are read once, in blocks of one language, and kept as lists of numbers of
each block's own words.  Words that are frequent in the whole language get
numbers for all blocks.  Each block then counts its phrases in a quotient filter
(:mod:`readerlens.llm.phrase_filters`); filters are cut by quotient, so that each
task merges one part of all of them.  What is left are the frequent phrases, a
small table that is scored with joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerlens.llm.numbering import numbered
from readerlens.llm.phrase_filters import QuotientFilter, merged, mixed, unmixed
from readerlens.llm.storage import stored
from readerlens.llm.text_blocks import text_blocks

MIN_COUNT = 10
KEPT_SHARE = 50  # percent of a phrase's occurrences that a longer one may hold before the phrase is dropped
REPORTED = 2000
UNKNOWN_LANGUAGE = "und"
BLOCK_BYTES = 8 << 20
BLOCKS_PER_TASK = 3

_IS_END = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_BREAK = _IS_END | np.isin(np.arange(256), list(b" \t"))


def _numbered_words(data: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """The different words of some bytes, and the bytes as word numbers from 1, with 0 wherever a piece ends."""
    upper = (data >= ord("A")) & (data <= ord("Z"))
    data = np.where(upper, data | np.uint8(32), data)
    inside = ~_IS_BREAK[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    borders = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(borders), pa.py_buffer(data[inside])).dictionary_encode()
    piece = np.cumsum(_IS_END[data], dtype=np.int32)[starts]
    return words.dictionary, np.insert(words.indices.to_numpy() + np.int32(1), np.flatnonzero(np.diff(piece)) + 1, 0)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts of one language, as their words and where these stand."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        language = batch.column(0).dictionary_encode()
        for code, name in enumerate(language.dictionary):
            for block in text_blocks(batch.column(1).filter(pa.array(language.indices.to_numpy() == code)), BLOCK_BYTES):
                words, sequence = _numbered_words(block.data)
                if len(words):
                    counts = np.bincount(sequence, minlength=len(words) + 1)[1:]
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([name.as_py()]), "block": [number], "n_words": [int(counts.sum())],
                        "words": pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
                        "counts": pa.array([counts]), "sequence": pa.array([sequence])})
                    number += 1


def _filters(parts: int, bits: int):
    """Count each block's phrases of frequent words, and cut the filter into parts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                sequence, known = row.column("sequence").flatten().to_numpy(), row.column("known").flatten()
                names = np.zeros(int(sequence.max(initial=0)) + 1, np.uint32)
                names[known.field("place").to_numpy() + 1] = known.field("word").to_numpy()
                words = np.concatenate((names[sequence], np.zeros(2, np.uint32)))
                pairs = np.flatnonzero((words[:-2] > 0) & (words[1:-1] > 0))
                triples = pairs[words[pairs + 2] > 0]
                both = np.concatenate((pairs, triples))
                third = np.concatenate((np.zeros(len(pairs), np.uint32), words[triples + 2]))
                found = QuotientFilter.of(*mixed([words[both], words[both + 1], third], bits), np.ones(len(both), np.uint32))
                packed = [(part, cut.packed(bits)) for part, cut in found.parts(parts, bits)]
                if packed:
                    yield pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(
                        zip(*packed, strict=True), (pa.int32(), pa.binary()), strict=True)], names=["part", "phrases"])
    return counted


def _frequent(bits: int):
    """Merge the parts of all filters that lie in a task and keep the frequent phrases."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [QuotientFilter.unpacked(data.as_py(), bits) for batch in batches for data in batch.column("phrases")]
        for found in merged(filters):
            often = found.counts >= MIN_COUNT
            columns = *unmixed(found.quotients[often], found.remainders[often], bits), found.counts[often]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["w1", "w2", "w3", "a"])
    return merge


def task_count(blocks: DataFrame) -> int:
    """Tasks among which blocks and their filters are dealt, so that what one holds doesn't grow with the corpus."""
    return max(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count() // BLOCKS_PER_TASK)


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add the phrases' texts and languages, and ``l``, ``r`` and ``score`` of the cut that scores lowest."""
    for k in (1, 2, 3):
        word = words.select(F.col("word").alias(f"w{k}"), F.col("text").alias(f"text{k}"), F.col("f").alias(f"f{k}"), F.col("lang").alias(f"lang{k}"))
        phrases = phrases.join(word, f"w{k}", "left")
    pairs = phrases.where("w3 = 0")
    for name, pair in (("head", ("w1", "w2")), ("tail", ("w2", "w3"))):
        found = pairs.select(F.col("w1").alias(pair[0]), F.col("w2").alias(pair[1]), F.col("a").alias(name))
        phrases = phrases.join(found, [*pair], "left")

    def cut(k: int, left: str, right: str):
        exact = "decimal(20,0)"
        score = F.expr(f"(1000000BD * cast(a as {exact}) * cast(a as {exact})) div (cast({left} as {exact}) * cast({right} as {exact}))")
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    lowest = F.when(F.col("w3") == 0, cut(1, "f1", "f2")).otherwise(F.least(cut(1, "f1", "tail"), cut(2, "head", "f3")))
    return phrases.withColumn("cut", lowest).select(
        F.col("lang1").alias("lang"), F.concat_ws(" ", "text1", "text2", "text3").alias("phrase"), "w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame) -> DataFrame:
    """The strongest phrases of two and three words in each language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  ASCII letters
    are folded to lower case.  Phrases don't cross ``.,;:!?`` or a line's end.  A
    phrase that occurs ``a`` times, at least 10, and whose two halves occur ``l``
    and ``r`` times, scores a million times a * a / (l * r), rounded down; of the
    ways to halve it, the lowest score counts.  Phrases are left out if a longer
    frequent one holds at least half their occurrences.

    Returns ``lang`` (``und`` for a null), ``rank`` from 1 to 2000, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.  Null and
    empty texts have no phrases, repeated rows count as often as they come, and
    an empty table gives an empty table.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    blocks = stored(texts.mapInArrow(
        _blocks, "lang string, block long, n_words long, words array<string>, counts array<long>, sequence array<int>"), "blocks", rows_per_file=BLOCKS_PER_TASK)
    in_blocks = blocks.select("lang", "block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "x")).select(
        "lang", "block", "place", F.col("x.words").alias("text"), F.col("x.counts").alias("f"))
    often = in_blocks.groupBy("lang", "text").agg(F.sum("f").alias("f")).where(F.col("f") >= MIN_COUNT)
    words = stored(numbered(often.withColumn("all", F.lit(0)), "all", "lang", "text").select(
        "lang", "text", "f", (F.col("position") + 1).alias("word")), "words")
    parts = task_count(blocks)
    known = in_blocks.join(words.select("lang", "text", "word"), ["lang", "text"]).select("block", "place", "word").repartition(
        parts, "block").groupBy("block").agg(F.collect_list(F.struct("place", "word")).alias("known"))
    bits = max(int(words.count()).bit_length(), 1)
    filters = blocks.select("block", "sequence").repartition(parts, "block").join(known, "block").mapInArrow(_filters(parts, bits), "part int, phrases binary")
    phrases = stored(filters.repartitionById(parts, "part").mapInArrow(_frequent(bits), "w1 long, w2 long, w3 long, a long"), "phrases")

    scored = _scored(phrases, words)
    triples = phrases.where("w3 > 0")
    longer = (triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a"))
              .groupBy("w1", "w2").agg(F.max("a").alias("longer")).withColumn("w3", F.lit(0).cast("long")))
    kept = scored.join(longer, ["w1", "w2", "w3"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * KEPT_SHARE, F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    sizes = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= REPORTED).join(sizes, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
