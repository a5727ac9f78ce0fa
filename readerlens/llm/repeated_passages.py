"""Passages that occur earlier in the corpus, found byte by byte.

A byte is cut if it lies in a 100-byte string that also starts earlier, in a
document with a smaller id or before it in the same document.

Every 100-byte string contains an anchor, the short string in it with the
smallest hash.  Equal strings have equal anchors, so only documents' regions
around equal anchors need to meet.  Most of those are equal as a whole, which
their hashes tell.  The rest, where a repeat begins or ends, are compared by
their suffixes, sorted with a Burrows-Wheeler transform that is built column by
column (:mod:`readerlens.llm.collection_transform`).  An anchor with very many
different regions would fill one task, so its 100-byte strings are dealt over all
tasks by their digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerlens.llm.collection_transform import sorted_suffixes
from readerlens.llm.storage import stored
from readerlens.llm.text_blocks import TextBlock, scrambled, span_codes, span_hashes, text_blocks

MATCH_BYTES = 100
ANCHOR_BYTES = 32
REGIONS_AT_ONCE = 1 << 16  # regions of several blocks are sent on together
SORTED_REGIONS = 1 << 12  # an anchor with more different regions has its strings dealt over all tasks
STRINGS_AT_ONCE = 1 << 16
_TO_DEAL = -2
_PLACE_BITS = np.uint64(31)
_SIZE_BITS = 8  # a region has at most 2 * MATCH_BYTES - ANCHOR_BYTES bytes
_NAME_BYTES = bytes([0xC0, 0xC1, *range(0xF5, 0xFF)])  # these never occur in UTF-8
_NAME_LENGTH = 9  # enough for all names that fit in 32 bits


def anchored_regions(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Regions of a block: start, end, place of the anchor, hash of the anchor, hash of the whole region.

    A region covers all neighbouring 100-byte strings that have one anchor.
    """
    n, width = len(block.data), MATCH_BYTES - ANCHOR_BYTES + 1
    if n < MATCH_BYTES:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    prefix = block.prefix_hashes()
    at = np.arange(n - ANCHOR_BYTES + 1)
    codes = span_codes(prefix, at, at + ANCHOR_BYTES)
    least, size = codes >> _PLACE_BITS << _PLACE_BITS | at.astype(np.uint64), 1
    while size < width:
        step = min(size, width - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    anchors = (least & np.uint64(2**31 - 1)).astype(np.int64)
    doc_ends = np.repeat(block.offsets[1:] - 1, np.diff(block.offsets))[:len(anchors)]
    inside = np.arange(len(anchors)) + MATCH_BYTES <= doc_ends
    changes = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | ~inside[:-1], [True]))
    starts = np.flatnonzero(changes[:-1] & inside)
    ends = np.flatnonzero((changes[1:] | ~np.append(inside[1:], False)) & inside) + MATCH_BYTES
    return starts, ends, anchors[starts], codes[anchors[starts]], span_hashes(prefix, starts, ends)


def _by_part(parts: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per part that occurs, with the part's values of each column as lists."""
    order = np.argsort(parts, kind="stable")
    names, first = np.unique(parts[order], return_index=True)
    borders = pa.array(np.append(first, len(parts)), pa.int32())
    return pa.RecordBatch.from_pydict(
        {"part": names.astype(np.int32)} | {k: pa.ListArray.from_arrays(borders, pa.array(v[order])) for k, v in columns.items()})


def _gathered(batches: Iterator[pa.RecordBatch], columns: list[str]) -> list[np.ndarray]:
    """All lists of a task's rows, joined column by column."""
    table = pa.Table.from_batches(list(batches))
    return [pa.chunked_array([c.flatten() for c in table[k].chunks], table[k].type.value_type).to_numpy() for k in columns]


def _block_regions(block: TextBlock, ids: np.ndarray) -> dict[str, np.ndarray]:
    starts, ends, place, anchor, region = anchored_regions(block)
    doc = np.searchsorted(block.offsets, starts, "right") - 1
    return {"doc_id": ids[block.first + doc], "span": (starts - block.offsets[doc]) << _SIZE_BITS | (ends - starts),
            "place": (place - starts).astype(np.int16), "anchor": anchor.view(np.int64), "region": region.view(np.int64)}


def _anchors(parts: int):
    def by_part(found: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        columns = {k: np.concatenate([regions[k] for regions in found]) for k in found[0]}
        # Anchors have the smallest codes around, so their own high bits would crowd the first parts.
        part = (scrambled(columns["anchor"].view(np.uint64)) >> np.uint64(33)) * np.uint64(parts) >> np.uint64(31)
        return _by_part(part, columns)

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found, size = [], 0
            for block in text_blocks(batch.column(1)):
                found.append(_block_regions(block, ids))
                size += len(found[-1]["anchor"])
                if size >= REGIONS_AT_ONCE:
                    yield by_part(found)
                    found, size = [], 0
            if size:
                yield by_part(found)
            pa.default_memory_pool().release_unused()
    return regions


def _compared_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of equal regions keep the first; the others repeat it.  First regions with an equal anchor are left to compare."""
    batches = list(batches)
    if not batches:
        return
    part = batches[0].column("part")[0].as_py()
    columns = _gathered(iter(batches), ["doc_id", "span", "place", "anchor", "region"])
    order = np.lexsort((columns[1], columns[0], columns[4], columns[3]))
    doc_id, span, place, anchor, region = (column[order] for column in columns)
    new_anchor = np.concatenate(([True], anchor[1:] != anchor[:-1]))
    first = new_anchor | np.concatenate(([True], region[1:] != region[:-1]))
    group = np.cumsum(first) - 1
    head = np.flatnonzero(first)[group]
    repeats = (doc_id != doc_id[head]) | (span != span[head])
    name = np.cumsum(new_anchor) - 1
    different = np.bincount(name, first)[name]
    common = different > SORTED_REGIONS
    for chosen, to in ((repeats, -1), (first & (different > 1) & ~common, part), (first & common, _TO_DEAL)):
        if chosen.any():
            yield pa.RecordBatch.from_pydict({"doc_id": doc_id[chosen], "span": span[chosen], "place": place[chosen],
                                              "name": name[chosen].astype(np.int32), "part": np.full(chosen.sum(), to, np.int32)})


def _region_texts(parts: int):
    """Cut the regions to compare out of their documents, with a short name in place of the anchor.

    Every 100-byte string of a region contains the whole anchor, so the name
    stands for it and the strings to sort get shorter.  Regions of very common
    anchors become one row per 100-byte string, with its digest.
    """
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        part, doc_id, start, text, digest = zip(*rows, strict=True)
        return pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int32()), "doc_id": doc_id, "start": start,
                                           "text": pa.array(text, pa.binary()), "digest": pa.array(digest, pa.binary())})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, packed, regions in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = _unpacked(packed)
                for region in regions:
                    start, size = region["span"] >> _SIZE_BITS, region["span"] & 2**_SIZE_BITS - 1
                    if region["part"] == _TO_DEAL:
                        for i in range(start, start + size - MATCH_BYTES + 1):
                            digest = hashlib.blake2b(text[i:i + MATCH_BYTES], digest_size=16).digest()
                            rows.append((int.from_bytes(digest[:4], "little") % parts, doc_id, i, None, digest))
                    else:
                        anchor = start + region["place"]
                        name = bytes(_NAME_BYTES[region["name"] // len(_NAME_BYTES)**i % len(_NAME_BYTES)] for i in range(_NAME_LENGTH))
                        rows.append((region["part"], doc_id, start, text[start:anchor] + name + text[anchor + ANCHOR_BYTES:start + size], None))
                    if len(rows) >= STRINGS_AT_ONCE:
                        yield batch_of(rows)
                        rows = []
            if rows:
                yield batch_of(rows)
    return cut


def _repeated_strings(strings: pa.Table) -> pa.RecordBatch:
    """All places of equal 100-byte strings but the first."""
    strings = strings.sort_by([("digest", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
    digest, doc_id, start = strings["digest"].combine_chunks(), strings["doc_id"].to_numpy(), strings["start"].to_numpy()
    new = np.append(True, pc.not_equal(digest[1:], digest[:-1]).to_numpy(zero_copy_only=False))
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    repeats = (doc_id != doc_id[head]) | (start != start[head])
    return pa.RecordBatch.from_pydict({"doc_id": doc_id[repeats], "span": start[repeats] << _SIZE_BITS | MATCH_BYTES})


def _compared_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the 100-byte strings in a task's regions that start earlier in another one."""
    table = pa.Table.from_batches(list(batches), schema=pa.schema(
        [("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("text", pa.binary()), ("digest", pa.binary())]))
    dealt = pc.is_valid(table["digest"])
    if pc.any(dealt).as_py():
        yield _repeated_strings(table.filter(dealt))
    table = table.filter(pc.invert(dealt)).drop_columns("digest").sort_by([("doc_id", "ascending"), ("start", "ascending")])
    if not len(table):
        return
    doc_id, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
    texts = table["text"].to_pylist()
    borders = np.cumsum([0] + [len(t) + 1 for t in texts])
    suffixes, alike = sorted_suffixes(np.frombuffer(b"\xff".join([*texts, b""]), np.uint8), borders[:-1], borders[1:] - 1,
                                      MATCH_BYTES - ANCHOR_BYTES + _NAME_LENGTH)
    linked = alike | np.append(alike[1:], False)
    if not linked.any():
        return
    suffixes, group = suffixes[linked], np.cumsum(~alike)[linked]
    region = np.searchsorted(borders, suffixes, "right") - 1
    order = np.lexsort((suffixes, group))  # regions lie in order of document and start
    region, group = region[order], group[order]
    place = start[region] + suffixes[order] - borders[region]
    new_group = np.concatenate(([True], group[1:] != group[:-1]))
    head = np.flatnonzero(new_group)[np.cumsum(new_group) - 1]
    repeats = (doc_id[region] != doc_id[region[head]]) | (place != place[head])
    doc, place = doc_id[region][repeats], place[repeats]
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    owner = region[repeats][order]
    begins = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (place[1:] > place[:-1] + 1)))[:len(doc)])
    last = np.append(begins[1:], len(doc)) - 1
    yield pa.RecordBatch.from_pydict({"doc_id": doc[begins], "span": place[begins] << _SIZE_BITS | place[last] - place[begins] + MATCH_BYTES})


def _packed(column: pa.Array) -> pa.Array:
    """Texts as compressed bytes, each with its length in front, to be moved between tasks."""
    raw = [(text or "").encode() for text in column.to_pylist()]
    return pa.array([len(r).to_bytes(8, "little") + pa.compress(r, "zstd", asbytes=True) for r in raw], pa.binary())


def _unpacked(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), _packed(batch.column(1))], names=["doc_id", "packed"])


def merged_spans(spans: list[int] | np.ndarray | None, n_bytes: int) -> list[tuple[int, int]]:
    """Starts and ends of the maximal runs that packed spans cover."""
    runs: list[tuple[int, int]] = []
    for span in sorted([] if spans is None else spans):
        start, end = int(span) >> _SIZE_BITS, min((int(span) >> _SIZE_BITS) + (int(span) & 2**_SIZE_BITS - 1), n_bytes)
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], end)
        elif start < end:
            runs.append((start, end))
    return runs


def kept_bytes(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    borders = [0, *(place for run in removed for place in run), len(text)]
    return b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True))


def passage_cuts(docs: DataFrame) -> DataFrame:
    """For each document with something to cut: ``doc_id`` and ``cuts``, its spans packed into numbers."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchors = texts.mapInArrow(
        _anchors(parts), "part int, doc_id array<long>, span array<long>, place array<short>, anchor array<long>, region array<long>")
    regions = stored(anchors.repartitionById(parts, "part").mapInArrow(
        _compared_regions, "doc_id long, span long, place short, name int, part int"), "regions")
    unclear = regions.where("part != -1").groupBy("doc_id").agg(F.collect_list(F.struct("part", "span", "place", "name")).alias("regions"))
    pieces = (texts.mapInArrow(_pack_texts, "doc_id long, packed binary").join(unclear, "doc_id")
              .mapInArrow(_region_texts(parts), "part int, doc_id long, start long, text binary, digest binary"))
    borders = pieces.repartitionById(parts, "part").mapInArrow(_compared_suffixes, "doc_id long, span long")
    return (regions.where("part = -1").select("doc_id", "span").union(borders)
            .groupBy("doc_id").agg(F.collect_list("span").alias("cuts")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, packed, cuts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            text = _unpacked(packed)
            removed = merged_spans(cuts, len(text))
            rows.append((doc_id, len(text), sum(b - a for a, b in removed), [{"start": a, "end": b} for a, b in removed],
                         hashlib.sha256(kept_bytes(text, removed)).hexdigest()))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                    pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
                    pa.string()), strict=True)], names=["doc_id", "n_bytes", "n_removed", "removed", "kept_sha256"])


def find_repeated_passages(docs: DataFrame) -> DataFrame:
    """What repeats earlier passages in each document.

    ``docs`` has an integer ``doc_id`` without nulls and a ``text``; other
    columns are ignored.  Returns for each row ``doc_id``, ``n_bytes`` of the
    UTF-8 text, ``n_removed`` bytes, the ``removed`` runs (``start`` and ``end``
    in bytes) and ``kept_sha256`` of the remaining bytes.  Strings are judged on
    the whole input, so the first copy of a passage always stays.  Null and empty
    texts have no bytes.  Rows that repeat an id count as one document: they
    don't cut each other.
    """
    packed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pack_texts, "doc_id long, packed binary")
    return packed.join(passage_cuts(docs), "doc_id", "left").mapInArrow(
        _digests, "doc_id long, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept_sha256 string")


def _remaining_text(text: pd.Series, cuts: pd.Series) -> pd.Series:
    def remaining(text: str, cuts: np.ndarray) -> str:
        data = text.encode()
        return kept_bytes(data, merged_spans(cuts, len(data))).decode(errors="ignore")

    return pd.Series([remaining(t, c) for t, c in zip(text, cuts, strict=True)], dtype=object)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from ``text``; a character that is cut in part goes as a whole."""
    cuts = passage_cuts(docs).select(F.col("doc_id").alias("cut_doc_id"), "cuts")
    joined = docs.select(F.struct("*").alias("doc")).join(cuts, F.col("doc.doc_id") == F.col("cut_doc_id"), "left")
    whole = F.col("doc.text")
    shortened = F.when(F.col("cuts").isNotNull() & whole.isNotNull(), F.pandas_udf(_remaining_text, "string")(whole, "cuts")).otherwise(whole)
    return joined.select(*((shortened if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
