"""Corpus operators on small made-up documents, against brute force, and on odd rows."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from readerlens.llm.components import connected_components
from readerlens.llm.embedding_duplicates import near_duplicate_vectors
from readerlens.llm.near_duplicates import near_duplicates
from readerlens.llm.packing import pack
from readerlens.llm.projection_forest import fit_forest, leaves_of, unit_vectors
from readerlens.llm.repeated_passages import _compared_regions, _pack_texts, _region_texts, find_repeated_passages, without_repeated_passages
from readerlens.llm.toxicity import fit_toxicity, score_toxicity, without_toxic
from readerlens.llm.web_archives import derive_records, page_responses

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, part string"
CLASHING = ("position", "first_words", "cuts", "cut_doc_id", "doc", "component")


def _words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up texts: null, empty, blank, very long, equal, nearly equal, and rows that come twice."""
    base = _words(1, 200)
    texts = [None, "", " \n\t", "x", "one two three", base, base, base.replace(base.split()[100], "changed"), _words(2, 60_000),
             "x " * 5000, "y" * 3000, _words(3, 50) + "\n" + base[:400], "٣ ?!", "\x00 \x00"]
    rows = [(i, t, [None, "en"][i % 2], [None, "b", "a"][i % 3], None, 7, "clash") for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5]]


@pytest.fixture(scope="module")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(5, 1), (9, 0), (10, None), (11, 1)], "doc_id long, label int")


def test_near_duplicates_of_odd_rows(odd_docs):
    found = {r.doc_id: r for r in near_duplicates(odd_docs).collect()}
    assert [found[i].component_id for i in (5, 6, 7)] == [5, 5, 5]
    assert [found[i].n_shingles for i in range(5)] == [0, 0, 0, 1, 1]
    assert all(found[i].kept for i in (0, 1, 2, 3, 4, 5, 8)) and not found[6].kept


def test_large_family_of_edited_copies_equals_brute_force(spark):
    """Made-up copies of one text, each with its own edits, most of them just too different to be linked."""
    rng = np.random.default_rng(3)
    n, base = 1500, np.array([f"w{i}" for i in range(300)], object)
    texts, unchanged = [], np.zeros((n, 296), np.float32)
    for i in range(n):
        edited = rng.choice(300, 6, replace=False)
        words = base.copy()
        words[edited] = [f"e{i}x{k}" for k in edited]
        texts.append(" ".join(words))
        unchanged[i] = [not np.any((edited >= k) & (edited < k + 5)) for k in range(296)]
    shared = unchanged @ unchanged.T
    links = shared >= 0.75 * (2 * 296 - shared)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.component_id for r in sorted(near_duplicates(docs).collect())] == _components(links)


def _without_repeats(rows):
    """Bytes, cut bytes and digest of the rest for each document, by looking every 100-byte string up."""
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        cut = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            window = data[i:i + 100]
            if window in seen:
                cut[i:i + 100] = True
            seen.add(window)
        expected[doc_id] = (len(data), int(cut.sum()), hashlib.sha256(np.frombuffer(data, np.uint8)[~cut].tobytes()).hexdigest())
    return expected


def test_repeated_passages_equal_brute_force(spark, odd_rows):
    rows = list({r[0]: r for r in odd_rows}.values())
    docs = spark.createDataFrame(rows, DOCS)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in find_repeated_passages(docs).collect()} == _without_repeats(rows)
    assert without_repeated_passages(docs).columns == docs.columns


def test_regions_of_a_common_anchor_are_dealt_over_tasks():
    n = 5000
    lists = {"doc_id": np.arange(n), "span": np.full(n, 150), "place": np.zeros(n, np.int16), "anchor": np.ones(n, np.int64), "region": np.arange(n)}
    batch = pa.RecordBatch.from_pydict({"part": pa.array([3], pa.int32())} | {k: pa.array([v]) for k, v in lists.items()})
    assert all(part != 3 for found in _compared_regions(iter([batch])) for part in found["part"].to_pylist())


def test_anchors_have_names_of_their_own():
    text = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["a" * 150]})
    packed = next(_pack_texts(iter([text])))
    regions = [{"part": 0, "span": 150, "place": 40, "name": name} for name in (5, 5 + 12**6, 2**31 - 1)]
    found = next(_region_texts(8)(iter([pa.RecordBatch.from_arrays([*packed.columns, pa.array([regions])], names=["doc_id", "packed", "regions"])])))
    assert len(set(found["text"].to_pylist())) == 3


def test_common_phrase_in_different_surroundings_equals_brute_force(spark):
    """Made-up texts around one phrase; some share more than the phrase."""
    phrase = _words(7, 18)
    rows = [(i, f"{_words(i % 9000, 12)} {phrase} {_words(-1 - i % 7000, 12)}") for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in find_repeated_passages(docs).collect()} == _without_repeats(rows)


def _made_up_sources(spark):
    """Made-up documents of ten words from three sources."""
    return spark.createDataFrame([(i, "abc"[i % 3], _words(i, 10)) for i in range(3000)], "doc_id long, source string, text string")


def test_toxic_words_are_found_and_clean_rows_stay(spark):
    """Made-up insults in made-up prose."""
    rows = [(i, _words(i, 40) + (" zork! " + _words(-i, 5) + " Blarg" if i % 3 == 0 else ""), None, None, None, None, None)
            for i in range(240)]
    docs = spark.createDataFrame(rows, DOCS)
    known = docs.where("doc_id < 180").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("label"))
    model = fit_toxicity(docs, known)
    held_out = score_toxicity(docs.where("doc_id >= 180"), model).collect()
    for r in held_out:
        if r.doc_id % 3 == 0:
            assert r.score >= 0.5 and {"zork", "Blarg"} <= {rows[r.doc_id][1][s.start:s.end] for s in r.toxic_spans}
    assert sum(r.score >= 0.5 for r in held_out if r.doc_id % 3) <= 2  # of 40 clean ones
    kept = without_toxic(docs, model, 0.5)
    assert kept.columns == docs.columns and 155 <= kept.count() <= 160


def test_stages_keep_the_columns_of_odd_rows(spark, odd_docs, odd_rows, tmp_path):
    """Extra columns are named like those that the stages work with."""
    docs = odd_docs.select("*", *(F.lit(1).alias(c) for c in CLASHING))
    spark.createDataFrame([(5, 0, 0), (9, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for rows in (docs.limit(0), docs):
            kept = stage(spark, rows, str(tmp_path))
            assert kept.columns == docs.columns, name
            sizes.append(kept.count())
    assert sizes[::2] == [0] * 4 and all(sizes[1::2])
    pieces = corpus_pipeline.pack(spark, docs, str(tmp_path))
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r[0] for r in odd_rows}
    assert corpus_pipeline.pack(spark, docs.limit(0), str(tmp_path)).count() == 0


def _components(links):
    """The smallest row that each row is connected with, by a matrix of links."""
    least = np.arange(len(links))
    while True:
        lower = np.minimum(least, np.where(links, least, len(links)).min(axis=1))
        if (lower == least).all():
            return least.tolist()
        least = lower


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 8))
    vectors = [(centres[i % 60] + rng.normal(size=8) * 0.1).tolist() for i in range(400)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors + vectors[:20])]
    rows += [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, vectors[0], None), (904, [None] * 8, 0), (905, [], 0), (906, [1.0], 0)]
    unit = np.array([v for _, v, _ in rows[:420]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    same = np.array([i % 2 for i in range(420)])
    links = (unit @ unit.T >= 0.98) & (same[:, None] == same) & ~np.eye(420, dtype=bool)
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [found[i].n_links for i in range(420)] == links.sum(axis=1).tolist()
    assert [(found[i].component_id, found[i].kept) for i in range(420)] == [(c, c == i) for i, c in enumerate(_components(links))]
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 907))


def test_all_links_of_a_dense_cluster_are_found(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 16))
    vectors[::3] = vectors[0] / np.linalg.norm(vectors[0]) + rng.normal(size=(2000, 16)) * 0.03
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & ~np.eye(6000, dtype=bool)
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = sorted(near_duplicate_vectors(rows).collect())
    assert [r.n_links for r in found] == links.sum(axis=1).tolist()
    assert [r.component_id for r in found] == _components(links)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60), (None, 3)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == dict.fromkeys(range(41), 0) | {50: 50, 51: 50}


def test_archive_records_are_linked(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<title>T</title><p>a &amp; b<script>x()</script><a href='/c'>c</a>"), (2, None, None)],
                                  "page_id long, url string, html string")
    records = {(r.source_id, r.record_type): r for r in derive_records(page_responses(pages)).collect()}
    assert len(records) == 4 and records[1, "conversion"].content == "T\na & bc" and records[2, "conversion"].content == ""
    text, facts = records[1, "conversion"], records[1, "metadata"]
    assert text.refers_to == facts.refers_to == text.source_headers["WARC-Record-ID"] != text.record_id
    assert text.source_digest == "sha1:" + hashlib.sha1(pages.collect()[0].html.encode()).hexdigest() and '"/c"' in facts.content


def test_trees_bring_near_vectors_together():
    """Of made-up vectors in 64 dimensions, those with a near copy meet it in some leaf, and leaves stay small."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(8000, 64))
    vectors[4000:] = vectors[:4000] + rng.normal(size=(4000, 64)) * 0.19
    unit = unit_vectors(list(vectors))
    near = (unit[:4000] * unit[4000:]).sum(axis=1) >= 0.98
    found = [set(leaves) for leaves in leaves_of(unit, np.full(8000, 8000), fit_forest(unit, 0.98), 512)]
    met = np.array([bool(a & b) for a, b in zip(found[:4000], found[4000:], strict=True)])
    assert near.sum() > 1000 and met[near].mean() > 0.99
    assert max(Counter(leaf for leaves in found for leaf in leaves).values()) < 1500 and 0 not in set.union(*found)
