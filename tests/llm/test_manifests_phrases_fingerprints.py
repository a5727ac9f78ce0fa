"""Manifests, collocations and fingerprints of small made-up documents, against brute force and on odd rows."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from readerlens.llm import phrase_filters
from readerlens.llm.collocations import collocations, task_count
from readerlens.llm.dataset_manifest import build_manifest, verify_documents
from readerlens.llm.document_fingerprints import edited_paragraphs, fingerprint, likeness
from readerlens.llm.numbering import numbered
from readerlens.llm.storage import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, position long"


def _text(rng, n):
    return "".join(rng.choice(["an", "Of", "the", "éa", "x$", "so", "it"]) + rng.choice("       \t,.\n") for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up texts: null, empty, blank, very long, with a control character, and one row that comes twice."""
    rng = random.Random(5)
    texts = [None, "", " \n\n\t ", "x", "a\x01 a\x01 a\x01 a " * 12, _text(rng, 40_000), *(_text(rng, 60) for _ in range(40))]
    rows = [(i, t, [None, "en", "de"][i % 3 if i < 40 else 1], [None, "a"][i % 2], None if i % 5 else i, "clash", 1) for i, t in enumerate(texts)]
    return [*rows, rows[7]]


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    values = row[0], row[3], row[2], row[4], row[1]
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _top(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def test_manifest_finds_changed_documents(spark, odd_rows):
    odd_rows = odd_rows + [(1000 + i, f"text {i}", "en", None, i, None, None) for i in range(2100)]  # more than one record holds
    docs = spark.createDataFrame(odd_rows, DOCS)
    manifest = build_manifest(docs)
    by_language = collections.defaultdict(list)
    for row in sorted(odd_rows, key=lambda r: r[0]):
        by_language[row[2]].append(_leaf(row))
    assert manifest.root == _top([_top(by_language[lang]) for lang in (None, "de", "en")])
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 9, "other").otherwise(F.col("text"))).union(
        spark.createDataFrame([(99, "new", "en", None, None, None, None)], DOCS))
    found = verify_documents(changed, manifest).collect()
    assert sorted(r.doc_id for r in found) == sorted([r[0] for r in odd_rows] + [99])
    assert {r.doc_id for r in found if not r.verified} == {9, 99}
    assert {r.leaf for r in found} == {_leaf(r) for r in odd_rows} | {None}
    assert verify_documents(docs.limit(0), manifest).count() == 0 and build_manifest(docs.limit(0)).root is None


def test_positions_in_a_large_group(spark):
    rows = spark.range(5000).select((F.col("id") % 7 == 0).cast("string").alias("kind"), (F.col("id") * 7919 % 5000).alias("key"))
    found = numbered(rows, "kind", "key").orderBy("kind", "key").collect()
    for kind in ("true", "false"):
        assert [r.position for r in found if r.kind == kind] == list(range(sum(r.kind == kind for r in found)))


def _phrases(rows):
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    expected = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        dropped = {part for p, a in found.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        scored = []
        for p in found.keys() - dropped:
            score, cut = min((10**6 * f[p]**2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        expected += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -score)
                     for i, (score, a, p, left, right) in enumerate(sorted(scored)[:2000])]
    return sorted(expected)


def test_collocations_equal_brute_force(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, DOCS)
    found = sorted(tuple(r) for r in collocations(docs).collect())
    assert found == _phrases(odd_rows) and len(found) > 100
    assert collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [1, 5, 18, 32])
def test_phrase_filters_lose_nothing(bits):
    rng = np.random.default_rng(bits)
    words = [rng.integers(0, 1 << bits, 3000) for _ in range(3)]
    halves = [phrase_filters.QuotientFilter.of(*phrase_filters.mixed([w[s] for w in words], bits), np.ones(1500, np.uint64))
              for s in (slice(0, 1500), slice(1500, 3000))]
    parts = collections.defaultdict(list)
    for half in halves:
        for part, cut in half.parts(7, bits):
            parts[part].append(phrase_filters.QuotientFilter.unpacked(cut.packed(bits), bits))
    counts = collections.Counter()
    for cuts in parts.values():
        for whole in phrase_filters.merged(cuts):
            phrases = zip(*(w.tolist() for w in phrase_filters.unmixed(whole.quotients, whole.remainders, bits)), strict=True)
            counts.update(dict(zip(phrases, whole.counts.tolist(), strict=True)))
    assert counts == collections.Counter(zip(*(w.tolist() for w in words), strict=True))


def test_fingerprints_show_equality_likeness_and_edits(spark, odd_rows):
    rows = [(i, t, None if t is None else t.replace("\n", "\nnew ", 1)) for i, t, *_ in odd_rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string").select(
        "*", fingerprint(F.col("text")).alias("a"), fingerprint(F.col("edited")).alias("b"))
    found = docs.select("*", likeness(F.col("a"), F.col("b")).alias("near"), edited_paragraphs(F.col("a"), F.col("b")).alias("where")).collect()
    texts = collections.defaultdict(set)
    for r in found:
        texts[r.a].add(r.text or "")
        texts[r.b].add(r.edited or "")
        assert 0 <= r.near <= 1 and (r.near == 1) == (r.text == r.edited) == (not r["where"])
        if r.doc_id > 4 and r.text != r.edited:
            assert r.near > 0.2 and r["where"] == [1]
    assert all(len(same) == 1 for same in texts.values()) and len(texts) == len({t or "" for r in rows for t in r[1:]})
    assert docs.limit(0).count() == 0


def test_phrases_are_counted_by_more_tasks_in_a_larger_corpus(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [task_count(spark.range(n)) for n in (1, 3000)] == [least, 1000]


def test_large_rows_are_stored_in_small_files(spark):
    assert len(stored(spark.range(7).coalesce(1), "large", rows_per_file=3).inputFiles()) == 3
