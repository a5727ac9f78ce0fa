"""Lines labelled as content or boilerplate, and the random field behind them against all label sequences."""

import itertools
import random

import numpy as np
import pyarrow as pa

from readerlens.llm.chain_fields import best_labels, marginals
from readerlens.llm.line_rules import apply_line_rules, content_lines, document_lines, train
from readerlens.llm.text_blocks import text_blocks


def _prose(rng):
    return " ".join("".join(rng.choice("aeioubdlmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(8, 16))) + "."


def _menu(rng):
    return " | ".join("".join(rng.choice("aeioubdlmnrst") for _ in range(5)) for _ in range(rng.randrange(5, 9)))


def _corpus(rng):
    """Made-up documents: good ones are prose, bad ones mostly menus with some prose."""
    good = ["\n".join(_prose(rng) for _ in range(6)) for _ in range(80)]
    bad = ["\n".join(rng.choice((_menu, _menu, _menu, _prose))(rng) for _ in range(6)) for _ in range(40)]
    return good, bad


def test_menus_in_good_documents_are_marked():
    rng = random.Random(1)
    good, bad = _corpus(rng)
    model = train(pa.array(good + bad), np.arange(120) < 80)
    kinds = [[rng.random() < 0.7 for _ in range(8)] for _ in range(50)]
    texts = ["\n".join(_prose(rng) if content else _menu(rng) for content in kind) for kind in kinds]
    (block,) = text_blocks(pa.array(texts))
    lines, _ = document_lines(block)
    assert np.mean(content_lines(lines, model) == np.concatenate(kinds)) > 0.99


def test_documents_of_menus_are_dropped(spark):
    rng = random.Random(2)
    good, bad = _corpus(rng)
    rows = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(0, 120, 2)], "doc_id long, label int")
    menus = {80 + i: sum(len(line.split()) for line in text.split("\n") if "|" in line) / len(text.split()) for i, text in enumerate(bad)}
    found = {r.doc_id: r for r in apply_line_rules(rows, rows, labels).collect()}
    assert not any(r.base_failed for r in found.values()) and all(found[i].kept for i in range(80))
    assert all(abs(found[i].content_share - 1 + share) < 1e-9 and found[i].kept == (share <= 0.5) for i, share in menus.items())


def test_random_field_equals_all_label_sequences():
    rng = np.random.default_rng(4)
    lengths = [1, 5, 2, 7]
    scores, follows = rng.normal(size=sum(lengths)) * 2, rng.normal(size=(2, 2))
    begins = np.zeros(len(scores), bool)
    begins[np.cumsum([0, *lengths[:-1]])] = True
    probability, best = [], []
    for part in np.split(scores, np.flatnonzero(begins)[1:]):
        sequences = np.array(list(itertools.product((0, 1), repeat=len(part))))
        worth = sequences @ part + follows[sequences[:, :-1], sequences[:, 1:]].sum(axis=1)
        probability += (np.exp(worth) @ sequences / np.exp(worth).sum()).tolist()
        best += sequences[worth.argmax()].tolist()
    assert np.allclose(marginals(scores, begins, follows), probability)
    assert best_labels(scores, begins, follows).tolist() == best
