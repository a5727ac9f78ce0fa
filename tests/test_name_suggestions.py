"""Suggested governorates for made-up misspellings, against measuring every text with every name."""

import random

from readerlens.operators.name_suggestions import suggest_governorates
from readerlens.operators.programme import governorate_names
from readerlens.sources.tables import read_table


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_equal_brute_force(spark, sf0001):
    governorates = read_table(spark, sf0001, "governorates")
    names = [(r.name_key, r.gov_id) for r in governorate_names(governorates).collect()]
    rng = random.Random(2)
    texts = {None, "", "x", "qq", "a place far from all others " * 4}
    for name, _ in names:
        letters = list(name)
        for _ in range(4):  # delete, insert and replace single letters
            at = rng.randrange(len(letters))
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", "z", "ا", "ab"])
            texts.add("".join(letters))
            if not letters:
                break
    texts = sorted(texts, key=str)
    typed = [(i % 7, t) for i, t in enumerate(texts)] + [(99, t) for t in texts[:20]] * 2
    expected = {}
    for text in set(texts) - {None, ""} - {name for name, _ in names}:
        nearest = min(_distance(text, name) for name, _ in names)
        meant = {gov for name, gov in names if _distance(text, name) == nearest}
        clear = nearest <= 2 and 2 * nearest < len(text) and len(meant) == 1
        students = len({s for s, t in typed if t == text})
        expected[text] = (students, min(meant), nearest) if clear else (students, None, None)
    found = suggest_governorates(spark.createDataFrame(typed, "student_id long, name_text string"), governorates).collect()
    assert {r.name_text: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert sum(gov is not None for _, gov, _ in expected.values()) > 40
