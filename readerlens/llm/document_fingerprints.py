"""Fingerprints that tell whether texts are equal, how alike they are and where they differ.

A text is cut into sections after blank lines, sections into paragraphs after
line ends, and paragraphs into runs of eight words.  Every part is named by a
digest of the parts in it, so the first name of a fingerprint, the root, stands
for the whole text, and an edit changes only the names above it.

A fingerprint is a text of names with spaces between them: the root, then ``/``
and a name for each section, followed by ``.`` and a name for each of its
paragraphs, followed by a name for each run of words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 8
RUN_DIGITS, BRANCH_DIGITS = 6, 12
_SECTION_END = r"(?<=\n\n)(?!\n)"
_PARAGRAPH_END = r"(?<=\n)"
_RUN = rf"\s*(?:\S+\s*){{1,{RUN_WORDS}}}|\s+"


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is worked out once, however often the result uses it."""
    return F.transform(F.array(value), result)[0]


def _branch(children: Column, mark: str) -> Column:
    """Digest and names of a part, from the digests and names of the parts in it."""
    digest = F.sha2(F.array_join(children["digest"], ""), 256)
    return _with(digest, lambda d: F.struct(d.alias("digest"), F.concat(
        F.lit(mark), F.substring(d, 1, BRANCH_DIGITS), F.lit(" "), F.array_join(children["names"], " ")).alias("names")))


def _paragraph(text: Column) -> Column:
    digests = F.transform(F.regexp_extract_all(text, F.lit(_RUN), F.lit(0)), lambda run: F.sha2(run, 256))
    runs = F.transform(digests, lambda d: F.struct(d.alias("digest"), F.substring(d, 1, RUN_DIGITS).alias("names")))
    return _with(runs, lambda found: _branch(found, "."))


def _section(text: Column) -> Column:
    return _with(F.transform(F.split(text, _PARAGRAPH_END), _paragraph), lambda found: _branch(found, "/"))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null counts as an empty text."""
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), _SECTION_END), _section)
    return _with(sections, lambda found: F.concat(F.sha2(F.array_join(found["digest"], ""), 256), F.lit(" "), F.array_join(found["names"], " ")))


def root(fingerprint: Column) -> Column:
    """The first name of a fingerprint, equal for equal texts only."""
    return F.substring(fingerprint, 1, 64)


def _paragraph_names(fingerprint: Column) -> Column:
    return F.filter(F.split(fingerprint, " "), lambda name: F.startswith(name, F.lit(".")))


def _run_names(fingerprint: Column) -> Column:
    return F.filter(F.split(fingerprint, " "), lambda name: F.length(name) == RUN_DIGITS)


def likeness(a: Column, b: Column) -> Column:
    """How much of two texts is common to both, from 0 to 1, judged by their fingerprints.

    Texts with the same root have 1.  Others have twice the number of common runs
    of words over the number of runs in both, each different run counted once.
    """
    def shared(sides: Column) -> Column:
        total = F.size(sides["a"]) + F.size(sides["b"])
        return F.when(total > 0, 2.0 * F.size(F.array_intersect(sides["a"], sides["b"])) / total).otherwise(0.0)

    return F.when(root(a) == root(b), 1.0).otherwise(_with(
        F.struct(F.array_distinct(_run_names(a)).alias("a"), F.array_distinct(_run_names(b)).alias("b")), shared))


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Numbers, from 0, of the paragraphs of ``after`` that ``before`` doesn't have."""
    def numbers(changed: Column) -> Column:
        return F.array_compact(F.transform(_paragraph_names(after), lambda name, i: F.when(F.array_contains(changed, name), i)))

    return F.when(root(before) == root(after), F.array().cast("array<int>")).otherwise(
        _with(F.array_except(_paragraph_names(after), _paragraph_names(before)), numbers))
