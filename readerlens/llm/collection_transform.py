"""Burrows-Wheeler transform of many short strings, built column by column.

Every round inserts the suffixes that are one byte longer, one per string, into
the sorted list of all shorter suffixes.  A suffix's place follows from the
transform alone: it is the rank of its first byte among all first bytes seen so
far, in the order of what follows them.
"""

from __future__ import annotations

import numpy as np


def _ranks(transform: np.ndarray, n: int) -> np.ndarray:
    """For each entry of the transform, the place of the suffix that begins with it; n empty suffixes come first."""
    order = np.argsort(transform, kind="stable")
    begun = len(transform) - np.count_nonzero(transform)
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(n - begun, n - begun + len(order), dtype=np.int32)
    return ranks


def build_transform(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The byte before each suffix of the strings ``text[starts[i]:ends[i]]``, in the order of the suffixes.

    Bytes are raised by one; 0 marks the beginning of a string.
    """
    n = len(starts)
    transform, places, ends, sizes = np.zeros(n, np.uint8), np.arange(n), ends, ends - starts
    for length in range(1, int(sizes.max(initial=0)) + 1):
        growing = sizes >= length
        places, ends, sizes = places[growing], ends[growing], sizes[growing]
        transform[places] = text[ends - length] + np.uint8(1)
        places = _ranks(transform, n)[places]
        old = np.ones(len(transform) + len(places), bool)
        old[places] = False
        longer = np.zeros(len(old), np.uint8)
        longer[old] = transform
        transform = longer
    return transform


def sorted_suffixes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes of the strings ``text[starts[i]:ends[i]]``, UTF-8 bytes with a byte 255 after each string.

    Returns where in ``text`` each suffix begins, in the order of the suffixes,
    and whether it has its first ``shared`` bytes in common with the one before.
    """
    n, sizes = len(starts), ends - starts
    ranks = _ranks(build_transform(text, starts, ends), n)
    suffixes, places = np.empty(len(ranks), np.int64), np.arange(n)
    suffixes[places] = ends
    for length in range(1, int(sizes.max(initial=0)) + 1):
        growing = sizes >= length
        places, ends, sizes = ranks[places[growing]], ends[growing], sizes[growing]
        suffixes[places] = ends - length
    heads = np.lib.stride_tricks.sliding_window_view(np.concatenate((text, np.full(shared, 255, np.uint8))), shared)
    with_mark = np.diff(np.append(starts, len(text)))
    left = np.repeat(starts + with_mark - 1, with_mark) - np.arange(len(text))
    full = np.append(left >= shared, False)  # whether a suffix that begins here is long enough
    alike = np.zeros(len(suffixes), bool)
    both = np.flatnonzero(full[suffixes[1:]] & full[suffixes[:-1]]) + 1
    for i in range(0, len(both), 1 << 16):
        part = both[i:i + (1 << 16)]
        alike[part] = (heads[suffixes[part]] == heads[suffixes[part - 1]]).all(axis=1)
    return suffixes, alike
