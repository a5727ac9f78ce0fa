"""Random-projection trees that bring vectors with a small angle between them into common leaves.

At each depth, a tree projects all vectors on one random direction.  Each node is
split where few vectors are near the split, and those near it go to both sides.
A node whose vectors all lie close together, such as a cluster of near copies, has
no such place and stays whole at that depth.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES = 4
DEPTH = 12
SAMPLE_ROWS = 16_384
LEAST_SAMPLE = 32  # sample vectors in a node that is split
SPLIT_PLACES = (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65, 0.3, 0.7, 0.25, 0.75)
MOST_ON_BOTH_SIDES = 0.3
_LEAVES = 2 ** (DEPTH + 1)


@dataclass
class Forest:
    """Splits of all trees; the children of node n are 2n + 1 and 2n + 2.

    ``splits`` is not a number in leaves and minus infinity in nodes that stay
    whole.  ``shares`` tells which part of the sample reached a node, and
    ``margin`` how near the split a vector goes to both sides.
    """

    directions: np.ndarray
    splits: np.ndarray
    shares: np.ndarray
    margin: float


def unit_vectors(vectors: list[np.ndarray], width: int | None = None) -> np.ndarray:
    """Vectors scaled to length 1, as rows of ``width`` numbers; missing ones are 0."""
    width = width or max(map(len, vectors), default=1)
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector[:width] / np.abs(vector).max()
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(lengths, lengths, 1)


def _projected(unit: np.ndarray, forest_directions: np.ndarray) -> np.ndarray:
    return (unit @ forest_directions).reshape(len(unit), TREES, DEPTH)


def fit_forest(unit: np.ndarray, min_cosine: float, seed: int = 0) -> Forest:
    """Find the splits by a sample of vectors.

    Two vectors with cosine ``min_cosine`` lie at most ``reach`` apart, and their
    projections on a random direction typically ``reach`` over the root of the
    number of dimensions.  A pair is parted only if its projections differ by over
    twice the margin and the split falls between.
    """
    width = unit.shape[1]
    directions = np.random.default_rng(seed).normal(size=(width, TREES * DEPTH))
    directions /= np.linalg.norm(directions, axis=0)
    margin = np.sqrt(2 * (1 - min_cosine) / width)
    splits, shares = np.full((TREES, _LEAVES), np.nan), np.zeros((TREES, _LEAVES))
    projected = _projected(unit, directions)
    for tree in range(TREES):
        nodes = [(0, 0, np.arange(len(unit)))]
        while nodes:
            node, depth, rows = nodes.pop()
            shares[tree, node] = len(rows) / max(len(unit), 1)
            if depth == DEPTH or len(rows) < LEAST_SAMPLE:
                continue
            at = projected[rows, tree, depth]
            places = np.quantile(at, SPLIT_PLACES)
            both = [(np.abs(at - place) <= margin).mean() for place in places]
            best = int(np.argmin(both))
            split = places[best] if both[best] <= MOST_ON_BOTH_SIDES else -np.inf
            splits[tree, node] = split
            for child, there in ((2 * node + 1, at <= split + margin), (2 * node + 2, at >= split - margin)):
                if there.any():
                    nodes.append((child, depth + 1, rows[there]))
    return Forest(directions, splits, shares, float(margin))


def leaves_of(unit: np.ndarray, group_rows: np.ndarray, forest: Forest, leaf_rows: int) -> list[np.ndarray]:
    """The numbers of the leaves that each vector reaches, in ascending order.

    Vectors are only compared within a group of ``group_rows``, so a node in which
    a group is expected to have up to ``leaf_rows`` vectors isn't split for it.
    All trees have their root, number 0, in common.
    """
    projected = _projected(unit, forest.directions)
    rows_found, leaves_found = [], []
    for tree in range(TREES):
        rows, nodes = np.arange(len(unit)), np.zeros(len(unit), np.int64)
        for depth in range(DEPTH + 1):
            split = forest.splits[tree, nodes]
            ends = np.isnan(split) | (group_rows[rows] * forest.shares[tree, nodes] <= leaf_rows)
            rows_found.append(rows[ends])
            leaves_found.append(np.where(nodes[ends] > 0, nodes[ends] + tree * _LEAVES, 0))
            rows, nodes, split = rows[~ends], nodes[~ends], split[~ends]
            if not len(rows):
                break
            at = projected[rows, tree, depth]
            left, right = at <= split + forest.margin, at >= split - forest.margin
            rows, nodes = np.concatenate((rows[left], rows[right])), np.concatenate((2 * nodes[left] + 1, 2 * nodes[right] + 2))
    pairs = np.unique(np.stack((np.concatenate(rows_found), np.concatenate(leaves_found))), axis=1)
    return np.split(pairs[1], np.searchsorted(pairs[0], np.arange(1, len(unit)))) if len(unit) else []
