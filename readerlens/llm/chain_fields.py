"""Linear-chain conditional random fields with two labels, for many sequences at once.

A field has a score for each position (the log odds of label 1 there) and a
table of scores for each label following another.  Sequences lie one after the
other in flat arrays; ``begins`` marks where one starts.
"""

from __future__ import annotations

import numpy as np

_STRIDE = 64
_FITTED_AT_ONCE = 1 << 17  # positions, give or take a sequence


def _running(matrices: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """The direction of ``vector`` after each further multiplication by the next 2 x 2 matrix.

    The chain is cut into strides.  Their products, found side by side, give the
    vector that enters each stride; the strides are then gone through side by side.
    """
    n = len(matrices)
    if n <= _STRIDE:
        out = np.empty((n, 2))
        for i in range(n):
            vector = vector @ matrices[i]
            vector = vector / vector.sum()
            out[i] = vector
        return out
    strides = -(-n // _STRIDE)
    padded = np.concatenate((matrices, np.broadcast_to(np.eye(2), (strides * _STRIDE - n, 2, 2))))
    steps = np.ascontiguousarray(padded.reshape(strides, _STRIDE, 2, 2).transpose(1, 2, 3, 0))
    (a, b), (c, d) = steps[0]
    for (e, f), (g, h) in steps[1:]:
        a, b, c, d = a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h
        size = a + b + c + d
        a, b, c, d = a / size, b / size, c / size, d / size
    entering = _running(np.stack((a, b, c, d), axis=1).reshape(-1, 2, 2), vector)
    x, y = np.concatenate((vector[None] / vector.sum(), entering[:-1])).T
    out = np.empty((_STRIDE, 2, strides))
    for i, ((e, f), (g, h)) in enumerate(steps):
        x, y = x * e + y * g, x * f + y * h
        size = x + y
        x, y = x / size, y / size
        out[i] = x, y
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


def marginals(scores: np.ndarray, begins: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Probability of label 1 at each position, by the forward-backward algorithm."""
    if not len(scores):
        return np.zeros(0)
    matrices = np.repeat(np.exp(follows)[None], len(scores), axis=0)
    matrices[begins] = 1  # nothing comes before a sequence's first position
    matrices[:, :, 1] *= np.exp(np.clip(scores, -30, 30))[:, None]
    forward = _running(matrices, np.ones(2))
    backward = np.ones((len(scores), 2))
    backward[:-1] = _running(matrices[:0:-1].transpose(0, 2, 1), np.ones(2))[::-1]
    both = forward * backward
    return both[:, 1] / both.sum(axis=1)


def best_labels(scores: np.ndarray, begins: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The likeliest label sequences, by the Viterbi algorithm, stepping through all sequences side by side."""
    starts = np.flatnonzero(begins)
    lengths = np.diff(np.append(starts, len(scores)))
    longest_first = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[longest_first], lengths[longest_first]
    labels = np.zeros(len(scores), np.int8)
    came_from = np.zeros((len(scores), 2), np.int8)
    best = np.zeros((len(starts), 2))
    for step in range(lengths[0] if len(lengths) else 0):
        active = np.searchsorted(-lengths, -step, "left")
        at = starts[:active] + step
        if step:
            ways = best[:active, :, None] + follows
            came_from[at] = ways.argmax(axis=1)
            best[:active] = ways.max(axis=1)
        best[:active, 1] += scores[at]
    last = best.argmax(axis=1)
    for step in range((lengths[0] if len(lengths) else 0) - 1, -1, -1):
        active = np.searchsorted(-lengths, -step, "left")
        at = starts[:active] + step
        labels[at] = last[:active]
        last[:active] = came_from[at, last[:active]]
    return labels


def _spans(begins: np.ndarray) -> list[slice]:
    """Cut sequences into runs of whole ones, to work on some at a time."""
    starts = np.append(np.flatnonzero(begins), len(begins))
    cuts = np.unique(starts[np.searchsorted(starts, np.arange(0, len(begins) + _FITTED_AT_ONCE, _FITTED_AT_ONCE).clip(max=len(begins)))])
    return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def feature_marginals(weights: np.ndarray, features: np.ndarray, begins: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Like :func:`marginals`, with scores from the weights of each position's features."""
    found = np.zeros(len(features))
    for span in _spans(begins):
        found[span] = marginals(weights[features[span]].sum(axis=1), begins[span], follows)
    return found


def fit(features: np.ndarray, n_features: int, labels: np.ndarray, begins: np.ndarray,
        rounds: int = 40, rate: float = 0.5, decay: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Learn a weight per feature and the table of following labels from labelled sequences.

    ``features`` holds, for each position, the numbers of the features present.
    The likelihood of the labels is climbed with a step size per weight that
    shrinks as its gradients add up.
    """
    weights, follows = np.zeros(n_features), np.zeros((2, 2))
    seen, seen_follows = np.full(n_features, 1e-8), np.full((2, 2), 1e-8)
    inner = np.flatnonzero(~begins)
    pairs = np.bincount(labels[inner - 1] * 2 + labels[inner], minlength=4).reshape(2, 2)
    for _ in range(rounds):
        expected = feature_marginals(weights, features, begins, follows)
        gradient = -decay * weights
        for span in _spans(begins):
            missed = np.repeat(labels[span] - expected[span], features.shape[1])
            gradient += np.bincount(features[span].ravel(), missed, n_features)
        seen += gradient**2
        weights += rate * gradient / np.sqrt(seen)
        before, here = expected[inner - 1], expected[inner]
        gradient = pairs - _expected_pairs(before, here, follows)
        seen_follows += gradient**2
        follows += rate * gradient / np.sqrt(seen_follows)
    return weights, follows


def _expected_pairs(before: np.ndarray, here: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Expected number of times each label follows each other one.

    With two labels, the single marginals and the odds ratio of the table of
    following labels fix the joint probabilities of neighbours.
    """
    ratio = np.exp(follows[1, 1] + follows[0, 0] - follows[0, 1] - follows[1, 0])
    if abs(ratio - 1) < 1e-9:
        both = before * here
    else:
        s = 1 + (before + here) * (ratio - 1)
        both = (s - np.sqrt(np.maximum(s * s - 4 * ratio * (ratio - 1) * before * here, 0))) / (2 * (ratio - 1))
    both = both.sum()
    return np.array([[len(here) - before.sum() - here.sum() + both, here.sum() - both], [before.sum() - both, both]])
