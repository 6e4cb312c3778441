"""Linear-chain conditional random fields over many word sequences at once, in numpy.

Sequences lie one after another in flat arrays; ``before`` counts the words before
each sequence. They are cut into blocks of BLOCK words that are worked on side by
side: first each block's transfer matrix, then the values at block borders along
each sequence, then all words. Results equal a pass word by word, and long
sequences cost no more per word than short ones.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

BLOCK = 64


class Blocks:
    """Where the words of sequences lie when cut into blocks."""

    def __init__(self, before: np.ndarray):
        sizes = np.diff(before)
        counts = -(-sizes // BLOCK)
        self.number = int(counts.sum())
        first = np.concatenate([[0], np.cumsum(counts)])
        owner = np.repeat(np.arange(len(sizes)), counts)
        ordinal = np.arange(self.number) - first[owner]
        start = before[owner] + ordinal * BLOCK
        at = start[:, None] + np.arange(BLOCK)
        self.real = at < before[owner + 1][:, None] if self.number else np.zeros((0, BLOCK), bool)
        self.at = np.where(self.real, at, 0)
        order = np.argsort(ordinal, kind="stable")
        self.waves = np.split(order, np.cumsum(np.bincount(ordinal))[:-1]) if self.number else []
        self.is_last = ordinal == counts[owner] - 1


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)


def posteriors(scores: np.ndarray, transitions: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Probability of every label at every word, by forward-backward."""
    return _passes(scores, transitions, before)[0]


def _passes(scores: np.ndarray, transitions: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every label at every word, given the whole sequence and given the words up to it."""
    labels = scores.shape[1]
    out, so_far = np.zeros_like(scores), np.zeros_like(scores)
    blocks = Blocks(before)
    if not blocks.number:
        return out, so_far
    emit = np.exp(scores - scores.max(1, keepdims=True))[blocks.at]
    step = np.exp(transitions).astype(scores.dtype)
    real = blocks.real
    transfer = np.tile(np.eye(labels, dtype=scores.dtype), (blocks.number, 1, 1))
    for t in range(BLOCK):
        rows = np.flatnonzero(real[:, t])
        transfer[rows] = _normal(transfer[rows] @ step * emit[rows, t][:, None, :])
    forward = np.full((blocks.number, labels), 1 / labels, scores.dtype)
    backward = np.full((blocks.number, labels), 1 / labels, scores.dtype)
    for earlier, later in zip(blocks.waves, blocks.waves[1:]):
        earlier = earlier[~blocks.is_last[earlier]]
        forward[later] = _normal(np.einsum("bi,bij->bj", forward[earlier], transfer[earlier]))
    for earlier, later in reversed(list(zip(blocks.waves, blocks.waves[1:]))):
        earlier = earlier[~blocks.is_last[earlier]]
        backward[earlier] = _normal(np.einsum("bij,bj->bi", transfer[later], backward[later]))
    ahead = np.empty((BLOCK, blocks.number, labels), scores.dtype)
    for t in range(BLOCK):
        forward = np.where(real[:, t, None], _normal(forward @ step * emit[:, t]), forward)
        ahead[t] = forward
    for t in reversed(range(BLOCK)):
        rows = real[:, t]
        so_far[blocks.at[rows, t]] = ahead[t][rows]
        out[blocks.at[rows, t]] = _normal(ahead[t][rows] * backward[rows])
        backward = np.where(rows[:, None], _normal((backward * emit[:, t]) @ step.T), backward)
    return out, so_far


def viterbi(scores: np.ndarray, transitions: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The most probable label sequence of every sequence, as one flat array."""
    labels = scores.shape[1]
    out = np.zeros(len(scores), np.int64)
    blocks = Blocks(before)
    if not blocks.number:
        return out
    emit, real = scores[blocks.at], blocks.real
    transfer = np.where(np.eye(labels, dtype=bool), 0, -np.inf)[None].repeat(blocks.number, 0)
    for t in range(BLOCK):
        moved = (transfer[:, :, :, None] + transitions).max(2) + emit[:, t][:, None, :]
        transfer = np.where(real[:, t, None, None], moved, transfer)
    forward = np.zeros((blocks.number, labels))
    after = np.zeros((blocks.number, labels))
    for earlier, later in zip(blocks.waves, blocks.waves[1:]):
        earlier = earlier[~blocks.is_last[earlier]]
        forward[later] = (forward[earlier][:, :, None] + transfer[earlier]).max(1)
    for earlier, later in reversed(list(zip(blocks.waves, blocks.waves[1:]))):
        earlier = earlier[~blocks.is_last[earlier]]
        after[earlier] = (transfer[later] + after[later][:, None, :]).max(2)
    came = np.zeros((BLOCK, blocks.number, labels), np.int8)
    for t in range(BLOCK):
        options = forward[:, :, None] + transitions
        came[t] = options.argmax(1)
        forward = np.where(real[:, t, None], options.max(1) + emit[:, t], forward)
    label = (forward + after).argmax(1)
    for t in reversed(range(BLOCK)):
        rows = np.flatnonzero(real[:, t])
        out[blocks.at[rows, t]] = label[rows]
        label[rows] = came[t][rows, label[rows]]
    return out


def transition_counts(found: np.ndarray, so_far: np.ndarray, transitions: np.ndarray, inner: np.ndarray) -> np.ndarray:
    """Expected number of moves between each two labels, at the words ``inner`` that have a word before them."""
    step = np.exp(transitions)
    earlier = so_far[inner - 1]
    return step * (earlier.T @ (found[inner] / np.maximum(earlier @ step, 1e-30)))


def train(batches: Iterable[tuple[list, np.ndarray, np.ndarray]], sizes: list[int], labels: int,
          rounds: int = 12, rate: float = 0.3, decay: float = 1e-6, move_decay: float = 0.0) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of a field by gradient steps scaled per weight, one step for each batch and round.

    A batch is (features, labels of the words, words before each sequence). Each entry of
    its features is either one feature number for each word, or a pair (feature numbers,
    word of each) where words have several. Returns a weight table for each entry and the
    transition scores. ``batches`` is gone through once a round; it may make them as it goes.
    ``decay`` and ``move_decay`` pull weights and transitions towards zero.
    """
    weights = [np.zeros((n, labels), np.float32) for n in sizes]
    squares = [np.full((n, labels), 1e-3, np.float32) for n in sizes]
    moves, move_squares = np.zeros((labels, labels), np.float32), np.full((labels, labels), 1e-3, np.float32)
    for _ in range(rounds):
        for features, gold, before in batches:
            pairs = [f if isinstance(f, tuple) else (f, np.arange(len(gold))) for f in features]
            inner = np.ones(len(gold), bool)
            inner[before[:-1][np.diff(before) > 0]] = False
            inner = np.flatnonzero(inner)
            found, so_far = _passes(sum_scores(pairs, weights, len(gold)), moves, before)
            wrong = -found
            wrong[np.arange(len(gold)), gold] += 1
            for (ids, of), w, s in zip(pairs, weights, squares, strict=True):
                for k in range(labels):
                    slope = np.bincount(ids, wrong[of, k], len(w)).astype(np.float32) - decay * w[:, k]
                    s[:, k] += slope ** 2
                    w[:, k] += rate * slope / np.sqrt(s[:, k])
            seen = np.bincount(gold[inner - 1] * labels + gold[inner], minlength=labels * labels).reshape(labels, labels)
            slope = (seen - transition_counts(found, so_far, moves, inner) - move_decay * moves).astype(np.float32)
            move_squares += slope ** 2
            moves += rate * slope / np.sqrt(move_squares)
    return weights, moves


def sum_scores(pairs: list[tuple[np.ndarray, np.ndarray]], weights: list[np.ndarray], words: int) -> np.ndarray:
    """Label scores of each word: the sum of its features' weights."""
    out = np.zeros((words, weights[0].shape[1]), np.float32)
    for (ids, of), w in zip(pairs, weights, strict=True):
        for k in range(out.shape[1]):
            out[:, k] += np.bincount(of, w[ids, k], words)
    return out
