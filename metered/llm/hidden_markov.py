"""A hidden Markov model over word classes, for many sequences at once.

Sequences are worked on side by side: one array step advances all of them
by one token.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STATES = 8
WINDOW = 256
LANES = 2048


class Model(NamedTuple):
    start: np.ndarray  # (states,)
    step: np.ndarray  # (states, states): from, to
    emit: np.ndarray  # (classes, states)


class Windows(NamedTuple):
    """Sequences cut into windows of at most ``WINDOW`` tokens."""
    at: np.ndarray  # where each window begins in the token array
    size: np.ndarray
    owner: np.ndarray  # its sequence
    turn: np.ndarray  # its place within the sequence


def windows(lengths: np.ndarray) -> Windows:
    many = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), many)
    turn = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    offsets = np.cumsum(lengths) - lengths
    return Windows(offsets[owner] + turn * WINDOW, np.minimum(WINDOW, lengths[owner] - turn * WINDOW), owner, turn)


def expected_counts(model: Model, tokens: np.ndarray, w: Windows) -> np.ndarray:
    """One expectation step: expected starts, steps and emissions, end to end, and the log likelihood.

    Windows count as sequences of their own here.
    """
    classes, k = model.emit.shape
    emit = np.vstack([model.emit, np.ones(k)])
    starts, steps, emissions, total = np.zeros(k), np.zeros((k, k)), np.zeros((k, classes + 1)), 0.0
    order = np.argsort(-w.size, kind="stable")
    for a in range(0, len(order), LANES):
        lanes = order[a:a + LANES]
        length = int(w.size[lanes[0]])
        place = np.arange(length)[:, None]
        real = place < w.size[lanes]
        seen = np.where(real, tokens[np.minimum(w.at[lanes] + place, len(tokens) - 1)], classes)
        likely = emit[seen]
        forward, scale = np.empty((length, len(lanes), k)), np.empty((length, len(lanes), 1))
        state = model.start * likely[0]
        for t in range(length):
            if t:
                state = (state @ model.step) * likely[t]
            scale[t, :, 0] = state.sum(1)
            state = state / scale[t]
            forward[t] = state
        total += float(np.log(scale).sum())
        backward = np.ones((len(lanes), k))
        for t in range(length - 1, 0, -1):
            ahead = likely[t] * backward / scale[t]
            steps += forward[t - 1].T @ (ahead * real[t][:, None])
            forward[t] *= backward
            backward = ahead @ model.step.T
        forward[0] *= backward
        starts += forward[0].sum(0)
        flat = seen.ravel()
        for i in range(k):
            emissions[i] += np.bincount(flat, weights=forward[:, :, i].ravel(), minlength=classes + 1)
    return np.concatenate([starts, (steps * model.step).ravel(), emissions[:, :classes].ravel(), [total]])


def maximised(counts: np.ndarray, classes: int, prior: float = 200.0) -> Model:
    """The model that fits expected counts best; ``prior`` draws emissions to their common mean."""
    k = STATES
    starts, steps, emissions = counts[:k], counts[k:k + k * k].reshape(k, k), counts[k + k * k:-1].reshape(k, classes)
    common = emissions.sum(0) + 1
    emit = emissions + prior * common / common.sum()
    steps = steps + 0.1 + 10 * np.eye(k)
    return Model((starts + 1) / (starts + 1).sum(), steps / steps.sum(1, keepdims=True),
                 np.ascontiguousarray((emit / emit.sum(1, keepdims=True)).T))


def first_model(tokens: np.ndarray, lengths: np.ndarray, classes: int, rounds: int = 20) -> Model:
    """A starting point that tells kinds of text apart, from a small sample.

    States start from windows that share few classes with each other.
    """
    w = windows(lengths)
    k, common = STATES, np.bincount(tokens, minlength=classes) + 1.0
    common /= common.sum()
    chosen = np.argsort(-w.size, kind="stable")[:1000]
    tables = np.stack([np.bincount(tokens[w.at[i]:w.at[i] + w.size[i]], minlength=classes) for i in chosen]) \
        if len(chosen) else np.ones((1, classes))
    marked = np.sqrt(tables) / np.sqrt(common)**0.5
    marked /= np.linalg.norm(marked, axis=1, keepdims=True) + 1e-12
    seeds, nearest = [0], marked @ marked[0]
    while len(seeds) < k:
        seeds.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, marked @ marked[seeds[-1]])
    emit = tables[seeds] + 100 * common
    model = Model(np.full(k, 1 / k), np.full((k, k), 0.02 / k) + 0.98 * np.eye(k),
                  np.ascontiguousarray((emit / emit.sum(1, keepdims=True)).T))
    for _ in range(rounds if len(tokens) else 0):
        model = maximised(expected_counts(model, tokens, w), classes)
    return model


def log_likelihoods(model: Model, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exact natural log probability of every whole sequence, by scaled forward recursion.

    Each window yields the matrix that carries the state weights across it,
    so windows advance side by side and are then chained in order.
    """
    w, k = windows(lengths), len(model.start)
    across, logs = np.empty((len(w.at), k, k)), np.zeros(len(w.at))
    order = np.argsort(-w.size, kind="stable")
    for a in range(0, len(order), LANES):
        lanes = order[a:a + LANES]
        first = np.where((w.turn[lanes] == 0)[:, None, None], np.eye(k), model.step)
        state = first * model.emit[tokens[w.at[lanes]]][:, None, :]
        scale = np.ones(len(lanes))
        for t in range(1, int(w.size[lanes[0]])):
            n = int(np.searchsorted(-w.size[lanes], -t, side="left"))
            now = (state[:n].reshape(n * k, k) @ model.step).reshape(n, k, k)
            now *= model.emit[tokens[w.at[lanes[:n]] + t]][:, None, :]
            if t % 8 == 0 or t + 8 > w.size[lanes[0]]:
                size = now.sum((1, 2))
                now /= size[:, None, None]
                logs[lanes[:n]] += np.log(size)
            state[:n] = now
        scale = state.sum((1, 2))
        logs[lanes] += np.log(scale)
        across[lanes] = state / scale[:, None, None]
    out, weights = np.zeros(len(lengths)), np.tile(model.start, (len(lengths), 1))
    by_turn = np.argsort(w.turn, kind="stable")
    turns = np.searchsorted(w.turn[by_turn], np.arange(w.turn.max(initial=-1) + 2))
    for a, b in zip(turns[:-1], turns[1:]):
        now = by_turn[a:b]
        who = w.owner[now]
        state = np.einsum("ni,nij->nj", weights[who], across[now])
        size = state.sum(1)
        weights[who] = state / size[:, None]
        out[who] += np.log(size) + logs[now]
    return out
