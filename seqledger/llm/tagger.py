"""A character-level bidirectional LSTM with a conditional random field on top, in numpy.

Arrays are laid out (time, features, windows), so a step works on contiguous rows. Gates use
one tanh for all four of them: sigmoid(2x) = (tanh(x) + 1) / 2.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

HIDDEN, DEPTH = 5, 4
CLASSES = 130
_SIZE = HIDDEN + DEPTH + 1


def character_classes(codes: np.ndarray) -> np.ndarray:
    """ASCII characters stand for themselves, all others for 128; 129 pads windows."""
    return np.minimum(codes, 128).astype(np.uint8)


PADDING = 129


class Tagger(NamedTuple):
    """Character embedding, one cell per reading direction, emission and transition scores."""

    embedding: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        """Score of each tag: (time, tags, windows) for windows given as (time, windows)."""
        left = _read(self.forward, self.embedding, windows)[0]
        right = _read(self.backward, self.embedding, windows[::-1])[0]
        return _emit(self.output, left, right)


def _emit(output: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    scores = output[:, :HIDDEN] @ left[1:, :HIDDEN]
    scores += output[:, HIDDEN:-1] @ right[1:, :HIDDEN][::-1]
    scores += output[:, -1:]
    return scores


def _read(cell: np.ndarray, embedding: np.ndarray, windows: np.ndarray, keep: bool = False):
    """Run a cell over the windows. Returns the inputs of each step (previous output,
    embedded character, one), so entry t + 1 holds the output of step t; with ``keep`` also
    gates and states for training."""
    time, count = windows.shape
    inputs = np.empty((time + 1, _SIZE, count), np.float32)
    columns = np.ascontiguousarray(embedding.T)
    for t in range(time):
        np.take(columns, windows[t], axis=1, out=inputs[t, HIDDEN:-1], mode="clip")
    inputs[:, -1] = 1
    inputs[0, :HIDDEN] = 0
    state, gates, states = np.zeros((HIDDEN, count), np.float32), [], []
    z, fresh = np.empty((4 * HIDDEN, count), np.float32), np.empty((HIDDEN, count), np.float32)
    for t in range(time):
        np.matmul(cell, inputs[t], out=z)
        np.tanh(z, out=z)
        opened = z[: 3 * HIDDEN]
        opened += 1
        opened *= 0.5
        np.multiply(z[:HIDDEN], z[3 * HIDDEN :], out=fresh)
        state *= z[HIDDEN : 2 * HIDDEN]
        state += fresh
        np.tanh(state, out=fresh)
        np.multiply(z[2 * HIDDEN : 3 * HIDDEN], fresh, out=inputs[t + 1, :HIDDEN])
        if keep:
            gates.append(z.copy())
            states.append(state.copy())
    return inputs, gates, states


def _learn_cell(cell, inputs, gates, states, wanted):
    """Gradients of the cell and of the embedded characters, from those of the outputs."""
    gradient, embedded = np.zeros_like(cell), np.empty((len(gates), DEPTH, inputs.shape[2]), np.float32)
    output, state = 0, 0
    for t in reversed(range(len(gates))):
        enter, retain, release, fresh = np.split(gates[t], 4)
        squashed = np.tanh(states[t])
        output = output + wanted[t]
        state = state + output * release * (1 - squashed**2)
        before = states[t - 1] if t else np.zeros_like(states[0])
        gate = np.concatenate([state * fresh * enter * (1 - enter) * 2, state * before * retain * (1 - retain) * 2,
                               output * squashed * release * (1 - release) * 2, state * enter * (1 - fresh**2)])
        gradient += gate @ inputs[t].T
        back = cell.T @ gate
        output, embedded[t] = back[:HIDDEN], back[HIDDEN:-1]
        state = state * retain
    return gradient, embedded


def _sum_exp(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return np.log(np.exp(scores - top).sum(axis=axis)) + np.squeeze(top, axis)


def _field_gradient(emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray):
    """Expected minus observed tags and transitions under the random field."""
    time, kinds, count = emissions.shape
    ahead, behind = np.empty_like(emissions), np.zeros_like(emissions)
    ahead[0] = emissions[0]
    for t in range(1, time):
        ahead[t] = _sum_exp(ahead[t - 1][:, None] + transitions[:, :, None], 0) + emissions[t]
    for t in reversed(range(time - 1)):
        behind[t] = _sum_exp(transitions[:, :, None] + (emissions[t + 1] + behind[t + 1])[None], 1)
    total = _sum_exp(ahead[-1], 0)
    on_tags = np.exp(ahead + behind - total)
    pairs = np.exp(ahead[:-1, :, None] + transitions[:, :, None] + (emissions[1:] + behind[1:])[:, None] - total).sum(axis=(0, 3))
    np.subtract.at(on_tags, (np.arange(time)[:, None], tags, np.arange(count)), 1)
    np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    return on_tags / count, pairs / count


def train(windows: np.ndarray, tags: np.ndarray, kinds: int, steps: int = 360, batch: int = 96, seed: int = 7) -> Tagger:
    """Fit a tagger by Adam to windows and their tags, both (window, time)."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    model = Tagger(draw(CLASSES, DEPTH, scale=0.5), draw(4 * HIDDEN, _SIZE, scale=0.3), draw(4 * HIDDEN, _SIZE, scale=0.3),
                   draw(kinds, 2 * HIDDEN + 1, scale=0.3), np.zeros((kinds, kinds), np.float32))
    model.forward[HIDDEN : 2 * HIDDEN, -1] = model.backward[HIDDEN : 2 * HIDDEN, -1] = 1
    first, second = [np.zeros_like(w) for w in model], [np.zeros_like(w) for w in model]
    for step in range(1, steps + 1):
        chosen = rng.integers(len(windows), size=batch)
        x, y = windows[chosen].T, tags[chosen].T
        left, right = _read(model.forward, model.embedding, x, True), _read(model.backward, model.embedding, x[::-1], True)
        on_tags, on_pairs = _field_gradient(_emit(model.output, left[0], right[0]), model.transitions, y)
        on_output = np.concatenate([
            np.einsum("tkb,thb->kh", on_tags, left[0][1:, :HIDDEN]),
            np.einsum("tkb,thb->kh", on_tags, right[0][1:, :HIDDEN][::-1]), on_tags.sum(axis=(0, 2))[:, None]], axis=1)
        forward, from_left = _learn_cell(model.forward, *left, model.output[:, :HIDDEN].T @ on_tags)
        backward, from_right = _learn_cell(model.backward, *right, (model.output[:, HIDDEN:-1].T @ on_tags)[::-1])
        embedding = np.zeros_like(model.embedding)
        np.add.at(embedding, x, np.moveaxis(from_left + from_right[::-1], 1, 2))
        rate = 0.03 * (1 - step / (steps + 1))
        for weight, gradient, m, v in zip(model, (embedding, forward, backward, on_output, on_pairs), first, second, strict=True):
            gradient = np.clip(gradient, -5, 5)
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return model


def worth_decoding(emissions: np.ndarray, transitions: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Which runs of emissions (time, tags), starting at ``begins``, can hold another tag than 0.

    A stretch of other tags has to pay for entering and leaving it with what its characters
    gain over tag 0, so a run without such a stretch is all 0. The best stretch of a run ends
    where the running sum of gains lies highest above its lowest value so far."""
    within = transitions[1:, 1:].max() - transitions[0, 0]
    border = 2 * transitions[0, 0] - transitions[0, 1:].max() - transitions[1:, 0].max() + within
    gains = (emissions[:, 1:].max(axis=1) - emissions[:, 0] + within).astype(np.float64)
    sums = np.cumsum(gains)
    # Each run starts below all sums before it, which keeps the lowest values of runs apart.
    run = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(gains))))
    sums -= (sums - gains)[begins][run] + run * (1 + np.abs(gains).sum())
    return np.maximum.reduceat(sums - np.minimum.accumulate(sums - gains), begins) >= border


def best_path(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Most likely tags for emissions (time, tags); tag 0 stands before and after them."""
    score, came = emissions[0] + transitions[0], []
    for row in emissions[1:]:
        paths = score[:, None] + transitions
        came.append(paths.argmax(axis=0))
        score = paths.max(axis=0) + row
    path = [int((score + transitions[:, 0]).argmax())]
    for back in reversed(came):
        path.append(int(back[path[-1]]))
    return np.array(path[::-1])
