"""A small gated recurrent network over word codes, with a class-factored softmax, in numpy.

Codes below ``n_words`` are frequent words, ``CLASS_SIZE`` to a class in order of frequency. The
codes above them are classes of other words, whose words get fixed shares from the caller. So the
network gives P(class | history) for all words and P(word | class, history) for the frequent ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASS_SIZE = 64


def _softmax(logits: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the chosen column of each row, and all probabilities, which replace the logits."""
    logits -= logits.max(axis=1, keepdims=True)
    own = logits[np.arange(len(logits)), chosen]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], logits.dtype)
    logits /= total[:, None]
    return own - np.log(total), logits


@dataclass
class GruModel:
    n_words: int
    n_other: int
    p: dict[str, np.ndarray]

    @classmethod
    def new(cls, n_words: int, n_other: int, hidden: int = 32, seed: int = 5) -> GruModel:
        """``n_words`` must be a multiple of ``CLASS_SIZE``; the last code of all starts a text."""
        rng = np.random.default_rng(seed)
        shapes = {
            "inputs": (n_words + n_other + 1, 3 * hidden),
            "recurrent": (hidden, 3 * hidden),
            "classes": (hidden, n_words // CLASS_SIZE + n_other),
            "class_bias": (1, n_words // CLASS_SIZE + n_other),
            "words": (n_words, hidden),
            "word_bias": (n_words, 1),
        }
        return cls(n_words, n_other, {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in shapes.items()})

    @property
    def start_code(self) -> int:
        return self.n_words + self.n_other

    def class_of(self, codes: np.ndarray) -> np.ndarray:
        shift = self.n_words // CLASS_SIZE - self.n_words
        return np.where(codes < self.n_words, codes // CLASS_SIZE, codes + shift)

    def step(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what the way back needs: gates, candidate and its recurrent part.

        ``inputs`` are the rows of the input weights that belong to the codes; they are overwritten.
        """
        n = state.shape[1]
        recurrent = state @ self.p["recurrent"]
        gates, candidate, inner = inputs[:, : 2 * n], inputs[:, 2 * n :], recurrent[:, 2 * n :]
        # The logistic function by way of tanh, which can't overflow.
        gates += recurrent[:, : 2 * n]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[:, n:] * inner
        np.tanh(candidate, out=candidate)
        following = state - candidate
        following *= gates[:, :n]
        following += candidate
        return following, gates, candidate, inner

    def outputs(self, states: np.ndarray, codes: np.ndarray, gradients: dict | None = None):
        """Natural log-probability of each code after its state; with ``gradients``, also the states' gradient."""
        p, own = self.p, self.class_of(codes)
        # Rows of one class lie side by side, so each class is a slice.
        order = np.argsort(own.astype(np.int16), kind="stable")
        own, codes, states = own[order], codes[order], states[order]
        total, error = _softmax(states @ p["classes"] + p["class_bias"], own)
        back = None
        if gradients is not None:
            error[np.arange(len(own)), own] -= 1
            gradients["classes"] = states.T @ error
            gradients["class_bias"] = error.sum(axis=0, keepdims=True)
            gradients["words"], gradients["word_bias"] = np.zeros_like(p["words"]), np.zeros_like(p["word_bias"])
            back = error @ p["classes"].T
        edges = np.searchsorted(own, np.arange(self.n_words // CLASS_SIZE + 1))
        for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if a == b:
                continue
            members, word = slice(k * CLASS_SIZE, (k + 1) * CLASS_SIZE), codes[a:b] - k * CLASS_SIZE
            found, error = _softmax(states[a:b] @ p["words"][members].T + p["word_bias"][members].T, word)
            total[a:b] += found
            if gradients is not None:
                error[np.arange(b - a), word] -= 1
                gradients["words"][members] = error.T @ states[a:b]
                gradients["word_bias"][members, 0] = error.sum(axis=0)
                back[a:b] += error @ p["words"][members]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return total[place], None if back is None else back[place]


def _window_gradients(model: GruModel, x: np.ndarray, y: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, dict]:
    """The state after a window of codes, and the gradients of its loss; both arrays are steps x lanes."""
    p, (steps, lanes), size = model.p, x.shape, state.shape[1]
    parts = p["inputs"][x]
    keep = (x != model.start_code).astype(state.dtype)[:, :, None]
    before, after, inner = (np.empty((steps, lanes, size), state.dtype) for _ in range(3))
    for t in range(steps):
        np.multiply(state, keep[t], out=before[t])
        state, _, _, inner[t] = model.step(parts[t], before[t])
        after[t] = state
    gradients: dict[str, np.ndarray] = {}
    _, back = model.outputs(after.reshape(-1, size), y.ravel(), gradients)
    back = back.reshape(steps, lanes, size)
    hold, reset, candidate = (parts[:, :, i * size : (i + 1) * size] for i in range(3))
    # What a state's gradient is multiplied by to reach the gates, the candidate and its recurrent part.
    slopes = np.empty((steps, lanes, 3, size), state.dtype)
    to_candidate = (1 - hold) * (1 - candidate * candidate)
    slopes[:, :, 0] = (before - candidate) * hold * (1 - hold)
    np.multiply(to_candidate, reset, out=slopes[:, :, 2])
    slopes[:, :, 1] = slopes[:, :, 2] * inner * (1 - reset)
    recurrent = np.ascontiguousarray(p["recurrent"].T)
    ahead = np.zeros_like(state)
    for t in range(steps - 1, -1, -1):
        back[t] += ahead
        slopes[t] *= back[t][:, None]
        ahead = slopes[t].reshape(lanes, -1) @ recurrent
        ahead += back[t] * hold[t]
        ahead *= keep[t]
    gradients["recurrent"] = before.reshape(-1, size).T @ slopes.reshape(-1, 3 * size)
    np.multiply(to_candidate, back, out=slopes[:, :, 2])
    # Sum the rows of equal codes.
    codes = x.ravel()
    order = np.argsort(codes.astype(np.int16) if model.start_code < 1 << 15 else codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    gradients["inputs"] = np.zeros_like(p["inputs"])
    gradients["inputs"][codes[first]] = np.add.reduceat(slopes.reshape(-1, 3 * size)[order], first, axis=0)
    return state, gradients


def fit_gru(
    model: GruModel,
    texts: list[np.ndarray],
    updates: int | None = None,
    lanes: int = 256,
    window: int = 16,
    progress: tuple[float, float] = (0.0, 1.0),
) -> GruModel:
    """Train by truncated backpropagation: gradients stay within a window, states go on to the next one.

    All texts in a row are divided among ``lanes``, the last of which is filled up from the first text;
    the state is cleared where a text starts. Without ``updates``, every code is learned from once.
    ``progress`` is the part of a longer training that this call does; steps get smaller along it.
    """
    targets = np.concatenate(texts) if texts else np.zeros(0, dtype=np.int64)
    if not len(targets):
        return model
    inputs = np.concatenate([np.r_[model.start_code, t[:-1]] for t in texts if len(t)])
    lanes = min(lanes, len(targets))
    length = -(-len(targets) // lanes)
    targets, inputs = (np.ascontiguousarray(np.resize(x, (lanes, length)).T) for x in (targets, inputs))
    p = model.p
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    starts = range(0, length, window)
    done, updates = 0, updates or len(starts)
    while done < updates:
        state = np.zeros((lanes, p["recurrent"].shape[0]), dtype=np.float32)
        for at in starts[: updates - done]:
            x, y = inputs[at : at + window], targets[at : at + window]
            state, gradients = _window_gradients(model, x, y, state)
            done += 1
            at_progress = progress[0] + (progress[1] - progress[0]) * done / updates
            # A Python number keeps the update in single precision.
            rate = float(0.01 * max(0.05, 1 - at_progress) * (1 - 0.99**done) ** 0.5 / (1 - 0.9**done))
            for k, g in gradients.items():
                g /= y.size
                mean[k] += 0.1 * (g - mean[k])
                g *= g
                square[k] += 0.01 * (g - square[k])
                p[k] -= rate * mean[k] / (np.sqrt(square[k]) + 1e-7)
    return model


def log_likelihoods(model: GruModel, texts: list[np.ndarray], held: int = 1 << 15) -> np.ndarray:
    """Natural log-probability of the codes of each whole text.

    All texts advance together, one code at a time, and drop out where they end. States wait for the
    output layer until ``held`` of them are there, so memory doesn't grow with the length of texts.
    """
    lengths = np.array([len(t) for t in texts])
    total = np.zeros(len(texts))
    order = np.argsort(-lengths, kind="stable")
    if not len(texts) or not lengths.max():
        return total
    codes = np.concatenate([texts[i] for i in order])
    starts = np.r_[0, np.cumsum(lengths[order])[:-1]]
    state = np.zeros((len(texts), model.p["recurrent"].shape[0]), dtype=np.float32)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    rows = 0
    for t, n in enumerate(active):
        at = starts[:n] + t
        last = codes[at - 1] if t else np.full(n, model.start_code)
        state = model.step(model.p["inputs"][last], state[:n])[0]
        waiting.append((state, codes[at]))
        rows += n
        if rows >= held or t == len(active) - 1:
            found, _ = model.outputs(*(np.concatenate(x) for x in zip(*waiting, strict=True)))
            lanes = np.concatenate([np.arange(len(s)) for s, _ in waiting])
            total[order] += np.bincount(lanes, found, len(texts))
            waiting, rows = [], 0
    return total
