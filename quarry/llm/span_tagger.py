"""A character-level tagger: a bidirectional LSTM whose tag scores a chain of transitions joins (CRF).

Small enough to train in seconds with NumPy on one core. Tag 0 means outside any span.
"""

from __future__ import annotations

import string

import numpy as np

_SYMBOLS = " \n@.-+()_,:;/=#*\"'"
_CLASSES = {c: i + 1 for i, c in enumerate(_SYMBOLS + string.ascii_lowercase)}
_CLASSES |= {c: _CLASSES[c.lower()] for c in string.ascii_uppercase} | {c: len(_SYMBOLS) + 27 for c in string.digits}
_TABLE = np.array([_CLASSES.get(chr(c), 0) for c in range(128)])
N_CLASSES = len(_SYMBOLS) + 28


def character_classes(text: str) -> np.ndarray:
    """Class of each character: letters without case, all digits alike, all non-ASCII alike."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes < 128, _TABLE[np.minimum(codes, 127)], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class SpanTagger:
    def __init__(self, n_tags: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {"A": np.zeros((n_tags, n_tags)), "b": np.zeros(n_tags), "V": rng.normal(0, 0.2, (2 * hidden, n_tags))}
        for side in "fb":  # forward and backward
            bias = np.zeros(4 * hidden)
            bias[hidden:2 * hidden] = 1
            self.p |= {f"W{side}": rng.normal(0, 0.3, (N_CLASSES, 4 * hidden)), f"U{side}": rng.normal(0, 0.2, (hidden, 4 * hidden)), f"c{side}": bias}

    def _lstm(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States over ``x`` (windows x time), and what the backward pass needs."""
        h = c = np.zeros((len(x), self.hidden))
        inputs, u, n = self.p[f"W{side}"] + self.p[f"c{side}"], self.p[f"U{side}"], self.hidden
        states, steps = np.empty((*x.shape, n)), []
        for t in range(x.shape[1]):
            z = inputs[x[:, t]] + h @ u
            s, g = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            before, c = (h, c), s[:, n:2 * n] * c + s[:, :n] * g
            squashed = np.tanh(c)
            h = s[:, 2 * n:] * squashed
            states[:, t] = h
            steps.append((*before, s, g, squashed))
        return states, steps

    def _lstm_gradient(self, x: np.ndarray, side: str, steps: list, wanted: np.ndarray, grads: dict) -> None:
        u, n = self.p[f"U{side}"], self.hidden
        gw, gu = np.zeros_like(self.p[f"W{side}"]), np.zeros_like(u)
        dh = dc = np.zeros((len(x), n))
        for t in reversed(range(x.shape[1])):
            h0, c0, s, g, squashed = steps[t]
            dh = dh + wanted[:, t]
            dc = dc + dh * s[:, 2 * n:] * (1 - squashed**2)
            dz = np.concatenate([dc * g, dc * c0, dh * squashed], 1) * s * (1 - s)
            dz = np.concatenate([dz, dc * s[:, :n] * (1 - g**2)], 1)
            np.add.at(gw, x[:, t], dz)
            gu += h0.T @ dz
            dh, dc = dz @ u.T, dc * s[:, n:2 * n]
        grads |= {f"W{side}": gw, f"U{side}": gu, f"c{side}": gw.sum(0)}

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Score of every tag at every place, before transitions."""
        states = np.concatenate([self._lstm(x, "f")[0], self._lstm(x[:, ::-1], "b")[0][:, ::-1]], 2)
        return states @ self.p["V"] + self.p["b"]

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the tags ``y`` and its gradients."""
        (hf, sf), (hb, sb) = self._lstm(x, "f"), self._lstm(x[:, ::-1], "b")
        states = np.concatenate([hf, hb[:, ::-1]], 2)
        e, a, size = states @ self.p["V"] + self.p["b"], self.p["A"], x.shape
        ahead, behind = np.empty_like(e), np.zeros_like(e)
        ahead[:, 0] = e[:, 0]
        for t in range(1, size[1]):
            ahead[:, t] = e[:, t] + _log_sum(ahead[:, t - 1, :, None] + a, 1)
        for t in reversed(range(size[1] - 1)):
            behind[:, t] = _log_sum(a + (e[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = _log_sum(ahead[:, -1], 1)
        de = np.exp(ahead + behind - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + a + (e + behind)[:, 1:, None] - total[:, None, None, None]).sum((0, 1))
        rows, times = np.indices(size)
        true = e[rows, times, y].sum() + a[y[:, :-1], y[:, 1:]].sum()
        de[rows, times, y] -= 1
        np.subtract.at(pairs, (y[:, :-1], y[:, 1:]), 1)
        grads = {"A": pairs, "b": de.sum((0, 1)), "V": np.einsum("btn,btk->nk", states, de)}
        wanted = de @ self.p["V"].T
        self._lstm_gradient(x, "f", sf, wanted[..., :self.hidden], grads)
        self._lstm_gradient(x[:, ::-1], "b", sb, wanted[:, ::-1, self.hidden:], grads)
        return (total.sum() - true) / y.size, {k: g / len(x) for k, g in grads.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 160, batch: int = 64, rate: float = 0.02, seed: int = 0) -> float:
        """Train with Adam on windows ``x`` and their tags ``y``; returns the last loss per character."""
        rng, loss = np.random.default_rng(seed), 0.0
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(x), batch)
            loss, grads = self._gradients(x[chosen], y[chosen])
            for k, g in grads.items():
                g = np.clip(g, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                slowed = rate * min(1, 2 * (1 - step / (steps + 1)))
                self.p[k] = self.p[k] - slowed * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return loss

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence of each row of scores."""
        best, links = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.p["A"]
            links.append(ways.argmax(1))
            best = ways.max(1) + scores[:, t]
        tags = np.empty(scores.shape[:2], np.int64)
        tags[:, -1] = best.argmax(1)
        for t in reversed(range(len(links))):
            tags[:, t] = links[t][np.arange(len(tags)), tags[:, t + 1]]
        return tags
