"""A character tagger in numpy: bidirectional LSTM, linear scores, CRF transitions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

N_CODES = 72
PAD = 0


def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character classes, padded to the longest text, and a mask of the real positions."""
    length = max((len(t) for t in texts), default=0)
    codes = np.zeros((len(texts), max(1, length)), np.int64)
    for i, t in enumerate(texts):
        points = np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        lower = np.where((points >= 65) & (points <= 90), points + 32, points)
        codes[i, : len(t)] = np.where(lower < 32, 1, np.where(lower < 97, lower - 30, np.where(lower < 123, 67 + (lower > 102), 69 + (lower > 127))))
    return codes, np.arange(codes.shape[1])[None, :] < np.array([len(t) for t in texts])[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Tagger:
    """``decode`` gives one label per character; label 0 is plain text."""

    weights: dict[str, np.ndarray]

    @classmethod
    def train(cls, texts: list[str], labels: list[list[int]], n_labels: int, hidden: int = 20, epochs: int = 15, batch: int = 100, seed: int = 7) -> Tagger:
        """Fit by Adam on the CRF's negative log-likelihood."""
        rng = np.random.default_rng(seed)
        w = {"crf": np.zeros((n_labels, n_labels)), "b": np.zeros(n_labels), "out": rng.normal(0, 0.2, (2 * hidden, n_labels))}
        for d in "fr":
            w[f"in_{d}"] = rng.normal(0, 0.3, (N_CODES, 4 * hidden))
            w[f"rec_{d}"] = rng.normal(0, 0.2, (hidden, 4 * hidden))
            w[f"in_{d}"][:, hidden : 2 * hidden] += 0.5
        model, m, v, step = cls(w), {k: np.zeros_like(x) for k, x in w.items()}, {k: np.zeros_like(x) for k, x in w.items()}, 0
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                pick = order[at : at + batch]
                step += 1
                for k, g in model._gradients([texts[i] for i in pick], [labels[i] for i in pick]).items():
                    g = np.clip(g, -1, 1)
                    m[k] += 0.1 * (g - m[k])
                    v[k] += 0.01 * (g * g - v[k])
                    w[k] -= 0.01 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)
        return model

    def _run(self, codes: np.ndarray, mask: np.ndarray, d: str, trace: list | None = None) -> np.ndarray:
        """Hidden states of one direction; padding leaves the state as it is."""
        w_in, rec = self.weights[f"in_{d}"], self.weights[f"rec_{d}"]
        n, length, size = len(codes), codes.shape[1], rec.shape[0]
        h, c, out = np.zeros((n, size)), np.zeros((n, size)), np.zeros((n, length, size))
        for t in range(length) if d == "f" else range(length - 1, -1, -1):
            z = w_in[codes[:, t]] + h @ rec
            gates = _sigmoid(z[:, : 3 * size])
            i, f, o, g = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :], np.tanh(z[:, 3 * size :])
            new = f * c + i * g
            squashed, on = np.tanh(new), mask[:, t : t + 1]
            if trace is not None:
                trace.append((t, h, c, i, f, o, g, squashed))
            h, c = np.where(on, o * squashed, h), np.where(on, new, c)
            out[:, t] = h
        return out

    def _gradients(self, texts: list[str], labels: list[list[int]]) -> dict[str, np.ndarray]:
        w, (codes, mask) = self.weights, encode(texts)
        gold = np.zeros(codes.shape, np.int64)
        for i, tags in enumerate(labels):
            gold[i, : len(tags)] = tags
        traces = {"f": [], "r": []}
        states = np.concatenate([self._run(codes, mask, d, traces[d]) for d in "fr"], axis=2)
        scores = states @ w["out"] + w["b"]
        d_scores, d_crf = _crf_gradients(scores, mask, gold, w["crf"])
        grads = {"crf": d_crf, "b": d_scores.sum((0, 1)), "out": np.einsum("nth,ntk->hk", states, d_scores)}
        d_states, size = d_scores @ w["out"].T, w["rec_f"].shape[0]
        for k, d in enumerate("fr"):
            rec, d_in, d_rec = w[f"rec_{d}"], np.zeros_like(w[f"in_{d}"]), np.zeros_like(w[f"rec_{d}"])
            dh, dc = np.zeros((len(codes), size)), np.zeros((len(codes), size))
            for t, h, c, i, f, o, g, squashed in reversed(traces[d]):
                on = mask[:, t : t + 1]
                dh = dh + d_states[:, t, k * size : (k + 1) * size]
                live = dh * on
                d_new = dc * on + live * o * (1 - squashed**2)
                dz = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f), live * squashed * o * (1 - o), d_new * i * (1 - g**2)], axis=1)
                np.add.at(d_in, codes[:, t], dz)
                d_rec += h.T @ dz
                dh, dc = dz @ rec.T + dh * ~on, d_new * f + dc * ~on
            grads |= {f"in_{d}": d_in, f"rec_{d}": d_rec}
        return {k: g / len(texts) for k, g in grads.items()}

    def decode(self, texts: list[str], batch: int = 512) -> list[np.ndarray]:
        """The best label path of each text (Viterbi)."""
        found: list[np.ndarray] = []
        for at in range(0, len(texts), batch):
            part = texts[at : at + batch]
            codes, mask = encode(part)
            scores = np.concatenate([self._run(codes, mask, d) for d in "fr"], axis=2) @ self.weights["out"] + self.weights["b"]
            best, back = scores[:, 0], []
            for t in range(1, scores.shape[1]):
                paths = best[:, :, None] + self.weights["crf"]
                on = mask[:, t : t + 1]
                back.append(np.where(on, paths.argmax(1), np.arange(paths.shape[2])))
                best = np.where(on, paths.max(1) + scores[:, t], best)
            tags = np.zeros(codes.shape, np.int64)
            tags[:, -1] = best.argmax(1)
            for t in range(len(back) - 1, -1, -1):
                tags[:, t] = back[t][np.arange(len(part)), tags[:, t + 1]]
            found += [tags[i, : len(t)] for i, t in enumerate(part)]
        return found


def _crf_gradients(scores: np.ndarray, mask: np.ndarray, gold: np.ndarray, crf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected minus gold counts of labels and transitions, by the forward-backward algorithm."""
    n, length, size = scores.shape
    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0]
    for t in range(1, length):
        step = np.logaddexp.reduce(forward[:, t - 1, :, None] + crf, axis=1) + scores[:, t]
        forward[:, t] = np.where(mask[:, t : t + 1], step, forward[:, t - 1])
    for t in range(length - 2, -1, -1):
        step = np.logaddexp.reduce(crf[None] + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
        backward[:, t] = np.where(mask[:, t + 1 : t + 2], step, 0)
    total = np.logaddexp.reduce(forward[:, -1], axis=1)
    d_scores = np.exp(forward + backward - total[:, None, None])
    np.put_along_axis(d_scores, gold[:, :, None], np.take_along_axis(d_scores, gold[:, :, None], 2) - 1, 2)
    d_crf = np.zeros_like(crf)
    for t in range(1, length):
        on = mask[:, t]
        pairs = np.exp(forward[:, t - 1, :, None] + crf + (scores[:, t] + backward[:, t])[:, None, :] - total[:, None, None])
        d_crf += pairs[on].sum(0)
        np.add.at(d_crf, (gold[on, t - 1], gold[on, t]), -1)
    return d_scores * mask[:, :, None], d_crf
