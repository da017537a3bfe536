"""Character tagger: a bidirectional LSTM whose scores a linear-chain CRF decodes, in numpy."""

from __future__ import annotations

import numpy as np

CODES = 100  # character classes: printable ASCII, white space, non-ASCII letters, the rest
HIDDEN = 16


def encode_chars(texts: list[str], width: int) -> np.ndarray:
    """Character classes, one row of ``width`` per text, padded with white space."""
    out = np.full((len(texts), width), ord("\n"), np.int64)
    for row, text in zip(out, texts):
        points = np.frombuffer(text[:width].encode("utf-32-le"), "<u4")
        row[: len(points)] = points
    letter = np.where(out >= 0xC0, 96, 97)
    return np.where((out >= 32) & (out < 127), out - 32, np.where(out < 32, 95, letter))


class CharTagger:
    """Tags characters with ``tags`` classes; class 0 means none."""

    def __init__(self, tags: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) * 0.2).astype(np.float32)
        h = HIDDEN
        self.params = {
            "in0": draw(CODES, 4 * h), "in1": draw(CODES, 4 * h),
            "rec0": draw(h, 4 * h), "rec1": draw(h, 4 * h),
            "out": draw(2 * h, tags), "bias": draw(tags), "next": draw(tags, tags),
        }
        for name in ("in0", "in1"):
            self.params[name][:, h : 2 * h] += 0.5  # remember by default

    def _run(self, codes: np.ndarray, side: int, keep: bool):
        """Hidden states (time, row, unit) of one direction; with ``keep`` also all gates."""
        p, h = self.params, HIDDEN
        steps, rows = codes.shape[1], codes.shape[0]
        state = cell = np.zeros((rows, h), np.float32)
        states, gates, cells = np.empty((steps, rows, h), np.float32), [], [cell]
        for t in range(steps):
            z = p[f"in{side}"][codes[:, t]] + state @ p[f"rec{side}"]
            z[:, : 3 * h] *= 0.5
            np.tanh(z, out=z)
            z[:, : 3 * h] = z[:, : 3 * h] * 0.5 + 0.5  # input, forget and output gates
            cell = z[:, h : 2 * h] * cell + z[:, :h] * z[:, 3 * h :]
            state = z[:, 2 * h : 3 * h] * np.tanh(cell)
            states[t] = state
            if keep:
                gates.append(z)
                cells.append(cell)
        return states, gates, cells

    def _scores(self, codes: np.ndarray, keep: bool = False):
        ahead = self._run(codes, 0, keep)
        back = self._run(codes[:, ::-1], 1, keep)
        joined = np.concatenate([ahead[0], back[0][::-1]], axis=2)
        return joined @ self.params["out"] + self.params["bias"], joined, ahead, back

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """The most probable tag sequence of each row (Viterbi)."""
        scores, step = self._scores(codes)[0], self.params["next"]
        best, came = scores[0], []
        for s in scores[1:]:
            paths = best[:, :, None] + step
            came.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + s
        tags = [best.argmax(axis=1)]
        rows = np.arange(len(codes))
        for c in reversed(came):
            tags.append(c[rows, tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the tag sequences."""
        p, h = self.params, HIDDEN
        scores, joined, *sides = self._scores(codes, keep=True)
        steps, rows, n = scores.shape
        move = np.exp(p["next"])
        emit = np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, back = np.empty_like(emit), np.ones_like(emit)
        ahead[0] = emit[0] / emit[0].sum(1, keepdims=True)
        for t in range(1, steps):
            a = (ahead[t - 1] @ move) * emit[t]
            ahead[t] = a / a.sum(1, keepdims=True)
        grad = {k: np.zeros_like(v) for k, v in p.items()}
        for t in range(steps - 2, -1, -1):
            after = emit[t + 1] * back[t + 1]
            b = after @ move.T
            pair = ahead[t][:, :, None] * move * after[:, None, :]
            grad["next"] += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
            back[t] = b / b.sum(1, keepdims=True)
        d = ahead * back
        d /= d.sum(2, keepdims=True)
        np.subtract.at(grad["next"], (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        d[np.arange(steps)[:, None], np.arange(rows), tags.T] -= 1
        grad["out"] = np.einsum("tbh,tbk->hk", joined, d)
        grad["bias"] = d.sum((0, 1))
        d_joined = d @ p["out"].T
        for side, (states, gates, cells) in enumerate(sides):
            x = codes if side == 0 else codes[:, ::-1]
            d_states = d_joined[:, :, :h] if side == 0 else d_joined[::-1, :, h:]
            d_state = d_cell = np.zeros((rows, h), np.float32)
            d_gates = np.empty((steps, rows, 4 * h), np.float32)
            for t in range(steps - 1, -1, -1):
                z, cell = gates[t], np.tanh(cells[t + 1])
                i, f, o, g = (z[:, k * h : (k + 1) * h] for k in range(4))
                d_state = d_state + d_states[t]
                d_cell = d_cell + d_state * o * (1 - cell**2)
                d_gates[t] = np.concatenate([
                    d_cell * g * i * (1 - i), d_cell * cells[t] * f * (1 - f),
                    d_state * cell * o * (1 - o), d_cell * i * (1 - g**2),
                ], axis=1)
                d_state, d_cell = d_gates[t] @ p[f"rec{side}"].T, d_cell * f
            flat = d_gates.reshape(-1, 4 * h)
            present = np.eye(CODES, dtype=np.float32)[x.T.ravel()]
            grad[f"in{side}"] = present.T @ flat
            grad[f"rec{side}"] = states[:-1].reshape(-1, h).T @ flat[rows:]
        return {k: v / rows for k, v in grad.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, passes: int = 5, rows: int = 32,
            rate: float = 0.02, seed: int = 7) -> CharTagger:
        """Train with Adam on shuffled batches of ``rows`` rows; the rate falls to a tenth."""
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.params.items()}
        square = {k: np.zeros_like(v) for k, v in self.params.items()}
        total = passes * (len(codes) // rows)
        for _ in range(passes):
            order = rng.permutation(len(codes))
            for i in range(0, len(order) - rows + 1, rows):
                step += 1
                now = rate * 0.1 ** (step / total)
                for k, g in self._gradients(codes[order[i : i + rows]], tags[order[i : i + rows]]).items():
                    g = np.clip(g, -5, 5)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    scale = np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                    self.params[k] -= (now * mean[k] / (1 - 0.9**step) / scale).astype(np.float32)
        return self
