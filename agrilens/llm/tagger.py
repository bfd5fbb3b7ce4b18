"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Two LSTMs read a window of characters from either end; a linear layer
scores every tag at every character, and a matrix scores every step from
one tag to the next. Training maximises the likelihood of whole tag
sequences; decoding finds the best sequence.
"""

from __future__ import annotations

import numpy as np

CHARS = 130  # ASCII, anything else, and the padding before and after a text


def char_ids(texts: list[str], size: int) -> np.ndarray:
    """The texts as rows of character numbers, padded to ``size``."""
    out = np.full((len(texts), size), CHARS - 1, np.int64)
    for row, text in zip(out, texts):
        row[:len(text)] = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), CHARS - 2)
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


class Tagger:
    def __init__(self, tags: int, hidden: int = 24, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.2, shape).astype(np.float32)

        self.weights = {"read0": draw(CHARS, 4 * hidden), "keep0": draw(hidden, 4 * hidden),
                        "read1": draw(CHARS, 4 * hidden), "keep1": draw(hidden, 4 * hidden),
                        "out": draw(2 * hidden, tags), "bias": draw(tags), "step": draw(tags, tags)}

    def run(self, ids: np.ndarray, side: int, trace: list | None = None) -> np.ndarray:
        """Hidden states of one LSTM; side 1 reads backwards."""
        read, keep, h = self.weights[f"read{side}"], self.weights[f"keep{side}"], self.hidden
        state = cell = np.zeros((len(ids), h), np.float32)
        states = np.empty((*ids.shape, h), np.float32)
        for t in range(ids.shape[1])[::-1 if side else 1]:
            gates = read[ids[:, t]] + state @ keep
            inward, forget, outward = (sigmoid(gates[:, i * h:(i + 1) * h]) for i in range(3))
            fresh = np.tanh(gates[:, 3 * h:])
            if trace is not None:
                trace.append((t, state, cell, inward, forget, outward, fresh))
            cell = forget * cell + inward * fresh
            state = outward * np.tanh(cell)
            states[:, t] = state
        return states

    def scores(self, ids: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        states = np.concatenate([self.run(ids, side, traces[side]) for side in (0, 1)], axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The best tag sequence of each row."""
        score, step = self.scores(ids)[0], self.weights["step"]
        best = score[:, 0]
        back = np.zeros(score.shape, np.int8)
        for t in range(1, ids.shape[1]):
            reach = best[:, :, None] + step
            back[:, t] = reach.argmax(axis=1)
            best = reach.max(axis=1) + score[:, t]
        tags = np.empty(ids.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(ids.shape[1] - 1, 0, -1):
            tags[:, t - 1] = back[np.arange(len(ids)), t, tags[:, t]]
        return tags

    def gradients(self, ids: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the tag sequences."""
        traces: tuple[list, list] = ([], [])
        score, states = self.scores(ids, traces)
        step, (rows, size) = self.weights["step"], ids.shape
        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, size):
            ahead[:, t] = log_sum(ahead[:, t - 1, :, None] + step, 1) + score[:, t]
        for t in range(size - 2, -1, -1):
            behind[:, t] = log_sum(step + (score[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = log_sum(ahead[:, -1], 1)
        d_score = np.exp(ahead + behind - total[:, None, None])
        d_score[np.arange(rows)[:, None], np.arange(size), tags] -= 1
        d_step = np.zeros_like(step)
        for t in range(1, size):
            d_step += np.exp(ahead[:, t - 1, :, None] + step + (score[:, t] + behind[:, t] - total[:, None])[:, None]).sum(axis=0)
        np.add.at(d_step, (tags[:, :-1], tags[:, 1:]), -1)
        grads = {"step": d_step, "out": np.einsum("bth,btk->hk", states, d_score), "bias": d_score.sum(axis=(0, 1))}
        d_states = d_score @ self.weights["out"].T
        h = self.hidden
        for side in (0, 1):
            keep = self.weights[f"keep{side}"]
            d_read, d_keep = np.zeros_like(self.weights[f"read{side}"]), np.zeros_like(keep)
            d_state = d_cell = np.zeros((rows, h), np.float32)
            for t, state, cell, inward, forget, outward, fresh in reversed(traces[side]):
                d_state = d_state + d_states[:, t, side * h:(side + 1) * h]
                squashed = np.tanh(forget * cell + inward * fresh)
                d_cell = d_cell + d_state * outward * (1 - squashed ** 2)
                d_gates = np.hstack([d_cell * fresh * inward * (1 - inward), d_cell * cell * forget * (1 - forget),
                                     d_state * squashed * outward * (1 - outward), d_cell * inward * (1 - fresh ** 2)])
                np.add.at(d_read, ids[:, t], d_gates)
                d_keep += state.T @ d_gates
                d_state, d_cell = d_gates @ keep.T, d_cell * forget
            grads |= {f"read{side}": d_read, f"keep{side}": d_keep}
        return {k: g / rows for k, g in grads.items()}

    def fit(self, ids: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.01,
            seed: int = 0) -> Tagger:
        """Adam with a falling rate on random batches."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for n in range(1, steps + 1):
            chosen = rng.integers(0, len(ids), batch)
            for k, g in self.gradients(ids[chosen], tags[chosen]).items():
                g = np.clip(g, -1, 1).astype(np.float32)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                now = mean[k] / (1 - 0.9 ** n) / (np.sqrt(square[k] / (1 - 0.99 ** n)) + 1e-6)
                self.weights[k] -= np.float32(rate * (1 - n / (steps + 1))) * now
        return self
