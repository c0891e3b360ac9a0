"""A character tagger in numpy: bidirectional LSTM with a CRF over its tags."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class BiLstmCrf:
    """Tags each character of windows of equal length.

    ``codes`` are arrays (windows, length) of character classes.  Each direction looks up the input of
    its gates by character class, so a character costs one small matrix product.
    """

    def __init__(self, classes: int, tags: int, hidden: int = 20, seed: int = 11):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.hidden = hidden
        self.parts = {"inputs": draw(2, classes, 4 * hidden, scale=0.3), "own": draw(2, hidden, 4 * hidden, scale=0.2),
                      "out": draw(2 * hidden + 1, tags, scale=0.2), "moves": draw(tags, tags, scale=0.1)}

    def _states(self, codes: np.ndarray, way: int, keep: bool) -> tuple[np.ndarray, list]:
        size, length = codes.shape
        n, own, inputs = self.hidden, self.parts["own"][way], self.parts["inputs"][way]
        state, cell = np.zeros((size, n), np.float32), np.zeros((size, n), np.float32)
        states, kept = np.empty((length, size, n), np.float32), []
        for t in range(length)[::1 if way == 0 else -1]:
            sums = inputs[codes[:, t]] + state @ own
            gates, fresh = _sigmoid(sums[:, :3 * n]), np.tanh(sums[:, 3 * n:])
            before, last = cell, state
            cell = gates[:, :n] * before + gates[:, n:2 * n] * fresh
            shown = np.tanh(cell)
            state = states[t] = gates[:, 2 * n:] * shown
            if keep:
                kept.append((t, gates, fresh, before, shown, last))
        return states, kept

    def emissions(self, codes: np.ndarray, keep: bool = False):
        """Scores (length, windows, tags), with what learning needs if ``keep``."""
        runs = [self._states(codes, way, keep) for way in (0, 1)]
        both = np.concatenate([runs[0][0], runs[1][0], np.ones((*runs[0][0].shape[:2], 1), np.float32)], axis=2)
        return both @ self.parts["out"], both, [kept for _, kept in runs]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best sequence of tags of each window (Viterbi)."""
        scores, moves = self.emissions(codes)[0], self.parts["moves"]
        best, back = scores[0], []
        for now in scores[1:]:
            ways = best[:, :, None] + moves
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + now
        tags = [best.argmax(axis=1)]
        for came in reversed(back):
            tags.append(came[np.arange(len(codes)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log likelihood of ``tags``: forward-backward for the CRF, then back through time."""
        scores, both, runs = self.emissions(codes, keep=True)
        moves, (length, size, count), n = self.parts["moves"], scores.shape, self.hidden
        log_sum = lambda x, axis: x.max(axis=axis) + np.log(np.exp(x - x.max(axis=axis, keepdims=True)).sum(axis=axis))
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, length):
            ahead.append(log_sum(ahead[-1][:, :, None] + moves, 1) + scores[t])
            behind.append(log_sum(moves + (scores[length - t] + behind[-1])[:, None, :], 2))
        behind.reverse()
        whole = log_sum(ahead[-1], 1)[:, None]
        error = np.exp(np.stack(ahead) + np.stack(behind) - whole)
        rows = np.arange(size)
        of_moves = np.zeros_like(moves)
        for t in range(1, length):
            of_moves += np.exp(ahead[t - 1][:, :, None] + moves + (scores[t] + behind[t])[:, None, :] - whole[:, :, None]).sum(axis=0)
            np.subtract.at(of_moves, (tags[:, t - 1], tags[:, t]), 1)
            error[t, rows, tags[:, t]] -= 1
        error[0, rows, tags[:, 0]] -= 1
        found = {"moves": of_moves / size, "out": np.einsum("tbh,tbk->hk", both, error) / size,
                 "inputs": np.zeros_like(self.parts["inputs"]), "own": np.zeros_like(self.parts["own"])}
        into = error @ self.parts["out"].T / size
        for way, kept in enumerate(runs):
            from_state = from_cell = np.zeros((size, n), np.float32)
            for t, gates, fresh, before, shown, last in reversed(kept):
                from_state = from_state + into[t][:, way * n:(way + 1) * n]
                forget, write, show = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
                from_cell = from_cell + from_state * show * (1 - shown**2)
                sums = np.concatenate([from_cell * before * forget * (1 - forget), from_cell * fresh * write * (1 - write),
                                       from_state * shown * show * (1 - show), from_cell * write * (1 - fresh**2)], axis=1)
                np.add.at(found["inputs"][way], codes[:, t], sums)
                found["own"][way] += last.T @ sums
                from_state, from_cell = sums @ self.parts["own"][way].T, from_cell * forget
        return found

    def fit(self, codes: np.ndarray, tags: np.ndarray, epochs: int = 6, batch: int = 50, rate: float = 0.01, seed: int = 12) -> "BiLstmCrf":
        rng, step = np.random.default_rng(seed), 0
        means = {name: np.zeros_like(part) for name, part in self.parts.items()}
        squares = {name: np.zeros_like(part) for name, part in self.parts.items()}
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for start in range(0, len(codes), batch):
                chosen = order[start:start + batch]
                step += 1
                for name, gradient in self.gradients(codes[chosen], tags[chosen]).items():
                    gradient = np.clip(gradient, -1, 1)
                    means[name] += 0.1 * (gradient - means[name])
                    squares[name] += 0.001 * (gradient**2 - squares[name])
                    self.parts[name] -= rate * (means[name] / (1 - 0.9**step)) / (np.sqrt(squares[name] / (1 - 0.999**step)) + 1e-8)
        return self
