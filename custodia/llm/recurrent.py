"""A small gated recurrent network over word classes, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN = 16
#: Streams side by side, and steps through which errors are propagated back.
STREAMS, STEPS = 128, 16
RATE = 0.004


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class GatedModel:
    """Predicts each token's class from the classes before it.

    ``classes`` is the number of classes; number ``classes`` itself stands for the start of a
    text as an input. Parameters lie in one flat vector so that tasks can average them.
    """

    def __init__(self, flat: np.ndarray, classes: int):
        self.classes, h = classes, HIDDEN
        self.flat = flat.astype(np.float32)
        shapes = [("wx", (classes + 1, 3 * h)), ("u", (h, 3 * h)), ("wo", (h, classes)), ("bo", (classes,))]
        self.parts, at = {}, 0
        for name, shape in shapes:
            size = int(np.prod(shape))
            self.parts[name] = (slice(at, at + size), shape)
            at += size

    @staticmethod
    def fresh(frequencies: np.ndarray) -> GatedModel:
        """A model that starts from the classes' overall frequencies."""
        c, rng = len(frequencies), np.random.default_rng(7)
        flat = np.concatenate([
            rng.normal(0, 0.3, (c + 1) * 3 * HIDDEN), rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN * 3 * HIDDEN),
            np.zeros(HIDDEN * c), np.log((frequencies + 0.5) / (frequencies + 0.5).sum())])
        return GatedModel(flat, c)

    def _get(self, name: str, flat: np.ndarray | None = None) -> np.ndarray:
        where, shape = self.parts[name]
        return (self.flat if flat is None else flat)[where].reshape(shape)

    def _step(self, before: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        n = HIDDEN
        gx, gh = self._get("wx")[before], h @ self._get("u")
        gates = _sigmoid(gx[:, : 2 * n] + gh[:, : 2 * n])
        z, r, inner = gates[:, :n], gates[:, n:], gh[:, 2 * n :]
        new = np.tanh(gx[:, 2 * n :] + r * inner)
        return new + z * (h - new), z, r, inner, new

    def _log_shares(self, states: np.ndarray) -> np.ndarray:
        logits = states @ self._get("wo") + self._get("bo")
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each whole class sequence.

        Texts run side by side from longest to shortest, window by window; the state is carried
        from window to window until a text ends.
        """
        totals = np.zeros(len(texts))
        order = np.argsort([-len(t) for t in texts], kind="stable")
        for at in range(0, len(order), 512):
            group = order[at : at + 512]
            lengths = np.array([len(texts[i]) for i in group])
            state = np.zeros((len(group), HIDDEN), np.float32)
            last = np.full(len(group), self.classes)
            for start in range(0, int(lengths.max(initial=0)), 32):
                running = int((lengths > start).sum())
                width = min(32, int(lengths[0]) - start)
                window = np.zeros((running, width), np.int64)
                there = np.arange(start, start + width) < lengths[:running, None]
                for row, i in enumerate(group[:running]):
                    part = texts[i][start : start + width]
                    window[row, : len(part)] = part
                state, states = state[:running], np.empty((width, running, HIDDEN), np.float32)
                before = last[:running]
                for t in range(width):
                    state = states[t] = self._step(before, state)[0]
                    before = window[:, t]
                last = before
                flat = self._log_shares(states.reshape(-1, HIDDEN))
                chosen = flat[np.arange(len(flat)), window.T.reshape(-1)].reshape(width, running).T
                totals[group[:running]] += (chosen * there).sum(axis=1, dtype=np.float64)
        return totals

    def train(self, texts: Iterator[np.ndarray]) -> int:
        """One pass of Adam over the texts; returns the number of tokens learnt from."""
        tokens = 0
        first, second, count = np.zeros_like(self.flat), np.zeros_like(self.flat), 0
        for targets, before, keep, real in _streams(texts, self.classes):
            state = np.zeros((targets.shape[1], HIDDEN), np.float32)
            for at in range(0, len(targets), STEPS):
                rows = slice(at, at + STEPS)
                gradient, state = self._gradient(before[rows], targets[rows], keep[rows], real[rows], state)
                count += 1
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient * gradient - second)
                step = (first / (1 - 0.9**count)) / (np.sqrt(second / (1 - 0.99**count)) + 1e-6)
                self.flat -= np.float32(RATE / (1 + count / 500)) * step
            tokens += int(real.sum())
        return tokens

    def _gradient(self, before: np.ndarray, targets: np.ndarray, keep: np.ndarray,
                  real: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the ``real`` tokens' mean loss over one window, by backpropagation through its steps."""
        n, steps, width = HIDDEN, len(targets), targets.shape[1]
        states, saved = np.empty((steps, width, n), np.float32), []
        for t in range(steps):
            came = state * keep[t][:, None]
            state, *rest = self._step(before[t], came)
            states[t] = state
            saved.append((came, *rest))
        flat_states, flat_targets = states.reshape(-1, n), targets.reshape(-1)
        error = np.exp(self._log_shares(flat_states))
        error[np.arange(len(error)), flat_targets] -= 1
        error *= real.reshape(-1, 1) / max(1, real.sum())
        gradient = np.zeros_like(self.flat)
        self._get("wo", gradient)[:] = flat_states.T @ error
        self._get("bo", gradient)[:] = error.sum(axis=0)
        from_output = (error @ self._get("wo").T).reshape(steps, width, n)
        u, du = self._get("u"), self._get("u", gradient)
        gates, back = np.empty((steps, width, 3 * n), np.float32), np.zeros((width, n), np.float32)
        for t in range(steps - 1, -1, -1):
            came, z, r, inner, new = saved[t]
            d = from_output[t] + back
            d_new = d * (1 - z) * (1 - new * new)
            g = gates[t]
            g[:, :n] = d * (came - new) * z * (1 - z)
            g[:, n : 2 * n] = d_new * inner * r * (1 - r)
            g[:, 2 * n :] = d_new
            through = g.copy()
            through[:, 2 * n :] *= r
            du += came.T @ through
            back = (d * z + through @ u.T) * keep[t][:, None]
        one_hot = np.zeros((steps * width, self.classes + 1), np.float32)
        one_hot[np.arange(steps * width), before.reshape(-1)] = 1
        self._get("wx", gradient)[:] = one_hot.T @ gates.reshape(-1, 3 * n)
        np.clip(gradient, -1, 1, out=gradient)
        return gradient, state


def _streams(texts: Iterator[np.ndarray], start: int, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts laid end to end and cut into equal streams: (targets, inputs, state kept, real token) by step.

    The last stream is filled up with tokens that are not real.
    """

    def cut(held: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        targets = np.concatenate(held).astype(np.int64)
        before = np.concatenate([[start], targets[:-1]])
        opening = np.cumsum([0] + [len(t) for t in held[:-1]])
        before[opening] = start
        keep = np.ones(len(targets), np.float32)
        keep[opening] = 0
        width = max(1, min(STREAMS, len(targets) // STEPS))
        fill = -len(targets) % width
        return tuple(np.concatenate([x, np.zeros(fill, x.dtype)]).reshape(width, -1).T
                     for x in (targets, before, keep, np.ones(len(targets), np.float32)))

    held, size = [], 0
    for text in texts:
        if len(text):
            held.append(text)
            size += len(text)
        if size >= most:
            yield cut(held)
            held, size = [], 0
    if held:
        yield cut(held)
