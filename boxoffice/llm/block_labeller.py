"""A bidirectional LSTM in numpy that labels every block of a page."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

from boxoffice.llm.html_blocks import PATH_SIZE, Block

WORD_SIZE, HIDDEN = 32, 24
INPUT = PATH_SIZE + WORD_SIZE + 2


def vectors(blocks: list[Block]) -> np.ndarray:
    """A row per block: hashed tag path, hashed words and length."""
    out = np.zeros((len(blocks), INPUT), np.float32)
    for row, block in zip(out, blocks):
        path = np.frombuffer(block.place.path.to_bytes(PATH_SIZE // 8, "little"), np.uint8)
        row[:PATH_SIZE] = np.unpackbits(path, bitorder="little")
        words = block.text.encode().split()
        places = np.fromiter((zlib.crc32(w) for w in words), np.int64, len(words)) % WORD_SIZE
        row[PATH_SIZE:-2] = np.bincount(places, minlength=WORD_SIZE) / len(words)
        row[-2:] = np.log1p(len(words)) / 5, block.text[-1] in ".!?"
    return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side (time, page, input) and which places hold a block."""
    steps = max(len(p) for p in pages)
    x = np.zeros((steps, len(pages), INPUT), np.float32)
    real = np.zeros((steps, len(pages)), bool)
    for i, page in enumerate(pages):
        x[:len(page), i] = page
        real[:len(page), i] = True
    return x, real


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, real: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of one direction; padding leaves the state as it was."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    given = x @ w + b
    states, trace = np.empty((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        gates = given[t] + h @ u
        i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN:])
        new = f * c + i * g
        on = real[t][:, None]
        trace.append((h, c, i, f, o, g, new, on))
        h, c = np.where(on, o * np.tanh(new), h), np.where(on, new, c)
        states[t] = h
    return states, trace


def _back(x: np.ndarray, u: np.ndarray, trace: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of one direction's weights."""
    d_gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    d_u = np.zeros_like(u)
    dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, new, on = trace[t]
        dh = dh + d_states[t]
        squashed = np.tanh(new)
        d_new = dc + dh * o * (1 - squashed ** 2)
        step = np.concatenate((d_new * g * i * (1 - i), d_new * c * f * (1 - f), dh * squashed * o * (1 - o), d_new * i * (1 - g ** 2)), 1)
        d_gates[t] = step * on
        d_u += h.T @ d_gates[t]
        dh, dc = np.where(on, d_gates[t] @ u.T, dh), np.where(on, d_new * f, dc)
    return np.tensordot(x, d_gates, ((0, 1), (0, 1))), d_u, d_gates.sum((0, 1))


@dataclass
class BlockLabeller:
    """Weights of both directions (``w``, ``u``, ``b`` each) and of the output."""

    weights: list[np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 0) -> BlockLabeller:
        draw = np.random.default_rng(seed)
        shapes = [(INPUT, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (4 * HIDDEN,)] * 2 + [(2 * HIDDEN,), (1,)]
        return cls([draw.normal(0, 0.15, s).astype(np.float32) for s in shapes])

    def _forward(self, x: np.ndarray, real: np.ndarray):
        ahead, trace = _run(x, real, *self.weights[:3])
        behind, trace_back = _run(x[::-1], real[::-1], *self.weights[3:6])
        both = np.concatenate((ahead, behind[::-1]), 2)
        return _sigmoid(both @ self.weights[6] + self.weights[7]), both, trace, trace_back

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each block of each page, how likely it is main text."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:  # pages of similar length together, within a bounded number of places
            take = max(1, min(len(order), 20_000 // len(pages[order[-1]])))
            group, order = order[-take:], order[:-take]
            p = self._forward(*padded([pages[i] for i in group]))[0]
            for j, i in enumerate(group):
                out[i] = p[:len(pages[i]), j]
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 15, seed: int = 0) -> BlockLabeller:
        """Adam over small groups of pages. Path names are hidden at random, so no single one decides."""
        draw = np.random.default_rng(seed)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        turn = 0
        for _ in range(epochs):
            order = draw.permutation([i for i in range(len(pages)) if len(pages[i])])
            for lo in range(0, len(order), 32):
                group = order[lo:lo + 32]
                x, real = padded([pages[i] for i in group])
                x[:, :, :PATH_SIZE] *= draw.random((1, len(group), PATH_SIZE)) > 0.15
                wanted = np.zeros(real.shape, np.float32)
                for j, i in enumerate(group):
                    wanted[:len(labels[i]), j] = labels[i]
                p, both, trace, trace_back = self._forward(x, real)
                error = ((p - wanted) * real / real.sum()).astype(np.float32)
                d_both = error[:, :, None] * self.weights[6]
                grads = [*_back(x, self.weights[1], trace, d_both[:, :, :HIDDEN]),
                         *_back(x[::-1], self.weights[4], trace_back, d_both[::-1, :, HIDDEN:]),
                         np.tensordot(error, both, ((0, 1), (0, 1))), error.sum(keepdims=True)[0]]
                turn += 1
                for w, g, m, v in zip(self.weights, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= 0.01 * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.99 ** turn)) + 1e-8)
        return self
