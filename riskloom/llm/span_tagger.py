"""Character-level bidirectional LSTM with CRF transitions, in numpy.

Letters are told apart only by case, so training text needs no language: words
are drawn at random and labelled spans are written into them in many formats.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0: no personal data
HIDDEN = 24
WINDOW = 64
SIGNS = " \n@.-+()_%/:,'\"=#*|!"
CLASSES = len(SIGNS) + 5


def classify(text: str) -> np.ndarray:
    """Class of each character: padding 0, digit, lower, upper, other, then single signs."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    table = np.full(128, 4, np.int8)
    table[48:58], table[97:123], table[65:91] = 1, 2, 3
    for i, sign in enumerate(SIGNS):
        table[ord(sign)] = 5 + i
    return np.where(codes < 128, table[np.minimum(codes, 127)], 2)


def _digits(rng: np.random.Generator, n: int) -> str:
    return "".join(map(str, rng.integers(0, 10, n)))


def _word(rng: np.random.Generator) -> str:
    word = "a" * int(rng.integers(1, 11))
    return word.capitalize() if rng.random() < 0.15 else word.upper() if rng.random() < 0.05 else word


def _made_up(rng: np.random.Generator) -> tuple[str, int]:
    """An invented span and its label; label 0 for look-alikes that identify nobody."""
    d = lambda n: _digits(rng, n)
    kind = int(rng.integers(0, LABELS + 1))
    if kind == 1:
        dot = ("", ".", "_", "-")[rng.integers(0, 4)]
        host = "-".join(_word(rng).lower() for _ in range(rng.integers(1, 3))) + d(int(rng.integers(0, 2)))
        return f"{_word(rng).lower()}{dot}{d(int(rng.integers(0, 3)))}a@{host}.{'aaa.' * int(rng.integers(0, 2))}aaa", 1
    if kind == 2:
        return ".".join(str(n) for n in rng.integers(0, 256, 4)), 2
    if kind == 3:
        gap = ("", "", " ", "-")[rng.integers(0, 4)]
        return gap.join(d(4) for _ in range(4)), 3
    if kind == 4:
        a, b, c = d(3), d(3), d(4)
        forms = (f"+{d(1)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+{d(2)} {a} {b} {c}", f"+{d(11)}", f"{a}.{b}.{c}")
        return forms[rng.integers(0, len(forms))], 4
    odd = (d(4), d(2), f"{d(2)}.{d(2)}", f"{d(1)}.{d(1)}.{d(1)}", d(7), f"{d(4)}-{d(2)}-{d(2)}", f"a{d(6)}a{d(3)}aa{d(5)}", f"@{_word(rng)}", f"{d(2)}:{d(2)}")
    return odd[rng.integers(0, len(odd))], 0


def training_windows(count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and labels of invented windows."""
    rng = np.random.default_rng(seed)
    x, y = np.zeros((count, WINDOW), np.int64), np.zeros((count, WINDOW), np.int64)
    for row in range(count):
        text, labels = "", []
        while len(text) < 2 * WINDOW:
            part, label = _made_up(rng) if rng.random() < 0.2 else (_word(rng), 0)
            end = ("***", "%%%", "!!", ",", ".")[rng.integers(0, 5)] if rng.random() < 0.2 else ""
            gap = "\n" if rng.random() < 0.05 else " "
            text += part + end + gap
            labels += [label] * len(part) + [0] * (len(end) + 1)
        cut = int(rng.integers(0, WINDOW))
        x[row], y[row] = classify(text)[cut : cut + WINDOW], labels[cut : cut + WINDOW]
    return x, y


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _run(x: np.ndarray, w: dict[str, np.ndarray], side: str) -> tuple[np.ndarray, list]:
    """Hidden states of one direction; ``x`` is (time, rows)."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, kept = np.empty((*x.shape, HIDDEN), np.float32), []
    for t in range(len(x)):
        z = w["in" + side][x[t]] + h @ w["rec" + side]
        i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN :])
        before, last = c, h
        c = f * c + i * g
        h = o * np.tanh(c)
        states[t] = h
        kept.append((i, f, o, g, before, c, last))
    return states, kept


def _run_back(x: np.ndarray, w: dict, side: str, kept: list, grad: np.ndarray, out: dict) -> None:
    dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
    for t in reversed(range(len(x))):
        i, f, o, g, before, c, last = kept[t]
        dh, squashed = dh + grad[t], np.tanh(c)
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1)
        np.add.at(out["in" + side], x[t], dz)
        out["rec" + side] += last.T @ dz
        dh, dc = dz @ w["rec" + side].T, dc * f


def _scores(x: np.ndarray, w: dict) -> tuple[np.ndarray, np.ndarray, list, list]:
    ahead, kept_a = _run(x, w, "_ahead")
    back, kept_b = _run(x[::-1], w, "_back")
    states = np.concatenate([ahead, back[::-1]], 2)
    return states @ w["out"] + w["bias"], states, kept_a, kept_b


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def gradients(x: np.ndarray, y: np.ndarray, w: dict) -> tuple[float, dict]:
    """Mean negative log-likelihood per window of the labels, and its gradients."""
    x, y = x.T, y.T
    steps, rows = x.shape
    scores, states, kept_a, kept_b = _scores(x, w)
    links = w["links"]
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[0] = scores[0]
    for t in range(1, steps):
        forward[t] = scores[t] + _log_sum(forward[t - 1][:, :, None] + links, 1)
    for t in range(steps - 2, -1, -1):
        backward[t] = _log_sum(links + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
    total = _log_sum(forward[-1], 1)
    out = {k: np.zeros_like(v) for k, v in w.items()}
    grad = np.exp(forward + backward - total[None, :, None])
    pairs = forward[:-1, :, :, None] + links + (scores[1:] + backward[1:])[:, :, None, :] - total[None, :, None, None]
    out["links"] = np.exp(pairs).sum((0, 1)).astype(np.float32)
    np.subtract.at(out["links"], (y[:-1].ravel(), y[1:].ravel()), 1)
    at = np.ogrid[:steps, :rows]
    gold = scores[at[0], at[1], y].sum() + links[y[:-1], y[1:]].sum()
    grad[at[0], at[1], y] -= 1
    out["out"] = np.einsum("tbh,tbl->hl", states, grad).astype(np.float32)
    out["bias"] = grad.sum((0, 1))
    hidden = grad @ w["out"].T
    _run_back(x, w, "_ahead", kept_a, hidden[:, :, :HIDDEN], out)
    _run_back(x[::-1], w, "_back", kept_b, hidden[::-1, :, HIDDEN:], out)
    return float(total.sum() - gold) / rows, {k: v / rows for k, v in out.items()}


def start_weights(seed: int = 3) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"in_ahead": (CLASSES, 4 * HIDDEN), "rec_ahead": (HIDDEN, 4 * HIDDEN), "in_back": (CLASSES, 4 * HIDDEN), "rec_back": (HIDDEN, 4 * HIDDEN), "out": (2 * HIDDEN, LABELS), "bias": (LABELS,), "links": (LABELS, LABELS)}
    return {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}


@lru_cache(maxsize=1)
def trained_weights(windows: int = 6000, epochs: int = 8, batch: int = 50) -> dict[str, np.ndarray]:
    """Train with Adam on invented windows; the result is the same on every run."""
    x, y = training_windows(windows)
    w = start_weights()
    mean, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step, rng = 0, np.random.default_rng(5)
    for epoch in range(epochs):
        order = rng.permutation(windows)
        for start in range(0, windows, batch):
            rows, step = order[start : start + batch], step + 1
            _, grads = gradients(x[rows], y[rows], w)
            rate = 0.02 / (1 + epoch) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for k, g in grads.items():
                g = np.clip(g, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.999 * spread[k] + 0.001 * g * g
                w[k] = (w[k] - rate * mean[k] / (np.sqrt(spread[k]) + 1e-8)).astype(np.float32)
    return w


def decode(x: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """Best label sequence of each window (Viterbi); ``x`` is (rows, WINDOW)."""
    scores = _scores(x.T, w)[0]
    best, chosen = scores[0], []
    for t in range(1, len(scores)):
        ways = best[:, :, None] + w["links"]
        chosen.append(ways.argmax(1))
        best = ways.max(1) + scores[t]
    labels = [best.argmax(1)]
    for back in reversed(chosen):
        labels.append(back[np.arange(len(x)), labels[-1]])
    return np.stack(labels[::-1], 1)
