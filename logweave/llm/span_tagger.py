"""A character tagger: a bidirectional LSTM with conditional-random-field transitions, in numpy.

It works on windows of character classes and gives each character one of the tags "outside",
"begin k" and "inside k" for each kind k of span.
"""

from __future__ import annotations

import numpy as np

WINDOW = 64
HIDDEN = 16
STEPS = 250
BATCH = 64
RATE = 0.02

#: Characters with a class of their own; the others share one for digits, small letters, ...
OWN_CLASS = "\n @.+-()[]_%/:,;='\"|&#*$!atdo"
CLASSES = len(OWN_CLASS) + 6


def _class_of(char: str) -> int:
    at = OWN_CLASS.find(char)
    if at >= 0:
        return 6 + at
    return 1 if "0" <= char <= "9" else 2 if char in "abcdef" else 3 if char.islower() else 4 if char.isupper() else 5


_TABLE = np.array([_class_of(chr(c)) for c in range(0x250)], np.int8)


def classes(text: str) -> np.ndarray:
    """The class of every character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < len(_TABLE), _TABLE[np.minimum(codes, len(_TABLE) - 1)], 5)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_model(kinds: int, seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
    bias = np.zeros((2, 1, 4 * HIDDEN), np.float32)
    bias[:, :, HIDDEN : 2 * HIDDEN] = 1  # remember by default
    tags = 1 + 2 * kinds
    return {"input": draw(2, CLASSES, 4 * HIDDEN), "state": draw(2, HIDDEN, 4 * HIDDEN), "bias": bias,
            "out": draw(2 * HIDDEN, tags), "tag": np.zeros(tags, np.float32), "move": np.zeros((tags, tags), np.float32)}


def _both_ways(x: np.ndarray) -> np.ndarray:
    return np.stack([x, x[:, ::-1]])


def _run(model: dict, x: np.ndarray, steps: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hidden states of both directions in text order, and the tag scores, for windows ``x``."""
    ways = _both_ways(x)
    n, length = x.shape
    h = np.zeros((2, n, HIDDEN), np.float32)
    c = np.zeros_like(h)
    hidden = np.empty((length, 2, n, HIDDEN), np.float32)
    for t in range(length):
        gates = np.stack([model["input"][d, ways[d, :, t]] for d in (0, 1)]) + h @ model["state"] + model["bias"]
        i, f, o = np.split(_sigmoid(gates[..., : 3 * HIDDEN]), 3, axis=-1)
        g = np.tanh(gates[..., 3 * HIDDEN :])
        before, old = c, h
        c = f * c + i * g
        tanh_c = np.tanh(c)
        h = o * tanh_c
        hidden[t] = h
        if steps is not None:
            steps.append((i, f, o, g, before, tanh_c, old))
    joined = np.concatenate([hidden[:, 0], hidden[::-1, 1]], axis=-1)
    return joined, joined @ model["out"] + model["tag"]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


def _crf_slopes(scores: np.ndarray, move: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log likelihood for tag scores and transitions."""
    length, n, k = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, length):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + move, 1)
    for t in range(length - 2, -1, -1):
        behind[t] = _log_sum(move + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    slope = np.exp(ahead + behind - total[None, :, None])
    pairs = np.exp(ahead[:-1, :, :, None] + move + (scores + behind)[1:, :, None, :] - total[None, :, None, None]).sum((0, 1))
    at = np.arange(length)[:, None], np.arange(n)[None, :], tags.T
    slope[at] -= 1
    np.subtract.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
    return slope / n, pairs / n


def _slopes(model: dict, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
    steps: list = []
    joined, scores = _run(model, x, steps)
    d_scores, d_move = _crf_slopes(scores, model["move"], tags)
    out = {k: np.zeros_like(v) for k, v in model.items()}
    out["move"], out["tag"] = d_move, d_scores.sum((0, 1))
    out["out"] = np.tensordot(joined, d_scores, ((0, 1), (0, 1)))
    d_joined = d_scores @ model["out"].T
    from_above = np.stack([d_joined[..., :HIDDEN], d_joined[::-1, :, HIDDEN:]], axis=1)
    ways = _both_ways(x)
    d_h, d_c = np.zeros_like(from_above[0]), np.zeros_like(from_above[0])
    for t in range(len(steps) - 1, -1, -1):
        i, f, o, g, before, tanh_c, old = steps[t]
        d_h = d_h + from_above[t]
        d_c = d_c + d_h * o * (1 - tanh_c**2)
        gates = np.concatenate(
            [d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * tanh_c * o * (1 - o), d_c * i * (1 - g**2)], axis=-1
        )
        for d in (0, 1):
            np.add.at(out["input"][d], ways[d, :, t], gates[d])
        out["state"] += old.transpose(0, 2, 1) @ gates
        out["bias"] += gates.sum(1, keepdims=True)
        d_h = gates @ model["state"].transpose(0, 2, 1)
        d_c = d_c * f
    return out


def train(x: np.ndarray, tags: np.ndarray, kinds: int, steps: int = STEPS, seed: int = 0) -> dict[str, np.ndarray]:
    """A model fitted to windows of classes ``x`` and their ``tags`` by Adam steps."""
    rng = np.random.default_rng(seed)
    model = new_model(kinds, seed)
    mean = {k: np.zeros_like(v) for k, v in model.items()}
    square = {k: np.zeros_like(v) for k, v in model.items()}
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), BATCH)
        for k, slope in _slopes(model, x[rows], tags[rows]).items():
            slope = np.clip(slope, -1, 1)
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
            model[k] = (model[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return model


def _legal_moves(model: dict) -> np.ndarray:
    """The transitions, with those into the inside of a span that has not begun ruled out."""
    move = model["move"].astype(np.float64)
    for inside in range(2, len(move), 2):
        banned = [t for t in range(len(move)) if t not in (inside - 1, inside)]
        move[banned, inside] = -1e4
    return move


def decode(model: dict, scores: np.ndarray) -> np.ndarray:
    """The best tag sequence for one stretch of characters, given the scores of its tags."""
    move, length = _legal_moves(model), len(scores)
    back = np.zeros((length, scores.shape[1]), np.int8)
    best = scores[0].astype(np.float64)
    best[2::2] -= 1e4
    for t in range(1, length):
        paths = best[:, None] + move
        back[t] = paths.argmax(0)
        best = paths.max(0) + scores[t]
    tags = np.empty(length, np.int8)
    tags[-1] = best.argmax()
    for t in range(length - 1, 0, -1):
        tags[t - 1] = back[t, tags[t]]
    return tags


def score_windows(model: dict, x: np.ndarray, at_once: int = 512) -> np.ndarray:
    """Tag scores of every character of every window."""
    return np.concatenate([_run(model, x[i : i + at_once])[1].transpose(1, 0, 2) for i in range(0, len(x), at_once)])
