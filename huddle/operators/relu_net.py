"""A small ReLU network trained with Adam, run inside Spark tasks.

The network is inputs -> 64 -> 32 -> 1 with ReLU hidden layers, a sigmoid output
and binary cross-entropy, trained by mini-batch Adam (learning rate 0.001,
the usual moment decays) from Glorot-uniform weights.  Parameters travel as
one flat float vector (2,625 values for seven inputs), small enough to ship with every task.

Data-parallel training splits the fit rows into fixed hash shards.  In every
epoch each shard trains from the same starting parameters, and the new
parameters (and Adam moments) are averaged weighted by shard rows.  With one
shard this is ordinary mini-batch training.
"""

from __future__ import annotations

import numpy as np

INPUTS = 7
LATER_LAYERS = (64, 32, 1)
LEARNING_RATE = 1e-3
BETA1, BETA2, ADAM_EPS = 0.9, 0.999, 1e-7
LOSS_EPS = 1e-7


def shapes(inputs: int = INPUTS) -> list[tuple[int, ...]]:
    layers = (inputs, *LATER_LAYERS)
    out: list[tuple[int, ...]] = []
    for a, b in zip(layers[:-1], layers[1:]):
        out.append((a, b))
        out.append((b,))
    return out


def init_params(seed: int, inputs: int = INPUTS) -> np.ndarray:
    """Glorot-uniform weights and zero biases, as one flat vector."""
    rng = np.random.default_rng(seed)
    parts = []
    for s in shapes(inputs):
        if len(s) == 2:
            limit = np.sqrt(6.0 / (s[0] + s[1]))
            parts.append(rng.uniform(-limit, limit, size=s).ravel())
        else:
            parts.append(np.zeros(s))
    return np.concatenate(parts)


def unpack(theta: np.ndarray, inputs: int = INPUTS) -> list[np.ndarray]:
    out, at = [], 0
    for s in shapes(inputs):
        n = int(np.prod(s))
        out.append(theta[at:at + n].reshape(s))
        at += n
    return out


def forward(theta: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Probabilities for the rows of ``x``."""
    parts = unpack(theta, x.shape[1])
    h = x
    for i in range(0, len(parts) - 2, 2):
        h = np.maximum(h @ parts[i] + parts[i + 1], 0.0)
    z = (h @ parts[-2] + parts[-1]).ravel()
    return 1.0 / (1.0 + np.exp(-z))


def loss_and_grad(theta: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean cross-entropy of a batch and its gradient with respect to theta."""
    parts = unpack(theta, x.shape[1])
    acts = [x]
    h = x
    for i in range(0, len(parts) - 2, 2):
        h = np.maximum(h @ parts[i] + parts[i + 1], 0.0)
        acts.append(h)
    z = (h @ parts[-2] + parts[-1]).ravel()
    p = 1.0 / (1.0 + np.exp(-z))
    q = np.clip(p, LOSS_EPS, 1.0 - LOSS_EPS)
    loss = float(np.mean(-(y * np.log(q) + (1.0 - y) * np.log(1.0 - q))))
    n = x.shape[0]
    delta = ((p - y) / n).reshape(-1, 1)
    grads = [np.zeros(0)] * len(parts)
    for layer in range(len(parts) // 2 - 1, -1, -1):
        w = 2 * layer
        grads[w] = acts[layer].T @ delta
        grads[w + 1] = delta.sum(axis=0)
        if layer > 0:
            delta = (delta @ parts[w].T) * (acts[layer] > 0)
    return loss, np.concatenate([g.ravel() for g in grads])


def adam_epoch(theta: np.ndarray, m: np.ndarray, v: np.ndarray, t: int,
               x: np.ndarray, y: np.ndarray, batch: int, rng: np.random.Generator,
               lr: float = LEARNING_RATE) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """One shuffled pass of mini-batch Adam over ``(x, y)``."""
    order = rng.permutation(len(y))
    for start in range(0, len(y), batch):
        idx = order[start:start + batch]
        _, g = loss_and_grad(theta, x[idx], y[idx])
        t += 1
        m = BETA1 * m + (1 - BETA1) * g
        v = BETA2 * v + (1 - BETA2) * g * g
        m_hat = m / (1 - BETA1 ** t)
        v_hat = v / (1 - BETA2 ** t)
        theta = theta - lr * m_hat / (np.sqrt(v_hat) + ADAM_EPS)
    return theta, m, v, t


def mean_loss(theta: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    if len(y) == 0:
        return float("nan")
    q = np.clip(forward(theta, x), LOSS_EPS, 1.0 - LOSS_EPS)
    return float(np.mean(-(y * np.log(q) + (1.0 - y) * np.log(1.0 - q))))


def exact_auc(p: np.ndarray, y: np.ndarray) -> float:
    """Rank-based AUC with ties counting half; NaN without both classes."""
    pos = y == 1
    n_pos, n_neg = int(pos.sum()), int((~pos).sum())
    if n_pos == 0 or n_neg == 0:
        return float("nan")
    order = np.argsort(p, kind="mergesort")
    ranks = np.empty(len(p))
    sorted_p = p[order]
    i = 0
    while i < len(p):
        j = i
        while j + 1 < len(p) and sorted_p[j + 1] == sorted_p[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2.0 + 1.0
        i = j + 1
    return float((ranks[pos].sum() - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg))


HIST_BINS = 200


def score_histogram(p: np.ndarray, y: np.ndarray, bins: int = HIST_BINS) -> np.ndarray:
    """Positive and negative counts per probability bucket (2 x bins), which
    add up across shards and give the binned AUC."""
    b = np.minimum((p * (bins - 1)).astype(int), bins - 1)
    hist = np.zeros((2, bins))
    np.add.at(hist[0], b[y == 1], 1)
    np.add.at(hist[1], b[y != 1], 1)
    return hist


def histogram_auc(hist: np.ndarray) -> float:
    pos, neg = hist[0][::-1], hist[1][::-1]
    if pos.sum() == 0 or neg.sum() == 0:
        return float("nan")
    tp = np.concatenate([[0.0], np.cumsum(pos)])
    fp = np.concatenate([[0.0], np.cumsum(neg)])
    return float(np.sum((fp[1:] - fp[:-1]) * (tp[1:] + tp[:-1]) / 2.0) / (pos.sum() * neg.sum()))
