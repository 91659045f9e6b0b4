"""Small brute-force CART in NumPy, written from the split and stop rules, used to
check the distributed grower on test-sized inputs."""

from __future__ import annotations

import numpy as np


def _impurity(y, w, task, classes):
    n = w.sum()
    if task == "regression":
        m = (w * y).sum() / n
        return (w * (y - m) ** 2).sum() / n
    p = np.array([w[y == c].sum() / n for c in classes])
    return 1.0 - (p * p).sum()


def best_split(X, y, w, task, classes, min_leaf):
    n = w.sum()
    parent = _impurity(y, w, task, classes)
    best = None
    for f in range(X.shape[1]):
        for v in np.unique(X[:, f]):
            left = X[:, f] <= v
            nl, nr = w[left].sum(), w[~left].sum()
            if nl < min_leaf or nr < min_leaf:
                continue
            gain = parent - nl / n * _impurity(y[left], w[left], task, classes) - nr / n * _impurity(
                y[~left], w[~left], task, classes
            )
            g = round(gain, 9)
            if g <= 0:
                continue
            cand = (-g, f, v)
            if best is None or cand < best[0]:
                best = (cand, f, v, gain)
    return best


def fit(X, y, w, task, max_depth, min_split, min_leaf, classes=()):
    """Returns {node_id: (depth, feature_index or None, threshold, rows, prediction)}."""
    out = {}

    def node(idx, node_id, depth):
        ww = w[idx]
        n = ww.sum()
        yy = y[idx]
        if task == "regression":
            pred = (ww * yy).sum() / n
            constant = yy.min() == yy.max()
        else:
            counts = [ww[yy == c].sum() for c in classes]
            pred = classes[int(np.argmax(counts))]
            constant = sum(c > 0 for c in counts) <= 1
        split = None
        if depth < max_depth and n >= min_split and not constant:
            split = best_split(X[idx], yy, ww, task, classes, min_leaf)
        if split is None:
            out[node_id] = (depth, None, None, n, pred)
            return
        _, f, v, _ = split
        out[node_id] = (depth, f, v, n, pred)
        left = X[idx, f] <= v
        node(idx[left], 2 * node_id, depth + 1)
        node(idx[~left], 2 * node_id + 1, depth + 1)

    node(np.arange(len(y)), 1, 0)
    return out
