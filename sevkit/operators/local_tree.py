"""Finishing small subtrees inside one task.

Level-wise growth costs a few Spark jobs per level, which is the right trade
near the root where nodes hold millions of rows, and the wrong one deep in a
tree where nodes hold a handful. Once a node holds at most ``local_rows`` rows
(and at most half of its tree's rows), the grower hands all its rows to
one ``applyInPandas`` group
and this module grows the rest of that subtree in NumPy with exactly the same
rules: candidate thresholds at distinct observed values (or midpoints), both
sides at least ``min_leaf`` weighted rows, gains rounded to ``digits`` decimals,
ties to the earlier feature and then the smaller value, positive gain only.

All nodes of a level are searched together: rows are sorted by node and value, and
running sums restart at each node, so the cost follows the rows, not the nodes.

Node ids continue the numbering of the distributed part: heap numbers (children of k
are 2k and 2k + 1) where the depth is limited, else running numbers above the
subtree's own id. Rows of weight 0 are routed but never counted, so held-out
rows come out with the leaf they reach.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd

EPS_ENTROPY = 1e-10
SPARK_HASH_SEED = 42


def _spark_xxhash64(parts) -> int:
    """Spark's ``xxhash64`` of (format, value) parts: XXH64 of each value's
    little-endian bytes, each seeded with the previous hash, starting at 42."""
    import xxhash

    h = SPARK_HASH_SEED
    for fmt, v in parts:
        h = xxhash.xxh64_intdigest(struct.pack(fmt, v), seed=h)
    return h - (1 << 64) if h >= (1 << 63) else h


def drawn_features(draw: dict, key, node: int, n_features: int) -> list[int]:
    """The features a node may split on: the same seeded per-node draw as the
    level-wise search (``splits.draw_features``): feature i is drawn when fewer
    than m features hash lower than it."""
    hashes = [
        _spark_xxhash64([("<i", draw["seed"]), (draw["key_fmt"], key), ("<q", node), ("<i", i)])
        for i in range(n_features)
    ]
    out = []
    for i in range(n_features):
        below = sum(1 for j in range(n_features) if j != i and (hashes[j] < hashes[i] or (hashes[j] == hashes[i] and j < i)))
        if below < draw["m"]:
            out.append(i)
    return out


#: Distance of running node ids within a subtree; ids of the distributed part stay below it.
LOCAL_ID_STEP = 1 << 32


NODE_COLUMNS = ("node_id", "depth", "feature", "threshold", "left_id", "right_id", "n", "weight", "impurity", "gain", "prediction")


def _entropy(counts: np.ndarray, n: np.ndarray) -> np.ndarray:
    p = counts / n[:, None]
    return -np.where(counts > 0, p * np.log2(p + EPS_ENTROPY), 0.0).sum(axis=1)


def _best_splits(x, seg, w, c, y, onehot, drawn, params):
    """(fpos, threshold, gain, rounded gain) of each node's best split; fpos is -1 where there is none.

    ``seg`` numbers the node of each row, in ascending order; ``y`` is centred on the node's
    mean. ``drawn`` tells for each node and feature whether it may be used."""
    nodes = int(seg[-1]) + 1
    scale, regression = 10.0 ** params["digits"], params["regression"]
    fpos, threshold = np.full(nodes, -1), np.full(nodes, np.nan)
    gains, rounded = np.zeros(nodes), np.zeros(nodes)
    ends = np.searchsorted(seg, np.arange(nodes), side="right") - 1
    sums = (w * y)[:, None] if regression else onehot * w[:, None]

    def running(values, order, last, at):
        """Sums over each node's rows up to its distinct values, and over the whole node."""
        total = np.cumsum(values[order], axis=0)
        before = np.concatenate([np.zeros_like(total[:1]), total[ends[:-1]]])
        return total[last] - before[at], (total[ends] - before)[at]

    for f in range(x.shape[1]):
        order = np.lexsort((x[:, f], seg))
        xs = x[order, f]
        last = np.flatnonzero(np.append((xs[1:] != xs[:-1]) | (seg[1:] != seg[:-1]), True))
        inner = np.append(seg[last[1:]] == seg[last[:-1]], False)  # a node's largest value splits nothing off
        nexts = xs[np.append(last[1:], last[-1])][inner]
        last = last[inner]
        at = seg[last]
        (ln, tn), (lk, tk), (ls, ts) = (running(v, order, last, at) for v in (w, c, sums))
        rn, rs = tn - ln, ts - ls
        ok = (lk >= params["min_leaf"]) & (tk - lk >= params["min_leaf"]) & drawn[at, f]
        at, last, nexts, ln, rn, tn, ls, rs, ts = (v[ok] for v in (at, last, nexts, ln, rn, tn, ls, rs, ts))
        if len(at) == 0:
            continue
        if not regression and params["criterion"] == "entropy":
            gain = _entropy(ts, tn) - ln / tn * _entropy(ls, ln) - rn / tn * _entropy(rs, rn)
        else:
            gain = ((ls * ls).sum(axis=1) / ln + (rs * rs).sum(axis=1) / rn - (ts * ts).sum(axis=1) / tn) / tn
        gain_r = np.floor(gain * scale + 0.5)
        heads = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        most = np.zeros(nodes)
        most[at[heads]] = np.maximum.reduceat(gain_r, heads)
        top = np.flatnonzero((gain_r == most[at]) & (gain_r > rounded[at]))
        top = top[np.append(True, at[top][1:] != at[top][:-1])] if len(top) else top  # the smallest value among ties
        node = at[top]
        value = xs[last[top]]
        fpos[node], gains[node], rounded[node] = f, gain[top], gain_r[top]
        threshold[node] = value if params["threshold"] == "observed" else (value + nexts[top]) / 2
    return fpos, threshold, gains, rounded


def grow_subtrees(pdf: pd.DataFrame, params: dict) -> pd.DataFrame:
    """Grow the subtree of one (key, node) group. ``pdf`` holds the node's rows
    (id, features, y or label, w, and the constant columns key, node, depth,
    root_n). Returns node rows and leaf rows in one frame, told apart by ``kind``."""
    features, regression, classes = params["features"], params["regression"], np.array(params["classes"])
    key, root, depth = pdf["key"].iloc[0], int(pdf["node"].iloc[0]), int(pdf["depth"].iloc[0])
    root_n = float(pdf["root_n"].iloc[0])
    x, w, c = pdf[features].to_numpy(dtype=float), pdf["w"].to_numpy(dtype=float), pdf["c"].to_numpy(dtype=float)
    y = pdf["y"].to_numpy(dtype=float) if regression else None
    onehot = None if regression else (pdf["label"].to_numpy()[:, None] == classes[None, :]).astype(float)
    names, made = np.array([*features, None], dtype=object), 1

    rows = np.arange(len(pdf))  # the rows of the current level, ordered by node
    seg = np.zeros(len(pdf), np.int64)
    node_ids = np.array([root], np.int64)
    levels, weights, leaf_rows, leaf_ids = [], [], [], []
    while len(node_ids) and w[rows].any():
        k = len(node_ids)
        keep = w[rows] > 0
        used, at = rows[keep], seg[keep]
        n, cnt = np.bincount(at, w[used], k), np.bincount(at, c[used], k)
        centred = None
        if regression:
            mean = np.bincount(at, w[used] * y[used], k) / n
            centred = y[used] - mean[at]
            impurity = np.bincount(at, w[used] * centred * centred, k) / n
            heads = np.searchsorted(at, np.arange(k))
            constant = np.minimum.reduceat(y[used], heads) == np.maximum.reduceat(y[used], heads)
            prediction, class_weights = mean + params["center"], [None] * k
        else:
            counts = np.stack([np.bincount(at, w[used] * onehot[used, i], k) for i in range(len(classes))], axis=1)
            p = counts / n[:, None]
            impurity = _entropy(counts, n) if params["criterion"] == "entropy" else 1.0 - (p * p).sum(axis=1)
            constant = (counts > 0).sum(axis=1) <= 1
            prediction, class_weights = classes[counts.argmax(axis=1)].astype(float), counts.tolist()

        fpos, threshold, gain = np.full(k, -1), np.full(k, np.nan), np.zeros(k)
        open_ = (cnt >= params["min_split"]) & ~constant & (params["max_depth"] is None or depth < params["max_depth"])
        if open_.any():
            drawn = np.ones((int(open_.sum()), len(features)), bool)
            if params.get("draw"):
                drawn[:] = False
                for i, node in enumerate(node_ids[open_]):
                    drawn[i, drawn_features(params["draw"], key, int(node), len(features))] = True
            some = open_[at]
            part = used[some]
            fpos[open_], threshold[open_], gain[open_], _ = _best_splits(
                x[part], (np.cumsum(open_) - 1)[at[some]], w[part], c[part], None if centred is None else centred[some],
                None if onehot is None else onehot[part], drawn, params,
            )
            fpos[n / root_n * gain < params["min_weighted_decrease"]] = -1
        split = fpos >= 0
        order = np.cumsum(split) - 1
        if params["heap"]:
            left, right = 2 * node_ids, 2 * node_ids + 1
        else:
            left = root + LOCAL_ID_STEP * (made + 2 * order)
            right = left + LOCAL_ID_STEP
            made += 2 * int(split.sum())
        levels.append((
            node_ids, np.full(k, depth), names[fpos], np.where(split, threshold, np.nan), left, right, np.rint(cnt).astype(np.int64),
            n, impurity, np.where(split, gain, np.nan), prediction, split,
        ))
        weights += class_weights

        stays = ~split[seg]
        leaf_rows.append(rows[stays])
        leaf_ids.append(node_ids[seg[stays]])
        rows, seg = rows[~stays], seg[~stays]
        child = 2 * order[seg] + ~(x[rows, fpos[seg]] <= threshold[seg])
        by_child = np.argsort(child, kind="stable")
        rows, seg = rows[by_child], child[by_child]
        node_ids = np.stack([left[split], right[split]], axis=1).ravel()
        depth += 1

    if not levels:  # only held-out rows: nothing to grow
        return pd.DataFrame(columns=params["columns"])
    *columns, split = (np.concatenate(column) for column in zip(*levels))
    nodes = pd.DataFrame(dict(zip(NODE_COLUMNS, columns)))
    nodes["class_weights"] = weights
    for side in ("left_id", "right_id"):
        nodes[side] = nodes[side].astype("Int64").where(split)
    at = np.concatenate(leaf_rows)
    target = pdf["target"] if "target" in pdf else pdf["y" if regression else "label"]
    leaves = pd.DataFrame({"id": pdf["id"].to_numpy()[at], "w": w[at], "target": target.to_numpy()[at], "node_id": np.concatenate(leaf_ids)})
    if not params.get("training_leaves", True):
        leaves = leaves[leaves["w"] == 0]
    out = pd.concat([nodes.assign(kind="node"), leaves.assign(kind="leaf")], ignore_index=True)
    out["key"] = key
    for col in ("left_id", "right_id", "node_id", "depth", "n"):
        out[col] = out[col].astype("Int64")
    out["class_weights"] = [v if isinstance(v, list) else None for v in out["class_weights"]]
    return out[params["columns"]]


def subtree_schema(key_type: str, id_type: str) -> tuple[str, list[str]]:
    cols = [
        ("kind", "string"), ("key", key_type), ("node_id", "bigint"), ("depth", "int"), ("feature", "string"),
        ("threshold", "double"), ("left_id", "bigint"), ("right_id", "bigint"), ("n", "bigint"),
        ("weight", "double"), ("impurity", "double"), ("gain", "double"), ("prediction", "double"),
        ("class_weights", "array<double>"), ("id", id_type), ("w", "double"), ("target", "double"),
    ]
    return ", ".join(f"{c} {t}" for c, t in cols), [c for c, _ in cols]

