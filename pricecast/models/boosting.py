"""A small gradient-boosted regression-tree learner for one region's rows.

Squared-error loss, depth-wise trees, and the usual knobs: number of trees,
depth, learning rate, row subsampling and column subsampling per tree, L2 and
L1 regularisation of leaf weights and a minimum split gain. Missing feature
values (NaN) are routed by a default direction learned at each split, so
warm-up rows with missing lags stay in training.

Trees grow level by level. Split search is vectorised over all candidate features
and all nodes of a level at once, from one sort of each feature per fit.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np

MIN_CHILD_WEIGHT = 1.0
# Tree and row pairs that a prediction follows at a time.
PREDICTED_TOGETHER = 1 << 17


class SortedFeatures:
    """The rows in the order of each feature, missing values last.

    A cell of ``coded`` holds a value's rank in its feature and, in the lowest
    bits, its row. Equal values share a rank; missing ones have the rank ``missing``.
    """

    def __init__(self, X: np.ndarray):
        n, self.features = X.shape
        self.X, self.missing = X, n
        self.shift = max(1, n.bit_length())
        self.row_bits = (1 << self.shift) - 1
        order = np.argsort(X, axis=0, kind="stable").T
        values = np.take_along_axis(X.T, order, axis=1)
        rank = np.zeros(order.shape, dtype=np.intp)
        np.cumsum(values[:, 1:] > values[:, :-1], axis=1, out=rank[:, 1:])
        rank[np.isnan(values)] = self.missing
        self.coded = np.concatenate([rank << self.shift | order, np.arange(n)[None, :]])
        self._whole = None  # the cuts of all rows and features, which every tree without sampling starts from

    def chosen(self, rows: np.ndarray | None, cols: np.ndarray | None) -> np.ndarray:
        """The lines of these features and the last one, with these rows only; None means all."""
        coded = self.coded if cols is None else self.coded[np.append(cols, self.features)]
        return coded if rows is None else coded.ravel()[np.flatnonzero(rows[coded & self.row_bits])].reshape(len(coded), -1)

    def cuts(self, coded: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cells after which a split can cut, cells with missing values, and their number per feature and node.

        ``last`` holds the place of each node's last row.
        """
        if coded is self.coded and self._whole is not None:
            return self._whole
        rank = coded[:-1] >> self.shift
        can_cut = np.zeros(rank.shape, dtype=bool)
        np.greater(rank[:, 1:], rank[:, :-1], out=can_cut[:, :-1])
        can_cut[:, last] = False
        absent = np.zeros((len(rank), len(last)), dtype=np.intp)
        gone = None
        if (rank[:, last] == self.missing).any():
            gone = rank == self.missing
            can_cut[:, :-1] &= ~gone[:, 1:]
            absent = np.add.reduceat(gone, np.append(0, last[:-1] + 1), axis=1, dtype=np.intp)
        found = can_cut, gone, absent
        if coded is self.coded:
            self._whole = found
        return found


@dataclass
class BoostedTrees:
    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    reg_lambda: float = 1.0
    reg_alpha: float = 0.0
    gamma: float = 0.0
    seed: int = 0
    base_score: float = 0.0
    trees: list = field(default_factory=list)

    def _leaf(self, g: float, h: float) -> float:
        t = np.sign(g) * max(abs(g) - self.reg_alpha, 0.0)
        return -t / (h + self.reg_lambda)

    def _score(self, g, h):
        if self.reg_alpha:
            g = np.sign(g) * np.maximum(np.abs(g) - self.reg_alpha, 0.0)
        score = g * g
        score /= h + self.reg_lambda
        return score

    def fit(self, X: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        X = np.asarray(X, dtype=float)
        y = np.asarray(y, dtype=float)
        n, p = X.shape
        rng = np.random.default_rng(self.seed)
        self.base_score = float(y.mean()) if n else 0.0
        pred = np.full(n, self.base_score)
        self.trees = []
        table = SortedFeatures(X)
        for _ in range(self.n_estimators):
            rows = None
            if self.subsample < 1.0:
                rows = np.zeros(n, dtype=bool)
                rows[rng.choice(n, max(1, int(round(self.subsample * n))), replace=False)] = True
            cols = None
            if self.colsample_bytree < 1.0 and p > 1:
                cols = np.sort(rng.choice(p, max(1, int(round(self.colsample_bytree * p))), replace=False))
            tree, leaf = self._grow(table, pred - y, rows, cols)
            self.trees.append(tree)
            pred = pred + np.asarray(tree["v"])[leaf]
        return self

    def _grow(self, table, g, rows, cols):
        """One tree on the gradients ``g``, grown level by level, and the leaf of every row.

        ``rows`` and ``cols`` are the sampled ones, None meaning all. The open
        nodes of a level stand side by side: ``coded`` has a line per feature with
        each node's rows in the order of that feature, and a last line with them in
        the order of the table.
        """
        tree = {"f": [], "t": [], "l": [], "r": [], "d": [], "v": []}

        def new_node(gradients):
            for key, v in (("f", -1), ("t", 0.0), ("l", -1), ("r", -1), ("d", True)):
                tree[key].append(v)
            total = gradients.sum()
            tree["v"].append(float(self.learning_rate * self._leaf(total, float(len(gradients)))))
            return len(tree["f"]) - 1, total

        leaf = np.zeros(len(g), dtype=np.intp)
        coded = table.chosen(rows, cols)
        cols = np.arange(table.features) if cols is None else cols
        at = coded & table.row_bits
        nodes, totals, sizes = *([x] for x in new_node(g[at[-1]])), [at.shape[1]]
        for depth in range(self.max_depth):
            if not len(cols) or not nodes or max(sizes) < 2 * MIN_CHILD_WEIGHT:
                break
            splits = self._best_splits(table, coded, g[at], np.array(totals), np.array(sizes))
            side = np.zeros((len(tree["f"]), 2), dtype=np.intp)  # the children of each node that is split now
            for node, split in zip(nodes, splits):
                if split is None:
                    continue
                line, j, miss_left = split
                f = cols[line]
                low, high = table.X[at[line, j], f], table.X[at[line, j + 1], f]
                tree["f"][node], tree["t"][node], tree["d"][node] = int(f), float(0.5 * (low + high)), bool(miss_left)
                side[node] = 1
            split_here = side[leaf, 0] > 0
            if not split_here.any():
                break
            moving = np.flatnonzero(split_here)
            of = leaf[moving]
            xv = table.X[moving, np.array(tree["f"])[of]]
            go_left = np.where(np.isnan(xv), np.array(tree["d"])[of], xv < np.array(tree["t"])[of])
            turn = np.zeros(len(g), dtype=np.int8)
            turn[moving] = np.where(go_left, 1, 2)
            if depth + 1 == self.max_depth:  # only the sums of the new leaves are still needed
                coded, at = coded[-1:], at[-1:]
            turned = turn[at]
            # Rows keep their order, so every line stays sorted within each child.
            firsts = np.cumsum([0, *sizes[:-1]])
            counts = [np.add.reduceat(turned[-1] == k, firsts, dtype=np.intp) for k in (1, 2)]
            parts = [coded.ravel()[np.flatnonzero(turned == k)].reshape(len(coded), -1) for k in (1, 2)]
            nodes_before, nodes, totals, sizes, kept = nodes, [], [], [], []
            for key, part, count in zip("lr", parts, counts):
                ends = np.cumsum(count)
                gradients = g[part[-1] & table.row_bits]
                open_part = np.ones(part.shape[1], dtype=bool)
                for node, split, end, size in zip(nodes_before, splits, ends.tolist(), count.tolist()):
                    if split is None:
                        continue
                    child, total = new_node(gradients[end - size:end])
                    tree[key][node] = child
                    if size < 2 * MIN_CHILD_WEIGHT:
                        open_part[end - size:end] = False
                        continue
                    nodes.append(child)
                    totals.append(total)
                    sizes.append(size)
                kept.append(part if open_part.all() else part[:, open_part])
            leaf[moving] = np.where(go_left, np.array(tree["l"])[of], np.array(tree["r"])[of])
            coded = np.concatenate(kept, axis=1)
            at = coded & table.row_bits
        return tree, leaf

    def _best_splits(self, table, coded, g, totals, sizes):
        """Per node the best (line, place, missing-goes-left), or None; the left part ends at that place.

        Prefix sums over each node's rows, missing values last, give the gain of
        every split of all nodes and features in one pass.
        """
        g = g[:-1]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        can_cut, gone, absent = table.cuts(coded, ends - 1)
        some_absent = absent.any(axis=0)
        if gone is not None:
            g[gone] = 0.0
        sums = np.empty_like(g)
        for s, e in zip(starts.tolist(), ends.tolist()):
            np.cumsum(g[:, s:e], axis=1, out=sums[:, s:e])
        parents = self._score(totals, sizes.astype(float))
        left = np.arange(1.0, g.shape[1] + 1) - np.repeat(starts, sizes)
        right = np.maximum(np.repeat(sizes, sizes) - left, 1.0)
        gain = self._gain(sums, np.repeat(totals, sizes) - sums, left, right, np.repeat(parents, sizes), can_cut)
        lines = np.maximum.reduceat(gain, starts, axis=1).argmax(axis=0)
        splits = []
        for i, (s, e, line) in enumerate(zip(starts.tolist(), ends.tolist(), lines.tolist())):
            best_gain, best = self.gamma, None
            j = s + int(gain[line, s:e].argmax())
            if gain[line, j] > best_gain:
                best_gain, best = gain[line, j], (line, j, False)
            if some_absent[i]:
                known = sums[:, s:e]
                n_left = left[s:e] + absent[:, i, None]
                to_left = known + (totals[i] - known[:, -1])[:, None]
                n_right = np.maximum(sizes[i] - n_left, 1.0)
                other = self._gain(to_left, totals[i] - to_left, n_left, n_right, parents[i], can_cut[:, s:e])
                line, j = divmod(int(other.argmax()), e - s)
                if other[line, j] > best_gain:
                    best = (line, s + j, True)
            splits.append(best)
        return splits

    def _gain(self, g_left, g_right, n_left, n_right, parent, can_cut):
        gain = self._score(g_left, n_left)
        gain += self._score(g_right, n_right)
        gain -= parent
        gain *= 0.5
        return np.where(can_cut, gain, -np.inf)

    def predict(self, X: np.ndarray) -> np.ndarray:
        X = np.asarray(X, dtype=float)
        out = np.full(X.shape[0], self.base_score)
        if not self.trees or not len(X):
            return out
        sizes = [len(t["f"]) for t in self.trees]
        roots = np.cumsum([0, *sizes[:-1]])
        f, t, d, v = (np.concatenate([np.asarray(tree[key]) for tree in self.trees]) for key in "ftdv")
        lft, rgt = (np.concatenate([np.asarray(tree[key]) for tree in self.trees]) + np.repeat(roots, sizes) for key in "lr")
        step = max(1, PREDICTED_TOGETHER // len(roots))
        for start in range(0, len(X), step):
            part = X[start:start + step]
            # All trees at once: a line of nodes per tree, one for each row.
            node = np.repeat(roots, len(part))
            row = np.tile(np.arange(len(part)), len(roots))
            i = np.flatnonzero(f[node] >= 0)
            while i.size:
                at = node[i]
                xv = part[row[i], f[at]]
                at = np.where(np.where(np.isnan(xv), d[at], xv < t[at]), lft[at], rgt[at])
                node[i] = at
                i = i[f[at] >= 0]
            for values in v[node].reshape(len(roots), -1):
                out[start:start + step] += values
        return out

    def to_json(self) -> str:
        return json.dumps({"base_score": self.base_score, "trees": self.trees})

    @classmethod
    def from_json(cls, text: str) -> "BoostedTrees":
        data = json.loads(text)
        model = cls()
        model.base_score = data["base_score"]
        model.trees = data["trees"]
        return model
