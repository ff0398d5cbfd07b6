"""Random-forest regression for one product's series, grown with NumPy.

This is the per-group helper that ``stockplan.operators.models`` runs inside
``applyInPandas``: Spark shuffles rows by product and each task fits the
forests of its products. A product's series holds one row per day, so a
group is bounded by the date span however many sale lines there are.

The trees follow the usual regression-forest defaults: bootstrap samples of
the training rows, squared-error splits over all features, thresholds at the
midpoint between consecutive distinct values, growth until a node is pure or
holds one distinct row, and the mean of the trees as prediction. All trees
of a forest grow together, one level at a time, with vectorised sorts and
prefix sums, so the Python overhead is per level rather than per node.
Results depend only on the rows and the seed, never on row order.
"""

from __future__ import annotations

import numpy as np

# Nodes with impurity at or below this are pure.
_PURE_EPS = np.finfo(np.float64).eps
# Sums per (node, value) beat sorting up to this many cells for each row.
HISTOGRAM_CELLS = 4


class RegressionForest:
    """A fitted forest: flat arrays of nodes for all trees."""

    def __init__(self, feature, threshold, left, right, value, roots):
        self.feature = feature
        self.threshold = threshold
        self.left = left
        self.right = right
        self.value = value
        self.roots = roots

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Mean over trees of the leaf value reached by each row of ``x``."""
        x = np.asarray(x, dtype=np.float64)
        m = x.shape[0]
        n_trees = self.roots.shape[0]
        if m == 0:
            return np.zeros(0)
        node = np.repeat(self.roots, m)
        row = np.tile(np.arange(m), n_trees)
        active = self.feature[node] >= 0
        while active.any():
            idx = np.nonzero(active)[0]
            nd = node[idx]
            go_left = x[row[idx], self.feature[nd]] <= self.threshold[nd]
            node[idx] = np.where(go_left, self.left[nd], self.right[nd])
            active[idx] = self.feature[node[idx]] >= 0
        leaf = self.value[node].reshape(n_trees, m)
        return leaf.sum(axis=0) / n_trees


def _midpoints(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    thr = lo / 2.0 + hi / 2.0
    return np.where((thr == hi) | ~np.isfinite(thr), lo, thr)


def _first_max(groups: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Index of the first largest gain in each run of equal, ascending ``groups``."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    top = np.maximum.reduceat(gain, starts)
    seg = np.repeat(np.arange(starts.size), np.diff(np.r_[starts, groups.size]))
    hits = np.flatnonzero(gain == top[seg])
    return hits[np.r_[True, seg[hits][1:] != seg[hits][:-1]]]


def _cell_order(cell: np.ndarray, n_cells: int) -> np.ndarray:
    """Stable order of small non-negative integers: sorting packed numbers beats ``argsort``."""
    bits = cell.size.bit_length()
    if n_cells.bit_length() + bits > 63:
        return np.argsort(cell, kind="stable")
    packed = (cell << bits) | np.arange(cell.size)
    packed.sort()
    return packed & ((1 << bits) - 1)


def _best_cut(cell, cw, cs, k, values, w_sum, s_sum, base):
    """Best split per node from running sums at the end of each (node, value), in that order."""
    nd = cell // values.size
    inside = nd[1:] == nd[:-1]
    # A split lies between two values of one node.
    at, ends = np.flatnonzero(inside), np.flatnonzero(~inside)
    if not at.size:
        return None
    before_w, before_s = np.zeros(k), np.zeros(k)
    before_w[nd[ends + 1]] = cw[ends]
    before_s[nd[ends + 1]] = cs[ends]
    nv = nd[at]
    wl = cw[at] - before_w[nv]
    sl = cs[at] - before_s[nv]
    gain = sl * sl / wl + (s_sum[nv] - sl) ** 2 / (w_sum[nv] - wl) - base[nv]
    # Largest gain per node, first value among equals.
    pick = _first_max(nv, gain)
    nv, at = nv[pick], at[pick]
    first = nv * values.size
    return nv, gain[pick], _midpoints(values[cell[at] - first], values[cell[at + 1] - first])


def _best_by_sorting(node, rank, w, wy, k, values, w_sum, s_sum, base):
    """Best split per node on one feature by sorting pairs by (node, value)."""
    cell = node * values.size + rank
    order = _cell_order(cell, k * values.size)
    cell = cell[order]
    last = np.flatnonzero(np.r_[cell[1:] != cell[:-1], True])
    return _best_cut(cell[last], np.cumsum(w[order])[last], np.cumsum(wy[order])[last],
                     k, values, w_sum, s_sum, base)


def _best_by_histogram(node, rank, w, wy, k, values, w_sum, s_sum, base):
    """Best split per node on a few-valued feature from per-(node, value) sums."""
    key = node * values.size + rank
    hw = np.bincount(key, weights=w)
    cell = np.flatnonzero(hw)
    return _best_cut(cell, np.cumsum(hw[cell]), np.cumsum(np.bincount(key, weights=wy)[cell]),
                     k, values, w_sum, s_sum, base)


def _telling_features(ranks: np.ndarray, values: list[np.ndarray]) -> list[int]:
    """Features that can win a split.

    If a feature only rises or only falls with an earlier one (as the quarter does with the month),
    each of its splits is also one of the earlier feature, which wins ties.
    """
    found = []
    for f, rank in enumerate(ranks):
        for e in found:
            image = np.zeros(values[e].size, dtype=np.int64)
            image[ranks[e]] = rank
            steps = np.diff(image)
            if np.array_equal(image[ranks[e]], rank) and ((steps >= 0).all() or (steps <= 0).all()):
                break
        else:
            if values[f].size > 1:
                found.append(f)
    return found


def _split_twos(local, sample, ranks, values, telling):
    """The split of each node that holds two distinct rows: the first feature in which they differ."""
    order = _cell_order(local, int(local.max()) + 1)
    one, other = sample[order[::2]], sample[order[1::2]]
    feature = np.full(one.size, -1, dtype=np.int64)
    threshold = np.zeros(one.size)
    for f in telling:
        a, b = ranks[f][one], ranks[f][other]
        new = np.flatnonzero((feature < 0) & (a != b))
        a, b = a[new], b[new]
        feature[new] = f
        threshold[new] = _midpoints(values[f][np.minimum(a, b)], values[f][np.maximum(a, b)])
    return local[order[::2]], feature, threshold


def fit_forest(x: np.ndarray, y: np.ndarray, n_trees: int = 100, seed: int = 42) -> RegressionForest:
    """Grow ``n_trees`` regression trees on bootstrap samples of (x, y)."""
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    n, n_features = x.shape
    if n == 0:
        raise ValueError("cannot fit a forest without training rows")
    rng = np.random.default_rng(seed)
    draws = rng.integers(0, n, size=(n_trees, n)) + n * np.arange(n_trees)[:, None]
    counts = np.bincount(draws.ravel(), minlength=n_trees * n)

    # Dense ranks per feature over its distinct values; (node, rank) orders values in nodes.
    ranks = np.empty((n_features, n), dtype=np.int64)
    values = []
    for f in range(n_features):
        uniq, ranks[f] = np.unique(x[:, f], return_inverse=True)
        values.append(uniq)
    telling = _telling_features(ranks, values)

    drawn = np.flatnonzero(counts)
    weight = counts[drawn].astype(np.float64)
    local, sample = np.divmod(drawn, n)       # node within its level, and training row
    wy = weight * y[sample]
    wyy = wy * y[sample]

    levels = []                               # feature, threshold, left, right, value of each level's nodes
    k, n_nodes = n_trees, n_trees             # roots are nodes 0 .. n_trees - 1
    while k:
        w_sum = np.bincount(local, weights=weight, minlength=k)
        s_sum = np.bincount(local, weights=wy, minlength=k)
        q_sum = np.bincount(local, weights=wyy, minlength=k)
        n_distinct = np.bincount(local, minlength=k)
        mean = s_sum / w_sum
        impure = q_sum / w_sum - mean * mean > _PURE_EPS
        best_feature = np.full(k, -1, dtype=np.int64)
        best_threshold = np.zeros(k)

        rows = np.flatnonzero((impure & (n_distinct == 2))[local])
        if rows.size:
            at, feats, thrs = _split_twos(local[rows], sample[rows], ranks, values, telling)
            best_feature[at], best_threshold[at] = feats, thrs

        larger = impure & (n_distinct > 2)
        nodes = np.flatnonzero(larger)
        if nodes.size:
            rows = np.flatnonzero(larger[local])
            p_local = (np.cumsum(larger) - 1)[local[rows]]
            p_sample, p_w, p_wy = sample[rows], weight[rows], wy[rows]
            sums = w_sum[nodes], s_sum[nodes], s_sum[nodes] * s_sum[nodes] / w_sum[nodes]
            best_gain = np.full(nodes.size, -np.inf)
            for f in telling:
                few = nodes.size * values[f].size <= HISTOGRAM_CELLS * rows.size
                found = (_best_by_histogram if few else _best_by_sorting)(
                    p_local, ranks[f][p_sample], p_w, p_wy, nodes.size, values[f], *sums)
                if found is None:
                    continue
                at, gain, thr = found
                better = gain > best_gain[at]
                at = at[better]
                best_gain[at] = gain[better]
                best_feature[nodes[at]] = f
                best_threshold[nodes[at]] = thr[better]

        # Children are numbered after all nodes so far; samples of other nodes leave the loop.
        split = best_feature >= 0
        child = 2 * (np.cumsum(split) - 1)
        left = np.where(split, n_nodes + child, -1)
        levels.append((best_feature, best_threshold, left, np.where(split, left + 1, -1), mean))
        k = 2 * int(np.count_nonzero(split))
        n_nodes += k
        keep = np.flatnonzero(split[local])
        local, sample, weight, wy, wyy = local[keep], sample[keep], weight[keep], wy[keep], wyy[keep]
        goes_right = x[sample, best_feature[local]] > best_threshold[local]
        local = child[local] + goes_right

    return RegressionForest(*map(np.concatenate, zip(*levels)), np.arange(n_trees))
