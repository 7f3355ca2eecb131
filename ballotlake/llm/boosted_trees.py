"""Gradient boosting of small trees for binary labels.

The examples stay in the tasks: for each level of a tree they are summed up by node, feature and interval,
and only these sums, whose number doesn't depend on that of the examples, reach the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Thresholds that a feature is tried with.
CUTS = 25

Tree = tuple[np.ndarray, np.ndarray, np.ndarray]


def _leaves(tree: Tree, x: np.ndarray, depth: int) -> np.ndarray:
    """The node of each row after ``depth`` steps, in the order of a heap."""
    node, rows = np.zeros(len(x), int), np.arange(len(x))
    for _ in range(depth):
        node = 2 * node + 1 + (x[rows, tree[0][node]] > tree[1][node])
    return node


class BoostedTrees:
    """Trees of a fixed depth; a node's two children follow it as in a heap."""

    def __init__(self, trees: list[Tree], depth: int):
        self._trees, self._depth = trees, depth

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 per row."""
        margin = np.zeros(len(x))
        for tree in self._trees:
            margin += tree[2][_leaves(tree, x, self._depth) - (2**self._depth - 1)]
        return 1 / (1 + np.exp(-margin))


def feature_rows(batch: pa.RecordBatch) -> np.ndarray:
    """The column ``x`` of a batch, lists of the same length, as a table."""
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _slopes(trees: dict[str, list[Tree]], growing: dict[str, Tree], cuts: dict[str, list[np.ndarray]], level: int, depth: int):
    """The sums of slope and weight of the loss by group, node of the level, feature and interval between cuts."""

    def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {g: np.zeros((2, len(c), 2**level * (CUTS + 1))) for g, c in cuts.items()}
        for batch in batches:
            groups = batch.column("group").to_numpy(zero_copy_only=False)
            every, labels = feature_rows(batch) if batch.num_rows else np.zeros((0, 1)), batch.column("y").to_numpy()
            for group in set(groups) & set(cuts):
                x, y = every[groups == group], labels[groups == group]
                p = BoostedTrees(trees[group], depth).predict(x)
                node = _leaves(growing[group], x, level) - (2**level - 1)
                for f, thresholds in enumerate(cuts[group]):
                    cell = node * (CUTS + 1) + np.searchsorted(thresholds, x[:, f])
                    for k, values in enumerate((y - p, p * (1 - p))):
                        sums[group][k, f] += np.bincount(cell, values, sums[group].shape[2])
        for group, (slope, weight) in sums.items():
            cell = np.flatnonzero(weight)
            yield pa.RecordBatch.from_arrays([pa.array([group] * len(cell), pa.string()), pa.array(cell), pa.array(slope.flat[cell]), pa.array(weight.flat[cell])],
                                             ["group", "cell", "slope", "weight"])

    return slopes


def fit_trees(examples: DataFrame, rounds: int = 40, depth: int = 3, rate: float = 0.3, ridge: float = 1.0) -> dict[str, BoostedTrees]:
    """Trees for each ``group`` of the stored ``examples``, which have features ``x`` (array of doubles) and a label ``y`` (0.0 or 1.0).

    All groups are fitted in the same passes, one for each level of a tree."""
    shares = [float(q) for q in np.linspace(0.02, 0.98, CUTS)]
    found = examples.select("group", F.posexplode("x").alias("f", "value")).groupBy("group", "f").agg(F.percentile_approx("value", shares, 1000).alias("cuts"))
    cuts: dict[str, list[np.ndarray]] = {}
    for row in sorted(found.collect()):
        cuts.setdefault(row["group"], []).append(np.unique(row["cuts"]))
    trees: dict[str, list[Tree]] = {g: [] for g in cuts}
    inner = 2**depth - 1
    for _ in range(rounds if cuts else 0):
        growing = {g: (np.zeros(inner, int), np.full(inner, np.inf), np.zeros(inner + 1)) for g in cuts}
        for level in range(depth):
            summed = examples.mapInArrow(_slopes(trees, growing, cuts, level, depth), "group string, cell long, slope double, weight double")
            sums = {g: np.zeros((2, len(c) * 2**level * (CUTS + 1))) for g, c in cuts.items()}
            for group, cell, slope, weight in summed.groupBy("group", "cell").agg(F.sum("slope"), F.sum("weight")).collect():
                # Sums differ in their last digits with the order of the tasks.
                sums[group][:, cell] = round(slope, 7), round(weight, 7)
            for group, (feature, cut, values) in growing.items():
                for n, (g, h) in enumerate(sums[group].reshape(2, len(cuts[group]), 2**level, CUTS + 1).transpose(2, 0, 1, 3)):
                    node, (all_g, all_h) = 2**level - 1 + n, (g[0].sum(), h[0].sum())
                    right_g, right_h = (s[:, ::-1].cumsum(axis=1)[:, -2::-1] for s in (g, h))
                    gain = right_g**2 / (right_h + ridge) + (all_g - right_g) ** 2 / (all_h - right_h + ridge) - all_g**2 / (all_h + ridge)
                    f, k = np.unravel_index(gain.round(6).argmax(), gain.shape)
                    split = gain[f, k] > 1e-6
                    if split:
                        feature[node], cut[node] = f, cuts[group][f][k]
                    if level == depth - 1:
                        over = (right_g[f, k], right_h[f, k]) if split else (0.0, 0.0)
                        values[2 * n : 2 * n + 2] = rate * (all_g - over[0]) / (all_h - over[1] + ridge), rate * over[0] / (over[1] + ridge)
        for group, tree in growing.items():
            trees[group].append(tree)
    return {g: BoostedTrees(t, depth) for g, t in trees.items()}
