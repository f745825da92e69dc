"""Histogram-based gradient boosting that produces the same trees as MLlib's ``GBTClassifier``.

MLlib scans every one-hot feature of every row at each tree level, and caches several objects per row and tree. Here
a categorical column is a single index, a row takes about 30 bytes, and only the smaller of two sibling nodes is
aggregated. Ties between splits go to the first one. The result is a standard ``GBTClassificationModel``.

Each pass also speculatively aggregates the deeper nodes predicted from estimated histograms, so a tree needs fewer
passes than it has levels. Final splits use only exact histograms; a wrong estimate just costs another pass.
"""

import json
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from payrisk.models.encoding import EncodedRows, repartition_for_training
from payrisk.models.histograms import (
    ROOT,
    BinnedRows,
    HistogramEstimator,
    Path,
    Tree,
    binned,
)
from payrisk.operators.small import create_local_df
from payrisk.sources.scratch import new_scratch_path

# As in MLlib, bin thresholds are quantiles of a sample of about this size.
THRESHOLD_SAMPLE_ROWS = 10_000

SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class Split(NamedTuple):
    """A split that sends values above ``threshold`` (bins ``first`` to ``last`` of ``column``) to the right child."""

    feature_no: int
    threshold: float
    column: int
    first: int
    last: int


@dataclass
class Node:
    """A tree node with its row count, sum of residuals, sum of squared residuals and optional split."""

    n_rows: float
    total: float
    squares: float = float("nan")
    split: Split | None = None
    gain: float = -1.0
    left_child: int = -1


class HistogramTask(NamedTuple):
    """A node to aggregate. Below the root, its larger sibling's histogram is derived by subtraction from the parent."""

    smaller: Path
    larger: Path | None = None
    parent: Path | None = None


class TreeGrower:
    """Grows regression trees on the current residuals."""

    def __init__(
        self,
        rows: BinnedRows,
        estimator: HistogramEstimator,
        splits: Sequence[Split],
        max_depth: int,
    ) -> None:
        self._rows = rows
        self._forecast = estimator
        self._candidates = splits
        self._max_depth = max_depth
        self._starts = np.cumsum([0, *rows.sizes])
        columns, first_bins, last_bins = (
            np.array([split[2:] for split in splits], int).reshape(-1, 3).T
        )
        self._firsts, self._lasts = (
            self._starts[columns] + first_bins,
            self._starts[columns] + last_bins,
        )

    def grow(self) -> list[Node]:
        """Rebuild the tree until it uses only exact histograms. Each pass finalises at least one more level."""
        histograms: dict[Path, np.ndarray] = {}
        nodes, pending = self._draft(histograms)
        while pending:
            for task, histogram in zip(
                pending, self._rows.totals([task.smaller for task in pending])
            ):
                histograms[task.smaller] = histogram
                if task.larger is not None:
                    histograms[task.larger] = histograms[task.parent] - histogram
            nodes, pending = self._draft(histograms)
        for path, totals in histograms.items():
            if len(path) + 1 < self._max_depth:
                self._forecast.note(path, totals)
        return nodes

    def _draft(
        self, histograms: Mapping[Path, np.ndarray]
    ) -> tuple[list[Node], list[HistogramTask]]:
        """Return a provisional tree, estimating missing histograms, and its pending tasks, parents first."""
        nodes = [Node(0, 0)]
        level = {0: ROOT}
        pending = [] if ROOT in histograms else [HistogramTask(ROOT)]
        while level:
            parents, level = level, {}
            for node_id, path in parents.items():
                node, totals = nodes[node_id], (
                    histograms[path]
                    if path in histograms
                    else self._forecast.totals(path)
                )
                if totals is None:
                    continue
                if path == ROOT:
                    node.n_rows, node.total = (
                        totals[:-1].reshape(2, -1)[:, : self._starts[1]].sum(1)
                    )
                if len(path) == self._max_depth or not (
                    children := self._split(node, totals)
                ):
                    continue
                node.left_child = len(nodes)
                nodes += children
                if len(path) + 1 < self._max_depth:
                    sides = (
                        [True, False]
                        if children[1].n_rows < children[0].n_rows
                        else [False, True]
                    )
                    child_paths = {
                        node.left_child + side: path | {(*node.split[2:], side)}
                        for side in sides
                    }
                    level |= child_paths
                    if any(
                        child_path not in histograms
                        for child_path in child_paths.values()
                    ):
                        pending.append(HistogramTask(*child_paths.values(), path))
        return nodes, pending

    def _split(self, node: Node, totals: np.ndarray) -> list[Node]:
        """Set the node's best split and return its children, or an empty list if no split has positive gain."""
        node.squares, column_histograms = totals[-1], np.hsplit(
            totals[:-1].reshape(2, -1), self._starts[1:-1]
        )
        inclusive_sums = np.hstack(
            [histogram.cumsum(1) for histogram in column_histograms]
        )
        exclusive_sums = inclusive_sums - np.hstack(column_histograms)
        right = inclusive_sums[:, self._lasts] - exclusive_sums[:, self._firsts]
        left = [[node.n_rows], [node.total]] - right
        mean_diffs = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(
            right[0], 1
        )
        gains = left[0] * right[0] * (mean_diffs / node.n_rows) ** 2
        if not gains.max(initial=0) > 0:
            return []
        best = gains.argmax()
        node.split, node.gain = self._candidates[best], gains[best]
        return [Node(*left[:, best]), Node(*right[:, best])]


def fit_trees(encoded: EncodedRows, gbt: GBTClassifier) -> GBTClassificationModel:
    """Fit boosted trees using the number of trees, depth, step size, bins and seed configured on ``gbt``."""
    sample = _sample_for_thresholds(encoded, gbt.getSeed())
    sample = sample.select(*encoded.numbers, *encoded.categories, "label").toArrow()
    thresholds, splits = _candidates(encoded, sample, gbt)
    # The first tree is fitted directly to the labels, so it has weight 1.
    weights = [1.0] + [gbt.getStepSize()] * (gbt.getMaxIter() - 1)
    rows, trees = BinnedRows(encoded, thresholds), []
    try:
        estimator = HistogramEstimator(
            binned(thresholds, sample), rows.sizes, encoded.n_rows
        )
        grower = TreeGrower(rows, estimator, splits, gbt.getMaxDepth())
        for weight in weights:
            nodes = grower.grow()
            tree = Tree(
                _extract_splits(nodes),
                np.array([node.total / node.n_rows * weight for node in nodes]),
            )
            rows.add(tree)
            estimator.add(tree)
            trees.append(nodes)
    finally:
        rows.release()
    return _to_mllib_model(
        encoded.rows.sparkSession, trees, weights, encoded.n_inputs, gbt
    )


def _candidates(
    encoded: EncodedRows, sample: pa.Table, gbt: GBTClassifier
) -> tuple[list[np.ndarray], list[Split]]:
    """Return the bin thresholds of each numeric column and all candidate splits, in feature vector order."""
    n_expected = min(THRESHOLD_SAMPLE_ROWS, encoded.n_rows)
    n_bins = min(gbt.getMaxBins(), encoded.n_rows)
    thresholds = [
        _compute_bin_thresholds(np.asarray(sample[name]), n_expected, n_bins)
        for name in encoded.numbers
    ]
    splits = [
        Split(i, t, i, n, len(cuts))
        for i, cuts in enumerate(thresholds)
        for n, t in enumerate(cuts.tolist(), 1)
    ]
    feature_offset = len(thresholds)
    for column, (name, size) in enumerate(encoded.categories.items(), len(thresholds)):
        counts = np.bincount(np.asarray(sample[name]))[:size]
        non_constant = np.flatnonzero((counts > 0) & (counts < n_expected)).tolist()
        splits += [
            Split(feature_offset + category, 0.5, column, category, category)
            for category in non_constant
        ]
        feature_offset += size
    return thresholds, splits


def _sample_for_thresholds(encoded: EncodedRows, seed: int) -> DataFrame:
    """Sample the same rows as MLlib does for this seed. Only the JVM's ``RDD.sample`` reproduces that sample."""
    if encoded.n_rows <= THRESHOLD_SAMPLE_ROWS:
        return encoded.rows
    spark = encoded.rows.sparkSession
    jdf = repartition_for_training(encoded.rows, encoded.n_rows)._jdf
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = jdf.javaRDD().sample(
        False, THRESHOLD_SAMPLE_ROWS / encoded.n_rows, sample_seed
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, jdf.schema()), spark
    )


def _compute_bin_thresholds(
    sample: np.ndarray, n_expected: int, n_bins: int
) -> np.ndarray:
    """Return midpoints that form roughly equal-frequency bins. A short sample is zero-padded to ``n_expected``."""
    nonzero = sample[sample != 0]
    values, counts = np.unique(
        np.pad(nonzero, (0, max(n_expected - len(nonzero), 0))), return_counts=True
    )
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_counts = np.cumsum(counts).tolist()
    thresholds = []
    if len(values) <= n_bins:
        return midpoints
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(thresholds) + 1) * n_expected / n_bins
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
    return np.array(thresholds)


def _extract_splits(nodes: Sequence[Node]) -> dict[int, tuple[int, int, int, int]]:
    return {
        node_id: (*node.split[2:], node.left_child)
        for node_id, node in enumerate(nodes)
        if node.split
    }


def _serialize_nodes(nodes: Sequence[Node]) -> Iterator[tuple]:
    """Yield MLlib node records. Max-depth leaves have no histogram, so their impurity (unused in scoring) is NaN."""
    for node_id, node in enumerate(nodes):
        mean = node.total / node.n_rows
        stats = [node.n_rows, node.total, node.squares]
        children = node.left_child, node.left_child + 1 if node.split else -1
        split = (
            (node.split.feature_no, [node.split.threshold], -1)
            if node.split
            else (-1, [], -1)
        )
        yield node_id, mean, node.squares / node.n_rows - mean**2, stats, int(
            node.n_rows
        ), node.gain, *children, split


def _to_mllib_model(
    spark: SparkSession,
    trees: list[list[Node]],
    weights: list[float],
    n_features: int,
    gbt: GBTClassifier,
) -> GBTClassificationModel:
    """Write the trees in MLlib's persistence format and load them back as a model."""

    def to_json(class_name: str, param_map: dict, **extra: int) -> str:
        provenance = {
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
            "uid": gbt.uid,
        }
        param_fields = {"paramMap": param_map, "defaultParamMap": {}}
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{class_name}",
                **provenance,
                **param_fields,
                **extra,
            }
        )

    params = {
        name: gbt.getOrDefault(name)
        for name in ("maxIter", "maxDepth", "stepSize", "seed", "impurity")
    }
    model_meta = to_json(
        "classification.GBTClassificationModel",
        params,
        numFeatures=n_features,
        numTrees=len(trees),
    )
    tree_meta = [
        (i, to_json("regression.DecisionTreeRegressionModel", {}), weight)
        for i, weight in enumerate(weights)
    ]
    nodes = [
        (i, node) for i, tree in enumerate(trees) for node in _serialize_nodes(tree)
    ]
    path = new_scratch_path(spark, "trees")
    create_local_df(spark, [(model_meta,)], "value string").write.text(
        f"{path}/metadata"
    )
    create_local_df(
        spark, tree_meta, "treeID int, metadata string, weights double"
    ).write.parquet(f"{path}/treesMetadata")
    create_local_df(spark, nodes, SAVED_NODE_SCHEMA).write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)
