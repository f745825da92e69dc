"""Training rows as cached blocks of bin indices, and the histograms used to choose tree splits."""

import gc
import math
import sys
from collections.abc import Collection, Iterator, Sequence
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Row

from payrisk.models.encoding import EncodedRows
from payrisk.sources.scratch import get_checkpoint_folder

# Pickle this module by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 2_000_000
BATCHES_PER_BLOCK = 8
# Columns share a joint histogram as long as the product of their bin counts stays within this limit.
MAX_JOINT_BINS = 4096
# Tasks apply recent trees on the fly. At these intervals, margins are re-cached or checkpointed to truncate lineage.
TREES_PER_CACHE = 4
TREES_PER_CHECKPOINT = 52
# A worker only exceeds this many GC-tracked objects after importing libraries.
MAX_COLLECTED_OBJECTS = 10_000
# Size limit for each cache of node sums from earlier trees. Eviction only costs recomputation time.
REMEMBERED_BYTES = 16 * 2**20

# Bin indices per column, labels as -1 or 1, and current margins.
Block = tuple[list[np.ndarray], np.ndarray, np.ndarray]
# The split conditions leading to a node, each as (column, first bin, last bin, whether rows are in that range).
Path = frozenset[tuple[int, int, int, bool]]
ROOT: Path = frozenset()


class Tree(NamedTuple):
    """A tree's splits (column, bin range routed right, left child) and the output value of each node."""

    splits: dict[int, tuple[int, int, int, int]]
    outputs: np.ndarray


class BinnedRows:
    """The binned training set, with margins from the trees added so far. Call ``release`` to unpersist it."""

    def __init__(self, encoded: EncodedRows, thresholds: Sequence[np.ndarray]) -> None:
        spark = encoded.rows.sparkSession
        n_rows = encoded.n_rows
        self.sizes = [len(edges) + 1 for edges in thresholds] + [
            size + 1 for size in encoded.categories.values()
        ]
        # Residuals are at most 4. Rounding them to multiples of this unit makes sums exact and order-independent.
        self._unit = 2.0 ** (n_rows.bit_length() + 2 - 53)
        parallelism = min(
            spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_TASK_ROWS)
        )
        dtypes = [np.min_scalar_type(size) for size in self.sizes] + [np.dtype(np.int8)]
        input_df = encoded.rows.select(*encoded.numbers, *encoded.categories, "label")
        batches = input_df.mapInArrow(
            partial(_to_bins, thresholds, dtypes), "bins array<binary>"
        )
        repartitioned = batches.repartition(
            max(parallelism, math.ceil(n_rows / MAX_TASK_ROWS))
        )
        get_checkpoint_folder(spark)
        self._cached: list[RDD] = []
        self._latest: list[tuple] = []
        self._counts: dict[Path, np.ndarray] = {}
        self._n_trees = 0
        self._cache(repartitioned.rdd.mapPartitions(partial(_to_blocks, dtypes)))

    def totals(self, nodes: Sequence[Path]) -> np.ndarray:
        """Return each node's row count per bin, residual sum per bin, and sum of squared residuals."""
        known = {node for node in nodes if node in self._counts}
        aggregate = partial(
            _compute_partition_histograms,
            self.sizes,
            self._latest,
            self._unit if self._n_trees else None,
            nodes,
            known=known,
        )
        histograms = self._cached[-1].mapPartitions(aggregate).reduce(np.add)
        # A path selects the same rows in every tree, so reuse its counts and only recompute the residual sums.
        counts = histograms[:, : sum(self.sizes)]
        for node, node_counts in zip(nodes, counts):
            node_counts[:] = self._counts.get(node, node_counts)
        for node, node_counts in zip(nodes, counts):
            _cache_node_sums(self._counts, node, node_counts.copy())
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return histograms

    def add(self, tree: Tree) -> None:
        self._latest, self._n_trees = [*self._latest, tuple(tree)], self._n_trees + 1
        if self._n_trees % TREES_PER_CACHE == 0:
            self._cache(self._cached[-1].map(partial(_update_margins, self._latest)))
            self._latest = []
            if self._n_trees % TREES_PER_CHECKPOINT == 0:
                self._cached[-1].checkpoint()

    def release(self) -> None:
        while self._cached:
            self._cached.pop().unpersist()

    def _cache(self, blocks: RDD) -> None:
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))


class HistogramEstimator:
    """Estimates histograms for nodes seen in earlier trees: the previous totals plus the change measured on a sample.

    ``sample`` holds the bin indices of each column, followed by the labels.
    """

    def __init__(
        self, sample: Sequence[np.ndarray], sizes: Sequence[int], n_rows: int
    ) -> None:
        *bins, labels = sample
        self._block: Block = bins, 2 * labels - 1, np.zeros(len(labels))
        self._cells = np.stack(bins, 1) + np.cumsum([0, *sizes[:-1]])
        self._n_cells = sum(sizes)
        self._scale, self._residuals = n_rows / len(labels), _residuals(
            *self._block[1:], None
        )
        self._offsets: dict[Path, np.ndarray] = {}
        self._sampled: dict[Path, np.ndarray] = {}

    def totals(self, node: Path) -> np.ndarray | None:
        return (
            self._offsets[node] + self._of_sample(node)
            if node in self._offsets
            else None
        )

    def note(self, node: Path, totals: np.ndarray) -> None:
        _cache_node_sums(self._offsets, node, totals - self._of_sample(node))

    def add(self, tree: Tree) -> None:
        self._block, self._sampled = _update_margins([tree], self._block), {}
        self._residuals = _residuals(*self._block[1:], sys.float_info.epsilon)

    def _of_sample(self, node: Path) -> np.ndarray:
        if node not in self._sampled:
            rows = _select_node_rows(node, self._block[0])
            residuals = np.repeat(
                self._scale * self._residuals[rows], self._cells.shape[1]
            )
            sums = np.bincount(self._cells[rows].ravel(), residuals, self._n_cells)
            self._sampled[node] = np.concatenate([np.zeros(self._n_cells), sums, [0]])
        return self._sampled[node]


def binned(thresholds: Sequence, rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    """Return the columns as arrays, converting the leading columns that have thresholds to bin indices."""
    columns = [np.asarray(column) for column in rows.columns]
    columns[: len(thresholds)] = [
        np.searchsorted(edges, column) for edges, column in zip(thresholds, columns)
    ]
    return columns


def _cache_node_sums(
    cache: dict[Path, np.ndarray], node: Path, sums: np.ndarray
) -> None:
    """Cache a node's sums, evicting the least recently written entries when over the size limit."""
    cache.pop(node, None)
    cache[node] = sums
    while len(cache) * sums.nbytes > REMEMBERED_BYTES:
        del cache[next(iter(cache))]


def _to_bins(
    thresholds: Sequence, dtypes: Sequence, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = binned(thresholds, batch)
        yield pa.record_batch(
            {
                "bins": [
                    [
                        column.astype(dtype).tobytes()
                        for column, dtype in zip(columns, dtypes)
                    ]
                ]
            }
        )


def _to_blocks(dtypes: Sequence, batches: Iterator[Row]) -> Iterator[Block]:
    while chunk := [row.bins for row in islice(batches, BATCHES_PER_BLOCK)]:
        *bins, labels = [
            np.frombuffer(b"".join(buffers), dtype)
            for buffers, dtype in zip(zip(*chunk), dtypes)
        ]
        yield bins, 2 * labels - 1, np.zeros(len(labels))


def _find_leaf_indices(
    splits: dict, bins: list[np.ndarray], node: int = 0
) -> np.ndarray:
    """Return the index of the leaf node that each row reaches."""
    if node not in splits:
        return np.min_scalar_type(2 * len(splits)).type(node)
    column, first, last, left_child = splits[node]
    goes_right = (bins[column] >= first) & (bins[column] <= last)
    left = _find_leaf_indices(splits, bins, left_child)
    right = _find_leaf_indices(splits, bins, left_child + 1)
    # Equivalent to ``np.where``, which is many times slower on byte arrays.
    return left ^ goes_right.view(np.uint8) * (left ^ right)


def _select_node_rows(node: Path, bins: list[np.ndarray]) -> np.ndarray | slice:
    if not node:
        return slice(None)
    masks = (
        ((bins[column] >= first) & (bins[column] <= last)) == in_range
        for column, first, last, in_range in node
    )
    return np.flatnonzero(reduce(np.logical_and, masks))


def _residuals(
    signs: np.ndarray, margins: np.ndarray, unit: float | None
) -> np.ndarray:
    """Return the negative loss gradient rounded to multiples of ``unit``, or the labels if ``unit`` is None."""
    signs = signs.astype(float)
    return (
        np.rint(4 / unit * signs / (1 + np.exp(2 * signs * margins))) * unit
        if unit
        else signs
    )


def _update_margins(trees: Sequence[tuple], block: Block) -> Block:
    bins, signs, margins = block
    margins = margins.copy()
    for splits, outputs in trees:
        margins += outputs.take(_find_leaf_indices(splits, bins), mode="clip")
    return bins, signs, margins


def _group_columns(sizes: Sequence[int]) -> list[list[int]]:
    groups = [[]]
    for column, size in enumerate(sizes):
        if (
            groups[-1]
            and size * math.prod(sizes[other] for other in groups[-1]) > MAX_JOINT_BINS
        ):
            groups.append([])
        groups[-1].append(column)
    return groups


def _freeze_gc() -> None:
    """Exclude library objects from the worker's post-task GC, where scanning them takes as long as a data pass."""
    if len(gc.get_objects()) > MAX_COLLECTED_OBJECTS:
        gc.collect()
        gc.freeze()


def _compute_partition_histograms(
    sizes: list[int],
    trees: list[tuple],
    unit: float | None,
    nodes: list[Path],
    blocks: Iterator[Block],
    known: Collection[Path] = (),
) -> Iterator[np.ndarray]:
    """Compute one partition's partial aggregate for ``BinnedRows.totals``, skipping row counts for ``known`` nodes."""
    _freeze_gc()
    groups = _group_columns(sizes)
    shapes = [[sizes[column] for column in group] for group in groups]
    joint_hists = [np.zeros((len(nodes), 2, math.prod(shape))) for shape in shapes]
    sum_sq = np.zeros((len(nodes), 1))
    for block in blocks:
        bins, signs, margins = _update_margins(trees, block)
        codes = []
        for first, *others in groups:
            codes.append(bins[first])
            for column in others:
                codes[-1] = codes[-1] * np.uint16(sizes[column]) + bins[column]
        for node_idx, node in enumerate(nodes):
            rows = _select_node_rows(node, bins)
            node_signs, node_margins, *node_codes = (
                arr.take(rows) if node else arr for arr in (signs, margins, *codes)
            )
            residuals = _residuals(node_signs, node_margins, unit)
            sum_sq[node_idx] += residuals @ residuals
            for code, hist in zip(node_codes, joint_hists):
                cells = code.astype(np.intp)
                if node not in known:
                    hist[node_idx, 0] += np.bincount(cells, None, hist.shape[2])
                hist[node_idx, 1] += np.bincount(cells, residuals, hist.shape[2])
    column_hists = [
        hist.reshape(len(nodes), 2, math.prod(shape[:axis]), size, -1).sum((2, 4))
        for hist, shape in zip(joint_hists, shapes)
        for axis, size in enumerate(shape)
    ]
    yield np.hstack([np.concatenate(column_hists, 2).reshape(len(nodes), -1), sum_sq])
