"""Random forests and gradient-boosted trees for large training sets, grown level-wise from per-task histograms.

The algorithms follow Spark ML's classifiers, but a binned game takes about 40 bytes instead of 4 bytes per team.
Every tree samples from the full training set. Sampling is determined by each game's key and all sums are exact,
so the fitted model is independent of row order and the number of tasks.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel

from moundcast.models.compact import Examples, FeatureLayout, sigmoid, unpack_inputs
from moundcast.models.draws import poisson
from moundcast.models.trees import (
    NUM_BINS,
    SampledBlock,
    Tree,
    build_all_histograms,
    build_selected_histograms,
    get_code_dtype,
    select_histograms,
)
from moundcast.operators.tasks import run_concurrently, map_batches, freeze_worker_gc
from moundcast.storage.scratch import release_checkpoint, shared_folder

# As in Spark ML, bin edges are computed from a sample. All games are then binned and used for training.
_BINNING_SAMPLE_SIZE = 10_000
_BATCHES_PER_BLOCK = 6
_MOST_ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 100_000
_RANDOM_BITS = 16

_TREES_PER_BATCH = 25
_ROUNDS_PER_CHECKPOINT = 25
_MAX_SUMS_TO_DRIVER = 128

# Reapplying the last one or two trees on each pass is faster than persisting all blocks in every round.
_ROUNDS_PER_STORE = 3

# Gradients are quantized to multiples of this so that their sums are exact in any order.
_GRADIENT_UNIT = 2.0**-20

# Blocks are read hundreds of times, and Spark would compress them at any other storage level.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


def _encode_features(
    edges: np.ndarray, kind: np.dtype, values: np.ndarray, teams: np.ndarray
) -> np.ndarray:
    bins = [
        (col_edges[:, None] < column).view(np.uint8).sum(axis=0, dtype=np.uint8)
        for col_edges, column in zip(edges, values)
    ]
    return np.array([*bins, *teams], kind)


class Ensemble(NamedTuple):
    """A tree ensemble whose weighted sum of predictions is a probability, or half the log odds if ``boosted``."""

    edges: np.ndarray
    weights: np.ndarray
    boosted: bool
    trees: list[Tree]

    @classmethod
    def from_arrays(cls, groups: list[list[np.ndarray]]) -> "Ensemble":
        return cls(*groups[0], [Tree(*group) for group in groups[1:]])

    def arrays(self) -> list[tuple]:
        return [self[:3], *self.trees]

    def chances(self, values: np.ndarray, teams: np.ndarray) -> np.ndarray:
        codes = _encode_features(self.edges, self.trees[0].low.dtype, values, teams)
        total = sum(
            tree.predict(codes, weight)
            for weight, tree in zip(self.weights, self.trees)
        )
        return sigmoid(2 * total) if self.boosted else total.clip(0, 1)


def _compute_bin_edges(examples: Examples) -> np.ndarray:
    """Compute approximate quantile bin edges for each numeric feature, at midpoints between adjacent values."""
    sample = (
        examples.rows.orderBy("key")
        .limit(_BINNING_SAMPLE_SIZE)
        .select("inputs")
        .toArrow()
    )
    edges = np.full((examples.layout.values, NUM_BINS - 1), np.inf)
    for col_edges, column in zip(
        edges, unpack_inputs(sample["inputs"].combine_chunks())[0]
    ):
        distinct, counts = np.unique(column, return_counts=True)
        split_indices = np.arange(len(distinct) - 1)
        if len(distinct) > NUM_BINS:
            split_indices = np.intersect1d(
                split_indices,
                counts.cumsum().searchsorted(
                    np.arange(1, NUM_BINS) * len(column) / NUM_BINS
                ),
            )
        col_edges[: len(split_indices)] = (
            distinct[split_indices] + distinct[split_indices + 1]
        ) / 2
    return edges


@contextmanager
def _cached_binned_blocks(
    examples: Examples, edges: np.ndarray, tasks: int
) -> Iterator[RDD]:
    """Yield all games as an RDD of (codes, keys, labels) blocks, cached on the executors during training."""
    code_dtype = get_code_dtype(examples.layout)
    num_columns = len(edges) + 2

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _encode_features(edges, code_dtype, *unpack_inputs(batch["inputs"]))
            labels = batch["label"].to_numpy() > 0
            arrays = {"codes": codes, "keys": batch["key"].to_numpy(), "labels": labels}
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def concat_batches(encoded: Iterable[tuple]) -> Iterator[tuple]:
        encoded = iter(encoded)
        while batches := list(islice(encoded, _BATCHES_PER_BLOCK)):
            codes, keys, labels = zip(*batches)
            codes = np.hstack(
                [
                    np.frombuffer(buffer, code_dtype).reshape(num_columns, -1)
                    for buffer in codes
                ]
            )
            yield codes, np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(
                b"".join(labels), np.int8
            )

    encoded_df = map_batches(
        examples.rows, encode_batches, "codes binary, keys binary, labels binary"
    )
    blocks = (
        encoded_df.repartition(tasks)
        .rdd.mapPartitions(concat_batches)
        .persist(_STORAGE_LEVEL)
    )
    try:
        blocks.count()
        yield blocks
    finally:
        blocks.unpersist()


def _draw_random_bits(keys: np.ndarray, seed: int, number: int) -> np.ndarray:
    """Generate ``_RANDOM_BITS`` random bits per game for tree ``number``, using multiply-shift hashing."""
    multiplier = np.random.default_rng([seed % 2**64, number]).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    return (keys * multiplier >> 64 - _RANDOM_BITS).view(np.int64)


def _sample_features(
    layout: FeatureLayout, count: int, seed: int, number: int, tree: Tree
) -> np.ndarray:
    """Return a mask of ``count`` randomly selected candidate features for each open node of tree ``number``."""
    uniforms = np.random.default_rng([seed % 2**64, number, tree.depth + 1]).random(
        (tree.open_nodes, sum(layout))
    )
    return uniforms <= np.sort(uniforms, axis=1)[:, count - 1 : count]


def _grow_tree_batch(
    blocks: RDD,
    layout: FeatureLayout,
    max_depth: int,
    fewest: float,
    seed: int,
    numbers: range,
) -> list[Tree]:
    """Grow a batch of forest trees. Each level's histograms are shuffled by tree, and executors choose the splits."""
    sample_features = partial(
        _sample_features, layout, math.ceil(math.sqrt(sum(layout))), seed
    )

    def bootstrap(
        task_blocks: list[tuple], poisson_table: np.ndarray, number: int, tree: Tree
    ) -> Iterator[SampledBlock]:
        # Pack the game and win counts into the two halves of a uint64 so one addition updates both.
        addends = (
            np.outer(np.arange(poisson_table[-1] + 1), [1, 0, 1, 1])
            .astype(np.uint32)
            .view(np.uint64)
        )
        in_bag_threshold = poisson_table.searchsorted(1)
        for codes, keys, labels in task_blocks:
            random_bits = _draw_random_bits(keys, seed, number)
            row_indices = np.flatnonzero(random_bits >= in_bag_threshold)
            nodes = tree.nodes_of(codes, row_indices)
            nodes -= tree.first_open
            addend_indices = 2 * poisson_table.take(
                random_bits.take(row_indices)
            ) + labels.take(row_indices)
            # Games in finalized leaves do not contribute to the histograms.
            finalized = np.flatnonzero(nodes < 0)
            nodes[finalized] = addend_indices[finalized] = 0
            yield codes, row_indices, nodes, addends.take(addend_indices)

    def aggregate_partition(
        active_trees: dict[int, Tree], partition: Iterable[tuple]
    ) -> Iterator[tuple[int, np.ndarray]]:
        freeze_worker_gc()
        task_blocks = list(partition)
        uniforms = (np.arange(2**_RANDOM_BITS) + 0.5) / 2**_RANDOM_BITS
        poisson_table = poisson(np.array([1]), uniforms[None])[0].astype(np.int8)
        for number, tree in active_trees.items():
            sampled_blocks = bootstrap(task_blocks, poisson_table, number, tree)
            counts = build_selected_histograms(
                layout, sample_features(number, tree), sampled_blocks, np.uint64
            ).view(np.uint32)
            yield number, counts.astype(np.min_scalar_type(int(counts.max())))

    def split_nodes(
        active_trees: dict[int, Tree], tree_histograms: tuple[int, np.ndarray]
    ) -> tuple[int, tuple]:
        number, counts = tree_histograms
        tree = active_trees[number]
        return number, tuple(
            tree.grown(
                layout,
                sample_features(number, tree),
                counts.astype(float).view(complex),
                fewest,
            )[0]
        )

    trees = dict.fromkeys(numbers, Tree.leaves(get_code_dtype(layout)))
    for _ in range(max_depth):
        if active_trees := {
            number: tree for number, tree in trees.items() if tree.open_nodes
        }:
            partial_sums = blocks.mapPartitions(
                partial(aggregate_partition, active_trees)
            )
            histograms = partial_sums.reduceByKey(
                partial(np.add, dtype=float),
                min(len(active_trees), blocks.getNumPartitions()),
            )
            trees |= {
                number: Tree(*tree)
                for number, tree in histograms.map(
                    partial(split_nodes, active_trees)
                ).collect()
            }
    return [tree.pruned() for tree in trees.values()]


def _get_tree_limits(max_depth: int, fewest: int) -> tuple[int, float]:
    """Return the number of passes and the minimum child size. A root-only tree still needs one pass for its mean."""
    return (max_depth, fewest) if max_depth else (1, math.inf)


def fit_forest(
    examples: Examples, trees: int, max_depth: int, fewest: int, seed: int
) -> Ensemble:
    """Fit a random forest using Gini impurity, Poisson bootstrapping and sqrt(feature count) candidates per node."""
    spark = examples.rows.sparkSession
    edges = _compute_bin_edges(examples)
    tree_batches = [
        range(trees)[start : start + _TREES_PER_BATCH]
        for start in range(0, trees, _TREES_PER_BATCH)
    ]
    # Every task shuffles full histograms, so use spare cores for more concurrent batches, not more tasks per batch.
    cores = spark.sparkContext.defaultParallelism
    tasks = max(
        math.ceil(examples.count / _MOST_ROWS_PER_TASK),
        math.ceil(cores / len(tree_batches)),
    )
    with _cached_binned_blocks(examples, edges, tasks) as blocks:
        grow_batch = partial(
            _grow_tree_batch,
            blocks,
            examples.layout,
            *_get_tree_limits(max_depth, fewest),
            seed,
        )
        fitted_batches = run_concurrently(
            spark, grow_batch, tree_batches, 2 * math.ceil(cores / tasks)
        )
    return Ensemble(
        edges,
        np.full(trees, 1 / trees),
        False,
        [tree for batch in fitted_batches for tree in batch],
    )


def truncate_forest(forest: Ensemble, max_depth: int) -> Ensemble:
    """Truncate a forest to ``max_depth``. This matches refitting, since splits do not depend on the depth limit."""
    return forest._replace(
        trees=[tree.cut(max_depth).pruned() for tree in forest.trees]
    )


def _compute_gradient_histograms(
    blocks: RDD,
    layout: FeatureLayout,
    row_share: float,
    seed: int,
    number: int,
    tree: Tree,
    wanted: np.ndarray,
) -> np.ndarray:
    """Compute histograms for the nodes in ``wanted``. The first tree fits -1/1 labels; later trees fit gradients."""
    slots = np.full(len(tree.child), -1, np.min_scalar_type(-len(wanted)))
    slots[wanted] = np.arange(len(wanted))

    def sample_block(block: tuple) -> SampledBlock:
        codes, keys, labels, margins = block
        nodes = slots.take(tree.nodes_of(codes))
        row_indices = np.flatnonzero(
            (nodes >= 0)
            & (
                _draw_random_bits(keys, seed, number)
                < math.ceil(row_share * 2**_RANDOM_BITS)
            )
        )
        targets = (4 if number else 2) * (
            labels.take(row_indices)
            - sigmoid(2.0 * margins.take(row_indices).astype(float))
        )
        addends = np.ones(len(row_indices), complex)
        addends.imag = _GRADIENT_UNIT * np.rint(targets / _GRADIENT_UNIT)
        return codes, row_indices, nodes.take(row_indices).astype(np.intp), addends

    def aggregate_partition(partition: Iterable[tuple]) -> list[np.ndarray]:
        freeze_worker_gc()
        return [build_all_histograms(layout, len(wanted), map(sample_block, partition))]

    partial_sums = blocks.mapPartitions(aggregate_partition)
    return (
        partial_sums.treeReduce(np.add)
        if blocks.getNumPartitions() > _MAX_SUMS_TO_DRIVER
        else partial_sums.reduce(np.add)
    )


def _grow_boosted_tree(
    blocks: RDD,
    layout: FeatureLayout,
    max_depth: int,
    row_share: float,
    feature_fraction: float,
    seed: int,
    number: int,
) -> Tree:
    """Grow one tree using histogram subtraction: aggregate the smaller child and derive its sibling from the parent."""
    compute_histograms = partial(
        _compute_gradient_histograms, blocks, layout, row_share, seed, number
    )
    tree, (num_levels, min_child_size) = Tree.leaves(
        get_code_dtype(layout)
    ), _get_tree_limits(max_depth, 1)
    histograms = compute_histograms(tree, np.array([0]))
    while True:
        feature_mask = _sample_features(
            layout, math.ceil(feature_fraction * sum(layout)), seed, number, tree
        )
        parents = np.arange(tree.first_open, len(tree.child))
        tree, child_sizes = tree.grown(
            layout,
            feature_mask,
            select_histograms(layout, feature_mask, histograms),
            min_child_size,
        )
        if tree.depth == num_levels or not tree.open_nodes:
            return tree
        smaller_children = 2 * np.arange(len(child_sizes)) + child_sizes.argmin(axis=1)
        histograms = histograms[tree.child[parents] != parents].repeat(2, axis=0)
        histograms[smaller_children] = compute_histograms(
            tree, tree.first_open + smaller_children
        )
        histograms[smaller_children ^ 1] -= histograms[smaller_children]


def _update_margins(tree: Tree, weight: float, block: tuple) -> tuple:
    codes, keys, labels, margins = block
    return (
        codes,
        keys,
        labels,
        (margins + tree.predict(codes, weight)).astype(margins.dtype),
    )


def fit_boosting(
    examples: Examples,
    rounds: int,
    max_depth: int,
    learning_rate: float,
    row_share: float,
    feature_fraction: float,
    seed: int,
) -> Ensemble:
    """Fit gradient-boosted regression trees with log loss. As in Spark ML, the first tree has weight 1."""
    spark = examples.rows.sparkSession
    edges = _compute_bin_edges(examples)
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(examples.count / _MIN_ROWS_PER_TASK),
    )
    tasks = parallelism * math.ceil(
        examples.count / (parallelism * _MOST_ROWS_PER_TASK)
    )
    weights = np.array([1.0, *[learning_rate] * (rounds - 1)])
    trees = []
    shared_folder(spark)
    with _cached_binned_blocks(
        examples, edges, tasks
    ) as cached_blocks, ExitStack() as checkpoint_cleanup:
        blocks = cached_blocks.map(
            lambda block: (*block, np.zeros(len(block[1]), np.float32))
        )
        try:
            for number, weight in enumerate(weights):
                if (
                    should_persist := number
                    % _ROUNDS_PER_CHECKPOINT
                    % _ROUNDS_PER_STORE
                    == 0
                ):
                    blocks.persist(_STORAGE_LEVEL)
                if should_checkpoint := number % _ROUNDS_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                trees.append(
                    _grow_boosted_tree(
                        blocks,
                        examples.layout,
                        max_depth,
                        row_share,
                        feature_fraction,
                        seed,
                        number,
                    )
                )
                if should_persist:
                    cached_blocks.unpersist()
                    cached_blocks = blocks
                if should_checkpoint:
                    checkpoint_cleanup.close()
                    checkpoint_cleanup.callback(release_checkpoint, spark, blocks.id())
                blocks = blocks.map(partial(_update_margins, trees[-1], weight))
        finally:
            cached_blocks.unpersist()
            blocks.unpersist()
    return Ensemble(edges, weights, True, trees)
