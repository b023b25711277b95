"""Squared-error gradient boosting (Friedman, 2001 and 2002) on per-product daily data.

Spark ML runs several cluster-wide jobs per tree, which suits one large model but not a
model per product. A product has one row per day, so its trees are grown inside a task.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise

import numpy as np

MIN_GAIN = 1e-12

# Batches are large enough to amortize numpy call overhead and small enough to fit in the CPU cache.
ROWS_PER_BATCH = 60_000
MODELS_PER_BATCH = 300
# Padding with this many feature values costs about as much as an extra batch or node group.
PADDING_PER_BATCH = 35_000
PADDING_PER_PART = 16_000
# With at least this many columns, row-by-row addition is faster than numpy's cumsum.
MANY_COLUMNS = 400


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``sample_features`` limits each split to sqrt(n) of the n features."""

    n_estimators: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    subsample: float = 1.0
    min_leaf: int = 1
    sample_features: bool = True


@dataclass(frozen=True)
class TrainingSet:
    """The feature matrix ``x``, targets ``y`` (one per row) and random seed for one model."""

    x: np.ndarray
    y: np.ndarray
    seed: int


@dataclass(frozen=True)
class Ensemble:
    """Complete binary trees, one per row; node i has the children 2i + 1 and 2i + 2.

    A node that does not split has an infinite threshold and so sends every row to the left.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    leaf: np.ndarray

    def predict_in_stages(self, x: np.ndarray) -> np.ndarray:
        """Return staged predictions: row t uses the first t trees, and row 0 is the base value."""
        n_trees, n_splits = self.feature.shape
        columns = np.ascontiguousarray(x.T, dtype=float)
        node = np.zeros((n_trees, len(x)), dtype=np.min_scalar_type(2 * n_splits))
        for level in range(n_splits.bit_length()):
            goes_right = np.zeros(node.shape, dtype=bool)
            for split in range(2**level - 1, 2 ** (level + 1) - 1):
                values = columns.take(self.feature[:, split], axis=0)
                goes_right |= (node == split) & (
                    values > self.threshold[:, split, None]
                )
            node = 2 * node + 1 + goes_right
        leaf_values = self.leaf.take(
            np.arange(n_trees)[:, None] * (n_splits + 1) - n_splits + node
        )
        return _cumulative_sum(np.vstack([np.full(len(x), self.base), leaf_values]))


def fit_ensembles(
    datasets: Sequence[TrainingSet],
    settings: BoostingSettings,
    tree_counts: Sequence[int] | None = None,
) -> list[Ensemble]:
    """Fit one model per dataset; ``tree_counts`` optionally sets the number of trees for each.

    Datasets of similar shape are padded to the same size and trained in one vectorized batch.
    Each model is independent of the others in its batch.
    """
    counts = np.full(
        len(datasets), settings.n_estimators if tree_counts is None else tree_counts
    )
    shapes = np.array(
        [(len(d.y), _features_per_split(d.x.shape[1], settings)) for d in datasets]
    )
    residuals = [dataset.y - dataset.y.mean() for dataset in datasets]
    tree_chunks = [[] for _ in datasets]
    for start_round, end_round in pairwise([0, *np.unique(counts).tolist()]):
        for batch in _split_into_batches(np.flatnonzero(counts >= end_round), shapes):
            residual_datasets = [replace(datasets[i], y=residuals[i]) for i in batch]
            results = _add_trees(
                residual_datasets,
                replace(settings, n_estimators=end_round),
                start_round,
            )
            for i, (padded_residuals, *tree_arrays) in zip(batch, results):
                residuals[i] = padded_residuals[: len(residuals[i])]
                tree_chunks[i].append(tree_arrays)
    return [
        Ensemble(dataset.y.mean(), *map(np.concatenate, zip(*chunks)))
        for dataset, chunks in zip(datasets, tree_chunks)
    ]


def _split_into_batches(indices: np.ndarray, shapes: np.ndarray) -> list[np.ndarray]:
    """Recursively batch datasets by row count and features per split until padding overhead is low."""

    def padded_size(groups: list[np.ndarray]) -> int:
        return sum(
            len(group) * shapes[group].max(axis=0, initial=0).prod() for group in groups
        )

    is_large = shapes[indices] > shapes[indices].mean(axis=0)
    halves = min(
        ([indices[mask], indices[~mask]] for mask in is_large.T), key=padded_size
    )
    if padded_size([indices]) - padded_size(halves) > PADDING_PER_BATCH:
        return [batch for half in halves for batch in _split_into_batches(half, shapes)]
    row_counts = shapes[indices, 0]
    max_batch_size = min(MODELS_PER_BATCH, math.ceil(ROWS_PER_BATCH / row_counts.max()))
    return np.array_split(
        indices[row_counts.argsort(kind="stable")],
        math.ceil(len(indices) / max_batch_size),
    )


def _add_trees(
    datasets: Sequence[TrainingSet], settings: BoostingSettings, start_round: int
) -> Iterator[tuple]:
    """Resume boosting at ``start_round``, given datasets whose targets are the current residuals.

    Yields each model's updated, padded residuals followed by the arrays of its new trees.
    """
    n_trees = settings.n_estimators - start_round
    n_models = len(datasets)
    n_splits = 2**settings.max_depth - 1
    max_rows, max_features = np.max([dataset.x.shape for dataset in datasets], axis=0)
    x = np.full((n_models, max_features, max_rows), np.inf)
    residuals = np.zeros((max_rows, n_models))
    bag_masks = np.zeros((n_trees, n_models, max_rows), dtype=bool)
    candidate_slots = range(_features_per_split(max_features, settings))
    candidates = np.zeros(
        (n_trees, n_models, n_splits, len(candidate_slots)),
        dtype=np.min_scalar_type(max_features),
    )
    # Cache the random draws: a product's folds share a seed, so most draws are identical.
    draw_rows = cache(_subsample_rows)
    draw_features = cache(_subsample_features)
    for model, dataset in enumerate(datasets):
        n_rows, n_features = dataset.x.shape
        x[model, :n_features, :n_rows] = dataset.x.T
        residuals[:n_rows, model] = dataset.y
        bag_masks[:, model, :n_rows] = draw_rows(dataset.seed, n_rows, settings)[
            start_round:
        ]
        is_constant = tuple((dataset.x == dataset.x[0]).all(axis=0))
        model_candidates = draw_features(dataset.seed, is_constant, settings)[
            start_round:
        ]
        candidates[:, model] = model_candidates.take(
            candidate_slots, axis=-1, mode="wrap"
        )

    grower = _TreeGrower(x, residuals, settings)
    trees = [
        grower.grow(in_bag.T.copy(), node_candidates)
        for in_bag, node_candidates in zip(bag_masks, candidates)
    ]
    return zip(residuals.T, *(np.stack(arrays, axis=1) for arrays in zip(*trees)))


def _features_per_split(width: int, settings: BoostingSettings) -> int:
    return math.isqrt(width) if settings.sample_features else width


def _subsample_rows(seed: int, size: int, settings: BoostingSettings) -> np.ndarray:
    """Return a mask of the in-bag rows for each tree."""
    in_bag = np.arange(size) < max(int(settings.subsample * size), 1)
    if in_bag.all():
        return np.broadcast_to(in_bag, (settings.n_estimators, size))
    (rng,) = np.random.default_rng(seed).spawn(1)
    # Numpy shuffles whole machine words faster than single bytes.
    bag_masks = np.tile(in_bag.astype(np.intp), (settings.n_estimators, 1))
    return rng.permuted(bag_masks, axis=1, out=bag_masks).astype(bool)


def _subsample_features(
    seed: int, is_constant: tuple[bool, ...], settings: BoostingSettings
) -> np.ndarray:
    """Sample the candidate features for each node of each tree.

    Each level has its own random generator, so a node's draw does not depend on how many
    trees or levels follow. Constant features are drawn last.
    """
    n_trees = settings.n_estimators
    n_features = len(is_constant)
    _, *level_rngs = np.random.default_rng(seed).spawn(1 + settings.max_depth)
    sort_keys = [
        rng.random((n_trees, 2**level, n_features))
        for level, rng in enumerate(level_rngs)
    ]
    shuffled = (
        np.hstack([np.empty((n_trees, 0, n_features)), *sort_keys]) + is_constant
    ).argsort()
    return shuffled[..., : _features_per_split(n_features, settings)].astype(
        np.min_scalar_type(n_features)
    )


class _TreeGrower:
    """Grows successive trees for a batch of models from features of shape (model, feature, row).

    Residuals and other per-row values have shape (row, model), so sums over rows are vectorized
    across models. A column is one feature of one model. Each column is presorted, and ``order``
    lists its rows as flat indices into the residuals.
    """

    def __init__(
        self, x: np.ndarray, residuals: np.ndarray, settings: BoostingSettings
    ):
        n_models, self.width, n_rows = x.shape
        self.x = x.reshape(-1, n_rows)
        self.residuals = residuals
        self.settings = settings
        order = self.x.argsort(kind="stable")
        self.sorted_x = np.take_along_axis(self.x, order, axis=-1)
        order = order * n_models + np.arange(n_models).repeat(self.width)[:, None]
        self.order = order.astype(np.min_scalar_type(residuals.size))
        self.count_type = np.min_scalar_type(n_rows)
        is_higher = self.sorted_x > np.roll(self.sorted_x, 1, axis=-1)
        self.rank = is_higher.cumsum(axis=-1, dtype=self.count_type)
        self.leaves = 2**settings.max_depth
        bin_dtype = np.min_scalar_type(n_models * self.leaves)
        self.first_cell = (np.arange(n_models) * self.leaves).astype(bin_dtype)

    def grow(
        self, in_bag: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree per model and update the residuals in place.

        Returns the features, thresholds, gains and leaf values. Nodes are numbered within their level.
        """
        n_rows, n_models = in_bag.shape
        feature = np.zeros((n_models, self.leaves - 1), dtype=np.intp)
        threshold = np.full(feature.shape, np.inf)
        gain = np.zeros(feature.shape)
        bag_residuals = self.residuals * in_bag
        node = np.zeros(in_bag.shape, dtype=np.min_scalar_type(self.leaves))
        size = self._count(in_bag)[:, None]
        is_active = True
        for level in range(self.settings.max_depth):
            n_nodes = 2**level
            splittable = model, node_idx = (
                is_active & (size >= 2 * self.settings.min_leaf)
            ).nonzero()
            child = node + node
            child_size = np.zeros((n_models, n_nodes, 2), dtype=np.intp)
            if len(model):
                mean = self._means(
                    bag_residuals, self._cells(node) if level else None, size
                )
                split = (model, node_idx + (n_nodes - 1))
                labels = (node + 1) * in_bag.view(np.uint8)
                best = self._split(
                    model,
                    candidates[split],
                    labels,
                    node_idx + 1,
                    size[splittable],
                    mean[splittable],
                )
                feature[split], threshold[split], gain[split] = (
                    best_feature,
                    best_threshold,
                    _,
                ) = best
                above_threshold = np.zeros((n_nodes, n_models, n_rows), dtype=bool)
                above_threshold[node_idx, model] = (
                    self.x.take(model * self.width + best_feature, 0)
                    > best_threshold[:, None]
                )
                for parent in np.bincount(node_idx).nonzero()[0].tolist():
                    goes_right = above_threshold[parent].T.copy() & (node == parent)
                    child += goes_right.view(np.uint8)
                    child_size[:, parent, 1] = self._count(goes_right & in_bag)
            child_size[..., 0] = size - child_size[..., 1]
            node = child
            size = child_size.reshape(n_models, -1)
            is_active = (gain[:, n_nodes - 1 : 2 * n_nodes - 1] > 0).repeat(2, axis=1)
        bins = self._cells(node) if self.settings.max_depth else None
        leaf = self.settings.learning_rate * self._means(bag_residuals, bins, size)
        self.residuals -= leaf.T if bins is None else _take_padded(leaf, bins)
        return feature, threshold, gain, leaf

    def _split(
        self, model, candidates, labels, label, size, mean
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best split feature, threshold and gain (squared-error reduction).

        A node is described by its model index, candidate features, the ``label`` that identifies
        its rows in ``labels``, its row count and its mean residual.
        """
        n_rows = len(labels)
        n_candidates = candidates.shape[1]
        column = model[:, None] * self.width + candidates
        order = self.order.take(column, axis=0)
        member_indices = np.flatnonzero(
            _take_padded(labels, order) == label.astype(labels.dtype)[:, None, None]
        )
        residuals = _take_padded(
            self.residuals, _take_padded(order, member_indices), spare=n_rows
        )
        ranks = _take_padded(
            self.rank.take(column, axis=0), member_indices, spare=n_rows + 1
        )
        can_split = ranks[:-1] < ranks[1:]
        sizes = size.repeat(n_candidates)
        offsets = (sizes.cumsum() - sizes).reshape(-1, n_candidates)

        last_left = np.empty(len(model), dtype=np.intp)
        score = np.empty(len(model))
        for group in _partition_nodes_by_size(size * n_candidates):
            last_left[group], score[group] = _find_best_splits(
                residuals,
                can_split,
                offsets[group],
                size[group],
                mean[group],
                self.settings.min_leaf,
            )
        best_candidate, boundary_rows = np.divmod(
            _take_padded(member_indices, last_left + [[0], [1]]), n_rows
        )
        lower, upper = self.sorted_x[column.take(best_candidate[0]), boundary_rows]
        gain = score * size
        has_gain = gain > MIN_GAIN
        return (
            candidates.take(best_candidate[0]),
            np.where(has_gain, (lower + upper) / 2, np.inf),
            gain * has_gain,
        )

    def _cells(self, node: np.ndarray) -> np.ndarray:
        """Map each row to its (model, node) bin index so that one bincount covers all models."""
        return (self.first_cell + node).astype(np.intp)

    def _means(
        self, bag_residuals: np.ndarray, bins: np.ndarray | None, size: np.ndarray
    ) -> np.ndarray:
        """Return the mean residual of each node in a level, or of the roots if ``bins`` is None."""
        n_models, n_nodes = size.shape
        if bins is None:
            sums = _sum_in_order(bag_residuals)
        else:
            sums = np.bincount(
                bins.ravel(), bag_residuals.ravel(), n_models * self.leaves
            )
        return sums.reshape(n_models, -1)[:, :n_nodes] / np.maximum(size, 1)

    def _count(self, masks: np.ndarray) -> np.ndarray:
        return masks.view(np.uint8).sum(axis=0, dtype=self.count_type).astype(np.intp)


def _partition_nodes_by_size(size: np.ndarray) -> list[np.ndarray | slice]:
    """Group small and large nodes separately if the padding saved outweighs the extra overhead."""
    sorted_sizes = np.sort(size)
    padding_saved = (sorted_sizes[-1] - sorted_sizes) * np.arange(1, len(size) + 1)
    cutoff_idx = padding_saved.argmax()
    if padding_saved[cutoff_idx] <= PADDING_PER_PART:
        return [slice(None)]
    return [size <= sorted_sizes[cutoff_idx], size > sorted_sizes[cutoff_idx]]


def _find_best_splits(
    residuals, can_split, offsets, size, mean, min_leaf
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the last row left of each node's best split, and that split's score.

    Starting at ``offsets[node, n]``, ``residuals`` holds the node's residuals sorted by its nth
    candidate feature, and ``can_split`` flags whether the next row has a higher feature value.
    Only splits that leave at least ``min_leaf`` rows on both sides are scored.
    """
    min_size = max(min_leaf, 1)
    max_left_size = max(size.max() - min_size, min_size)
    windows = _take_windows(residuals, offsets.ravel(), max_left_size)
    centred = np.subtract(windows.T, mean.repeat(offsets.shape[1]), order="C")
    centred[min_size - 1] = _sum_in_order(centred[:min_size])
    scores = np.square(_cumulative_sum(centred[min_size - 1 :]).T, order="C").reshape(
        *offsets.shape, -1
    )

    left_size = np.arange(min_size, max_left_size + 1, dtype=float)
    right_size = size.astype(float)[:, None, None] - left_size
    # A small node's window extends into other nodes' rows. Those positions must score zero.
    with np.errstate(divide="ignore", invalid="ignore"):
        scores /= left_size * right_size
        scores *= _take_windows(can_split, offsets + (min_size - 1), len(left_size)) & (
            right_size >= min_size
        )
    np.fmax(scores, 0, out=scores)
    best_candidate, split_idx = np.divmod(
        scores.reshape(len(size), -1).argmax(axis=-1), len(left_size)
    )
    node = np.arange(len(size))
    return (
        offsets[node, best_candidate] + (min_size - 1) + split_idx,
        scores[node, best_candidate, split_idx],
    )


def _sum_in_order(values: np.ndarray) -> np.ndarray:
    """Sum each column sequentially, avoiding the pairwise summation numpy uses for a single column."""
    return values.sum(axis=0) if values.shape[1] > 1 else values.cumsum(axis=0)[-1]


def _cumulative_sum(values: np.ndarray) -> np.ndarray:
    """Compute the cumulative sum of each column in place."""
    if values.shape[1] >= MANY_COLUMNS:
        for prev_row, row in pairwise(values):
            np.add(prev_row, row, row)
    else:
        # View column pairs as complex numbers to sum two columns for the cost of one.
        n_unpaired = values.shape[1] % 2
        for columns in values[:, :n_unpaired], values[:, n_unpaired:].view(complex):
            columns.cumsum(axis=0, out=columns)
    return values


def _take_windows(values: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the ``length`` consecutive values starting at each offset."""
    shape = len(values) - length + 1, length
    return np.ndarray(shape, values.dtype, values, strides=values.strides * 2)[offsets]


def _take_padded(values: np.ndarray, indices: np.ndarray, spare: int = 0) -> np.ndarray:
    """Take values at flat indices and append ``spare`` zeros. Out-of-bounds indices wrap around."""
    if not spare:
        return values.take(indices, mode="wrap")
    padded = np.empty(len(indices) + spare, values.dtype)
    values.take(indices, mode="wrap", out=padded[:-spare])
    padded[-spare:] = 0
    return padded
