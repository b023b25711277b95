"""Tests for the vectorised boosted trees against a recursive reference implementation."""

from dataclasses import astuple, replace
from unittest.mock import Mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.models import trees
from pricetide.models.trees import BoostingSettings, TrainingSet, fit_ensembles


def make_random_sample(seed: int, n_rows: int, n_features: int) -> TrainingSet:
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 6, (n_rows, n_features)).astype(float)
    return TrainingSet(x, x[:, 0] * x[:, -1] + rng.normal(size=n_rows), seed)


def brute_force_tree_predictions(
    x: np.ndarray, y: np.ndarray, depth: int, min_leaf: int
) -> np.ndarray:
    """Fit a tree recursively by exhaustive split search and return its in-sample predictions."""
    splits = (
        [column <= threshold for column in x.T for threshold in np.unique(column)]
        if depth
        else []
    )
    splits = [left for left in splits if min_leaf <= left.sum() <= len(y) - min_leaf]
    predictions = np.full(len(y), y.mean())
    if splits:
        left = min(
            splits,
            key=lambda left: sum(y[mask].var() * mask.sum() for mask in (left, ~left)),
        )
        for mask in (left, ~left):
            predictions[mask] = brute_force_tree_predictions(
                x[mask], y[mask], depth - 1, min_leaf
            )
    return predictions


@settings(deadline=None, max_examples=60, database=None, derandomize=True)
@given(st.integers(0, 999), st.integers(1, 40), st.integers(0, 4), st.integers(1, 6))
def test_boosting_matches_reference_implementation(seed, n_rows, depth, min_leaf):
    sample = make_random_sample(seed, n_rows, 3)
    (model,) = fit_ensembles(
        [sample],
        BoostingSettings(4, depth, 0.3, min_leaf=min_leaf, sample_features=False),
    )
    expected_stages = [np.full(n_rows, sample.y.mean())]
    for _ in range(4):
        update = brute_force_tree_predictions(
            sample.x, sample.y - expected_stages[-1], depth, min_leaf
        )
        expected_stages.append(expected_stages[-1] + 0.3 * update)
    np.testing.assert_allclose(
        model.predict_in_stages(sample.x), expected_stages, atol=1e-9
    )


def test_batched_fit_matches_individual_fits():
    samples = [
        make_random_sample(1, 90, 5),
        make_random_sample(2, 12, 10),
        make_random_sample(3, 200, 4),
    ]
    params = BoostingSettings(30, 3, subsample=0.8, min_leaf=3)
    for sample, batched_model in zip(samples, fit_ensembles(samples, params)):
        np.testing.assert_equal(
            astuple(fit_ensembles([sample], params)[0]), astuple(batched_model)
        )


def test_gains_sum_to_squared_error_reduction():
    sample = make_random_sample(4, 80, 4)
    (model,) = fit_ensembles([sample], BoostingSettings(5, 3, learning_rate=1.0))
    sse_by_stage = ((sample.y - model.predict_in_stages(sample.x)) ** 2).sum(axis=1)
    np.testing.assert_allclose(model.gain.sum(axis=1), -np.diff(sse_by_stage))


def test_split_threshold_is_midpoint_of_adjacent_values():
    sample = TrainingSet(
        np.array([[1.0], [2.0], [8.0], [9.0]]), np.array([0.0, 0.0, 4.0, 4.0]), 0
    )
    (model,) = fit_ensembles([sample], BoostingSettings(1, 1, learning_rate=1.0))
    assert model.predict_in_stages(np.array([[4.9], [5.1]]))[-1].tolist() == [0, 4]


def test_no_split_when_subsample_is_too_small_for_two_leaves():
    params = BoostingSettings(20, 2, subsample=0.8, min_leaf=50)
    x = np.arange(125.0)[:, None]
    unsplit_model, split_model = fit_ensembles(
        [TrainingSet(x[:n], x[:n, 0], 0) for n in (124, 125)], params
    )
    assert not unsplit_model.gain.any() and split_model.gain[:, 0].all()


def test_folds_with_same_size_and_seed_share_random_draws(monkeypatch):
    sample = make_random_sample(5, 100, 4)
    rng_spy = Mock(wraps=np.random.default_rng)
    holdout_indices = np.array_split(np.arange(100), 5)
    folds = [
        TrainingSet(np.delete(sample.x, idx, 0), np.delete(sample.y, idx), 5)
        for idx in holdout_indices
    ]
    monkeypatch.setattr(np.random, "default_rng", rng_spy)
    fit_ensembles(folds, BoostingSettings(3, 2, subsample=0.8))
    assert rng_spy.call_count == 2


def test_small_training_sets_are_not_padded_to_largest_size(monkeypatch):
    samples = [make_random_sample(seed, 12, 4) for seed in range(400)] + [
        make_random_sample(0, 3000, 4)
    ]
    grower_spy = Mock(wraps=trees._TreeGrower)
    monkeypatch.setattr(trees, "_TreeGrower", grower_spy)
    fit_ensembles(samples, BoostingSettings(1, 2))
    padded_size = sum(call.args[0].size for call in grower_spy.call_args_list)
    assert padded_size < 3 * sum(sample.x.size for sample in samples)


def test_large_batch_matches_individual_fits_when_other_models_overflow():
    samples = [
        make_random_sample(seed, 10 + seed % 290, 4 + seed % 6) for seed in range(500)
    ]
    overflow_samples = [
        TrainingSet(sample.x, sample.y * 1e200, 0) for sample in samples[::3]
    ]
    params = BoostingSettings(4, 3, subsample=0.8, min_leaf=2)
    with np.errstate(over="ignore"):
        models = fit_ensembles(samples + overflow_samples, params)
    for sample, batched_model in list(zip(samples, models))[::5]:
        np.testing.assert_equal(
            astuple(fit_ensembles([sample], params)[0]), astuple(batched_model)
        )


def test_batched_fit_with_different_tree_counts_matches_individual_fits():
    samples = [make_random_sample(seed, 30 + 9 * seed, 3 + seed) for seed in range(4)]
    params = BoostingSettings(max_depth=2, subsample=0.8)
    tree_counts = [9, 2, 5, 9]
    for sample, n_trees, batched_model in zip(
        samples, tree_counts, fit_ensembles(samples, params, tree_counts)
    ):
        (individual_model,) = fit_ensembles(
            [sample], replace(params, n_estimators=n_trees)
        )
        np.testing.assert_equal(astuple(individual_model), astuple(batched_model))
