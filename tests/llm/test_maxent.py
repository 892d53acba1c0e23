"""Check the optimized MaxEnt kernels against a naive per-token, per-feature reference implementation."""

import tracemalloc
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest

from txnrisk.llm.kernels import scatter
from txnrisk.llm.kernels.maxent import (
    MaxEnt,
    FeatureCounts,
    history_features,
    token_keys,
    tree_contexts,
)
from txnrisk.llm.kernels.words import GOLDEN_RATIO_64, mix


def untrained(keys: np.ndarray, num_classes: int) -> MaxEnt:
    token_counts = pd.Series(keys, name="token").value_counts().reset_index()
    groups = token_counts[::-1].groupby([token_counts["token"] % 256, "count"])
    sizes = groups.size().reset_index(name="size").to_numpy().T
    return MaxEnt.untrained(
        token_counts.assign(tie=groups.cumcount()).to_numpy().T,
        sizes,
        num_classes,
        5003,
    )


def reference_features(keys: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Compute the eight context feature hashes for each token in a single text."""
    features = []
    for symbols, lags in product((keys, cells + 1), ((1,), (1, 2), (2,), (3,))):
        hashes = np.full(len(keys), len(features) + 1, np.uint64)
        for lag in lags:
            hashes = mix(
                hashes * GOLDEN_RATIO_64
                + np.pad(symbols, (lag, 0))[: len(keys)].view(np.uint64)
            )
        features.append(hashes)
    return np.transpose(features)


def reference_probability(
    model: MaxEnt, hashes: np.ndarray, cell: int, leaf: int, totals: np.ndarray
) -> float:
    """Return a token's probability and add its observed and expected feature counts to ``totals`` in place."""
    (observed, expected), trees, probability = totals, model.trees, 1.0
    row, column = divmod(cell, len(model.masses))
    for salt, masses, target in (0, model.masses.sum(axis=1), row), (
        row + 1,
        model.masses[row],
        column,
    ):
        rows = (hashes + np.full(1, salt, np.uint64) * GOLDEN_RATIO_64 >> 32) * len(
            model.weights
        ) >> 32
        exp_logits = np.exp(
            (
                np.log(masses / masses.sum())
                + model.weights[rows].sum(axis=0, dtype=float)
            ).clip(-40, 40)
        )
        probability *= exp_logits[target] / exp_logits.sum()
        np.add.at(observed, (rows, target), 1)
        np.add.at(
            expected, rows, np.tile(exp_logits / exp_logits.sum(), (len(rows), 1))
        )
    roots = trees.bounds[trees.roots()]
    low, high = (
        (roots[roots <= leaf][-1], roots[roots > leaf][0]) if leaf >= 0 else (0, 0)
    )
    while high - low > 1:
        cum_mass_low, cum_mass_high = np.interp([low, high], trees.bounds, trees.masses)
        split = min(
            max(
                round(
                    np.interp(
                        (cum_mass_low + cum_mass_high) / 2, trees.masses, trees.bounds
                    )
                ),
                low + 1,
            ),
            high - 1,
        )
        right_prior = (cum_mass_high - np.interp(split, trees.bounds, trees.masses)) / (
            cum_mass_high - cum_mass_low
        )
        slots = (hashes[:4] ^ mix(np.full(1, split, np.uint64))) % (
            1 << 32
        ) * model.weights.size >> 32
        right_score = right_prior * np.exp(
            np.clip(2 * model.weights.ravel()[slots].sum(dtype=float), -40, 40)
        )
        probability *= (right_score if leaf >= split else 1 - right_prior) / (
            1 - right_prior + right_score
        )
        np.add.at(observed.ravel(), slots, leaf >= split)
        np.add.at(
            expected.ravel(), slots, right_score / (1 - right_prior + right_score)
        )
        low, high = (split, high) if leaf >= split else (low, split)
    return probability


@pytest.mark.parametrize(
    ("classes", "spread"), [(32, 0), (32, 0.2), (18, 6), (48, 0), (48, 0.2)]
)
def test_feature_counts_and_scores_match_reference(classes, spread):
    rng = np.random.default_rng(classes)
    word_id_lists = [
        rng.permutation(3000),
        rng.zipf(1.3, 1000),
        [7] * 1100,
        [],
        [1],
        [2, 3],
    ]
    keys, bounds = token_keys(
        [
            " ".join(f"w{word_id}" for word_id in word_ids).encode()
            for word_ids in word_id_lists
        ]
    )
    model = untrained(keys, classes)
    model.weights[:] = rng.normal(0, spread, model.weights.shape)
    vocab_indices, cells = model.locate(keys)
    hashes = np.concatenate(
        [
            reference_features(keys[start:end], cells[start:end])
            for start, end in pairwise(bounds)
        ]
    )
    totals = np.zeros((2, *model.weights.shape))
    reference_probs = [
        reference_probability(model, *token, totals)
        for token in zip(hashes, cells, model.leaves[vocab_indices])
    ]

    features = history_features(keys, cells, bounds)
    tree_tokens = model.in_trees(vocab_indices)
    feature_counts = FeatureCounts(model)
    paths = model.paths.take(vocab_indices[tree_tokens])
    contexts = tree_contexts(features, tree_tokens)
    feature_counts.add_cells(cells, features)
    feature_counts.add_paths(paths, contexts)
    observed, expected = feature_counts.finish()
    scores = model.log10_chances(cells, features) + np.log10(
        model.counts[vocab_indices] + 0.1
    )
    scores[tree_tokens] += model.log10_path_lifts(paths, contexts)
    assert paths.depths.any() and np.array_equal(observed, totals[0].ravel())
    assert np.allclose(expected, totals[1].ravel(), rtol=1e-4, atol=0)
    assert np.allclose(scores, np.log10(reference_probs), rtol=1e-6, atol=1e-5)


def test_scatter_add_handles_duplicate_indices_and_full_buffers(monkeypatch):
    monkeypatch.setattr(scatter, "_SLOTS_SORTED_TOGETHER", 5000)
    monkeypatch.setattr(scatter, "_RECENT_VALUES", 2000)
    rng = np.random.default_rng(0)
    expected = np.zeros((2, 900, 4))
    counter = scatter.SlotCounter(900, 4)
    accumulator = scatter.ScatterAccumulator(900, 4)
    for size, num_distinct in (2500, 900), (1, 900), (1025, 1), (3000, 7), (40, 900):
        rows = rng.integers(num_distinct, size=(3, size))
        columns = rng.integers(4, size=size)
        values = rng.integers(100, size=(size, 4)).astype(np.float32)
        counter.add_columns(rows, columns)
        accumulator.add_scattered_rows(rows, values)
        for row_indices in rows:
            np.add.at(expected[0], (row_indices, columns), 1)
            np.add.at(expected[1], row_indices, values)
    assert np.array_equal([counter.counts(), accumulator.sums()], expected)


def test_merged_rows_are_built_and_finalized_without_full_copies():
    word_ids = np.random.default_rng(0).integers(1000, size=100_000)
    keys, bounds = token_keys(
        [" ".join(f"w{word_id}" for word_id in word_ids).encode()]
    )
    model = untrained(keys, 32)
    _, cells = model.locate(keys)
    tracemalloc.start()
    try:
        merged_bytes = model.softmaxes.sources.shape[1] * model.weights[0].nbytes
        _, build_peak_bytes = tracemalloc.get_traced_memory()
        feature_counts = FeatureCounts(model)
        feature_counts.add_cells(cells, history_features(keys, cells, bounds))
        tracemalloc.clear_traces()
        feature_counts.finish()
        _, finish_peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        build_peak_bytes < 1.5 * merged_bytes and finish_peak_bytes < merged_bytes / 2
    )
