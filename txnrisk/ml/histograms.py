"""Executor-side histogram aggregation over blocks of binned rows, for gradient boosting.

A block is four arrays: packed codes, labels, sampling hashes and margins. A tree is heap-indexed, with the root
at 1, and consists of the ``Binning.test`` of each split node and an array of leaf values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np

from txnrisk.ml.batches import register_pickle_by_value

# Fixed-point scale for errors. Integer sums are exact, so results do not depend on partitioning.
ERROR_SCALE = 2**29

# Blocks that fit in the CPU cache are transferred to a task faster than larger ones.
_BLOCK_ROWS = 16_000
# Deep nodes match few rows per block, so rows from several blocks are aggregated together.
_MEASURED_ROWS = 30_000


def as_blocks(
    code_type: np.dtype, pieces: Iterable[tuple[bytes, bytes, bytes]]
) -> Iterator[tuple]:
    """Decode batches of codes, labels and sampling hashes, and coalesce them into blocks with zero margins."""
    arrays = (
        (
            np.frombuffer(codes, code_type).reshape(-1, len(labels)),
            np.frombuffer(labels, np.int8),
            np.frombuffer(hashes, np.uint32),
            np.zeros(len(labels)),
        )
        for codes, labels, hashes in pieces
    )
    return _coalesce_blocks(arrays, _BLOCK_ROWS)


def advanced(trees: Sequence[tuple], block: tuple) -> tuple:
    """Return the block with the trees' predictions added to its margins."""
    codes, labels, hashes, margins = block
    return codes, labels, hashes, _compute_margins(trees, codes, margins)


def measure(
    fields: Sequence[tuple],
    trees: Sequence[tuple],
    tests: Mapping[int, tuple],
    nodes: Sequence[int],
    sampling: tuple[int, float],
    blocks: Iterable[tuple],
) -> np.ndarray:
    """Compute histograms of row counts and error sums by node, label and bin for ``nodes`` of the current tree.

    ``trees`` are those not yet applied to the blocks' margins. ``sampling`` holds an odd multiplier that rehashes
    the rows for this tree, and the fraction of rows to sample. All features' bins are concatenated on the last axis.
    """
    code_bits = {code: shift + bits for code, shift, bits, _ in fields}
    # Scatter-adds dominate the runtime. Packing a row's count and error into a complex number adds both at once.
    histograms = [
        np.zeros(2 * len(nodes) << bits, np.complex128) for bits in code_bits.values()
    ]
    for codes, labels, slots, margins in _coalesce_blocks(
        _iter_node_samples(tests, nodes, sampling, blocks), _MEASURED_ROWS
    ):
        slots, signed_margins = slots.astype(np.intp), _compute_margins(
            trees, codes, margins
        ) * (2 * labels - 1)
        row_stats = np.ones(len(labels), np.complex128)
        with np.errstate(over="ignore"):
            row_stats.imag = np.rint(ERROR_SCALE / (1 + np.exp(signed_margins)))
        offsets = {bits: slots << bits for bits in set(code_bits.values())}
        for histogram, bits, values in zip(histograms, code_bits.values(), codes):
            np.add.at(histogram, offsets[bits] + values, row_stats)
    feature_histograms = [
        np.einsum(
            "nlhbs->nlb",
            histograms[code].reshape(len(nodes), 2, -1, 1 << bits, 1 << shift),
        )[..., :bins]
        for code, shift, bits, bins in fields
    ]
    sums = np.concatenate(feature_histograms, axis=-1)
    return np.stack([sums.real, sums.imag], axis=1).astype(np.int64)


def _iter_node_samples(
    tests: Mapping[int, tuple],
    nodes: Sequence[int],
    sampling: tuple[int, float],
    blocks: Iterable[tuple],
) -> Iterator[tuple]:
    """Yield the codes, labels, histogram slots (one per node and label) and margins of sampled rows in ``nodes``."""
    ancestor_tests = {
        node >> shift: tests[node >> shift]
        for node in nodes
        for shift in range(1, node.bit_length())
    }
    node_slots = np.zeros(max(nodes) + 1, np.int8)
    node_slots[list(nodes)] = 2 * np.arange(len(nodes))
    multiplier = np.uint32(sampling[0])
    max_hash = np.uint32(sampling[1] * (2**32 - 1))
    for codes, labels, hashes, margins in blocks:
        leaves = _leaves(ancestor_tests, codes)
        in_nodes = reduce(np.logical_or, [leaves == node for node in nodes])
        rows = np.flatnonzero(in_nodes & (hashes * multiplier <= max_hash))
        labels = _take_last_axis(labels, rows)
        slots = (
            _take_last_axis(node_slots, _take_last_axis(leaves, rows))
            if ancestor_tests
            else 0
        )
        yield _take_last_axis(codes, rows), labels, slots + labels, _take_last_axis(
            margins, rows
        )


def _coalesce_blocks(blocks: Iterable[tuple], min_rows: int) -> Iterator[tuple]:
    """Merge consecutive blocks so that each has at least ``min_rows`` rows, except possibly the last."""
    buffer, num_rows = [], 0
    for block in blocks:
        buffer.append(block)
        num_rows += len(block[1])
        if num_rows >= min_rows:
            yield tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*buffer))
            buffer, num_rows = [], 0
    if num_rows:
        yield tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*buffer))


def _compute_margins(
    trees: Sequence[tuple], codes: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    for tests, leaf_values in trees:
        margins = margins + _take_last_axis(leaf_values, _leaves(tests, codes))
    return margins


def _take_last_axis(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values along the last axis. ``wrap`` is NumPy's fastest mode and has no effect on in-bounds indices."""
    return values.take(indices, axis=-1, mode="wrap")


def _leaves(tests: Mapping[int, tuple], codes: np.ndarray, node: int = 1) -> np.ndarray:
    """Return the index of the leaf that each row reaches from ``node``."""
    if node not in tests:
        return np.min_scalar_type(node).type(node)
    code, mask, limit = tests[node]
    left = _leaves(tests, codes, 2 * node)
    right = _leaves(tests, codes, 2 * node + 1)
    return left ^ (left ^ right) * (codes[code] & mask > limit).view(np.uint8)


register_pickle_by_value(__name__)
