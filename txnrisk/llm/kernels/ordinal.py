"""Ordinal regression on sparse word features, using the cumulative-link model of McCullagh (1980).

A text's latent score is the sum of its feature weights, and ``P(grade > k) = sigmoid(score - cutpoints[k])``.
All grades share the weights; only the ordered cutpoints differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from txnrisk.llm.kernels.ragged import sizes_to_offsets, distinct, parent_indices
from txnrisk.llm.kernels.words import TokenizedTexts
from txnrisk.ml.batches import register_pickle_by_value

_STEM_BYTES = 6
_STEPS = 600


def text_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, 48-bit feature hash) pairs, sorted by feature. Features are words and stems."""
    words = TokenizedTexts.normalized(texts)
    hashes = np.stack([words.hashes(), words.beginnings(_STEM_BYTES)]).view(np.int64)
    pairs = distinct((hashes << 16 | parent_indices(words.bounds)).ravel())
    return pairs & 0xFFFF, pairs >> 16


def to_sparse_rows(
    texts: Sequence[bytes], vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text's features as CSR column indices and row offsets. ``vocabulary`` must be sorted ascending."""
    text_ids, features = text_features(texts)
    indices = np.searchsorted(vocabulary, features)
    in_vocabulary = np.append(vocabulary, np.iinfo(np.int64).max)[indices] == features
    entries = np.sort(text_ids[in_vocabulary] << 32 | indices[in_vocabulary])
    return entries.astype(np.int32), np.searchsorted(
        entries >> 32, np.arange(len(texts) + 1)
    )


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model with one weight per ``vocabulary`` feature and a cutpoint between adjacent ``grades``."""

    vocabulary: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    cuts: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per grade."""
        indices, offsets = to_sparse_rows(texts, self.vocabulary)
        scores = np.bincount(parent_indices(offsets), self.weights[indices], len(texts))
        return np.diff(_sigmoid(_pad_cutpoints(self.cuts) - scores[:, None]))


class Examples(NamedTuple):
    """Training texts in ``to_sparse_rows`` format, each with its grade and occurrence count."""

    vocabulary: np.ndarray
    places: np.ndarray
    bounds: np.ndarray
    grades: np.ndarray
    counts: np.ndarray


def grade_by_term_count(
    examples: Examples, terms: np.ndarray, num_levels: int
) -> Examples:
    """Keep only the features in ``terms``, and bin toxic texts into grades by quantiles of their term count."""
    is_term = np.isin(examples.vocabulary, terms)[examples.places]
    is_toxic = examples.grades > 0
    if not is_toxic.any():
        return examples
    offsets = sizes_to_offsets(is_term)[examples.bounds]
    term_counts = np.diff(offsets)
    quantiles = np.arange(1, num_levels) / num_levels
    bin_edges = np.quantile(
        term_counts[is_toxic],
        quantiles,
        weights=examples.counts[is_toxic],
        method="inverted_cdf",
    )
    grades = is_toxic * (1 + np.searchsorted(bin_edges, term_counts))
    return examples._replace(
        places=examples.places[is_term], bounds=offsets, grades=grades
    )


def fit_ordinal(examples: Examples, l1: float) -> OrdinalModel:
    """Maximise the L1-penalised likelihood with projected Adam.

    Weights are constrained to be non-negative, so padding a text with harmless words cannot lower its grade.
    """
    vocabulary, indices, offsets, labels, counts = examples
    grades, levels = np.unique(labels, return_inverse=True)
    vocab_size = len(vocabulary)
    row_ids = parent_indices(offsets)
    if len(grades) < 2:
        return OrdinalModel(
            vocabulary,
            np.zeros(vocab_size),
            grades if len(grades) else np.zeros(1),
            np.zeros(0),
        )

    def get_cutpoints(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[vocab_size], *np.exp(params[vocab_size + 1 :])])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        scores = np.bincount(row_ids, params[indices], len(labels))
        cutpoints = _pad_cutpoints(get_cutpoints(params))
        lower_cdf = _sigmoid(cutpoints[levels] - scores)
        upper_cdf = _sigmoid(cutpoints[levels + 1] - scores)
        scale = counts / np.maximum(upper_cdf - lower_cdf, 1e-12)
        cutpoint_grad = np.bincount(levels, scale * lower_cdf * (1 - lower_cdf))[1:]
        cutpoint_grad -= np.bincount(levels, scale * upper_cdf * (1 - upper_cdf))[:-1]
        gap_grad = np.cumsum(cutpoint_grad[::-1])[::-1] * [
            1,
            *np.exp(params[vocab_size + 1 :]),
        ]
        return np.concatenate(
            [
                np.bincount(
                    indices, (counts * (1 - lower_cdf - upper_cdf))[row_ids], vocab_size
                )
                + l1,
                gap_grad,
            ]
        )

    # The parameters are the weights, the first cutpoint and the log gaps, which keeps the cutpoints ordered.
    empirical_cdf = np.cumsum(np.bincount(levels, counts))[:-1] / counts.sum()
    log_odds = np.log(empirical_cdf / (1 - empirical_cdf))
    params = np.concatenate(
        [np.zeros(vocab_size), log_odds[:1], np.log(np.diff(log_odds))]
    )
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1)
        )
        params -= 0.3 * (1 - step / _STEPS) * direction
        params[:vocab_size] = np.maximum(params[:vocab_size], 0)
    is_nonzero = params[:vocab_size] > 0
    return OrdinalModel(
        vocabulary[is_nonzero],
        params[:vocab_size][is_nonzero],
        grades,
        get_cutpoints(params),
    )


def _pad_cutpoints(cutpoints: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], cutpoints, [np.inf]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


register_pickle_by_value(__name__)
