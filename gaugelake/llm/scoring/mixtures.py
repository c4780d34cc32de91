"""Infer the languages of each text, and their proportions, from per-segment likelihoods.

Likelihood arrays have one row per segment and one column per language. ``bounds`` holds the
segment offsets of each text, and every text has at least one segment.
"""

from __future__ import annotations

import numpy as np

from gaugelake.llm.common import arrays

_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-3
# Even monolingual text contains names and noise, so no single segment may rule out a language.
_MIN_LIKELIHOOD = 1e-4


def infer_mixtures(
    log_likelihoods: np.ndarray, weights: np.ndarray, bounds: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language shares and the probability that its primary language is present.

    Uses greedy forward selection. Languages are ranked by fitting a mixture of all of them, then
    added in that order while the refitted mixture improves the log likelihood by more than
    ``penalty`` plus the Bayesian information criterion (BIC) penalty for one extra parameter.
    """
    relative = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    likelihoods = relative + _MIN_LIKELIHOOD
    monolingual_ll = arrays.segment_sums(np.log(likelihoods) * weights[:, None], bounds)
    text_indices = np.arange(len(monolingual_ll))
    n_languages = monolingual_ll.shape[1]
    min_gain = penalty + 0.5 * np.log(np.diff(bounds))

    shares = np.zeros_like(monolingual_ll)
    shares[text_indices, monolingual_ll.argmax(axis=1)] = 1
    best_ll = monolingual_ll.max(axis=1)
    # A perfect fit has log likelihood near 0, so skip texts already too close to it to gain enough.
    upper_bound = arrays.segment_sums(weights, bounds) * np.log1p(_MIN_LIKELIHOOD)
    active = text_indices[upper_bound - best_ll > min_gain]
    full_mixture = np.zeros_like(monolingual_ll)
    all_allowed = np.ones((len(active), n_languages), bool)
    active_segments = _select_texts(likelihoods, weights, bounds, active)
    full_mixture[active], _ = fit_proportions(*active_segments, all_allowed)
    for _ in range(n_languages - 1):
        selected = shares[active] > 0
        candidates = np.where(selected, -1, full_mixture[active]).argmax(axis=1)
        selected[np.arange(len(active)), candidates] = True
        new_shares, new_ll = fit_proportions(
            *_select_texts(likelihoods, weights, bounds, active), selected
        )
        improved = new_ll - best_ll[active] > min_gain[active]
        active = active[improved]
        shares[active], best_ll[active] = new_shares[improved], new_ll[improved]

    primary_ll = monolingual_ll[text_indices, shares.argmax(axis=1), None]
    log_ratios = np.where(shares > 0, -np.inf, monolingual_ll - primary_ll)
    return shares, np.exp(-np.logaddexp.reduce(log_ratios, axis=1, initial=0))


def fit_proportions(
    likelihoods: np.ndarray,
    weights: np.ndarray,
    bounds: np.ndarray,
    allowed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a mixture of each text's ``allowed`` languages by expectation-maximisation.

    Returns the proportions and their log likelihood. Convergence is checked per text, so a result
    does not depend on the other texts in the batch.
    """
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    active = np.arange(len(shares))
    for _ in range(_MAX_ITERATIONS):
        if not len(active):
            break
        posteriors, active_weights, active_bounds = _select_texts(
            likelihoods, weights, bounds, active
        )
        posteriors *= np.repeat(shares[active], np.diff(active_bounds), axis=0)
        posteriors *= (active_weights / np.einsum("ij->i", posteriors))[:, None]
        new_shares = arrays.segment_sums(posteriors, active_bounds)
        new_shares /= new_shares.sum(axis=1, keepdims=True)
        change = np.abs(new_shares - shares[active]).max(axis=1)
        shares[active] = new_shares
        active = active[change > _CONVERGENCE_TOLERANCE]
    marginals = np.einsum(
        "ij,ij->i", likelihoods, np.repeat(shares, np.diff(bounds), axis=0)
    )
    return shares, arrays.segment_sums(np.log(marginals) * weights, bounds)


def _select_texts(
    likelihoods: np.ndarray,
    weights: np.ndarray,
    bounds: np.ndarray,
    text_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = bounds[text_indices + 1] - bounds[text_indices]
    segments = arrays.concat_ranges(bounds[text_indices], lengths)
    return (
        likelihoods.take(segments, axis=0),
        weights[segments],
        arrays.lengths_to_offsets(lengths),
    )
