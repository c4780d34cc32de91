"""Noisy-OR model that learns clause feature weights from document-level labels.

A clause's toxicity probability is the sigmoid of its summed feature weights. A document is toxic if
any of its clauses is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Probability that a document is toxic even though none of its clauses match.
LEAK = 0.01
_TRAINING_STEPS = 400
_INITIAL_LEARNING_RATE = 0.3
_MOMENTUM, _MEMORY = 0.8, 0.95


@dataclass(frozen=True)
class Examples:
    """Labelled documents as sparse feature counts.

    Feature ``features[i]`` occurs ``uses[i]`` times in clause ``clauses[i]``. Document
    ``documents[c]`` contains ``times[c]`` clauses with the same features as clause ``c``.
    """

    features: np.ndarray
    uses: np.ndarray
    clauses: np.ndarray
    documents: np.ndarray
    times: np.ndarray
    labels: np.ndarray


def document_scores(
    log_odds: np.ndarray,
    doc_indices: np.ndarray,
    n_docs: int,
    clause_counts: np.ndarray | int = 1,
) -> np.ndarray:
    """Return the toxicity probability of each of ``n_docs`` documents from its clauses' log odds."""
    hazards = np.bincount(
        doc_indices, clause_counts * np.logaddexp(0, log_odds), n_docs
    )
    return 1 - (1 - LEAK) * np.exp(-hazards)


def fit(
    examples: Examples, prior: np.ndarray, sparse_mask: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Fit maximum a posteriori (MAP) weights by gradient ascent with an adaptive step size.

    Weights have a unit-variance normal prior with mean ``prior``. Those in ``sparse_mask`` are
    instead L1-regularized by ``l1_penalty`` and constrained to be non-negative, so they stay at
    zero unless they explain something the other features do not.
    """
    weights = prior.copy()
    first_moment, second_moment = np.zeros((2, len(prior)))
    for step in range(_TRAINING_STEPS):
        gradient = _gradient(examples, weights) - np.where(
            sparse_mask, l1_penalty, weights - prior
        )
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
        second_moment = _MEMORY * second_moment + (1 - _MEMORY) * gradient**2
        weights += (
            _INITIAL_LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / np.sqrt(second_moment + 1e-12)
        )
        weights[sparse_mask] = np.maximum(weights[sparse_mask], 0)
    return weights


def _gradient(examples: Examples, weights: np.ndarray) -> np.ndarray:
    weighted_counts = weights[examples.features] * examples.uses
    log_odds = np.bincount(examples.clauses, weighted_counts, len(examples.times))
    scores = document_scores(
        log_odds, examples.documents, len(examples.labels), examples.times
    )
    hazard_grad = examples.labels / scores - 1
    log_odds_grad = (
        hazard_grad[examples.documents]
        * examples.times
        * np.exp(-np.logaddexp(0, -log_odds))
    )
    return np.bincount(
        examples.features, log_odds_grad[examples.clauses] * examples.uses, len(weights)
    )
