"""Select among increasingly strict settings while controlling the false rejection rate.

Implements "Learn then Test" (Angelopoulos et al., 2021) with exact binomial tests.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import takewhile

import numpy as np

_BISECTION_STEPS = 50


def binomial_cdf(failures: int, trials: int, rate: float) -> float:
    """Return the exact probability of at most ``failures`` in ``trials``, for ``0 < rate < 1``."""
    counts = np.arange(failures + 1)
    log_coefficients = np.r_[0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    log_pmf = (
        log_coefficients
        + counts * math.log(rate)
        + (trials - counts) * math.log1p(-rate)
    )
    return min(math.exp(np.logaddexp.reduce(log_pmf)), 1.0)


def clopper_pearson_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson bound: the largest rate not rejected at level ``alpha``."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        if binomial_cdf(failures, trials, middle) > alpha:
            low = middle
        else:
            high = middle
    return high


def min_sample_size(max_rate: float, alpha: float) -> int:
    """Return the minimum number of failure-free trials needed to certify a rate below ``max_rate``."""
    return math.ceil(math.log(alpha) / math.log1p(-max_rate))


def count_certified_settings(
    failures: Sequence[int], trials: int, max_rate: float, alpha: float
) -> int:
    """Count the settings certified to stay below ``max_rate``, starting from the most lenient.

    Fixed-sequence testing stops at the first failed test and needs no multiple-testing correction:
    the probability that any certified setting exceeds the rate is at most ``alpha``.
    """
    certified = takewhile(
        lambda n: binomial_cdf(n, trials, max_rate) <= alpha, failures
    )
    return sum(1 for _ in certified)
