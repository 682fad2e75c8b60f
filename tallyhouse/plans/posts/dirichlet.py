"""Expectations and divergences of Dirichlet distributions, one distribution per row."""

import math

import numpy as np

SERIES_SHIFT = 8


def dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute E[log(theta)] for theta ~ Dirichlet(alpha), for each row of ``alpha``."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=-1, keepdims=True))


def unnormalized_exp_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute ``exp(dirichlet_expectation(alpha))`` up to a per-row factor, at much lower cost.

    Evaluates exp(digamma) by its series at ``alpha + 6``, summing the recurrence terms in pairs.
    """
    y, product = alpha + 5.5, alpha * (alpha + 5)
    r = 1 / (y * y)
    tail = r * (
        1 / 24 - r * (37 / 5760 - r * (10313 / 2903040 - r * (5509121 / 1393459200)))
    )
    return (
        y
        * (1 + tail)
        * np.exp((6 - 2 * y) * (1 / product + 1 / (product + 4) + 1 / (product + 6)))
    )


def kl_divergences(alpha: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Compute the KL divergence of each row's Dirichlet distribution from the prior."""

    def log_beta(parameters: np.ndarray) -> np.ndarray:
        return _log_gamma(parameters).sum(axis=-1) - _log_gamma(parameters.sum(axis=-1))

    expectation_term = ((alpha - prior) * dirichlet_expectation(alpha)).sum(axis=1)
    return log_beta(prior) - log_beta(alpha) + expectation_term


def newton_step(prior: np.ndarray, mean_log_probs: np.ndarray) -> np.ndarray:
    """Compute the Newton step for fitting the expected logs of ``prior`` to ``mean_log_probs``."""
    gradient = mean_log_probs - dirichlet_expectation(prior)
    curvature = _trigamma(prior)
    offset = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    return (gradient - offset) / curvature


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma by its asymptotic series, shifting ``x`` up for accuracy."""
    correction = sum(1 / (x + i) for i in range(SERIES_SHIFT))
    r = 1 / (x + SERIES_SHIFT)
    return -np.log(r) - r / 2 - r**2 / 12 + r**4 / 120 - r**6 / 252 - correction


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Approximate trigamma by the derivative of the shifted digamma series."""
    correction = sum(1 / (x + i) ** 2 for i in range(SERIES_SHIFT))
    r = 1 / (x + SERIES_SHIFT)
    return r + r**2 / 2 + r**3 / 6 - r**5 / 30 + r**7 / 42 + correction


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma by Stirling's series, shifting ``x`` up for accuracy."""
    correction = sum(np.log(x + i) for i in range(SERIES_SHIFT))
    y = x + SERIES_SHIFT
    tail = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + math.log(2 * math.pi) / 2 + tail - correction
