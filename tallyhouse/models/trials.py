"""Sampling of hyperparameter search trials from parameter ranges."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class ParamRange:
    """A linear or ``log`` range from ``low`` to ``high``, integer-valued if both bounds are."""

    low: int | float
    high: int | float
    log: bool = False

    def at(self, quantile: float) -> int | float:
        """Return the value at ``quantile``, which must be in [0, 1)."""
        is_integer = isinstance(self.low, int) and isinstance(self.high, int)
        low, high = self.low, self.high + is_integer
        value = (
            low * (high / low) ** quantile
            if self.log
            else low + (high - low) * quantile
        )
        return math.floor(value) if is_integer else round(value, 8)


def sample_trials(
    ranges: Mapping[str, ParamRange], num_trials: int, seed: int
) -> list[dict[str, int | float]]:
    """Generate ``num_trials`` parameter sets by Latin hypercube sampling.

    Each range is divided into equal strata and shuffled independently, so even a few trials vary
    every parameter, and no two parameters are correlated by construction.
    """
    rng = random.Random(seed)
    strata = {name: rng.sample(range(num_trials), num_trials) for name in ranges}
    return [
        {
            name: param_range.at((strata[name][trial] + 0.5) / num_trials)
            for name, param_range in ranges.items()
        }
        for trial in range(num_trials)
    ]
