"""Deterministic hash buckets and pseudorandom numbers derived from a row's values.

Unlike ``rand()``, the results are stable across task retries and repartitioning.
"""

from __future__ import annotations

from tallyhouse.functions.sql import literal

DRAW_BITS = 53


def hash_bucket(num_buckets: int, *values: str) -> str:
    """Hash one or more values to a uniformly distributed bucket from 0 to ``num_buckets - 1``."""
    return f"int(pmod(xxhash64({', '.join(values)}), {num_buckets}))"


def uniform_draw(seed: int, *values: str) -> str:
    """Return a uniform value in [0, 1), independent of hash buckets and of other seeds."""
    hashed = f"xxhash64({literal(f'draw {seed}')}, {', '.join(values)})"
    return f"(shiftrightunsigned({hashed}, {64 - DRAW_BITS}) / {2**DRAW_BITS}D)"
