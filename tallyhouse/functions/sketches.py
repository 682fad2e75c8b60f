"""MinHash signatures: compact sketches for estimating set similarity."""

from __future__ import annotations

SIGNATURE_SIZE = 64


def minhash_signature(element: str, num_hashes: int = SIGNATURE_SIZE) -> str:
    """Aggregate a group's non-null elements into their minimum hash under each hash function.

    ``min`` supports map-side aggregation and ignores duplicates, so no deduplication is needed.
    """
    min_hashes = (
        f"min(if({element} IS NULL, NULL, xxhash64({seed}, {element})))"
        for seed in range(num_hashes)
    )
    return f"array({', '.join(min_hashes)})"


def minhash_similarity(left: str, right: str, num_hashes: int = SIGNATURE_SIZE) -> str:
    """Estimate Jaccard similarity as the fraction of positions where two signatures match."""
    return f"(size(filter(zip_with({left}, {right}, (a, b) -> a = b), same -> same)) / {num_hashes})"
