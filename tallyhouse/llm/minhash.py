"""Shingling and MinHash signatures using one-permutation hashing with optimal densification.

See Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal Densification
for Fast and Accurate Minwise Hashing" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import sizes_to_offsets, run_starts

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    becomes a single shingle. Null or blank text yields an empty set.
    """
    word_hashes, offsets = _word_hashes(texts)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(word_hashes, (0, width)), width
    )
    shingles = _hash_rows(windows)
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            text_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(text_shingles[run_starts(text_shingles)])
        else:
            sets.append(_hash_rows(word_hashes[None, start:end])[: end - start])
    return sets


def signatures(sets: Sequence[np.ndarray], n_bins: int) -> np.ndarray:
    """Return an ``n_bins`` signature per non-empty set. Match rates estimate Jaccard similarity.

    The shingle hash serves as the single permutation. Its range is split into equal bins, each
    keeping its minimum hash. An empty bin probes other bins in a bin-specific order shared by all
    sets, and copies the first one that was non-empty before densification.
    """
    lower_bounds = np.arange(n_bins, dtype=np.uint64) * np.uint64((2**64 - 1) // n_bins)
    min_hashes = np.zeros((len(sets), n_bins), np.uint64)
    bin_offsets = np.zeros((len(sets), n_bins + 1), np.int64)
    for row, hashes in enumerate(sets):
        bin_offsets[row, :-1], bin_offsets[row, -1] = hashes.searchsorted(
            lower_bounds
        ), len(hashes)
        min_hashes[row] = hashes.take(bin_offsets[row, :-1], mode="clip")
    is_filled = np.diff(bin_offsets) > 0
    rows, empty_bins = np.nonzero(~is_filled)
    for attempt in count(1):
        if not len(rows):
            return min_hashes
        probe_bins = (
            _mix(lower_bounds + np.uint64(attempt)) % np.uint64(n_bins)
        ).astype(np.int64)[empty_bins]
        found = is_filled[rows, probe_bins]
        min_hashes[rows[found], empty_bins[found]] = min_hashes[
            rows[found], probe_bins[found]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]


def band_keys(sets: Sequence[np.ndarray], bands: int, rows_per_band: int) -> np.ndarray:
    """Return one LSH bucket key per signature band for each non-empty set."""
    banded = signatures(sets, bands * rows_per_band).reshape(
        len(sets), bands, rows_per_band
    )
    return _mix(_hash_rows(banded) + np.arange(bands, dtype=np.uint64)).view(np.int64)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the hashes common to two sorted sets."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokenized = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.large_string()).fill_null(""))
    )
    words = tokenized.flatten().cast(pa.large_binary())
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Leading or trailing whitespace produces an empty token.
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        hashes[encoded.indices.to_numpy()[non_empty]],
        sizes_to_offsets(non_empty)[tokenized.offsets.to_numpy()],
    )


def _hash_rows(values: np.ndarray) -> np.ndarray:
    """Combine each sequence of hashes along the last axis into a single hash."""
    state = np.zeros(values.shape[:-1], np.uint64)
    for position in range(values.shape[-1]):
        state ^= state >> np.uint64(29)
        state *= _GOLDEN_GAMMA
        state += values[..., position]
    return _mix(state)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
