"""Tokenize texts word by word, caching token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tallyhouse.llm.batches import to_binary_array, flatten_bytes
from tallyhouse.sources.storage import Location

T = TypeVar("T")

TOKEN_ID = np.dtype("<u4")
WORD_CACHE_BYTES = 32 << 20

_vocabulary_cache: dict[tuple, object] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{(folder or os.environ['TOKENIZER_DIR']).rstrip('/')}/{name}"


class VocabularyFile(Generic[T]):
    """A vocabulary of a few megabytes, broadcast as raw bytes and parsed once per Python worker.

    A ``path`` with a URI scheme is read through Spark; any other is read locally on the driver.
    """

    def __init__(
        self, spark: SparkSession, path: str, parse: Callable[[bytes], T]
    ) -> None:
        content = (
            Location(spark, path).read_bytes()
            if ":/" in path
            else Path(path).read_bytes()
        )
        self._parse = parse
        self._key = (parse.__qualname__, hashlib.sha256(content).digest())
        self._content = spark.sparkContext.broadcast(content)

    def load(self) -> T:
        if self._key not in _vocabulary_cache:
            _vocabulary_cache.clear()
            _vocabulary_cache[self._key] = self._parse(self._content.value)
        return _vocabulary_cache[self._key]


class WordCache:
    """LFU cache of token ids by word, limited to ``capacity`` bytes. It never affects results.

    ``encode_words`` returns the concatenated token ids of its words and their offsets. Only cache
    misses are converted to Python objects.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
        capacity: int = WORD_CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int32)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, given a byte mask of word starts."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID),
            id_offsets[boundaries.searchsorted(offsets)] // TOKEN_ID.itemsize,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        # Look up cached words in the batch, so the hash table is built on the much smaller side.
        batch_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(batch_indices >= 0)
        self._uses[hit_indices] += 1
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[hit_indices]] = hit_indices
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        ids, offsets = self._encode_words(
            misses.to_numpy(zero_copy_only=False).tolist()
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays(
            [self._ids, to_binary_array(ids, offsets * TOKEN_ID.itemsize)]
        )
        self._uses = np.pad(self._uses, (0, len(misses)))
        encoded_words = self._ids.take(cache_indices)
        self._forget_least_used()
        return encoded_words

    def _forget_least_used(self) -> None:
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._capacity
        ):
            keep_indices = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) * 2 // 3
            ]
            self._words, self._ids = self._words.take(keep_indices), self._ids.take(
                keep_indices
            )
            # Decay hit counts so that the cache adapts when the corpus changes language.
            self._uses = self._uses[keep_indices] // 2


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Return each pair of adjacent bytes as an index into a flattened 256 x 256 table."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def with_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text in a batch."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
