"""Text tokenization with the Hugging Face ``tokenizers`` library."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_python_strings,
    with_computed_columns,
)
from tallyhouse.llm.words import (
    TOKEN_ID,
    VocabularyFile,
    WordCache,
    byte_pairs,
    with_end_id,
)

SPACE = 0x20
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
WORDS_PER_CALL = 256
# Bit flags for where text can be split, relative to a byte pair.
CUT_BEFORE, CUT_BETWEEN = 1, 2

# Maps an Arrow column to a flat array of token ids and per-row offsets.
IdSource = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def with_token_ids(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Replace ``text_col`` with ``token_ids``, packed as little-endian unsigned 32-bit integers.

    No special tokens are added except ``end_id``. Null text is treated as empty, and texts are
    never truncated. Other columns and duplicate rows are preserved.
    """
    tokenize = text_tokenizer(docs.sparkSession, tokenizer_path, end_id)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = tokenize(texts)
        return [to_binary_array(ids, offsets * TOKEN_ID.itemsize)]

    return with_computed_columns(
        docs, text_col, encode_batch, "token_ids binary", keep_source=False
    )


def text_tokenizer(
    spark: SparkSession, tokenizer_path: str, end_id: int | None
) -> IdSource:
    """Return a function that tokenizes a batch of texts on the executors."""
    vocabulary = VocabularyFile(spark, tokenizer_path, TextEncoder)

    def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = vocabulary.load().encode(texts)
        return encoded if end_id is None else with_end_id(*encoded, end_id)

    return tokenize


def flat_ids(token_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a ``token_ids`` column into a flat array of ids and per-row offsets."""
    data, offsets = flatten_bytes(token_ids)
    if (offsets % TOKEN_ID.itemsize).any():
        raise ValueError("token_ids must hold whole 32-bit integers")
    return data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize


class TextEncoder:
    """Batch encoder that produces the same ids as the ``tokenizers`` library.

    Byte-level tokenizers split on whitespace and punctuation before applying merges. For these,
    results are cached per word and only cache misses are sent to the library, which is several
    times faster.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._memory = (
            WordCache(self._encode_words)
            if _splits_at_word_boundaries(config)
            else None
        )
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }

        self._is_visible = np.arange(256) > SPACE
        self._is_visible[
            [
                *UNICODE_SPACE_LEAD_BYTES,
                *(content[0] for content in added_tokens.values()),
            ]
        ] = False
        self._cuts = _build_split_table(self._is_visible, added_tokens.values())
        tokens_by_id = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.zeros(max(tokens_by_id) + 1, np.int64)
        self._token_bytes[list(tokens_by_id)] = list(map(len, tokens_by_id.values()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        if self._memory is None:
            return self._encode_whole(to_python_strings(texts))
        data, offsets = flatten_bytes(texts)
        split_flags = self._cuts.take(byte_pairs(data))
        # Ignore byte pairs that span the boundary between two texts.
        split_flags[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0
        is_word_start = np.zeros(len(data), bool)
        is_word_start[:-1] = split_flags & CUT_BEFORE
        is_word_start[1:] |= split_flags >= CUT_BETWEEN
        return self._memory.encode(data, offsets, is_word_start)

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so the library uses only the core allocated to this task.
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        offsets = sizes_to_offsets(list(map(len, ids)))
        return np.fromiter(chain.from_iterable(ids), TOKEN_ID, offsets[-1]), offsets

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words in batches and recover word offsets from token byte lengths.

        A word is safe to append to any other if it starts with a visible character (a newline is
        inserted as a separator), or with one space followed by a visible character. Any other word
        starts a new tokenizer call.
        """
        data, offsets = flatten_bytes(pa.array(words, pa.large_binary()))
        starts = offsets[:-1]
        second_bytes = np.where(
            np.diff(offsets) > 1, data.take(starts + 1, mode="clip"), 0
        )
        needs_newline = self._is_visible[data[starts]]
        can_append = (
            needs_newline | (data[starts] == SPACE) & self._is_visible[second_bytes]
        )
        can_append[::WORDS_PER_CALL] = False

        joined = np.insert(data, starts[needs_newline], ord("\n")).tobytes()
        offsets = offsets + sizes_to_offsets(needs_newline)
        batch_ranges = pairwise([*offsets[:-1][~can_append].tolist(), None])
        ids, _ = self._encode_whole(
            [joined[start:end].decode() for start, end in batch_ranges]
        )
        token_offsets = sizes_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        return np.delete(
            ids, token_offsets[:-1][needs_newline]
        ), token_offsets - sizes_to_offsets(needs_newline)


def _build_split_table(
    is_visible: np.ndarray, added_tokens: Iterable[bytes]
) -> np.ndarray:
    """Build a byte-pair lookup table of where a byte-level tokenizer splits in any context."""
    whitespace = list(string.whitespace.encode())
    punctuation = list(string.punctuation.encode())
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    table = np.zeros((256, 256), np.uint8)
    table[np.ix_(whitespace, np.flatnonzero(is_visible))] = CUT_BEFORE | CUT_BETWEEN
    table[SPACE] &= CUT_BEFORE
    table[np.ix_(alphanumeric, punctuation)] = CUT_BETWEEN
    for token in added_tokens:
        table[list(token[:-1]), list(token[1:])] = 0
    return table.ravel()


def _splits_at_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )
