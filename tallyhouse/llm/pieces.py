"""SentencePiece encoding and decoding for BPE models with byte fallback."""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from operator import concat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import (
    Columns,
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

# SentencePiece's whitespace marker. This module converts it to a plain space internally.
SPACE_MARK = "\u2581"
# Private-use character that appears in no piece. Delimits words when verifying against the library.
_SEPARATOR = "\U0010fffd"
# Sentinel bytes that never occur in UTF-8. The first represents a control piece during decoding.
_CONTROL, _INVALID = b"\xff", b"\xfe"
_REPLACE_INVALID = {0xDC00 + byte: "\ufffd" for byte in range(0x80, 0xFF)} | {
    0xDCFF: None
}
WORDS_PER_CHECK = 16


class LibraryMismatchError(ValueError):
    """Raised when a result differs from sentencepiece's, e.g. for an unsupported model type."""


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    add_end: bool = True,
    with_decoded: bool = False,
    check_every_text: bool = False,
    text: str = "text",
) -> DataFrame:
    """Replace ``text`` with ``piece_ids``, matching sentencepiece's output without sampling.

    ``with_decoded`` also adds the ``decoded`` column of ``decode_pieces`` in the same pass.

    Each Arrow batch is verified against the library: every word on a cache miss, plus one full
    text. ``check_every_text`` verifies all texts, which roughly doubles the cost. A mismatch fails
    the job with ``LibraryMismatchError``.

    Null text is treated as empty and yields only the EOS id. Texts are never truncated. Pairs with
    equal scores merge leftmost first. Other columns and duplicate rows are preserved, and no
    shuffle is needed.
    """
    vocabulary = VocabularyFile(docs.sparkSession, model_path, PieceModel)

    def encode_batch(texts: pa.Array) -> Columns:
        model = vocabulary.load()
        ids, offsets = model.encode(to_python_strings(texts), check_every_text)
        if add_end:
            ids, offsets = with_end_id(ids, offsets, model.end_id)
        id_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.view(np.int32)
        )
        return (
            [id_lists, model.decode(id_lists, check_every_text)]
            if with_decoded
            else [id_lists]
        )

    schema = "piece_ids array<int>" + ", decoded string" * with_decoded
    return with_computed_columns(docs, text, encode_batch, schema, keep_source=False)


def decode_pieces(
    rows: DataFrame,
    model_path: str,
    check_every_text: bool = False,
    ids: str = "piece_ids",
) -> DataFrame:
    """Decode piece ids into a ``decoded`` column, verified as in ``encode_pieces``.

    Control pieces and null ids are skipped, and a null or empty list decodes to an empty string.
    Each byte piece that is not part of a valid UTF-8 sequence becomes U+FFFD.
    """
    vocabulary = VocabularyFile(rows.sparkSession, model_path, PieceModel)
    return with_computed_columns(
        rows,
        ids,
        lambda id_lists: [vocabulary.load().decode(id_lists, check_every_text)],
        "decoded string",
    )


def merge_symbols(word: str, ranks: dict[str, int]) -> list[str]:
    """Apply BPE merges to the characters of ``word``, lowest-ranked adjacent pair first.

    Ranks are 1-based. Heap entries are plain integers, ``rank * length + start``, so the leftmost
    pair wins ties. Merges leave stale entries in the heap, which are skipped when popped.
    """
    length = len(word)
    get_rank = ranks.get
    # Symbols are indexed by start position. An end of 0 marks a symbol merged into its predecessor.
    prev_starts = list(range(-1, length + 1))
    ends = prev_starts[2:]
    # Merge rank of each symbol and its successor, or None if the pair is not in the vocabulary.
    pair_ranks = [*map(get_rank, map(concat, word, word[1:])), None]
    heap = [rank * length + start for start, rank in enumerate(pair_ranks) if rank]
    heapify(heap)
    while heap:
        rank, start = divmod(heappop(heap), length)
        if pair_ranks[start] != rank:
            continue
        middle = ends[start]
        end = ends[middle]
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        pair_ranks[start] = pair_ranks[middle] = None
        if start:
            left = prev_starts[start]
            pair_ranks[left] = rank = get_rank(word[left:end])
            if rank:
                heappush(heap, rank * length + left)
        if end < length and (rank := get_rank(word[start : ends[end]])):
            pair_ranks[start] = rank
            heappush(heap, rank * length + start)
    return [word[start:end] for start, end in enumerate(ends) if end]


class PieceModel:
    """BPE encoder and decoder. Model parsing and normalization are delegated to sentencepiece."""

    def __init__(self, content: bytes) -> None:
        processor = self._library = SentencePieceProcessor(model_proto=content)
        self.end_id = processor.eos_id()
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_control(piece_id):
                surfaces.append(_CONTROL)
            elif processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            elif processor.is_byte(piece_id):
                byte = int(piece.strip("<>"), 16)
                self._byte_ids[byte] = piece_id
                surfaces.append(bytes([byte]).replace(_CONTROL, _INVALID))
            else:
                self._ids[piece] = piece_id
                surfaces.append(piece.encode())
        if len(self._byte_ids) < 256:
            raise ValueError("Only models with byte fallback are supported")
        costs = [-processor.get_score(piece_id) for piece_id in self._ids.values()]
        ranks = 1 + np.unique(costs, return_inverse=True)[1]
        self._ranks = dict(zip(self._ids, ranks.tolist(), strict=True))
        self._controls = {
            i for i, surface in enumerate(surfaces) if surface == _CONTROL
        }
        self._word_starts = {
            piece_id for piece, piece_id in self._ids.items() if piece[0] == " "
        }
        self._surfaces = pa.array(surfaces, pa.large_binary())
        # It is safe to split between two bytes that are never adjacent in a piece, since no merge
        # can span them. Multi-byte characters are never split.
        self._can_cut = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
        for piece in self._ids:
            self._can_cut[byte_pairs(np.frombuffer(piece.encode(), np.uint8))] = False
        self._memory = WordCache(self._encode_words)

    def encode(
        self, texts: list[str], check_all: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of piece ids and per-text offsets."""
        normalized = [
            self._library.normalize(text).replace(SPACE_MARK, " ") for text in texts
        ]
        data, offsets = flatten_bytes(pa.array(normalized, pa.large_string()))
        is_word_start = np.zeros(len(data), bool)
        is_word_start[1:] = self._can_cut.take(byte_pairs(data))
        ids, offsets = self._memory.encode(data, offsets, is_word_start)
        for text, (start, end) in zip(
            texts if check_all else texts[:1], pairwise(offsets), strict=False
        ):
            if ids[start:end].tolist() != self._library.encode(text):
                raise LibraryMismatchError(
                    "The ids of a text differ from the library's"
                )
        return ids, offsets

    def decode(self, id_lists: pa.ListArray, check_all: bool = False) -> list[str]:
        """Decode each list of piece ids to a string."""
        nullable_ids = id_lists.flatten()
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        offsets = sizes_to_offsets(
            nullable_ids.is_valid().to_numpy(zero_copy_only=False)
        )[sizes_to_offsets(sizes)]
        ids = nullable_ids.drop_null().to_numpy()
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        texts = [
            self._text_of(
                data[byte_offsets[start] : byte_offsets[end]].tobytes(), ids[start:end]
            )
            for start, end in pairwise(offsets)
        ]
        for text, (start, end) in zip(
            texts if check_all else texts[:1], pairwise(offsets), strict=False
        ):
            if text != (self._library.decode(ids[start:end].tolist()) or ""):
                raise LibraryMismatchError("A decoded text differs from the library's")
        return texts

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        word_strings = [word.decode() for word in words]
        encoded = [
            self._ids_of(merge_symbols(word, self._ranks)) for word in word_strings
        ]
        prefix_ids = self._library.encode(_SEPARATOR)
        sep_ids = self._ids_of([_SEPARATOR])
        for start in range(0, len(words), WORDS_PER_CHECK):
            chunk = slice(start, start + WORDS_PER_CHECK)
            actual = [
                *prefix_ids,
                *chain.from_iterable(ids + sep_ids for ids in encoded[chunk]),
            ]
            if actual != self._library.encode(
                _SEPARATOR.join(["", *word_strings[chunk], ""])
            ):
                raise LibraryMismatchError(
                    "The ids of a word differ from the library's"
                )
        return np.fromiter(chain.from_iterable(encoded), TOKEN_ID), sizes_to_offsets(
            list(map(len, encoded))
        )

    def _ids_of(self, symbols: list[str]) -> list[int]:
        ids = list(map(self._ids.get, symbols))
        if None not in ids:
            return ids
        ids = []
        for symbol in symbols:
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(
                    map(self._byte_ids.get, symbol.replace(" ", SPACE_MARK).encode())
                )
        return ids

    def _text_of(self, surface: bytes, ids: np.ndarray) -> str:
        surface = surface.strip(_CONTROL)
        first_id = next(
            (piece_id for piece_id in ids if piece_id not in self._controls), None
        )
        if self._adds_space and first_id in self._word_starts:
            surface = surface[1:]
        try:
            return surface.decode()
        except UnicodeDecodeError:
            return surface.decode(errors="surrogateescape").translate(_REPLACE_INVALID)
