"""Pack documents into training sequences using online sum-of-squares bin packing.

See Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the Sum-of-Squares Algorithm for Bin
Packing" (2006).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aliased_columns
from tallyhouse.llm.batches import Columns, map_batches, slice_batches
from tallyhouse.llm.tokens import IdSource, flat_ids, text_tokenizer
from tallyhouse.llm.words import TOKEN_ID

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, token_ids binary"
)
CAPACITY = 2048
MAX_OPEN_WINDOWS = 4096
SEQUENCES_PER_PARTITION = 1 << 32


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at index ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple[Piece, Piece]:
        remainder = self._replace(start=self.start + size, ids=self.ids[size:])
        return self._replace(ids=self.ids[:size]), remainder


Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    max_open: int = MAX_OPEN_WINDOWS,
    top_up: bool = True,
) -> DataFrame:
    """Pack the ``token_ids`` of documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece, with schema ``PIECE_SCHEMA``. Each token belongs to exactly one
    piece, and a sequence's pieces are contiguous from ``offset`` 0. Each partition is packed in a
    streaming pass with no shuffle, and a task holds at most ``max_open`` open windows. Sequence ids
    are unique but not consecutive. A retried task produces the same packing if its input order is
    the same, as it is when reading from a table.

    With ``top_up``, the remaining open windows are filled by splitting pieces from the least full
    ones, so only one sequence is padded per partition, or per ``max_open`` windows. Without it, a
    document that fits in a window is never split.

    Documents with null or empty ``token_ids`` produce no pieces. Those with a null or duplicate
    ``doc_id`` are packed as usual. Other columns are ignored; empty input returns no rows.
    """
    return _pack(
        docs.select("doc_id", "token_ids"), flat_ids, capacity, max_open, top_up
    )


def pack_texts(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    max_open: int = MAX_OPEN_WINDOWS,
    top_up: bool = True,
) -> DataFrame:
    """Tokenize each ``text``, treating null as empty, and pack the ids as in ``pack_documents``.

    Both steps run in one pass, so a task needs one Python worker instead of two.
    """
    tokenize_fn = text_tokenizer(docs.sparkSession, tokenizer_path, end_id)
    return _pack(docs.select("doc_id", "text"), tokenize_fn, capacity, max_open, top_up)


def padded_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Group pieces into ``sequence_id``, ``n_tokens``, ``piece_offsets`` and padded ``token_ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        *aliased_columns(
            n_tokens="sum(length)",
            piece_offsets="sort_array(collect_list(offset))",
            token_ids="listagg(token_ids) WITHIN GROUP (ORDER BY offset)",
        )
    )
    n_bytes_expr = (
        f"int({TOKEN_ID.itemsize} * if(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    )
    padded_expr = f"rpad(token_ids, {n_bytes_expr}, X'{np.array(pad_id, TOKEN_ID).tobytes().hex()}')"
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "piece_offsets", f"{padded_expr} AS token_ids"
    )


class SumOfSquaresPacker:
    """An online bin packer. ``counts[level]`` is the number of open windows at each fill level.

    Each piece is placed to minimize the sum of squared counts, with ties going to the fullest
    window. This keeps a few windows open at many levels, so most pieces fill one of them
    exactly.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.n_open = 0
        # Levels 0 and ``capacity`` represent new and closed windows, so their counts are always 0.
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[Window]] = [[] for _ in range(capacity)]

    def add(self, document: Piece) -> Iterator[Window]:
        """Add a document and yield the windows it fills, splitting off full windows first."""
        while len(document.ids) >= self.capacity:
            full_piece, document = document.cut(self.capacity)
            yield [full_piece]
        if size := len(document.ids):
            level = self.best_level(size)
            window = self._take(level) if level else []
            # Copy the slice so that an open window does not keep the whole batch in memory.
            window.append(document._replace(ids=document.ids.copy()))
            if level + size == self.capacity:
                yield window
            else:
                self._put(window, level + size)

    def best_level(self, size: int) -> int:
        """Return the fill level of the best window for ``size`` more tokens, or 0 for a new one."""
        max_level = self.capacity - size
        source_counts = self.counts[: max_level + 1]
        removal_cost = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        insertion_cost = 2 * self.counts[size:] + 1
        removal_cost[0] = insertion_cost[-1] = 0
        return max_level - int((removal_cost + insertion_cost)[::-1].argmin())

    def close_all(self, top_up: bool) -> Iterator[Window]:
        """Close and yield all open windows. With ``top_up``, fill each from the least full ones."""
        levels = np.repeat(np.arange(self.capacity + 1), self.counts).tolist()
        windows = deque(map(self._take, levels))
        while windows:
            window = windows.pop()
            free_space = self.capacity - sum(len(piece.ids) for piece in window)
            while top_up and free_space and windows:
                moved, remainder = windows[0].pop().cut(free_space)
                window.append(moved)
                free_space -= len(moved.ids)
                if len(remainder.ids):
                    windows[0].append(remainder)
                elif not windows[0]:
                    windows.popleft()
            yield window

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        self.n_open -= 1
        return self._windows[level].pop()

    def _put(self, window: Window, level: int) -> None:
        self.counts[level] += 1
        self.n_open += 1
        self._windows[level].append(window)


def _pack(
    docs: DataFrame, ids_of: IdSource, capacity: int, max_open: int, top_up: bool
) -> DataFrame:
    if capacity < 1 or max_open < 1:
        raise ValueError("capacity and max_open must be positive")
    pack_fn = partial(
        _pack_partition,
        ids_of=ids_of,
        capacity=capacity,
        max_open=max_open,
        top_up=top_up,
    )
    return map_batches(docs.toDF("doc_id", "content"), pack_fn, PIECE_SCHEMA)


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    ids_of: IdSource,
    capacity: int,
    max_open: int,
    top_up: bool,
) -> Iterator[Columns]:
    packer = SumOfSquaresPacker(capacity)
    sequence_ids = count(TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION)
    for batch in slice_batches(batches, "content"):
        token_ids, offsets = ids_of(batch["content"])
        closed_windows: list[Window] = []
        spans = pairwise(offsets.tolist())
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), spans, strict=True
        ):
            closed_windows.extend(
                packer.add(Piece(doc_id, end - start, 0, token_ids[start:end]))
            )
            if packer.n_open >= max_open:
                closed_windows.extend(packer.close_all(top_up))
        yield from _piece_columns(closed_windows, sequence_ids)
    yield from _piece_columns(list(packer.close_all(top_up)), sequence_ids)


def _piece_columns(
    windows: list[Window], sequence_ids: Iterator[int]
) -> Iterator[Columns]:
    rows = []
    for window in windows:
        sequence_id, offset = next(sequence_ids), 0
        for doc_id, doc_tokens, start, token_ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(token_ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    token_ids.tobytes(),
                )
            )
            offset += len(token_ids)
    if rows:
        yield list(zip(*rows, strict=True))
