"""Store token ids on disk as ``varbyte``-encoded frequency ranks, so that most take one byte.

Directory layout:

``ranks.bin``
    The distinct ids, most frequent first, as little-endian unsigned 32-bit integers.
``part-N.tok``
    Blocks of documents in ascending ``doc_id`` order. A block consists of a ``BLOCK_HEADER``, one
    ``DOCUMENT_ENTRY`` per document, all control bytes, then all data bytes. Each document is padded
    with rank 0 to a multiple of the group size, so it starts on a control byte boundary.
``manifest``
    A Parquet table, written last, listing each file with its token count and global token offset.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import exprs, aliased_columns
from tallyhouse.llm import varbyte
from tallyhouse.llm.batches import (
    Columns,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    map_batches,
    slice_batches,
)
from tallyhouse.llm.files import (
    create_file,
    create_output_folder,
    open_file,
    part_file_name,
)
from tallyhouse.llm.tokens import IdSource, flat_ids, text_tokenizer
from tallyhouse.llm.words import TOKEN_ID
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.storage import Location

MAGIC = b"TOK1"
# Magic number, document count, control byte count, data byte count, and CRC-32 of the block body.
BLOCK_HEADER = struct.Struct("<4sIIII")
DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "?")])
TOKENS_PER_FILE = 32_000_000
# Limits the size of the count and rank tables that every task keeps in memory.
MAX_TOKEN_ID = (1 << 22) - 1

# Until ranks are known, ids are staged as lower and upper 16-bit halves. Most vocabularies do not
# need the upper half. Each task emits a final row with only ``counts`` set.
_STAGED_SCHEMA = "doc_id long, tie long, lower binary, upper binary, counts array<struct<id: long, n: long>>"
_UINT16 = np.dtype("<u2")


def write_token_files(
    docs: DataFrame, folder: str, tokens_per_file: int = TOKENS_PER_FILE
) -> DataFrame:
    """Write the documents' ``token_ids`` to a new directory and return its manifest.

    Ids are ranked by frequency across all documents, with ties broken by id. They are shuffled
    once to range-partition by ``doc_id``, and documents are never split. Null ``token_ids`` are
    treated as empty, and a null ``doc_id`` sorts first. Rows with a duplicate ``doc_id`` are all
    written, ordered by a hash of their ids. Other columns are ignored, and empty input produces a
    directory with no part files.
    """
    return _write(
        docs.selectExpr("bigint(doc_id)", "token_ids"),
        flat_ids,
        folder,
        tokens_per_file,
    )


def tokenize_to_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int | None = None,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize ``text``, treating null as empty, and write the ids as in ``write_token_files``.

    Tokenizing and counting share one pass, so each task needs one Python worker instead of two.
    """
    tokenize = text_tokenizer(docs.sparkSession, tokenizer_path, end_id)
    return _write(
        docs.selectExpr("bigint(doc_id)", "text"), tokenize, folder, tokens_per_file
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset. Files are read one block at a time, and a
    corrupt or truncated file fails the job.
    """
    source = Location(spark, folder).absolute()
    ranked_ids = np.frombuffer((source / "ranks.bin").read_bytes(), TOKEN_ID)
    manifest = spark.read.parquet((source / "manifest").path)
    return map_batches(
        manifest.repartition(max(1, manifest.count())),
        partial(_read_parts, folder=source.path, ranked=ranked_ids),
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def _write(
    docs: DataFrame, ids_of: IdSource, folder: str, tokens_per_file: int
) -> DataFrame:
    spark = docs.sparkSession
    target = create_output_folder(spark, folder)
    rows = map_batches(
        docs.toDF("doc_id", "content"),
        partial(_stage_partition, ids_of),
        _STAGED_SCHEMA,
    )
    with ScratchSpace(spark, "tokens") as scratch:
        # A unique slot lets range partitioning split any number of rows with otherwise equal keys.
        indexed_rows = rows.withColumns(exprs(slot="monotonically_increasing_id()"))
        staged = scratch.save(indexed_rows, compression="zstd")
        ranked_ids, n_tokens = _ids_by_frequency(staged)
        (target / "ranks.bin").create_bytes(ranked_ids.tobytes())

        n_files = max(
            spark.sparkContext.defaultParallelism, math.ceil(n_tokens / tokens_per_file)
        )
        sort_keys = ["doc_id", "tie", "slot"]
        sorted_docs = (
            staged.where("lower IS NOT NULL")
            .drop("counts")
            .repartitionByRange(n_files, *sort_keys)
            .sortWithinPartitions(sort_keys)
        )
        writer = partial(_write_part, folder=target.path, ranked=ranked_ids)
        files = scratch.save(
            map_batches(sorted_docs, writer, "file string, n_docs long, n_tokens long")
        )
        manifest = files.selectExpr(
            "*", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS start"
        )
        manifest.write.parquet((target / "manifest").path)
    return spark.read.parquet((target / "manifest").path)


def _stage_partition(
    ids_of: IdSource, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    total_counts = np.zeros(MAX_TOKEN_ID + 1, np.int64)
    for batch in slice_batches(batches, "content"):
        ids, offsets = ids_of(batch["content"])
        if (max_id := ids.max(initial=0)) > MAX_TOKEN_ID:
            raise ValueError(f"Token ids above {MAX_TOKEN_ID} are not supported")
        counts = np.bincount(ids)
        total_counts[: len(counts)] += counts
        tiebreakers = [
            xxhash.xxh32_intdigest(ids[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        lower = to_binary_array(ids.astype(_UINT16), offsets * _UINT16.itemsize)
        upper = pa.nulls(len(batch))
        if max_id >> 16:
            upper = to_binary_array(
                (ids >> 16).astype(_UINT16), offsets * _UINT16.itemsize
            )
        yield batch["doc_id"], tiebreakers, lower, upper, pa.nulls(len(batch))
    seen_ids = np.flatnonzero(total_counts)
    id_counts = list(
        zip(seen_ids.tolist(), total_counts[seen_ids].tolist(), strict=True)
    )
    yield [None], [None], [None], [None], [id_counts]


def _staged_ids(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids and per-document token counts of a staged batch."""
    lower, offsets = flatten_bytes(block["lower"])
    upper, upper_offsets = flatten_bytes(block["upper"])
    ids = lower.view(_UINT16).astype(np.intp)
    sizes = np.diff(offsets) // _UINT16.itemsize
    if len(upper):
        ids[np.repeat(np.diff(upper_offsets) > 0, sizes)] += (
            upper.view(_UINT16).astype(np.intp) << 16
        )
    return ids, sizes


def _ids_by_frequency(staged: DataFrame) -> tuple[np.ndarray, int]:
    """Return the distinct ids by descending frequency, and the total token count."""
    counts = (
        staged.selectExpr("inline(counts)")
        .groupBy("id")
        .agg(*aliased_columns(n="sum(n)"))
        .toArrow()
        .sort_by([("n", "descending"), ("id", "ascending")])
    )
    return counts["id"].to_numpy().astype(TOKEN_ID), int(counts["n"].to_numpy().sum())


def _token_mask(sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the non-padding positions for documents padded to full varbyte groups."""
    run_lengths = np.column_stack([sizes, -sizes % varbyte.GROUP]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


def _write_part(
    batches: Iterator[pa.RecordBatch], folder: str, ranked: np.ndarray
) -> Iterator[Columns]:
    blocks = slice_batches(batches, "lower")
    if (first_block := next(blocks, None)) is None:
        return
    rank_by_id = np.zeros(ranked.max(initial=0) + 1, TOKEN_ID)
    rank_by_id[ranked] = np.arange(len(ranked))
    file_name = part_file_name(".tok")
    n_docs = 0
    n_tokens = 0
    with create_file(f"{folder}/{file_name}") as stream:
        for block in chain([first_block], blocks):
            ids, sizes = _staged_ids(block)
            stream.write(_encode_block(block["doc_id"], rank_by_id.take(ids), sizes))
            n_docs += len(sizes)
            n_tokens += len(ids)
    yield [file_name], [n_docs], [n_tokens]


def _encode_block(doc_ids: pa.Array, ranks: np.ndarray, sizes: np.ndarray) -> bytes:
    entries = np.empty(len(sizes), DOCUMENT_ENTRY)
    entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
    entries["n_tokens"] = sizes
    entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    is_token = _token_mask(sizes)
    padded_ranks = np.zeros(len(is_token), TOKEN_ID)
    padded_ranks[is_token] = ranks
    control, data = varbyte.encode(padded_ranks)
    body = b"".join([entries.tobytes(), control, data])
    return (
        BLOCK_HEADER.pack(
            MAGIC, len(entries), len(control), len(data), zlib.crc32(body)
        )
        + body
    )


def _read_parts(
    batches: Iterator[pa.RecordBatch], folder: str, ranked: np.ndarray
) -> Iterator[Columns]:
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = f"{folder}/{part['file']}"
        start = part["start"]
        for entries, control, data in _read_blocks(path):
            sizes = entries["n_tokens"].astype(np.int64)
            offsets = sizes_to_offsets(sizes)
            ids = ranked.take(varbyte.decode(control, data)[_token_mask(sizes)])
            doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
            yield doc_ids, start + offsets[:-1], sizes, to_binary_array(
                ids, offsets * TOKEN_ID.itemsize
            )
            start += len(ids)
        if start != part["start"] + part["n_tokens"]:
            raise ValueError(f"{path} does not hold the tokens that the manifest lists")


def _read_blocks(path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    with open_file(path) as stream:
        while header := stream.read(BLOCK_HEADER.size):
            if len(header) < BLOCK_HEADER.size or not header.startswith(MAGIC):
                raise ValueError(f"{path} has a damaged block header")
            _, n_docs, n_control, n_data, checksum = BLOCK_HEADER.unpack(header)
            offsets = sizes_to_offsets(
                [n_docs * DOCUMENT_ENTRY.itemsize, n_control, n_data]
            )
            body = stream.read(min(offsets[-1], stream.size()))
            if len(body) != offsets[-1] or zlib.crc32(body) != checksum:
                raise ValueError(f"{path} has a damaged block")
            entries, control, data = np.split(
                np.frombuffer(body, np.uint8), offsets[1:-1]
            )
            yield entries.view(DOCUMENT_ENTRY), control, data
