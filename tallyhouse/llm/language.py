"""Compression-based language identification.

Each language gets a zstandard raw-content dictionary: plain text in that language, used for
back-references. The predicted language is the one whose dictionary compresses the text best.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import identifier, literal, aliased_columns
from tallyhouse.llm.batches import Columns, to_python_strings, with_computed_columns

UNDETERMINED = "und"
# Compress texts in blocks. In a long frame, back-references to the text itself would dominate
# dictionary matches, and all languages would score similarly.
BLOCK_BYTES = 2048
COMPRESSION_LEVEL = 5
# A barely compressible block is stored raw, which would make all languages tie on a short text.
# Appending zeros ensures that the block is always compressed.
TAIL_PADDING = bytes(32)
# Sample this many candidates per excerpt so that few of a language's hash buckets are empty.
OVERSAMPLING_FACTOR = 4
SAMPLE_HASH_RANGE = 1 << 40


def fit_dictionaries(
    labelled_df: DataFrame,
    excerpts: int = 1024,
    excerpt_chars: int = 512,
    max_languages: int = 256,
    text_col: str = "text",
    label_col: str = "lang",
) -> dict[str, bytes]:
    """Fit one dictionary per language, ordered by descending document count.

    Uses a bounded sample: up to ``excerpts`` texts per language, selected by content hash and
    trimmed to their middle ``excerpt_chars`` characters. Duplicate texts yield a single excerpt.
    Rows with no label or no letters are ignored, and empty input returns no dictionaries.
    Raises ``ValueError`` if there are more than ``max_languages`` distinct labels.
    """
    training_df = labelled_df.select(
        *aliased_columns(
            lang=f"string({identifier(label_col)})", text=identifier(text_col)
        )
    )
    training_df = training_df.where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    counts = dict(
        training_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(counts) > max_languages:
        raise ValueError(f"{label_col} has more than {max_languages} values")
    if not counts:
        return {}
    sample_fractions = ", ".join(
        f"{literal(lang)}, {literal(OVERSAMPLING_FACTOR * excerpts / n)}"
        for lang, n in counts.items()
    )
    excerpt_start = f"1 + greatest(0, int((length(text) - {excerpt_chars}) / 2))"
    excerpt = f"substring(text, {excerpt_start}, {excerpt_chars}) AS excerpt"
    sampled_rows = (
        training_df.selectExpr(
            "*", f"pmod(xxhash64(text), {SAMPLE_HASH_RANGE}) AS draw"
        )
        .where(f"draw < {SAMPLE_HASH_RANGE} * map({sample_fractions})[lang]")
        .selectExpr("lang", "draw", excerpt)
        .groupBy("lang", *aliased_columns(place=f"draw % {excerpts}"))
        .agg(*aliased_columns(excerpt="min(struct(draw, excerpt)).excerpt"))
        .collect()
    )
    excerpts_by_lang: dict[str, list[str]] = {
        lang: [] for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))
    }
    for lang, _, excerpt in sorted(sampled_rows):
        excerpts_by_lang[lang].append(excerpt)
    return {
        lang: _normalize_text(" ".join(samples))
        for lang, samples in excerpts_by_lang.items()
        if samples
    }


def identify_language(
    df: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``lang_margin`` and ``lang_rejected``, based only on the full text.

    The margin, from 0 to 1, is the fraction of bytes the best dictionary saves over the second
    best. A text below ``min_margin`` is flagged as rejected but keeps its prediction. Ties have
    margin 0 and resolve to the dictionary listed first. If the text is null or has no letters, or
    there are no dictionaries, it is labelled ``und`` and rejected. Other columns and duplicate rows
    are preserved, and no shuffle is needed.
    """
    broadcast_dictionaries = df.sparkSession.sparkContext.broadcast(dict(dictionaries))

    def classify_batch(texts: pa.Array) -> Columns:
        classifier = CompressionClassifier(broadcast_dictionaries.value)
        languages, margins = zip(
            *map(classifier.classify, to_python_strings(texts)), strict=True
        )
        rejected = [
            lang is None or margin < min_margin
            for lang, margin in zip(languages, margins, strict=True)
        ]
        return (
            [UNDETERMINED if lang is None else lang for lang in languages],
            margins,
            rejected,
        )

    return with_computed_columns(
        df,
        text_col,
        classify_batch,
        "lang_pred string, lang_margin double, lang_rejected boolean",
    )


class CompressionClassifier:
    """Language classifier with one prebuilt compressor per language."""

    def __init__(self, dictionaries: Mapping[str, bytes]) -> None:
        self._languages = list(dictionaries)
        self._compressors = list(map(_build_compressor, dictionaries.values()))
        if len(dictionaries) == 1:
            # With a single language, use compression without a dictionary as the baseline.
            self._compressors.append(_build_compressor(b""))

    def classify(self, text: str) -> tuple[str | None, float]:
        """Return the best-compressing language (``None`` if undetermined) and its margin."""
        if not self._languages or not any(map(str.isalpha, text)):
            return None, 0.0
        data = _normalize_text(text) + TAIL_PADDING
        blocks = [
            data[start : start + BLOCK_BYTES]
            for start in range(0, len(data), BLOCK_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in self._compressors
        ]
        best_index = min(range(len(self._languages)), key=sizes.__getitem__)
        best_size = sizes.pop(best_index)
        return self._languages[best_index], max(0.0, 1 - best_size / min(sizes))


def _normalize_text(text: str) -> bytes:
    return f" {text.lower()} ".encode()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=BLOCK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
