"""Near-duplicate document detection by Jaccard similarity of word shingles.

1. Sketch each text once, and deduplicate identical shingle sets to one representative.
2. Bucket the representatives by MinHash band (LSH). Instead of generating all pairs in a bucket,
   compare each member with a single centre, using the full shingle sets.
3. Step 2 misses matches between two members that both differ from the centre, so run an exact
   prefix filter on the members of buckets that still span multiple components.
4. Compute the groups as the connected components of the verified pairs.

Every aggregation uses a map-side combine. Its result is then materialized, so that adaptive query
execution can split the join back to the rows, however skewed a bucket or duplicate group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import exprs, identifier, aliased_columns
from tallyhouse.llm import minhash
from tallyhouse.llm.batches import (
    Columns,
    sizes_to_offsets,
    map_batches,
    slice_batches,
    with_computed_columns,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.session import checkpoint_dataframe
from tallyhouse.sources.scratch import ScratchSpace

# Broadcast id lists of up to this many rows (16 MB). Larger ones use a shuffle join.
BROADCAST_IDS = 2_000_000
SPANS_MULTIPLE_COMPONENTS = "min(component) < max(component)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Texts match at a Jaccard similarity of at least ``percent``.

    With the defaults, the probability that a pair shares no band is 5 in a million exactly at the
    threshold, and 5 in a hundred million at 80 percent similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows_per_band: int = 4

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.bands, self.rows_per_band
        if min(sizes) < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"Not a usable similarity: {self}")

    def allows(self, overlap: str, size: str, other_size: str) -> str:
        """Build a SQL predicate for whether this overlap and these set sizes meet the threshold."""
        return f"{100 + self.percent} * {overlap} >= {self.percent} * ({size} + {other_size})"


DEFAULT_SIMILARITY = SimilarityConfig()


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each ``text`` row.

    The component id is the smallest ``doc_id`` in the connected component, and that document is
    kept. Texts are compared in full, whatever their length. Rows with a null text, no words or a
    null ``doc_id`` match nothing and are kept. Rows that share an id are treated as one document,
    which matches if any of its texts does. Other columns are ignored; empty input returns no rows.
    """
    texts = docs.select(*aliased_columns(doc_id="bigint(doc_id)", text="string(text)"))
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        search = _DuplicatePairSearch(texts, similarity, scratch)
        groups = _with_component(
            search.sketches.select("doc_id", "size"), search.components()
        )
        return checkpoint_dataframe(
            groups.select(
                "doc_id",
                *aliased_columns(
                    n_shingles="size",
                    component_id="component",
                    kept="doc_id <=> component",
                ),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    If several rows share the kept ``doc_id``, keep the one whose text sorts first.
    """
    groups = near_duplicate_groups(docs, similarity).where("doc_id IS NOT NULL")
    affected_ids = checkpoint_dataframe(
        groups.groupBy("doc_id")
        .agg(*aliased_columns(kept="min(kept)", n="count(*)"))
        .where("NOT kept OR n > 1")
    )
    columns = list(map(identifier, docs.columns))
    unaffected_docs = _filter_by_ids(
        docs, affected_ids, affected_ids.count(), "anti"
    ).select(columns)
    duplicate_ids = affected_ids.where("kept")
    if not (n_duplicate_ids := duplicate_ids.count()):
        return unaffected_docs
    rows_by_id = _filter_by_ids(docs, duplicate_ids, n_duplicate_ids, "semi").groupBy(
        "doc_id"
    )
    deduplicated = rows_by_id.agg(
        F.min_by(F.struct(*columns), F.struct("text")).alias("row")
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


class _DuplicatePairSearch:
    """The stages of one near-duplicate search, with intermediate results in scratch tables."""

    def __init__(
        self, texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
    ) -> None:
        self.texts = texts
        self.similarity = similarity
        self.scratch = scratch
        schema = "size long, print_high long, print_low long, buckets array<long>"
        sketch_fn = partial(_compute_sketches, similarity=similarity)
        self.sketches = scratch.save(
            with_computed_columns(texts, "text", sketch_fn, schema, keep_source=False)
        )

    def components(self) -> DataFrame:
        """Return ``node`` and ``component`` for every document connected to a smaller id."""
        valid_sketches = self.sketches.where("size > 0 AND doc_id IS NOT NULL")
        fingerprint_cols = ["print_high", "print_low"]
        id_ranges = valid_sketches.groupBy(fingerprint_cols).agg(
            *aliased_columns(first="min(doc_id)", last="max(doc_id)")
        )
        flagged = valid_sketches.join(
            self.scratch.save(id_ranges.where("first < last")), fingerprint_cols, "left"
        )
        exact_edges = flagged.where("doc_id != first").select(
            *aliased_columns(a="doc_id", b="first")
        )

        members = self._bucket_members(flagged.where("first IS NULL OR doc_id = first"))
        texts = self.scratch.save(
            self._texts_of(self.texts, members), compression="zstd"
        )
        size_filter = self.similarity.allows(
            "least(size, centre_size)", "size", "centre_size"
        )
        candidates = members.where(f"doc_id != centre AND {size_filter}")
        centre_edges = self._confirmed(
            candidates.select(*aliased_columns(a="doc_id", b="centre")), texts
        )
        components = connected_components(centre_edges, self.scratch)

        unresolved = self._texts_of(texts, self._unsettled(members, components))
        prefix_edges = self._confirmed(
            self._prefix_candidates(unresolved, components), unresolved
        )
        all_edges = self.scratch.save(
            components.toDF("a", "b").union(prefix_edges).union(exact_edges)
        )
        return connected_components(all_edges, self.scratch)

    def _bucket_members(self, representatives: DataFrame) -> DataFrame:
        """Return the members of all non-singleton buckets, each with its bucket's centre.

        The centre is the member with the most collisions across all its bands. This is the most
        typical text of a group and is usually the same in every band, so candidate pairs overlap.
        """
        save = self.scratch.save
        entries = representatives.selectExpr(
            "doc_id", "size", "explode(buckets) AS bucket"
        )
        shared_buckets = save(
            entries.groupBy("bucket")
            .agg(*aliased_columns(others="count(*) - 1"))
            .where("others > 0")
        )
        members = save(entries.join(shared_buckets, "bucket"))
        collision_counts = members.groupBy("doc_id").agg(
            *aliased_columns(meetings="sum(others)")
        )
        centres = (
            members.join(collision_counts, "doc_id")
            .groupBy("bucket")
            .agg(*aliased_columns(best="min(struct(-meetings, doc_id, size))"))
            .select(
                "bucket",
                *aliased_columns(centre="best.doc_id", centre_size="best.size"),
            )
        )
        return save(members.drop("others").join(save(centres), "bucket"))

    def _unsettled(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return members not yet compared with a same-bucket member from another component."""
        non_centres = _with_component(members.where("doc_id != centre"), components)
        bucket_flags = non_centres.groupBy("bucket").agg(
            *aliased_columns(mixed=SPANS_MULTIPLE_COMPONENTS)
        )
        return non_centres.join(
            self.scratch.save(bucket_flags.where("mixed")), "bucket", "semi"
        )

    def _prefix_candidates(self, texts: DataFrame, components: DataFrame) -> DataFrame:
        """Return all cross-component pairs of ``texts`` that pass the prefix filter.

        Such a pair can only share shingles that occur in multiple components. With those sorted by
        ascending frequency, enough must remain in both texts from the first shared one to meet the
        threshold (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
        Detection", 2008). This prunes texts that only share a passage. The larger text is joined to
        components first and then to their members, so pairs within a component are never generated.
        """
        save = self.scratch.save
        meets_threshold = self.similarity.allows
        shingle_fn = partial(_shingle_lists, width=self.similarity.shingle_words)
        labelled_texts = _with_component(texts, components).withColumns(
            exprs(version="xxhash64(text)")
        )
        shingle_sets = save(
            with_computed_columns(
                labelled_texts,
                "text",
                shingle_fn,
                "shingles array<long>",
                keep_source=False,
            )
        )
        entries = shingle_sets.selectExpr(
            "doc_id",
            "version",
            "component",
            "bigint(size(shingles)) AS size",
            "explode(shingles) AS shingle",
        )
        shingle_stats = entries.groupBy("shingle").agg(
            *aliased_columns(n="count(*)", mixed=SPANS_MULTIPLE_COMPONENTS)
        )
        prefixes = save(
            entries.join(save(shingle_stats.where("mixed")), "shingle")
            .groupBy("doc_id", "version", "component", "size")
            .agg(
                *aliased_columns(
                    rarest_first="sort_array(collect_set(struct(n, shingle))).shingle"
                )
            )
            .selectExpr("*", "size(rarest_first) AS n_mixed")
            .selectExpr(
                "doc_id",
                "component",
                "size",
                "n_mixed",
                "posexplode(rarest_first) AS (at, shingle)",
            )
            .selectExpr(
                "shingle", "doc_id", "component", "size", "bigint(n_mixed - at) AS rest"
            )
            .where(f"100 * rest >= {self.similarity.percent} * size")
        )
        index_prefixes = prefixes.where(meets_threshold("rest", "size", "size")).toDF(
            "shingle", "b", "b_group", "b_size", "b_rest"
        )
        component_min_sizes = save(
            index_prefixes.groupBy("shingle", "b_group").agg(
                *aliased_columns(smallest="min(b_size)")
            )
        )
        return (
            prefixes.join(component_min_sizes, "shingle")
            .where("component != b_group AND smallest <= size")
            .where(meets_threshold("rest", "size", "smallest"))
            .join(index_prefixes, ["shingle", "b_group"])
            .where(
                f"b_size <= size AND {meets_threshold('least(rest, b_rest)', 'size', 'b_size')}"
            )
            .selectExpr("doc_id AS a", "b")
        )

    def _confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        text_pairs = (
            pairs.distinct()
            .join(texts.toDF("a", "a_text"), "a")
            .join(texts.toDF("b", "b_text"), "b")
        )
        verify_fn = partial(_verify_candidate_pairs, similarity=self.similarity)
        return self.scratch.save(map_batches(text_pairs, verify_fn, "a long, b long"))

    def _texts_of(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        ids, n_ids = self.scratch.save_counted(members.select("doc_id").distinct())
        return _filter_by_ids(texts, ids, n_ids, "semi")


def _filter_by_ids(docs: DataFrame, ids: DataFrame, n_ids: int, how: str) -> DataFrame:
    keys = ids.select("doc_id")
    return docs.join(
        F.broadcast(keys) if n_ids <= BROADCAST_IDS else keys, "doc_id", how
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumns(exprs(component="coalesce(component, doc_id)"))


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> Columns:
    shingle_sets = minhash.shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    fingerprints = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
    )
    band_keys = minhash.band_keys(
        list(filter(len, shingle_sets)), similarity.bands, similarity.rows_per_band
    )
    buckets = pa.LargeListArray.from_arrays(
        sizes_to_offsets(sizes > 0) * similarity.bands, band_keys.ravel()
    )
    return sizes, fingerprints[0::2], fingerprints[1::2], buckets


def _shingle_lists(texts: pa.Array, width: int) -> Columns:
    return [
        [shingles.view(np.int64) for shingles in minhash.shingle_sets(texts, width)]
    ]


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "a_text"):
        # A centre appears in many pairs, so dictionary-encode the texts to shingle each only once.
        encoded = pa.concat_arrays(
            [batch["a_text"], batch["b_text"]]
        ).dictionary_encode()
        shingle_sets = minhash.shingle_sets(
            encoded.dictionary, similarity.shingle_words
        )
        is_match = []
        for a, b in encoded.indices.to_numpy().reshape(2, -1).T.tolist():
            overlap = minhash.intersection_size(shingle_sets[a], shingle_sets[b])
            is_match.append(
                100 * overlap
                >= similarity.percent
                * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            )
        yield batch.select(["a", "b"]).filter(pa.array(is_match)).columns
