"""Aisle similarity based on buyer overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sketches import minhash_signature, minhash_similarity
from tallyhouse.functions.sql import aliased_columns
from tallyhouse.operators.candidates import offer_candidates
from tallyhouse.sources.warehouse import Warehouse

SIGNATURE_TABLE = "aisle_signatures"


def compute_buyer_signatures(purchases: DataFrame) -> DataFrame:
    """Compute a MinHash ``signature`` of each aisle's set of buyers."""
    purchases_with_aisle = purchases.where("aisle_id IS NOT NULL")
    return purchases_with_aisle.groupBy("aisle_id").agg(
        *aliased_columns(signature=minhash_signature("user_id"))
    )


def save_signatures(warehouse: Warehouse, purchases: DataFrame) -> DataFrame:
    """Overwrite the ``aisle_signatures`` table, so comparisons don't rescan the purchases."""
    return warehouse.replace_table(SIGNATURE_TABLE, compute_buyer_signatures(purchases))


def compute_similarity_matrix(signatures: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of every pair of aisles from their MinHash signatures.

    The matrix size depends on the number of aisles, not the number of orders or buyers.
    """
    left_df = signatures.selectExpr("aisle_id AS aisle_a", "signature AS first")
    right_df = signatures.selectExpr("aisle_id AS aisle_b", "signature AS second")
    return (
        offer_candidates(left_df, "aisle_a", right_df)
        .where("aisle_a < aisle_b")
        .selectExpr(
            "aisle_a",
            "aisle_b",
            f"{minhash_similarity('first', 'second')} AS similarity",
        )
    )
