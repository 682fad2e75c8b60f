"""Summary statistics and train/validation/test splits for labeled interactions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import flag, literal, aliased_columns
from tallyhouse.operators.splits import SPLIT_COLUMN, explode_copies, with_split
from tallyhouse.sources.warehouse import Warehouse

INTERACTION_TABLE = "user_item_interaction"
USER_ITEM_KEY = ("user_id", "product_id")

# Hold out 20% for testing, then 20% of the remainder for validation.
SPLIT_FRACTIONS = {"train": 0.64, "val": 0.16, "test": 0.2}
SEED = 42


def build_order_interactions(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return one interaction per order line with a product, labeled 1 if it is a reorder."""
    purchases = order_lines.where("product_id IS NOT NULL").join(orders, "order_id")
    return purchases.select(
        *USER_ITEM_KEY, *aliased_columns(label=flag("reordered = 1"))
    )


def split_interactions(interactions: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign each interaction to a split. Duplicate rows can land in different splits.

    Interactions have no ID, so they are counted per user-item pair and exploded with a sequence
    number. The pair and that number determine the split. Per-pair split sizes ignore the labels.
    """
    pair_counts = interactions.groupBy(*USER_ITEM_KEY).agg(
        *aliased_columns(times="count(*)", positives="sum(label)")
    )
    split_df = with_split(
        explode_copies(pair_counts, "times", "nth"),
        [*USER_ITEM_KEY, "nth"],
        SPLIT_FRACTIONS,
        seed,
    )
    return split_df.select(
        *USER_ITEM_KEY, *aliased_columns(label=flag("nth <= positives")), SPLIT_COLUMN
    )


def save_splits(
    warehouse: Warehouse, interactions: DataFrame, seed: int = SEED
) -> DataFrame:
    """Overwrite the ``user_item_interaction_train``, ``_val`` and ``_test`` tables in one write.

    Returns the union of the saved tables, with each row's split name.
    """
    split_df = split_interactions(interactions, seed)
    schema = warehouse.replace_table(
        INTERACTION_TABLE, split_df, [SPLIT_COLUMN]
    ).schema[:-1]
    split_tables = []
    for split in SPLIT_FRACTIONS:
        table_name = f"{INTERACTION_TABLE}_{split}"
        partition_dir = warehouse.folder(INTERACTION_TABLE) / f"{SPLIT_COLUMN}={split}"
        partition_dir.make_folder()
        warehouse.register_table(table_name, partition_dir, schema)
        split_tables.append(
            warehouse.table(table_name).selectExpr(
                "*", f"{literal(split)} AS {SPLIT_COLUMN}"
            )
        )
    return reduce(DataFrame.union, split_tables)


def describe_labels(interactions: DataFrame) -> DataFrame:
    """Summarize positive label counts per user and per user-item pair, with exact quartiles.

    Exact quartiles are cheap because the counts are small integers with few distinct values.
    """
    per_pair = interactions.groupBy(*USER_ITEM_KEY).agg(
        *aliased_columns(positives="sum(label)")
    )
    per_user = per_pair.groupBy("user_id").agg(
        *aliased_columns(positives="sum(positives)")
    )
    quartiles = "percentile(positives, array(0.25, 0.5, 0.75))"

    def summarize(positive_counts: DataFrame, grain: str) -> DataFrame:
        return positive_counts.select(
            *aliased_columns(
                grain=literal(grain),
                group_count="count(*)",
                label_mean="avg(positives)",
                label_std="stddev_samp(positives)",
                label_min="min(positives)",
                label_q25=f"{quartiles}[0]",
                label_q50=f"{quartiles}[1]",
                label_q75=f"{quartiles}[2]",
                label_max="max(positives)",
            )
        )

    return summarize(per_user, "user").union(summarize(per_pair, "pair"))
