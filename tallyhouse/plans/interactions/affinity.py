"""User-item interaction probabilities based on the age and topic in each profile."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.hashing import uniform_draw
from tallyhouse.functions.sql import exprs, flag, literal, aliased_columns
from tallyhouse.plans.interactions.datasets import USER_ITEM_KEY, SEED
from tallyhouse.session import side_by_side
from tallyhouse.sources.warehouse import Warehouse

USER_TABLE = "user_profile"
ITEM_TABLE = "item_profile"
PROFILE_COLUMNS = ("user_age", "user_topic", "item_age", "item_topic")

# Lower bounds of the age bands, and groups of related topics.
AGE_BAND_STARTS = (18, 35)
TOPIC_GROUPS = ((1, 2, 4), (3, 6, 9), (0, 5, 7, 8))
# Probability that age or topic alone produces no interaction, as (match, mismatch).
AGE_MISS_PROBABILITIES = (0.7, 0.9)
TOPIC_MISS_PROBABILITIES = (0.7, 0.95)


def save_profiles(
    warehouse: Warehouse, users: DataFrame, items: DataFrame
) -> list[DataFrame]:
    """Overwrite and return the ``user_profile`` and ``item_profile`` tables."""
    return side_by_side(
        warehouse.spark,
        [
            lambda: warehouse.replace_table(USER_TABLE, users),
            lambda: warehouse.replace_table(ITEM_TABLE, items),
        ],
    )


def with_affinity(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Join pairs to both profiles and add the probability of an interaction due to age or topic."""
    same_age_band = " AND ".join(
        f"(user_age < {age}) = (item_age < {age})" for age in AGE_BAND_STARTS
    )
    same_topic_group = " OR ".join(
        f"user_topic IN {topics} AND item_topic IN {topics}" for topics in TOPIC_GROUPS
    )
    affinity = f"1 - {_if_else_sql(same_age_band, *AGE_MISS_PROBABILITIES)} * {_if_else_sql(same_topic_group, *TOPIC_MISS_PROBABILITIES)}"
    enriched = pairs.join(users, "user_id").join(items, "product_id")
    return enriched.select(
        *USER_ITEM_KEY, *PROFILE_COLUMNS, *aliased_columns(affinity=affinity)
    )


def with_sampled_label(affinities: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a label that is 1 with probability ``affinity``, for training with known ground truth."""
    return affinities.withColumns(
        exprs(label=flag(f"{uniform_draw(seed, *USER_ITEM_KEY)} < affinity"))
    )


def _if_else_sql(condition: str, true_value: float, false_value: float) -> str:
    return f"if({condition}, {literal(true_value)}, {literal(false_value)})"
