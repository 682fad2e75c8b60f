"""An equi-join that automatically salts skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import identifier, aliased_columns

ROWS_PER_SALT = 50_000
# Limits the broadcast size. Any key outside the top 1000 has less than 0.1% of the rows.
MAX_SKEWED_KEYS = 1000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join ``df`` with ``lookup_df``, which should have few rows per key.

    Rows with a skewed key are salted by a hash of ``spread_by``, and the matching lookup rows are
    replicated for each salt. Unlike adaptive query execution, this detects skew by row count rather
    than compressed size, so it also splits keys with nearly identical rows. ``df`` is read twice.
    """
    skewed_keys_df = F.broadcast(
        df.groupBy(*join_keys)
        .agg(*aliased_columns(_salts=f"int(ceil(count(*) / {rows_per_salt}))"))
        .where("_salts > 1")
        .orderBy(F.desc("_salts"), *join_keys)
        .limit(MAX_SKEWED_KEYS)
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        return input_df.join(skewed_keys_df, list(join_keys), "left").selectExpr(
            "* EXCEPT (_salts)", f"{salt_expr} AS _salt"
        )

    salted_df = add_salt(
        df, f"pmod(hash({identifier(spread_by)}), coalesce(_salts, 1))"
    )
    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return salted_df.join(replicated_df, [*join_keys, "_salt"]).drop("_salt")
