"""Reference DuckDB SQL for the grocery queries, computing each distinct count directly."""

_HORIZONS = (30, 180, 360)


def _horizon_filter(days: int) -> str:
    return f"FILTER (days_prior_to_last_order <= {days})"


def _distinct_counts_sql(prefix: str, *columns: str) -> str:
    return ", ".join(
        f"count(DISTINCT {column}) {_horizon_filter(n)} AS {prefix}_cnt_distinct_{column}_last_{n}_days"
        for column in columns
        for n in _HORIZONS
    )


def _sums_sql(prefix: str) -> str:
    return ", ".join(
        f"(sum({value}) {_horizon_filter(n)})::BIGINT AS {prefix}_sum_{value}_last_{n}_days"
        for value in ("reordered", "1")
        for n in _HORIZONS
    )


def _share_sql(numerator: str, denominator: str, name: str, days: int) -> str:
    suffix = f"last_{days}_days"
    return f"coalesce({numerator}_{suffix} / nullif({denominator}_{suffix}, 0), 0) AS {name}_{suffix}"


ORDERS_WITH_DAYS = """
SELECT *, coalesce(
    (SELECT sum(later.days_since_prior_order::DOUBLE) FROM grocery_orders later
        WHERE later.user_id = o.user_id AND later.order_number > o.order_number),
    CASE WHEN days_since_prior_order IS NOT NULL THEN 0 END) AS days_prior_to_last_order
FROM grocery_orders o
"""

ORDER_DETAILS = f"""
SELECT eval_set, user_id, order_number, order_id, order_dow, order_hour_of_day,
    days_since_prior_order, days_prior_to_last_order, product_id, aisle_id, department_id, reordered
FROM grocery_lines JOIN ({ORDERS_WITH_DAYS}) USING (order_id) JOIN products USING (product_id)
"""

_HISTORY = f"(SELECT * FROM ({ORDER_DETAILS}) WHERE eval_set = 'prior')"

GLOBAL_METRICS = f"""
SELECT {_distinct_counts_sql("global", "order_id", "user_id", "product_id", "department_id", "aisle_id")}
FROM {_HISTORY}
"""

PRODUCT_METRICS = f"""
SELECT product_id, {_distinct_counts_sql("product", "order_id", "user_id")}, {_sums_sql("product")},
    aisle_id, department_id
FROM {_HISTORY} GROUP BY product_id, aisle_id, department_id
"""

USER_METRICS = f"""
SELECT *
FROM (SELECT user_id, {_distinct_counts_sql("user", "order_id", "product_id", "department_id", "aisle_id")},
        {_sums_sql("user")}
    FROM {_HISTORY} GROUP BY user_id)
JOIN (SELECT user_id, quantile_disc(size, 0.5) AS user_med_lines_per_order,
        quantile_disc(gap, 0.5) AS user_med_days_since_prior_order
    FROM (SELECT user_id, order_id, days_since_prior_order AS gap, count(*) AS size
        FROM {_HISTORY} GROUP BY ALL)
    GROUP BY user_id) USING (user_id)
"""

_PRODUCT_SHARES = ", ".join(
    _share_sql(numerator, denominator, f"product_shr_{name}", days)
    for days in _HORIZONS
    for name, numerator, denominator in (
        (
            "distinct_users",
            "product_cnt_distinct_user_id",
            "global_cnt_distinct_user_id",
        ),
        (
            "distinct_orders",
            "product_cnt_distinct_order_id",
            "global_cnt_distinct_order_id",
        ),
        ("reordered", "product_sum_reordered", "product_sum_1"),
    )
)
PRODUCT_FEATURES = f"""
SELECT product_id, coalesce(aisle_id, 0) AS aisle_id, coalesce(department_id, 0) AS department_id,
    {_PRODUCT_SHARES}
FROM ({PRODUCT_METRICS}), ({GLOBAL_METRICS})
"""

_USER_SHARES = ", ".join(
    _share_sql("user_sum_reordered", "user_sum_1", "user_shr_reordered", days)
    for days in _HORIZONS
)
USER_FEATURES = f"""
SELECT user_id, COLUMNS('user_cnt_'), user_med_lines_per_order,
    coalesce(user_med_days_since_prior_order, 0) AS user_med_days_since_prior_order, {_USER_SHARES}
FROM ({USER_METRICS})
"""

PURCHASE_LABELS = f"""
SELECT user_id, product_id, max((eval_set = 'train')::INT) AS label
FROM ({ORDER_DETAILS}) WHERE eval_set IN ('prior', 'train') GROUP BY ALL
"""

LABELED_FEATURES = f"""
SELECT * FROM ({PURCHASE_LABELS})
JOIN ({PRODUCT_FEATURES}) USING (product_id) JOIN ({USER_FEATURES}) USING (user_id)
"""

LABEL_BALANCE = f"""
SELECT count(*) AS instance_count, count(*) FILTER (label = 1) AS positive_count,
    100 * positive_count / nullif(instance_count, 0) AS positive_percent,
    (SELECT count(*) FROM ({PURCHASE_LABELS}) WHERE label = 1) - positive_count
        AS positives_without_features
FROM ({LABELED_FEATURES})
"""

KEY_VOCABULARIES = f"""
WITH inputs AS MATERIALIZED ({LABELED_FEATURES})
SELECT *, row_number() OVER (PARTITION BY feature_name ORDER BY key_value) - 1 AS key_index
FROM (SELECT 'aisle_id' AS feature_name, aisle_id AS key_value FROM inputs
    UNION SELECT 'department_id', department_id FROM inputs
    UNION SELECT 'user_id', user_id FROM inputs
    UNION SELECT 'product_id', product_id FROM inputs)
"""

EXACT_AISLE_SIMILARITY = f"""
WITH buyers AS (
    SELECT aisle_id, list(DISTINCT user_id) AS users FROM ({ORDER_DETAILS})
    WHERE aisle_id IS NOT NULL GROUP BY 1)
SELECT a.aisle_id AS aisle_a, b.aisle_id AS aisle_b,
    len(list_intersect(a.users, b.users)) / len(list_distinct(a.users || b.users)) AS similarity
FROM buyers a JOIN buyers b ON a.aisle_id < b.aisle_id
"""
