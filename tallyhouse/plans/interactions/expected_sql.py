"""DuckDB reference queries for the expected interaction results."""

INTERACTIONS = """
SELECT user_id, product_id, CASE WHEN reordered = 1 THEN 1 ELSE 0 END AS label
FROM grocery_lines JOIN grocery_orders USING (order_id) WHERE product_id IS NOT NULL
"""

LABEL_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, count(*) AS group_count, avg(n) AS label_mean,
        stddev_samp(n) AS label_std, min(n) AS label_min, quantile_cont(n, 0.25) AS label_q25,
        quantile_cont(n, 0.5) AS label_q50, quantile_cont(n, 0.75) AS label_q75, max(n) AS label_max
    FROM (SELECT sum(label)::BIGINT AS n FROM ({INTERACTIONS}) GROUP BY {keys})
    """ for grain, keys in {"user": "user_id", "pair": "user_id, product_id"}.items())
