"""DuckDB reference queries for the buy-again baseline."""

_PURCHASES = "grocery_lines JOIN grocery_orders USING (order_id) JOIN products USING (product_id)"

BUY_AGAIN_LISTS = f"""
SELECT user_id, product_id, count(DISTINCT order_id) AS score,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id)::INT AS product_rank
FROM {_PURCHASES} WHERE eval_set = 'prior'
GROUP BY user_id, product_id QUALIFY product_rank <= 10
"""

BUY_AGAIN_QUALITY = f"""
WITH relevant AS (
    SELECT *,
        count(product_rank) OVER (PARTITION BY user_id ORDER BY product_rank NULLS LAST) AS hits,
        product_id = min(product_id) OVER (PARTITION BY user_id) AS is_lowest
    FROM (SELECT DISTINCT user_id, product_id FROM {_PURCHASES} WHERE eval_set = 'train')
    LEFT JOIN ({BUY_AGAIN_LISTS}) USING (user_id, product_id))
SELECT count(*) AS user_count, avg(whole) AS map_at_10, avg(single) AS single_item_map_at_10
FROM (SELECT coalesce(sum(hits / product_rank), 0) / least(count(*), 10) AS whole,
        coalesce(max(1 / product_rank) FILTER (is_lowest), 0) AS single
    FROM relevant GROUP BY user_id)
"""
