"""DuckDB reference queries for sales results, including the exact counts that sketches estimate."""

_CATEGORIES = ("ECONOMY", "PROMO", "STANDARD")
_STATS = {"min": "min", "max": "max", "avg": "avg", "stdev": "stddev_samp"}

SALES_LINES = """
SELECT o_custkey AS customer_id, l_orderkey AS ticket_number, l_suppkey AS store_id,
    l_quantity AS quantity,
    CASE WHEN l_returnflag = 'R' THEN -1 ELSE 1 END * (l_extendedprice * (1 - l_discount))
        AS net_paid,
    o_orderdate::DATE AS sale_date, isodow(o_orderdate) > 5 AS is_weekend, p_type AS category,
    (year(o_orderdate) * 100 + month(o_orderdate))::INT AS month_id
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
WHERE o_orderdate IS NOT NULL
"""

_CUSTOMER_LINES = f"(SELECT * FROM ({SALES_LINES}) WHERE customer_id IS NOT NULL)"

MONTHLY_SHIPMENTS = """
SELECT (year(l_shipdate) * 100 + month(l_shipdate))::INT AS month_id, count(*) AS line_count,
    count(DISTINCT l_orderkey) AS order_count, sum(l_quantity) AS total_quantity,
    min(l_shipdate)::DATE AS first_day, max(l_shipdate)::DATE AS last_day
FROM lineitem WHERE l_shipdate IS NOT NULL GROUP BY 1
"""

_PIVOT_COLUMNS = ", ".join(
    f"""coalesce(sum(net_paid) FILTER (net_paid > 0 AND category = '{category}'
        AND month_id = {month}), 0) AS total_sales_{category.lower()}_{month}"""
    for category in _CATEGORIES
    for month in (200012, 200011, 200010)
)
CUSTOMER_SALES_GRID = (
    f"SELECT customer_id, {_PIVOT_COLUMNS} FROM {_CUSTOMER_LINES} GROUP BY 1"
)

CUSTOMER_TOTALS = f"""
SELECT *, total_sales / total_trans AS sales_per_trans, (promo_trans > 0)::INT AS is_promo_buyer
FROM (
    SELECT customer_id, coalesce(sum(net_paid) FILTER (net_paid > 0), 0) AS total_sales,
        count(DISTINCT ticket_number) AS total_trans,
        count(DISTINCT ticket_number) FILTER (category = 'PROMO') AS promo_trans,
        avg(net_paid) FILTER (net_paid > 0 AND category = 'PROMO') AS avg_promo_sale
    FROM {_CUSTOMER_LINES} GROUP BY 1)
"""

_MONTH_STATS = ", ".join(
    f"{call}(takings) AS total_sales_{stat}" for stat, call in _STATS.items()
)
CUSTOMER_MONTHLY_STATS = f"""
WITH months AS (
    SELECT customer_id, unnest(range(200001, 200013)) AS month_id
    FROM (SELECT DISTINCT customer_id FROM {_CUSTOMER_LINES})),
cells AS (
    SELECT customer_id, month_id, coalesce(sum(net_paid) FILTER (net_paid > 0), 0) AS takings
    FROM months LEFT JOIN {_CUSTOMER_LINES} USING (customer_id, month_id) GROUP BY 1, 2)
SELECT customer_id, {_MONTH_STATS} FROM cells GROUP BY 1
"""

_CATEGORY_STATS = ", ".join(
    f"{call}(takings) FILTER (category = '{category}') AS {category.lower()}_{stat}"
    for category in _CATEGORIES
    for stat, call in _STATS.items()
)
CUSTOMER_CATEGORY_STATS = f"""
SELECT customer_id, {_CATEGORY_STATS}
FROM (
    SELECT customer_id, category, month_id,
        sum(net_paid) FILTER (net_paid > 0 AND month_id BETWEEN 200001 AND 200012) AS takings
    FROM {_CUSTOMER_LINES} GROUP BY 1, 2, 3)
GROUP BY 1
"""

EXACT_CUSTOMER_TRANSACTIONS = f"""
SELECT customer_id,
    count(DISTINCT ticket_number) FILTER (category = 'PROMO') AS promo_trans,
    count(DISTINCT ticket_number) FILTER (month_id = 200012) AS month_trans
FROM {_CUSTOMER_LINES} GROUP BY 1
"""

EXACT_CUSTOMER_OVERLAP = f"""
SELECT customer_id, count(DISTINCT ticket_number) FILTER (category = 'PROMO' AND month_id = 200012)
    AS total_trans_promo_1m
FROM {_CUSTOMER_LINES} GROUP BY 1
"""

EXACT_TRANSACTION_ROLLUP = f"""
WITH sales AS ({SALES_LINES})
SELECT 'month' AS grain, month_id::VARCHAR AS group_name, count(*) AS line_count,
    count(DISTINCT ticket_number) AS transactions
FROM sales GROUP BY 2
UNION ALL
SELECT 'category', coalesce(category, ''), count(*), count(DISTINCT ticket_number)
FROM sales GROUP BY 2
UNION ALL
SELECT 'all', 'all', count(*), count(DISTINCT ticket_number) FROM sales
"""


def _median_gap_join_sql(condition: str, alias: str) -> str:
    return f"""LEFT JOIN (
        SELECT customer_id, median(gap)::DOUBLE AS {alias} FROM (
            SELECT customer_id,
                sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
            FROM (SELECT DISTINCT customer_id, sale_date FROM {_CUSTOMER_LINES}
                WHERE net_paid > 0 AND {condition}))
        GROUP BY ALL) USING (customer_id)"""


_CATEGORY_GAPS = " ".join(
    _median_gap_join_sql(f"category = '{name}'", f"median_gap_days_{name.lower()}")
    for name in _CATEGORIES
)

PURCHASE_FREQUENCY = f"""
SELECT * FROM (
    SELECT customer_id, count(DISTINCT sale_date) FILTER (net_paid > 0) AS shopping_days
    FROM {_CUSTOMER_LINES} GROUP BY ALL)
{_median_gap_join_sql("true", "median_gap_days")} {_CATEGORY_GAPS}
"""
