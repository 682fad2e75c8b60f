"""Reference DuckDB SQL for the shelf queries. Unlike the Spark code, it uses recursion and self-joins."""

_SERIES_WINDOW = "PARTITION BY store_id, sku ORDER BY stock_date"
_DAY_KEY = "stock_date, store_id, sku"

PHANTOM_INVENTORY = f"""
WITH opened AS (
    SELECT *,
        avg(total_sales_units) OVER ({_SERIES_WINDOW}) AS daily_sales_units,
        coalesce(lag(on_hand_inventory_units) OVER ({_SERIES_WINDOW}),
            on_hand_inventory_units::BIGINT + total_sales_units - replenishment_units
        ) AS start_on_hand_units
    FROM shelf_days)
SELECT {_DAY_KEY}, daily_sales_units, start_on_hand_units, replenishment_units, total_sales_units,
    coalesce(on_hand_inventory_units, 0) AS end_on_hand_units,
    start_on_hand_units + replenishment_units - total_sales_units - end_on_hand_units
        AS phantom_inventory,
    CASE WHEN phantom_inventory <> 0 AND abs(phantom_inventory) > 5 * daily_sales_units
        THEN 1 ELSE 0 END AS phantom_inventory_ind
FROM opened
"""

ESTIMATED_ON_HAND = f"""
WITH RECURSIVE cleaned AS MATERIALIZED (
    SELECT {_DAY_KEY}, row_number() OVER ({_SERIES_WINDOW}) AS n,
        CASE WHEN d.on_hand_inventory_units < 0 THEN 0 ELSE d.on_hand_inventory_units END AS book,
        CASE WHEN d.replenishment_flag = 1 THEN coalesce(d.replenishment_units, 0) ELSE 0 END
            AS delivered,
        coalesce(d.total_sales_units, 0) AS sold,
        coalesce(p.phantom_inventory, 0) AS phantom
    FROM shelf_days d JOIN ({PHANTOM_INVENTORY}) p USING ({_DAY_KEY})),
carried AS (
    SELECT store_id, sku, n, 0::BIGINT AS estimate FROM cleaned WHERE n = 1
    UNION ALL
    SELECT c.store_id, c.sku, c.n, least(greatest(estimate + delivered - sold - phantom, 0), book)
    FROM carried b JOIN cleaned c ON c.store_id = b.store_id AND c.sku = b.sku AND c.n = b.n + 1)
SELECT {_DAY_KEY}, book AS on_hand_inventory_units, delivered AS replenishment_units,
    phantom AS phantom_inventory, estimate AS estimated_on_hand_inventory
FROM cleaned JOIN carried USING (store_id, sku, n)
"""

REPLENISHMENT_METRICS = f"""
WITH lagged AS (
    SELECT {_DAY_KEY}, replenishment_flag, total_sales_units,
        CASE WHEN replenishment_flag = 1
            THEN coalesce(lag(estimated_on_hand_inventory) OVER ({_SERIES_WINDOW}), 0) ELSE 0
        END AS prior_inventory
    FROM shelf_days JOIN ({ESTIMATED_ON_HAND}) USING ({_DAY_KEY})),
spans AS (
    SELECT *, avg(total_sales_units) OVER span AS mean_sales,
        CASE WHEN coalesce(replenishment_flag, 1) = 1
            THEN coalesce(sum(prior_inventory) OVER span
                / nullif(1 + coalesce(sum(replenishment_flag) OVER span, 0), 0), 0)
            ELSE 0 END::DOUBLE AS rolling_min_expected_stock
    FROM lagged WINDOW span AS ({_SERIES_WINDOW} ROWS 90 PRECEDING))
SELECT {_DAY_KEY}, prior_inventory, rolling_min_expected_stock,
    coalesce(last_value(nullif(rolling_min_expected_stock, 0) IGNORE NULLS) OVER ({_SERIES_WINDOW}), 0)
        AS min_expected_stock,
    coalesce(last_value(mean_sales IGNORE NULLS) OVER ({_SERIES_WINDOW}), 0) AS daily_sales_units
FROM spans
"""

SAFETY_STOCK_LEVELS = f"""
SELECT {_DAY_KEY},
    least(lead_time_in_dc, lead_time_in_transit, lead_time_on_order) AS min_lead_time,
    min_expected_stock, daily_sales_units,
    daily_sales_units * min_lead_time AS ss_sales_velocity,
    coalesce(nullif(
        CASE WHEN ss_sales_velocity IS NULL OR replenishment_flag <> 1 THEN 0
            ELSE least(min_expected_stock, ss_sales_velocity) END,
        0), min_expected_stock) AS safety_stock
FROM shelf_days JOIN ({REPLENISHMENT_METRICS}) USING ({_DAY_KEY})
LEFT JOIN (SELECT DISTINCT * FROM lead_times) USING (store_id, sku)
"""

SAFETY_STOCK_ALERTS = f"""
SELECT {_DAY_KEY}, estimated_on_hand_inventory, safety_stock,
    units_on_order::BIGINT + units_in_transit + units_in_dc AS inbound_units,
    (estimated_on_hand_inventory <= safety_stock)::INT AS on_hand_less_than_safety_stock,
    CASE WHEN on_hand_less_than_safety_stock = 1 AND inbound_units <> 0
        AND inbound_units < safety_stock - estimated_on_hand_inventory THEN 1 ELSE 0
    END AS insufficient_inbound_units
FROM shelf_days
JOIN ({ESTIMATED_ON_HAND}) USING ({_DAY_KEY})
JOIN ({SAFETY_STOCK_LEVELS}) USING ({_DAY_KEY})
"""

LEAD_TIME_ALERTS = f"""
WITH granted AS MATERIALIZED (
    SELECT {_DAY_KEY},
        CASE WHEN on_hand_less_than_safety_stock = 1 AND inbound_units <> 0
            AND inbound_units >= safety_stock - estimated_on_hand_inventory
        THEN 1 + greatest(coalesce(lead_time_in_dc, 0), coalesce(lead_time_in_transit, 0),
            coalesce(lead_time_on_order, 0)) END AS lead_time
    FROM ({SAFETY_STOCK_ALERTS})
    LEFT JOIN (SELECT DISTINCT * FROM lead_times) USING (store_id, sku))
SELECT a.stock_date, a.store_id, a.sku, a.lead_time,
    max(b.stock_date) AS lead_date, max(b.lead_time) AS prev_lead_time,
    CASE WHEN a.lead_time IS NULL AND a.stock_date - max(b.stock_date) >= max(b.lead_time)
        THEN 1 ELSE 0 END AS insufficient_lead_time
FROM granted a LEFT JOIN (SELECT * FROM granted WHERE lead_time IS NOT NULL) b
    ON a.store_id = b.store_id AND a.sku = b.sku AND b.stock_date < a.stock_date
GROUP BY a.stock_date, a.store_id, a.sku, a.lead_time
"""

ZERO_SALES_ALERTS = f"""
WITH runs AS (
    SELECT *, count(*) FILTER (total_sales_units <> 0) OVER ({_SERIES_WINDOW}) AS run FROM shelf_days),
counted AS (
    SELECT {_DAY_KEY},
        count(*) OVER (PARTITION BY store_id, sku) AS total_days,
        count(*) FILTER (total_sales_units = 0) OVER (PARTITION BY store_id, sku)
            AS total_zero_sales_days,
        count(*) FILTER (total_sales_units = 0)
            OVER (PARTITION BY store_id, sku, run ORDER BY stock_date) AS total_days_wo_sales
    FROM runs)
SELECT {_DAY_KEY}, total_days, total_zero_sales_days,
    total_zero_sales_days / total_days AS zero_sales_day_probability, total_days_wo_sales,
    pow(zero_sales_day_probability, total_days_wo_sales) AS zero_sales_probability,
    (zero_sales_probability < 0.05)::INT AS no_sales_flag
FROM counted
"""

INVENTORY_FLAGS = f"""
SELECT {_DAY_KEY}, d.product_category, d.total_sales_units,
    (s.on_hand_less_than_safety_stock = 1
        AND s.insufficient_inbound_units + l.insufficient_lead_time > 0)::INT AS oos_alert,
    m.daily_sales_units, z.no_sales_flag AS zero_sales_flag,
    p.phantom_inventory, p.phantom_inventory_ind
FROM shelf_days d
JOIN ({SAFETY_STOCK_ALERTS}) s USING ({_DAY_KEY})
JOIN ({LEAD_TIME_ALERTS}) l USING ({_DAY_KEY})
JOIN ({REPLENISHMENT_METRICS}) m USING ({_DAY_KEY})
JOIN ({ZERO_SALES_ALERTS}) z USING ({_DAY_KEY})
JOIN ({PHANTOM_INVENTORY}) p USING ({_DAY_KEY})
"""

# Smoothed level of each series after its first n observations, starting at n = 0.
SALES_LEVELS = f"""
WITH RECURSIVE observed AS MATERIALIZED (
    SELECT store_id, sku, total_sales_units AS y, row_number() OVER ({_SERIES_WINDOW}) AS n
    FROM shelf_days WHERE total_sales_units IS NOT NULL),
levels AS (
    SELECT store_id, sku, 0::BIGINT AS n,
        CASE WHEN count(*) >= 10 THEN sum(y * (7 - n)) FILTER (n <= 10) / 15
            ELSE arg_min(y, n) END::DOUBLE AS level
    FROM observed GROUP BY store_id, sku
    UNION ALL
    SELECT o.store_id, o.sku, o.n, 0.8::DOUBLE * y + 0.2::DOUBLE * level
    FROM levels l JOIN observed o ON o.store_id = l.store_id AND o.sku = l.sku AND o.n = l.n + 1)
SELECT * FROM levels
"""

SALES_FORECAST = f"""
SELECT {_DAY_KEY}, round(level)::BIGINT::FLOAT AS predicted_sales_units
FROM (SELECT *, count(total_sales_units)
        OVER ({_SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n FROM shelf_days)
LEFT JOIN ({SALES_LEVELS}) USING (store_id, sku, n)
"""

OFF_SALES_ALERTS = f"""
WITH missed AS (
    SELECT *, coalesce(predicted_sales_units::DOUBLE - total_sales_units, 0) AS miss
    FROM shelf_days JOIN ({SALES_FORECAST}) USING ({_DAY_KEY})),
trends AS (
    SELECT {_DAY_KEY}, predicted_sales_units, miss AS units_difference,
        CASE WHEN miss > lag(miss, 1) OVER days AND lag(miss, 1) OVER days > lag(miss, 2) OVER days
            AND lag(miss, 2) OVER days > lag(miss, 3) OVER days THEN 1 ELSE 0
        END AS osa_alert_inc_deviation,
        avg(total_sales_units) OVER four AS sales_4day_avg,
        avg(predicted_sales_units) OVER four AS predictions_4day_avg
    FROM missed WINDOW days AS ({_SERIES_WINDOW}), four AS ({_SERIES_WINDOW} ROWS 3 PRECEDING))
SELECT *,
    coalesce((predictions_4day_avg - sales_4day_avg) / nullif(predictions_4day_avg + 1, 0), 0)
        AS deviation,
    (deviation > 0.2::DOUBLE AND osa_alert_inc_deviation = 1)::INT AS off_sales_alert
FROM trends
"""

AVAILABILITY_REPORT = f"""
SELECT {_DAY_KEY}, predicted_sales_units, off_sales_alert, oos_alert, zero_sales_flag,
    phantom_inventory, phantom_inventory_ind
FROM ({INVENTORY_FLAGS}) JOIN ({OFF_SALES_ALERTS}) USING ({_DAY_KEY})
"""

ALERT_SUMMARY = f"""
WITH alerts AS (
    SELECT *, oos_alert + zero_sales_flag + phantom_inventory_ind + off_sales_alert > 0 AS alerted
    FROM shelf_days JOIN ({AVAILABILITY_REPORT}) USING ({_DAY_KEY}))
SELECT store_id, product_category, (year(stock_date) * 100 + month(stock_date))::INT AS month_id,
    count(*) AS sku_days,
    count(*) FILTER (oos_alert = 1) AS oos_days,
    count(*) FILTER (zero_sales_flag = 1) AS zero_sales_days,
    count(*) FILTER (phantom_inventory_ind = 1) AS phantom_days,
    count(*) FILTER (off_sales_alert = 1) AS off_sales_days,
    count(*) FILTER (alerted) AS alert_days,
    count(DISTINCT sku) FILTER (alerted) AS alerted_skus
FROM alerts GROUP BY ALL
"""

FORECAST_ACCURACY = f"""
SELECT store_id, sku, count(total_sales_units) AS scored_days,
    avg(pow(predicted_sales_units::DOUBLE - total_sales_units, 2)) AS mse,
    avg(predicted_sales_units::DOUBLE - total_sales_units) AS mean_error
FROM shelf_days JOIN ({SALES_FORECAST}) USING ({_DAY_KEY})
GROUP BY ALL
"""

RECENT_WINDOW = f"""
WITH marked AS (
    SELECT *, stock_date BETWEEN DATE '2021-06-15' AND DATE '2021-06-25' AS near,
        row_number() OVER (PARTITION BY store_id, sku ORDER BY stock_date DESC) AS from_end
    FROM shelf_days JOIN ({SALES_FORECAST}) USING ({_DAY_KEY})),
judged AS (
    SELECT *, count(*) FILTER (near) OVER (PARTITION BY store_id, sku) < 10 AS used_fallback
    FROM marked)
SELECT {_DAY_KEY}, used_fallback,
    CASE WHEN used_fallback THEN from_end > 5 ELSE stock_date <= DATE '2021-06-20' END AS is_past,
    predicted_sales_units, CASE WHEN is_past THEN total_sales_units END AS actual_sales_units
FROM judged WHERE CASE WHEN used_fallback THEN from_end <= 10 ELSE near END
"""


def _forward_fill_sql(column: str) -> str:
    return f"last_value({column} IGNORE NULLS) OVER ({_SERIES_WINDOW}) AS {column}"


PREPARED_PANEL = f"""
WITH calendar AS (
    SELECT store_id, sku, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS stock_date
    FROM (SELECT store_id, sku, min(stock_date) AS first, max(stock_date) AS last
        FROM shelf_days GROUP BY ALL))
SELECT {_DAY_KEY}, {_forward_fill_sql("product_category")}, {_forward_fill_sql("on_hand_inventory_units")},
    coalesce(d.total_sales_units, 0) AS total_sales_units,
    coalesce(d.replenishment_units, 0) AS replenishment_units,
    coalesce(d.replenishment_flag, (d.replenishment_units > 0)::INT, 0) AS replenishment_flag,
    {_forward_fill_sql("units_on_order")}, {_forward_fill_sql("units_in_transit")}, {_forward_fill_sql("units_in_dc")},
    given IS NULL AS is_added
FROM calendar LEFT JOIN (SELECT *, true AS given FROM shelf_days) d USING ({_DAY_KEY})
"""
