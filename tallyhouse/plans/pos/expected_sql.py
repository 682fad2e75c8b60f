"""DuckDB reference queries for the expected point-of-sale results."""


def _json_integer_sql(document: str, path: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string({document}, '{path}') AS {sql_type}) END"""


VALIDATED_MESSAGES = rf"""
WITH texts AS (SELECT *, try(decode(body)) AS content FROM pos_messages),
documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(content) THEN content END::JSON AS doc FROM texts),
fields AS (
    SELECT message_id, device_id, enqueued_time, doc,
        json_extract_string(doc, '$.trans_id') AS trans_id,
        json_extract_string(doc, '$.date_time') AS time_text,
        CASE WHEN regexp_matches(time_text, '^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d')
            THEN try_cast(time_text AS TIMESTAMP) END AS date_time
    FROM documents)
SELECT *, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
    WHEN trans_id IS NULL OR date_time IS NULL THEN 'incomplete'
    WHEN coalesce(json_array_length(doc, '$.items'), 0) = 0 THEN 'no_items'
    WHEN enqueued_time > date_time + INTERVAL 1 HOUR THEN 'late' END AS fault
FROM fields
"""

MESSAGE_AUDIT = f"""
SELECT device_id, outcome, count(*) AS messages
FROM (SELECT device_id, coalesce(fault,
        CASE row_number() OVER (PARTITION BY fault, trans_id ORDER BY enqueued_time, message_id)
            WHEN 1 THEN 'accepted' ELSE 'repeat' END) AS outcome
    FROM ({VALIDATED_MESSAGES}))
GROUP BY ALL
"""

CHANGE_LINES = f"""
WITH listed AS (
    SELECT *, json_extract(doc, '$.items[*]') AS items
    FROM ({VALIDATED_MESSAGES}) WHERE fault IS NULL),
entries AS (
    SELECT trans_id, date_time, enqueued_time, message_id,
        {_json_integer_sql("doc", "$.store_id", "BIGINT")} AS store_id,
        {_json_integer_sql("doc", "$.change_type_id", "INT")} AS change_type_id,
        unnest(items) AS entry, generate_subscripts(items, 1) AS place
    FROM listed),
typed AS (
    SELECT *, {_json_integer_sql("entry", "$.item_id", "BIGINT")} AS item_id,
        {_json_integer_sql("entry", "$.quantity", "INT")} AS quantity
    FROM entries)
SELECT trans_id, store_id, date_time, change_type_id, item_id, quantity
FROM typed WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trans_id, item_id ORDER BY enqueued_time, message_id, place) = 1
"""

LATEST_COUNTS = """
SELECT item_id, employee_id, store_id, date_time, quantity FROM stock_counts
WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND date_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY date_time DESC, arrived_at DESC,
    row_no DESC, quantity DESC NULLS LAST, employee_id DESC NULLS LAST) = 1
"""

CURRENT_INVENTORY = f"""
WITH moves AS (
    SELECT * FROM ({CHANGE_LINES}) JOIN stores USING (store_id)
    WHERE change_type_id IN (-1, 1, 2, 3) OR (change_type_id = 4 AND store_name <> 'online'))
SELECT c.store_id, c.item_id, c.quantity AS snapshot_quantity,
    coalesce(sum(m.quantity), 0)::BIGINT AS change_quantity,
    (c.quantity + coalesce(sum(m.quantity), 0))::BIGINT AS current_quantity,
    greatest(c.date_time, max(m.date_time)) AS date_time
FROM ({LATEST_COUNTS}) c
LEFT JOIN moves m
    ON m.store_id = c.store_id AND m.item_id = c.item_id AND m.date_time >= c.date_time
GROUP BY c.store_id, c.item_id, c.quantity, c.date_time
"""

BELOW_SAFETY_STOCK = f"""
SELECT store_id, item_id, supplier_id, current_quantity, safety_stock_quantity,
    safety_stock_quantity - current_quantity AS shortfall
FROM ({CURRENT_INVENTORY}) JOIN products ON product_id = item_id
WHERE current_quantity <= safety_stock_quantity
"""

LOWEST_STOCK = f"""
SELECT row_number() OVER (ORDER BY current_quantity, date_time DESC, store_id, item_id)::INT
        AS stock_rank,
    store_id, item_id, current_quantity, date_time
FROM ({CURRENT_INVENTORY}) WHERE current_quantity IS NOT NULL
QUALIFY stock_rank <= 100
"""

TRANSACTION_DOCUMENTS = f"""
WITH grouped AS (
    SELECT date_time,
        CASE WHEN trans_id LIKE '{{%}}' THEN trans_id[2:-2] ELSE trans_id END AS bare_id,
        min(store_id) AS store_id, min(change_type_id) AS change_type_id, count(*) AS item_count,
        string_agg(concat('{{"item_id":', item_id, ',"quantity":' || quantity, '}}'), ','
            ORDER BY item_id, quantity NULLS FIRST) AS items
    FROM ({CHANGE_LINES}) GROUP BY ALL)
SELECT date_time, bare_id AS trans_id, store_id, change_type_id, item_count,
    concat('{{"date_time":"', strftime(date_time, '%Y-%m-%dT%H:%M:%S.%gZ'), '","trans_id":',
        to_json(bare_id)::VARCHAR, ',"store_id":' || store_id,
        ',"change_type_id":' || change_type_id, ',"items":[', items, ']}}') AS document
FROM grouped
"""

COUNT_RECONCILIATION = f"""
WITH moves AS (
    SELECT * FROM ({CHANGE_LINES}) JOIN stores USING (store_id)
    WHERE change_type_id IN (-1, 1, 2, 3) OR (change_type_id = 4 AND store_name <> 'online')),
counts AS (
    SELECT * FROM stock_counts
    WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND date_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id, date_time
        ORDER BY arrived_at DESC, row_no DESC, quantity DESC NULLS LAST) = 1),
stretches AS (
    SELECT store_id, item_id, date_time, quantity AS counted_quantity,
        lag(date_time) OVER item AS previous_date_time, lag(quantity) OVER item AS previous_quantity
    FROM counts WINDOW item AS (PARTITION BY store_id, item_id ORDER BY date_time)
    QUALIFY previous_date_time IS NOT NULL),
summed AS (
    SELECT s.*, coalesce(sum(m.quantity), 0)::BIGINT AS change_quantity
    FROM stretches s LEFT JOIN moves m ON m.store_id = s.store_id AND m.item_id = s.item_id
        AND m.date_time >= s.previous_date_time AND m.date_time < s.date_time
    GROUP BY ALL)
SELECT *, previous_quantity + change_quantity AS expected_quantity,
    expected_quantity - counted_quantity AS unexplained_quantity
FROM summed
"""
