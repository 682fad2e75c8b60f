"""Reference DuckDB SQL for the deterministic churn queries."""

PAYMENT_ONE_HOT = """
SELECT customer_id, payment_method,
    CASE payment_method WHEN 'Invoice' THEN 1 ELSE 0 END AS payment_invoice,
    CASE payment_method WHEN 'Card' THEN 1 ELSE 0 END AS payment_card,
    CASE payment_method WHEN 'Direct debit' THEN 1 ELSE 0 END AS payment_direct_debit,
    CASE payment_method WHEN 'Transfer' THEN 1 ELSE 0 END AS payment_transfer
FROM subscribers
"""
