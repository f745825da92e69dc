"""DuckDB SQL equivalents of the queries in ``splits``."""

INVOICE_OUTCOMES = """
SELECT *, CAST(paid_date - due_date AS INT) AS days_late,
       CASE WHEN paid_date - due_date >= 5 THEN 1 ELSE 0 END AS label
FROM invoices
"""

SPLIT_INVOICES = f"""
SELECT *, row_number() OVER (ORDER BY ref_month, invoice_id) AS row_no, count(*) OVER () AS n_all,
       CASE WHEN row_no <= n_all * 4 // 5 THEN 'train' ELSE 'test' END AS split
FROM ({INVOICE_OUTCOMES})
"""

TRAINING_INVOICES = f"SELECT * FROM ({SPLIT_INVOICES}) WHERE split = 'train'"

DEFAULT_LABELS = f"""
SELECT invoice_id, customer_id, ref_month, days_late, label,
       CASE WHEN paid_date IS NULL THEN 1 ELSE label END AS strict_label
FROM ({INVOICE_OUTCOMES})
"""

TIME_SPLIT = f"SELECT invoice_id, ref_month, row_no, split FROM ({SPLIT_INVOICES})"

CUSTOMER_ORDER_SPLIT = """
SELECT invoice_id, customer_id, ref_month, row_number() OVER (ORDER BY customer_id, ref_month, invoice_id) AS row_no,
       CASE WHEN row_no <= count(*) OVER () * 4 // 5 THEN 'train' ELSE 'test' END AS split
FROM invoices
"""

THREE_WAY_SPLIT = f"""
SELECT invoice_id, ref_month,
       CASE WHEN row_no <= n_all * 3 // 5 THEN 'train' WHEN split = 'train' THEN 'validation' ELSE 'oot' END AS split
FROM ({SPLIT_INVOICES})
"""

VOLUME_BY_MONTH_SPLIT = f"SELECT ref_month, split, count(*) AS n_invoices FROM ({SPLIT_INVOICES}) GROUP BY ALL"

CLASS_BALANCE = f"""
SELECT split, label, count(*) AS n_invoices, count(*) / sum(count(*)) OVER (PARTITION BY split) AS label_share
FROM ({SPLIT_INVOICES}) GROUP BY split, label
"""

DEFAULT_RATE_BY_MONTH = f"""
SELECT ref_month, count(*) AS n_invoices, sum(label)::BIGINT AS n_bad, avg(label) AS default_rate
FROM ({TRAINING_INVOICES}) GROUP BY ref_month
"""
