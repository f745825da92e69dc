"""DuckDB SQL equivalents of the queries in ``history``."""

from payrisk.plans.splits_sql import INVOICE_OUTCOMES

CUSTOMER_WINDOW = "PARTITION BY customer_id ORDER BY ref_month, invoice_id"
FORWARD_FILLED_AMOUNT = f"last_value(amount IGNORE NULLS) OVER ({CUSTOMER_WINDOW})"

FILLED_AMOUNTS = f"""
WITH carried AS (SELECT *, {FORWARD_FILLED_AMOUNT} AS known FROM invoices)
SELECT invoice_id, customer_id, ref_month, coalesce(known, (SELECT median(known) FROM carried)) AS amount,
       CASE WHEN carried.amount IS NOT NULL THEN 'given'
            WHEN known IS NOT NULL THEN 'carried' ELSE 'median' END AS origin
FROM carried
"""

DEFAULT_RECENCY = f"""
SELECT invoice_id, customer_id,
       i - 1 - max(CASE WHEN label = 1 THEN i END)
           OVER ({CUSTOMER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS recency,
       i - max(CASE WHEN label = 1 THEN i END)
           OVER ({CUSTOMER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS invoices_since_default
FROM (SELECT *, row_number() OVER ({CUSTOMER_WINDOW}) AS i FROM ({INVOICE_OUTCOMES}))
"""

MONTHLY_DEFAULT_HISTORY = f"""
SELECT *, count(*) OVER earlier AS months_active, coalesce(sum(is_bad) OVER earlier, 0)::BIGINT AS prior_default_months,
       CASE WHEN count(*) OVER recent = 3 THEN avg(is_bad) OVER recent ELSE 0 END AS recent_default_rate
FROM (SELECT customer_id, ref_month, count(*) AS n_invoices, max(label) AS is_bad
      FROM ({INVOICE_OUTCOMES}) GROUP BY ALL)
WINDOW earlier AS (PARTITION BY customer_id ORDER BY ref_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       recent AS (PARTITION BY customer_id ORDER BY ref_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""

DELAY_HISTORY = f"""
SELECT m.customer_id, m.ref_month, count(i.invoice_id) AS prior_invoices, avg(days_late) AS mean_delay,
       max(days_late) AS max_delay, median(days_late::DOUBLE) AS median_delay, avg(label) AS late_share
FROM (SELECT DISTINCT customer_id, ref_month FROM invoices) m
LEFT JOIN ({INVOICE_OUTCOMES}) i ON i.customer_id = m.customer_id AND i.ref_month < m.ref_month
GROUP BY ALL
"""

DELAY_TREND = f"""
WITH months AS (SELECT customer_id, ref_month, avg(days_late) AS delay FROM ({INVOICE_OUTCOMES}) GROUP BY ALL)
SELECT m.customer_id, m.ref_month, count(e.delay)::INT AS n_months,
       CASE WHEN count(e.delay) >= 2
           THEN regr_slope(e.delay, date_diff('month', m.ref_month, e.ref_month)) END AS delay_slope
FROM months m
LEFT JOIN months e ON e.customer_id = m.customer_id AND date_diff('month', e.ref_month, m.ref_month) BETWEEN 1 AND 3
GROUP BY m.customer_id, m.ref_month
"""
