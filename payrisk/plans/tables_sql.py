"""DuckDB SQL equivalents of the queries in ``tables``."""

from payrisk.functions.codes import UNASSIGNED_AREA_CODES
from payrisk.plans.history_sql import FORWARD_FILLED_AMOUNT
from payrisk.plans.splits_sql import INVOICE_OUTCOMES, SPLIT_INVOICES, TRAINING_INVOICES

IS_UNASSIGNED = f"area_code IN {tuple(UNASSIGNED_AREA_CODES)}"

CLEAN_REGISTRY = f"""
SELECT *, CASE WHEN area_code NOT IN ('', 'INVÁLIDO') THEN area_code[1] END AS area_region,
       CASE WHEN regexp_full_match(postal_prefix, '[0-9]+')
           THEN (ltrim(postal_prefix, '0') || '0')[1] END AS postal_region
FROM (
    SELECT * REPLACE (
        CASE WHEN area_code LIKE '(%' OR {IS_UNASSIGNED} THEN 'INVÁLIDO' ELSE area_code END AS area_code,
        CASE WHEN is_individual = 'X' THEN 1 WHEN is_individual IS NULL THEN 0 END AS is_individual,
        nullif(postal_prefix, 'na') AS postal_prefix)
    FROM registry)
"""

CUSTOMER_CATEGORIES = f"""
SELECT customer_id, CASE WHEN is_individual = 1 THEN 'SIM' ELSE 'NÃO' END AS is_individual,
       segment, email_domain, company_size, area_region, postal_region
FROM ({CLEAN_REGISTRY})
"""

CLEAN_PROFILE = """
SELECT customer_id, ref_month, last_value(prev_income IGNORE NULLS) OVER so_far AS prev_income,
       last_value(headcount IGNORE NULLS) OVER so_far AS headcount
FROM monthly_profile WHERE customer_id IN (SELECT customer_id FROM registry)
WINDOW so_far AS (PARTITION BY customer_id ORDER BY ref_month)
"""

CUSTOMER_JOINS = f"""
LEFT JOIN ({CLEAN_REGISTRY}) USING (customer_id) LEFT JOIN ({CLEAN_PROFILE}) USING (customer_id, ref_month)
"""

LABELLED_INVOICES = f"""
SELECT * FROM (SELECT * EXCLUDE (days_late) REPLACE ({FORWARD_FILLED_AMOUNT} AS amount)
    FROM ({INVOICE_OUTCOMES})) {CUSTOMER_JOINS}
"""

ANALYSIS_TABLE = f"""
WITH carried AS (SELECT * REPLACE ({FORWARD_FILLED_AMOUNT} AS amount) FROM ({TRAINING_INVOICES})),
profile AS (
    SELECT customer_id, ref_month, coalesce(prev_income, median(prev_income) OVER ()) AS prev_income,
           coalesce(headcount, median(headcount) OVER ()) AS headcount
    FROM ({CLEAN_PROFILE}) WHERE customer_id IN (SELECT customer_id FROM carried))
SELECT invoice_id, customer_id, ref_month, coalesce(amount, (SELECT median(amount) FROM carried)) AS amount, rate,
       days_late, label, is_individual, segment, email_domain, company_size, area_region, postal_region,
       prev_income, headcount
FROM carried LEFT JOIN ({CUSTOMER_CATEGORIES}) USING (customer_id) LEFT JOIN profile USING (customer_id, ref_month)
"""

BASELINE_COLUMNS = """
amount, rate, is_individual, segment, company_size, area_region, postal_region, prev_income, headcount,
day(due_date)::INT AS due_day, month(due_date)::INT AS due_month, (due_date - issue_date)::INT AS payment_term,
day(ref_month)::INT AS ref_day, month(ref_month)::INT AS ref_month_no,
date_diff('month', signup_date, ref_month)::INT AS tenure_months
"""

TRAINING_TABLE = f"SELECT invoice_id, customer_id, ref_month, label, {BASELINE_COLUMNS} FROM ({LABELLED_INVOICES})"

PAST_ROWS = f"SELECT *, false AS is_open FROM ({INVOICE_OUTCOMES})"
OPEN_ROWS = "SELECT *, NULL::INT AS label, true AS is_open FROM open_invoices"

# Computes all features for each row of `timeline`, which the enclosing query must define.
TIMELINE_FEATURES = f"""
WITH carried AS (
    SELECT * REPLACE (last_value(amount IGNORE NULLS) OVER so_far AS amount), row_number() OVER so_far AS i
    FROM timeline WINDOW so_far AS (PARTITION BY customer_id ORDER BY ref_month, is_open, invoice_id)),
trailed AS (
    SELECT *, CASE WHEN count(amount) OVER previous = 3
        THEN avg(amount) OVER previous ELSE 0 END AS trailing_mean_amount
    FROM carried WINDOW previous AS (PARTITION BY customer_id ORDER BY i ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
months AS (SELECT customer_id, ref_month, max(label) AS is_bad FROM timeline GROUP BY ALL),
record AS (
    SELECT m.customer_id, m.ref_month, coalesce(sum(e.is_bad), 0)::BIGINT AS prior_default_months,
           CASE WHEN count(e.is_bad) >= 3 THEN list_avg(list(e.is_bad ORDER BY e.ref_month DESC)[1:3]) ELSE 0 END
               AS recent_default_rate
    FROM months m LEFT JOIN months e
        ON e.customer_id = m.customer_id AND e.ref_month < m.ref_month AND e.is_bad IS NOT NULL
    GROUP BY m.customer_id, m.ref_month)
SELECT is_open, invoice_id, customer_id, ref_month, label, {BASELINE_COLUMNS},
       coalesce(amount / nullif(prev_income, 0), 0) AS debt_to_income,
       coalesce(amount / nullif(headcount, 0), 0) AS amount_per_employee,
       trailing_mean_amount, coalesce(amount / nullif(trailing_mean_amount, 0), 0) AS payment_shock,
       prior_default_months, recent_default_rate, i - 1 AS prior_invoice_count
FROM trailed JOIN record USING (customer_id, ref_month) {CUSTOMER_JOINS}
"""

ENGINEERED_TRAINING_TABLE = f"""
WITH timeline AS ({PAST_ROWS})
SELECT * EXCLUDE (is_open)
FROM (SELECT invoice_id, customer_id, ref_month, split FROM ({SPLIT_INVOICES}))
JOIN ({TIMELINE_FEATURES}) USING (invoice_id, customer_id, ref_month)
"""

BEHAVIOUR_FEATURES = f"""
SELECT invoice_id, customer_id, ref_month, debt_to_income, amount_per_employee, trailing_mean_amount, payment_shock,
       prior_default_months, recent_default_rate, prior_invoice_count
FROM ({ENGINEERED_TRAINING_TABLE})
"""

SCORING_TABLE = f"WITH timeline AS ({OPEN_ROWS}) SELECT * EXCLUDE (is_open, label) FROM ({TIMELINE_FEATURES})"

SCORING_TABLE_WITH_HISTORY = f"""
WITH timeline AS ({PAST_ROWS} UNION ALL BY NAME {OPEN_ROWS})
SELECT * EXCLUDE (is_open, label) FROM ({TIMELINE_FEATURES}) WHERE is_open
"""
