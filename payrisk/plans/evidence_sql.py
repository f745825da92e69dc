"""DuckDB SQL equivalents of the queries in ``evidence``."""

from payrisk.models.variants import CATEGORICAL, ENGINEERED_NUMERIC
from payrisk.plans.distributions_sql import BINNED_VALUES
from payrisk.plans.splits_sql import SPLIT_INVOICES, TRAINING_INVOICES
from payrisk.plans.tables_sql import (
    ANALYSIS_TABLE,
    CUSTOMER_CATEGORIES,
    ENGINEERED_TRAINING_TABLE,
)

OUTCOME_COUNTS = (
    "count(*) FILTER (label = 0) AS n_good, count(*) FILTER (label = 1) AS n_bad"
)

# Compute WoE and information value. Expects a table named counts with columns feature, n_good and n_bad.
WOE_STATISTICS = """
SELECT *, n_good + n_bad AS n_obs, n_good / (sum(n_good) OVER (PARTITION BY feature) + 1e-9) AS g,
       n_bad / (sum(n_bad) OVER (PARTITION BY feature) + 1e-9) AS b, ln((g + 1e-9) / (b + 1e-9)) AS woe,
       (g - b) * woe AS iv
FROM counts
"""

CATEGORY_WOE = f"""
WITH described AS (
    SELECT label, printf('%.2f', rate + 0.0) AS rate, c.* EXCLUDE (customer_id)
    FROM ({TRAINING_INVOICES}) LEFT JOIN ({CUSTOMER_CATEGORIES}) c USING (customer_id)),
counts AS (
    SELECT feature, category, {OUTCOME_COUNTS}
    FROM (UNPIVOT described ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE category) GROUP BY feature, category)
{WOE_STATISTICS}
"""

RISK_DRIVER_REPORT = f"""
WITH evidence AS ({CATEGORY_WOE})
SELECT feature, false AS is_total, category, n_obs, n_good, n_bad,
       100 * n_obs / sum(n_obs) OVER (PARTITION BY feature) AS obs_pct,
       100 * n_good / n_obs AS good_row_pct, 100 * n_bad / n_obs AS bad_row_pct,
       100 * g AS good_col_pct, 100 * b AS bad_col_pct, g / (b + 1e-9) AS good_bad_ratio, woe, iv
FROM evidence
UNION ALL
SELECT feature, true, 'total', sum(n_obs)::BIGINT, sum(n_good)::BIGINT, sum(n_bad)::BIGINT, 100,
       100 * sum(n_good) / sum(n_obs), 100 * sum(n_bad) / sum(n_obs), 100, 100, NULL, NULL, sum(iv)
FROM evidence GROUP BY feature
"""

DEFAULT_RATE_RANKING = f"""
SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY n_bad / n_obs DESC, category)::INT AS place,
       n_obs, 100 * n_bad / n_obs AS bad_pct, 100 * n_good / n_obs AS good_pct, woe
FROM ({CATEGORY_WOE})
"""

WOE_BINNED_NUMERICS = f"""
WITH measured AS (UNPIVOT ({ANALYSIS_TABLE}) ON amount, prev_income, headcount INTO NAME feature VALUE v),
counts AS (SELECT feature, bin, bin_lo, bin_hi, {OUTCOME_COUNTS} FROM ({BINNED_VALUES}) GROUP BY ALL)
SELECT feature, bin, bin_lo, bin_hi, n_good, n_bad, woe, iv FROM ({WOE_STATISTICS})
"""

CALENDAR_DEFAULT_RANKING = f"""
WITH dated AS (
    SELECT label, day(due_date) AS due_day, month(due_date) AS due_month, due_date - issue_date AS payment_term
    FROM ({TRAINING_INVOICES})),
measured AS (UNPIVOT dated ON due_day, due_month, payment_term INTO NAME feature VALUE v),
counts AS (SELECT feature, bin, bin_lo, bin_hi, {OUTCOME_COUNTS} FROM ({BINNED_VALUES}) GROUP BY ALL)
SELECT feature, bin, bin_lo, bin_hi,
       row_number() OVER (PARTITION BY feature ORDER BY n_bad / n_obs DESC, bin)::INT AS place,
       n_obs, 100 * n_bad / n_obs AS bad_pct, woe
FROM ({WOE_STATISTICS})
"""

INFORMATION_VALUE_RANKING = f"""
WITH training AS MATERIALIZED (
    SELECT * REPLACE (rate + 0.0 AS rate) FROM ({ENGINEERED_TRAINING_TABLE}) WHERE split = 'train'),
measured AS (
    UNPIVOT (SELECT label, COLUMNS({list(ENGINEERED_NUMERIC)})::DOUBLE FROM training)
    ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE v),
categories AS (
    UNPIVOT (SELECT label, COLUMNS({list(CATEGORICAL)})::VARCHAR FROM training)
    ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE category),
counts AS (
    SELECT feature, {OUTCOME_COUNTS} FROM ({BINNED_VALUES}) GROUP BY feature, bin
    UNION ALL SELECT feature, {OUTCOME_COUNTS} FROM categories GROUP BY feature, category),
totals AS (
    SELECT feature, coalesce(sum(n_obs), 0)::BIGINT AS n_obs, count(iv)::INT AS n_groups,
           if(count(iv) > 1, sum(iv), 0) AS iv
    FROM (SELECT unnest({[*ENGINEERED_NUMERIC, *CATEGORICAL]}) AS feature) LEFT JOIN ({WOE_STATISTICS}) USING (feature)
    GROUP BY feature)
SELECT feature, row_number() OVER (ORDER BY iv DESC, feature)::INT AS place, n_obs, n_groups, iv FROM totals
"""

WOE_ENCODE = f"""
WITH evidence AS ({CATEGORY_WOE})
SELECT invoice_id, split, coalesce(s.woe, 0) AS segment_woe, coalesce(c.woe, 0) AS company_size_woe,
       coalesce(e.woe, 0) AS email_domain_woe
FROM ({SPLIT_INVOICES}) LEFT JOIN registry USING (customer_id)
LEFT JOIN evidence s ON s.feature = 'segment' AND s.category = segment
LEFT JOIN evidence c ON c.feature = 'company_size' AND c.category = company_size
LEFT JOIN evidence e ON e.feature = 'email_domain' AND e.category = email_domain
"""
