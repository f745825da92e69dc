"""DuckDB SQL equivalents of the queries in ``outliers``."""

from payrisk.plans.distributions_sql import MEASURE_VALUES, VALUE_SUMMARY


def _fences_sql(column: str) -> str:
    return f"""quantile_cont({column}, [0.25, 0.5, 0.75]) AS q,
               q[1] - 1.5 * (q[3] - q[1]) AS fence_lo, q[3] + 1.5 * (q[3] - q[1]) AS fence_hi"""


def _with_fences_sql(table: str, column: str) -> str:
    return f"""WITH fences AS (SELECT {_fences_sql(column)} FROM {table})
               SELECT *, (SELECT fence_lo FROM fences) AS fence_lo, (SELECT fence_hi FROM fences) AS fence_hi
               FROM {table}"""


FLAGGED_INVOICES = f"""
SELECT *, coalesce(amount NOT BETWEEN fence_lo AND fence_hi, false) AS is_outlier
FROM ({_with_fences_sql("invoices", "amount")})
"""

FLAGGED_PROFILE = f"""
SELECT *, coalesce(prev_income NOT BETWEEN fence_lo AND fence_hi, false) AS is_outlier
FROM ({_with_fences_sql("monthly_profile", "prev_income")})
"""

BOX_SUMMARY = f"""
WITH measured AS ({MEASURE_VALUES})
SELECT feature, count(*) AS n_values, min(v) FILTER (v >= fence_lo) AS whisker_lo,
       q[1] AS q25, q[2] AS q50, q[3] AS q75, max(v) FILTER (v <= fence_hi) AS whisker_hi,
       count(*) FILTER (v < fence_lo) AS n_below, count(*) FILTER (v > fence_hi) AS n_above
FROM measured JOIN (SELECT feature, {_fences_sql("v")} FROM measured GROUP BY feature) USING (feature) GROUP BY feature, q
"""

AMOUNT_OUTLIERS = f"""
SELECT * EXCLUDE (fence_lo, fence_hi, is_outlier), if(amount < fence_lo, 'low', 'high') AS side
FROM ({FLAGGED_INVOICES}) WHERE is_outlier
"""

INCOME_OUTLIERS = f"""
SELECT * EXCLUDE (fence_lo, fence_hi, is_outlier), if(prev_income < fence_lo, 'low', 'high') AS side
FROM ({FLAGGED_PROFILE}) WHERE is_outlier
"""

OUTLIER_SHARE = " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, max(fence_lo) AS fence_lo, max(fence_hi) AS fence_hi, count(*) AS n_rows,
               count(*) FILTER (is_outlier) AS n_outliers,
               count(DISTINCT customer_id) FILTER (is_outlier) AS n_customers,
               100 * n_outliers / nullif(n_rows, 0) AS outlier_pct
        FROM ({flagged_sql})"""
    for feature, flagged_sql in [
        ("amount", FLAGGED_INVOICES),
        ("prev_income", FLAGGED_PROFILE),
    ]
)

OUTLIER_COHORT_COMPARE = f"""
SELECT is_outlier, count(*) AS n_customers, avg(n) AS mean_invoices, avg(mean) AS mean_amount
FROM (SELECT customer_id, is_outlier, count(*) AS n, avg(amount) AS mean FROM ({FLAGGED_INVOICES})
      GROUP BY customer_id, is_outlier QUALIFY bool_or(is_outlier) OVER (PARTITION BY customer_id))
GROUP BY is_outlier
"""

DESCRIBE_BY_OUTLIER_FLAG = f"""
SELECT is_outlier, feature, {VALUE_SUMMARY}
FROM ({FLAGGED_PROFILE}) UNPIVOT INCLUDE NULLS (v FOR feature IN (prev_income, headcount)) GROUP BY is_outlier, feature
"""
