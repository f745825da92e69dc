"""DuckDB SQL equivalents of the queries in ``distributions``."""

from payrisk.jobs.exploration import CORRELATION_COLUMNS
from payrisk.plans.splits_sql import INVOICE_OUTCOMES, TRAINING_INVOICES
from payrisk.plans.tables_sql import ANALYSIS_TABLE, CUSTOMER_CATEGORIES

ALL_VALUES = f"""
SELECT feature, ref_month, v::DOUBLE AS v
FROM (UNPIVOT ({INVOICE_OUTCOMES}) ON amount, rate, days_late, label INTO NAME feature VALUE v)
UNION ALL SELECT feature, ref_month, v
FROM (UNPIVOT monthly_profile ON prev_income, headcount INTO NAME feature VALUE v)
"""

MEASURE_VALUES = f"SELECT * FROM ({ALL_VALUES}) WHERE feature NOT IN ('rate', 'label')"

VALUE_SUMMARY = """
count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value
"""

DESCRIBE_NUMERIC = f"""
SELECT feature, {VALUE_SUMMARY}
FROM (SELECT unnest({CORRELATION_COLUMNS}) AS feature) LEFT JOIN ({ALL_VALUES}) USING (feature) GROUP BY feature
"""

EXACT_QUANTILES = f"""
SELECT feature, unnest([1, 25, 50, 75, 99]) AS pct,
       unnest(quantile_cont(v, [0.01, 0.25, 0.5, 0.75, 0.99])) AS quantile_value, count(v) AS n_values
FROM (SELECT unnest(['amount', 'days_late', 'prev_income', 'headcount']) AS feature)
LEFT JOIN ({MEASURE_VALUES}) USING (feature) GROUP BY feature
"""

WINSORIZED_INVOICES = f"""
WITH bounded AS (
    SELECT *, quantile_cont(amount, [0.01, 0.99]) OVER () AS a,
           quantile_cont(days_late::DOUBLE, [0.01, 0.99]) OVER () AS d
    FROM ({INVOICE_OUTCOMES}))
SELECT invoice_id, amount, CASE WHEN amount IS NOT NULL THEN least(greatest(amount, a[1]), a[2]) END AS amount_clipped,
       days_late, CASE WHEN days_late IS NOT NULL THEN least(greatest(days_late, d[1]), d[2]) END AS days_late_clipped
FROM bounded
"""

# The next three queries expect a table named measured with columns feature and v.
CLIPPED_VALUES = """
SELECT feature, least(greatest(v, lo), hi) AS v, lo, hi, m
FROM measured JOIN (
    SELECT feature, quantile_cont(v, 0.01) AS lo, quantile_cont(v, 0.99) AS hi, count(*) AS m FROM measured
    GROUP BY feature
) USING (feature)
"""

HISTOGRAM_BINS = f"""
WITH widened AS (
    SELECT * REPLACE (if(lo = hi, lo - 0.5, lo) AS lo, if(lo = hi, hi + 0.5, hi) AS hi) FROM ({CLIPPED_VALUES})),
bins AS (SELECT *, unnest(range(30))::INT AS bin FROM (SELECT DISTINCT feature, lo, hi, m FROM widened)),
counts AS (
    SELECT feature, least(29, floor(30 * (v - lo) / (hi - lo)))::INT AS bin, count(*) AS n FROM widened GROUP BY ALL)
SELECT feature, bin, lo + bin * (hi - lo) / 30 AS bin_lo, lo + (bin + 1) * (hi - lo) / 30 AS bin_hi,
       coalesce(n, 0) AS n_values, 100 * n_values / m AS share_pct
FROM bins LEFT JOIN counts USING (feature, bin)
"""

DENSITY_POINTS = f"""
WITH clipped AS (SELECT * FROM ({CLIPPED_VALUES}) WHERE lo < hi),
grid AS (
    SELECT feature, h, point_no, lo + point_no * (hi - lo) / 199 AS x
    FROM (SELECT feature, lo, hi, stddev_samp(v) * pow(count(*), -0.2) AS h, unnest(range(200))::INT AS point_no
          FROM clipped GROUP BY feature, lo, hi))
SELECT feature, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN clipped USING (feature) GROUP BY ALL
"""

CLIPPED_HISTOGRAM = f"WITH measured AS ({MEASURE_VALUES}) FROM ({HISTOGRAM_BINS})"

DENSITY_CURVE = f"WITH measured AS ({MEASURE_VALUES}) FROM ({DENSITY_POINTS})"

UNIVARIATE_REPORT = f"""
WITH training AS ({TRAINING_INVOICES}),
reports AS (
    SELECT *, prev_income AS income
    FROM monthly_profile SEMI JOIN registry USING (customer_id) SEMI JOIN training USING (customer_id)),
reported AS (UNPIVOT reports ON prev_income, headcount INTO NAME feature VALUE v),
measured AS (
    SELECT feature, customer_id, v::DOUBLE AS v FROM (UNPIVOT training ON amount, days_late INTO NAME feature VALUE v)
    UNION ALL SELECT feature, customer_id, v FROM reported),
fences AS (
    SELECT feature, quantile_cont(v, [0.01, 0.25, 0.75, 0.99]) AS q,
           q[2] - 1.5 * (q[3] - q[2]) AS fence_lo, q[3] + 1.5 * (q[3] - q[2]) AS fence_hi
    FROM measured GROUP BY feature),
cohorts AS (
    SELECT *, 'all' AS cohort FROM measured
    UNION ALL SELECT reported.feature, customer_id, v, if(income NOT BETWEEN fence_lo AND fence_hi, 'outlier', 'other')
    FROM reported LEFT JOIN fences ON fences.feature = 'prev_income'),
boxes AS (
    SELECT feature, 'all' AS cohort, min(v) FILTER (v >= fence_lo) AS whisker_lo,
           max(v) FILTER (v <= fence_hi) AS whisker_hi, count(*) FILTER (v < fence_lo) AS n_below,
           count(*) FILTER (v > fence_hi) AS n_above, q[1] AS clip_lo, q[4] AS clip_hi
    FROM measured JOIN fences USING (feature) GROUP BY feature, q),
bars AS (SELECT feature, list(n_values ORDER BY bin) AS bin_counts FROM ({HISTOGRAM_BINS}) GROUP BY feature),
curves AS (SELECT feature, list(density ORDER BY point_no) AS densities FROM ({DENSITY_POINTS}) GROUP BY feature)
FROM (SELECT feature, cohort, count(DISTINCT customer_id) AS n_customers, {VALUE_SUMMARY} FROM cohorts GROUP BY ALL)
LEFT JOIN (FROM boxes JOIN bars USING (feature) LEFT JOIN curves USING (feature)) USING (feature, cohort)
"""

# Assign each row to an equal-frequency bin. Expects a table named measured with columns feature and v.
BINNED_VALUES = """
WITH edges AS (
    SELECT feature, list_sort(list_distinct(quantile_cont(v, [0, 0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875, 1]))) AS e
    FROM measured GROUP BY feature),
bins AS (
    SELECT feature, bin, e[bin + 1] AS bin_lo, coalesce(e[bin + 2], e[1]) AS bin_hi
    FROM (SELECT *, unnest(range(greatest(len(e) - 1, 1)))::INT AS bin FROM edges))
SELECT * FROM measured JOIN bins USING (feature) WHERE v <= bin_hi AND (v > bin_lo OR bin = 0)
"""

QUANTILE_BINS = f"""
WITH measured AS (SELECT invoice_id, 'amount' AS feature, amount AS v FROM invoices)
SELECT invoice_id, v AS amount, bin, bin_lo, bin_hi FROM ({BINNED_VALUES})
"""

CATEGORY_SHARES = f"""
WITH training AS ({TRAINING_INVOICES}),
customers AS (SELECT * FROM ({CUSTOMER_CATEGORIES}) SEMI JOIN training USING (customer_id)),
observed AS (
    SELECT feature, category
    FROM (UNPIVOT customers ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME feature VALUE category)
    UNION ALL SELECT 'rate', printf('%.2f', rate + 0.0) FROM training WHERE rate IS NOT NULL)
SELECT feature, category, count(*) AS n_obs, 100 * n_obs / sum(n_obs) OVER (PARTITION BY feature) AS share_pct,
       row_number() OVER (PARTITION BY feature ORDER BY n_obs DESC, category)::INT AS place
FROM observed GROUP BY feature, category
"""

MEAN_BY_CATEGORY = """
WITH described AS (SELECT amount, segment, company_size, email_domain FROM invoices JOIN registry USING (customer_id))
SELECT feature, category, count(amount) AS n_amounts, round_even(round(avg(amount) * 100, 6), 0) / 100 AS mean_amount,
       row_number() OVER (PARTITION BY feature ORDER BY avg(amount) NULLS LAST, category)::INT AS place
FROM (UNPIVOT described ON segment, company_size, email_domain INTO NAME feature VALUE category)
GROUP BY feature, category
"""

CORRELATION_MATRIX = f"WITH analysis AS MATERIALIZED ({ANALYSIS_TABLE}) " + " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_pairs,
               CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END AS pearson_r
        FROM analysis WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for index, a in enumerate(CORRELATION_COLUMNS)
    for b in CORRELATION_COLUMNS[:index]
)
