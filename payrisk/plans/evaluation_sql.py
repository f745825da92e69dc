"""DuckDB SQL equivalents of the queries in ``evaluation``."""

from payrisk.plans.splits_sql import INVOICE_OUTCOMES

SCORED_INVOICES = f"""
SELECT * FROM (SELECT DISTINCT * FROM bureau_scores WHERE score IS NOT NULL)
JOIN ({INVOICE_OUTCOMES}) USING (invoice_id)
"""


def _metrics_sql(by: str) -> str:
    """Build the per-group metrics query, deriving AUC from row ranks via the Mann-Whitney statistic."""
    return f"""
    WITH ranked AS (
        SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank, avg(label) OVER down AS bad_share_above,
               sum(label) OVER up / nullif(sum(label) OVER whole, 0)
                   - sum(1 - label) OVER up / nullif(sum(1 - label) OVER whole, 0) AS gap
        FROM ({SCORED_INVOICES})
        WINDOW whole AS (PARTITION BY {by}), up AS (PARTITION BY {by} ORDER BY score),
               down AS (PARTITION BY {by} ORDER BY score DESC))
    SELECT {by}, count(*) AS n_scored, sum(label)::BIGINT AS n_bad,
           (sum(mid_rank * label) - n_bad * (n_bad + 1) / 2) / nullif(n_bad * (n_scored - n_bad), 0) AS auc,
           max(abs(gap)) AS ks, 2 * auc - 1 AS gini,
           CASE WHEN n_bad < n_scored THEN avg(bad_share_above) FILTER (label = 1) END AS average_precision,
           avg(pow(label - score, 2)) AS brier
    FROM ranked GROUP BY {by}
    """


GLOBAL_METRICS = f"SELECT * EXCLUDE (average_precision) FROM ({_metrics_sql('scorer')})"

SCORER_LEADERBOARD = f"""
SELECT scorer, row_number() OVER (ORDER BY auc DESC NULLS LAST, scorer)::INT AS place, n_scored, auc, gini,
       average_precision, brier
FROM ({_metrics_sql("scorer")})
"""

METRICS_BY_MONTH = f"""
SELECT scorer, ref_month, metric, metric_value
FROM ({_metrics_sql("scorer, ref_month")}) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (auc, gini, brier))
"""

SCORE_COUNTS = f"""
SELECT *, sum(n_bad) OVER (PARTITION BY scorer) AS all_bad, sum(n_good) OVER (PARTITION BY scorer) AS all_good
FROM (SELECT scorer, score, count(*) FILTER (label = 1) AS n_bad, count(*) FILTER (label = 0) AS n_good
      FROM ({SCORED_INVOICES}) GROUP BY scorer, score)
"""

SCORE_ECDF = f"""
SELECT scorer, score, n_bad, n_good, sum(n_bad) OVER up / nullif(all_bad, 0) AS cdf_bad,
       sum(n_good) OVER up / nullif(all_good, 0) AS cdf_good
FROM ({SCORE_COUNTS}) WINDOW up AS (PARTITION BY scorer ORDER BY score)
"""

ROC_CURVE = f"""
WITH counts AS ({SCORE_COUNTS}),
points AS (SELECT * FROM counts UNION ALL SELECT DISTINCT scorer, NULL, 0, 0, all_bad, all_good FROM counts)
SELECT scorer, row_number() OVER down - 1 AS point_no, score AS threshold,
       sum(n_bad) OVER down::BIGINT AS tp, sum(n_good) OVER down::BIGINT AS fp,
       fp / nullif(all_good, 0) AS fpr, tp / nullif(all_bad, 0) AS tpr
FROM points WINDOW down AS (PARTITION BY scorer ORDER BY score DESC NULLS FIRST)
"""

PR_CURVE = f"""
SELECT scorer, point_no, threshold, if(point_no = 0, 1, tp / (tp + fp)) AS precision_value,
       if(point_no = 0, 0, tpr) AS recall_value
FROM ({ROC_CURVE})
"""

HARD_CLASS_OUTCOMES = f"""
SELECT scorer, count(*) FILTER (score > 0.5 AND label = 1) AS tp, count(*) FILTER (score > 0.5 AND label = 0) AS fp,
       count(*) FILTER (score <= 0.5 AND label = 1) AS fn, count(*) FILTER (score <= 0.5 AND label = 0) AS tn,
       tp / nullif(tp + fp, 0) AS precision_value, tp / nullif(tp + fn, 0) AS recall_value,
       fp / nullif(fp + tn, 0) AS false_positive_rate
FROM ({SCORED_INVOICES}) GROUP BY scorer
"""

CALIBRATION_TABLE = f"""
SELECT scorer, len([i FOR i IN range(1, 10) IF i / 10 <= score])::INT AS bin, count(*) AS n_scored,
       sum(label)::BIGINT AS n_bad, avg(score) AS mean_score, avg(label) AS default_rate
FROM ({SCORED_INVOICES}) GROUP BY ALL
"""

RISK_BANDS = f"""
SELECT scorer,
       CASE WHEN score < 0.2 THEN 'low' WHEN score < 0.45 THEN 'moderate'
            WHEN score <= 0.7 THEN 'high' ELSE 'critical' END
           AS risk_band,
       count(*) AS n_invoices, count(DISTINCT customer_id) AS n_customers, sum(label)::BIGINT AS n_bad,
       coalesce(sum(amount), 0) AS total_amount, avg(label) AS default_rate
FROM ({SCORED_INVOICES}) GROUP BY ALL
"""
