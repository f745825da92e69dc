"""DuckDB SQL equivalents of the queries in ``encoding``."""

from payrisk.models.variants import BASELINE_NUMERIC, CATEGORICAL, ENGINEERED_NUMERIC
from payrisk.plans.tables_sql import ENGINEERED_TRAINING_TABLE, SCORING_TABLE


def _scale(name: str) -> str:
    return f"""{name}_scale AS (
        SELECT max(fill) AS fill_value, avg(v) AS center,
               CASE WHEN min(v) = max(v) THEN 1 ELSE stddev_pop(v) END AS spread
        FROM (SELECT median({name}::DOUBLE) OVER () AS fill, coalesce({name}, fill) AS v FROM training))"""


def _vocabulary_cte(name: str) -> str:
    return f"""{name}_values AS (
        SELECT {name} AS category, row_number() OVER (ORDER BY count(*) DESC, {name}) = 1 AS is_mode,
               row_number() OVER (ORDER BY {name}) AS slot
        FROM training WHERE {name} IS NOT NULL GROUP BY {name})"""


def _standardize_sql(name: str) -> str:
    fill_value, mean, stddev = (
        f"(SELECT {column} FROM {name}_scale)"
        for column in ("fill_value", "center", "spread")
    )
    return f"coalesce((coalesce({name}, {fill_value}) - {mean}) / {stddev}, 0)"


def _one_hot_sql(name: str) -> str:
    return f"(SELECT coalesce(list(coalesce(category = {name}, is_mode)::DOUBLE ORDER BY slot), []) FROM {name}_values)"


def _category_text_sql(name: str) -> str:
    return "printf('%.2f', category + 0.0)" if name == "rate" else "category"


WITH_TRAINING_STATISTICS = f"""
WITH modelling AS MATERIALIZED ({ENGINEERED_TRAINING_TABLE}),
training AS (SELECT * FROM modelling WHERE split = 'train'),
{", ".join([*map(_scale, ENGINEERED_NUMERIC), *map(_vocabulary_cte, CATEGORICAL)])}
"""

STANDARDIZED_NUMERICS = f"""
{WITH_TRAINING_STATISTICS}
SELECT invoice_id, split, {", ".join(f"{_standardize_sql(name)} AS {name}_z" for name in BASELINE_NUMERIC)} FROM modelling
"""

ONE_HOT_CATEGORIES = f"""
{WITH_TRAINING_STATISTICS}
SELECT invoice_id, split, {", ".join(f"{_one_hot_sql(name)} AS {name}_hot" for name in CATEGORICAL)} FROM modelling
"""

FEATURE_MATRIX = f"""
{WITH_TRAINING_STATISTICS}
SELECT invoice_id, split, label,
       flatten([[{", ".join(map(_standardize_sql, ENGINEERED_NUMERIC))}],
                {", ".join(map(_one_hot_sql, CATEGORICAL))}]) AS features
FROM modelling
"""

NUMERIC_POSITIONS = [
    f"SELECT {index} AS input_no, '{name}' AS feature, '{name}' AS source_column, * FROM {name}_scale"
    for index, name in enumerate(ENGINEERED_NUMERIC)
]
INDICATOR_POSITIONS = [
    f"""SELECT {index} AS input_no, slot, '{name}=' || {_category_text_sql(name)} AS feature, '{name}' AS source_column,
               is_mode
        FROM {name}_values"""
    for index, name in enumerate(CATEGORICAL, start=len(ENGINEERED_NUMERIC))
]

FEATURE_CATALOG = f"""
{WITH_TRAINING_STATISTICS}
SELECT (row_number() OVER (ORDER BY input_no, slot) - 1)::INT AS feature_no, feature, source_column,
       fill_value, center, spread, is_mode
FROM ({" UNION ALL BY NAME ".join(NUMERIC_POSITIONS + INDICATOR_POSITIONS)})
"""

DRIFT_NUMERIC_FEATURES = [
    name for name in ENGINEERED_NUMERIC if name not in ("due_month", "ref_month_no")
]

INPUT_DRIFT_REPORT = f"""
WITH both_sides AS MATERIALIZED (
    SELECT * REPLACE (NULL::DATE AS ref_month) FROM ({ENGINEERED_TRAINING_TABLE}) WHERE split = 'train'
    UNION ALL BY NAME SELECT * FROM ({SCORING_TABLE})),
numbers AS (
    FROM (SELECT ref_month, COLUMNS({DRIFT_NUMERIC_FEATURES})::DOUBLE FROM both_sides)
    UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(DRIFT_NUMERIC_FEATURES)}))),
cuts AS (
    SELECT feature, quantile_cont(v, {[i / 8 for i in range(1, 8)]}) FILTER (ref_month IS NULL) AS cuts
    FROM numbers GROUP BY feature),
grouped AS (
    SELECT ref_month, feature, if(v IS NULL, NULL, len(
        list_filter(coalesce(cuts, []), lambda c: v - c > 1e-9 * greatest(1, abs(c))))::VARCHAR) AS own_group
    FROM numbers JOIN cuts USING (feature)
    UNION ALL FROM (SELECT ref_month, COLUMNS({list(CATEGORICAL)})::VARCHAR FROM both_sides)
    UNPIVOT INCLUDE NULLS (own_group FOR feature IN ({", ".join(CATEGORICAL)}))),
counts AS (
    SELECT month, feature, own_group, count(*) FILTER (ref_month IS NULL) AS n_before, count(ref_month) AS n_now,
           n_before / sum(n_before) OVER w AS t, n_now / sum(n_now) OVER w AS s
    FROM grouped JOIN (SELECT DISTINCT ref_month AS month FROM open_invoices) ON coalesce(ref_month, month) = month
    GROUP BY month, feature, own_group WINDOW w AS (PARTITION BY month, feature) QUALIFY sum(n_before) OVER w > 0)
SELECT month AS ref_month, feature, sum(n_before)::BIGINT AS n_train, sum(n_now)::BIGINT AS n_open,
       sum(if(own_group IS NULL, n_before, 0))::BIGINT AS n_train_null,
       sum(if(own_group IS NULL, n_now, 0))::BIGINT AS n_open_null,
       sum(if(n_before = 0, n_now, 0))::BIGINT AS n_unseen, sum((s - t) * ln((s + 1e-9) / (t + 1e-9))) AS psi
FROM counts GROUP BY month, feature
"""
