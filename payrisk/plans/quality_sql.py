"""DuckDB SQL equivalents of the queries in ``quality``."""

from payrisk.plans.quality import ACTIVITY_TABLES, SOURCE_TABLES
from payrisk.plans.tables_sql import IS_UNASSIGNED, TRAINING_TABLE
from payrisk.sources.schemas import SCHEMAS_BY_TABLE

SOURCE_COLUMNS = [
    (table, position, field.name, field.dataType.simpleString())
    for table in SOURCE_TABLES
    for position, field in enumerate(SCHEMAS_BY_TABLE[table], start=1)
]


def _null_percent_sql(decimals: int) -> str:
    """Build SQL for ``100 * n_null / n_rows``, rounded half to even using integer arithmetic."""
    scaled = f"n_null * {100 * 10**decimals}"
    rounds_up = f"2 * ({scaled} % n_rows) + ({scaled} // n_rows) % 2 > n_rows"
    return f"CASE WHEN n_rows > 0 THEN ({scaled} // n_rows + ({rounds_up})::INT) / {10**decimals} END"


COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no, '{dtype}' AS data_type,
               count(*) AS n_rows, count({column}) AS n_filled, count(*) - count({column}) AS n_null,
               count(DISTINCT {column}) AS n_distinct
        FROM {table}"""
    for table, position, column, dtype in SOURCE_COLUMNS
)

TABLE_PROFILE = f"SELECT *, {_null_percent_sql(2)} AS null_pct FROM ({COLUMN_COUNTS})"

DISTINCT_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               {column if dtype == "string" else "NULL"}::VARCHAR AS text_value,
               {column if dtype == "date" else "NULL"}::DATE AS date_value,
               {column if dtype == "double" else "NULL"}::DOUBLE AS number_value, count(*) AS n_rows
        FROM {table} GROUP BY {column}"""
    for table, _, column, dtype in SOURCE_COLUMNS
    if table != "open_invoices" and dtype != "bigint"
)

INVALID_REGISTRY_CODES = f"""
SELECT customer_id, 'area_code' AS column_name, area_code AS raw_value, 'parenthesis' AS reason
FROM registry WHERE area_code LIKE '(%'
UNION ALL SELECT customer_id, 'area_code', area_code, 'unassigned' FROM registry WHERE {IS_UNASSIGNED}
UNION ALL SELECT customer_id, 'postal_prefix', postal_prefix, 'placeholder' FROM registry WHERE postal_prefix = 'na'
"""

UNMATCHED_CUSTOMERS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, customer_id, 'not_registered' AS problem, count(*) AS n_rows
        FROM {table} ANTI JOIN registry USING (customer_id) GROUP BY customer_id
        UNION ALL SELECT '{table}', customer_id, 'no_rows', 0 FROM registry ANTI JOIN {table} USING (customer_id)"""
    for table in ACTIVITY_TABLES
)

ROWS_PER_CUSTOMER = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_customers, avg(n) AS mean_rows, min(n) AS min_rows,
               max(n) AS max_rows
        FROM (SELECT count(*) AS n FROM {table} GROUP BY customer_id)"""
    for table in ACTIVITY_TABLES
)

MISSING_BY_CUSTOMER = " UNION ALL ".join(
    f"""SELECT '{column}' AS feature, avg(n) AS mean_null_count, max(n) AS max_null_count, min(n) AS min_null_count,
               avg(share) AS mean_null_share, max(share) AS max_null_share, min(share) AS min_null_share
        FROM (SELECT count(*) - count({column}) AS n, n / count(*) AS share FROM {table} GROUP BY customer_id)"""
    for table, column in [
        ("invoices", "amount"),
        ("monthly_profile", "prev_income"),
        ("monthly_profile", "headcount"),
    ]
)

TOP_MISSING_COLUMNS = f"""
WITH counts AS (SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (invoice_id))) FROM ({TRAINING_TABLE})),
missing AS (
    SELECT column_name, n_rows, n_rows - n_filled AS n_null
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_filled))
SELECT column_name, row_number() OVER (ORDER BY n_null DESC, column_name)::INT AS place, n_null,
       {_null_percent_sql(3)} AS null_pct
FROM missing QUALIFY place <= 10
"""
