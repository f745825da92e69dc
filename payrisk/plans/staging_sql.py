"""DuckDB SQL equivalents of the queries in ``staging``."""

from payrisk.plans.tables_sql import CLEAN_REGISTRY, ENGINEERED_TRAINING_TABLE
from payrisk.sources.lines import SCHEMAS_BY_KIND

DATA_LINES = """
SELECT DISTINCT line_id, file_kind, file_name, line_text, string_split(line_text, ';') AS fields,
       string_split(header, ';') AS names
FROM export_lines JOIN (VALUES
    ('registry', 'customer_id;signup_date;area_code;is_individual;segment;email_domain;company_size;postal_prefix'),
    ('profile', 'customer_id;ref_month;prev_income;headcount'),
    ('invoices', 'customer_id;ref_month;issue_date;due_date;paid_date;amount;rate')
) AS layouts (file_kind, header) USING (file_kind)
WHERE line_text NOT IN ('', header)
"""

FIELD_VALUES = f"""
SELECT *, regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL AS is_integer,
       CASE WHEN regexp_full_match(text, '-?[0-9]+([.][0-9]+)?') THEN try_cast(text AS DOUBLE) END AS as_number,
       CASE WHEN regexp_full_match(text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND text NOT LIKE '0000%'
            THEN try_cast(text AS DATE) END AS as_day,
       CASE WHEN regexp_full_match(text, '[0-9]{{4}}-[0-9]{{2}}') AND text NOT LIKE '0000%'
            THEN try_cast(text || '-01' AS DATE) ELSE as_day END AS as_month
FROM (SELECT line_id, file_kind, unnest(names) AS name, unnest(fields) AS text
      FROM ({DATA_LINES}) WHERE len(fields) = len(names))
"""

QUARANTINE_BAD_LINES = f"""
WITH faults AS (
    SELECT line_id, CASE
        WHEN bool_or(name = 'customer_id' AND (NOT is_integer OR text LIKE '-%')) THEN 'customer_id'
        WHEN bool_or(name = 'ref_month' AND as_month IS NULL OR name LIKE '%date' AND text <> '' AND as_day IS NULL)
            THEN 'date'
        WHEN bool_or(name IN ('prev_income', 'headcount', 'amount', 'rate') AND text <> '' AND as_number IS NULL)
            THEN 'number' END AS fault
    FROM ({FIELD_VALUES}) GROUP BY line_id)
SELECT line_id, file_kind, file_name, CASE WHEN len(fields) <> len(names) THEN 'field_count' ELSE fault END AS reason,
       line_text
FROM ({DATA_LINES}) LEFT JOIN faults USING (line_id) WHERE reason IS NOT NULL
"""

STAGED_FIELDS = {
    "customer_id": "try_cast(text AS BIGINT)",
    "signup_date": "as_day",
    **dict.fromkeys(
        ["area_code", "is_individual", "segment", "email_domain", "company_size"],
        "nullif(text, '')",
    ),
    "postal_prefix": "nullif(nullif(text, ''), 'na')",
    "ref_month": "as_month",
    **dict.fromkeys(["prev_income", "headcount"], "as_number"),
    **dict.fromkeys(["issue_date", "due_date", "paid_date"], "as_day"),
    **dict.fromkeys(["amount", "rate"], "as_number"),
}

STAGE_RAW_FILES = f"""
SELECT line_id, file_kind,
       {", ".join(f"max({expr}) FILTER (name = '{name}') AS {name}" for name, expr in STAGED_FIELDS.items())}
FROM ({FIELD_VALUES}) ANTI JOIN ({QUARANTINE_BAD_LINES}) USING (line_id) GROUP BY line_id, file_kind
"""

BRANCH_TRAINING_TABLE = f"""
WITH staged AS MATERIALIZED ({STAGE_RAW_FILES}),
latest AS (FROM staged QUALIFY line_id = max(line_id) OVER (PARTITION BY file_kind, customer_id, ref_month)),
registry AS (SELECT {", ".join(SCHEMAS_BY_KIND["registry"].names)} FROM latest WHERE file_kind = 'registry'),
monthly_profile AS (SELECT {", ".join(SCHEMAS_BY_KIND["profile"].names)} FROM latest WHERE file_kind = 'profile'),
invoices AS (SELECT line_id AS invoice_id, {", ".join(SCHEMAS_BY_KIND["invoices"].names)}
    FROM staged WHERE file_kind = 'invoices')
SELECT * EXCLUDE (split) FROM ({ENGINEERED_TRAINING_TABLE})
"""

RAW_FIELD_TYPES = f"""
SELECT file_kind, name AS column_name, count(*) FILTER (text = '') AS n_empty,
       count(*) FILTER (is_integer) AS n_integer,
       count(as_number) - n_integer AS n_decimal, count(as_month) AS n_date,
       count(*) - n_empty - n_integer - n_decimal - n_date AS n_text,
       CASE count(*) - n_empty WHEN 0 THEN 'string' WHEN n_integer THEN 'bigint'
            WHEN n_integer + n_decimal THEN 'double' WHEN n_date THEN 'date' ELSE 'string' END AS inferred_type
FROM ({FIELD_VALUES}) GROUP BY file_kind, name
"""

CLEAN_AND_STAGE_TABLES = f"""
SELECT 'registry' AS table_name, count(*) AS rows_read, count(*) AS rows_written,
       count(DISTINCT customer_id) AS customers_written, 0 AS orphan_rows, 0 AS orphan_customers,
       count(*) FILTER (area_code = 'INVÁLIDO') AS invalid_area_codes,
       count(*) FILTER (postal_prefix IS NULL) AS null_postal_prefixes,
       count(*) FILTER (is_individual = 1) AS individuals
FROM ({CLEAN_REGISTRY})
UNION ALL
SELECT 'monthly_profile', count(*), count(*) FILTER (known), count(DISTINCT customer_id) FILTER (known),
       count(*) FILTER (NOT known), count(DISTINCT customer_id) FILTER (NOT known), NULL, NULL, NULL
FROM (SELECT customer_id, customer_id IN (SELECT customer_id FROM registry) AS known FROM monthly_profile)
UNION ALL
SELECT 'invoices', count(*), count(*), count(DISTINCT customer_id),
       count(*) FILTER (NOT known), count(DISTINCT customer_id) FILTER (NOT known), NULL, NULL, NULL
FROM (SELECT customer_id, customer_id IN (SELECT customer_id FROM registry) AS known FROM invoices)
"""

PROFILE_UPSERT = """
WITH winners AS (
    SELECT * FROM profile_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, ref_month ORDER BY sent_at DESC, update_id DESC) = 1)
SELECT customer_id, ref_month,
       CASE WHEN update_id IS NULL THEN p.prev_income ELSE w.prev_income END AS prev_income,
       CASE WHEN update_id IS NULL THEN p.headcount ELSE w.headcount END AS headcount,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN p.customer_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM monthly_profile p FULL JOIN winners w USING (customer_id, ref_month)
WHERE customer_id IN (SELECT customer_id FROM registry)
"""
