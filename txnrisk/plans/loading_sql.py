"""DuckDB SQL equivalents of the loading jobs."""

from txnrisk.plans.features_sql import build_features_sql

# One row per field of each well-formed line, with flags for the validation rules it violates.
_FIELD_CTES = r"""
layouts(file_kind, names) AS (VALUES
    ('customers', ['customer_id', 'home_city', 'avg_spend', 'favorite_category', 'risk_profile']),
    ('merchants', ['merchant_id', 'merchant_category', 'city']),
    ('transactions', ['txn_id', 'customer_id', 'merchant_id', 'amount', 'timestamp', 'city', 'is_fraud'])),
data_lines AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raws,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)*') AND len(raws) = len(names) AS well_formed
    FROM csv_lines JOIN layouts USING (file_kind) WHERE line_no > 1),
fields AS (
    SELECT *, CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE nullif(raw, '') END AS text,
           NOT CASE
               WHEN text IS NULL THEN true
               WHEN suffix(field_name, '_id')
                   THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
               WHEN field_name = 'is_fraud'
                   THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS SMALLINT) IS NOT NULL
               WHEN field_name IN ('amount', 'avg_spend')
                   THEN regexp_full_match(text, '-?\d+(\.\d+)?') AND try_cast(text AS DECIMAL(10, 2)) IS NOT NULL
               WHEN field_name = 'timestamp'
                   THEN regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                        AND text NOT LIKE '0000%' AND try_cast(text AS TIMESTAMP) IS NOT NULL
               ELSE true END AS bad_value,
           regexp_full_match(field_name, '.*(city|category|profile)')
               AND length(text) > if(field_name = 'risk_profile', 10, 50) AS too_long
    FROM (SELECT line_id, file_kind, line_text, unnest(names) AS field_name, unnest(raws) AS raw,
                 generate_subscripts(raws, 1) AS place
          FROM data_lines WHERE well_formed))"""

# Each line with its field values and first validation failure, excluding foreign key checks.
_VALIDATION_CTES = f"""{_FIELD_CTES},
typed AS (
    SELECT line_id, file_name, file_kind, line_no, texts, if(well_formed, fault, 'malformed') AS fault
    FROM data_lines LEFT JOIN (
        SELECT line_id, list(text ORDER BY place) AS texts,
               CASE WHEN bool_or(text IS NULL) THEN 'null_value' WHEN bool_or(bad_value) THEN 'bad_value'
                    WHEN bool_or(too_long) THEN 'too_long' END AS fault
        FROM fields GROUP BY line_id) USING (line_id)),
checked AS (
    SELECT *, try_cast(texts[1] AS BIGINT) AS id,
           coalesce(fault, CASE WHEN row_number() OVER (PARTITION BY file_kind, fault, id ORDER BY line_id) > 1
                                THEN 'duplicate_key' END) AS own_reason
    FROM typed)"""


def validated_lines_sql(partition_column: str) -> str:
    """Build CTEs that assign each line its final rejection reason, if any.

    ``partition_column`` sets what an invalid line rejects: itself (``line_id``) or its whole file (``file_name``).
    """
    return f"""{_VALIDATION_CTES},
loadable AS (FROM checked QUALIFY count(own_reason) OVER (PARTITION BY {partition_column}) = 0),
judged AS (
    SELECT *, coalesce(own_reason, CASE
        WHEN file_kind <> 'transactions' THEN NULL
        WHEN try_cast(texts[2] AS BIGINT) NOT IN (SELECT id FROM loadable WHERE file_kind = 'customers')
            THEN 'unknown_customer'
        WHEN try_cast(texts[3] AS BIGINT) NOT IN (SELECT id FROM loadable WHERE file_kind = 'merchants')
            THEN 'unknown_merchant' END) AS reason
    FROM checked)"""


REJECTED_LINES = f"""
WITH {validated_lines_sql("line_id")}
SELECT line_id, file_name, line_no, reason FROM judged WHERE reason IS NOT NULL
"""

FILE_OUTCOMES = f"""
WITH {validated_lines_sql("file_name")}
SELECT f.file_name, f.file_kind, count(line_id) AS data_lines, count(reason) AS bad_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       if(bad_lines = 0, 'loaded', 'refused') AS load_status, if(bad_lines = 0, count(line_id), 0) AS rows_loaded
FROM (SELECT DISTINCT file_name, file_kind FROM csv_lines) f LEFT JOIN judged USING (file_name)
GROUP BY f.file_name, f.file_kind
"""

LOADED_FEATURES = f"""
WITH {validated_lines_sql("line_id")},
customers AS (
    SELECT id AS customer_id, texts[2] AS home_city, try_cast(texts[3] AS DECIMAL(10, 2)) AS avg_spend,
           texts[4] AS favorite_category, texts[5] AS risk_profile
    FROM judged WHERE reason IS NULL AND file_kind = 'customers'),
merchants AS (
    SELECT id AS merchant_id, texts[2] AS merchant_category
    FROM judged WHERE reason IS NULL AND file_kind = 'merchants'),
payments AS (
    SELECT id AS txn_id, try_cast(texts[2] AS BIGINT) AS customer_id, try_cast(texts[3] AS BIGINT) AS merchant_id,
           try_cast(texts[4] AS DECIMAL(10, 2)) AS amount, try_cast(texts[5] AS TIMESTAMP) AS txn_ts,
           texts[6] AS city, try_cast(texts[7] AS SMALLINT) AS is_fraud
    FROM judged WHERE reason IS NULL AND file_kind = 'transactions')
{build_features_sql("payments", "customers", "merchants")}
"""

TRANSACTIONS_IN_TIME_ORDER = "SELECT *, row_number() OVER (ORDER BY txn_ts, txn_id) AS row_no FROM card_transactions"

FIELD_VIOLATIONS = f"""
WITH {_FIELD_CTES}
SELECT file_kind, field_name, count(line_id) AS n_checked, count(line_id) FILTER (text IS NULL) AS n_null,
       count(*) FILTER (bad_value) AS n_bad_value, count(*) FILTER (too_long) AS n_too_long
FROM (SELECT file_kind, unnest(names) AS field_name FROM layouts) LEFT JOIN fields USING (file_kind, field_name)
GROUP BY file_kind, field_name
"""

KEY_VIOLATIONS = f"""
WITH {_FIELD_CTES}
SELECT file_kind, try_cast(text AS BIGINT) AS key_value, if(key_value IS NULL, 'null_key', 'duplicate_key') AS problem,
       count(*) AS n_lines, count(DISTINCT line_text) AS n_versions, min(line_id) AS first_line_id
FROM fields WHERE place = 1 AND NOT bad_value
GROUP BY file_kind, key_value HAVING key_value IS NULL OR n_lines > 1
"""

MISSING_IDS = """
SELECT column_name, missing_id, count(DISTINCT message_id) AS n_messages, count(DISTINCT txn_id) AS n_txns,
       min(sent_at) AS first_sent_at
FROM (SELECT *, 'customer_id' AS column_name, customer_id AS missing_id
      FROM txn_feed ANTI JOIN card_customers USING (customer_id)
      UNION ALL
      SELECT *, 'merchant_id', merchant_id FROM txn_feed ANTI JOIN card_merchants USING (merchant_id))
WHERE missing_id IS NOT NULL GROUP BY column_name, missing_id
"""
