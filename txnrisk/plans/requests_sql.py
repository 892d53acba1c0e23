"""DuckDB SQL equivalents of the request jobs."""

from txnrisk.schemas import NUMERIC_FEATURES


def normalized(text_expr: str) -> str:
    """Build a SQL expression that trims surrounding whitespace from ``text_expr`` and lowercases it."""
    return rf"lower(regexp_replace({text_expr}, '^[\pZ\t-\r\x{{85}}]+|[\pZ\t-\r\x{{85}}]+$', '', 'g'))"


def input_vector(columns_expr: str) -> str:
    """Build a SQL expression for a row's feature vector; ``columns_expr`` evaluates to the list of feature names."""
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN coalesce({name}::DOUBLE, 1)" for name in NUMERIC_FEATURES
    )
    return f"""list_transform({columns_expr}, lambda name: CASE name {numeric_cases}
        WHEN 'merchant_category_' || merchant_category THEN 1 WHEN 'favorite_category_' || favorite_category THEN 1
        WHEN 'risk_profile_' || risk_profile THEN 1 ELSE 0 END)"""


# One row per request, with a map from each top-level JSON key to its value parsed as every supported type.
_BODY_CTES = r"""
bodies AS (
    SELECT DISTINCT request_id, received_at,
           CASE WHEN json_valid(request_body) THEN if(json_type(request_body) = 'OBJECT', request_body, NULL)
           END AS body
    FROM scoring_requests),
members AS (
    SELECT request_id, e.key, e.type, e.value ->> '$' AS written,
           CASE WHEN regexp_full_match(written, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN try_cast(written AS DOUBLE) END AS number,
           regexp_extract(written, '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)'
                                   '(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?$', ['clock', 'zone']) AS parts,
           try_cast(parts['clock'] AS TIMESTAMP) AS clock
    FROM bodies, json_each(body) e
    QUALIFY row_number() OVER (PARTITION BY request_id, e.key ORDER BY e.id DESC) = 1),
opened AS (
    SELECT request_id, received_at, body IS NOT NULL AS is_object, f
    FROM bodies LEFT JOIN (
        SELECT request_id, map_from_entries(list((key, {
            'given': type <> 'NULL',
            'text': if(type = 'VARCHAR', written, NULL),
            'number': if(isfinite(number), number, NULL),
            'whole': if(number = floor(number), try_cast(written AS BIGINT), NULL),
            'clock': clock,
            'shift': CASE WHEN clock IS NULL OR parts.zone = '' THEN NULL WHEN parts.zone = 'Z' THEN 0
                          ELSE 60 * parts.zone[1:3]::INT + (parts.zone[1] || parts.zone[5:6])::INT END}))) AS f
        FROM members GROUP BY request_id) USING (request_id))"""

# Defines `parsed` (all requests with their validation errors) and `accepted` (valid requests with feature columns).
REQUEST_CTES = f"""{_BODY_CTES},
typed AS (
    SELECT *, f['amount'].number AS amount, f['timestamp'].clock AS txn_ts, f['timestamp'].shift AS txn_offset_minutes,
           f['merchant_category'].text AS merchant_category, f['city'].text AS city,
           f['customer_home_city'].text AS customer_home_city, f['customer_avg_spend'].number AS customer_avg_spend,
           f['customer_favorite_category'].text AS customer_favorite_category,
           f['customer_risk_profile'].text AS customer_risk_profile,
           f['customer_rolling_avg_amount'].number AS customer_rolling_avg_amount,
           if(is_object AND f['txns_last_24h'] IS NULL, 1, f['txns_last_24h'].whole) AS txns_last_24h,
           if(is_object AND f['txns_last_1h'] IS NULL, 1, f['txns_last_1h'].whole) AS txns_last_1h,
           f['previous_txn_timestamp'].clock AS previous_txn_ts,
           f['previous_txn_timestamp'].shift AS previous_offset_minutes
    FROM opened),
parsed AS (
    SELECT *, epoch_us(txn_ts) - epoch_us(previous_txn_ts)
              - 60000000 * coalesce(txn_offset_minutes - previous_offset_minutes, 0)::BIGINT AS gap,
           if(NOT is_object, ['body'], list_filter([
               if(amount > 0, NULL, 'amount'),
               if(city IS NOT NULL, NULL, 'city'),
               if(customer_avg_spend >= 0, NULL, 'customer_avg_spend'),
               if(customer_favorite_category IS NOT NULL, NULL, 'customer_favorite_category'),
               if(customer_home_city IS NOT NULL, NULL, 'customer_home_city'),
               if(customer_risk_profile IN ('low', 'medium', 'high'), NULL, 'customer_risk_profile'),
               if(f['customer_rolling_avg_amount'].given AND customer_rolling_avg_amount IS NULL,
                  'customer_rolling_avg_amount', NULL),
               if(merchant_category IS NOT NULL, NULL, 'merchant_category'),
               if(f['previous_txn_timestamp'].given AND previous_txn_ts IS NULL OR gap < 0
                  OR gap IS NOT NULL AND (txn_offset_minutes IS NULL) <> (previous_offset_minutes IS NULL),
                  'previous_txn_timestamp', NULL),
               if(txn_ts IS NOT NULL, NULL, 'timestamp'),
               if(txns_last_1h >= 0, NULL, 'txns_last_1h'),
               if(txns_last_24h >= 0, NULL, 'txns_last_24h')], lambda name: name IS NOT NULL)) AS errors
    FROM typed),
accepted AS (
    SELECT request_id, received_at, amount, hour(txn_ts)::INT AS txn_hour, dayofweek(txn_ts)::INT AS txn_day_of_week,
           ({normalized("city")} <> {normalized("customer_home_city")})::INT AS is_away_from_home_city,
           ({normalized("merchant_category")} <> {normalized("customer_favorite_category")})::INT
               AS is_unusual_category,
           txns_last_24h, txns_last_1h, baseline AS customer_rolling_avg_amount,
           if(baseline = 0, 1, printf('%.2f', amount / baseline)::DOUBLE) AS amount_vs_own_avg_ratio,
           coalesce(gap / 6e7, 999999) AS minutes_since_last_txn, (hour(txn_ts) IN (1, 2, 3, 4, 5))::INT AS is_odd_hour,
           merchant_category, customer_favorite_category AS favorite_category, customer_risk_profile AS risk_profile
    FROM (SELECT *, coalesce(nullif(customer_rolling_avg_amount, 0), customer_avg_spend) AS baseline
          FROM parsed WHERE errors = []))"""

TRANSACTION_RECORD_CHECKS = f"""
WITH {_BODY_CTES}
SELECT request_id, problem IS NULL AS accepted, problem, missing_fields FROM (
    SELECT *, list_filter(['amount', 'city', 'merchant_category', 'timestamp'],
                          lambda n: f[n] IS NULL) AS missing_fields,
           CASE WHEN missing_fields <> [] THEN 'missing_fields' WHEN f['amount'].number >= 0 THEN NULL
                ELSE 'bad_amount' END AS problem
    FROM opened)
"""

CUSTOMER_RECORD_CHECKS = f"""
WITH {_BODY_CTES}
SELECT request_id, problem IS NULL AS accepted, problem, missing_fields FROM (
    SELECT *, list_filter(['avg_spend', 'favorite_category', 'home_city', 'risk_profile'],
                          lambda n: f['customer_' || n] IS NULL) AS missing_fields,
           CASE WHEN missing_fields <> [] THEN 'missing_fields'
                WHEN NOT f['customer_avg_spend'].given OR f['customer_avg_spend'].number >= 0 THEN NULL
                ELSE 'bad_avg_spend' END AS problem
    FROM opened)
"""

PARSED_REQUESTS = f"WITH {REQUEST_CTES} SELECT * EXCLUDE (received_at, f) FROM typed"

REQUEST_ERRORS = f"WITH {REQUEST_CTES} SELECT request_id, errors = [] AS accepted, errors FROM parsed"

REQUEST_FEATURES = f"WITH {REQUEST_CTES} SELECT request_id, {', '.join(NUMERIC_FEATURES)} FROM accepted"

ALIGNED_REQUESTS = f"""
WITH {REQUEST_CTES}
SELECT request_id, {input_vector("(SELECT model_columns FROM model_manifest)")} AS features FROM accepted
"""
