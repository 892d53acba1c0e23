"""DuckDB SQL equivalents of the profiling jobs."""

from txnrisk.plans.features_sql import TRANSACTION_FEATURES, rounded_quotient
from txnrisk.plans.requests_sql import REQUEST_FEATURES, normalized
from txnrisk.schemas import NUMERIC_FEATURES

_FEATURE_NAMES_SQL = f"(SELECT unnest({list(NUMERIC_FEATURES)}) AS feature)"
_FEATURE_VALUES_SQL = f"unnest({list(NUMERIC_FEATURES)}) AS feature, unnest([{', '.join(NUMERIC_FEATURES)}]::DOUBLE[]) AS value"

FEATURE_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY txn_ts, txn_id)::INT AS row_no, count(*) OVER () AS total_rows, *
FROM ({TRANSACTION_FEATURES}) QUALIFY row_no <= 5
"""

CLASS_MEANS = f"""
SELECT is_fraud, count(*) AS n_txns,
       {rounded_quotient("sum(txns_last_1h)", "count(*)", 2)} AS avg_txns_last_1h,
       {rounded_quotient("sum(hundredths)", "100 * count(hundredths)", 2)} AS avg_amount_ratio,
       {rounded_quotient("sum(is_away_from_home_city)", "count(*)", 3)} AS pct_away_from_home,
       {rounded_quotient("sum(is_odd_hour)", "count(*)", 3)} AS pct_odd_hour
FROM (SELECT *, round(100 * amount_vs_own_avg_ratio)::BIGINT AS hundredths FROM ({TRANSACTION_FEATURES}))
GROUP BY is_fraud
"""

FEATURE_ROC_AUCS = f"""
WITH ranked AS (
    SELECT feature, is_fraud = 1 AS fraud,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid
    FROM (SELECT is_fraud, {_FEATURE_VALUES_SQL} FROM ({TRANSACTION_FEATURES})) WHERE value IS NOT NULL)
SELECT feature, count(*) FILTER (fraud) AS n_fraud, count(*) FILTER (NOT fraud) AS n_legit,
       (sum(mid) FILTER (fraud) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_legit, 0) AS roc_auc
FROM {_FEATURE_NAMES_SQL} LEFT JOIN ranked USING (feature) GROUP BY feature
"""

SERVING_SKEW = f"""
WITH names AS (
    SELECT ['txn_day_of_week', 'is_away_from_home_city', 'is_unusual_category', 'customer_rolling_avg_amount',
            'amount_vs_own_avg_ratio'] AS names),
compared AS (
    SELECT is_fraud, unnest((FROM names)) AS feature, unnest([
        isodow(txn_ts) - 1 <> txn_day_of_week,
        ({normalized("city")} <> {normalized("home_city")})::INT <> is_away_from_home_city,
        ({normalized("merchant_category")} <> {normalized("favorite_category")})::INT <> is_unusual_category,
        baseline <> customer_rolling_avg_amount,
        if(baseline = 0, 1, printf('%.2f', amount::DOUBLE / baseline)::DOUBLE) IS DISTINCT FROM amount_vs_own_avg_ratio
    ]) AS differs
    FROM (SELECT f.*, coalesce(nullif(customer_rolling_avg_amount, 0), avg_spend::DOUBLE) AS baseline
          FROM ({TRANSACTION_FEATURES}) f JOIN card_customers USING (customer_id)))
SELECT feature, count(differs) AS n_txns, count(*) FILTER (differs) AS n_different,
       count(*) FILTER (differs AND is_fraud = 1) AS n_fraud_different
FROM (SELECT unnest(names) AS feature FROM names) LEFT JOIN compared USING (feature) GROUP BY feature
"""

FRAUD_BY_SEGMENT = f"""
SELECT dimension, segment, count(*) AS n_txns, count(*) FILTER (is_fraud = 1) AS n_fraud,
       sum(if(is_fraud = 1, amount, 0))::DECIMAL(20, 2) AS fraud_amount, n_fraud / n_txns AS fraud_rate,
       fraud_rate / nullif(sum(n_fraud) OVER whole / sum(n_txns) OVER whole, 0) AS lift
FROM (SELECT amount, is_fraud,
             unnest(['merchant_category', 'risk_profile', 'city', 'txn_hour', 'txn_day_of_week']) AS dimension,
             unnest([merchant_category, risk_profile, city, txn_hour::TEXT, txn_day_of_week::TEXT]) AS segment
      FROM ({TRANSACTION_FEATURES}))
GROUP BY dimension, segment WINDOW whole AS (PARTITION BY dimension)
"""

POPULATION_STABILITY = f"""
WITH observed AS (
    SELECT is_stored, feature, round(value, 6) AS value
    FROM (SELECT true AS is_stored, {_FEATURE_VALUES_SQL} FROM ({TRANSACTION_FEATURES})
          UNION ALL SELECT false, {_FEATURE_VALUES_SQL} FROM ({REQUEST_FEATURES}))
    WHERE value IS NOT NULL),
sides AS (
    SELECT feature, list(value ORDER BY value) FILTER (is_stored) AS sorted,
           count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_live
    FROM {_FEATURE_NAMES_SQL} LEFT JOIN observed USING (feature) GROUP BY feature),
cut AS (
    SELECT feature, n_stored, n_live, list_distinct([sorted[(k * n_stored + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM sides),
bins AS (
    SELECT feature, greatest(count(*) FILTER (is_stored) / n_stored, 0.0001) AS s,
           greatest(count(*) FILTER (NOT is_stored) / n_live, 0.0001) AS r
    FROM observed JOIN cut USING (feature)
    GROUP BY feature, n_stored, n_live, len(list_filter(edges, lambda edge: edge < value)))
SELECT feature, n_stored, n_live, (len(edges) + 1)::INT AS n_bins,
       if(least(n_stored, n_live) > 0, sum((r - s) * ln(r / s)), NULL) AS psi
FROM cut LEFT JOIN bins USING (feature) GROUP BY feature, n_stored, n_live, edges
"""
