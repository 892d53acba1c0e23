"""DuckDB SQL equivalents of the preparation jobs that do not use random sampling."""

from txnrisk.plans.features_sql import TRANSACTION_FEATURES
from txnrisk.plans.requests_sql import input_vector
from txnrisk.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_PREPARATION_CTES = f"""
feature_rows AS MATERIALIZED ({TRANSACTION_FEATURES}),
levels AS (
    FROM (SELECT DISTINCT unnest({list(CATEGORICAL_FEATURES)}) AS source_column,
                 unnest([{", ".join(CATEGORICAL_FEATURES)}]) AS level_name FROM feature_rows)
    QUALIFY level_name > min(level_name) OVER (PARTITION BY source_column)),
layout AS (
    SELECT (row_number() OVER (
               ORDER BY list_position({[*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]}, source_column), level_name
           ) - 1)::INT AS column_no,
           concat_ws('_', source_column, level_name) AS column_name, source_column, level_name
    FROM (FROM levels UNION ALL SELECT unnest({list(NUMERIC_FEATURES)}), NULL)),
design AS (
    SELECT txn_id, is_fraud, if(txn_ts < '2025-03-14', 'train', 'test') AS split_name,
           {input_vector("(SELECT list(column_name ORDER BY column_no) FROM layout)")} AS features
    FROM feature_rows),
cells AS (SELECT * EXCLUDE (features), unnest(features) AS x, generate_subscripts(features, 1) AS place FROM design),
moments AS (
    SELECT place, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM cells WHERE split_name = 'train' AND place <= {len(NUMERIC_FEATURES)} GROUP BY place),
scaled AS (
    SELECT txn_id, is_fraud, split_name, list(coalesce((x - mean) / deviation, x) ORDER BY place) AS features
    FROM cells LEFT JOIN moments USING (place) GROUP BY txn_id, is_fraud, split_name)"""

COLUMN_LAYOUT = f"WITH {_PREPARATION_CTES} FROM layout"

DESIGN_MATRIX = (
    f"WITH {_PREPARATION_CTES} SELECT txn_id, is_fraud, features FROM design"
)

STANDARDIZED_FEATURES = f"WITH {_PREPARATION_CTES} FROM scaled"

NEAREST_FRAUDS = f"""
WITH {_PREPARATION_CTES}, frauds AS MATERIALIZED (FROM scaled WHERE split_name = 'train' AND is_fraud = 1)
SELECT a.txn_id, row_number() OVER (PARTITION BY a.txn_id ORDER BY list_distance(a.features, b.features), b.txn_id)::INT
           AS neighbour_no,
       b.txn_id AS neighbour_txn_id, list_distance(a.features, b.features) AS distance
FROM frauds a JOIN frauds b ON a.txn_id <> b.txn_id QUALIFY neighbour_no <= 3
"""

CLASS_BALANCE = f"""
WITH counts AS (
    SELECT count(*) FILTER (is_fraud = 1) AS fraud, count(*) FILTER (is_fraud <> 1) AS legit,
           fraud - round(fraud / 5)::BIGINT AS train_fraud, legit - round(legit / 5)::BIGINT AS train_legit
    FROM ({TRANSACTION_FEATURES})),
stages AS (
    SELECT unnest(['all', 'test', 'train', 'balanced']) AS stage,
           unnest([[fraud, legit], [fraud - train_fraud, legit - train_legit], [train_fraud, train_legit],
                   [if(train_fraud >= 2, greatest(train_fraud, train_legit), train_fraud), train_legit]]) AS sizes
    FROM counts)
SELECT stage, unnest(['Fraud', 'Legit']) AS class_name, unnest(sizes) AS n_rows,
       unnest(sizes) / nullif(list_sum(sizes), 0) AS class_share
FROM stages
"""
