"""DuckDB SQL equivalents of the scoring jobs."""

from txnrisk.plans.features_sql import TRANSACTION_FEATURES
from txnrisk.plans.requests_sql import REQUEST_CTES, input_vector


def scored(features_query: str, key: str) -> str:
    """Build a query that adds the deployed model's margin, fraud probability and decision to ``features_query``."""
    return f"""
WITH RECURSIVE
inputs AS MATERIALIZED (
    SELECT *, {input_vector("(SELECT model_columns FROM model_manifest)")} AS features FROM ({features_query})),
nodes AS MATERIALIZED (
    SELECT *, list_position((SELECT model_columns FROM model_manifest), feature) AS place
    FROM (SELECT tree_id, unnest(nodes, recursive := true) FROM model_trees)),
walks AS (
    SELECT {key}, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node_no FROM inputs
    UNION ALL
    SELECT {key}, tree_id, if(features[place] < cut, left_no, right_no)
    FROM walks JOIN nodes USING (tree_id, node_no) JOIN inputs USING ({key}) WHERE leaf_value IS NULL),
margins AS (
    SELECT {key}, (SELECT base_margin FROM model_manifest) + sum(leaf_value ORDER BY tree_id) AS margin
    FROM walks JOIN nodes USING (tree_id, node_no) WHERE leaf_value IS NOT NULL GROUP BY {key})
SELECT *, 1 / (1 + exp(-margin)) AS fraud_probability, if(fraud_probability >= threshold, 'Fraud', 'Legit') AS decision
FROM (SELECT *, (SELECT threshold FROM model_manifest) AS threshold FROM inputs JOIN margins USING ({key}))"""


SCORED_REQUESTS = scored(f"WITH {REQUEST_CTES} FROM accepted", "request_id")

TIMESTAMPED_RESPONSES = f"""
SELECT request_id, received_at, printf('%.4f', fraud_probability)::DOUBLE AS fraud_probability, decision,
       printf('%.4f', threshold)::DOUBLE AS threshold_used
FROM ({SCORED_REQUESTS})
"""

RESPONSES = f"SELECT * EXCLUDE (received_at) FROM ({TIMESTAMPED_RESPONSES})"

SCORED_TRANSACTIONS = f"""
SELECT txn_id, is_fraud, margin, fraud_probability, decision FROM ({scored(TRANSACTION_FEATURES, "txn_id")})
"""

REVIEW_QUEUE = f"""
SELECT txn_date, row_number() OVER (PARTITION BY txn_date ORDER BY top_margin DESC, customer_id)::INT AS queue_no,
       customer_id, n_alerts, alert_amount, top_txn_id, top_probability
FROM (SELECT txn_ts::DATE AS txn_date, customer_id, count(*) AS n_alerts, sum(amount)::DECIMAL(20, 2) AS alert_amount,
             first(txn_id ORDER BY margin DESC, txn_id) AS top_txn_id, max(margin) AS top_margin,
             max(fraud_probability) AS top_probability
      FROM ({scored(TRANSACTION_FEATURES, "txn_id")}) WHERE decision = 'Fraud' GROUP BY txn_date, customer_id)
QUALIFY queue_no <= 20
"""
