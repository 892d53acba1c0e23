"""DuckDB reference queries for final streaming results that have no batch equivalent."""

from txnrisk.plans.evaluation_sql import OUTCOME_COUNTS, LABELLED_SCORES_CTE
from txnrisk.plans.features_sql import build_features_sql, rounded_quotient
from txnrisk.plans.feed_sql import VALID_MESSAGES
from txnrisk.plans.scoring_sql import SCORED_REQUESTS, scored

HOURLY_DECISIONS = f"""
SELECT date_trunc('hour', r.received_at) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (decision IS NULL) AS n_rejected, count(*) FILTER (decision = 'Fraud') AS n_fraud,
       count(*) FILTER (decision = 'Legit') AS n_legit, avg(fraud_probability) AS mean_probability
FROM (SELECT DISTINCT request_id, received_at FROM scoring_requests) r LEFT JOIN ({SCORED_REQUESTS}) USING (request_id)
GROUP BY hour_start
"""

VELOCITY_ALERTS = """
SELECT customer_id, time_bucket(INTERVAL 15 MINUTES, txn_ts) - to_minutes(lead_time) AS period_start,
       period_start + INTERVAL 1 HOUR AS period_end, count(*) AS n_txns, sum(amount)::DECIMAL(20, 2) AS total_amount,
       max(amount) AS max_amount
FROM (SELECT *, unnest([0, 15, 30, 45]) AS lead_time FROM card_transactions)
GROUP BY customer_id, period_start HAVING n_txns >= 4
"""

DAILY_OUTCOMES = f"""
WITH {LABELLED_SCORES_CTE}
SELECT model_name, txn_ts::DATE AS txn_date, {OUTCOME_COUNTS}
FROM (SELECT *, score > 0.5 AS flagged FROM usable) GROUP BY model_name, txn_date
"""

_FEATURES_ON_ARRIVAL = f"""
WITH payments AS (
    SELECT *, row_number() OVER (ORDER BY sent_at, message_id) AS arrival
    FROM ({VALID_MESSAGES}) ANTI JOIN card_transactions USING (txn_id)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY sent_at, message_id) = 1),
known AS (FROM payments UNION ALL BY NAME SELECT *, 0 AS arrival FROM card_transactions),
history AS (
    SELECT p.txn_id, p.message_id,
           count(*) FILTER (h.txn_ts >= p.txn_ts - INTERVAL 1 DAY) AS in_day,
           count(*) FILTER (h.txn_ts >= p.txn_ts - INTERVAL 1 HOUR) AS in_hour,
           greatest(count(*) FILTER ((h.txn_ts, h.txn_id) < (p.txn_ts, p.txn_id)), 1) AS usual_count,
           (100 * coalesce(sum(h.amount) FILTER ((h.txn_ts, h.txn_id) < (p.txn_ts, p.txn_id)), avg_spend))::HUGEINT
               AS usual_cents,
           max(h.txn_ts) FILTER ((h.txn_ts, h.txn_id) < (p.txn_ts, p.txn_id)) AS previous_ts
    FROM payments p JOIN card_customers USING (customer_id)
    JOIN known h ON h.customer_id = p.customer_id AND h.arrival <= p.arrival AND h.txn_ts <= p.txn_ts
    GROUP BY p.txn_id, p.message_id, avg_spend)
SELECT message_id, f.* REPLACE (
    in_day AS txns_last_24h, in_hour AS txns_last_1h, usual_cents / (100 * usual_count) AS customer_rolling_avg_amount,
    {rounded_quotient("(amount * 100)::HUGEINT * usual_count", "usual_cents", 2)} AS amount_vs_own_avg_ratio,
    coalesce((epoch_us(txn_ts) - epoch_us(previous_ts)) / 6e7, 999999) AS minutes_since_last_txn)
FROM ({build_features_sql("payments")}) f JOIN history USING (txn_id)
"""

DECISIONS_ON_ARRIVAL = f"""
SELECT txn_id, message_id, txns_last_1h, amount_vs_own_avg_ratio, minutes_since_last_txn, fraud_probability, decision
FROM ({scored(_FEATURES_ON_ARRIVAL, "txn_id")})
"""
