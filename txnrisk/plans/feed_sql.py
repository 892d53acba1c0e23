"""DuckDB reference queries for the feed jobs."""

from txnrisk.plans.features_sql import build_features_sql

VALID_MESSAGES = """
SELECT * EXCLUDE (message_id, sent_at), message_id, sent_at
FROM txn_feed SEMI JOIN card_customers USING (customer_id) SEMI JOIN card_merchants USING (merchant_id)
WHERE COLUMNS(*) IS NOT NULL AND length(city) <= 50
"""

LATEST_MESSAGES = f"""
FROM ({VALID_MESSAGES}) QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY sent_at DESC, message_id DESC) = 1
"""

MERGED_TRANSACTIONS = f"""
WITH changed AS (SELECT * EXCLUDE (message_id, sent_at) FROM ({LATEST_MESSAGES}) EXCEPT FROM card_transactions)
SELECT *, if(txn_id IN (SELECT txn_id FROM card_transactions), 'updated', 'inserted') AS merge_action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM card_transactions ANTI JOIN changed USING (txn_id)
"""

REFRESHED_FEATURES = build_features_sql(f"({MERGED_TRANSACTIONS})")

FEED_REQUESTS = f"""
WITH payments AS (FROM ({LATEST_MESSAGES}) ANTI JOIN card_transactions USING (txn_id))
SELECT p.txn_id, p.amount, p.txn_ts, merchant_category, p.city, home_city AS customer_home_city,
       avg_spend AS customer_avg_spend, favorite_category AS customer_favorite_category,
       risk_profile AS customer_risk_profile, history.* EXCLUDE (txn_id)
FROM payments p JOIN card_customers USING (customer_id) JOIN card_merchants USING (merchant_id) JOIN (
    SELECT p.txn_id, avg(h.amount) AS customer_rolling_avg_amount,
           1 + count(*) FILTER (h.txn_ts >= p.txn_ts - INTERVAL 1 DAY) AS txns_last_24h,
           1 + count(*) FILTER (h.txn_ts >= p.txn_ts - INTERVAL 1 HOUR) AS txns_last_1h,
           max(h.txn_ts) AS previous_txn_ts
    FROM payments p LEFT JOIN card_transactions h ON h.customer_id = p.customer_id AND h.txn_ts <= p.txn_ts
    GROUP BY p.txn_id) history USING (txn_id)
"""
