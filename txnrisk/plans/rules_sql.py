"""DuckDB SQL equivalents of the rule-based detection jobs."""

from txnrisk.plans.requests_sql import normalized

SMALL_PAYMENT_RUNS = """
WITH small AS (
    SELECT *, coalesce(txn_ts > lag(txn_ts) OVER by_time + INTERVAL 15 MINUTES, true) AS starts_run
    FROM card_transactions WHERE amount BETWEEN 1 AND 15 WINDOW by_time AS (PARTITION BY customer_id ORDER BY txn_ts))
SELECT customer_id, min(txn_ts) AS started_at, max(txn_ts) AS ended_at, count(*) AS n_txns,
       count(DISTINCT merchant_id) AS n_merchants, count(*) FILTER (is_fraud = 1) AS n_fraud,
       sum(amount)::DECIMAL(20, 2) AS total_amount
FROM (SELECT *, sum(starts_run::INT) OVER (PARTITION BY customer_id ORDER BY txn_ts) AS run_no FROM small)
GROUP BY customer_id, run_no HAVING n_txns >= 4
"""

SINGLE_PAYMENT_ALERTS = f"""
SELECT txn_id, rule_name, customer_id, amount, amount / avg_spend AS spend_multiple, is_fraud
FROM (SELECT *, unnest(['spike', 'away']) AS rule_name, unnest([
          amount >= 8 * avg_spend AND hour(txn_ts) IN (1, 2, 3, 4, 23),
          amount >= 2 * avg_spend AND {normalized("city")} <> {normalized("home_city")}]) AS matches
      FROM card_transactions JOIN card_customers USING (customer_id) WHERE avg_spend > 0)
WHERE matches
"""

CITY_CHANGES = f"""
SELECT txn_id, customer_id, lag(txn_id) OVER by_time AS previous_txn_id, city, lag(city) OVER by_time AS previous_city,
       (epoch_us(txn_ts) - epoch_us(lag(txn_ts) OVER by_time)) / 6e7 AS minutes_apart
FROM (SELECT *, {normalized("city")} AS place FROM card_transactions) WHERE place <> ''
WINDOW by_time AS (PARTITION BY customer_id ORDER BY txn_ts, txn_id)
QUALIFY minutes_apart <= 60 AND place <> lag(place) OVER by_time
"""
