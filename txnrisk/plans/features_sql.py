"""DuckDB reference queries for the feature jobs."""


def build_features_sql(
    transactions: str,
    customers: str = "card_customers",
    merchants: str = "card_merchants",
) -> str:
    """Build the feature table query over the given transaction, customer and merchant relations."""
    return f"""
SELECT txn_id, customer_id, merchant_id, amount, txn_ts,
       hour(txn_ts)::INT AS txn_hour, dayofweek(txn_ts)::INT AS txn_day_of_week,
       city, home_city, (city <> home_city)::INT AS is_away_from_home_city,
       merchant_category, favorite_category, (merchant_category <> favorite_category)::INT AS is_unusual_category,
       risk_profile, txns_last_24h, txns_last_1h,
       usual_cents / (100 * usual_count) AS customer_rolling_avg_amount,
       {rounded_quotient("(amount * 100)::HUGEINT * usual_count", "usual_cents", 2)} AS amount_vs_own_avg_ratio,
       coalesce((epoch_us(txn_ts) - epoch_us(previous_ts)) / 6e7, 999999) AS minutes_since_last_txn,
       (hour(txn_ts) IN (1, 2, 3, 4, 5))::INT AS is_odd_hour, is_fraud
FROM (
    SELECT t.*, c.* EXCLUDE (customer_id), m.merchant_category,
           count(*) OVER (by_time RANGE INTERVAL 1 DAY PRECEDING) AS txns_last_24h,
           count(*) OVER (by_time RANGE INTERVAL 1 HOUR PRECEDING) AS txns_last_1h,
           (100 * coalesce(sum(amount) OVER earlier, avg_spend))::HUGEINT AS usual_cents,
           greatest(count(*) OVER earlier, 1) AS usual_count,
           max(txn_ts) OVER earlier AS previous_ts
    FROM {transactions} t JOIN {customers} c USING (customer_id) JOIN {merchants} m USING (merchant_id)
    WINDOW by_time AS (PARTITION BY customer_id ORDER BY txn_ts),
           earlier AS (PARTITION BY customer_id ORDER BY txn_ts, txn_id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
)"""


def rounded_quotient(dividend: str, divisor: str, places: int) -> str:
    """Build SQL for the exact quotient of two integer expressions, rounded half away from zero."""
    scaled_quotient = f"(2 * {10**places} * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    return f"sign({dividend}) * sign({divisor}) * ({scaled_quotient}) / {10**places}"


TRANSACTION_FEATURES = build_features_sql("card_transactions")

ENRICHED_TRANSACTIONS = """
SELECT t.*, c.* EXCLUDE (customer_id), merchant_category
FROM card_transactions t JOIN card_customers c USING (customer_id) JOIN card_merchants USING (merchant_id)
"""

CUSTOMER_HISTORY = """
WITH clock AS (SELECT max(txn_ts) AS as_of FROM card_transactions)
SELECT customer_id, as_of, count(txn_id) AS n_txns, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount,
       coalesce(avg(amount), avg_spend::DOUBLE) AS customer_rolling_avg_amount, max(txn_ts) AS previous_txn_ts,
       count(*) FILTER (txn_ts >= as_of - INTERVAL 1 DAY) AS txns_last_24h,
       count(*) FILTER (txn_ts >= as_of - INTERVAL 1 HOUR) AS txns_last_1h
FROM (SELECT *, (FROM clock) AS as_of FROM card_customers) LEFT JOIN card_transactions USING (customer_id)
GROUP BY customer_id, as_of, avg_spend
"""

MERCHANT_VELOCITY = """
SELECT txn_id, merchant_id,
       count(*) OVER (by_time RANGE INTERVAL 1 DAY PRECEDING) AS merchant_txns_last_24h,
       count(*) OVER (by_time RANGE INTERVAL 1 HOUR PRECEDING) AS merchant_txns_last_1h,
       count(DISTINCT customer_id) OVER (by_time RANGE INTERVAL 1 HOUR PRECEDING) AS merchant_customers_last_1h,
       (row_number() OVER (PARTITION BY merchant_id, customer_id ORDER BY txn_ts, txn_id) = 1)::INT AS is_new_merchant
FROM card_transactions
WINDOW by_time AS (PARTITION BY merchant_id ORDER BY txn_ts)
"""

TRAILING_SPEND = """
SELECT txn_id, customer_id,
       (sum(amount) OVER (PARTITION BY customer_id ORDER BY txn_ts RANGE INTERVAL 1 DAY PRECEDING))::DECIMAL(20, 2)
           AS spend_last_24h,
       count(*) OVER prior AS n_prior_30d, avg(amount) OVER prior AS avg_prior_30d,
       stddev_pop(amount) OVER prior AS stddev_prior_30d, max(amount) OVER prior AS max_prior_30d
FROM card_transactions
WINDOW prior AS (PARTITION BY customer_id ORDER BY txn_ts
                 RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

EVENT_HISTORY = """
SELECT event_id, user_id, ts, value AS event_value,
       count(*) OVER (by_time RANGE INTERVAL 1 DAY PRECEDING) AS events_last_24h,
       count(*) OVER (by_time RANGE INTERVAL 1 HOUR PRECEDING) AS events_last_1h,
       avg(value) OVER earlier AS prior_mean, value / nullif(prior_mean, 0) AS value_ratio,
       coalesce((epoch_us(ts) - epoch_us(max(ts) OVER earlier)) / 6e7, 999999) AS minutes_since_last
FROM (SELECT DISTINCT event_id, user_id, ts, value FROM events
      WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value))
WINDOW by_time AS (PARTITION BY user_id ORDER BY ts),
       earlier AS (PARTITION BY user_id ORDER BY ts, event_id, value ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
"""

DERIVED_PROFILES = """
WITH evidence AS (
    SELECT t.*, merchant_category FROM card_transactions t LEFT JOIN card_merchants USING (merchant_id)
    WHERE amount > 0 AND is_fraud <> 1),
cities AS (
    SELECT customer_id, city FROM evidence GROUP BY customer_id, city
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, city) = 1),
categories AS (
    SELECT customer_id, merchant_category FROM evidence WHERE merchant_category IS NOT NULL
    GROUP BY customer_id, merchant_category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, merchant_category) = 1),
spending AS (
    SELECT customer_id, count(*) AS n, ((sum(amount) * 200)::HUGEINT + count(*)) // (2 * count(*)) AS cents
    FROM evidence GROUP BY customer_id)
SELECT customer_id, coalesce(city, c.home_city) AS home_city,
       coalesce(cents::BIGINT * 0.01, c.avg_spend)::DECIMAL(10, 2) AS avg_spend,
       coalesce(merchant_category, c.favorite_category) AS favorite_category, risk_profile, coalesce(n, 0) AS n_txns,
       if(cents <> c.avg_spend * 100, ['avg_spend'], [])
       || if(merchant_category <> c.favorite_category, ['favorite_category'], [])
       || if(city <> c.home_city, ['home_city'], []) AS changed_columns
FROM card_customers c LEFT JOIN cities USING (customer_id) LEFT JOIN categories USING (customer_id)
     LEFT JOIN spending USING (customer_id)
"""
