"""DuckDB reference queries for the device jobs."""

DEVICE_SHARING = """
WITH logins AS (FROM device_logins WHERE customer_id IS NOT NULL),
latest AS (FROM logins QUALIFY row_number() OVER (PARTITION BY customer_id, login_ts ORDER BY login_id DESC) = 1),
payments AS (
    SELECT txn_id, t.customer_id, txn_ts, device_id, ip_address
    FROM card_transactions t ASOF LEFT JOIN latest l ON t.customer_id = l.customer_id AND txn_ts >= login_ts)
SELECT txn_id, device_id, ip_address,
       (SELECT count(DISTINCT o.customer_id) FROM logins o
        WHERE o.device_id = p.device_id AND o.customer_id <> p.customer_id AND o.login_ts <= p.txn_ts
       ) AS other_customers_on_device,
       (SELECT count(DISTINCT o.customer_id) FROM logins o
        WHERE o.ip_address = p.ip_address AND o.customer_id <> p.customer_id AND o.login_ts <= p.txn_ts
       ) AS other_customers_on_ip
FROM payments p
"""

_LINK_CTES = """
uses AS (SELECT DISTINCT customer_id, device_id FROM device_logins SEMI JOIN card_customers USING (customer_id)),
links AS (SELECT DISTINCT a.customer_id, b.customer_id AS other FROM uses a JOIN uses b USING (device_id)),
defrauded AS (SELECT DISTINCT customer_id FROM card_transactions WHERE is_fraud = 1)"""

DEVICE_RINGS = f"""
WITH RECURSIVE {_LINK_CTES},
rings(customer_id, ring_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM card_customers
    UNION ALL
    SELECT l.other, min(r.ring_id)
    FROM rings r JOIN links l USING (customer_id) JOIN recurring.rings known ON known.customer_id = l.other
    WHERE r.ring_id < known.ring_id GROUP BY l.other)
SELECT customer_id, ring_id, count(*) OVER ring AS ring_size, count(d.customer_id) OVER ring AS ring_fraud_customers
FROM rings LEFT JOIN defrauded d USING (customer_id) WINDOW ring AS (PARTITION BY ring_id)
"""

DISTANCES_TO_FRAUD = f"""
WITH RECURSIVE {_LINK_CTES},
reached(customer_id, hops, nearest_fraud_customer_id) USING KEY (customer_id) AS (
    SELECT customer_id, 0, customer_id FROM defrauded
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_fraud_customer_id) FROM reached JOIN links USING (customer_id)
    WHERE other NOT IN (SELECT customer_id FROM recurring.reached) GROUP BY other)
SELECT customer_id, hops, nearest_fraud_customer_id FROM card_customers LEFT JOIN reached USING (customer_id)
"""
