"""Parameters for the three known card-fraud patterns, used for both detection and synthetic fraud injection.

All ranges are inclusive.
"""

# Card testing: several small transactions, a few minutes apart.
BURST_PAYMENTS = (4, 8)
BURST_AMOUNTS = (1, 15)
BURST_STEP_MINUTES = (1, 3)

# Spike: one night-time transaction of many times the customer's average spend.
SPIKE_MULTIPLES = (8, 20)
SPIKE_HOURS = (1, 2, 3, 4, 23)

# Away: one above-average transaction outside the customer's home city.
AWAY_MULTIPLES = (2, 6)

# Number of cases of each pattern to inject per CUSTOMERS_PER_QUOTA customers.
CUSTOMERS_PER_QUOTA = 800
CASE_QUOTAS = {"burst": 35, "spike": 60, "away": 45}
