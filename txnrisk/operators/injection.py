"""Inject labelled synthetic fraud for existing customers and merchants, to augment data or test a detector."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk import fraud_patterns as patterns
from txnrisk.functions.draws import DEFAULT_SEED, RowRandom
from txnrisk.functions.labels import FRAUD
from txnrisk.functions.numbers import WIDE_INTEGER, cents, from_cents
from txnrisk.functions.time import midnight
from txnrisk.operators.joins import lookup_join
from txnrisk.operators.running import Highest, with_row_number, with_running_aggregates
from txnrisk.operators.slicing import Slicing
from txnrisk.schemas import LABEL, MONEY, TIME, TRANSACTIONS
from txnrisk.workspace import materialize

_MAX_CENTS = 10**MONEY.precision - 1
_MIN_ID, _MAX_ID = -(2**63), 2**63 - 1
# Each case reserves a block of IDs large enough for a burst.
_IDS_PER_CASE = patterns.BURST_PAYMENTS[1]


class FraudInjector:
    """Generate fraud cases within a transaction table's date range, using unused transaction IDs.

    Each case samples its customer, merchant and city by row number in the sorted table and resolves them
    with a join, so the tables are not collected and the result does not depend on input partitioning.
    """

    def __init__(
        self,
        transactions: DataFrame,
        customers: DataFrame,
        merchants: DataFrame,
        seed: int = DEFAULT_SEED,
    ):
        self._transactions = transactions
        self._seed = seed
        self._profiles = customers.select("customer_id", "home_city", "avg_spend")
        self._customers = with_row_number(
            self._profiles, ["customer_id"], "_customer_no", start=0
        )
        indexed_merchants = with_row_number(
            merchants.select("merchant_id"), ["merchant_id"], "_merchant_no", start=0
        )
        self._merchants = materialize(indexed_merchants)
        self._n_customers = customers.count()
        self._n_merchants = merchants.count()
        self._stored = transactions.agg(
            F.min("txn_ts").cast("date").alias("first_day"),
            (F.datediff(F.max("txn_ts"), F.min("txn_ts")) + 1).alias("days"),
            F.min("txn_id").alias("min_id"),
            F.max("txn_id").alias("max_id"),
        ).first()

    def bursts(self) -> DataFrame:
        """Generate card-testing bursts in the home city, starting on the hour."""
        case_rng = self._draws("burst")
        payment_rng = self._draws("burst", "step_no")
        last_step = case_rng.integer("size", *patterns.BURST_PAYMENTS).cast("int") - 1
        steps = self._cases("burst").withColumn(
            "step_no", F.explode(F.sequence(F.lit(0), last_step))
        )
        delay = F.col("step_no") * payment_rng.integer(
            "pace", *patterns.BURST_STEP_MINUTES
        )
        amount = payment_rng.integer(
            "amount", *(100 * limit for limit in patterns.BURST_AMOUNTS)
        )
        return self._payments(
            "burst", steps, case_rng.below("hour", 24) * 60 + delay, amount, "home_city"
        )

    def spikes(self) -> DataFrame:
        """Generate night-time payments in the home city, far above the customer's average spend."""
        case_rng = self._draws("spike")
        minute = case_rng.choice("hour", patterns.SPIKE_HOURS) * 60 + case_rng.below(
            "minute", 60
        )
        amount = _scaled_spend_cents(
            case_rng.uniform("multiple", *patterns.SPIKE_MULTIPLES)
        )
        return self._payments(
            "spike", self._cases("spike"), minute, amount, "home_city"
        )

    def away(self) -> DataFrame:
        """Generate above-average payments in another customer's home city, or none if there is no other city."""
        case_rng = self._draws("away")
        home_cities = materialize(self._profiles.select("home_city").distinct())
        n_other_cities = max(home_cities.count() - 1, 1)
        cities = materialize(
            with_row_number(home_cities, ["home_city"], "_home_no", start=0)
        )
        city_index = case_rng.below("city", n_other_cities)
        cases = lookup_join(
            self._cases("away"), cities, "home_city", spread_by="case_no"
        )
        cases = cases.withColumn(
            "_city_no", city_index + (city_index >= F.col("_home_no")).cast("int")
        )
        cases = lookup_join(
            cases, cities.toDF("_city", "_city_no"), "_city_no", spread_by="case_no"
        )
        amount = _scaled_spend_cents(
            case_rng.uniform("multiple", *patterns.AWAY_MULTIPLES)
        )
        return self._payments(
            "away", cases, case_rng.below("minute", 24 * 60), amount, "_city"
        )

    def all_patterns(self) -> DataFrame:
        return reduce(
            DataFrame.unionByName, [self.bursts(), self.spikes(), self.away()]
        ).drop("step_no")

    def _draws(self, origin: str, *key_cols: str) -> RowRandom:
        return RowRandom(self._seed, F.lit(origin), "case_no", *key_cols)

    def _case_count(self, origin: str) -> int:
        if not self._stored.days or not self._n_merchants:
            return 0
        return -(
            -self._n_customers
            * patterns.CASE_QUOTAS[origin]
            // patterns.CUSTOMERS_PER_QUOTA
        )

    def _cases(self, origin: str) -> DataFrame:
        cases = self._transactions.sparkSession.range(
            1, self._case_count(origin) + 1
        ).toDF("case_no")
        customer_index = self._draws(origin).below("customer", self._n_customers)
        return cases.withColumns(
            {"step_no": F.lit(0), "_customer_no": customer_index}
        ).join(self._customers, "_customer_no")

    def _payments(
        self,
        origin: str,
        steps: DataFrame,
        minute: Column,
        amount_cents: Column,
        city_col: str,
    ) -> DataFrame:
        origins = list(patterns.CASE_QUOTAS)
        case_offset = sum(map(self._case_count, origins[: origins.index(origin)]))
        day = self._draws(origin).below("day", self._stored.days or 1)
        start = (
            midnight(self._stored.first_day)
            if self._stored.days
            else F.lit(None).cast(TIME)
        )
        payments = steps.withColumns(
            {
                "origin": F.lit(origin),
                "txn_id": (F.col("case_no") - 1 + case_offset) * _IDS_PER_CASE
                + F.col("step_no")
                + self._first_id,
                "_merchant_no": self._draws(origin, "step_no").below(
                    "merchant", self._n_merchants
                ),
                "amount": from_cents(amount_cents).cast(MONEY),
                "txn_ts": F.timestamp_add("MINUTE", day * 24 * 60 + minute, start),
                "city": F.col(city_col),
                "is_fraud": F.lit(1).cast(LABEL),
            }
        )
        payments = payments.join(self._merchants, "_merchant_no")
        return payments.select("origin", "case_no", "step_no", *TRANSACTIONS.names)

    @cached_property
    def _first_id(self) -> int:
        """The start of a large enough unused ID range: above the stored IDs, else below them, else in a gap."""
        n_required_ids = _IDS_PER_CASE * sum(
            map(self._case_count, patterns.CASE_QUOTAS)
        )
        if not n_required_ids:
            return 0
        if self._stored.max_id + n_required_ids <= _MAX_ID:
            return self._stored.max_id + 1
        if self._stored.min_id - n_required_ids >= _MIN_ID:
            return self._stored.min_id - n_required_ids
        ids = self._transactions.select("txn_id")
        with_previous = with_running_aggregates(
            ids,
            Slicing.fit(ids, [], ["txn_id"]),
            previous=Highest(F.col("txn_id"), "before"),
        )
        usable_gaps = with_previous.filter(
            F.col("txn_id").cast(WIDE_INTEGER) - F.col("previous") > n_required_ids
        )
        return usable_gaps.agg(F.min("previous")).first()[0] + 1


def with_injected(transactions: DataFrame, injected: DataFrame) -> DataFrame:
    """Union stored and injected payments, with their ``origin`` and ``case_no``."""
    return transactions.withColumn("origin", F.lit("stored")).unionByName(
        injected, allowMissingColumns=True
    )


def with_recall_metrics(decisions: DataFrame) -> DataFrame:
    """Add payment-level and case-level recall for each origin."""
    is_flagged = F.col("decision") == FRAUD
    cases = decisions.groupBy("origin", "case_no").agg(
        F.count("*").alias("size"), F.count_if(is_flagged).alias("caught")
    )
    recall = cases.groupBy("origin").agg(
        (F.sum("caught") / F.sum("size")).alias("payment_recall"),
        (F.count_if(F.col("caught") > 0) / F.count("*")).alias("case_recall"),
    )
    # Safe to broadcast: there is only one row per pattern.
    return decisions.join(F.broadcast(recall), "origin").select(
        *decisions.columns, "payment_recall", "case_recall"
    )


def _scaled_spend_cents(multiplier: Column) -> Column:
    """Return ``avg_spend`` times ``multiplier`` in cents, clamped to the range of the amount column."""
    amount = F.rint(cents("avg_spend") * multiplier).cast("long")
    return F.greatest(F.least(amount, F.lit(_MAX_CENTS)), F.lit(-_MAX_CENTS))
