"""Profiling reports for the feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import behaviour
from txnrisk.functions.labels import class_name, is_fraud
from txnrisk.functions.numbers import WIDE_INTEGER, money_sum, rounded_quotient
from txnrisk.operators import metrics
from txnrisk.operators.features import with_customer_profile
from txnrisk.operators.running import Total, with_running_aggregates
from txnrisk.operators.slicing import Slicing
from txnrisk.schemas import NUMERIC_FEATURES
from txnrisk.workspace import materialize

# Lower bound on a bin's share in the PSI, which keeps the logarithm finite for empty bins.
_MIN_SHARE = 0.0001
_DRIFT_BINS = 10
_QUANTILE_ACCURACY = 10_000
# HyperLogLog sketches use 2^14 buckets: standard error is below 1%, and small counts are exact.
_SKETCH_BITS = 14


def preview(features: DataFrame, n_rows: int) -> DataFrame:
    """Return the earliest ``n_rows`` rows with row numbers and the table's total row count."""
    order_cols = ["txn_ts", "txn_id"]
    total_rows = features.agg(F.count("*")).scalar()
    earliest_df = features.orderBy(*order_cols).limit(n_rows)
    return earliest_df.select(
        F.row_number().over(Window.orderBy(*order_cols)).alias("row_no"),
        total_rows.alias("total_rows"),
        "*",
    )


def class_means(features: DataFrame) -> DataFrame:
    """Compute mean velocity, amount ratio and flag rates per label, rounding each exact mean only once."""
    count = F.count("*")
    ratio_hundredths = (
        F.rint(F.col("amount_vs_own_avg_ratio") * 100).cast("long").cast(WIDE_INTEGER)
    )
    return features.groupBy("is_fraud").agg(
        count.alias("n_txns"),
        rounded_quotient(
            F.sum(F.col("txns_last_1h").cast(WIDE_INTEGER)), count, 2
        ).alias("avg_txns_last_1h"),
        rounded_quotient(
            F.sum(ratio_hundredths), F.count(ratio_hundredths) * 100, 2
        ).alias("avg_amount_ratio"),
        rounded_quotient(F.sum("is_away_from_home_city"), count, 3).alias(
            "pct_away_from_home"
        ),
        rounded_quotient(F.sum("is_odd_hour"), count, 3).alias("pct_odd_hour"),
    )


def feature_roc_aucs(features: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each numeric feature used as a standalone score."""
    unpivoted_df = _unpivot_features(
        features.withColumn("fraud", is_fraud()), NUMERIC_FEATURES, "fraud"
    )
    auc_df = metrics.compute_roc_auc(
        metrics.score_curve(
            unpivoted_df.withColumnRenamed("value", "score"), ["feature"]
        ),
        ["feature"],
    )
    return _fill_missing_features(auc_df).fillna(0, ["n_fraud", "n_legit"])


def serving_skew_report(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Count mismatches between stored features and request-time logic with weeks starting on Monday."""
    stored_baseline = F.col("customer_rolling_avg_amount")
    # Only a baseline of 0 falls back to the customer profile, so only those few rows are joined.
    avg_spend_df = customers.select("customer_id", "avg_spend")
    fallback_df = with_customer_profile(
        features.filter(stored_baseline == 0), avg_spend_df
    )
    df = features.filter(stored_baseline != 0).unionByName(
        fallback_df, allowMissingColumns=True
    )
    df = df.withColumn(
        "baseline",
        behaviour.request_baseline(stored_baseline, F.col("avg_spend").cast("double")),
    )
    serving_exprs = {
        "txn_day_of_week": behaviour.day_of_week("txn_ts", monday_first=True),
        "is_away_from_home_city": behaviour.request_mismatch_flag("city", "home_city"),
        "is_unusual_category": behaviour.request_mismatch_flag(
            "merchant_category", "favorite_category"
        ),
        "customer_rolling_avg_amount": F.col("baseline"),
        "amount_vs_own_avg_ratio": behaviour.request_ratio(
            F.col("amount").cast("double"), F.col("baseline")
        ),
    }
    mismatch_flags_df = df.select(
        "is_fraud",
        *[
            (~expr.eqNullSafe(F.col(name))).alias(name)
            for name, expr in serving_exprs.items()
        ],
    )
    counts = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("n_txns"),
            F.count_if(name).alias("n_different"),
            F.count_if(F.col(name) & is_fraud()).alias("n_fraud_different"),
        )
        for name in serving_exprs
    ]
    return mismatch_flags_df.agg(F.array(*counts).alias("counts")).select(
        F.inline("counts")
    )


def fraud_by_segment(features: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the fraud count, amount, rate and lift for every value of each dimension."""
    string_cols = [F.col(name).cast("string").alias(name) for name in dimensions]
    segments = (
        features.unpivot(["amount", "is_fraud"], string_cols, "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("n_txns"),
            F.count_if(is_fraud()).alias("n_fraud"),
            money_sum(F.when(is_fraud(), F.col("amount"))).alias("fraud_amount"),
        )
    )
    rate = F.col("n_fraud") / F.col("n_txns")
    overall_rate = features.agg(F.avg(is_fraud().cast("int"))).scalar()
    return segments.withColumns(
        {"fraud_rate": rate, "lift": F.try_divide(rate, overall_rate)}
    )


def population_stability(stored_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Compute each numeric feature's population stability index (PSI) over the stored values' exact deciles.

    Both datasets are counted in a shared sort order. The cumulative counts at the decile edges then
    give each bin's shares, which avoids a bin lookup per value.
    """
    combined_df = stored_df.select(
        *NUMERIC_FEATURES, F.lit(True).alias("is_stored")
    ).unionByName(live_df.select(*NUMERIC_FEATURES, F.lit(False).alias("is_stored")))
    counts_df = materialize(
        _unpivot_features(combined_df, NUMERIC_FEATURES, "is_stored")
        .groupBy("feature", _to_millionths(F.col("value")).alias("value"))
        .agg(
            F.count_if("is_stored").alias("stored"),
            F.count_if(~F.col("is_stored")).alias("live"),
        )
    )
    cumulative_df = with_running_aggregates(
        counts_df,
        Slicing.fit(counts_df, ["feature"], ["value"]),
        stored_up_to=Total(F.col("stored")),
        live_up_to=Total(F.col("live")),
        n_stored=Total(F.col("stored"), "all"),
        n_live=Total(F.col("live"), "all"),
    )

    def decile_index(rank_sql: str) -> Column:
        return F.expr(
            f"least(({rank_sql}) * {_DRIFT_BINS} div greatest(n_stored, 1), {_DRIFT_BINS - 1})"
        )

    is_edge = decile_index("stored_up_to") > decile_index("stored_up_to - stored")
    edges_df = cumulative_df.groupBy("feature", "n_stored", "n_live").agg(
        F.sort_array(F.collect_list(F.when(is_edge, F.col("stored_up_to")))).alias(
            "stored"
        ),
        F.sort_array(F.collect_list(F.when(is_edge, F.col("live_up_to")))).alias(
            "live"
        ),
    )

    def bin_shares(dataset: str) -> Column:
        total = F.col(f"n_{dataset}")
        sizes = F.zip_with(
            F.array_append(dataset, total),
            F.array_prepend(dataset, 0),
            lambda upper, lower: upper - lower,
        )
        return F.transform(
            sizes, lambda size: F.greatest(size / total, F.lit(_MIN_SHARE))
        )

    terms = F.zip_with(
        bin_shares("stored"),
        bin_shares("live"),
        lambda expected, actual: (actual - expected) * F.log(actual / expected),
    )
    psi = F.when(
        F.least("n_stored", "n_live") > 0,
        F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term),
    )
    report = edges_df.select(
        "feature",
        "n_stored",
        "n_live",
        (F.size("stored") + 1).alias("n_bins"),
        psi.alias("psi"),
    )
    return _fill_missing_features(report).fillna(
        {"n_stored": 0, "n_live": 0, "n_bins": 1}
    )


def class_quantiles(
    features: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of the given features per class, with at most 0.01% rank error."""
    unpivoted_df = _unpivot_features(
        features.withColumn("class_name", class_name(is_fraud())), columns, "class_name"
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        unpivoted_df.groupBy("feature", "class_name")
        .agg(
            F.count("*").alias("n_values"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("percent_no", "estimate"))
        .select("feature", "class_name", "percent_no", "n_values", "estimate")
    )


def merchant_reach(transactions: DataFrame) -> DataFrame:
    """Count each merchant's transactions and approximate distinct customers, per month and for 'all' months.

    The overall figures merge the monthly sketches, so the transactions are aggregated only once.
    """
    monthly_df = transactions.groupBy(
        "merchant_id", F.trunc("txn_ts", "month").alias("month")
    ).agg(
        F.count("*").alias("n_txns"),
        F.count_if(is_fraud()).alias("n_fraud"),
        F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
    )
    periods = F.array(F.substring(F.col("month").cast("string"), 1, 7), F.lit("all"))
    return (
        monthly_df.withColumn("period_name", F.explode(periods))
        .groupBy("merchant_id", "period_name")
        .agg(
            F.sum("n_txns").alias("n_txns"),
            F.sum("n_fraud").alias("n_fraud"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
        )
    )


def _to_millionths(value: Column) -> Column:
    """Convert a value to millionths, rounding half away from zero."""
    return F.signum(value) * F.floor(F.abs(value) * 1e6 + 0.5)


def _unpivot_features(
    features: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot ``columns`` into (``feature``, ``value``) rows, dropping null values."""
    double_cols = [F.col(name).cast("double").alias(name) for name in columns]
    return features.unpivot(list(id_cols), double_cols, "feature", "value").filter(
        F.isnotnull("value")
    )


def _fill_missing_features(report: DataFrame) -> DataFrame:
    """Add a row with null metrics for each numeric feature missing from the report."""
    feature_names_df = report.sparkSession.range(1).select(
        F.explode(F.lit(list(NUMERIC_FEATURES))).alias("feature")
    )
    return feature_names_df.join(report, "feature", "left")
