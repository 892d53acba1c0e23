"""Jobs that inject labelled synthetic fraud into the transactions, for data augmentation or detector testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.functions.labels import is_fraud
from txnrisk.ml.scoring import score
from txnrisk.operators.features import features_since
from txnrisk.operators.history import earliest_per_customer, history_since
from txnrisk.operators.injection import (
    FraudInjector,
    with_injected,
    with_recall_metrics,
)
from txnrisk.operators.running import with_row_number
from txnrisk.plans.loading import TIME_ORDER
from txnrisk.plans.run import Run
from txnrisk.schemas import TRANSACTIONS
from txnrisk.sources.csv_files import write_csv
from txnrisk.sources.tables import Tables
from txnrisk.workspace import materialize


def inject_bursts(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate card-testing bursts for existing customers and merchants."""
    return _create_injector(Tables(spark, data_dir), seed).bursts().drop("origin")


def inject_spikes(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate night-time transactions far above existing customers' average spend."""
    return (
        _create_injector(Tables(spark, data_dir), seed)
        .spikes()
        .drop("origin", "step_no")
    )


def inject_away(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate transactions with above-average amounts outside existing customers' home cities."""
    return (
        _create_injector(Tables(spark, data_dir), seed).away().drop("origin", "step_no")
    )


def append_injected_patterns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Union all three fraud patterns with the transactions, export the result as CSV and store its fraud rate."""
    run = Run(spark, data_dir, output_dir)
    combined_txns = with_injected(
        run.inputs.transactions,
        materialize(_create_injector(run.inputs, seed).all_patterns()),
    )
    write_csv(
        combined_txns.select(*TRANSACTIONS.names),
        run.path("injected/transactions"),
        TIME_ORDER,
    )
    summary = combined_txns.agg(
        F.count("*").alias("n_txns"),
        F.count_if(is_fraud()).alias("n_fraud"),
        F.avg(is_fraud().cast("int")).alias("fraud_rate"),
    )
    run.outputs.store("injection_report", summary)
    return with_row_number(combined_txns, TIME_ORDER, "row_no")


def injected_pattern_recall(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject the fraud patterns into the transaction history and measure the model's recall on each."""
    run = Run(spark, data_dir)
    tables = run.inputs
    injected_txns = materialize(_create_injector(tables, seed).all_patterns())
    combined_txns = tables.transactions.unionByName(
        injected_txns.select(*TRANSACTIONS.names)
    )
    history = history_since(combined_txns, earliest_per_customer(injected_txns))
    features = features_since(history, tables.customers, tables.merchants)
    cases = injected_txns.select("txn_id", "origin", "case_no")
    scored = score(features.join(cases, "txn_id"), run.deployed_model(model_dir))
    predictions = scored.select(
        *TRANSACTIONS.names, "origin", "case_no", "fraud_probability", "decision"
    )
    return with_recall_metrics(materialize(predictions))


def _create_injector(tables: Tables, seed: int) -> FraudInjector:
    return FraudInjector(tables.transactions, tables.customers, tables.merchants, seed)
