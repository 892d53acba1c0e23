"""Track each model's daily confusion matrix from streaming scores and labels."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType

from txnrisk.functions.labels import is_fraud, predicts_fraud
from txnrisk.operators.metrics import outcome_counts
from txnrisk.operators.score_log import valid_scores
from txnrisk.parallel import run_concurrently
from txnrisk.plans.run import Run
from txnrisk.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from txnrisk.sources.pruning import key_ranges
from txnrisk.sources.versioned import VersionedTable
from txnrisk.streaming.replay import Replay, play
from txnrisk.streaming.runner import start_stream
from txnrisk.workspace import materialize

_DAILY_KEY = ["model_name", "txn_date"]
_SCORE_KEY = ["txn_id", "model_name"]
_CONFUSION_COLUMNS = ["tp", "fp", "fn", "tn"]
_DAILY_CONFUSION_SCHEMA = build_schema(
    model_name=TEXT, txn_date=DateType(), **dict.fromkeys(_CONFUSION_COLUMNS, LONG)
)
_SCORES_SCHEMA = build_schema(
    txn_id=LONG, model_name=TEXT, scored_at=TIME, score_id=LONG, score=DOUBLE
)
_LABELS_SCHEMA = build_schema(txn_id=LONG, txn_date=DateType(), fraud=BooleanType())


class OutcomeTracker:
    """Joins scores and labels in any arrival order and maintains confusion counts per model and date in ``days``.

    The streaming query is stateless. Each transaction's label and latest score per model are stored once, sorted
    by ``txn_id``. Each micro-batch reads the stored rows for its transactions and replaces their contribution
    to the counts in ``days``.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._checkpoint = f"{base_dir}/checkpoint"
        table_options = {"sort_by": ["txn_id"], "clustered": True}
        self.scores = VersionedTable(
            spark,
            f"{base_dir}/newest_scores",
            _SCORES_SCHEMA,
            key=_SCORE_KEY,
            **table_options,
        )
        self.labels = VersionedTable(
            spark,
            f"{base_dir}/known_labels",
            _LABELS_SCHEMA,
            key=["txn_id"],
            **table_options,
        )
        self.days = VersionedTable(
            spark, f"{base_dir}/days", _DAILY_CONFUSION_SCHEMA, key=_DAILY_KEY
        )

    def start(
        self, scores_df: DataFrame, transactions_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        labels_df = transactions_df.select(
            "txn_id", F.to_date("txn_ts").alias("txn_date"), is_fraud().alias("fraud")
        )
        events_df = (
            valid_scores(scores_df)
            .select(*_SCORES_SCHEMA.names)
            .unionByName(labels_df, allowMissingColumns=True)
        )
        return start_stream(
            events_df.filter(F.isnotnull("txn_id")),
            self._checkpoint,
            self._count,
            every,
        )

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        txn_ids_df = materialize(batch_df.select("txn_id").distinct())
        key_range_filter = key_ranges(txn_ids_df, "txn_id")

        def upsert_latest(table: VersionedTable) -> tuple[DataFrame, DataFrame]:
            """Upsert the latest row per key and return the rows for the batch's transactions before and after."""
            value_columns = [
                name for name in table.schema.names if name not in table.key
            ]
            before_df = materialize(
                table.read(before=batch_id)
                .filter(key_range_filter)
                .join(txn_ids_df, "txn_id", "left_semi")
            )
            versions_by_key = (
                batch_df.select(*table.schema.names)
                .dropna()
                .union(before_df)
                .groupBy(*table.key)
            )
            after_df = materialize(
                versions_by_key.agg(
                    F.max(F.struct(*value_columns)).alias("newest")
                ).select(*table.key, "newest.*")
            )
            table.upsert(after_df, batch_id)
            return before_df, after_df

        def compute_signed_counts(
            scores_df: DataFrame, labels_df: DataFrame, sign: int
        ) -> DataFrame:
            counts_df = (
                scores_df.join(labels_df, "txn_id")
                .groupBy(*_DAILY_KEY)
                .agg(*outcome_counts(predicts_fraud(F.col("score"))))
            )
            return counts_df.withColumns(
                {name: F.col(name) * sign for name in _CONFUSION_COLUMNS}
            )

        upsert_tasks = [
            partial(upsert_latest, table) for table in (self.scores, self.labels)
        ]
        before_dfs, after_dfs = zip(
            *run_concurrently(batch_df.sparkSession, upsert_tasks)
        )
        deltas_df = materialize(
            compute_signed_counts(*before_dfs, -1).union(
                compute_signed_counts(*after_dfs, 1)
            )
        )
        combined_df = (
            self.days.read(before=batch_id)
            .join(deltas_df, _DAILY_KEY, "left_semi")
            .unionByName(deltas_df)
        )
        self.days.upsert(
            combined_df.groupBy(*_DAILY_KEY).agg(
                *[F.sum(name).alias(name) for name in _CONFUSION_COLUMNS]
            ),
            batch_id,
        )


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join streaming scores with streaming labels and return each model's daily confusion counts."""
    run = Run(spark, data_dir, output_dir)
    base_dir = run.path("daily_confusion")
    tracker = OutcomeTracker(spark, base_dir)
    score_replay = Replay(run.inputs.score_log, "score_id", f"{base_dir}/scores")
    label_replay = Replay(run.inputs.transactions, "txn_id", f"{base_dir}/labels")
    play(tracker.start, score_replay, label_replay)
    return tracker.days.read()
