"""Card-fraud analytics on Apache Spark: ingestion, feature engineering, training, evaluation and scoring."""

__version__ = "0.1.0"
