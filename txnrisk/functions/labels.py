"""Class labels and threshold-based decisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAUD, LEGIT = "Fraud", "Legit"
DEFAULT_THRESHOLD = 0.5


def is_fraud() -> Column:
    """Return true where the label is 1. Any other label, including null, counts as legitimate."""
    return F.col("is_fraud").eqNullSafe(1)


def class_name(fraud_flag: Column) -> Column:
    return F.when(fraud_flag, FRAUD).otherwise(LEGIT)


def is_probability(value: Column) -> Column:
    return value.between(0.0, 1.0)


def predicts_fraud(probability: Column) -> Column:
    """Return the classifier's default, untuned prediction: true if fraud is the more likely class."""
    return probability > DEFAULT_THRESHOLD


def decision(probability: Column, threshold: float) -> Column:
    """Return 'Fraud' at or above the threshold, 'Legit' below it, and null for an invalid probability."""
    if not 0.0 <= threshold <= 1.0:
        raise ValueError(f"A threshold must be from 0 to 1, not {threshold}")
    return F.when(is_probability(probability), class_name(probability >= threshold))
