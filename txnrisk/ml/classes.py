"""Class counts and weights, and class balance reporting for train/test splits and oversampling."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.labels import FRAUD, LEGIT, is_fraud
from txnrisk.schemas import DOUBLE, LONG, TEXT, build_schema
from txnrisk.sources.tables import create_local_dataframe

_REPORT_SCHEMA = build_schema(
    stage=TEXT, class_name=TEXT, n_rows=LONG, class_share=DOUBLE
)


class ClassCounts(NamedTuple):
    fraud: int
    legit: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassCounts:
        return cls(*df.agg(F.count_if(is_fraud()), F.count_if(~is_fraud())).first())

    def __add__(self, other: ClassCounts) -> ClassCounts:
        return ClassCounts(self.fraud + other.fraud, self.legit + other.legit)

    def __sub__(self, other: ClassCounts) -> ClassCounts:
        return ClassCounts(self.fraud - other.fraud, self.legit - other.legit)

    @property
    def total(self) -> int:
        return self.fraud + self.legit

    @property
    def has_both(self) -> bool:
        return self.fraud > 0 and self.legit > 0

    @property
    def shortfall(self) -> int:
        """The number of synthetic fraud rows needed to balance the classes.

        Zero if there are fewer than the two real fraud rows that oversampling requires.
        """
        return max(self.legit - self.fraud, 0) if self.fraud >= 2 else 0

    @property
    def oversampled(self) -> ClassCounts:
        return ClassCounts(self.fraud + self.shortfall, self.legit)

    @property
    def fraud_weight(self) -> float:
        """The weight per fraud row that gives both classes the same total weight."""
        return self.legit / self.fraud if self.has_both else 1.0


def class_weight(fraud_weight: float) -> Column:
    return F.when(is_fraud(), float(fraud_weight)).otherwise(1.0)


def class_balance_report(
    spark: SparkSession, overall: ClassCounts, test: ClassCounts
) -> DataFrame:
    """Report each class's row count and proportion in the full, test, training and oversampled training sets."""
    train = overall - test
    stages = {
        "all": overall,
        "test": test,
        "train": train,
        "balanced": train.oversampled,
    }
    rows = [
        (stage, name, count, count / counts.total if counts.total else None)
        for stage, counts in stages.items()
        for name, count in zip((FRAUD, LEGIT), counts)
    ]
    return create_local_dataframe(spark, rows, _REPORT_SCHEMA)
