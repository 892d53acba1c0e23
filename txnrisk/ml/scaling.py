"""Z-score standardization of numeric features. Indicator features are left unchanged."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.schemas import DOUBLE, NUMERIC_FEATURES, TEXT, build_schema
from txnrisk.sources.tables import create_local_dataframe

SCALER_SCHEMA = build_schema(column_name=TEXT, mean=DOUBLE, deviation=DOUBLE)


@dataclass(frozen=True)
class Scaler:
    """The mean and population standard deviation of each numeric feature. Constant features get a deviation of 1.

    MLlib's scaler is not used because it uses the sample standard deviation and would also scale the indicators.
    """

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Scaler:
        """Compute scaling statistics from the training ``features``. Empty input yields an identity scaler."""
        agg_exprs = []
        for index in range(len(NUMERIC_FEATURES)):
            value = F.col("features")[index]
            # Detect constant columns by their range, since rounding error can give them a tiny nonzero deviation.
            has_variance = F.min(value) < F.max(value)
            agg_exprs.append(
                F.coalesce(F.when(has_variance, F.avg(value)), F.min(value), F.lit(0.0))
            )
            agg_exprs.append(F.when(has_variance, F.stddev_pop(value)).otherwise(1.0))
        stats = train_df.agg(*agg_exprs).first()
        return cls(stats[0::2], stats[1::2])

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> Scaler:
        stats = {row.column_name: row for row in stats_df.take(len(NUMERIC_FEATURES))}
        return cls(
            *zip(
                *[
                    (stats[name].mean, stats[name].deviation)
                    for name in NUMERIC_FEATURES
                ]
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(
            spark, zip(NUMERIC_FEATURES, self.means, self.deviations), SCALER_SCHEMA
        ).coalesce(1)

    def transform(self, df: DataFrame) -> DataFrame:
        features = F.col("features")
        stats = enumerate(zip(self.means, self.deviations))
        scaled = [(features[index] - mean) / stddev for index, (mean, stddev) in stats]
        indicators = F.slice(features, len(scaled) + 1, F.size(features))
        return df.withColumn("features", F.concat(F.array(*scaled), indicators))
