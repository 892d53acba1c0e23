"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.slicing import Slicing


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: str = "txn_id",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using an inner, left, semi or anti join.

    A small lookup table is broadcast. Otherwise, if ``df`` is small, its keys are broadcast so that only
    matching lookup rows are shuffled. If both are large, hot keys are salted: their rows are sliced by
    ``spread_by``, and their lookup rows are replicated for each slice.

    If ``df`` is expensive to compute, pass a cheaper DataFrame with all its keys as ``source`` to plan the join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    source = df if source is None else source
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    if fits_broadcast(source.select(*keys)):
        return df.join(
            lookup_df.join(
                F.broadcast(source.select(*keys).distinct()), keys, "left_semi"
            ),
            keys,
            how,
        )
    slicing = Slicing.fit(source, keys, [spread_by])
    return slicing.join(slicing.assign(df), lookup_df, how)
