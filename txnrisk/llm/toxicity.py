"""Grade the severity of toxic text, using cumulative-link ordinal regression on word and stem features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.documents import ROW_KEY, join_results, map_texts, row_key, text_bytes
from txnrisk.llm.kernels import ordinal
from txnrisk.llm.kernels.ordinal import (
    OrdinalModel,
    fit_ordinal,
    to_sparse_rows,
    text_features,
)
from txnrisk.llm.kernels.ragged import from_lists, run_offsets, to_lists, to_structs
from txnrisk.llm.kernels.words import iter_text_chunks
from txnrisk.ml.batches import register_pickle_by_value
from txnrisk.workspace import materialize

# A candidate feature must be at least _MIN_LIFT times as frequent in toxic texts as in clean ones, and the
# G statistic of that difference must reach _MIN_EVIDENCE (a p-value of about 1 in 2,000).
_MIN_LIFT = 3
_MIN_EVIDENCE = 12
# Fraction of the L1 penalty used for the refit. The terms are already selected and need no further shrinkage.
_RELAXATION = 0.2


def fit_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    toxic_levels: int | None = None,
    max_examples: int = 200_000,
    max_features: int = 8192,
    l1: float = 0.5,
) -> OrdinalModel:
    """Fit a severity model on the documents labelled in ``grades``, which maps ``doc_id`` to an integer ``grade``.

    Grade 0 is clean, and any number of higher grades is allowed. For binary labels, set ``toxic_levels``:
    an initial fit then selects the offensive terms, and the toxic texts are binned into that many grades
    by the number of those terms they contain.

    The model is trained on a hash-based sample of at most ``max_examples`` distinct texts, using the
    ``max_features`` features most significantly associated with toxicity. Only the feature lists are
    collected to the driver, never the texts.

    Labels with a null id or grade and documents with a null text are dropped. Duplicate texts count once,
    with their highest grade. If only one grade occurs, the model always predicts it; with no labels, it
    predicts 0.
    """
    sample = materialize(_sample_examples(docs, grades, max_examples))
    texts = join_results(
        docs.select("doc_id", "text"), F.broadcast(sample), how="inner"
    )
    vocabulary = _select_features(texts, sample, max_features)

    features = map_texts(
        texts, lambda chunk: to_lists(*to_sparse_rows(chunk, vocabulary)), "array<int>"
    )
    grouped = texts.select(features.alias("features"), "grade", "share").groupBy(
        "features", "grade"
    )
    feature_lists, labels, counts = (
        column.combine_chunks()
        for column in grouped.agg(F.round(F.sum("share"))).toArrow()
    )
    examples = ordinal.Examples(
        vocabulary, *from_lists(feature_lists), labels.to_numpy(), counts.to_numpy()
    )
    model = fit_ordinal(examples, l1)
    if not toxic_levels:
        return model
    return fit_ordinal(
        ordinal.grade_by_term_count(examples, model.vocabulary, toxic_levels),
        _RELAXATION * l1,
    )


def with_severity(
    docs: DataFrame, model: OrdinalModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``severity`` (the expected grade), ``toxic_probability`` (of a grade above 0) and the ``toxic`` flag.

    Every row is scored on its full ``text``, without a shuffle. ``toxic`` is true if the probability is at
    least ``threshold``. Null and empty texts get the model's lowest severity. Existing columns with these
    names are replaced.
    """
    prediction = _predict_severity(docs, model)
    probability = prediction["probability"]
    return docs.withColumns(
        {
            "severity": prediction["severity"],
            "toxic_probability": probability,
            "toxic": probability >= threshold,
        }
    )


def drop_toxic(
    docs: DataFrame, model: OrdinalModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that ``with_severity`` would flag as toxic, leaving the columns unchanged."""
    return docs.filter(_predict_severity(docs, model)["probability"] < threshold)


def _predict_severity(docs: DataFrame, model: OrdinalModel) -> Column:
    def predict_batch(texts: list[bytes]) -> pa.Array:
        probabilities = model.probabilities(texts)
        return to_structs(
            severity=probabilities @ model.grades,
            probability=probabilities @ (model.grades > 0),
        )

    return map_texts(docs, predict_batch, "severity double, probability double")


def _sample_examples(docs: DataFrame, grades: DataFrame, sample_size: int) -> DataFrame:
    """Sample distinct labelled texts, returning one row key, ``grade`` and ``share`` for each.

    ``share`` is the per-row weight: 1 divided by the number of rows with that key.
    """
    max_grades = (
        grades.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    row_counts = (
        docs.filter(F.isnotnull("text"))
        .groupBy("doc_id", row_key().alias(ROW_KEY))
        .count()
    )
    by_text = row_counts.join(max_grades, "doc_id").groupBy(
        F.col(ROW_KEY)["text_hash"].alias("text_hash")
    )
    deduplicated = by_text.agg(
        F.min(F.struct(ROW_KEY, "count")).alias("first"),
        F.max("grade").cast("int").alias("grade"),
    )
    sample = deduplicated.orderBy("text_hash").limit(sample_size)
    return sample.select(
        f"first.{ROW_KEY}", "grade", (1 / F.col("first.count")).alias("share")
    )


def _select_features(
    examples: DataFrame, sample: DataFrame, max_features: int
) -> np.ndarray:
    """Return the features most significantly overrepresented in toxic texts, sorted by ascending feature id."""
    num_toxic, num_texts = sample.agg(
        F.count_if(F.col("grade") > 0), F.count("*")
    ).first()
    if num_toxic in (0, num_texts):
        return np.zeros(0, np.int64)
    toxic_weight = F.when(F.col("grade") > 0, F.col("share")).otherwise(0.0)
    texts = examples.select(
        text_bytes(examples), "share", toxic_weight.alias("toxic_share")
    )
    partial_counts = texts.mapInArrow(
        _count_features, "feature long, texts float, toxic float"
    )
    counts = partial_counts.groupBy("feature").agg(
        *[F.round(F.sum(name)).alias(name) for name in ("texts", "toxic")]
    )

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return (
            2
            * observed
            * F.log(F.greatest(observed, F.lit(1)) / (F.col("texts") * expected_rate))
        )

    toxic = F.col("toxic")
    clean = F.col("texts") - F.col("toxic")
    toxic_rate = num_toxic / num_texts
    g_statistic = g_test_term(toxic, toxic_rate) + g_test_term(clean, 1 - toxic_rate)
    significant = counts.filter(
        (toxic * (1 - toxic_rate) >= _MIN_LIFT * clean * toxic_rate)
        & (g_statistic >= _MIN_EVIDENCE)
    )
    return np.sort(
        significant.orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            text_indices, feature_ids = text_features(texts)
            run_starts = run_offsets(feature_ids)[:-1]
            sums = [
                np.add.reduceat(weights[rows].to_numpy()[text_indices], run_starts)
                for weights in batch.columns[1:]
            ]
            yield pa.record_batch(
                [feature_ids[run_starts], *np.float32(sums)],
                ["feature", "texts", "toxic"],
            )


register_pickle_by_value(__name__)
