import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, make_numbered_docs, edge_case_rows, prose
from txnrisk.llm.jobs import train_severity_model
from txnrisk.llm.kernels.ordinal import Examples, fit_ordinal
from txnrisk.llm.tables import read_table
from txnrisk.llm.toxicity import drop_toxic, fit_severity_model, with_severity
from txnrisk.schemas import INT, LONG, build_schema
from txnrisk.sources.tables import create_local_dataframe

# Placeholders for toxic terms, in increasing order of severity.
MARKERS = ["", "grumble", "snarl", "bellow"]


def graded_text(seed: int) -> tuple[str, int]:
    grade = random.Random(seed).choice([0, 0, 0, 1, 2, 3])
    return " ".join([*prose(seed, 20), MARKERS[grade], *prose(-seed, 20)]), grade


def grades(spark, rows):
    return create_local_dataframe(spark, rows, build_schema(doc_id=LONG, grade=INT))


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(graded_text, range(600)))
    docs = documents(spark, [*enumerate(texts), *edge_case_rows("plain words")])
    edge_case_labels = [(None, 3), (1, None), (-1, 3), (-5, 0), (999, 1)]
    return fit_severity_model(
        docs, grades(spark, [*enumerate(labels), *edge_case_labels])
    )


def test_predicted_severity_matches_grades_of_unseen_texts(spark, model):
    texts, labels = zip(*map(graded_text, range(1000, 1200)))
    scored_rows = (
        with_severity(make_numbered_docs(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [round(row.severity) for row in scored_rows] == list(labels)
    assert [row.toxic for row in scored_rows] == [label > 0 for label in labels]
    assert np.all(np.diff(model.cuts) > 0) and len(model.cuts) == 3


def test_fit_ordinal_recovers_true_parameters():
    weights = np.array([1.0, 2.5])
    cutpoints = np.array([0.5, 1.5, 3.0])
    rows = [[], [0], [1], [0, 1]]
    cumulative_probs = [
        1 / (1 + np.exp(weights[row].sum() - cutpoints)) for row in rows
    ]
    counts = 10_000 * np.concatenate(
        [np.diff([0, *probs, 1]) for probs in cumulative_probs]
    )
    feature_lists = [row for row in rows for _ in range(4)]
    offsets = np.cumsum([0, *map(len, feature_lists)])
    fitted = fit_ordinal(
        Examples(
            np.arange(2),
            np.array(sum(feature_lists, [])),
            offsets,
            np.tile(np.arange(4), 4),
            counts,
        ),
        0,
    )
    assert fitted.weights == pytest.approx(
        weights, abs=0.02
    ) and fitted.cuts == pytest.approx(cutpoints, abs=0.02)


def test_binary_labels_are_graded_by_toxic_term_count(spark):
    terms_by_doc = [
        random.Random(seed).sample(MARKERS[1:], max(seed % 9 - 5, 0))
        for seed in range(450)
    ]
    docs = make_numbered_docs(
        spark,
        [" ".join(prose(seed, 30) + terms) for seed, terms in enumerate(terms_by_doc)],
    )
    labels_df = grades(
        spark,
        [(seed, int(bool(terms))) for seed, terms in enumerate(terms_by_doc[:360])],
    )
    scored_df = with_severity(
        docs, fit_severity_model(docs, labels_df, toxic_levels=3)
    ).orderBy("doc_id")
    assert [round(row.severity) for row in scored_df.collect()] == [
        len(terms) for terms in terms_by_doc
    ]


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    long_text = "calm " * 400_000
    docs = documents(
        spark, [*edge_case_rows("BELLOW!"), (1, long_text), (2, long_text + "snarl")]
    )
    scored_rows = (
        with_severity(docs, model)
        .select(F.right("text", F.lit(5)), "toxic", "severity")
        .collect()
    )
    assert len(scored_rows) == 11 and all(
        toxic == (suffix in ("LLOW!", "snarl")) for suffix, toxic, _ in scored_rows
    )
    assert len({severity for suffix, _, severity in scored_rows if not suffix}) == 1
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.schema == docs.schema and filtered_df.count() == 7


@pytest.mark.parametrize(
    "labels, severity", [([], 0.0), ([(0, 0), (1, 0)], 0.0), ([(0, 2)], 2.0)]
)
def test_fewer_than_two_grades_produce_constant_model(spark, labels, severity):
    docs = make_numbered_docs(spark, ["a", "b"])
    constant_model = fit_severity_model(docs, grades(spark, labels))
    assert [row.severity for row in with_severity(docs, constant_model).collect()] == [
        severity
    ] * 2
    assert with_severity(docs.limit(0), constant_model).count() == 0


def test_model_is_invariant_to_duplicates_and_partitioning(spark):
    texts, labels = zip(*map(graded_text, range(200)))
    rows = list(enumerate(texts))
    labels_df = grades(spark, enumerate(labels))
    expected = fit_severity_model(documents(spark, rows), labels_df, max_examples=150)
    actual = fit_severity_model(
        documents(spark, rows + rows[:5] * 15).repartition(7),
        labels_df,
        max_examples=150,
    )
    assert (
        len(expected.vocabulary)
        and expected.vocabulary.tolist() == actual.vocabulary.tolist()
    )
    assert expected.weights == pytest.approx(actual.weights, abs=1e-6)


def test_holdout_precision_and_recall_on_sample_corpus(spark, large_dir):
    docs, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_holdout = F.col("doc_id") % 5 == 0
    scored_df = with_severity(
        docs, train_severity_model(docs, labels_df.filter(~is_holdout))
    )
    holdout_df = scored_df.join(
        labels_df.filter(is_holdout).select(
            "doc_id", (F.col("toxic") == 1).alias("truth")
        ),
        "doc_id",
    )
    counts_df = holdout_df.selectExpr(
        "count_if(toxic AND truth)", "count_if(toxic)", "count_if(truth)"
    )
    true_positives, predicted_positives, actual_positives = counts_df.first()
    assert (
        true_positives / actual_positives >= 0.9
        and true_positives / predicted_positives >= 0.9
    )
