from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tests.llm.corpora import DOCUMENTS, documents, edge_case_rows, prose
from tests.support import write_table
from txnrisk.llm import bpe
from txnrisk.llm.jobs import load_default_vocabulary
from txnrisk.schemas import INT, LONG, TEXT, build_schema
from txnrisk.sources.tables import create_local_dataframe
from txnrisk.workspace import materialize, get_shared_folder

CLEAN_TEXTS = [" ".join(prose(seed, 80)) for seed in range(100)]
BENCHMARK_ITEM = " ".join(prose(500, 25))


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    # The toxic term and the email address are synthetic test data.
    toxic_texts = [" ".join(prose(seed, 60)) + " snarl" for seed in range(200, 231)]
    dirty_texts = [
        CLEAN_TEXTS[0].upper(),
        CLEAN_TEXTS[1] + " more",
        f"{' '.join(prose(501, 50))} {BENCHMARK_ITEM}",
        "Write to a@b.example now",
    ]
    folder = tmp_path_factory.mktemp("corpus")
    write_table(
        folder,
        "documents",
        list(enumerate(CLEAN_TEXTS + toxic_texts + dirty_texts)),
        DOCUMENTS,
    )
    write_table(
        folder,
        "benchmark",
        [(1, BENCHMARK_ITEM)],
        build_schema(item_id=LONG, text=TEXT),
    )
    labels = [(doc_id, 1, int(doc_id >= 100)) for doc_id in range(20, 130)]
    write_table(
        folder, "labels", labels, build_schema(doc_id=LONG, quality=INT, toxic=INT)
    )
    return str(folder)


def test_only_clean_documents_are_tokenized(spark, corpus_dir):
    decoded_df = bpe.decode(
        corpus_pipeline.run(spark, corpus_dir), load_default_vocabulary()
    )
    assert sorted(decoded_df.select("doc_id", "decoded").collect()) == [
        *enumerate(CLEAN_TEXTS),
        (134, "Write to [EMAIL] now"),
    ]
    assert decoded_df.filter("NOT lossless OR n_tokens != size(ids)").isEmpty()


def test_run_keeps_only_final_output_in_shared_folder(spark, corpus_dir):
    folder = Path(urlparse(get_shared_folder(spark)).path)
    existing_paths = set(folder.iterdir())
    input_paths = set(Path(corpus_dir).rglob("*"))
    tokens_df = corpus_pipeline.run(spark, corpus_dir)
    assert len(set(folder.iterdir()) - existing_paths) == 1
    assert (
        tokens_df.count() == len(CLEAN_TEXTS) + 1
        and set(Path(corpus_dir).rglob("*")) == input_paths
    )


def test_masking_updates_n_chars_only_for_modified_texts(spark, corpus_dir):
    rows = [(1, "to someone@b.example", 20), (2, "clean", None), (3, None, 9)]
    docs = create_local_dataframe(
        spark, rows, build_schema(doc_id=LONG, text=TEXT, n_chars=LONG)
    )
    masked_df = corpus_pipeline.mask_personal_data(spark, docs, corpus_dir)
    assert sorted(masked_df.collect()) == [(1, "to [EMAIL]", 10), *rows[1:]]


@pytest.mark.parametrize(
    "rows, kept", [(edge_case_rows("long " * 250_000), 5), ([], 0)]
)
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, corpus_dir, rows, kept
):
    docs = documents(spark, rows)
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        assert docs.filter(
            "concat(toxic, leaks, spans, row_key) != repeat('mine', 4)"
        ).isEmpty()
    assert (
        len(
            corpus_pipeline.encode_tokens(spark, docs, corpus_dir)
            .select("n_tokens")
            .collect()
        )
        == kept
    )
