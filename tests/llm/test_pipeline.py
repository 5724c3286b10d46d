import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
    apply_random_edits,
)
from tests.support.rows import make_df, values
from tests.support.sessions import get_query_plan, settings
from trastienda.llm import queries
from trastienda.llm.chunked_bpe import decode_token_ids
from trastienda.llm.vocabulary import load_vocabulary

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        full_schema = f"{schema}, lang string" if name == "documents" else schema
        make_df(spark, full_schema, []).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_injected_case(spark, tmp_path):
    # The insult "grobnik", the email address, the token and the benchmark item are synthetic.
    rng = random.Random(8)
    clean_rows = [
        (doc_id, " ".join(random_words(rng, 150, 60))) for doc_id in range(100)
    ]
    toxic_rows = [
        (100 + n, " ".join(random_words(rng, 50, 60)) + " grobnik") for n in range(30)
    ]
    benchmark_words = random_words(rng, 30)
    injected_rows = [
        (200, clean_rows[0][1]),
        (201, " ".join(apply_random_edits(rng, clean_rows[1][1].split(), 1))),
        (202, " ".join(["w1", *apply_random_edits(rng, benchmark_words, 3), "w2"])),
        (203, "w3 w4 someone@example.org w5"),
        (205, "w6 token = 'abcdefabcdef'"),
        (204, "w1 w2 w3 " * 20_000),
    ]
    labels = [
        (doc_id, 1, int(doc_id >= 100))
        for doc_id, _ in clean_rows[20:] + toxic_rows[5:]
    ]
    corpus_df = make_documents_df(
        spark, clean_rows + toxic_rows + injected_rows + EDGE_CASE_ROWS
    )
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    for name, rows in (
        ("labels", labels),
        ("benchmark", [(1, " ".join(benchmark_words))]),
    ):
        make_df(spark, SCHEMAS[name], rows).write.parquet(f"{tmp_path}/{name}.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_df = result_df.select(
        "doc_id", decode_token_ids(F.col("ids"), load_vocabulary(spark)).cast("string")
    )
    edge_case_rows = {(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS}
    masked_rows = [(203, "w3 w4 [EMAIL] w5"), (205, "w6 token = '[SECRET]'")]
    expected = [*clean_rows, *masked_rows, injected_rows[-1], *edge_case_rows]
    assert values(decoded_df) == values(make_df(spark, SCHEMAS["documents"], expected))


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            if started_stages == [0, 1, 2]:
                return docs.where(
                    F.assert_true(F.col("doc_id") < 0, "stopped").isNull()
                )
            return docs.where(F.col("doc_id") != doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    make_documents_df(spark, enumerate("abcde")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    paths = str(tmp_path), f"{tmp_path}/stages"
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_resumable(spark, *paths)

    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", *paths, "--keep-stages"])
    corpus_pipeline.main()
    assert started_stages == [0, 1, 2, 2]
    assert values(corpus_pipeline.run_resumable(spark, *paths), "doc_id") == [3, 4]
    assert started_stages == [0, 1, 2, 2]


def test_keeps_all_documents_when_labels_and_benchmark_are_empty(spark, empty_tables):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_benchmark_leaks):
        filtered_df = stage(spark, docs_df, empty_tables)
        assert filtered_df.dtypes == docs_df.dtypes and values(filtered_df) == values(
            docs_df
        )


def test_stage_preserves_session_arrow_batch_size(spark, empty_tables):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    with settings(spark, {conf_key: "2m"}):
        for original_value in ("2m", None):
            filtered_df = corpus_pipeline.drop_benchmark_leaks(
                spark, docs_df, empty_tables
            )
            assert spark.conf.get(conf_key, None) == original_value
            assert ("ArrowEvalPython" in get_query_plan(filtered_df)) == bool(
                original_value
            )
            spark.conf.unset(conf_key)


@pytest.mark.parametrize(
    "query",
    [
        queries.main_texts,
        queries.masked_token_counts,
        queries.embedding_duplicates,
        queries.text_duplicates,
        queries.toxicity_scores,
        queries.license_summary,
        queries.token_round_trip,
        queries.personal_data_summary,
        queries.language_model_scores,
        queries.benchmark_overlap,
        queries.predicted_languages,
        queries.best_documents,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
