"""Test that multi-stage corpus jobs return the same rows when Spark recomputes lost stages."""

import pytest

import corpus_pipeline
from tests.support.rows import assert_same_rows, values
from tests.support.sessions import losing_shuffles
from trastienda.llm import queries
from trastienda.llm.hard_negatives import mine_hard_negatives


def triplets(spark, folder):
    embeddings_df = queries.read_table(spark, folder, "embeddings")
    return mine_hard_negatives(embeddings_df, embeddings_df["vec_id"] % 10 == 0)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.embedding_duplicates,
        queries.language_model_scores,
        queries.best_documents,
        triplets,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample, query):
    expected = values(query(spark, sample))
    with losing_shuffles(spark):
        assert_same_rows(query(spark, sample), expected)
