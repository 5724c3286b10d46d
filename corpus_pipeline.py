"""Pipeline that converts raw documents into training-ready token IDs.

Each stage processes the full output of the previous stage, which is materialized as Parquet before
it is read. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.filesystem import Folder
from trastienda.llm.batches import with_arrow_batch_limit
from trastienda.llm.chunked_bpe import encode_documents
from trastienda.llm.decontamination import remove_contaminated
from trastienda.llm.jaccard_join import remove_near_duplicates
from trastienda.llm.queries import read_table, train_toxicity_chain
from trastienda.llm.sanitisation import redact_personal_data
from trastienda.llm.toxicity import remove_toxic
from trastienda.llm.vocabulary import load_vocabulary
from trastienda.session import build_session
from trastienda.workspace import materialize_with_cleanup, scratch_scope


@with_arrow_batch_limit(ends_in_python=True)
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labels in ``sf_dir``.

    Nothing is dropped if there are no labels. Text is classified without truncation, null text is
    treated as empty, and documents with a probability of exactly 0.5 are kept. Duplicate rows are
    kept or dropped together. Extra columns pass through regardless of name, and empty input
    produces empty output.
    """
    return remove_toxic(docs, train_toxicity_chain(spark, sf_dir))


@with_arrow_batch_limit(ends_in_python=False)
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each cluster of near-duplicates.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Text is compared
    without truncation, and texts that are null or have no words are not treated as duplicates.
    Identical rows are kept once, and null IDs sort last. Extra columns pass through regardless of
    name, and empty input produces empty output.
    """
    return remove_near_duplicates(docs)


@with_arrow_batch_limit(ends_in_python=True)
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Nothing is dropped if the benchmark is empty. Text is searched without truncation, and null or
    empty text never matches. Duplicate rows are kept or dropped together. Extra columns pass
    through regardless of name, and empty input produces empty output.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers, terms that reveal them, and secrets.

    All rows are kept, including duplicates. Text is redacted without truncation, and null or empty
    text is unchanged. ``n_chars`` is updated to match the redacted text. Extra columns pass through
    regardless of name, and empty input produces empty output.
    """
    return redact_personal_data(docs)


@with_arrow_batch_limit(ends_in_python=True)
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, token ``ids`` and ``n_tokens``.

    Text is encoded without truncation, and null or empty text produces no tokens. Duplicate rows
    are preserved, and ``doc_id`` may be null. Extra columns are ignored, and empty input produces
    empty output.
    """
    encoded = encode_documents(docs, load_vocabulary(spark))
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokenization", tokenize),
]


@with_arrow_batch_limit(ends_in_python=False)
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, retaining only the final output table."""
    return materialize_with_cleanup(spark, partial(_run_stages, spark, sf_dir))


@with_arrow_batch_limit(ends_in_python=False)
def run_resumable(spark: SparkSession, sf_dir: str, stage_folder: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage to ``<stage_folder>/<name>/rows.parquet``.

    A rerun resumes after the last completed stage, so each corpus needs its own folder.
    Checkpoints before ``personal_data`` are not redacted; the caller must delete them.
    """

    def write_stage(
        stage: Callable[..., DataFrame], docs: DataFrame, staging_dir: str
    ) -> None:
        materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), f"{staging_dir}/rows.parquet"
        )

    checkpoint_dir, docs = Folder(spark, stage_folder), read_table(
        spark, sf_dir, "documents"
    )
    completed_indices = [
        i for i, (name, _) in enumerate(STAGES) if (checkpoint_dir / name).is_complete()
    ]
    for name, stage in STAGES[max(completed_indices, default=0) :]:
        docs = read_table(
            spark,
            checkpoint_dir.publish(name, partial(write_stage, stage, docs)),
            "rows",
        )
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into token IDs.")
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the new table of token IDs")
    parser.add_argument(
        "--keep-stages",
        action="store_true",
        help="keep every stage's table below the output, and go on from there after a stop",
    )
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        if args.keep_stages:
            run_resumable(spark, args.tables, args.output)
        else:
            _run_stages(spark, args.tables).write.parquet(args.output)


def _run_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the intermediate stages and return the final result for the caller to write."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    main()
