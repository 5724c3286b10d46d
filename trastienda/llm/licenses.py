"""License notice detection using an exact set-containment join of text blocks and templates.

A block is a sequence of lines ending at a blank line or a line that ends a sentence. Blocks and
templates are tokenized into distinct word bigrams. A block matches a template if it contains a
minimum fraction of the template's tokens, which tolerates line wrapping, comment markers and small
edits.

Tokens are sorted by ascending corpus frequency. A pair can then reach the required overlap only if
its prefixes share a token (prefix filter), the block is long enough (length filter), and enough
tokens follow the shared one on both sides (positional filter); see Xiao et al. (2008). Only these
candidate pairs are verified.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.llm.batches import make_arrow_udf, list_of_structs, to_utf8_bytes
from trastienda.llm.license_templates import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from trastienda.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from trastienda.llm.texts import clean_text
from trastienda.llm.words import PUNCTUATION_SPLIT_TABLE, shingle_hashes, word_hashes
from trastienda.operators.joins import BROADCAST_LIMIT_BYTES
from trastienda.workspace import materialize

_BLOCK_END_PATTERN = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r#*/]*\n)")
_SHINGLE_WIDTH = 2


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    min_percent: int = 80,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, phrase ``mentions`` and template ``matches``.

    Words are split on ASCII punctuation and whitespace, lowercased (A-Z only) and indexed from 0.
    A mention has a ``first_word`` and a ``label``. A match has the block's ``first_word`` and
    ``n_words``, the ``template`` index and ``label``, a ``containment`` score from 0 to 1, and
    ``is_best``. ``is_best`` is false if another template in the same family scores higher on the
    block and covers all of this match's tokens. A block can therefore have two licenses from one
    family, and tied matches are all flagged as best.

    Texts and blocks are never truncated. Null text is treated as empty and has no mentions or
    matches. Duplicate rows are preserved, ``doc_id`` may be null, other columns are ignored, and
    empty input produces empty output.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    template_sets = _hash_shingles(
        _hash_words([template.text for template in templates])
    ).distinct()
    if not len(templates) or not template_sets.lengths.all():
        raise ValueError("there must be templates, and each must have words")
    vocabulary, token_ids = np.unique(template_sets.values, return_inverse=True)

    scanned = materialize(
        documents.select("doc_id", _scan_text(vocabulary, phrases).alias("scan"))
        .select("doc_id", "scan.*")
        .withColumn("row", F.monotonically_increasing_id())
    )
    blocks = scanned.select("row", F.inline("blocks"))
    matches = _containment_join(
        blocks, templates, template_sets.with_values(token_ids), min_percent
    )

    match_struct = F.struct(
        "first_word", "n_words", "template", "label", "containment", "is_best"
    )
    matches_by_row = (
        _flag_best_matches(matches.repartition("row"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(match_struct)).alias("matches"))
    )
    return scanned.join(matches_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.sort_array("mentions").alias("mentions"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _flag_best_matches(matches: DataFrame) -> DataFrame:
    """Add ``is_best``. Each window partition is bounded by the number of templates in a family."""
    score = F.struct("containment", F.size("common").alias("overlap"))
    family_window = Window.partitionBy("row", "first_word", "family")
    family_matches = F.collect_list(F.struct(score.alias("fit"), "common")).over(
        family_window
    )

    def dominates(other: Column) -> Column:
        return (other["fit"] > score) & (
            F.size(F.array_except("common", other["common"])) == 0
        )

    return matches.withColumn("rivals", family_matches).withColumn(
        "is_best", ~F.exists("rivals", dominates)
    )


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[LicenseTemplate],
    template_sets: RaggedArray,
    min_percent: int,
) -> DataFrame:
    """Return all (block, template) pairs with a containment of at least ``min_percent``."""
    ranks = _compute_frequency_ranks(blocks, template_sets.values.max() + 1)
    template_tokens = template_sets.with_values(ranks[template_sets.values]).in_order()
    min_overlaps = -(-template_tokens.lengths * min_percent // 100)
    prefixes = template_tokens.where(
        concat_ranges(0, template_tokens.lengths)
        <= (template_tokens.lengths - min_overlaps)[template_tokens.owners]
    )
    prefix_index = _create_lookup_table(
        blocks.sparkSession,
        token=prefixes.values,
        template=prefixes.owners,
        needed=min_overlaps[prefixes.owners],
    )
    template_lookup = _create_lookup_table(
        blocks.sparkSession,
        template=np.arange(len(templates)),
        label=[template.label for template in templates],
        family=[template.family for template in templates],
        wanted=template_tokens.to_arrow(),
    )

    ranked_tokens = F.sort_array(
        F.transform("tokens", lambda token: F.lit(ranks)[token])
    )
    n_tokens = F.size("tokens")
    prefix = F.slice(
        "tokens", 1, F.greatest(n_tokens - int(min_overlaps.min()) + 1, F.lit(0))
    )
    common_tokens = F.array_intersect("tokens", "wanted")
    length_filter = n_tokens >= F.col("needed")
    positional_filter = n_tokens - F.col("position") >= F.col("needed")
    return (
        blocks.withColumn("tokens", ranked_tokens)
        .select("*", F.posexplode(prefix).alias("position", "token"))
        .join(prefix_index, "token")
        .where(length_filter & positional_filter)
        .join(template_lookup, "template")
        # The join emits a pair once per shared prefix token; deduplicate by keeping the first.
        .where(
            (F.col("token") == F.array_min(common_tokens))
            & (F.size(common_tokens) >= F.col("needed"))
        )
        .withColumns(
            {
                "common": common_tokens,
                "containment": F.size(common_tokens) / F.size("wanted"),
            }
        )
        .drop("tokens", "wanted")
    )


def _create_lookup_table(spark: SparkSession, **columns: Any) -> DataFrame:
    """Create a template lookup DataFrame, with a broadcast hint if it is within the size limit."""
    table = pa.table(columns)
    df = spark.createDataFrame(table)
    return F.broadcast(df) if table.nbytes <= BROADCAST_LIMIT_BYTES else df


def _compute_frequency_ranks(blocks: DataFrame, n_tokens: int) -> np.ndarray:
    """Rank template tokens by the number of blocks that contain them, rarest first."""
    token_counts = (
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .toArrow()
    )
    frequencies = np.zeros(n_tokens, np.int64)
    frequencies[token_counts["token"].to_numpy()] = token_counts["count"].to_numpy()
    return np.argsort(np.argsort(frequencies, kind="stable"))


def _scan_text(vocabulary: np.ndarray, phrases: Mapping[str, str]) -> Column:
    """Extract a text's word count, mentions and blocks, dropping out-of-vocabulary tokens."""

    def make_scanner() -> Callable[[pa.Array], pa.Array]:
        vocabulary_index = pd.Index(vocabulary)

        def scan_batch(texts: pa.Array) -> pa.Array:
            split_texts = [
                _BLOCK_END_PATTERN.split(text) for text in to_utf8_bytes(texts)
            ]
            block_words = word_hashes(
                [block for parts in split_texts for block in parts],
                PUNCTUATION_SPLIT_TABLE,
            )
            blocks = RaggedArray(
                np.arange(block_words.n_lists),
                lengths_to_offsets([len(parts) for parts in split_texts]),
            )
            words = RaggedArray(block_words.values, block_words.offsets[blocks.offsets])

            tokens = _hash_shingles(block_words)
            token_ids = vocabulary_index.get_indexer(tokens.values)
            known_tokens = tokens.with_values(token_ids).where(token_ids >= 0)
            blocks = blocks.where(known_tokens.lengths > 0)
            block_structs = list_of_structs(
                blocks.offsets,
                first_word=block_words.offsets[blocks.values]
                - words.offsets[blocks.owners],
                n_words=block_words.lengths[blocks.values],
                tokens=known_tokens.take(blocks.values).distinct().to_arrow(),
            )
            return pa.StructArray.from_arrays(
                [words.lengths, _find_phrase_mentions(words, phrases), block_structs],
                ["n_words", "mentions", "blocks"],
            )

        return scan_batch

    return_type = (
        "n_words bigint, mentions array<struct<first_word: bigint, label: string>>, "
        "blocks array<struct<first_word: bigint, n_words: bigint, tokens: array<bigint>>>"
    )
    return make_arrow_udf(return_type, make_scanner)(clean_text("text"))


def _find_phrase_mentions(words: RaggedArray, phrases: Mapping[str, str]) -> pa.Array:
    """Return the word offset and label of every exact phrase match in each text."""
    starts, labels = [np.empty(0, np.int64)], []
    for phrase, label in phrases.items():
        phrase_hashes = _hash_words([phrase]).values
        positions = np.flatnonzero(words.values == phrase_hashes[0])
        text_ends = words.offsets[
            np.searchsorted(words.offsets, positions, side="right")
        ]
        positions = positions[positions + len(phrase_hashes) <= text_ends]
        positions = positions[
            (
                words.values[positions[:, None] + np.arange(len(phrase_hashes))]
                == phrase_hashes
            ).all(axis=1)
        ]
        starts.append(positions)
        labels += [label] * len(positions)
    starts = np.concatenate(starts)
    order = np.argsort(starts, kind="stable")
    starts_by_text = RaggedArray(
        starts[order], np.searchsorted(starts[order], words.offsets)
    )
    return list_of_structs(
        starts_by_text.offsets,
        first_word=starts_by_text.values - words.offsets[starts_by_text.owners],
        label=pa.array(labels, pa.string()).take(order),
    )


def _hash_words(texts: Sequence[str]) -> RaggedArray:
    return word_hashes([text.encode() for text in texts], PUNCTUATION_SPLIT_TABLE)


def _hash_shingles(words: RaggedArray) -> RaggedArray:
    return shingle_hashes(words, _SHINGLE_WIDTH)
