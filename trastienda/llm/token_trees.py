"""Incremental token counts that avoid re-encoding whole documents after an edit.

Each document stores a segment tree alongside its text. Each leaf is a segment, a short run of whole
pre-tokens, and each node holds the code point and token counts of its subtree. An edit re-encodes
only the affected segments and updates the sums in their ancestors.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.llm.batches import make_arrow_udf
from trastienda.llm.texts import hash_text, clean_text
from trastienda.llm.vocabulary import Encoder
from trastienda.operators.joins import lookup_join

SEGMENT_CHARS = 512

# Pre-token boundaries that depend only on the two adjacent characters, not on the rest of the text.
_STABLE_BOUNDARY_PATTERN = r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[,.、。，])"
_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"

Edit = tuple[int, int, str]


def count_tokens(
    documents: DataFrame,
    vocabulary: Broadcast[list[bytes]],
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``tree`` and ``n_tokens`` for each row.

    Persist the result to apply edits later. Texts are encoded segment by segment and never
    truncated. Null text is treated as empty and has no tokens. Duplicate rows and rows with a null
    or duplicate ``doc_id`` are each counted. Other columns are ignored, and empty input produces
    empty output.
    """

    def make_batch_fn() -> Callable[[pa.Array], list[dict[str, Any]]]:
        encoder = Encoder(vocabulary.value)
        return lambda texts: [
            vars(SegmentTree.over(_measure_segments(text, segment_chars, encoder)))
            for text in texts.to_pylist()
        ]

    return (
        documents.select("doc_id", clean_text("text").alias("text"))
        .withColumn("tree", make_arrow_udf(_TREE_SCHEMA, make_batch_fn)(F.col("text")))
        .withColumn("n_tokens", F.col("tree.tokens")[1].cast("bigint"))
    )


def apply_edits(
    token_counts: DataFrame,
    edits: DataFrame,
    vocabulary: Broadcast[list[bytes]],
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Apply edits to the output of :func:`count_tokens` or a previous call, and update the counts.

    An edit replaces the code points in ``[start, end)`` with ``replacement``. Edits are joined on
    the text hash ``key`` (see :func:`~trastienda.llm.texts.hash_text`), so they apply to every copy
    of a text and never to a version whose offsets have shifted. The result also has ``n_edits``,
    ``n_tokens_before`` and ``n_chars_encoded``, the number of code points re-encoded.

    Edits are applied in order of start, end and replacement. Offsets are clamped to the text, and
    an edit that overlaps the previous one starts where that one ends. A null replacement deletes
    the range. Edits with a null offset are ignored, and duplicate edits are applied once.
    """

    def make_batch_fn() -> Callable[[pa.Array], list[dict[str, Any]]]:
        encoder = Encoder(vocabulary.value)
        return lambda rows: [
            _apply_row_edits(row, segment_chars, encoder) for row in rows.to_pylist()
        ]

    edit_struct = F.struct(
        "start", "end", clean_text("replacement").alias("replacement")
    )
    edits_by_key = (
        edits.dropna(subset=["key", "start", "end"])
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(edit_struct)).alias("edits"))
    )
    edit_udf = make_arrow_udf(
        f"text string, tree {_TREE_SCHEMA}, n_chars_encoded bigint", make_batch_fn
    )
    keyed_df = token_counts.select(
        "doc_id", "text", "tree", "n_tokens", hash_text("text").alias("key")
    )
    return (
        lookup_join(keyed_df, edits_by_key, ["key"])
        .withColumn("after", edit_udf(F.struct("text", "tree", "edits")))
        .select(
            "doc_id",
            "after.text",
            "after.tree",
            F.col("after.tree.tokens")[1].cast("bigint").alias("n_tokens"),
            F.coalesce(F.array_size("edits"), F.lit(0)).cast("bigint").alias("n_edits"),
            F.col("n_tokens").alias("n_tokens_before"),
            "after.n_chars_encoded",
        )
    )


@dataclass
class SegmentTree:
    """Array-backed sum tree: node 1 is the root, and ``i`` has children ``2i`` and ``2i + 1``."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, segments: list[tuple[int, int]]) -> SegmentTree:
        """Build a tree from (code points, tokens) pairs, zero-padded to a power of two."""
        width = 1 << max(len(segments) - 1, 0).bit_length()
        nodes = [(0, 0)] * width + segments + [(0, 0)] * (width - len(segments))
        tree = cls(*map(list, zip(*nodes)))
        for node in reversed(range(1, width)):
            tree._add_up(node)
        return tree

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing or nearest to ``position``."""
        node, start, position = 1, 0, max(position, 0)
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start, start + self.chars[node]

    def replace(self, first: int, last: int, segments: list[tuple[int, int]]) -> None:
        """Replace leaves ``first`` through ``last``. Earlier leaves keep their indices."""
        nodes = range(self.width + first, self.width + last + 1)
        if len(segments) > len(nodes):
            leaves = list(zip(self.chars, self.tokens))[self.width :]
            trailing_leaves = [leaf for leaf in leaves[last + 1 :] if leaf[0]]
            rebuilt_tree = SegmentTree.over(leaves[:first] + segments + trailing_leaves)
            self.chars, self.tokens = rebuilt_tree.chars, rebuilt_tree.tokens
            return
        for node, segment in zip(nodes, segments + [(0, 0)] * len(nodes)):
            self.chars[node], self.tokens[node] = segment
            while node := node // 2:
                self._add_up(node)

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]


@dataclass
class _EditRegion:
    """A contiguous range of leaves, its text offsets, and the edits within it."""

    first: int
    start: int
    last: int = 0
    end: int = 0
    edits: list[Edit] = field(default_factory=list)


def _apply_row_edits(
    row: dict[str, Any], segment_chars: int, encoder: Encoder
) -> dict[str, Any]:
    text = row["text"]
    tree = SegmentTree(**row["tree"])
    edits = _clamp_edits(row["edits"] or [], len(text))
    n_chars_encoded = 0
    for region in reversed(_find_affected_regions(tree, edits)):
        edited_text = _splice_text(text, region.start, region.end, region.edits)
        # Allow a segment to grow to twice the target length before splitting it into another leaf.
        segments = _measure_segments(edited_text, 2 * segment_chars, encoder)
        tree.replace(region.first, region.last, segments)
        n_chars_encoded += len(edited_text)
    return {
        "text": _splice_text(text, 0, len(text), edits),
        "tree": vars(tree),
        "n_chars_encoded": n_chars_encoded,
    }


def _clamp_edits(edits: list[dict[str, Any]], text_length: int) -> list[Edit]:
    clamped, end = [], 0
    for edit in edits:
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"], start), text_length)
        clamped.append((start, end, edit["replacement"]))
    return clamped


def _find_affected_regions(tree: SegmentTree, edits: list[Edit]) -> list[_EditRegion]:
    """Group edits into leaf ranges.

    Each edit includes one character of context on both sides to keep the outer boundaries stable.
    """
    regions: list[_EditRegion] = []
    for start, end, replacement in edits:
        first_leaf, leaf_start, _ = tree.locate(start - 1)
        if not regions or first_leaf > regions[-1].last:
            regions.append(_EditRegion(first_leaf, leaf_start))
        regions[-1].last, _, regions[-1].end = tree.locate(end)
        regions[-1].edits.append((start, end, replacement))
    return regions


def _splice_text(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _measure_segments(
    text: str, segment_chars: int, encoder: Encoder
) -> list[tuple[int, int]]:
    segments = re.findall(
        rf"(?s).{{1,{segment_chars}}}.*?(?:{_STABLE_BOUNDARY_PATTERN}|\Z)", text
    )
    return [(len(segment), len(encoder(segment))) for segment in segments]
