"""Exact hard negative mining for contrastive training, using spanning trees over the anchors.

An anchor's *positives* are the highest-scoring rows with the same label. A *hard negative* for a
positive is a row with a different label that scores nearly as high, but not so high that it could
be a mislabeled positive. Both are found by :mod:`~trastienda.llm.anchor_trees`, with two full
scans per block of anchors. Candidate rows are read in tiles and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.anchor_trees import (
    MAX_SCORE,
    Forest,
    LabeledVectors,
    TreeSearch,
    build_spanning_forest,
)
from trastienda.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from trastienda.llm.searching import (
    QueryBlockLimits,
    top_hits_per_query,
    search_in_blocks,
)
from trastienda.sources.tables import ensure_parallelism
from trastienda.workspace import materialize_with_aggregate, materialize_with_cleanup


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining the top ``positives`` per anchor and top ``negatives`` per positive.

    Negatives must score within a window of ``min_percent`` to ``max_percent`` of the positive's
    score. A score is the inner product of two vectors after quantizing each component ``x`` to
    ``floor(scale * x)``.

    The remaining settings only affect performance: a tree holds at most ``tree_anchors`` anchors,
    and a tile of candidates holds about ``tile_components`` vector components.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: float = 256
    tree_anchors: int = 1024
    tile_components: int = 1 << 18
    blocks: QueryBlockLimits = QueryBlockLimits(max_queries=1 << 16, max_bytes=32 << 20)

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.tree_anchors, self.tile_components)
            < 1
        ):
            raise ValueError("all counts and sizes of a mining must be positive")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("the window must lie between 0 and 100 percent")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine training triplets from rows with ``vec_id``, an integer ``label`` and ``embedding``.

    Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``. Ties are broken by the smaller ID. A positive with a negative score has
    an empty window, and a positive without negatives produces no rows. The job fails if scores
    could exceed 62 bits; lower ``scale`` in that case.

    Rows with a null ID, label or vector, or with a null or non-finite component, are skipped.
    Shorter vectors, including empty ones, are zero-padded. Duplicate rows count once per
    occurrence, both as candidates and as anchors, but an anchor never matches a row with its own
    ID. Other columns are only used by ``is_anchor``. Empty input returns an empty result.
    """
    spark = embeddings.sparkSession
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = embeddings.where(
        F.isnotnull("vec_id") & F.isnotnull("label") & is_finite
    ).select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("bigint"),
        "embedding",
        is_anchor.alias("is_anchor"),
    )

    def compute() -> DataFrame:
        anchor_width = F.when(F.col("is_anchor"), F.size("embedding"))
        rows, max_width = materialize_with_aggregate(valid_df, F.max(anchor_width))
        width = max_width or 1
        anchors = rows.where("is_anchor").drop("is_anchor")
        # Truncate to the longest anchor: any further components would be multiplied by zero.
        candidates = rows.drop("is_anchor").withColumn(
            "embedding", F.slice("embedding", 1, width)
        )
        mine_block = partial(_mine_block, ensure_parallelism(candidates), width, mining)
        return search_in_blocks(anchors, F.lit(8 * width), mining.blocks, mine_block)

    return materialize_with_cleanup(spark, compute)


def _mine_block(
    rows: DataFrame, width: int, mining: MiningConfig, block: pa.Table
) -> DataFrame:
    """Mine triplets for one block of anchors in two passes.

    The first pass finds up to ``mining.positives`` positives per anchor. Their scores define the
    windows in which the second pass searches for negatives.
    """
    anchors = _to_labeled_vectors(block, width, mining.scale)
    forest = build_spanning_forest(anchors.vectors, mining.tree_anchors)
    n_anchors = len(block)
    trees = rows.sparkSession.sparkContext.broadcast(([*anchors], [*forest]))
    search = partial(_search_score_windows, rows, trees, mining)

    unbounded_windows = RaggedArray(
        np.tile([-MAX_SCORE, MAX_SCORE], (n_anchors, 1)), np.arange(n_anchors + 1)
    )
    positives = (
        search(unbounded_windows, mining.positives, same_label=True)
        .toArrow()
        .sort_by("window")
    )
    anchor_indices = positives["window"].to_numpy()
    scores = positives["score"].to_pylist()
    bounds = [
        (-(-s * mining.min_percent // 100), s * mining.max_percent // 100)
        for s in scores
    ]
    counts = np.bincount(anchor_indices, minlength=n_anchors)
    windows = RaggedArray(
        np.array(bounds, np.int64).reshape(-1, 2), lengths_to_offsets(counts)
    )

    pairs = {
        "window": np.arange(len(positives)),
        "anchor_id": anchors.ids[anchor_indices],
        "positive_id": positives["vec_id"].to_numpy(),
        "positive_score": positives["score"].to_numpy(),
    }
    negatives = search(windows, mining.negatives, same_label=False)
    return negatives.join(
        rows.sparkSession.createDataFrame(pa.table(pairs)), "window"
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _search_score_windows(
    rows: DataFrame,
    trees: Broadcast,
    mining: MiningConfig,
    windows: RaggedArray,
    count: int,
    same_label: bool,
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of the top ``count`` rows per ``window``."""
    broadcast_windows = rows.sparkSession.sparkContext.broadcast([*windows])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = LabeledVectors(*trees.value[0])
        forest = Forest(*trees.value[1])
        search = TreeSearch(
            anchors, forest, RaggedArray(*broadcast_windows.value), count, same_label
        )
        width = anchors.vectors.shape[1]
        for tile in _rebatch(batches, max(mining.tile_components // max(width, 32), 1)):
            search.offer(_to_labeled_vectors(tile, width, mining.scale))
        yield pa.record_batch(list(search.hits()), ["window", "vec_id", "score"])

    hits = rows.mapInArrow(
        search_partition, "window bigint, vec_id bigint, score bigint"
    )
    return top_hits_per_query(hits, ["window"], "vec_id", count)


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows; the last may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        buffer = pa.Table.from_batches([*pending, batch])
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
        pending = buffer.to_batches() if len(buffer) else []
    if pending:
        yield pa.Table.from_batches(pending)


def _to_labeled_vectors(rows: pa.Table, width: int, scale: float) -> LabeledVectors:
    components = RaggedArray.from_arrow(rows["embedding"])
    vectors = np.zeros((len(rows), width))
    flat_indices = concat_ranges(np.arange(len(rows)) * width, components.lengths)
    vectors.ravel()[flat_indices] = np.floor(
        scale * components.values.astype(np.float64)
    )
    return LabeledVectors(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors)
