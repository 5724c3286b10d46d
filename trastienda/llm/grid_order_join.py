"""Exact near-duplicate search over embeddings with an epsilon grid order join (Böhm et al., 2001).

Unit vectors with a cosine similarity of at least ``c`` lie within ``epsilon = sqrt(2 - 2c)`` of
each other, and projecting onto orthonormal axes cannot increase that distance. The distinct vectors
of each label are sorted by their cell in a grid of that width over the leading principal axes. The
sorted sequence is then self-joined recursively: a pair of intervals whose bounding boxes are more
than epsilon apart is pruned, and any other pair is split. Spark splits intervals down to blocks,
and each remaining block pair is processed within a single task.

How much is pruned depends on the data. Vectors spread evenly over many dimensions are close in any
low-dimensional projection, so all pairs within a label are compared, though still block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.batches import Columns, make_arrow_udf, map_groups
from trastienda.llm.components import (
    TaskEdgeReducer,
    find_connected_components,
    with_component_ids,
)
from trastienda.llm.ragged import RaggedArray, concat_ranges
from trastienda.operators.joins import lookup_join
from trastienda.operators.ordering import numbered
from trastienda.workspace import (
    materialize,
    materialize_with_aggregate,
    materialize_with_cleanup,
    get_shuffle_partitions,
)

_FAN_OUT = 8
_LEAF_VECTORS = 256
_BLOCK_PAIRS_PER_TASK = 2
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class GridJoinConfig:
    """Settings for the grid order join.

    Vectors are linked if their cosine similarity is at least ``min_cosine``. The other settings
    affect only performance.

    The grid spans ``n_axes`` principal axes, fitted on at most ``axis_sample`` vectors. A task
    compares two blocks. A vector is shuffled once for each block near its own, so blocks are as
    large as the shuffle partition count allows, up to ``block_numbers`` vector elements per block.
    """

    min_cosine: float = 0.93
    n_axes: int = 16
    axis_sample: int = 4096
    block_numbers: int = 1 << 21

    def __post_init__(self) -> None:
        if not -1 <= self.min_cosine <= 1:
            raise ValueError("min_cosine must be from -1 to 1")

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine + _ROUNDING_MARGIN)


def find_embedding_components(
    embeddings: DataFrame, join: GridJoinConfig = GridJoinConfig()
) -> DataFrame:
    """Group rows with the same ``label`` and a similar ``embedding`` into connected components.

    Each output row has ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest ID in its component) and ``kept`` (whether that ID is its own).

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths are never linked. Repeated rows are treated
    like any other duplicates. A row with a null ID is never kept. Other columns are ignored, and
    empty input produces empty output.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2))
    )
    rows = embeddings.select(
        "vec_id", "label", "embedding", F.when(is_valid, digest).alias("key")
    )

    def compute() -> DataFrame:
        distinct_vectors = materialize(_group_exact_duplicates(rows))
        blocks = materialize(_assign_grid_blocks(distinct_vectors, join))
        links = materialize(
            _join_blocks(blocks, find_candidate_block_pairs(blocks, join.epsilon), join)
        )
        parents = find_connected_components(
            links.where(F.col("parent") < F.col("node")).select("node", "parent")
        )
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
        return (
            with_component_ids(
                distinct_vectors.select("key", "node", "first_id", "copies"), parents
            )
            .join(link_counts, "node", "left")
            .select("key", n_links.alias("n_links"), "component_id")
        )

    component_id = F.coalesce("component_id", "vec_id")
    components = materialize_with_cleanup(embeddings.sparkSession, compute)
    return lookup_join(rows.select("vec_id", "key"), components, ["key"]).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def find_candidate_block_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Return block pairs ``left <= right`` per ``space`` with bounding boxes within ``epsilon``.

    ``blocks`` has each vector's ``space``, zero-based ``block`` and projected ``position``.
    """
    coordinates = blocks.select(
        "space", "block", F.posexplode("position").alias("axis", "x")
    )
    extents, last_block = materialize_with_aggregate(
        coordinates.groupBy("space", "block", "axis").agg(
            F.min("x").alias("low"), F.max("x").alias("high")
        ),
        F.max("block"),
    )
    span = 1
    while span <= (last_block or 0):
        span *= _FAN_OUT

    root_interval = F.lit(0).cast("bigint")
    pairs = extents.select(
        "space", root_interval.alias("left"), root_interval.alias("right")
    ).distinct()
    while span := span // _FAN_OUT:
        boxes = _compute_bounding_boxes(extents, span)
        for side in ("left", "right"):
            first_child = F.col(side) * _FAN_OUT
            child_pairs = pairs.withColumn(
                side, F.explode(F.sequence(first_child, first_child + _FAN_OUT - 1))
            )
            side_boxes = boxes.toDF("space", side, f"{side}_box")
            pairs = lookup_join(child_pairs, side_boxes, ["space", side], "inner")
        is_candidate = (F.col("left") <= F.col("right")) & (
            _squared_box_distance() <= epsilon**2
        )
        pairs = materialize(pairs.where(is_candidate).select("space", "left", "right"))
    return pairs


def choose_block_size(vectors: DataFrame, n_tasks: int) -> int:
    """Return the largest block size that keeps all tasks busy, given the size of each ``space``.

    Tasks process *pairs* of blocks, so the block count, and with it the number of shuffled copies
    of each vector, only needs to grow with the square root of the number of tasks.
    """
    size = F.col("count").cast("double")
    n_vectors, n_pairs = (
        vectors.groupBy("space").count().agg(F.sum(size), F.sum(size**2 / 2)).first()
    )
    size_from_pairs = math.sqrt((n_pairs or 0) / (n_tasks * _BLOCK_PAIRS_PER_TASK))
    return math.ceil(max(size_from_pairs, (n_vectors or 0) / n_tasks, _LEAF_VECTORS))


def _group_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate to one ``node`` per label and vector. Nodes link only within a ``space``."""
    return (
        rows.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first(F.struct("label", F.size("embedding").alias("dimensions"))).alias(
                "space"
            ),
            F.first("embedding").alias("embedding"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _assign_grid_blocks(distinct_vectors: DataFrame, join: GridJoinConfig) -> DataFrame:
    axes = _fit_principal_axes(distinct_vectors, join)

    def project(vectors: pa.Array) -> pa.Array:
        positions = _normalize_vectors(vectors, len(axes)) @ axes
        return RaggedArray(
            positions.ravel(), np.arange(len(vectors) + 1) * axes.shape[1]
        ).to_arrow()

    position = make_arrow_udf("array<double>", lambda: project)(F.col("embedding"))
    projected = distinct_vectors.select(
        "space", "node", "copies", "embedding", position.alias("position")
    )
    cell = F.transform("position", lambda x: F.floor(x / join.epsilon))
    sort_keys = ["cell", F.col("position")[0], "node"]
    target_size = choose_block_size(
        distinct_vectors, get_shuffle_partitions(distinct_vectors.sparkSession)
    )
    block_size = F.least(
        F.ceil(join.block_numbers / F.col("space.dimensions")), F.lit(target_size)
    )
    return (
        numbered(projected.withColumn("cell", cell), ["space"], sort_keys, "place")
        .withColumn("block", F.floor((F.col("place") - 1) / block_size))
        .drop("cell")
    )


def _fit_principal_axes(
    distinct_vectors: DataFrame, join: GridJoinConfig
) -> np.ndarray:
    """Return the principal axes of a sample as orthonormal columns, by decreasing variance."""
    sample = (
        distinct_vectors.orderBy("key")
        .limit(join.axis_sample)
        .select("embedding")
        .toArrow()[0]
    )
    if not len(sample):
        return np.ones((1, 1))
    unit_vectors = _normalize_vectors(
        sample, int(np.median(RaggedArray.from_arrow(sample).lengths))
    )
    _, _, directions = np.linalg.svd(
        unit_vectors - unit_vectors.mean(axis=0), full_matrices=False
    )
    return directions[: join.n_axes].T


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize the vectors in double precision, then truncate or zero-pad them to ``width``."""
    ragged = RaggedArray.from_arrow(vectors)
    rows = ragged.owners
    columns = concat_ranges(0, ragged.lengths)
    values = ragged.values.astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), ragged.offsets[:-1])[rows]
    values /= np.sqrt(ragged.with_values(values**2).sums())[rows]
    unit_vectors = np.zeros((ragged.n_lists, width))
    unit_vectors[rows[columns < width], columns[columns < width]] = values[
        columns < width
    ]
    return unit_vectors


def _compute_bounding_boxes(extents: DataFrame, span: int) -> DataFrame:
    """Return the bounding box of each interval of ``span`` blocks."""
    return (
        extents.groupBy(
            "space", F.floor(F.col("block") / span).alias("interval"), "axis"
        )
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .groupBy("space", "interval")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "low", "high"))))
    )


def _squared_box_distance() -> Column:
    def axis_gap(left: Column, right: Column) -> Column:
        return F.greatest(
            left["low"] - right["high"], right["low"] - left["high"], F.lit(0.0)
        )

    gaps = F.zip_with("left_box", "right_box", axis_gap)
    return F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap**2)


def _join_blocks(
    blocks: DataFrame, pairs: DataFrame, join: GridJoinConfig
) -> DataFrame:
    """Return ``n_links`` and the smallest ``parent`` for each linked ``node`` per block pair."""
    pair_keys = ["space", "left", "right"]
    pair_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    vectors = lookup_join(blocks, pair_blocks, ["space", "block"], "inner")
    return map_groups(
        vectors.repartition(
            get_shuffle_partitions(blocks.sparkSession), *pair_keys
        ).groupBy(*pair_keys),
        partial(_join_block_pair, join=join),
        "node bigint, parent bigint, n_links bigint",
    )


def _join_block_pair(vectors: pa.Table, join: GridJoinConfig) -> Columns:
    vectors = vectors.sort_by("place")
    size = len(vectors)
    nodes, copies, blocks = (
        vectors[name].to_numpy() for name in ("node", "copies", "block")
    )
    unit_vectors = _normalize_vectors(
        vectors["embedding"], len(vectors["embedding"][0])
    )
    positions = RaggedArray.from_arrow(vectors["position"]).values.reshape(size, -1)
    left_block = slice(0, np.searchsorted(blocks, blocks[0], side="right"))
    right_block = slice(np.searchsorted(blocks, blocks[-1]), size)

    edge_reducer = TaskEdgeReducer(nodes)
    n_links = np.zeros(size, np.int64)
    for left, right in _find_candidate_intervals(
        positions, left_block, right_block, join.epsilon
    ):
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= join.min_cosine
        is_similar = np.triu(is_similar, 1) if left == right else is_similar
        if is_similar.any():
            rows, columns = is_similar.nonzero()
            edge_reducer.add(left.start + rows, right.start + columns)
            n_links[left] += is_similar @ copies[right]
            n_links[right] += copies[left] @ is_similar
    result = {"node": nodes, "parent": edge_reducer.parents(), "n_links": n_links}
    return {name: values[n_links > 0] for name, values in result.items()}


def _find_candidate_intervals(
    positions: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield the pairs of leaf-sized subintervals that may contain a link.

    ``left`` must equal or precede ``right``.
    """
    a, b = positions[left], positions[right]
    gaps = np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0))
    if np.linalg.norm(gaps.clip(min=0)) > epsilon:
        return
    if max(len(a), len(b)) <= _LEAF_VECTORS:
        yield left, right
        return
    for left_part in _bisect_interval(left):
        for right_part in _bisect_interval(right):
            if left_part.start <= right_part.start:
                yield from _find_candidate_intervals(
                    positions, left_part, right_part, epsilon
                )


def _bisect_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_VECTORS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
