"""Exact Jaccard self-join of documents on word shingles, using token-combination prefix filtering.

1. Count all shingles to assign them to frequency classes.
2. Compute signatures for each distinct text (see :mod:`~trastienda.llm.prefix_signatures`). Texts
   that share too few signatures with the rest of the corpus cannot match and are pruned.
3. Verify the remaining candidates in tiles of bounded size. The first pass compares each text with
   one or two tiles of likely matches, which connects most of a near-duplicate cluster in linear
   time.
4. The second pass compares texts in different components that still share a signature, unless the
   size and position filters rule them out, as they do for clusters of templated documents.

Connectivity is exact, but each task emits only a spanning set of edges, so a large cluster never
produces a quadratic list of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.batches import (
    Columns,
    make_arrow_udf,
    map_groups,
    map_text_partitions,
    to_utf8_bytes,
)
from trastienda.llm.components import (
    TaskEdgeReducer,
    find_connected_components,
    with_component_ids,
)
from trastienda.llm.prefix_signatures import (
    MAX_CLASSES,
    max_candidate_size,
    positions_within_runs,
    compute_signatures,
)
from trastienda.llm.ragged import RaggedArray, mark_run_starts
from trastienda.llm.texts import with_text_key, hash_text, clean_text
from trastienda.llm.words import WHITESPACE_SPLIT_TABLE, shingle_hashes, word_hashes
from trastienda.operators.joins import lookup_join, build_prefilter
from trastienda.workspace import (
    materialize,
    materialize_counting,
    materialize_with_cleanup,
    get_shuffle_partitions,
)

_COUNTER_BITS = 22
_COUNTER_PAGE_SIZE = 1 << 14
_TASKS_PER_PARTIAL_SUM = 1024
_TEXTS_PER_TILE = 1024
_RARE_TOKEN_THRESHOLD = 16
_COLUMNS_PER_MATMUL = 1024
_ROWS_PER_STEP = 128


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity criteria and performance settings for the Jaccard join.

    Words are split on ASCII whitespace, with A-Z lowercased. A text's shingle set is its distinct
    n-grams of ``shingle_words`` words, or its whole word sequence if it is shorter. Two sets match
    if their intersection is at least ``min_percent`` of their union.

    The other two settings only affect performance. Shingles that occur about ``class_floors[0]``
    times or more are indexed in pairs, and from ``class_floors[1]`` times in triples. A tile holds
    about ``tile_shingles`` shingles.
    """

    shingle_words: int = 5
    min_percent: int = 80
    class_floors: tuple[int, ...] = (32, 8192)
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent from 1 to 100"
            )
        if len(self.class_floors) >= MAX_CLASSES:
            raise ValueError(f"there can be at most {MAX_CLASSES} frequency classes")

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
        words = word_hashes(to_utf8_bytes(texts), WHITESPACE_SPLIT_TABLE)
        return shingle_hashes(words, self.shingle_words).distinct()


def find_jaccard_components(
    documents: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected ID).

    Texts are compared in full regardless of length, and the threshold is inclusive. Null texts and
    texts without words match nothing, not even their exact duplicates. Duplicate rows are preserved
    in the output. Rows with a null ID are matched normally, and their ``component_id`` is null only
    if the component has no non-null ID. Other columns are ignored. Empty input returns an empty
    result.
    """
    keyed_docs = documents.select("doc_id", hash_text("text").alias("key"))
    return lookup_join(
        keyed_docs, _find_text_components(documents, join), ["key"]
    ).select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def remove_near_duplicates(
    documents: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, with all its columns.

    Rows with the same ID and text count as one document. Documents without words are all kept.
    """
    identity = F.struct("doc_id", "key").alias("identity")
    identity_counts = documents.groupBy(
        "doc_id", hash_text("text").alias("key")
    ).count()
    is_representative = F.col("leads") & F.col("doc_id").eqNullSafe(
        F.col("component_id")
    )
    duplicates, n_repeated = materialize_counting(
        lookup_join(identity_counts, _find_text_components(documents, join), ["key"])
        .withColumn("is_kept", F.col("leads").isNull() | is_representative)
        .where(~F.col("is_kept") | (F.col("count") > 1))
        .select(identity, "is_kept"),
        where=F.col("is_kept"),
    )
    keyed_docs = (
        with_text_key(documents).select("*", "row.doc_id").select(identity, "row")
    )
    deduplicated = lookup_join(keyed_docs, duplicates, ["identity"], "left_anti")
    if n_repeated:
        repeated_docs = lookup_join(
            keyed_docs, duplicates.where("is_kept"), ["identity"], "left_semi"
        )
        deduplicated = deduplicated.union(repeated_docs.dropDuplicates(["identity"]))
    return deduplicated.select("row.*")


def count_jaccard_neighbors(
    documents: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches directly.

    Edge cases are handled as in :func:`find_jaccard_components`. Every edge must be counted, so the
    cost is quadratic in the number of distinct texts in a near-duplicate cluster, though the work
    is distributed across tiles.
    """

    def compute() -> DataFrame:
        sets, shared_signatures, candidates = _build_signature_index(documents, join)
        empty_parents = candidates.select("node", F.col("node").alias("parent")).limit(
            0
        )
        tasks = _build_cross_component_tile_pairs(
            candidates, shared_signatures, empty_parents, join
        )
        partial_counts = _per_task(
            tasks, partial(_count_cross_tile_edges, join=join), "node bigint, n bigint"
        )
        totals = partial_counts.groupBy("node").agg(F.sum("n").alias("n"))
        n_links = F.coalesce("n", F.lit(0)) + F.col("copies") - 1
        return sets.join(totals, "node", "left").select("key", n_links.alias("n_links"))

    keyed_docs = documents.select("doc_id", hash_text("text").alias("key"))
    with_counts = lookup_join(
        keyed_docs, materialize_with_cleanup(documents.sparkSession, compute), ["key"]
    )
    return with_counts.select(
        "doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _find_text_components(documents: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``leads`` for each text with words."""

    def find_edges(tasks: DataFrame) -> DataFrame:
        return _per_task(
            tasks,
            partial(_find_spanning_edges, join=join),
            "node bigint, parent bigint",
        )

    def compute() -> DataFrame:
        sets, shared_signatures, candidates = _build_signature_index(documents, join)
        parents = find_connected_components(
            find_edges(_assign_initial_tiles(candidates, join))
        )
        cross_edges = find_edges(
            _build_cross_component_tile_pairs(
                candidates, shared_signatures, parents, join
            )
        )
        nodes = sets.drop("signatures", "positions")
        components = with_component_ids(
            nodes, find_connected_components(parents.union(cross_edges))
        )
        return components.select("key", "n_shingles", "component_id", "leads")

    return materialize_with_cleanup(documents.sparkSession, compute)


def _build_signature_index(
    documents: DataFrame, join: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize and return the signature sets, shared signatures and candidate texts."""
    texts = documents.select(
        "doc_id", hash_text("text").alias("key"), clean_text("text").alias("text")
    )
    sets = materialize(_build_signature_sets(texts, join))
    shared_signatures = materialize(_find_shared_signatures(sets))
    return (
        sets,
        shared_signatures,
        materialize(_find_candidates(texts, sets, shared_signatures, join)),
    )


def _build_signature_sets(texts: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return one ``node`` per distinct text that has words, with its signatures."""
    frequency_classes = texts.sparkSession.sparkContext.broadcast(
        _estimate_frequency_classes(texts, join)
    )

    def compute_batch_signatures(column: pa.Array) -> pa.Array:
        sets = join.sets(column)
        signatures, positions, min_shared = compute_signatures(
            sets,
            frequency_classes.value[_get_counter_indices(sets)],
            len(join.class_floors) + 1,
            join.min_percent,
        )
        return pa.StructArray.from_arrays(
            [sets.lengths, min_shared, signatures.to_arrow(), positions.to_arrow()],
            ["n_shingles", "min_shared", "signatures", "positions"],
        )

    signature_udf = make_arrow_udf(
        "n_shingles bigint, min_shared bigint, signatures array<bigint>, positions array<int>",
        lambda: compute_batch_signatures,
    )
    return (
        texts.select("doc_id", "key", signature_udf(F.col("text")).alias("set"))
        .groupBy("key")
        .agg(F.min("doc_id"), F.count("*"), F.first("set"))
        .toDF("key", "first_id", "copies", "set")
        .select("key", "first_id", "copies", "set.*")
        .where(F.col("n_shingles") > 0)
        .withColumn("node", F.monotonically_increasing_id())
    )


def _estimate_frequency_classes(
    texts: DataFrame, join: JaccardJoinConfig
) -> np.ndarray:
    """Hash all shingles into a fixed-size counter array and return each counter's frequency class.

    Counters are classified by how far they exceed the median. A rare shingle that collides with a
    frequent one is treated as frequent, which adds work but does not change the result.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(1 << _COUNTER_BITS, np.int32)
        for batch in batches:
            np.add.at(
                counts, _get_counter_indices(join.sets(batch["text"])), np.int32(1)
            )
        if counts.any():
            for page_index, page in enumerate(counts.reshape(-1, _COUNTER_PAGE_SIZE)):
                yield {"page": [page_index], "counts": [page]}

    def sum_pages(pages: pa.Table) -> Columns:
        counts = RaggedArray.from_arrow(pages["counts"]).values.reshape(
            -1, _COUNTER_PAGE_SIZE
        )
        return {
            "page": pages["page"][:1],
            "counts": [counts.sum(axis=0, dtype=np.int64)],
        }

    def classify(pages: pa.Table) -> Columns:
        (totals,) = sum_pages(pages)["counts"]
        median = np.median(totals)
        thresholds = median + 3 * np.sqrt(median) + np.array(join.class_floors)
        classes = np.searchsorted(thresholds, totals).astype(np.uint8) + 1
        return {"page": pages["page"][:1], "classes": [classes.tobytes()]}

    # Aggregate in two stages so that no task receives a page from every upstream task.
    pages = map_text_partitions(
        texts.select("text"), count_shingles, "page bigint, counts array<int>"
    )
    batched = pages.withColumn(
        "batch", F.floor(F.spark_partition_id() / _TASKS_PER_PARTIAL_SUM)
    )
    partial_sums = map_groups(
        batched.groupBy("page", "batch"), sum_pages, "page bigint, counts array<bigint>"
    )
    classes = map_groups(
        partial_sums.groupBy("page"), classify, "page bigint, classes binary"
    )
    return np.frombuffer(
        b"".join(page for _, page in sorted(classes.collect())), np.uint8
    )


def _get_counter_indices(sets: RaggedArray) -> np.ndarray:
    return (sets.values & np.uint64((1 << _COUNTER_BITS) - 1)).view(np.int64)


def _find_shared_signatures(sets: DataFrame) -> DataFrame:
    """Return postings for signatures in multiple nodes, with the smallest node as ``leader``."""
    leaders = (
        sets.select("node", F.explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.min("node").alias("leader"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
        .drop("holders")
    )
    posting_cols = F.inline(F.arrays_zip("signatures", "positions")).alias(
        "signature", "position"
    )
    return sets.select("node", posting_cols).join(materialize(leaders), "signature")


def _find_candidates(
    texts: DataFrame,
    sets: DataFrame,
    shared_signatures: DataFrame,
    join: JaccardJoinConfig,
) -> DataFrame:
    """Return the texts that share enough signatures to have a possible match.

    ``home`` is a blocking key that near-duplicates almost always have in common.
    """
    shared_counts = shared_signatures.groupBy("node").agg(
        F.min("leader").alias("home"), F.count("*").alias("n")
    )
    weight = F.greatest("n_shingles", F.lit(join.tile_shingles // _TEXTS_PER_TILE))
    candidates = materialize(
        sets.join(shared_counts, "node")
        .where(F.col("n") >= F.col("min_shared"))
        .select(
            "key",
            "node",
            "copies",
            "home",
            "n_shingles",
            "min_shared",
            weight.alias("weight"),
        )
    )
    with_text = build_prefilter(candidates, "key")(texts.select("key", "text")).join(
        candidates, "key"
    )
    return with_text.drop("key").dropDuplicates(["node"])


def _assign_initial_tiles(candidates: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Hash each ``home`` group into tiles twice, so the tiles overlap and components can merge."""
    with_tile_counts = lookup_join(
        candidates, _count_tiles(candidates, "home", join), ["home"]
    )
    tiles = F.array_distinct(
        F.array(*(F.struct("home", _tile(draw)) for draw in (1, 2)))
    )
    return with_tile_counts.select("node", "text", F.explode(tiles).alias("task"))


def _build_cross_component_tile_pairs(
    candidates: DataFrame,
    shared_signatures: DataFrame,
    parents: DataFrame,
    join: JaccardJoinConfig,
) -> DataFrame:
    """Build tasks that cover every potentially similar pair of texts from different components.

    Each text probes every tile of the groups that may contain a match. A task compares a ``left``
    and a ``right`` tile, which may be the same.
    """
    probes = materialize(
        _find_probe_groups(
            _find_cross_component_postings(
                candidates, shared_signatures, parents, join
            ),
            join,
        )
    )
    tile_counts = _count_tiles(
        probes.select("node", "crowd", "weight").distinct(), "crowd", join
    )
    probes = lookup_join(probes, tile_counts, ["crowd"])
    probes = lookup_join(
        probes, tile_counts.toDF("other", "n_others"), ["other"], "inner"
    )
    own_tile = F.struct("crowd", _tile(0))
    probed_tile = F.struct(F.col("other").alias("crowd"), "tile")
    side_flags = (F.col("task")[0] == own_tile).alias("left"), (
        F.col("task")[1] == own_tile
    ).alias("right")
    return (
        lookup_join(probes, candidates.select("node", "text", "copies"), ["node"])
        .withColumn(
            "tile",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_others") - 1)),
        )
        .withColumn("task", F.sort_array(F.array(own_tile, probed_tile)))
        .select("node", "text", "copies", "task", *side_flags)
    )


def _find_cross_component_postings(
    candidates: DataFrame,
    shared_signatures: DataFrame,
    parents: DataFrame,
    join: JaccardJoinConfig,
) -> DataFrame:
    """Return postings for signatures that span multiple components, with group key ``crowd``.

    A component larger than one tile forms its own group, flagged ``settled``, and does not need to
    be compared with itself. All other texts are grouped by ``home``.
    """
    with_parents = lookup_join(candidates.drop("text"), parents, ["node"]).withColumn(
        "parent", F.coalesce("parent", "node")
    )
    is_large_component = F.col("n_tiles") > 1
    group_key = F.struct(
        is_large_component.alias("settled"),
        F.when(is_large_component, F.col("parent"))
        .otherwise(F.col("home"))
        .alias("id"),
    )
    members = lookup_join(
        with_parents, _count_tiles(with_parents, "parent", join), ["parent"]
    ).select("node", "n_shingles", "min_shared", "weight", group_key.alias("crowd"))
    components = with_parents.select("node", "parent")
    postings = materialize(
        lookup_join(shared_signatures.drop("leader"), components, ["node"], "inner")
    )
    cross_component_signatures = (
        postings.groupBy("signature")
        .agg((F.min("parent") < F.max("parent")).alias("contested"))
        .where("contested")
    )
    postings = lookup_join(
        postings.drop("parent"), cross_component_signatures, ["signature"], "left_semi"
    )
    return materialize(lookup_join(postings, members, ["node"]))


def _find_probe_groups(postings: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Pair each ``node`` with every group (``other``) that may contain a match, including its own.

    Two exact upper bounds limit the size of a matching text:

    * ``room``: if a signature is the first that two texts share, every earlier position implies a
      token missing from the other text. Both texts must satisfy this bound.
    * ``spare``: for the text whose prefix ends first, every position without a cross-component
      signature implies a token missing from the other text. At least one text must satisfy this
      bound.

    Texts that cannot match even a text of their own size are grouped separately (``is_apart``), so
    that the few that can do not force comparisons with all of them.
    """
    size = F.col("n_shingles")
    position = F.col("position")
    percent = join.min_percent
    prefix_length = size - F.ceil(size * percent / 100) + F.col("min_shared")
    n_shared_positions = F.count_distinct(
        F.when(position < prefix_length, position)
    ).alias("n_contested")
    prefix_size_bound = max_candidate_size(
        size, prefix_length - F.col("n_contested"), percent
    )
    with_bounds = materialize(
        lookup_join(
            postings, postings.groupBy("node").agg(n_shared_positions), ["node"]
        )
        .withColumns(
            {
                "room": max_candidate_size(size, position, percent),
                "spare": prefix_size_bound,
            }
        )
        .withColumn(
            "crowd", F.col("crowd").withField("is_apart", F.col("spare") < size)
        )
        .where(100 * F.floor("room") >= percent * size)
        .select("signature", "node", "crowd", "weight", "n_shingles", "room", "spare")
    )
    group_bounds = with_bounds.groupBy("signature", F.col("crowd").alias("other")).agg(
        F.min(size).alias("least_size"),
        F.max("room").alias("most_room"),
        F.max("spare").alias("most_spare"),
    )
    min_size = F.col("least_size")
    both_large_components = F.col("crowd.settled") & F.col("other.settled")
    return (
        lookup_join(with_bounds, group_bounds, ["signature"], "inner")
        .where(~both_large_components | (F.col("crowd.id") != F.col("other.id")))
        .where((min_size <= F.col("room")) & (size <= F.col("most_room")))
        .where((min_size <= F.col("spare")) | (size <= F.col("most_spare")))
        .select("node", "weight", "crowd", "other")
        .distinct()
    )


def _count_tiles(
    texts: DataFrame, group_col: str, join: JaccardJoinConfig
) -> DataFrame:
    return texts.groupBy(group_col).agg(
        F.ceil(F.sum("weight") / join.tile_shingles).alias("n_tiles")
    )


def _tile(draw: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(draw), "node"), "n_tiles").alias("tile")


def _per_task(
    tasks: DataFrame, verify: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    # Duplicates compress so well that AQE would otherwise coalesce the work into a few partitions.
    repartitioned = tasks.repartition(
        get_shuffle_partitions(tasks.sparkSession), "task"
    )
    return materialize(map_groups(repartitioned.groupBy("task"), verify, schema))


def _find_spanning_edges(texts: pa.Table, join: JaccardJoinConfig) -> Columns:
    nodes = texts["node"].to_numpy()
    edge_reducer = TaskEdgeReducer(nodes)
    for a, b in _iter_similar_pairs(texts, join):
        edge_reducer.add(a, b)
    parents = edge_reducer.parents()
    return {"node": nodes[parents < nodes], "parent": parents[parents < nodes]}


def _count_cross_tile_edges(texts: pa.Table, join: JaccardJoinConfig) -> Columns:
    """Count each node's edges between the left and right tiles.

    A tile appears in many tasks, so including other edges would double-count them.
    """
    left, right, copies = (
        texts[name].to_numpy() for name in ("left", "right", "copies")
    )
    counts = np.zeros(len(texts), np.int64)
    for a, b in _iter_similar_pairs(texts, join):
        is_cross_tile = (left[a] & right[b]) | (right[a] & left[b])
        np.add.at(counts, a, copies[b] * is_cross_tile)
        np.add.at(counts, b, copies[a] * is_cross_tile)
    return {"node": texts["node"].filter(counts > 0), "n": counts[counts > 0]}


def _iter_similar_pairs(
    texts: pa.Table, join: JaccardJoinConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all matching pairs in batches, with the lower index first."""
    sets = join.sets(texts["text"])
    intersections = _compute_intersection_sizes(sets)
    sizes = sets.lengths
    for start in range(0, len(sizes), _ROWS_PER_STEP):
        rows = slice(start, start + _ROWS_PER_STEP)
        overlap = intersections[rows].astype(np.int64)
        is_similar = 100 * overlap >= join.min_percent * (
            sizes[rows, None] + sizes - overlap
        )
        a, b = np.triu(is_similar, start + 1).nonzero()
        yield start + a, b


def _compute_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Return a matrix with the pairwise set intersection sizes above its diagonal.

    Rare tokens are counted pair by pair, and frequent tokens by matrix multiplication.
    """
    n_sets = sets.n_lists
    order = np.argsort(sets.values, kind="stable")
    set_ids = sets.owners[order]
    run_starts = mark_run_starts(sets.values[order])
    token_ids = np.cumsum(run_starts) - 1
    is_frequent = (np.bincount(token_ids) > _RARE_TOKEN_THRESHOLD)[token_ids]

    run_positions = np.where(is_frequent, 0, positions_within_runs(run_starts))
    sizes = np.zeros((n_sets, n_sets), np.int32)
    for lag in range(1, run_positions.max() + 1):
        indices = np.flatnonzero(run_positions >= lag)
        np.add.at(
            sizes.ravel(),
            set_ids[indices - lag] * n_sets + set_ids[indices],
            np.int32(1),
        )

    set_ids = set_ids[is_frequent]
    columns = np.cumsum(run_starts[is_frequent]) - 1
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_MATMUL):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_MATMUL]))
        incidence = np.zeros((n_sets, columns[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int32)
    return sizes
