import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support.rows import assert_same_rows, make_df
from trastienda.llm.anchor_trees import (
    LabeledVectors,
    TreeSearch,
    build_spanning_forest,
)
from trastienda.llm.hard_negatives import MiningConfig, mine_hard_negatives
from trastienda.llm.ragged import RaggedArray, lengths_to_offsets
from trastienda.llm.searching import QueryBlockLimits

EMBEDDINGS_SCHEMA = "vec_id bigint, label int, embedding array<double>"


def brute_force_hard_negatives(rows, is_anchor, config):
    valid_rows = [
        (vec_id, label, [math.floor(config.scale * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector) and None not in vector
        if all(map(math.isfinite, vector))
    ]
    for anchor_id, anchor_label, anchor_vector in (
        row for row in valid_rows if is_anchor(row[0])
    ):
        ranked = sorted(
            (
                -sum(map(math.prod, zip(anchor_vector, vector))),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, vector in valid_rows
            if vec_id != anchor_id
        )
        positives, negatives = (
            [(-s, n) for s, n, same_label in ranked if same_label == target]
            for target in (1, 0)
        )
        for positive_score, positive_id in positives[: config.positives]:
            low, high = (
                config.min_percent * positive_score,
                config.max_percent * positive_score,
            )
            in_window = [
                (score, vec_id)
                for score, vec_id in negatives
                if low <= 100 * score <= high
            ]
            for rank, (score, vec_id) in enumerate(in_window[: config.negatives], 1):
                yield anchor_id, positive_id, rank, vec_id, positive_score, score


def run_tree_search(points, anchor_rows, windows, k, same_label, tree_size, tile_rows):
    anchors = LabeledVectors(*(column[anchor_rows] for column in points))
    forest = build_spanning_forest(anchors.vectors, tree_size)
    search = TreeSearch(anchors, forest, windows, k, same_label)
    for start in range(0, len(points.ids), tile_rows):
        search.offer(
            LabeledVectors(*(column[start : start + tile_rows] for column in points))
        )

    expected = []
    int_vectors = points.vectors.astype(np.int64)
    for window, (row, (low, high)) in enumerate(
        zip(anchor_rows[windows.owners], windows.values)
    ):
        scores = int_vectors @ int_vectors[row]
        label_mask = (points.labels == points.labels[row]) == same_label
        candidate_mask = (
            label_mask
            & (points.ids != points.ids[row])
            & (low <= scores)
            & (scores <= high)
        )
        top_k = sorted(zip(-scores[candidate_mask], points.ids[candidate_mask]))[:k]
        expected += [
            [window, vec_id, -negated_score] for negated_score, vec_id in top_k
        ]
    assert search.hits().T.tolist() == expected
    return search


@given(st.integers(0, 2**32), st.sampled_from([1, 3001, 300_000_007]), st.booleans())
@settings(deadline=None, max_examples=300)
def test_tree_search_matches_brute_force_at_any_scale(seed, scale, same_label):
    rng = np.random.default_rng(seed)
    shape = 40, rng.integers(1, 4)
    vectors = rng.integers(-3, 4, shape) * scale + rng.integers(0, 2, shape) * (
        scale > 1
    )
    points = LabeledVectors(
        rng.integers(0, 60, 40), rng.integers(0, 3, 40), vectors.astype(float)
    )
    # Both bounds of each window are actual scores. They are unsorted, so about half the windows are empty.
    windows = RaggedArray(None, lengths_to_offsets(rng.integers(0, 4, 15)))
    bound_vectors = vectors[rng.integers(0, 40, (len(windows.owners), 2))]
    windows = windows.with_values(
        (bound_vectors * vectors[windows.owners, None]).sum(axis=2)
    )
    k, tree_size, tile_rows = rng.integers(1, [4, 20, 20])
    run_tree_search(points, np.arange(15), windows, k, same_label, tree_size, tile_rows)


def test_prunes_most_candidates_for_clustered_anchors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20, 32))[np.arange(4000) % 20] + rng.normal(
        0, 0.05, (4000, 32)
    )
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    points = LabeledVectors(np.arange(4000), rng.integers(0, 10, 4000), vectors)
    windows = RaggedArray(np.tile([32_000, 65_000], (400, 1)), np.arange(401))
    search = run_tree_search(
        points, np.arange(400), windows, 3, False, tree_size=1024, tile_rows=1000
    )
    assert search.n_scored < 0.2 * 400 * 4000


def test_spanning_forest_is_minimal_and_respects_tree_size():
    vectors = np.array([[0.0], [7], [1], [100], [3], [104], [101], [109]])
    parents, distances = build_spanning_forest(vectors, tree_size=4)
    assert (parents < 0).sum() == 2
    assert sorted(distances[parents >= 0]) == pytest.approx([1, 1, 2, 3, 4, 5])


def test_handles_ties_and_edge_cases_across_blocks_trees_and_tiles(
    spark, like_a_cluster
):
    rng = random.Random(3)
    sevenths = [n / 7 for n in range(-4, 5)]
    rows = [(n, rng.randrange(3), rng.choices(sevenths, k=3)) for n in range(200)]
    rows += [(n, n % 2, [0.5, 0.5, 0.5]) for n in range(200, 260)]
    rows += [
        rows[10],
        rows[11],
        (300, 7, [0.1, 0.2, 0.3]),
        (310, 0, []),
        (320, 1, [0.0] * 3),
    ]
    rows += [
        (330, 2, [0.5]),
        (340, 2, [0.5] * 500),
        (None, 0, [9.0] * 3),
        (350, None, [9.0] * 3),
    ]
    rows += [(341, 2, [0.4] * 100_000)]
    rows += [
        (360, 0, None),
        *((370, 0, [9.0, x, 9.0]) for x in (None, math.nan, -math.inf)),
    ]
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    embeddings_df = with_conflicting_columns(embeddings_df).withColumns(
        {"score": F.lit(1), "window": F.lit(2)}
    )

    config = MiningConfig(
        4, 2, 30, 90, tree_anchors=6, tile_components=5000, blocks=QueryBlockLimits(20)
    )
    result_df = mine_hard_negatives(embeddings_df, F.col("vec_id") % 10 == 0, config)
    assert_same_rows(
        result_df,
        brute_force_hard_negatives(rows, lambda vec_id: vec_id % 10 == 0, config),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, 0, [1.0])], [(10, 0, [1.0]), (11, 1, [0.7])]]
)
def test_returns_no_triplets_without_rows_anchors_or_positives(spark, rows):
    result_df = mine_hard_negatives(
        make_df(spark, EMBEDDINGS_SCHEMA, rows), F.col("vec_id") % 10 == 0
    )
    assert result_df.collect() == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        MiningConfig(min_percent=96)
