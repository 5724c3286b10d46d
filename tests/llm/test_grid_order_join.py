import math

import numpy as np

from tests.llm.support import (
    brute_force_components,
    read_sample_rows,
    min_id,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, make_df, values
from tests.support.sessions import settings
from trastienda.llm import queries
from trastienda.llm.grid_order_join import (
    GridJoinConfig,
    choose_block_size,
    find_candidate_block_pairs,
    find_embedding_components,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_similarity_join(rows, min_cosine):
    def normalise(vector, label):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
        ):
            return np.array(vector) / math.hypot(*vector) if any(vector) else None

    unit_vectors = [normalise(vector, label) for _, vector, label in rows]

    def is_similar(a, b):
        comparable = (
            unit_vectors[a] is not None
            and unit_vectors[b] is not None
            and rows[a][2] == rows[b][2]
        )
        return (
            comparable
            and len(unit_vectors[a]) == len(unit_vectors[b])
            and unit_vectors[a] @ unit_vectors[b] >= min_cosine
        )

    adjacency = [
        {b for b in range(len(rows)) if a != b and is_similar(a, b)}
        for a in range(len(rows))
    ]
    components = brute_force_components(len(rows), lambda a, b: b in adjacency[a])
    component_ids = [
        min_id(rows[row][0] for row in component) for component in components
    ]
    return [
        (
            row[0],
            len(neighbors),
            component_id,
            component_id is not None and component_id == row[0],
        )
        for row, neighbors, component_id in zip(rows, adjacency, component_ids)
    ]


def test_embedding_duplicates_matches_brute_force_on_sample(spark, sample):
    rows = read_sample_rows(sample, "embeddings", "vec_id", "embedding", "label")
    assert_same_rows(
        queries.embedding_duplicates(spark, sample),
        brute_force_similarity_join(rows, 0.93),
    )


def test_handles_chains_dense_clusters_and_edge_cases_with_small_blocks(
    spark, like_a_cluster
):
    rng = np.random.default_rng(3)
    vectors = [
        *rng.normal(size=(250, 4)),
        *rng.normal(1, 0.15, (60, 4)),
        *np.ones((30, 4)),
    ]
    rows = [
        (n, vector.tolist(), int(rng.random() < 0.2))
        for n, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1, 1, 1, None],
        [1, 1, 1, math.nan],
        [1, 1, 1, -math.inf],
    ]
    rows += [(500 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(600, [1] * 4, None), (601, [1] * 4, None), (602, [1e200] * 4, 0), rows[5]]
    rows += [
        (603, [1] * 7, 0),
        (604, [1] * 6 + [1.1], 0),
        (None, [1] * 4, 0),
        (None, [2], 5),
    ]

    config = GridJoinConfig(0.96, n_axes=3, axis_sample=100, block_numbers=36)
    result_df = find_embedding_components(
        with_conflicting_columns(make_df(spark, SCHEMA, rows)), config
    )
    assert_same_rows(result_df, brute_force_similarity_join(rows, 0.96))


def test_matches_brute_force_when_tasks_subdivide_blocks(spark):
    angles = np.random.default_rng(5).uniform(0, 2 * math.pi, 1100)
    rows = [
        (n, [math.cos(angle), math.sin(angle)], 0) for n, angle in enumerate(angles)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        result_df = find_embedding_components(
            make_df(spark, SCHEMA, rows), GridJoinConfig(0.9999)
        )
    assert_same_rows(result_df, brute_force_similarity_join(rows, 0.9999))


def test_prunes_distant_block_pairs(spark):
    points = [(0, block, [block + x, 0.0]) for block in range(20) for x in (0.0, 0.8)]
    blocks_df = make_df(
        spark, "space int, block bigint, position array<double>", points
    )
    expected = [(a, b) for a in range(20) for b in (a, a + 1) if b < 20]
    assert (
        values(find_candidate_block_pairs(blocks_df, 0.3), "left", "right") == expected
    )


def test_block_count_scales_with_square_root_of_task_count(spark):
    vectors_df = spark.range(1_000_000).selectExpr("0 AS space")
    assert [choose_block_size(vectors_df, n_tasks) for n_tasks in (25, 2500)] == [
        100_000,
        10_000,
    ]
