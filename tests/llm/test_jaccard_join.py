import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    brute_force_components,
    random_words,
    apply_random_edits,
    read_sample_rows,
    min_id,
    spaced_words,
)
from tests.support.rows import assert_same_rows, make_df, values
from trastienda.llm import jaccard_join, queries
from trastienda.llm.components import find_connected_components
from trastienda.llm.jaccard_join import (
    JaccardJoinConfig,
    find_jaccard_components,
    count_jaccard_neighbors,
    remove_near_duplicates,
)
from trastienda.llm.prefix_signatures import max_candidate_size, compute_signatures
from trastienda.llm.ragged import RaggedArray, lengths_to_offsets


def build_shingles_and_predicate(rows, width, percent):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (spaced_words(text) for _, text in rows)
    ]

    def is_similar(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    return shingle_sets, is_similar


def brute_force_jaccard_clusters(rows, width, percent):
    shingle_sets, is_similar = build_shingles_and_predicate(rows, width, percent)
    return [
        (doc_id, len(shingles), min_id(rows[row][0] for row in component))
        for (doc_id, _), shingles, component in zip(
            rows, shingle_sets, brute_force_components(len(rows), is_similar)
        )
    ]


@given(
    st.integers(1, 300), st.integers(1, 100), st.integers(1, 4), st.integers(0, 2**32)
)
@settings(deadline=None, max_examples=1000)
def test_sets_at_threshold_share_minimum_signature_count(
    overlap, percent, n_classes, seed
):
    rng = np.random.default_rng(seed)
    union_size = overlap * 100 // percent
    n_first_only = rng.integers(union_size - overlap + 1)
    tokens = rng.integers(0, 2**64, union_size, np.uint64)
    classes = rng.integers(rng.integers(1, n_classes + 1), n_classes + 1, union_size)
    # Worst case for prefix filtering: the unshared tokens sort first, or nearly first.
    order = np.lexsort((tokens, classes))
    rng.shuffle(order[: union_size - overlap + rng.choice([0, 0, 3, 20])])
    own = rng.permutation(order[: union_size - overlap])
    shared = order[union_size - overlap :]
    members = [
        np.append(own[:n_first_only], shared),
        np.append(own[n_first_only:], shared),
    ]
    token_indices = np.concatenate(members)
    sets = RaggedArray(
        tokens[token_indices], lengths_to_offsets([len(member) for member in members])
    )

    signatures, positions, min_shared = compute_signatures(
        sets, classes[token_indices], n_classes, percent
    )
    shared_signatures = np.intersect1d(signatures.at(0), signatures.at(1))
    assert len(shared_signatures) >= min_shared.max()

    sizes = sets.lengths.tolist()
    passes_size_filter = []
    for own, (size, other_size) in enumerate([sizes, sizes[::-1]]):
        shared_positions = set(
            positions.at(own)[np.isin(signatures.at(own), shared_signatures)].tolist()
        )
        assert max_candidate_size(size, min(shared_positions), percent) >= other_size
        prefix = set(range(size * (100 - percent) // 100 + min_shared[own]))
        passes_size_filter.append(
            max_candidate_size(size, len(prefix - shared_positions), percent)
            >= other_size
        )
    assert any(passes_size_filter)


def test_sets_with_one_frequent_token_in_common_share_no_signature():
    tokens = np.random.default_rng(1).integers(1 << 40, 2**64, 200, np.uint64)
    tokens[[0, 100]] = 4
    sets = RaggedArray(tokens, np.array([0, 100, 200]))
    for frequency_class, n_shared in ((1, 1), (2, 0), (3, 0)):
        signatures, *_ = compute_signatures(sets, np.full(200, frequency_class), 3, 85)
        assert len(np.intersect1d(signatures.at(0), signatures.at(1))) == n_shared


def test_connected_components_maps_shuffled_chain_to_min_node(spark):
    nodes = random.Random(1).sample(range(12), 12)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (21, 20),
        (21, 20),
    ]
    result_df = find_connected_components(
        make_df(spark, "node bigint, parent bigint", edges)
    )
    assert values(result_df) == [(node, 0) for node in range(1, 12)] + [(21, 20)]


def test_text_duplicates_matches_brute_force_on_sample(spark, sample):
    expected = brute_force_jaccard_clusters(
        read_sample_rows(sample, "documents", "doc_id", "text"), 4, 85
    )
    assert_same_rows(queries.text_duplicates(spark, sample), expected)


def test_handles_dense_clusters_chains_and_edge_cases_with_small_tiles(
    spark, like_a_cluster
):
    rng = random.Random(7)
    cluster_base, shared_passage, chain_text = (
        random_words(rng, size) for size in (90, 60, 70)
    )
    long_text = random_words(rng, 60_000)
    texts = [
        apply_random_edits(rng, cluster_base, rng.randrange(5)) for _ in range(150)
    ]
    texts += [random_words(rng, rng.randrange(25)) + shared_passage for _ in range(80)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(25)]
    texts += [random_words(rng, rng.randrange(1, 9), vocabulary=2) for _ in range(60)]
    texts += [long_text, apply_random_edits(rng, long_text, 500)]
    rng.shuffle(texts)
    rows = [
        *enumerate(map(" ".join, texts)),
        *EDGE_CASE_ROWS,
        (906, "A ROW  without\nan ID"),
        (907, ""),
    ]

    config = JaccardJoinConfig(3, 80, class_floors=(4, 60), tile_shingles=1500)
    assert_same_rows(
        find_jaccard_components(make_documents_df(spark, rows), config),
        brute_force_jaccard_clusters(rows, 3, 80),
    )

    (_, is_similar), indices = build_shingles_and_predicate(rows, 3, 80), range(
        len(rows)
    )
    neighbor_counts = [
        (rows[a][0], sum(is_similar(a, b) for b in indices if a != b)) for a in indices
    ]
    assert_same_rows(
        count_jaccard_neighbors(make_documents_df(spark, rows), config), neighbor_counts
    )


@pytest.mark.parametrize("with_blank_form", [False, True])
def test_templated_documents_just_below_threshold_are_not_replicated_to_every_tile(
    spark, monkeypatch, with_blank_form
):
    def per_task_spy(tasks_df, *args):
        row_counts.append(tasks_df.count())
        return original_per_task(tasks_df, *args)

    rng = random.Random(5)
    row_counts = []
    original_per_task = jaccard_join._per_task
    template = random_words(rng, 200)
    texts = [template + random_words(rng, 20) for _ in range(2000)] + [
        template
    ] * with_blank_form
    monkeypatch.setattr(jaccard_join, "_per_task", per_task_spy)
    forty_tile_config = JaccardJoinConfig(4, 85, tile_shingles=50 * 217)
    result_df = find_jaccard_components(
        make_documents_df(spark, enumerate(map(" ".join, texts))), forty_tile_config
    )
    assert len(set(values(result_df, "component_id"))) == (
        1 if with_blank_form else 2000
    )
    assert sum(row_counts) < 3.1 * len(texts)


def test_deduplication_keeps_one_full_row_per_component_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(24)]
    other_words = [f"x{i}" for i in range(24)]
    texts = [words[:20], words, other_words, other_words[:19]]
    documents_df = make_documents_df(
        spark, [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS]
    )
    deduplicated_df = remove_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert values(deduplicated_df, "doc_id") == [0, 2, 3, 901, 902, 903, 904, 905, None]


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        JaccardJoinConfig(min_percent=0)
