import math
import random
from operator import mul

import numpy as np
import pytest

from tests.llm.support import assert_matches_definition, add_conflicting_columns
from tests.support import collect_sorted_rows, get_test_data_path
from tierhouse.llm.queries import nearest_embeddings
from tierhouse.llm.vector_search import (
    _TopCandidates,
    _ScoreBounds,
    _refine_top_k,
    quantize_embeddings,
    search_top_k,
)


def create_vectors_df(spark, rows):
    return quantize_embeddings(
        add_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        )
    )


def brute_force_top_k(vectors, k):
    for query_id, query in vectors:
        scores = [
            (-sum(map(mul, query, candidate)), vec_id)
            for vec_id, candidate in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("bits, block_rows", [(1, 40), (8, 1000)])
def test_matches_brute_force_with_ties_duplicates_and_ragged_vectors(
    spark, many_tasks, bits, block_rows
):
    rng = random.Random(2)
    embeddings = [[rng.randint(-3, 3) / 256 for _ in range(6)] for _ in range(120)]
    embeddings += [[0.01] * 6] * 60 + [[], [0.5], [0.0] * 6, [-0.3] * 9, [1e6, -1e6]]
    rng.shuffle(embeddings)
    vectors_df = add_conflicting_columns(
        create_vectors_df(spark, list(enumerate(embeddings)))
    )
    quantized = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in enumerate(embeddings)
    ]
    assert collect_sorted_rows(
        search_top_k(vectors_df, vectors_df, 5, bits=bits, block_rows=block_rows)
    ) == collect_sorted_rows(brute_force_top_k(quantized, 5))


def test_drops_invalid_rows_and_deduplicates_ids(spark):
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [(1, [1.0]), (1, [1.0]), (2, [-0.001]), (2, [9.0]), *invalid_rows]
    )
    assert collect_sorted_rows(search_top_k(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, -256),
        (2, 1, 1, -256),
    ]


def test_returns_no_rows_without_queries_or_other_candidates(spark):
    empty_df = create_vectors_df(spark, [])
    single_df = create_vectors_df(spark, [(1, [1.0])])
    assert all(
        search_top_k(*inputs, 5).isEmpty()
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )


def test_rejects_scores_that_overflow_64_bits(spark):
    vectors_df = create_vectors_df(spark, [(1, [1e9]), (2, [1e9])])
    with pytest.raises(Exception, match="64 bits"):
        search_top_k(vectors_df, vectors_df, 1).collect()


def test_refinement_stops_early_once_top_k_is_final():
    # Only the first two exact vectors exist, so reading a third would fail.
    ids = np.arange(4)
    upper_bounds = np.array([12.0, 11.0, 9.0, 8.0])
    bounds = _ScoreBounds(ids, upper_bounds - 10, upper_bounds)
    empty_top_k = _TopCandidates(ids[:0], ids[:0])
    top_ids, scores = _refine_top_k(
        empty_top_k, np.array([1]), np.array([[7], [10]]), ids, bounds, 1
    )
    assert (top_ids.tolist(), scores.tolist()) == ([1], [10])


def test_refinement_skips_page_that_cannot_improve_top_k():
    ids = np.arange(2)
    upper_bounds = np.array([12.0, 11.0])
    current_top_k = _TopCandidates(np.array([9]), np.array([13]))
    assert (
        _refine_top_k(
            current_top_k,
            np.array([1]),
            np.empty((0, 1)),
            ids,
            _ScoreBounds(ids, upper_bounds - 1, upper_bounds),
            1,
        )
        is current_top_k
    )


def test_ids_and_components_stay_exact_at_integer_type_boundaries(spark):
    boundary_values = [
        sign * 2**bits + offset
        for bits in (7, 8, 15, 31)
        for sign in (1, -1)
        for offset in (-1, 0)
    ]
    rows = [(value, [value, 1]) for value in boundary_values]
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert collect_sorted_rows(
        search_top_k(vectors_df, vectors_df, 3, block_rows=1)
    ) == collect_sorted_rows(brute_force_top_k(rows, 3))


def test_nearest_embeddings_matches_sql_definition(spark):
    folder = get_test_data_path("sf0.1")
    assert_matches_definition(
        nearest_embeddings(spark, folder), folder, "nearest_embeddings"
    )
