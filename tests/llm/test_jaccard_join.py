import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_definition,
    numbered,
    random_text,
    random_words,
    table,
)
from tests.support import collect_sorted_rows, get_test_data_path
from tierhouse.llm.jaccard_join import (
    _page_count,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tierhouse.llm.neighbourhoods import assign_tiles
from tierhouse.llm.occurrence_search import InvertedList, ShingleIndex, divide_skip
from tierhouse.llm.queries import near_copy_classes


def brute_force_components(texts, shingle_size=5, threshold=Fraction(4, 5)):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    neighbours = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    components = {}
    for root_id in range(len(texts)):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += neighbours[doc_id]
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], len(neighbours[doc_id]))
        for doc_id in range(len(texts))
    ]


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = rng.choices(
            ["x", "y"], k=rng.randrange(2)
        )
    return " ".join(words)


@given(
    st.lists(
        st.builds(
            InvertedList,
            st.sets(st.integers(0, 15), min_size=1).map(sorted),
            st.integers(1, 3),
        )
    ),
    st.integers(1, 12),
    st.integers(0, 16),
    st.integers(0, 8),
)
def test_divide_skip_matches_naive_count(inverted_lists, threshold, end, start):
    counts = Counter(
        member
        for members, weight in inverted_lists
        for member in members * weight
        if start <= member < end
    )
    expected = sorted(pair for pair in counts.items() if pair[1] >= threshold)
    assert list(divide_skip(inverted_lists, threshold, end, start)) == expected


def test_shingle_index_matches_brute_force_on_many_near_duplicates():
    rng = random.Random(4)
    shingle_sets = [
        {
            shingle
            for shingle in range(60)
            if rng.random() < (0.95 if shingle < 40 else 0.1)
        }
        for _ in range(150)
    ]
    index = ShingleIndex(
        [np.array(sorted(a), np.uint64) for a in shingle_sets],
        np.array([len(a) for a in shingle_sets]),
    )
    for i, a in enumerate(shingle_sets):
        expected = [
            j
            for j, b in enumerate(shingle_sets[:i])
            if 5 * len(a & b) >= 4 * len(a | b)
        ]
        assert index.similar(i, np.ones(i, bool), Fraction(4, 5)).tolist() == expected


@pytest.mark.parametrize(
    "width, similarity", [(5, Fraction(4, 5)), (2, Fraction(1, 2))]
)
def test_matches_brute_force_with_skewed_clusters_chains_and_edge_cases(
    spark, many_tasks, width, similarity
):
    rng = random.Random(6)
    base_words = random_words(400, 1)
    passage = random_text(60, 2)
    texts = [
        apply_random_edits(base_words[:70], rng.randrange(5), rng) for _ in range(260)
    ]
    texts += [" ".join(base_words[start : start + 94]) for start in range(100, 300, 10)]
    texts += [
        f"{passage} {random_text(rng.randrange(14), seed)}" for seed in range(100, 160)
    ]
    # Three templated groups: directly similar, connected only through the bare template, and lacking that connection.
    for seed, suffix_length in [(7, 2), (8, 10), (9, 11)]:
        texts += [
            f"{random_text(60, seed)} {random_text(suffix_length, 1000 * seed + i % 20)}"
            for i in range(22)
        ]
    texts += [random_text(60, 8)]
    texts += (
        ["one and the same"] * 40
        + EDGE_CASE_TEXTS * 2
        + ["ONE\v", "É", "é", "a b", "b a", "a " * 5, "a " * 99]
    )
    rng.shuffle(texts)
    result_df = cluster_near_duplicates(
        numbered(spark, texts), words=width, similarity=float(similarity)
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        brute_force_components(texts, width, similarity)
    )


def test_keeps_one_row_per_cluster_with_long_and_duplicate_rows(spark):
    long_text = random_text(300_000, 3)
    rows = [
        (1, long_text),
        (2, f"{long_text} and more"),
        (3, "a"),
        (3, "a"),
        (4, "A"),
        (4, "A"),
        (5, None),
        (6, ""),
        (None, "a"),
    ]
    deduplicated_df = drop_near_duplicates(table(spark, rows))
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        table(spark, [(1, long_text), (3, "a"), (5, None), (6, ""), (None, "a")])
    )


def test_large_templated_cluster_avoids_pairwise_comparison(spark):
    num_docs = 100_000
    documents_df = spark.range(num_docs).selectExpr(
        "id AS doc_id", f"concat('{random_text(20, 1)} ', id) AS text"
    )
    assert collect_sorted_rows(
        cluster_near_duplicates(documents_df).groupBy("component_id", "n_links").count()
    ) == [(0, num_docs - 1, num_docs)]


def test_adjacent_cliques_and_borderline_texts_match_brute_force(spark, many_tasks):
    rng = random.Random(9)
    base_words = random_words(200, 4)
    # With unigram shingles, replacing 5 of 90 words keeps a text just inside a clique; 6 puts it just outside.
    texts = []
    for start in (0, 7, 100):
        for i in range(140):
            replaced_positions = rng.sample(range(90), i % 8)
            indexed_words = enumerate(base_words[start : start + 90])
            texts.append(
                " ".join(
                    f"new{rng.random()}" if position in replaced_positions else word
                    for position, word in indexed_words
                )
            )
    texts += texts[::9]
    assert collect_sorted_rows(
        cluster_near_duplicates(numbered(spark, texts), words=1)
    ) == collect_sorted_rows(brute_force_components(texts, 1))


@pytest.mark.parametrize("outsiders", [0, 3])
def test_large_clique_is_tiled_only_when_non_members_exist(spark, outsiders):
    num_docs = 200_000
    profiles_df = spark.range(num_docs).selectExpr(
        "id AS doc_id",
        "X'00' AS shared",
        "array(7L) AS leaders",
        f"if(id < {outsiders}, NULL, 3L) AS clique",
    )
    tiles_df = assign_tiles(profiles_df)
    assert tiles_df.filter("clique IS NOT NULL").count() == (
        num_docs - outsiders if outsiders else 0
    )
    assert tiles_df.groupBy("low", "high").count().filter("count > 2500").isEmpty()


def test_probe_components_match_brute_force(spark, many_tasks, monkeypatch):
    monkeypatch.setattr("tierhouse.llm.neighbourhoods._SLICE_TEXTS", 8)
    rng = random.Random(5)
    # One group has a clique and many texts outside it; the other is so heavily edited that it has no clique and splits.
    texts = [
        apply_random_edits(random_words(150, 1), rng.randrange(8), rng)
        for _ in range(250)
    ]
    texts += [apply_random_edits(random_words(150, 2), 6, rng) for _ in range(250)]
    texts += texts[::25] + EDGE_CASE_TEXTS
    result_df = cluster_near_duplicates(numbered(spark, texts), count_links=False)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        row[:3] for row in brute_force_components(texts)
    )


@pytest.mark.parametrize("clique", [0, 50_000])
def test_probe_of_large_neighbourhood_is_linear_and_covers_all_non_clique_texts(
    spark, clique
):
    num_docs = 200_000
    profiles_df = spark.range(num_docs).selectExpr(
        "id AS doc_id",
        "X'00' AS shared",
        "array(7L) AS leaders",
        f"if(id < {clique}, 0L, NULL) AS clique",
    )
    tiles_df = assign_tiles(profiles_df, probe=True)
    assert tiles_df.count() < 3.1 * (num_docs - clique)
    assert (
        tiles_df.filter("clique IS NULL AND low = 0")
        .select("doc_id")
        .distinct()
        .count()
        == num_docs - clique
    )


def test_multiple_pages_per_task_produce_same_clusters(spark, monkeypatch):
    monkeypatch.setattr("tierhouse.llm.jaccard_join._PAGE_TEXTS", 3)
    monkeypatch.setattr("tierhouse.llm.shingle_census._MOST_TASKS", 1)
    rng = random.Random(2)
    texts = [
        apply_random_edits(random_words(70, i % 9), rng.randrange(4), rng)
        for i in range(120)
    ]
    assert collect_sorted_rows(
        cluster_near_duplicates(numbered(spark, texts))
    ) == collect_sorted_rows(brute_force_components(texts))


@pytest.mark.parametrize("size", [10**9, 10**12, 10**14])
@pytest.mark.parametrize("text_bytes", [10, 10**4])
def test_pages_fit_task_size_and_16_bit_index_limits(size, text_bytes):
    num_pages = _page_count(size // text_bytes, size)
    assert size / num_pages <= 32 * 2**20 and size / text_bytes / num_pages <= 2**15


def test_empty_table_and_blank_texts(spark):
    assert cluster_near_duplicates(table(spark, [])).collect() == []
    assert collect_sorted_rows(
        cluster_near_duplicates(numbered(spark, [None, " "]))
    ) == [(0, 0, 0, 0), (1, 0, 1, 0)]


def test_corpus_result_matches_sql_definition(spark):
    data_dir = get_test_data_path("sf0.01")
    assert_matches_definition(
        near_copy_classes(spark, data_dir), data_dir, "near_copy_classes"
    )
