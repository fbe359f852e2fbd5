import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    numbered,
    random_text,
    random_words,
    table,
)
from tests.support import collect_sorted_rows, get_test_data_path
from tierhouse.llm import corpus
from tierhouse.llm.corpus import read_table
from tierhouse.llm.decontamination import (
    flag_contamination,
    drop_contaminated,
    find_leaks,
    join_within_hamming_radius,
)
from tierhouse.llm.queries import benchmark_contamination


@pytest.mark.parametrize("radius", [0, 11, 15])
def test_hamming_join_matches_brute_force(spark, radius):
    rng = random.Random(8)
    items = [rng.getrandbits(64) for _ in range(30)]
    windows = [
        item ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
        for item in items
        for num_flips in range(19)
    ]
    # Worst case: every block has as many differing bits as the radius allows.
    windows += [
        item ^ mask
        for item in items
        for mask in (0x0007_0007_0007_0003, 0x000F_000F_0007_000F)
    ]

    def create_fingerprints_df(values, id_col):
        df = spark.createDataFrame(
            [(n, value - 2**63) for n, value in enumerate(values)],
            [id_col, "fingerprint"],
        )
        return df.withColumns({"width": lit(5), "span": lit(9)})

    distances = [
        (w, i, (a ^ b).bit_count())
        for w, a in enumerate(windows)
        for i, b in enumerate(items)
    ]
    matches_df = join_within_hamming_radius(
        create_fingerprints_df(windows, "opening"),
        create_fingerprints_df(items, "passage"),
        radius,
    ).drop("width", "span")
    assert collect_sorted_rows(matches_df) == collect_sorted_rows(
        row for row in distances if row[2] <= radius
    )


def test_locates_verbatim_reformatted_and_edited_items(spark):
    words = random_words(84, 1)
    long_item = random_words(450, 2)
    template = random_text(24, 3)
    items = [" ".join(words), "Two words", " ".join(long_item), "la " * 14]
    items += [f"{template} {random_text(2, seed)}" for seed in range(10, 20)]
    items += [f"{random_text(13, 6)}\n{random_text(12, 7)}"]
    texts = [
        f"{random_text(7, 4)} {items[0]} {random_text(5, 5)} {items[0]}",
        ",\n".join(words).upper(),
        " ".join([*words[:40], "changed", *words[41:]]),
        "just TWO, words here",
        " ".join(["before", *long_item[200:400]]),
        "oh " + "la " * 30,
        " ".join(words[:50]),
        " ".join(reversed(words)),
        f"{template} another ending",
        "la " * 8,
        random_text(12, 7),
        random_text(13, 6),
        items[14],
    ]
    leaks_df = find_leaks(numbered(spark, texts), numbered(spark, items, "item_id"))
    assert sorted(
        leaks_df.select(
            "document.doc_id", "item_id", "first_word", "n_words", "similarity"
        ).collect()
    ) == [
        (0, 0, 7, 84, 1.0),
        (1, 0, 0, 84, 1.0),
        (2, 0, 0, 84, pytest.approx(75 / 85)),
        (3, 1, 1, 2, 1.0),
        (4, 2, 1, 200, 1.0),
        (5, 3, 1, 14, 1.0),
        (11, 14, 0, 13, 1.0),
        (12, 14, 0, 25, 1.0),
    ]


def test_recall_is_high_at_similarity_threshold(spark):
    items = [random_words(49, seed) for seed in range(400)]
    # Changing one word preserves 40 of 45 shingles, giving a Jaccard similarity of exactly 0.8.
    texts = [
        " ".join(["before", *words[:20], "changed", *words[21:], "after"])
        for words in items
    ]
    leaks = find_leaks(
        numbered(spark, texts), numbered(spark, list(map(" ".join, items)), "item_id")
    ).collect()
    assert all(
        leak.document.doc_id == leak.item_id and leak.similarity == 0.8
        for leak in leaks
    )
    assert len(leaks) >= 0.99 * len(items)


def test_handles_edge_case_long_and_duplicate_rows_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    item = random_text(20, 1)
    benchmark_df = table(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, "?!")], "item_id"
    )
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, "clean"),
        (20, "clean"),
    ]
    contaminated_rows = [
        (20, item),
        (20, item),
        (None, item),
        (21, f"{random_text(300_000, 2)} {item}"),
    ]
    assert collect_sorted_rows(
        drop_contaminated(table(spark, clean_rows + contaminated_rows), benchmark_df)
    ) == collect_sorted_rows(table(spark, clean_rows))


def test_duplicate_rows_do_not_affect_leaks_of_overlapping_items(spark):
    items = [f"{random_text(24, 3)} {random_text(2, seed)}" for seed in range(10, 20)]
    rows = [
        (doc_id, f"{random_text(5, 1)} {items[4]}") for doc_id in (1, 2, 2, 3, 3, 3)
    ]
    leaks_df = find_leaks(table(spark, rows), numbered(spark, items, "item_id"))
    assert collect_sorted_rows(
        leaks_df.select("document.doc_id", "item_id", "similarity")
    ) == [(1, 4, 1.0), (2, 4, 1.0), (3, 4, 1.0)]


def test_empty_tables(spark):
    assert (
        flag_contamination(
            table(spark, []), numbered(spark, ["a"], "item_id")
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        flag_contamination(numbered(spark, ["a"]), table(spark, [], "item_id"))
    ) == [(0, False, ())]


def test_corpus_leaks_match_substring_search(spark):
    data_dir = get_test_data_path("sf0.01")

    def load_normalized_texts(table_name):
        rows = read_table(spark, data_dir, table_name).collect()
        return {
            row[0]: " ".join(["", *re.findall(r"[^\W_]+", row.text.upper()), ""])
            for row in rows
        }

    texts = load_normalized_texts("documents")
    items = load_normalized_texts("benchmark")
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    rows = benchmark_contamination(spark, data_dir).collect()
    assert len(rows) == len(texts) and exact_matches
    assert {
        (row.doc_id, leak.item_id)
        for row in rows
        for leak in row.leaks
        if leak.similarity == 1
    } == exact_matches
    assert sum(row.contaminated for row in rows) <= 1.1 * len(exact_matches)
