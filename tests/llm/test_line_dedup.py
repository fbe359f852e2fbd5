from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_definition,
    numbered,
    table,
)
from tests.support import collect_sorted_rows, get_test_data_path
from tierhouse.llm import corpus
from tierhouse.llm.line_dedup import drop_frequent_lines
from tierhouse.llm.queries import deduplicated_lines


def run_line_dedup(documents_df, **options):
    return collect_sorted_rows(drop_frequent_lines(documents_df, **options).drop("row"))


def test_line_matching_ignores_surrounding_whitespace_and_ascii_case(spark):
    texts = [
        "Menu\n\nÉté\nown\nmenu",
        " \tMENU\v\r\n\nété",
        "menu\f\n\nÉTé\n menu",
        "twice\ntwice\ntwice",
        "menu",
    ]
    assert run_line_dedup(numbered(spark, texts), min_documents=3) == [
        (0, "\nÉté\nown", 5, 2),
        (1, "\nété", 3, 1),
        (2, "\nÉTé\n menu", 4, 1),
        (3, "twice\ntwice\ntwice", 3, 0),
        (4, "", 1, 1),
    ]


def test_keeps_lines_shorter_than_min_length(spark):
    assert run_line_dedup(
        numbered(spark, ["éé\nabc"] * 2), min_documents=2, min_length=3
    ) == [(0, "éé", 2, 1), (1, "éé", 2, 1)]


def test_duplicate_rows_count_once_and_null_id_rows_stay_separate(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (None, "b\nc"), (None, "d\nb")]
    expected = [(1, "a", 2, 1), (1, "a", 2, 1), (None, "c", 2, 1), (None, "d", 2, 1)]
    assert run_line_dedup(table(spark, rows), min_documents=2) == expected


def test_edge_case_rows_pass_through_with_all_columns(spark):
    documents_df = numbered(spark, EDGE_CASE_TEXTS)
    expected = [
        (doc_id, text or "", (text or "").count("\n") + 1, 0)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert run_line_dedup(documents_df) == expected
    assert collect_sorted_rows(
        drop_frequent_lines(documents_df).select("row.*")
    ) == collect_sorted_rows(documents_df)
    assert run_line_dedup(table(spark, [])) == []


def test_long_texts_with_frequent_lines_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 10)
    all_lines, even_lines, odd_lines = (
        "\n".join(map(str, range(start, 300_000, step)))
        for start, step in [(0, 1), (0, 2), (1, 2)]
    )
    assert run_line_dedup(
        numbered(spark, [all_lines, even_lines]), min_documents=2
    ) == [
        (0, odd_lines, 300_000, 150_000),
        (1, "", 150_000, 150_000),
    ]


def test_corpus_result_matches_sql_definition(spark):
    data_dir = get_test_data_path("sf0.01")
    assert_matches_definition(
        deduplicated_lines(spark, data_dir), data_dir, "deduplicated_lines"
    )
