import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import collect_sorted_rows, get_test_data_path
from tierhouse.llm.corpus import read_table, get_tokenizer_path
from tierhouse.llm.pieces import PieceModel, decode
from tierhouse.llm.queries import PIECE_MODEL_FILE
from tierhouse.session import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline_stages(spark, documents_df, data_dir):
    results = [documents_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    return results


def test_every_stage_takes_effect_and_pieces_decode_to_remaining_texts(spark):
    data_dir = get_test_data_path("sf0.01")
    *stage_dfs, pieces_df = run_pipeline_stages(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    raw, filtered, cleaned, deduplicated, decontaminated = (
        {row.doc_id: row.text for row in df.collect()} for df in stage_dfs
    )

    labels = read_table(spark, data_dir, "labels").collect()
    assert filtered.items() < raw.items()
    assert sum(
        (label.doc_id in filtered) == label.quality for label in labels
    ) > 0.97 * len(labels)
    assert cleaned != filtered and all(
        set(text.split("\n")) <= set(filtered[doc_id].split("\n"))
        for doc_id, text in cleaned.items()
    )
    assert deduplicated.items() < cleaned.items() and len(
        set(deduplicated.values())
    ) == len(deduplicated)
    benchmark_items = [
        item.text for item in read_table(spark, data_dir, "benchmark").collect()
    ]
    assert decontaminated.items() < deduplicated.items() and not any(
        item in text for text in decontaminated.values() for item in benchmark_items
    )
    assert len(decontaminated) > 0.9 * len(deduplicated)

    model = PieceModel(get_tokenizer_path(PIECE_MODEL_FILE))
    assert (
        dict(pieces_df.select("doc_id", decode("piece_ids", model)).collect())
        == decontaminated
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(pieces_df)


def test_cli_writes_tokenized_output(spark, tmp_path):
    output_path = str(tmp_path / "pieces")
    corpus_pipeline.main(
        ["--tables", get_test_data_path("sf0.001"), "--output", output_path]
    )
    rows = spark.read.parquet(output_path).collect()
    assert rows and all(row.lossless and row.piece_ids for row in rows)


def test_line_dedup_updates_n_chars_and_drops_documents_left_blank(spark):
    rows = [(n, f"menu\né{n}", "en", None, 7) for n in range(9)]
    rows += [(9, "menu\n ", "en", "s", 6), (10, None, None, None, None)]
    cleaned_df = corpus_pipeline.remove_frequent_lines(
        spark, spark.createDataFrame(rows, DOCUMENT_SCHEMA), ""
    )
    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(
        [(n, f"é{n}", "en", None, 2) for n in range(9)] + rows[-1:]
    )


def test_line_dedup_scales_linearly_with_line_count(spark):
    unique_lines = "\n".join(map(str, range(500_000)))
    rows = [
        (n, f"menu\n{unique_lines}" if n == 0 else "menu", None, None, None)
        for n in range(10)
    ]
    cleaned_df = corpus_pipeline.remove_frequent_lines(
        spark, spark.createDataFrame(rows, DOCUMENT_SCHEMA), ""
    )
    assert [row.text for row in cleaned_df.collect()] == [unique_lines]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_or_drops_edge_case_rows(spark, name, stage):
    rows = [
        (*row, None, None, None)
        for row in [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "x " * 10**6)]
    ]
    documents_df = add_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    result_df = stage(spark, documents_df, get_test_data_path("sf0.001"))
    assert result_df.dtypes == documents_df.dtypes
    input_rows = set(collect_sorted_rows(documents_df))
    output_rows = set(collect_sorted_rows(result_df))
    assert (
        output_rows <= input_rows
        if name == "quality_classifier"
        else output_rows == input_rows
    )


def test_empty_corpus_produces_empty_output(spark):
    results = run_pipeline_stages(
        spark, spark.createDataFrame([], DOCUMENT_SCHEMA), get_test_data_path("sf0.001")
    )
    assert all(df.isEmpty() for df in results)
