"""From raw documents to training pieces: filter, clean, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the `documents`,
`labels` and `benchmark` tables. All stages except the last preserve the input columns, regardless of their names. Every
stage processes texts without truncation, treats null text as empty, and returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tierhouse.llm.corpus import read_table, get_tokenizer_path
from tierhouse.llm.decontamination import drop_contaminated
from tierhouse.llm.jaccard_join import drop_near_duplicates
from tierhouse.llm.line_dedup import drop_frequent_lines
from tierhouse.llm.pieces import PieceModel, encode
from tierhouse.llm.quality import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    is_held_out,
    quality_score,
)
from tierhouse.llm.queries import PIECE_MODEL_FILE
from tierhouse.session import materialize, session_builder, configure_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows by text quality, using a classifier trained on the labelled documents in `sf_dir`."""
    train_labels_df = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = fit_quality_model(read_table(spark, sf_dir, "documents"), train_labels_df)
    return docs.filter(quality_score(model) >= QUALITY_THRESHOLD)


def remove_frequent_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in at least ten documents and update `n_chars`.

    Documents left blank by the removal are dropped. Documents with no lines removed pass through unchanged, and
    duplicate rows are preserved.
    """
    configure_session(spark)
    cleaned_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = col("n_dropped") == 0
    filtered_df = drop_frequent_lines(docs).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    return filtered_df.select(
        when(is_unchanged, col("row")).otherwise(cleaned_row).alias("row")
    ).select("row.*")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Rows with a null ID are always kept."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with BPE dropout, returning `doc_id`, `piece_ids` and a `lossless` round-trip flag."""
    configure_session(spark)
    return encode(docs, PieceModel(get_tokenizer_path(PIECE_MODEL_FILE)))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_frequent_lines),
    ("jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline with the command-line arguments in `argv`, which defaults to `sys.argv[1:]`."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder of tables, each named <table>.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the pieces as Parquet"
    )
    args = parser.parse_args(argv)
    run(session_builder().getOrCreate(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
