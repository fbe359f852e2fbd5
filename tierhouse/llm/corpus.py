"""Corpus readers, plus the key and join helpers shared by the corpus operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tierhouse.session import configure_session

BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<folder>/<name>.parquet`."""
    return configure_session(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def digest(text: Column | str) -> Column:
    """Return the SHA-256 of `text` truncated to 128 bits. A 64-bit hash would collide across billions of texts."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so that Spark evaluates it only once per row.

    Spark inlines a regular column's expression into downstream filters and re-evaluates it for every exploded row.
    On a full text, either can take quadratic time. Generator output is not subject to either behavior.
    """
    return explode(array(value))


def with_document_key(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select a `document` key, `text` and `extra_columns`. Rows share a key only if both id and text are equal.

    The key is a struct containing `doc_id`. It is never null, so it is a safe join key even with null or duplicate ids.
    """
    key = struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))
    return documents.select(
        evaluate_once(key).alias("document"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def row_as_struct() -> Column:
    """Pack all columns into a `row` struct so they pass through an operator without column name collisions."""
    return struct("*").alias("row")


def hint_build_side(df: DataFrame, row_count: int) -> DataFrame:
    """Hint that `df`, which should have only a few fixed-width columns, is the build side of a join.

    Broadcast up to `BROADCAST_ROWS` rows. Above that, use a shuffle hash join to avoid sorting the other side.
    """
    return df.hint("broadcast" if row_count <= BROADCAST_ROWS else "shuffle_hash")
