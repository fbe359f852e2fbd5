"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_matches_sql
from tierhouse.definitions import load_sql_definition

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  Leading and trailing  ",
    "It's <|endoftext|> <s> they'll\tgo\r\n",
    "Ünï é́ ß İ 漢字かな \U0001f600\U0001f9ec   \x00\x1c",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row document key line lines position dropped size group shard slot score label spans kind page block copy rank "
    "digest words width place node root copies scope license n_tokens piece_ids component_id contaminated"
).split()


def table(
    spark: SparkSession, rows: Sequence[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from (id, text) pairs, adding columns that collide with the operators' internal names."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return add_conflicting_columns(
        spark.createDataFrame(pa.table({id_col: ids, "text": texts})).repartition(3)
    )


def numbered(
    spark: SparkSession, texts: Sequence[str | None], id_col: str = "doc_id"
) -> DataFrame:
    return table(spark, list(enumerate(texts)), id_col)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def random_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def random_text(num_words: int, seed: int) -> str:
    return " ".join(random_words(num_words, seed))


def assert_matches_definition(
    result_df: DataFrame, data_dir: str, query_name: str
) -> None:
    assert_matches_sql(result_df, data_dir, load_sql_definition(query_name))
