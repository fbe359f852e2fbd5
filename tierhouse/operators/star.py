"""Building blocks of a star schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, explode, explode_outer

from tierhouse.functions.hashing import row_hash
from tierhouse.operators.dedupe import keep_latest


def flatten(df: DataFrame, array_column: str, keep_empty: bool = False) -> DataFrame:
    """Explode an array of structs into one row per element, with the struct fields as columns.

    A null element yields null fields. A null or empty array yields no rows, or one row of null fields if `keep_empty`.
    """
    other_columns = [column for column in df.columns if column != array_column]
    elements = explode_outer(array_column) if keep_empty else explode(array_column)
    return df.select(*other_columns, elements.alias("_element")).select(
        *other_columns, "_element.*"
    )


def composite_key(*columns: str) -> Column:
    """Concatenate `columns` with `-` into a human-readable key, skipping nulls."""
    return concat_ws("-", *columns)


def build_dimension(
    records: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hashed: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate to the latest row per key by `order_by`, and add a `row_hash` of the `hashed` columns, if any."""
    latest = keep_latest(records, keys, order_by)
    return latest.withColumn("row_hash", row_hash(*hashed)) if hashed else latest
