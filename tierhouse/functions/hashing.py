"""Hash keys for business entities and hash diffs for change detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lower,
    md5,
    sha2,
    struct,
    to_json,
    typeof,
    unhex,
    when,
)

from tierhouse.functions.text import normalize_text, or_empty

# Delimits the fields of a hash input, so that ("12", "3") and ("1", "23") hash differently.
SEPARATOR = "||"


def business_key(column: str) -> Column:
    """Normalize a business key to the same string representation across sources.

    Text is trimmed and upper-cased. Whole numbers stored as floats or decimals are formatted as integers, because
    `101.0` from a JSON export must match `101` from a CSV export. The type check is constant-folded during planning.
    """
    text = col(column).cast("string")
    number = text.try_cast("decimal(38,9)")
    is_whole_float = typeof(column).rlike("^(float|double|decimal)") & (number % 1 == 0)
    return when(is_whole_float, number.cast("decimal(29,0)").cast("string")).otherwise(
        normalize_text(text)
    )


def hash_key(*columns: str) -> Column:
    """Return the SHA-256 hash of a normalized business key.

    A null single-column key hashes to null. Null parts of a composite key are treated as empty strings.
    """
    if len(columns) == 1:
        return sha2(business_key(columns[0]), 256)
    return sha2(
        concat_ws(SEPARATOR, *(or_empty(business_key(column)) for column in columns)),
        256,
    )


def hash_to_bytes(column: str) -> Column:
    """Convert a hex hash key to binary. The hex form is twice the size, and shuffle compression does not shrink it."""
    return unhex(column).alias(column)


def hash_to_hex(column: str) -> Column:
    """Convert a binary hash key back to lower-case hex. This is the inverse of `hash_to_bytes`."""
    return lower(F.hex(column)).alias(column)


def row_hash(*columns: str) -> Column:
    """Return the MD5 hash of descriptive columns, for change detection in dimension merges.

    The hash is sensitive to case and whitespace. Nulls are treated as empty strings.
    """
    return md5(
        concat_ws(
            SEPARATOR, *(or_empty(col(column).cast("string")) for column in columns)
        )
    )


def hash_diff(*columns: str, null_guard: bool = False) -> Column:
    """Return the SHA-256 hash diff of satellite attributes, ignoring case and leading or trailing spaces.

    Nulls are skipped, so (null, "X") collides with ("X", null). Set `null_guard` to replace nulls with empty
    strings instead, which preserves column positions.
    """
    parts = [normalize_text(col(column).cast("string")) for column in columns]
    return sha2(
        concat_ws(SEPARATOR, *(map(or_empty, parts) if null_guard else parts)), 256
    )


def exact_hash_diff(*columns: str) -> Column:
    """Return the SHA-256 hash of descriptive columns without normalization. Nulls and empty strings hash differently."""
    return sha2(to_json(struct(*columns)), 256)
