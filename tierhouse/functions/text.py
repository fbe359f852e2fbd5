"""Column expressions for normalizing, masking and validating text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get_json_object,
    least,
    length,
    lit,
    md5,
    substring,
    trim,
    upper,
    when,
)


def normalize_text(text: Column | str) -> Column:
    """Upper-case `text` and trim leading and trailing spaces (U+0020 only)."""
    return upper(trim(text))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalize_text_or_null(text: Column | str) -> Column:
    """Apply `normalize_text`, returning null for blank text."""
    return when(trim(text) != "", normalize_text(text))


def mask_text(
    text: Column | str, prefix_length: int = 3, marker: str = "***", min_hidden: int = 0
) -> Column:
    """Keep the first `prefix_length` code points of `text` and append `marker`. Null input returns null.

    By default, short values remain fully visible. Set `min_hidden` to mask at least that many code points of
    every value.
    """
    visible_length = (
        least(lit(prefix_length), length(text) - min_hidden)
        if min_hidden
        else prefix_length
    )
    return concat(substring(text, 1, visible_length), lit(marker))


def is_single_json_object(text: str) -> Column:
    """Check that a column contains exactly one JSON object with no trailing content.

    Spark's parsers stop at the first value, so the text is wrapped in a JSON array with its own MD5 digest appended
    as a sentinel. The text cannot feasibly contain its own digest, so the sentinel is the array's second element
    only if the text parses as exactly one element.
    """
    json_array = concat(lit("["), text, lit(',"'), md5(text), lit('"]'))
    return col(text).rlike(r"^\s*\{") & get_json_object(json_array, "$[1]").eqNullSafe(
        md5(text)
    )
