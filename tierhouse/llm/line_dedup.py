"""Remove boilerplate lines that occur in many documents, such as menus, footers and notices.

Lines are shuffled as digests and positions. Counts are partially aggregated to avoid skew from frequent lines, and each
text is shuffled at most once, to join it with the line positions to drop.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from tierhouse.llm.corpus import (
    hint_build_side,
    digest,
    with_document_key,
    evaluate_once,
    row_as_struct,
)
from tierhouse.operators.joins import lookup
from tierhouse.session import materialize

ASCII_WHITESPACE = " \t\n\v\f\r"


def drop_frequent_lines(
    documents: DataFrame, *, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Return each row's `doc_id`, filtered `text`, original `n_lines`, `n_dropped` and input columns as a `row` struct.

    Lines are split on line feeds and normalized for comparison by trimming `ASCII_WHITESPACE` and lowercasing A-Z. If
    a normalized line has at least `min_length` code points and occurs in at least `min_documents` documents, all its
    occurrences are removed. A null or empty text counts as one empty line. Rows with the same id (including null) and
    text count as one document, but are all preserved in the output. Processing time is linear in text length.
    """
    lines = with_document_key(documents).select(
        "document", posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = lines.withColumn("line", btrim("line", lit(ASCII_WHITESPACE))).filter(
        length("line") >= min_length
    )
    hashed = materialize(
        stripped.select(
            "document", "position", digest(_lower_ascii("line")).alias("key")
        ),
        "lines",
    )

    doc_frequencies = hashed.groupBy("key").agg(
        count_distinct("document").alias("documents")
    )
    frequent_keys = materialize(
        doc_frequencies.filter(col("documents") >= min_documents).select("key"),
        "frequent-lines",
    )
    lines_to_drop = hashed.join(
        hint_build_side(frequent_keys, frequent_keys.count()), "key", "left_semi"
    )
    dropped_positions = lines_to_drop.groupBy("document").agg(
        collect_set("position").alias("dropped")
    )

    joined = lookup(
        with_document_key(documents, row_as_struct()).drop("text"),
        dropped_positions.hint("shuffle_hash"),
        ["document"],
        "left",
    )
    with_lines = joined.select(
        "row",
        split(coalesce("row.text", lit("")), "\n").alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return with_lines.select(
        "row.doc_id",
        evaluate_once(
            array_join(
                transform(retained_positions, lambda position: get("lines", position)),
                "\n",
            )
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
        "row",
    )


def _lower_ascii(column: str) -> Column:
    """Lowercase A-Z only. `lower` is much faster but also changes non-ASCII letters, so it is only used on ASCII text."""
    is_ascii = length(column) == octet_length(column)
    return when(is_ascii, lower(column)).otherwise(
        translate(column, string.ascii_uppercase, string.ascii_lowercase)
    )
