"""Profile the field paths and types that occur in a set of JSON documents.

Spark's schema inference merges a field's types, which hides the schema drift this module needs to detect. Documents
are instead parsed as variants and traversed level by level. The few that cannot be handled exactly this way fall back
to a Python parser: those with a duplicate key, a number beyond 64 bits, or more than `_MAX_VARIANT_DEPTH` levels.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    regexp_replace,
    replace,
    translate,
    try_parse_json,
    when,
)

from tierhouse.functions.text import is_single_json_object

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_VARIANT_DEPTH = 5
_VARIANT_TYPES = "map('VOID', 'null', 'BIGINT', 'integer', 'DOUBLE', 'decimal')"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*)"
_VALUE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": _STRING_PATTERN,
    "decimal": rf"{_INTEGER_PATTERN}(?:(?:\.[0-9]+)?[eE][+-]?[0-9]+|\.[0-9]+)",
    "integer": _INTEGER_PATTERN,
    "boolean": "true|false",
    "null": "null",
}
_TOKEN_PATTERN = re.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _VALUE_PATTERNS.items())
    + r"|[^ \t\r\n]|\Z"
)


def profile_json_fields(
    documents: DataFrame, text_col: str, source_col: str
) -> DataFrame:
    """Return one row per `field_path` and `json_type`, with `value_count` and `first_source` (the minimum source).

    Paths use `parent.child` and `list[]` notation at any depth. Texts that are not one valid JSON object are ignored.
    """
    candidates = documents.select(
        col(text_col).alias("text"), col(source_col).alias("source")
    ).filter(r"text RLIKE '^\\s*[{]'")
    is_variant_safe = (
        _is_shallow("text")
        & ~col("text").rlike(r"[:,\[]\s*-?\d{19}")
        & is_single_json_object("text")
    )
    parsed = candidates.select(
        "*",
        explode(array(when(is_variant_safe, try_parse_json("text")))).alias("value"),
    )
    unparsed = parsed.filter("value IS NULL").select("text", "source")
    fallback_counts = unparsed.mapInArrow(
        _count_field_types, "path string, type string, source string, n long"
    )
    field_counts = _walk_variants(parsed).unionByName(fallback_counts)
    return field_counts.groupBy(
        col("path").alias("field_path"), col("type").alias("json_type")
    ).agg(F.sum("n").alias("value_count"), F.min("source").alias("first_source"))


def _is_shallow(text_col: str) -> Column:
    brackets = translate(
        regexp_replace(text_col, _STRING_PATTERN + r'|[^\[\]{}"]++', ""), "{}", "[]"
    )
    for _ in range(_MAX_VARIANT_DEPTH):
        brackets = replace(brackets, lit("[]"))
    return brackets == ""


def _walk_variants(objects: DataFrame) -> DataFrame:
    """Flatten `value` to one row per nested value. Only first children carry their ancestors, so each counts once."""
    nodes = objects.selectExpr(
        "source", "value", "string(NULL) AS path", "array() AS reported"
    )
    type_name_expr = (
        r"substring_index(substring_index(schema_of_variant(child), '<', 1), '(', 1)"
    )
    for _ in range(_MAX_VARIANT_DEPTH):
        children = objects.sparkSession.tvf.variant_explode_outer(
            col("value").outer()
        ).toDF("place", "name", "child")
        nodes = (
            nodes.lateralJoin(children)
            .selectExpr(
                "source",
                "child AS value",
                "if(name IS NULL, concat(path, '[]'), concat_ws('.', path, name)) AS path",
                f"{type_name_expr} AS type",
                "if(place > 0, array(), reported) AS reported",
            )
            .selectExpr(
                "source",
                "value",
                "path",
                "concat(reported, array(struct(path, type))) AS reported",
            )
        )
    fields = nodes.select("source", inline("reported")).filter("type IS NOT NULL")
    return fields.selectExpr(
        "path",
        f"coalesce({_VARIANT_TYPES}[type], lower(type)) AS type",
        "source",
        "1L AS n",
    )


def _count_field_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        documents = zip(batch["text"].to_pylist(), batch["source"].to_pylist())
        counts = Counter(
            (*field, source)
            for text, source in documents
            for field in _parse_field_types(text)
        )
        if counts:
            columns = [pa.array(column, pa.string()) for column in zip(*counts)]
            yield pa.record_batch(
                [*columns, list(counts.values())], names=["path", "type", "source", "n"]
            )


def _parse_field_types(text: str) -> list[tuple[str, str]]:
    """Return (path, type) for each value in an object, or [] if it is malformed. Unlike `json`, this never recurses."""
    tokens = _TOKEN_PATTERN.finditer(text)
    token = next(tokens)
    path = None
    fields = []
    stack = []
    while token.lastgroup:
        fields.append((path, token.lastgroup))
        needs_comma = token[0] not in "{["
        if not needs_comma:
            stack.append(("}" if token[0] == "{" else "]", path))
        token = next(tokens)
        while stack and token[0] == stack[-1][0]:
            stack.pop()
            token, needs_comma = next(tokens), True
        if not stack:
            return [] if token[0] else fields[1:]
        if needs_comma:
            if token[0] != ",":
                break
            token = next(tokens)
        closing_bracket, parent_path = stack[-1]
        if closing_bracket == "]":
            path = f"{parent_path}[]"
        elif token.lastgroup == "string" and next(tokens)[0] == ":":
            # A lone surrogate such as \ud800 is valid JSON but cannot be encoded as UTF-8.
            name = json.loads(token[0]).encode(errors="replace").decode()
            token = next(tokens)
            path = name if parent_path is None else f"{parent_path}.{name}"
        else:
            break
    return []
