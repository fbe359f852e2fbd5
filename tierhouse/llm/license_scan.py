"""Detect licenses by the digest of their canonical text, using only built-in Spark functions.

Canonicalization follows the SPDX matching guidelines: case, punctuation, whitespace, comment markers, copyright lines
and spelling variants are ignored, but any other change in wording prevents a match. A match must cover a whole
document, paragraph or line, as notices usually do. The corpus scan emits only the matches.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    unhex,
)

from tierhouse.llm.corpus import (
    hint_build_side,
    digest,
    with_document_key,
    text_or_empty,
)
from tierhouse.llm.license_catalogue import (
    LONG_TEXT_DIGESTS,
    SPELLING_VARIANTS,
    license_texts,
)
from tierhouse.operators.joins import lookup
from tierhouse.session import materialize

_COPYRIGHT_LINE_PATTERN = r"(?md)^[^\p{L}\p{N}\n©(]*+(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)[ \t]*+(?:\d{4}|copyright)).*"
_ALL_RIGHTS_RESERVED = "allrightsreserved"


def compute_license_digests(licenses: DataFrame) -> DataFrame:
    """Build a catalogue for `scan_licenses`: each `license` with the `digest` of its canonical `text`, if non-empty."""
    digests = licenses.select(
        "license", _compute_digest(_canonicalize_lines()).alias("digest")
    )
    return digests.filter(col("digest") != digest(lit("")))


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Load the built-in catalogue of common license texts, file headers and one-line notices."""
    texts = spark.sql(
        "SELECT license, text FROM (SELECT inline(from_json(:texts, 'array<struct<license string, text string>>')))",
        {
            "texts": json.dumps(
                [{"license": name, "text": text} for name, text in license_texts()]
            )
        },
    )
    precomputed_digests = create_map(
        *(lit(value) for entry in LONG_TEXT_DIGESTS.items() for value in entry)
    )
    return compute_license_digests(texts).union(
        spark.tvf.explode(precomputed_digests).select("key", unhex("value"))
    )


def scan_licenses(documents: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, its sorted matching `licenses`, and the `license` and `scope` of the widest match.

    `scope` is `document`, `paragraph` or `line`, and ties are broken by license name. Rows without a match, including
    null, empty and wordless texts, get an empty list and a null `license` and `scope`. Texts are never truncated, and
    duplicate rows and null ids are preserved. The catalogue is deduplicated, and its rows with nulls are ignored.
    """
    license_digests = materialize(
        catalogue.select("digest", "license").dropna().distinct(), "licenses"
    )
    canonical = with_document_key(documents).select(
        "document", btrim(_canonicalize_lines(), lit("\n")).alias("lines")
    )
    scopes = {
        "document": array("lines"),
        "paragraph": split("lines", "\n\n+"),
        "line": split("lines", "\n"),
    }
    scope_structs = [
        struct(
            lit(level).alias("level"), lit(scope).alias("scope"), units.alias("units")
        )
        for level, (scope, units) in enumerate(scopes.items())
    ]
    # Skip redundant units: a sole paragraph or line counts as the document, and a single-line paragraph as a line.
    units = (
        canonical.select("document", inline(array(*scope_structs)))
        .filter("scope = 'document' OR size(units) > 1")
        .select("document", "level", "scope", explode("units").alias("unit"))
        .filter((col("scope") != "paragraph") | col("unit").contains("\n"))
    )
    matches = units.withColumn("digest", _compute_digest(col("unit"))).join(
        hint_build_side(license_digests, license_digests.count()), "digest"
    )
    matches_by_document = matches.groupBy("document").agg(
        sort_array(collect_set("license")).alias("licenses"),
        F.min(struct("level", "license", "scope")).alias("widest"),
    )
    joined = lookup(
        with_document_key(documents).select("document"),
        matches_by_document,
        ["document"],
        "left",
    )
    licenses = coalesce("licenses", array()).alias("licenses")
    return joined.select("document.doc_id", licenses, "widest.license", "widest.scope")


def _canonicalize_lines() -> Column:
    """Canonicalize `text`, keeping only letters, digits and line feeds."""
    text = regexp_replace(lower(text_or_empty()), _COPYRIGHT_LINE_PATTERN, "")
    text = regexp_replace(text, r"[^\p{L} \p{N}\n&]+", " ")
    text = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), SPELLING_VARIANTS.items(), text
    )
    return replace(text, lit(" "))


def _compute_digest(lines: Column) -> Column:
    """Hash canonical lines. Unless it stands alone, "All rights reserved" is dropped as part of the copyright line."""
    return digest(
        regexp_replace(
            replace(lines, lit("\n")),
            f"{_ALL_RIGHTS_RESERVED}(?:(?<=.{_ALL_RIGHTS_RESERVED})|(?!$))",
            "",
        )
    )
