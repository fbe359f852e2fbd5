"""Detect benchmark contamination in documents with SimHash, using only built-in Spark functions.

1. Texts are tokenized into case-insensitive alphanumeric words and then shingled. Shingles are weighted by inverse
   frequency across items, so boilerplate common to all questions contributes little.
2. A window of each item size starts at every document position that matches a benchmark shingle. Windows with too few
   matches to pass step 4 are pruned, and identical windows are deduplicated across documents before fingerprinting.
3. Fingerprints are split into four 16-bit blocks. Within Hamming distance r, some block differs in at most r // 4 bits.
   The item index enumerates up to two of those bit flips and the window side enumerates the rest, so equi-joins find
   every item within the radius.
4. Candidates are verified by the weighted Jaccard similarity of window and item, counting repeated shingles.

A verbatim item has distance 0 and is always found. An edited item with similarity 0.8 has a distance of about
7 +/- 2.5 bits, so the default radius of 15 misses a few per thousand of those. The corpus scan emits only shingles that
occur in the benchmark.
"""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tierhouse.llm.corpus import (
    hint_build_side,
    digest,
    with_document_key,
    row_as_struct,
    text_or_empty,
)
from tierhouse.operators.joins import lookup
from tierhouse.session import materialize

_BLOCKS, _BLOCK_BITS, _INDEXED_FLIPS = 4, 16, 2
# Weight of a shingle that occurs in at most one item. Integer weights keep sums independent of summation order.
_MAX_SHINGLE_WEIGHT = 60


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    radius: int = 15,
    window_words: int = 200,
    line_words: int = 13,
) -> DataFrame:
    """Return the best-matching window for each `document` (see `with_document_key`) and each `item_id` found in it.

    `benchmark` must have `item_id` and `text` columns. Each window is described by `first_word` (zero-based),
    `n_words`, `similarity` and Hamming `distance`. Ties in similarity go to the longest window, then the earliest.

    Items shorter than `shingle_words` form a single shingle. Items longer than `window_words` are split into passages
    of that size that cover the whole item. Lines with at least `line_words` words are also matched on their own,
    because a question can leak without its answer. Texts without words never match. Documents are never truncated,
    and duplicate rows count once.
    """
    passages = materialize(
        _extract_passages(benchmark, shingle_words, window_words, line_words),
        "passages",
    )
    # Safe to collect: there is at most one size per word count up to `window_words`.
    sizes = passages.select("width", "span").distinct().collect() or [
        (shingle_words, 1)
    ]
    item_shingles = _explode_shingles(
        passages.drop("item_id").dropDuplicates(["passage"]), shingle_words
    )
    weight = ceil(_MAX_SHINGLE_WEIGHT / count_distinct("passage")).alias("weight")
    weights = materialize(item_shingles.groupBy("shingle").agg(weight), "weights")
    weights = hint_build_side(weights, weights.count())
    item_shingles = item_shingles.join(weights, "shingle")

    widths = explode(lit(sorted({width for width, _ in sizes}))).alias("width")
    doc_shingles = _explode_shingles(
        with_document_key(documents).select(
            "document", _tokenize_words().alias("words"), widths
        ),
        shingle_words,
    )
    window_starts = materialize(
        _find_window_starts(
            doc_shingles.join(weights, "shingle").distinct(), sizes, similarity
        ),
        "openings",
    )
    windows = _build_windows(window_starts)

    window_simhashes = _compute_simhashes(
        windows.select("opening", "width", "span", inline("known")), "opening"
    )
    candidates = join_within_hamming_radius(
        window_simhashes,
        materialize(_compute_simhashes(item_shingles, "passage"), "prints"),
        radius,
    )
    items = item_shingles.groupBy("passage").agg(
        collect_list(struct("shingle", "weight")).alias("wanted")
    )
    verified = (
        candidates.join(windows, ["opening", "width", "span"])
        .join(items, "passage")
        .select(
            "opening", "passage", "distance", _weighted_jaccard().alias("similarity")
        )
        .filter(col("similarity") >= similarity)
        .join(
            passages.selectExpr("passage", "item_id", "size(words) AS n_words"),
            "passage",
        )
    )
    matches = window_starts.select(
        "document", "opening", col("place").alias("first_word")
    ).join(verified, "opening")
    match_columns = ["first_word", "n_words", "similarity", "distance"]
    best_match = min_by(
        struct(*match_columns),
        struct(-col("similarity"), -col("n_words"), *match_columns),
    )
    return (
        matches.groupBy("document", "item_id")
        .agg(best_match.alias("best"))
        .select("document", "item_id", "best.*")
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `leaks` (sorted by item) for every row, including duplicates and null ids."""
    leaks = find_leaks(documents, benchmark, **options)
    sorted_leaks = sort_array(
        collect_list(struct(*leaks.drop("document").columns))
    ).alias("leaks")
    joined = lookup(
        with_document_key(documents).select("document"),
        leaks.groupBy("document").agg(sorted_leaks),
        ["document"],
        "left",
    )
    contaminated = col("leaks").isNotNull().alias("contaminated")
    return joined.select(
        "document.doc_id", contaminated, coalesce("leaks", array()).alias("leaks")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a match, preserving all input columns."""
    contaminated_keys = materialize(
        find_leaks(documents, benchmark, **options).select("document").distinct(),
        "leaking",
    )
    clean = with_document_key(documents, row_as_struct()).join(
        hint_build_side(contaminated_keys, contaminated_keys.count()),
        "document",
        "left_anti",
    )
    return clean.select("row.*")


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Return the (`opening`, `passage`) pairs with equal `width` and `span` and fingerprints within `radius` bits."""
    indexed_flips = min(radius // _BLOCKS, _INDEXED_FLIPS)
    item_masks = _bit_flip_masks(indexed_flips)
    window_masks = _bit_flip_masks(radius // _BLOCKS - indexed_flips)
    index = _explode_block_variants(items, item_masks).withColumnRenamed(
        "fingerprint", "indexed"
    )
    index = hint_build_side(index, items.count() * _BLOCKS * len(item_masks))
    return (
        _explode_block_variants(windows, window_masks)
        .join(index, ["width", "span", "block", "value"])
        .selectExpr(
            "opening",
            "passage",
            "width",
            "span",
            "bit_count(fingerprint ^ indexed) AS distance",
        )
        .filter(col("distance") <= radius)
        .distinct()
    )


def _bit_flip_masks(max_flips: int) -> list[int]:
    """Return every XOR mask that flips at most `max_flips` bits of a block."""
    bit_combinations = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def _explode_block_variants(fingerprints: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Explode each `fingerprint` into one row per `block` and mask, with the XOR of the two as `value`."""
    block_exprs = [
        f"shiftright(fingerprint, {block * _BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
        for block in range(_BLOCKS)
    ]
    return (
        fingerprints.selectExpr(
            "*", f"posexplode(array({', '.join(block_exprs)})) AS (block, value)"
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, masks))})) AS mask")
        .selectExpr(*fingerprints.columns, "block", "value ^ mask AS value")
    )


def _tokenize_words() -> Column:
    """Tokenize `text` into uppercase words. Unlike lowercasing, uppercasing makes the German sharp s match SS."""
    return regexp_extract_all(upper(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _extract_passages(
    benchmark: DataFrame, shingle_words: int, window_words: int, line_words: int
) -> DataFrame:
    """Split items into passages with `words`, a `passage` digest, a shingle `width` and a shingle count (`span`)."""
    lines = benchmark.select(
        "item_id", explode(split(text_or_empty(), "\n")).alias("text")
    )
    item_tokens, line_tokens = (
        df.select("item_id", _tokenize_words().alias("words"))
        for df in (benchmark, lines)
    )
    items = (
        item_tokens.filter(size("words") > 0)
        .union(line_tokens.filter(size("words") >= line_words))
        .distinct()
    )
    starts = explode(sequence(lit(1), size("words"), lit(window_words)))
    start = greatest(least("start", size("words") - window_words + 1), lit(1))
    passages = items.withColumn("start", starts).select(
        "item_id", F.slice("words", start, window_words).alias("words")
    )
    width = least(size("words"), lit(shingle_words))
    passage_digest = digest(array_join("words", " "))
    return passages.withColumns(
        {"passage": passage_digest, "width": width, "span": size("words") - width + 1}
    )


def _explode_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode `words` into one row per position (`place`), with the hash of the `width` words there as `shingle`."""
    last_start = size("words") - col("width")
    tokens = [
        when(col("width") > offset, get("words", col("place") + offset))
        for offset in range(shingle_words)
    ]
    exploded = df.withColumn(
        "place", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    return exploded.withColumn("shingle", xxhash64(*tokens)).drop("words")


def _find_window_starts(
    hits: DataFrame, sizes: Sequence[tuple[int, int]], similarity: float
) -> DataFrame:
    """Return candidate window starts with their viable `spans`, upcoming hits (`ahead`) and their hash (`opening`).

    Shingles absent from the benchmark have the maximum weight, so a window's hit ratio is an upper bound on its
    similarity.
    """
    lookahead = (
        Window.partitionBy("document", "width")
        .orderBy("place")
        .rangeBetween(0, max(span for _, span in sizes) - 1)
    )
    relative_hits = transform(
        "ahead", lambda hit: hit.withField("place", hit.place - col("place"))
    )
    thresholds = ", ".join(
        f"struct({width} AS width, {span} AS span, {max(1, math.ceil(span * similarity - 1e-9))} AS hits)"
        for width, span in sizes
    )
    has_enough_hits = (
        "need.width = width AND get(ahead, need.hits - 1).place < place + need.span"
    )
    window_key = struct(
        xxhash64("ahead").alias("high"), xxhash64("width", "ahead").alias("low")
    )
    return (
        hits.withColumn(
            "ahead", collect_list(struct("place", "shingle", "weight")).over(lookahead)
        )
        .withColumn(
            "spans",
            expr(f"filter(array({thresholds}), need -> {has_enough_hits}).span"),
        )
        .filter(size("spans") > 0)
        .withColumn("ahead", relative_hits)
        .select(
            "document", "place", "width", "ahead", "spans", window_key.alias("opening")
        )
    )


def _build_windows(window_starts: DataFrame) -> DataFrame:
    """Return each distinct window with the benchmark shingles it contains (`known`)."""
    windows = (
        window_starts.drop("document", "place")
        .dropDuplicates(["opening"])
        .withColumn("span", explode("spans"))
    )
    window_hits = F.filter("ahead", lambda hit: hit.place < col("span"))
    return windows.select("opening", "width", "span", window_hits.alias("known"))


def _compute_simhashes(shingles: DataFrame, key: str) -> DataFrame:
    """Compute a weighted SimHash `fingerprint` for each `key`, `width` and `span`."""
    bit_exprs = (
        f"if(sum(if(getbit(shingle, {bit}) = 1, weight, -weight)) > 0, shiftleft(1L, {bit}), 0L)"
        for bit in range(_BLOCKS * _BLOCK_BITS)
    )
    return shingles.groupBy(key, "width", "span").agg(
        expr(" | ".join(bit_exprs)).alias("fingerprint")
    )


def _weighted_jaccard() -> Column:
    """Compute the weighted multiset Jaccard similarity of a window (`known`) and a passage (`wanted`)."""

    def sum_weights(shingles: Column | str) -> Column:
        return aggregate(shingles, lit(0).cast("long"), lambda acc, x: acc + x.weight)

    def count_occurrences(shingles: Column, shingle: Column) -> Column:
        return size(shingles) - size(array_remove(shingles, shingle))

    def is_in_intersection(hit: Column, index: Column) -> Column:
        preceding = F.slice(col("known.shingle"), 1, index)
        return count_occurrences(preceding, hit.shingle) < count_occurrences(
            col("wanted.shingle"), hit.shingle
        )

    intersection_weight = sum_weights(F.filter("known", is_in_intersection))
    non_benchmark_weight = (col("span") - size("known")) * _MAX_SHINGLE_WEIGHT
    return intersection_weight / (
        sum_weights("known")
        + non_benchmark_weight
        + sum_weights("wanted")
        - intersection_weight
    )
