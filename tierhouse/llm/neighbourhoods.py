"""Split the neighbourhoods of a similarity join into bounded-size tiles, skipping pairs that are guaranteed to match.

Two sets have a Jaccard similarity of at least t if their symmetric difference is at most (1 - t) / (1 + t) of the sum
of their sizes. By the triangle inequality, texts that each differ from a common core by at most that fraction of their
own size all match each other. They form a clique, whose links can be counted without pairwise comparisons. The core of
a large neighbourhood is the set of shingles found in the majority of the texts in one slice. A poor core yields a
smaller clique and leaves more pairs to search, but never loses a link.

Input texts are represented by the profiles from `build_shingle_profiles`.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tierhouse.llm.arrays import segment_sums, to_utf8_buffer
from tierhouse.llm.corpus import hint_build_side
from tierhouse.operators.joins import lookup
from tierhouse.session import materialize, shuffle_partitions

_SLICE_BYTES = 4 * 2**20
_SLICE_TEXTS = 2048
_LEAST_SLICE_TEXTS = 64
_HASH_BYTES = np.uint64().itemsize
# With fewer slices, probing prunes too few tiles to justify its overhead.
_MIN_PROBED_SLICES = 8


def find_cliques(profiles: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each clique member's `doc_id`, `clique` (the minimum member id) and number of `links` to other members.

    A text is compared only with the core of its largest neighbourhood, so it belongs to at most one clique.
    """
    memberships = _explode_leaders(profiles)
    slice_counts = _loads(memberships, "leader").select(
        "leader", "texts", _slice_count(profiles, "texts", "bytes").alias("slices")
    )
    large_neighbourhoods = materialize(
        slice_counts.filter("slices > 1"), "large-neighbourhoods"
    )
    by_doc = memberships.join(
        hint_build_side(large_neighbourhoods, large_neighbourhoods.count()), "leader"
    ).groupBy("doc_id")
    largest_per_doc = materialize(
        by_doc.agg(F.max(struct("texts", "leader", "slices")).alias("home")), "homes"
    )
    sliced_profiles = (
        profiles.join(
            hint_build_side(largest_per_doc, largest_per_doc.count()), "doc_id"
        )
        .select(
            "doc_id", "copies", "n_shingles", "shared", "home.leader", "home.slices"
        )
        .withColumn("slice", _assign_slice("slices"))
    )

    def select_members(texts: pa.Table, cores: pa.Table) -> pa.Table:
        return _filter_near_core(texts, cores, similarity).select(
            ["doc_id", "leader", "copies"]
        )

    cores = (
        sliced_profiles.filter("slice = 0")
        .groupBy("leader")
        .applyInArrow(_compute_core, "leader long, slices long, core binary")
    )
    cores_by_slice = cores.withColumn(
        "slice", expr("explode(sequence(0L, slices - 1))")
    ).groupBy("leader", "slice")
    cogrouped = sliced_profiles.groupBy("leader", "slice").cogroup(cores_by_slice)
    members = materialize(
        cogrouped.applyInArrow(select_members, "doc_id long, leader long, copies long"),
        "near-core",
    )
    clique_totals = members.groupBy("leader").agg(
        F.min("doc_id").alias("clique"), F.sum("copies").alias("documents")
    )
    return lookup(members, clique_totals, ["leader"]).selectExpr(
        "doc_id", "clique", "documents - copies AS links"
    )


def assign_tiles(profiles: DataFrame, probe: bool = False) -> DataFrame:
    """Assign texts to tiles, returning one row per text and tile.

    A tile is keyed by a neighbourhood's `leader` and a `low` and `high` slice, one of which is the text's own `slice`.

    `profiles` must also have a nullable `clique` column. A large neighbourhood's main clique occupies its first slices,
    which are paired only with the later slices. Every other pair of texts in a neighbourhood is compared in one tile.

    With `probe`, return only a linear-size subset of the tiles of the largest neighbourhoods: each later slice is
    paired with itself and with slice 0.
    """
    memberships = _explode_leaders(profiles)
    main_clique = F.max(
        when(col("clique").isNotNull(), struct("texts", "bytes", "clique"))
    ).alias("main")
    by_leader = _loads(memberships, "leader", "clique").groupBy("leader")
    leader_stats = by_leader.agg(
        F.sum("texts").alias("texts"), F.sum("bytes").alias("bytes"), main_clique
    )
    main_texts = "coalesce(main.texts, 0)"
    main_bytes = "coalesce(main.bytes, 0)"
    slice_counts = leader_stats.filter(
        _slice_count(profiles, "texts", "bytes") > 1
    ).select(
        "leader",
        col("main.clique").alias("main"),
        _slice_count(profiles, main_texts, main_bytes).alias("inner"),
        _slice_count(profiles, f"texts - {main_texts}", f"bytes - {main_bytes}").alias(
            "outer"
        ),
    )
    large_neighbourhoods = materialize(slice_counts, "cuts")
    in_main_clique = col("clique") == col("main")
    paired_slices = sequence(
        when(in_main_clique, col("inner")).otherwise(0), col("inner") + col("outer") - 1
    )
    if probe:
        large_neighbourhoods = large_neighbourhoods.filter(
            col("outer") >= _MIN_PROBED_SLICES
        )
        paired_slices = when(col("slice") == 0, paired_slices).when(
            col("slice") >= col("inner"), array(lit(0), "slice")
        )
    return (
        memberships.join(
            hint_build_side(large_neighbourhoods, large_neighbourhoods.count()),
            "leader",
            "inner" if probe else "left",
        )
        .fillna({"inner": 0, "outer": 1})
        .filter(col("outer") > 0)
        .withColumn(
            "slice",
            when(in_main_clique, _assign_slice("inner")).otherwise(
                col("inner") + _assign_slice("outer")
            ),
        )
        .withColumn("other", explode(paired_slices))
        .selectExpr(
            *memberships.columns,
            "slice",
            "least(slice, other) AS low",
            "greatest(slice, other) AS high",
        )
    )


def sort_for_search(tile: pa.Table, similarity: Fraction) -> pa.Table:
    """Sort a tile's texts by `slice` and, for large tiles, then by distance from the tile's core.

    The overlap required for a match grows with that distance.
    """
    if len(tile) < _LEAST_SLICE_TEXTS:
        return tile.sort_by("slice")
    return tile.take(
        np.lexsort(
            (
                _excess_core_distance(tile, _majority_hashes(tile), similarity),
                tile["slice"].to_numpy(),
            )
        )
    )


def _explode_leaders(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("leader", explode("leaders"))


def _loads(memberships: DataFrame, *keys: str) -> DataFrame:
    return memberships.groupBy(*keys).agg(
        count("*").alias("texts"), F.sum(length("shared")).alias("bytes")
    )


def _slice_count(profiles: DataFrame, texts: str, bytes_expr: str) -> Column:
    """Return the number of slices needed for each slice to fit in a task.

    Given enough texts, the count is raised for parallelism until there is about one tile per shuffle partition.
    """
    slices_for_size = greatest(
        expr(texts) / _SLICE_TEXTS, expr(bytes_expr) / _SLICE_BYTES
    )
    slices_for_parallelism = least(
        expr(texts) / _LEAST_SLICE_TEXTS,
        lit(math.isqrt(2 * shuffle_partitions(profiles.sparkSession))),
    )
    return ceil(greatest(slices_for_size, slices_for_parallelism))


def _assign_slice(slice_count_col: str) -> Column:
    return pmod(xxhash64("doc_id", "leader"), slice_count_col)


def _unpack_shared_hashes(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffer(texts["shared"].combine_chunks())
    return data.view(np.uint64), offsets // _HASH_BYTES


def _majority_hashes(texts: pa.Table) -> np.ndarray:
    hashes, counts = np.unique(_unpack_shared_hashes(texts)[0], return_counts=True)
    return hashes[2 * counts > len(texts)]


def _compute_core(texts: pa.Table) -> pa.Table:
    core = pa.array([_majority_hashes(texts).tobytes()], pa.binary())
    return texts.select(["leader", "slices"])[:1].append_column("core", core)


def _filter_near_core(
    texts: pa.Table, cores: pa.Table, similarity: Fraction
) -> pa.Table:
    if not len(texts) or not len(cores):
        return texts[:0]
    return texts.filter(
        _excess_core_distance(
            texts, np.frombuffer(cores["core"][0].as_py(), np.uint64), similarity
        )
        <= 0
    )


def _excess_core_distance(
    texts: pa.Table, core: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Return how far each text's distance from `core` exceeds the limit for clique membership, scaled to an integer."""
    sizes, (hashes, offsets) = texts["n_shingles"].to_numpy(), _unpack_shared_hashes(
        texts
    )
    distances = sizes + len(core) - 2 * segment_sums(np.isin(hashes, core), offsets)
    numerator, denominator = similarity.as_integer_ratio()
    return distances * (denominator + numerator) - sizes * (denominator - numerator)
