"""Exact Jaccard similarity self-join of documents on word shingles, using T-occurrence search.

1. Identical texts are deduplicated to a single representative.
2. Corpus-wide shingle counts reduce each text to its shared shingles and assign it to a few neighbourhoods (blocks,
   each identified by a leader) that contain all its candidate matches. Blocking uses rare shingles, so ubiquitous
   boilerplate generates no candidates. Large groups of texts that differ only in their unique shingles, such as
   templated pages, are collapsed to one representative.
3. Each neighbourhood builds an inverted index, and DivideSkip finds the texts that meet the overlap threshold. Large
   neighbourhoods are split into slices, and each pair of slices (a tile) is searched by its own task. Texts close
   enough to the neighbourhood's core to be guaranteed to match each other are only compared with the remaining texts.
4. Tasks emit link counts and a spanning forest instead of pairs, and the forests are merged into connected components.

When only components are needed, texts that are already transitively connected need not be compared. A probe pass over
a few tiles then connects most of a very large cluster, however heavily its copies are edited, and only the remainder is
compared with all texts. Shingles are compared by 64-bit hash.
"""

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    every,
    length,
    lit,
    map_from_entries,
    min_by,
    octet_length,
    pmod,
    size,
    struct,
    try_element_at,
    xxhash64,
)

from tierhouse.llm.corpus import hint_build_side, digest, row_as_struct, text_or_empty
from tierhouse.llm.neighbourhoods import find_cliques, sort_for_search, assign_tiles
from tierhouse.llm.occurrence_search import ShingleIndex
from tierhouse.llm.shingle_census import repartition_by_index, build_shingle_profiles
from tierhouse.operators.joins import lookup
from tierhouse.operators.matching import connected_components
from tierhouse.session import materialize, shuffle_partitions

_PAGE_BYTES, _PAGE_TEXTS = 4 * 2**20, 4096
_MOST_SMALL_PAGES, _MOST_PAGE_GROWTH = 2**15, 8
_MIN_EQUIVALENCE_GROUP_SIZE = 16


def cluster_near_duplicates(
    documents: DataFrame,
    *,
    words: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Return `n_shingles`, `component_id` and, if `count_links` is set, `n_links` for each `doc_id`.

    Two documents are linked if the Jaccard similarity of their shingle sets (see `compute_shingle_sets`) is at least
    `similarity`. `component_id` is the minimum id in the connected component. Texts are never truncated, and null or
    blank texts have no links. Rows with a null id are ignored. Rows that share an id count as one document, using
    the text with the smallest digest.
    """
    if words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "words must be at least 1, and similarity above 0 and at most 1."
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    rows = documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).filter("doc_id IS NOT NULL")
    content = struct(
        digest("text").alias("digest"), octet_length("text").alias("bytes")
    ).alias("content")
    by_id = (
        rows.select("doc_id", content)
        .groupBy("doc_id")
        .agg(F.min("content").alias("content"))
    )
    doc_digests = materialize(by_id.select("doc_id", "content.*"), "members")
    by_text = doc_digests.groupBy("digest", "bytes").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    representatives = materialize(by_text, "originals")

    profiles = materialize(
        build_shingle_profiles(
            *_partition_into_pages(rows, representatives), words, threshold
        ),
        "profiles",
    )
    equivalence_groups = materialize(
        _group_equivalent_profiles(profiles, threshold), "crowds"
    )
    texts = profiles.join(
        hint_build_side(equivalence_groups, equivalence_groups.count()),
        "doc_id",
        "left",
    )
    texts = texts.withColumn("node", coalesce("node", "doc_id"))
    nodes = (
        texts.filter("node = doc_id")
        .withColumn("copies", coalesce("crowd", "copies"))
        .select(profiles.columns)
    )
    forests = materialize(
        _find_spanning_forests(nodes, threshold, count_links), "forests"
    )

    components = _merge_forests(forests).withColumnRenamed("doc_id", "node")
    clusters = lookup(
        representatives.drop("copies").join(texts, "doc_id"),
        components,
        ["node"],
        "left",
    ).selectExpr(
        "digest",
        "n_shingles",
        "coalesce(root, if(is_close, node, doc_id)) AS root",
        "coalesce(links, 0) + if(is_close, crowd, copies) - 1 AS links",
    )
    return lookup(doc_digests, clusters, ["digest"]).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles > 0, root, doc_id) AS component_id",
        *(["if(n_shingles > 0, links, 0) AS n_links"] if count_links else []),
    )


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep one row, with the minimum id, per `cluster_near_duplicates` component, plus all rows with a null id."""
    clusters = cluster_near_duplicates(documents, count_links=False, **options)
    near_duplicates = clusters.filter("doc_id <> component_id").select(
        "doc_id", lit(False).alias("stays")
    )
    duplicate_ids = (
        documents.groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id", lit(True).alias("stays"))
    )
    flagged_ids = materialize(
        near_duplicates.union(duplicate_ids)
        .groupBy("doc_id")
        .agg(every("stays").alias("stays")),
        "surplus",
    )
    flagged_count = flagged_ids.count()

    rows = documents.select("doc_id", text_or_empty().alias("text"), row_as_struct())
    unflagged_rows = rows.join(
        hint_build_side(flagged_ids, flagged_count), "doc_id", "left_anti"
    )
    duplicate_id_rows = rows.join(
        hint_build_side(flagged_ids.filter("stays"), flagged_count),
        "doc_id",
        "left_semi",
    )
    deduplicated = duplicate_id_rows.groupBy("doc_id").agg(
        min_by("row", digest("text")).alias("row")
    )
    return unflagged_rows.select("row.*").union(deduplicated.select("row.*"))


def _partition_into_pages(
    rows: DataFrame, representatives: DataFrame
) -> tuple[DataFrame, int]:
    """Return the texts of the `representatives`, partitioned by `page`, and the number of pages.

    Rows are filtered to the representatives within each page, so the texts are shuffled only once.
    """
    num_texts, total_bytes = representatives.agg(count("*"), F.sum("bytes")).first()
    num_pages = max(
        _page_count(num_texts, total_bytes or 0), shuffle_partitions(rows.sparkSession)
    )
    page = pmod(xxhash64("doc_id"), lit(num_pages)).cast("int")
    lookup_map = map_from_entries(
        collect_list(struct("doc_id", struct("digest", "copies")))
    )
    rows, representatives = (
        repartition_by_index(df.withColumn("page", page), "page", num_pages)
        for df in (rows, representatives)
    )
    page_lookups = representatives.groupBy("page").agg(lookup_map.alias("roster"))
    entry = try_element_at("roster", "doc_id")
    selected = rows.join(page_lookups.hint("shuffle_hash"), "page").filter(
        entry.digest == digest("text")
    )
    return (
        selected.select("page", "doc_id", entry.copies.alias("copies"), "text"),
        num_pages,
    )


def _page_count(num_texts: int, total_bytes: int) -> int:
    """Choose the number of pages.

    Each page writes to as many buckets as there are pages, so very large corpora use larger pages to keep the
    per-bucket output from becoming too small.
    """
    base_pages = max(num_texts / _PAGE_TEXTS, total_bytes / _PAGE_BYTES)
    growth_factor = min(
        max(math.sqrt(base_pages / _MOST_SMALL_PAGES), 1), _MOST_PAGE_GROWTH
    )
    return math.ceil(base_pages / growth_factor)


def _group_equivalent_profiles(profiles: DataFrame, similarity: Fraction) -> DataFrame:
    """Find large groups of texts with the same shingle count and shared shingles, and therefore the same matches.

    For each member, return the representative searched in its place (`node`), the group's document count (`crowd`),
    and whether the members are similar enough to link with each other (`is_close`).
    """
    signature = {
        "overlap": length("shared") / np.uint64().itemsize,
        "shared": digest("shared"),
    }
    candidates = profiles.filter(size("leaders") > 0).withColumns(signature)
    groups = candidates.groupBy(*signature, "n_shingles").agg(
        F.min("doc_id").alias("node"),
        F.sum("copies").alias("crowd"),
        count("*").alias("texts"),
    )
    members = lookup(
        candidates,
        groups.filter(col("texts") >= _MIN_EQUIVALENCE_GROUP_SIZE),
        [*signature, "n_shingles"],
    )
    is_close = f"overlap * {similarity.denominator} >= (2 * n_shingles - overlap) * {similarity.numerator} AS is_close"
    return members.selectExpr("doc_id", "node", "crowd", is_close)


def _find_spanning_forests(
    profiles: DataFrame, similarity: Fraction, count_links: bool
) -> DataFrame:
    """Return local forests that span all components. Without `count_links`, `links` only indicates that links exist."""
    groups = materialize(find_cliques(profiles, similarity), "cliques")
    if not count_links:
        probe_forests = materialize(
            _build_local_forests(profiles, groups, similarity, probe=True), "probes"
        )
        if probe_forests.count() > groups.filter("links > 0").count():
            groups = materialize(
                _merge_forests(probe_forests).withColumnRenamed("root", "clique"),
                "connected",
            )
    return _build_local_forests(profiles, groups, similarity)


def _merge_forests(forests: DataFrame) -> DataFrame:
    """Merge forests into one row per `doc_id`, with its total `links` and its component's minimum id as `root`."""
    roots = connected_components(forests.select("doc_id", "root")).withColumnRenamed(
        "node", "doc_id"
    )
    link_counts = forests.groupBy("doc_id").agg(F.sum("links").alias("links"))
    return link_counts.join(roots, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )


def _build_local_forests(
    profiles: DataFrame, cliques: DataFrame, similarity: Fraction, probe: bool = False
) -> DataFrame:
    """Return the link count (`links`) and minimum reachable id (`root`) of each linked `doc_id` per clique or tile."""
    tiles = assign_tiles(
        profiles.join(
            hint_build_side(cliques.drop("links"), cliques.count()), "doc_id", "left"
        ),
        probe,
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, similarity)

    # Repartition explicitly, or Spark would reuse the join's partitioning and run all of a neighbourhood in one task.
    tile_key = ["leader", "low", "high"]
    tile_forests = (
        tiles.repartition(*tile_key)
        .groupBy(*tile_key)
        .applyInArrow(search, "doc_id long, root long, links long")
    )
    return tile_forests.unionByName(
        cliques.filter("links > 0").withColumnRenamed("clique", "root")
    )


def _search_tile(tile: pa.Table, similarity: Fraction) -> pa.Table:
    """Match each text in the high slice against the low slice, or against preceding texts if the slices are equal."""
    tile = sort_for_search(tile, similarity)
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    ids, copies, slices = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "slice")
    )
    cliques = pc.coalesce(tile["clique"], tile["doc_id"]).to_numpy()
    shingle_sets = [
        np.frombuffer(shared, np.uint64) for shared in tile["shared"].to_pylist()
    ]
    index = ShingleIndex(shingle_sets, tile["n_shingles"].to_numpy())

    # A pair that shares several neighbourhoods is compared only once, in the one with the smallest leader.
    smaller_leaders = [
        [other for other in leaders if other < leader]
        for leaders in tile["leaders"].to_pylist()
    ]
    membership_masks = defaultdict(lambda: np.zeros(len(ids), bool))
    for row, leaders in enumerate(smaller_leaders):
        for other in leaders:
            membership_masks[other][row] = True

    roots = ids.copy()
    links = np.zeros_like(ids)
    low_slice_size = np.count_nonzero(slices == low)
    for row in np.flatnonzero(slices == high):
        eligible = cliques[: min(row, low_slice_size)] != cliques[row]
        for other in smaller_leaders[row]:
            eligible &= ~membership_masks[other][: len(eligible)]
        matches = index.similar(row, eligible, similarity)
        links[row] += copies[matches].sum()
        links[matches] += copies[row]
        if (roots[matches] != roots[row]).any():
            roots_to_merge = np.unique(np.append(roots[matches], roots[row]))
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"doc_id": ids, "root": roots, "links": links}).filter(links > 0)
