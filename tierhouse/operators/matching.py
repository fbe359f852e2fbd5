"""Entity resolution: fuzzy text matching and connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    sequence,
    xxhash64,
)

from tierhouse.operators.joins import lookup, tiled_inner_join
from tierhouse.session import materialize


def find_fuzzy_matches(records: DataFrame) -> DataFrame:
    """Return all pairs `id_a` < `id_b` in the same `block` whose `text` has an edit `distance` of at most 1.

    `records` has the columns `id`, `block` and `text`. There is no all-pairs comparison within a block: distinct
    spellings are joined on a hash of their text with one code point deleted, which only true neighbours share, so a
    huge block costs no more than many small ones. Pairs for a very frequent spelling are spread across tasks.
    """
    spelling_key = ["block", "text"]
    spellings = materialize(
        records.groupBy(*spelling_key).agg(
            F.min("id").alias("spelling"), count("*").alias("users")
        ),
        "spellings",
    )
    deletion_variants = spellings.select(
        "*", explode(sequence(lit(1), length("text"))).alias("place")
    ).selectExpr(
        "spelling",
        "block",
        "place",
        "overlay(text PLACING '' FROM place FOR 1) AS rest",
    )

    def join_on_hash(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            left.toDF("key", "spelling_a")
            .join(right.toDF("key", "spelling_b"), "key")
            .drop("key")
        )

    variant_hashes = deletion_variants.select(
        xxhash64("block", "place", "rest"), "spelling"
    )
    substitution_pairs = join_on_hash(variant_hashes, variant_hashes).filter(
        "spelling_a < spelling_b"
    )
    text_hashes = spellings.select(xxhash64(*spelling_key), "spelling")
    deletion_pairs = join_on_hash(
        deletion_variants.select(xxhash64("block", "rest"), "spelling"), text_hashes
    )
    exact_pairs = spellings.filter("users > 1").select("spelling", "spelling")
    candidates = substitution_pairs.union(deletion_pairs).union(exact_pairs).distinct()
    for side in "ab":
        record_counts = spellings.select("spelling", "users").toDF(
            f"spelling_{side}", f"users_{side}"
        )
        candidates = candidates.join(record_counts, f"spelling_{side}")
    pair_key = ["spelling_a", "spelling_b"]
    candidates = materialize(
        candidates.select(*pair_key, greatest("users_a", "users_b").alias("users")),
        "neighbours",
    )

    def build_join_side(side: str) -> DataFrame:
        with_spelling_id = lookup(records, spellings.drop("users"), spelling_key)
        suffixed = with_spelling_id.select(
            *(
                col(column).alias(f"{column}_{side}")
                for column in ("spelling", "id", *spelling_key)
            )
        )
        return suffixed.join(candidates, f"spelling_{side}")

    pairs = tiled_inner_join(
        build_join_side("a"), build_join_side("b"), pair_key, "users"
    )
    # Verify the edit distance so that a hash collision cannot produce a false match.
    return (
        pairs.filter("block_a = block_b AND (spelling_a <> spelling_b OR id_a < id_b)")
        .selectExpr(
            "least(id_a, id_b) AS id_a",
            "greatest(id_a, id_b) AS id_b",
            "levenshtein(text_a, text_b, 1) AS distance",
        )
        .filter("distance >= 0")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to the minimum id in its component, `root`. Roots get no row.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014). They shorten paths geometrically,
    never increase the edge count, and need only a minimum per node, so no task ever holds a whole component. Each
    iteration is materialized in the scratch folder.
    """
    src, dst = links.columns
    edges = _deduplicate_edges(
        links.select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
    )
    while not _is_star_forest(edges):
        edges = _deduplicate_edges(_small_star(_large_star(edges)))
    return edges


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("node <> root").distinct(), "components")


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum neighbour, if that is smaller than the root."""
    with_min_neighbour = lookup(
        edges,
        _min_root_per_node(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return with_min_neighbour.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum root and connect its other roots to that minimum."""
    with_min_root = lookup(edges, _min_root_per_node(edges), ["node"])
    return with_min_root.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and is not itself a root."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id").groupBy("id")
    return (
        endpoints.agg(expr("count(*) > 1 AND bool_or(role = 'node')").alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
