"""Count shingles across a corpus to find each text's shared shingles and its blocking keys for near-duplicate search.

Texts are partitioned into pages and shingles into the same number of buckets, both of bounded size. Each page
pre-aggregates its shingle counts and reports each shingle once, so even a shingle found in every text adds only one
entry per page to its bucket. Buckets return totals only for shingles that occur in multiple texts. Both shuffles use
packed arrays of a few bytes per shingle.

Shingles are keyed by a truncated hash. Collisions inflate counts, which can cause extra comparisons but never a missed
match.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierhouse.llm.arrays import to_binary_array, find_run_starts, to_utf8_buffer
from tierhouse.llm.shingles import compute_shingle_sets
from tierhouse.session import shuffle_partitions

_MOST_TASKS = 2048
_PACKED_SCHEMA = "page int, bucket int, keys binary, counts binary, leaders binary"
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "copies": pa.int64(),
        "n_shingles": pa.int64(),
        "shared": pa.binary(),
        "leaders": pa.list_(pa.int64()),
    }
)


def build_shingle_profiles(
    texts: DataFrame, n_pages: int, shingle_size: int, similarity: Fraction
) -> DataFrame:
    """Build a shingle profile for each id in `texts`, which has `doc_id`, `copies`, `text` and `page` in `[0, n_pages)`.

    A profile has `copies`, `n_shingles`, the hashes `shared` with other texts, and `leaders`. A shingle's leader
    identifies the first text that contains it and serves as a blocking key. By prefix filtering, two texts that meet
    the `similarity` threshold share one of their rarest shingles, and therefore a leader. A text with too few shared
    shingles to match any other has empty `shared` and `leaders`.
    """

    def count_page_shingles(page: pa.Table) -> pa.Table:
        return _emit_page_shingles(page, n_pages, shingle_size)

    def profile_page(page: pa.Table, global_counts: pa.Table) -> pa.Table:
        return _build_page_profiles(
            page, global_counts, n_pages, shingle_size, similarity
        )

    by_page = texts.groupBy("page")
    reports = repartition_by_index(
        by_page.applyInArrow(count_page_shingles, _PACKED_SCHEMA), "bucket", n_pages
    )
    global_counts = repartition_by_index(
        reports.groupBy("bucket").applyInArrow(_aggregate_bucket, _PACKED_SCHEMA),
        "page",
        n_pages,
    )
    output_schema = (
        "doc_id long, copies long, n_shingles long, shared binary, leaders array<long>"
    )
    return by_page.cogroup(global_counts.groupBy("page")).applyInArrow(
        profile_page, output_schema
    )


def repartition_by_index(df: DataFrame, index_col: str, n_groups: int) -> DataFrame:
    """Repartition by `index_col` so that each of the `n_groups` pages or buckets gets its own partition, up to a cap.

    The number of shuffle blocks is quadratic in the number of tasks, so partitions are capped at `_MOST_TASKS` or the
    session's shuffle partitions, whichever is larger. Above the cap, groups are spread evenly across the tasks and
    processed sequentially within each.
    """
    return df.repartitionById(
        min(n_groups, max(_MOST_TASKS, shuffle_partitions(df.sparkSession))), index_col
    )


def _emit_page_shingles(page: pa.Table, n_buckets: int, shingle_size: int) -> pa.Table:
    shingle_sets = compute_shingle_sets(
        _deduplicate_by_id(page)["text"].combine_chunks(), shingle_size
    )
    codes = _encode_shingles(np.concatenate(shingle_sets), n_buckets)
    order = np.argsort(codes)
    starts = find_run_starts(codes[order])
    text_indices = np.repeat(
        np.arange(len(shingle_sets)).astype(np.uint16),
        [len(shingles) for shingles in shingle_sets],
    )
    distinct_codes = codes[order[starts]]
    entries = {
        "keys": distinct_codes.astype(np.uint32),
        "counts": np.diff(starts, append=len(codes))
        .clip(max=2**16 - 1)
        .astype(np.uint16),
        "leaders": np.minimum.reduceat(text_indices[order], starts),
    }
    return _pack_entries(
        entries, "bucket", distinct_codes >> 32, "page", page["page"][0].as_py()
    )


def _aggregate_bucket(reports: pa.Table) -> pa.Table:
    keys = _unpack_column(reports, "keys", np.uint32)
    page_ids = _repeat_per_entry(reports, "page")
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    totals = np.add.reduceat(
        _unpack_column(reports, "counts", np.uint16)[order], starts, dtype=np.int64
    )
    leaders = np.minimum.reduceat(
        (page_ids << 16 | _unpack_column(reports, "leaders", np.uint16))[order], starts
    )
    shingle_indices = np.empty(len(keys), np.int64)
    shingle_indices[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(keys))
    )
    shared_indices = np.flatnonzero(totals[shingle_indices] > 1)
    entries = {
        "keys": keys[shared_indices],
        "counts": totals[shingle_indices[shared_indices]]
        .clip(max=2**32 - 1)
        .astype(np.uint32),
        "leaders": leaders[shingle_indices[shared_indices]],
    }
    return _pack_entries(
        entries,
        "page",
        page_ids[shared_indices],
        "bucket",
        reports["bucket"][0].as_py(),
    )


def _build_page_profiles(
    page: pa.Table,
    global_counts: pa.Table,
    n_buckets: int,
    shingle_size: int,
    similarity: Fraction,
) -> pa.Table:
    page = _deduplicate_by_id(page)
    global_counts = global_counts.sort_by("bucket")
    shared_codes = np.append(
        _repeat_per_entry(global_counts, "bucket") << 32
        | _unpack_column(global_counts, "keys", np.uint32),
        n_buckets << 32,
    )
    counts = _unpack_column(global_counts, "counts", np.uint32)
    leaders = _unpack_column(global_counts, "leaders", np.int64)
    profiles = []
    for shingles in compute_shingle_sets(page["text"].combine_chunks(), shingle_size):
        codes = _encode_shingles(shingles, n_buckets)
        indices = np.searchsorted(shared_codes, codes)
        is_shared = shared_codes[indices] == codes
        shared = shingles[is_shared]
        indices = indices[is_shared]
        prefix_length = max(0, len(shared) - math.ceil(similarity * len(shingles)) + 1)
        rarest = indices[np.argsort(counts[indices], kind="stable")[:prefix_length]]
        profiles.append(
            (
                len(shingles),
                shared.tobytes() if prefix_length else b"",
                np.unique(leaders[rarest]),
            )
        )
    return pa.table(
        [page["doc_id"], page["copies"], *map(list, zip(*profiles))],
        schema=_PROFILE_SCHEMA,
    )


def _deduplicate_by_id(page: pa.Table) -> pa.Table:
    """Keep one row per `doc_id`, sorted by id so that text indices are stable across task retries."""
    return page.take(np.unique(page["doc_id"].to_numpy(), return_index=True)[1])


def _encode_shingles(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Encode each shingle with its bucket in the high 32 bits and its key within the bucket in the low 32 bits."""
    return ((shingles >> 32) * n_buckets >> 32 << 32 | shingles & 2**32 - 1).view(
        np.int64
    )


def _pack_entries(
    entries: Mapping[str, np.ndarray],
    target_col: str,
    target_ids: np.ndarray,
    source_col: str,
    source_id: int,
) -> pa.Table:
    """Pack `entries` into binary columns, with one row per run of equal `target_ids`."""
    starts = find_run_starts(target_ids)
    offsets = np.append(starts, len(target_ids))
    columns = {
        name: to_binary_array(values, offsets).cast(pa.binary())
        for name, values in entries.items()
    }
    return pa.table(
        {
            target_col: target_ids[starts].astype(np.int32),
            source_col: np.full(len(starts), source_id, np.int32),
            **columns,
        }
    )


def _unpack_column(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return to_utf8_buffer(table[column].combine_chunks())[0].view(dtype)


def _repeat_per_entry(table: pa.Table, column: str) -> np.ndarray:
    """Repeat each row's `column` value once for every entry packed in that row."""
    _, offsets = to_utf8_buffer(table["keys"].combine_chunks())
    return np.repeat(
        table[column].to_numpy().astype(np.int64),
        np.diff(offsets) // np.uint32().itemsize,
    )
