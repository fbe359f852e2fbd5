"""Balance shards by bytes using Karmarkar-Karp differencing, co-locating identical texts.

The algorithm is sequential, so it is applied hierarchically. Groups of identical texts are hash-partitioned into
bounded-size blocks, and each block is split into one balanced bundle per shard. The bundles become the groups of the
next level, until few enough remain for a single final pass. An oversized group becomes its own bundle. Two blocks per
level are left unbundled, so that their smaller groups can correct the imbalance left by whole bundles.
"""

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tierhouse.llm.corpus import digest, row_as_struct, text_or_empty
from tierhouse.operators.joins import lookup
from tierhouse.operators.ordering import with_global_row_number
from tierhouse.session import materialize

ROW_OVERHEAD = 16
_LOOSE_BLOCKS = 2


def assign_shards(
    documents: DataFrame,
    shards: int,
    *,
    carried: Sequence[Column] = (),
    block_groups: int = 4096
) -> DataFrame:
    """Assign each row to a shard, returning `doc_id`, `size`, the `carried` pass-through columns, `shard` and `slot`.

    Shards are numbered from 0, and slots are consecutive from 0 in id order within each shard. A row's size is its
    text's UTF-8 length plus `ROW_OVERHEAD`. Identical texts share a shard even if that causes skew; null is treated as
    the empty string. Duplicate rows and rows with a null id each get their own slot. With fewer distinct texts than
    shards, some shards are empty. Ties are broken by text digest, so the result is independent of input partitioning.
    No task holds more than about four times `block_groups` groups, and texts are shuffled only if they are `carried`.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1.")
    size = octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD
    sized_rows = materialize(
        documents.select(
            "doc_id",
            size.alias("size"),
            *carried,
            digest(text_or_empty()).alias("group")
        ),
        "sized-rows",
    )
    assigned = lookup(
        sized_rows,
        _assign_group_shards(sized_rows, shards, max(block_groups, 8 * shards)),
        ["group"],
    )
    numbered = with_global_row_number(
        assigned, ["shard", "doc_id", "group"], "position"
    )
    # One row per shard, so this is small enough to broadcast.
    shard_offsets = broadcast(
        numbered.groupBy("shard").agg(F.min("position").alias("first_position"))
    )
    slot = col("position") - col("first_position")
    return numbered.join(shard_offsets, "shard").select(
        *sized_rows.drop("group").columns, "shard", slot.alias("slot")
    )


def write_shards(documents: DataFrame, shards: int, path: str) -> None:
    """Write a new Parquet dataset at `path`, partitioned by `shard`, with `slot` and the document as a `row` struct."""
    assigned = assign_shards(documents, shards, carried=[row_as_struct()]).select(
        "shard", "slot", "row"
    )
    assigned.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def karmarkar_karp_partition(sizes: Sequence[int], n_parts: int) -> list[int]:
    """Split `sizes` into `n_parts` balanced parts and return each item's part index. Part 0 has the largest total.

    Each item starts as its own partial partition. The two partial partitions with the largest spread are repeatedly
    merged, pairing the largest subsets of one with the smallest subsets of the other, until one remains.
    """
    # A partial partition lists its non-empty subsets as (total size, representative item), largest first.
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        unpaired_first = n_parts - len(second)
        unpaired_second = n_parts - len(first)
        subsets = first[:unpaired_first] + second[:unpaired_second]
        for (total, root), (other_total, other_root) in zip(
            first[unpaired_first:], reversed(second[unpaired_second:])
        ):
            subsets.append((total + other_total, root))
            merges.append((other_root, root))
        subsets.sort(reverse=True)
        min_total = subsets[-1][0] if len(subsets) == n_parts else 0
        heapq.heappush(heap, (min_total - subsets[0][0], tiebreaker, subsets))

    part_by_item = {
        root: part for _, _, subsets in heap for part, (_, root) in enumerate(subsets)
    }
    for other_root, root in reversed(merges):
        part_by_item[other_root] = part_by_item[root]
    return [part_by_item[item] for item in range(len(sizes))]


def _assign_group_shards(
    sized_rows: DataFrame, shards: int, block_groups: int
) -> DataFrame:
    """Assign a `shard` to each `group` in `sized_rows`, balancing the total `size` per shard."""

    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("group")
        return block.append_column(
            "part",
            pa.array(
                karmarkar_karp_partition(block["size"].to_pylist(), shards), pa.int32()
            ),
        )

    def partition_in_blocks(block_count: int) -> DataFrame:
        with_block = groups.withColumn(
            "block", pmod(xxhash64("group"), lit(block_count))
        )
        return with_block.groupBy("block").applyInArrow(
            partition_block, "group binary, size long, block long, part int"
        )

    groups = materialize(
        sized_rows.groupBy("group").agg(F.sum("size").alias("size")), "groups"
    )
    n_blocks = math.ceil(groups.count() / block_groups)
    if n_blocks <= 2 * _LOOSE_BLOCKS:
        return materialize(
            partition_in_blocks(1).select("group", col("part").alias("shard")), "shards"
        )

    part_key = digest(concat_ws(":", lit(n_blocks), "block", "part"))
    bundle_key = when(col("block") < _LOOSE_BLOCKS, digest("group")).otherwise(part_key)
    bundled = materialize(
        partition_in_blocks(n_blocks).select(
            "group", "size", bundle_key.alias("bundle")
        ),
        "bundles",
    )
    bundle_shards = _assign_group_shards(
        bundled.select(col("bundle").alias("group"), "size"), shards, block_groups
    )
    return bundled.join(
        bundle_shards.withColumnRenamed("group", "bundle"), "bundle"
    ).select("group", "shard")
