"""Small-file compaction: merges the files of many loads into a few large files clustered by time."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when, xxhash64

from tierhouse.session import settings
from tierhouse.sources.warehouse import LOAD_ID, Warehouse

_COMPACTED_PREFIX = "compacted-"
# Only the last file that a task writes can be undersized.
_FILES_PER_TASK = 4


def compact_loads(
    warehouse: Warehouse, table: str, max_rows: int, time_column: str = "loaded_at"
) -> None:
    """Compact an append-only table's small loads into files of up to `max_rows` rows, sorted by `time_column`.

    The resulting files are at least half full on average and their time ranges overlap only at the boundaries, so
    queries for recent rows can skip old files. Earlier compactions that still meet these criteria are not rewritten.
    Row data is unchanged, a merged load is not ingested again, and an interrupted run is completed by the next
    compaction or append.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1.")
    table_df = warehouse.recover(table)
    file_stats = table_df.groupBy(LOAD_ID, "_metadata.file_path").agg(
        count("*").alias("rows"),
        F.min(time_column).alias("first"),
        F.max(time_column).alias("last"),
    )
    is_well_compacted = (
        col(LOAD_ID).startswith(_COMPACTED_PREFIX)
        & (F.max("rows") <= max_rows)
        & (avg("rows") >= max_rows / 2)
    )
    load_stats = file_stats.groupBy(LOAD_ID).agg(
        F.sum("rows").alias("rows"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        is_well_compacted.alias("sound"),
    )
    # The unpartitioned window sees only one row per load. Compactions are sequential in time, so those that end
    # before the earliest load that needs rewriting can be kept.
    rewrite_from = F.min(when(~col("sound"), col("first"))).over(Window.partitionBy())
    needs_compaction = ~col("sound") | (col("last") > rewrite_from)
    pending_row_counts = dict(
        load_stats.withColumn("due", needs_compaction)
        .filter("due")
        .select(LOAD_ID, "rows")
        .collect()
    )
    if not pending_row_counts:
        return

    pending_df = table_df.filter(col(LOAD_ID).isin(*pending_row_counts)).drop(LOAD_ID)
    num_partitions = max(
        1, sum(pending_row_counts.values()) // (_FILES_PER_TASK * max_rows)
    )
    # Salt the range key with a row hash so that one very large delivery can span many partitions.
    sorted_df = pending_df.repartitionByRange(
        num_partitions, time_column, xxhash64(*pending_df.columns)
    ).sortWithinPartitions(time_column)
    compaction_numbers = [
        load_id.removeprefix(_COMPACTED_PREFIX)
        for load_id in warehouse.partitions(table)
        if load_id.startswith(_COMPACTED_PREFIX)
    ]
    with settings(
        warehouse.spark, {"spark.sql.files.maxRecordsPerFile": str(max_rows)}
    ):
        warehouse.merge_loads(
            table,
            pending_row_counts,
            sorted_df,
            f"{_COMPACTED_PREFIX}{max(map(int, compaction_numbers), default=0) + 1:06}",
        )
