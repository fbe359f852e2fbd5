"""Write a stream to a warehouse table using `foreachBatch`.

On restart, Spark replays the interrupted micro-batch. Every batch function in this package is idempotent, which
gives exactly-once results. State is kept in the tables rather than a state store, so no watermark is needed and
late records are not dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierhouse.sources.files import canonical_path
from tierhouse.sources.warehouse import Warehouse


def start_foreach_batch(
    warehouse: Warehouse,
    table: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    source_path: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, load_id)` per micro-batch, resuming from its checkpoint.

    Args:
        table: an existing target table, with which the stream's checkpoint is stored.
        process_batch: writes one micro-batch. `load_id` is unique to the batch and stays the same on replay.
        every: a trigger interval such as "1 minute", to run until stopped. By default the query processes all
            available data and terminates.
        source_path: the source folder, needed when streams from several folders write to the same table.
    """
    source = canonical_path(warehouse.spark, source_path) if source_path else ""
    checkpoint_path = warehouse.checkpoint_folder(table, source)
    stream_id = checkpoint_path.rpartition("-")[2]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0 and "buckets" in warehouse.properties(table):
            warehouse.make_room(table, batch_df.count())
        process_batch(batch_df, f"{stream_id}-{batch_id:08}")

    writer = stream.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(write_batch)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
