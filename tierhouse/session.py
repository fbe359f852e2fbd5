"""Spark session configuration, the shared scratch directory, and caching and concurrency helpers."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RUNTIME_SETTINGS = {
    # One customer or product can account for a third of a join's rows. Split skewed partitions early, even when
    # an aggregation on the same key follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Parsing and hashing cost far more per byte than reading, so even a few megabytes are worth several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    # Keys compress severalfold in a shuffle and expand in a hash table, where the 64 MB default takes gigabytes.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Avoid spreading a small cached batch over every shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # An Arrow batch of 10,000 long strings is too large for a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Hash keys are hex strings, which Snappy cannot compress but Zstandard halves.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# Static settings that cannot be changed on a running session.
STARTUP_SETTINGS = {
    # Loads and micro-batches repeat the same plans. Cache their generated code, including across a stream's sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with `STARTUP_SETTINGS`. Master, memory and metastore come from the Spark installation."""
    return SparkSession.builder.appName("tierhouse").config(map=STARTUP_SETTINGS)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply `RUNTIME_SETTINGS` without overriding values already set on the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to one per core.

    Spark's default of 200 only suits shuffles that AQE can coalesce, not bucketing or fixed partition counts.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(
        initial_partitions
        or spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Name an unused folder below `spark.checkpoint.dir`, which every executor can reach."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="tierhouse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the scratch directory and read them back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame, meanwhile: Callable[[], Any] | None = None
) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for the block, running the independent step `meanwhile` while the cache is populated.

    Populating the cache first gives joins accurate size statistics, so a small batch is broadcast and the large
    side of the join is not shuffled. Lost blocks are recomputed from lineage.
    """
    if rows.is_cached:
        if meanwhile:
            meanwhile()
        yield rows
        return
    rows.persist()
    try:
        if meanwhile:
            run_concurrently(rows.sparkSession, rows.count, meanwhile)
        else:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel and return their results, or raise the first failure once all have finished."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
