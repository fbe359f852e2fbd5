"""File I/O for exports: streaming file sources, row provenance, and lossless CSV and JSON parsing."""

import csv
import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    from_json,
    lit,
    min_by,
    monotonically_increasing_id,
    rtrim,
    struct,
)
from pyspark.sql.types import StructType

# RFC 4180 quoting, preserving leading and trailing whitespace and line breaks inside fields.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

FORMAT_OPTIONS = {
    "csv": {**CSV_DIALECT, "header": "true", "multiLine": "true"},
    "json": {},
    "parquet": {},
}
STREAM_OPTIONS = {
    # By default, the file source ignores files more than a week older than the latest one.
    "maxFileAge": "36500d",
    # Process a backlog in micro-batches of this size to limit both cached data and the work lost on interruption.
    "maxBytesPerTrigger": 256 * 1024**3,
}
_COMPLETE = "_COMPLETE"
_WILDCARDS = "*?[]{}\\"


def write_files(df: DataFrame, path: str, file_format: str) -> None:
    """Write `df` to a new directory. Lossless, except that empty strings in CSV are read back as null."""
    df.write.format(file_format).options(**FORMAT_OPTIONS[file_format]).save(path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a marker file in `folder` to signal that all of its contents have been written."""
    fs, marker_path = _resolve_path(spark, f"{folder}/{_COMPLETE}")
    fs.createNewFile(marker_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a completion marker."""
    fs, marker_path = _resolve_path(spark, f"{folder}/{_COMPLETE}")
    return fs.exists(marker_path)


def list_complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the subdirectories of `parent` that contain a completion marker, sorted by name."""
    fs, pattern = _resolve_path(spark, f"{_escape_glob(parent)}/*/{_COMPLETE}")
    return sorted(
        marker.getPath().getParent().toString()
        for marker in fs.globStatus(pattern) or []
    )


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str | StructType | None = None,
) -> DataFrame:
    """Read a file or directory, failing on malformed records. Without `schema`, inference costs an extra pass."""
    reader = spark.read.format(file_format).options(
        **FORMAT_OPTIONS[file_format], mode="FAILFAST"
    )
    return (
        reader.schema(schema) if schema else reader.option("inferSchema", "true")
    ).load(path)


def read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str | StructType | None = None,
    **options: str | int,
) -> DataFrame:
    """Stream the files arriving in the directory `path`, or the single file at that path.

    A glob character in a file name makes Spark read the other files in that micro-batch twice, so a ValueError is
    raised if the directory, or an export's partition subdirectory, contains such a file.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    for dir_pattern in (_escape_glob(path), f"{_escape_glob(path)}/*=*"):
        for status in (
            fs.globStatus(
                _resolve_path(spark, f"{dir_pattern}/*[{_escape_glob(_WILDCARDS)}]*")[1]
            )
            or []
        ):
            raise ValueError(
                f"Rename {status.getPath()}: names must not contain any of {_WILDCARDS}"
            )
    if fs.isFile(hadoop_path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        path = f"{_escape_glob(path[:-1])}[{path[-1]}]"
    reader = spark.readStream.format(file_format).options(**(STREAM_OPTIONS | options))
    return (reader.schema(schema) if schema else reader).load(path)


def read_line_stream(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Stream non-blank text lines as `line`, with provenance columns and the file split's offset as `split_start`."""
    lines_df = with_provenance(
        read_file_stream(spark, path, "text", lineSep="\n", **options)
    )
    lines_df = lines_df.withColumn("split_start", col("_metadata.file_block_start"))
    return (
        lines_df.filter(col("value").rlike(r"\S"))
        .withColumn("line", rtrim("value", lit("\r")))
        .drop("value")
    )


def with_provenance(df: DataFrame) -> DataFrame:
    """Add `source_file_path` (the file each row was read from) and `source_file` (the name of its export).

    An export too large for one file may arrive as part files in a partition directory named `source_file=<name>`.
    """
    export_name = (
        col("source_file").cast("string")
        if "source_file" in df.columns
        else col("_metadata.file_name")
    )
    return df.withColumns(
        {"source_file": export_name, "source_file_path": col("_metadata.file_path")}
    )


def parse_csv_line(line_col: str, field_names: list[str]) -> Column:
    """Parse a CSV line into a struct of string fields, plus `malformed`, which is set if the field count is wrong."""
    schema = ", ".join(f"{name} string" for name in [*field_names, "malformed"])
    return from_csv(
        line_col, schema, {**CSV_DIALECT, "columnNameOfCorruptRecord": "malformed"}
    )


def parse_json_line(line_col: str, schema_ddl: str) -> Column:
    """Parse a JSON line into a struct matching `schema_ddl`, plus `malformed`, which is set on syntax or type errors."""
    return from_json(
        line_col,
        f"{schema_ddl}, malformed string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "malformed"},
    )


def group_files_by_header(lines_df: DataFrame) -> dict[tuple[str, ...], list[str]]:
    """Group the file paths in a `read_line_stream` micro-batch by the column names in their header.

    Names are lowercased, with runs of non-word characters replaced by `_`. Collects one row per file to the driver.
    """
    line_order = struct("split_start", monotonically_increasing_id()).alias("in_file")
    headers_df = (
        lines_df.select("*", line_order)
        .groupBy("source_file_path")
        .agg(min_by("line", "in_file"))
    )
    files_by_header = {}
    for path, header in sorted(headers_df.collect()):
        fields = next(csv.reader([header[: csv.field_size_limit()].replace("\r", "")]))
        files_by_header.setdefault(
            tuple(re.sub(r"\W+", "_", name).strip("_").lower() for name in fields), []
        ).append(path)
    return files_by_header


def read_csv_records(
    spark: SparkSession, paths: Sequence[str], num_fields: int, base_path: str
) -> DataFrame:
    """Read multiline CSV records from `paths` under `base_path`, skipping headers and adding provenance columns.

    `fields` is an array of the record's string values. If their count is not `num_fields`, `malformed` holds the raw
    record.
    """
    field_names = [f"field_{i}" for i in range(num_fields)]
    options = {
        key: value for key, value in FORMAT_OPTIONS["csv"].items() if key != "lineSep"
    }
    fs, hadoop_path = _resolve_path(spark, base_path)
    if fs.isDirectory(hadoop_path):
        options["basePath"] = base_path
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in [*field_names, "malformed"])
    ).options(**options)
    records_df = reader.csv(
        [_escape_glob(unquote(path)) for path in paths],
        columnNameOfCorruptRecord="malformed",
    )
    return (
        with_provenance(records_df)
        .withColumn("fields", array(*field_names))
        .drop(*field_names)
    )


def write_text(spark: SparkSession, path: str, text: str, temp_dir: str) -> None:
    """Atomically write a small file by creating it in `temp_dir` and renaming it into place."""
    fs, target_path = _resolve_path_without_checksums(spark, path)
    _, temp_path = _resolve_path(spark, f"{temp_dir}/{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    stream.write(text.encode())
    stream.close()
    fs.mkdirs(target_path.getParent())
    if not fs.rename(temp_path, target_path):
        # Some file systems need an explicit OVERWRITE option to rename onto an existing file.
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, target_path, rename_options
        )


def read_text_files(spark: SparkSession, parent: str, name: str) -> dict[str, str]:
    """Read the small file `name` from each subdirectory of `parent` that has one, keyed by directory, oldest first."""
    fs, pattern = _resolve_path_without_checksums(
        spark, f"{_escape_glob(parent)}/*/{name}"
    )
    contents_by_dir = {}
    for file_status in sorted(
        fs.globStatus(pattern) or [], key=lambda status: status.getModificationTime()
    ):
        stream = fs.open(file_status.getPath())
        contents_by_dir[file_status.getPath().getParent().getName()] = (
            stream.readAllBytes().decode()
        )
        stream.close()
    return contents_by_dir


def canonical_path(spark: SparkSession, path: str) -> str:
    """Normalize a URI, relative path or path with a trailing slash to its fully qualified form."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _escape_glob(path: str) -> str:
    """Escape glob characters so that `path` is matched literally."""
    return re.sub(f"[{re.escape(_WILDCARDS)}]", r"\\\g<0>", path)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_path_without_checksums(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Like `_resolve_path`, but bypass local checksum files, which cannot be renamed atomically with the data file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    ), hadoop_path
