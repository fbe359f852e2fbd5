"""Parquet tables in one catalog schema, written so that an interrupted job can safely be rerun.

Parquet tables do not support MERGE, UPDATE or transactions. New contents are therefore written to a staging table,
which is swapped in by rename only once it is complete; an interrupted swap is finished by the table's next writer.
Each table supports one writer at a time. Reads have no side effects.

Without a metastore, Spark's catalog is lost when the process exits. Each table's directory therefore stores its
CREATE statement, which the next process uses to re-register the table.
"""

import hashlib
import json
import math
import re
import uuid
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tierhouse.session import scratch_path, shuffle_partitions, configure_session
from tierhouse.sources.files import (
    FORMAT_OPTIONS,
    read_files,
    read_text_files,
    write_text,
)

# Partition column of incrementally loaded tables.
LOAD_ID = "load_id"
# Config key for the bucket count of new bucketed tables.
BUCKETS_SETTING = "spark.tierhouse.buckets"
# If it is unset, use one bucket per this many records in the initial load, and at least one per shuffle partition.
RECORDS_PER_BUCKET = 200_000

_PROPERTY_PREFIX = "tierhouse."
_STAGED, _RETIRED = "staged__", "retired__"
_DEFINITION = "_definition.sql"
_SCHEMA_MARK = "`<schema>`."


def identifier(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_properties(
    properties: Mapping[str, str], prefix: str = _PROPERTY_PREFIX
) -> str:
    return ", ".join(
        f"{_sql_literal(prefix + key)} = {_sql_literal(value)}"
        for key, value in properties.items()
    )


def _to_nullable_schema(columns: str | StructType) -> StructType:
    return (
        StructType.fromDDL(columns) if isinstance(columns, str) else columns
    ).toNullable()


class Warehouse:
    """Manage the tables in `schema`.

    If the schema is not in the catalog, it is created (at `location`, if given) and any tables already stored there
    are registered.

    Args:
        lasting: whether to persist table and view definitions for later processes.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        location: str | None = None,
        lasting: bool = True,
    ):
        self.spark = configure_session(spark)
        self.schema = schema
        self._lasting = lasting
        needs_reopen = lasting and not spark.catalog.databaseExists(identifier(schema))
        location_clause = f"LOCATION {_sql_literal(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {identifier(schema)} {location_clause}")
        if needs_reopen:
            self.reopen()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty schema in the shared scratch directory for one-off builds."""
        return cls(
            spark,
            generate_schema_name(),
            scratch_path(spark, "warehouse"),
            lasting=False,
        )

    def reopen(self) -> None:
        """Register the tables and views persisted by earlier processes. No data is read, moved or rewritten."""
        location = self.location()
        existing_tables = self.tables()
        for name, definition in read_text_files(
            self.spark, location, _DEFINITION
        ).items():
            if name not in existing_tables:
                self._adopt(name, definition, location)
        for name, statement in read_text_files(
            self.spark, f"{location}/_views", _DEFINITION
        ).items():
            if statement and name not in existing_tables:
                for table in re.findall(f"{_SCHEMA_MARK}`([^`]+)`", statement):
                    self._finish_hand_over(table)
                self.spark.sql(
                    statement.replace(_SCHEMA_MARK, f"{identifier(self.schema)}.")
                )

    # Reads and metadata

    def location(self) -> str:
        """Return the directory that holds the schema's tables."""
        return unquote(
            self.spark.catalog.getDatabase(identifier(self.schema)).locationUri
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified name for use in SQL."""
        return f"{identifier(self.schema)}.{identifier(name)}"

    def use(self) -> None:
        """Set this as the session's current schema, so SQL can use unqualified table names."""
        self.spark.sql(f"USE {identifier(self.schema)}")

    def tables(self, pattern: str = "*") -> list[str]:
        """Return the names of the tables and views matching `pattern`, where `*` is a wildcard."""
        rows = self.spark.sql(
            f"SHOW TABLES IN {identifier(self.schema)} LIKE {_sql_literal(pattern)}"
        ).collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def views(self) -> list[str]:
        """Return the names of the schema's views."""
        rows = self.spark.sql(f"SHOW VIEWS IN {identifier(self.schema)}").collect()
        return sorted(row.viewName for row in rows if not row.isTemporary)

    def exists(self, name: str) -> bool:
        """Return whether a table or view with this name exists."""
        return self._holder(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.qualified(self._holder(name) or name))

    def read_by_path(self, name: str) -> DataFrame:
        """Read a table stored in this warehouse directly from its directory, excluding uncommitted loads."""
        table_path = f"{self.location()}/{(self._holder(name) or name).lower()}"
        df = read_files(self.spark, table_path, "parquet", self.read(name).schema)
        partition_by = self.properties(name).get("partition_by")
        return (
            df.filter(col(partition_by).isin(self.partitions(name)))
            if partition_by
            else df
        )

    def has_rows(self, name: str) -> bool:
        """Return whether the table exists and is not empty."""
        return self.exists(name) and not self.read(name).isEmpty()

    def partitions(self, name: str) -> list[str]:
        """Return the sorted values of the table's single partition column, as registered in the catalog."""
        rows = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(self._holder(name) or name)}"
        ).collect()
        return sorted(unquote(row.partition.partition("=")[2]) for row in rows)

    def properties(self, name: str) -> dict[str, str]:
        """Return the table properties set by jobs. They are dropped with the table."""
        resolved_name = self._holder(name)
        return self._notes(resolved_name) if resolved_name else {}

    def buckets(self, name: str, records: int = 0) -> int:
        """Return the table's bucket count, or the count it would get if created for `records` rows."""
        return int(self.properties(name).get("buckets") or self._buckets_for(records))

    def set_properties(self, name: str, **properties: str) -> None:
        """Add or update table properties."""
        self._finish_hand_over(name)
        self._alter(name, f"SET TBLPROPERTIES ({_format_properties(properties)})")

    def checkpoint_folder(self, name: str, source: str = "") -> str:
        """Return the checkpoint location for the stream from `source` into a table. A recreated table gets a new one."""
        stream_hash = hashlib.sha256(
            f"{self.properties(name)['identity']} {source}".encode()
        ).hexdigest()
        return f"{self.location()}/_checkpoints/{name}-{stream_hash[:16]}"

    # DDL operations

    def create(
        self,
        name: str,
        columns: str | StructType,
        partition_by: str | None = None,
        bucket_by: str | None = None,
        records: int = 0,
    ) -> bool:
        """Create an empty table if it does not exist, and return whether it was created.

        Args:
            partition_by: an additional string column to partition by.
            bucket_by: a high-cardinality column. Joins and aggregations on it avoid shuffling the table, and files
                are sorted by it, so filters on it skip most of the data.
            records: row count of the initial load. One task sorts each bucket, so a large load needs many buckets.
        """
        self._finish_hand_over(name)
        if self._listed(name):
            return False
        properties = {"partition_by": partition_by} if partition_by else {}
        if bucket_by:
            properties |= {
                "bucket_by": bucket_by,
                "buckets": str(self._buckets_for(records)),
            }
        self._create(name, _to_nullable_schema(columns), properties)
        return True

    def make_room(self, name: str, records: int) -> None:
        """Increase the bucket count of an empty bucketed table to fit an initial load of `records` rows."""
        properties = self.properties(name)
        num_buckets = self._buckets_for(records)
        if num_buckets > int(
            properties.get("buckets", num_buckets)
        ) and not self.has_rows(name):
            self.overwrite(
                name, self.recover(name), properties | {"buckets": str(num_buckets)}
            )

    def add_columns(self, name: str, columns: str | StructType) -> None:
        """Add any of `columns` missing from the table. Existing rows read them as null; no data is rewritten."""
        existing_cols = {column.lower() for column in self.read(name).columns}
        missing = StructType(
            [
                field
                for field in _to_nullable_schema(columns)
                if field.name.lower() not in existing_cols
            ]
        )
        if missing:
            self._finish_hand_over(name)
            self._alter(name, f"ADD COLUMNS ({missing.toDDL()})")

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view."""
        self._declare(name, f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def point_at(self, name: str, path: str, file_format: str, columns: str) -> None:
        """Create an external table over `path`, or update its location. Dropping the table leaves the files intact."""
        options = _format_properties(
            FORMAT_OPTIONS[file_format] | {"mode": "FAILFAST"}, prefix=""
        )
        table = self.qualified(name)
        location_clause = f"LOCATION {_sql_literal(path)}"
        statement = f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING {file_format} OPTIONS ({options})"
        self._declare(name, f"{statement} {location_clause}")
        if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is in use for something else.")
        self.spark.sql(f"ALTER TABLE {table} SET {location_clause}")

    def drop(self, *names: str) -> None:
        """Drop views and tables if they exist, including table data and leftovers from interrupted writes."""
        existing_tables = set(self.tables())
        views = set(self.views())
        saved_ddl = (
            read_text_files(self.spark, f"{self.location()}/_views", _DEFINITION)
            if self._lasting
            else {}
        )
        for name in names:
            if saved_ddl.get(name):
                self._save(f"_views/{name}", "")
            for candidate in (_RETIRED + name, _STAGED + name, name):
                if candidate in existing_tables:
                    self.spark.sql(
                        f"DROP {'VIEW' if candidate in views else 'TABLE'} {self.qualified(candidate)}"
                    )

    # Write operations

    def append(
        self, name: str, df: DataFrame, bucket_by: str | None = None, records: int = 0
    ) -> None:
        """Append rows, adding any new columns. The caller must exclude rows already written by an interrupted run.

        `bucket_by` and `records` apply only if the table does not exist yet.
        """
        if not self.create(name, df.schema, bucket_by=bucket_by, records=records):
            self.add_columns(name, df.schema)
        self._insert(name, df)

    def append_once(self, name: str, df: DataFrame, load_id: str) -> None:
        """Idempotently append rows as partition `load_id`, skipping a load that exists or was merged into another.

        The catalog registers a partition only after all its files are written, so a load becomes visible atomically.
        """
        if not self.create(name, df.schema, partition_by=LOAD_ID):
            self.add_columns(name, df.schema)
        if load_id not in self._finish_merge(name) and not self._has_load(
            name, load_id
        ):
            self._insert(
                name, df.withColumn(LOAD_ID, lit(load_id)), replace_partitions=True
            )

    def drop_loads(self, name: str, load_ids: Collection[str]) -> None:
        """Drop load partitions written by `append_once`."""
        partitions = ", ".join(
            f"PARTITION ({LOAD_ID} = {_sql_literal(load_id)})" for load_id in load_ids
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS {partitions}"
        )

    def merge_loads(
        self, name: str, load_ids: Collection[str], df: DataFrame, merged_id: str
    ) -> None:
        """Replace `load_ids` with the new load `merged_id`. Both are visible between the write and the drop."""
        self.set_properties(
            name, merging=json.dumps(sorted(load_ids)), merging_into=merged_id
        )
        self._insert(
            name, df.withColumn(LOAD_ID, lit(merged_id)), replace_partitions=True
        )
        self._finish_merge(name)

    def overwrite(
        self, name: str, df: DataFrame, properties: Mapping[str, str] | None = None
    ) -> None:
        """Atomically replace all rows. `df` may read from the table; new columns are added and existing ones kept.

        Table properties, partitioning and bucketing are preserved, unless `properties` replaces them in the same swap.
        """
        self._finish_hand_over(name)
        existed = self._listed(name)
        schema_df = (
            self.read(name).limit(0).unionByName(df, allowMissingColumns=True)
            if existed
            else df
        )
        if properties is None:
            properties = self._notes(name) if existed else {}
        self._drop_if_listed(_STAGED + name)
        self._create(_STAGED + name, _to_nullable_schema(schema_df.schema), properties)
        self._insert(_STAGED + name, df)
        if existed:
            self._rename(name, _RETIRED + name)
            self._finish_hand_over(name)
        else:
            self._rename(_STAGED + name, name)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and return it."""
        self.overwrite(name, df)
        return self.read(name)

    def update(self, name: str, assignments: Mapping[str, Column]) -> None:
        """Apply the column assignments to every row."""
        self.overwrite(name, self.recover(name).withColumns(dict(assignments)))

    def copy(self, source: str, name: str) -> None:
        """Overwrite `name` with an independent copy of the rows in `source`."""
        self.overwrite(name, self.read(source))

    def recover(self, name: str) -> DataFrame:
        """Complete or roll back an interrupted write and return the table. Call this before a read-modify-write."""
        self._finish_hand_over(name)
        self._drop_if_listed(_STAGED + name)
        self._finish_merge(name)
        return self.read(name)

    # Internal helpers

    def _listed(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def _holder(self, name: str) -> str | None:
        """Resolve `name` to the table that holds its rows, which is the staging table during a swap."""
        if self._listed(name):
            return name
        if self._listed(_RETIRED + name) and self._listed(_STAGED + name):
            return _STAGED + name
        return name if self._listed(name) else None

    def _has_load(self, name: str, load_id: str) -> bool:
        partition_spec = f"PARTITION ({LOAD_ID} = {_sql_literal(load_id)})"
        return bool(
            self.spark.sql(
                f"SHOW PARTITIONS {self.qualified(name)} {partition_spec}"
            ).collect()
        )

    def _notes(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        return {
            key.removeprefix(_PROPERTY_PREFIX): value
            for key, value in rows
            if key.startswith(_PROPERTY_PREFIX)
        }

    def _buckets_for(self, records: int) -> int:
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        required_buckets = min(math.ceil(records / RECORDS_PER_BUCKET), max_buckets)
        return int(
            self.spark.conf.get(BUCKETS_SETTING, None)
            or max(shuffle_partitions(self.spark), required_buckets)
        )

    def _create(
        self, name: str, columns: StructType, properties: Mapping[str, str]
    ) -> None:
        partition_by = properties.get("partition_by")
        columns = StructType([field for field in columns if field.name != partition_by])
        layout_ddl = (
            f"PARTITIONED BY ({identifier(partition_by)} string)"
            if partition_by
            else ""
        )
        if "bucket_by" in properties:
            bucket_col = identifier(properties["bucket_by"])
            layout_ddl += f" CLUSTERED BY ({bucket_col}) SORTED BY ({bucket_col}) INTO {int(properties['buckets'])} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({columns.toDDL()}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {layout_ddl} "
            f"TBLPROPERTIES ({_format_properties({'identity': uuid.uuid4().hex, **properties})})"
        )
        self._save_table(name)

    def _adopt(self, name: str, definition: str, location: str) -> None:
        """Register an existing table directory as a managed table.

        Spark creates managed tables only in empty directories, so create it elsewhere and then update its location.
        """
        set_location_sql = f"ALTER SCHEMA {identifier(self.schema)} SET LOCATION"
        self.spark.sql(f"{set_location_sql} {_sql_literal(f'{location}/_empty')}")
        try:
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} {definition}")
        finally:
            self.spark.sql(f"{set_location_sql} {_sql_literal(location)}")
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} SET LOCATION {_sql_literal(f'{location}/{name}')}"
        )
        self._find_partitions(name)

    def _alter(self, name: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} {clause}")
        self._save_table(name)

    def _declare(self, name: str, statement: str) -> None:
        """Execute and persist the DDL of a view or external table, which has no table directory in the warehouse."""
        self.spark.sql(statement)
        if self._lasting:
            self._save(
                f"_views/{name}",
                statement.replace(f"{identifier(self.schema)}.", _SCHEMA_MARK),
            )

    def _save_table(self, name: str) -> None:
        """Persist the table's DDL from the column list onward, so it remains valid after a rename."""
        if self._lasting:
            statement = self.spark.sql(
                f"SHOW CREATE TABLE {self.qualified(name)}"
            ).collect()[0][0]
            self._save(name.lower(), statement[statement.index("(") :])

    def _save(self, folder: str, definition: str) -> None:
        location = self.location()
        write_text(
            self.spark,
            f"{location}/{folder}/{_DEFINITION}",
            definition,
            f"{location}/_drafts",
        )

    def _insert(
        self, name: str, df: DataFrame, replace_partitions: bool = False
    ) -> None:
        table = self.qualified(name)
        write_session = df.sparkSession
        table_schema = self.spark.table(table).schema
        properties = self._notes(name)
        # A micro-batch runs in its own session, and each session caches a table's schema and file listing. A refresh
        # also invalidates the caches that `df` reads from, so refresh before the write only if the schema is stale.
        if (
            write_session is not self.spark
            and write_session.table(table).schema != table_schema
        ):
            write_session.catalog.refreshTable(table)
        if "bucket_by" in properties:
            # Write one file per bucket, not one per bucket per task. Data already partitioned this way is not shuffled.
            df = df.repartition(int(properties["buckets"]), properties["bucket_by"])
        df.to(table_schema).write.insertInto(table, overwrite=replace_partitions)
        if write_session is not self.spark:
            self.spark.catalog.refreshTable(table)

    def _finish_hand_over(self, name: str) -> None:
        if self._listed(_RETIRED + name):
            if not self._listed(name):
                # Otherwise the old table's partitions would point at the new table's data, and dropping it would delete it.
                self._find_partitions(_RETIRED + name)
                self._rename(_STAGED + name, name)
            self._find_partitions(name)
            self._drop_if_listed(_RETIRED + name)

    def _finish_merge(self, name: str) -> list[str]:
        """Drop the source loads of a committed merge, and return the merged load IDs that could still be replayed."""
        properties = self._notes(name)
        pending_ids, merged_ids = (
            json.loads(properties.get(key, "[]")) for key in ("merging", "merged")
        )
        if pending_ids:
            if self._has_load(name, properties["merging_into"]):
                self.drop_loads(name, pending_ids)
                # A stream replays only its last micro-batch.
                latest_by_stream = {
                    re.sub(r"(?<=^[0-9a-f]{16})-\d{8}$", "", load_id): load_id
                    for load_id in sorted(merged_ids + pending_ids)
                }
                merged_ids = list(latest_by_stream.values())
            self.set_properties(name, merging="[]", merged=json.dumps(merged_ids))
        return merged_ids

    def _find_partitions(self, name: str) -> None:
        """Sync catalog partitions with the table's directory. A renamed table still lists their old locations."""
        if "partition_by" in self._notes(name):
            self.spark.sql(f"REPAIR TABLE {self.qualified(name)} SYNC PARTITIONS")

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} RENAME TO {self.qualified(new_name)}"
        )

    def _drop_if_listed(self, name: str) -> None:
        if self._listed(name):
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")


def generate_schema_name() -> str:
    """Return a unique schema name."""
    return f"tierhouse_{uuid.uuid4().hex}"
