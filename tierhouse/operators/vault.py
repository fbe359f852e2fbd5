"""Data Vault hubs, links and satellites.

Each entity is defined once, as a `Hub` or `Link`, so that its hash key is the same in every table. Every row
has the audit columns `load_datetime` and `record_source`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import IntegralType

from tierhouse.functions.hashing import business_key, hash_key
from tierhouse.functions.timestamps import TimestampLike, utc_timestamp_lit
from tierhouse.operators.dedupe import keep_latest
from tierhouse.operators.history import detect_changes
from tierhouse.operators.joins import filter_new_keys
from tierhouse.operators.profiling import union_by_name

AUDIT_COLUMNS = ("load_datetime", "record_source")


@dataclass(frozen=True)
class Hub:
    """A business entity, defined by its hash key column and its business key column."""

    hash_column: str
    key: str

    def hash(self) -> Column:
        return hash_key(self.key).alias(self.hash_column)

    def rows(self, df: DataFrame) -> DataFrame:
        """Build hub rows from distinct business keys that already have audit columns."""
        return df.select(self.hash(), self.key, *AUDIT_COLUMNS)


@dataclass(frozen=True)
class Link:
    """A relationship between hubs. `own_keys` are degenerate keys, such as an order number, that have no hub."""

    hash_column: str
    own_keys: tuple[str, ...]
    hubs: tuple[Hub, ...]

    @property
    def keys(self) -> list[str]:
        return [*self.own_keys, *(hub.key for hub in self.hubs)]

    def hash(self) -> Column:
        return hash_key(*self.keys).alias(self.hash_column)

    def canonical(self, records: DataFrame) -> DataFrame:
        """Normalize the hubs' business keys so rows can be grouped by them, which is far cheaper than by hash key."""
        non_integer_keys = [
            hub.key
            for hub in self.hubs
            if not isinstance(records.schema[hub.key].dataType, IntegralType)
        ]
        return records.withColumns({key: business_key(key) for key in non_integer_keys})

    def rows(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Build link rows from distinct relationships that already have audit columns, appending `extra_columns`."""
        hub_hashes = (hub.hash() for hub in self.hubs)
        return df.select(
            self.hash(), *self.own_keys, *hub_hashes, *AUDIT_COLUMNS, *extra_columns
        )


def with_audit_columns(
    df: DataFrame, load_time: TimestampLike, record_source: str
) -> DataFrame:
    """Add the `load_datetime` and `record_source` audit columns."""
    return df.withColumns(
        {
            "load_datetime": utc_timestamp_lit(load_time),
            "record_source": lit(record_source),
        }
    )


def build_hub_snapshot(
    records: DataFrame, hub: Hub, load_time: TimestampLike, record_source: str
) -> DataFrame:
    """Return one row per distinct raw business key, with its hash key."""
    return hub.rows(
        with_audit_columns(records.select(hub.key).distinct(), load_time, record_source)
    )


def build_link_snapshot(
    records: DataFrame, link: Link, load_time: TimestampLike, record_source: str
) -> DataFrame:
    """Return one row per distinct relationship, with the link's hash key and those of its hubs.

    Rows are sorted by hub key, so a file stores the first hub's hash only once for each run of rows.
    Range partitioning on all keys still spreads a skewed hub key across many tasks.
    """
    sort_keys = [*(hub.key for hub in link.hubs), *link.own_keys]
    relationships = (
        link.canonical(records)
        .select(*sort_keys)
        .repartitionByRange(*sort_keys)
        .distinct()
    )
    return link.rows(
        with_audit_columns(
            relationships.sortWithinPartitions(*sort_keys), load_time, record_source
        )
    )


def build_satellite_snapshot(
    records: DataFrame,
    parent: Hub | Link,
    attributes: Sequence[str],
    load_time: TimestampLike,
    record_source: str,
) -> DataFrame:
    """Return each record's attributes with its parent's hash key, without filtering or deduplication."""
    return with_audit_columns(
        records.select(parent.hash(), *attributes), load_time, record_source
    )


def union_source_keys(
    keys: Sequence[str], sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the keys and `loaded_at` of several feeds, adding each source's name as `record_source`."""
    return union_by_name(
        records.select(*keys, "loaded_at", lit(source).alias("record_source"))
        for source, records in sources.items()
    )


def get_first_seen_keys(
    df: DataFrame, keys: Sequence[str], source_priority: Sequence[str]
) -> DataFrame:
    """Return each key's earliest `load_datetime` and its source. Ties go to the first source in `source_priority`."""
    first_seen_by_source = {
        source: F.min(when(col("record_source") == source, col("load_datetime")))
        for source in source_priority
    }
    first_seen = F.min("load_datetime")
    first_source = coalesce(
        *(
            when(seen_at == first_seen, source)
            for source, seen_at in first_seen_by_source.items()
        )
    )
    return df.groupBy(*keys).agg(
        first_seen.alias("load_datetime"), first_source.alias("record_source")
    )


def filter_unseen_states(satellite: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose `hash_diff` is new for their key. Reversions to an earlier state are excluded."""
    return filter_new_keys(batch, satellite, [key, "hash_diff"])


def filter_changed_states(
    satellite: DataFrame, states: DataFrame, key: str
) -> DataFrame:
    """Return the states whose `hash_diff` differs from the previous one, including reversions to an earlier state.

    `states` may span any number of loads, all later than the satellite's rows. It must have one row per key and
    `load_datetime`, and no null keys.
    """
    current = get_current_rows(satellite.join(states, key, "left_semi"), key)
    timeline = current.withColumn("_new", lit(False)).unionByName(
        states.withColumn("_new", lit(True))
    )
    return (
        detect_changes(timeline, [key], "load_datetime", ["hash_diff"])
        .filter("_new")
        .drop("_new")
    )


def get_current_rows(satellite: DataFrame, key: str) -> DataFrame:
    """Return the most recently loaded row for each key."""
    return keep_latest(satellite, [key], ["load_datetime"])
