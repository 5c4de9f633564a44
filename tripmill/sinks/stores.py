"""Keyed merge-on-read Parquet tables that are updated incrementally.

Late reports touch nearly every month on nearly every day, so time partitioning would not avoid
rewriting history. Instead, each load writes only its changed rows, and readers take the latest row
per key. The base of a large table is bucketed by Spark on a hash of its key, so joins broadcast or
shuffle the incoming or changed rows and never shuffle the base itself.

    <store>/<table>/base-0/        full snapshot of the table
    <store>/<table>/changes-001/   rows changed by a later load

An empty `_load-...` marker file in the first table's folder commits a load atomically across all
tables. Folders are reused in rotation, which bounds the number of folders and markers.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.dedup import deduplicate
from tripmill.operators.evaluation import compute_metrics
from tripmill.operators.joins import can_broadcast, estimate_broadcast_bytes
from tripmill.sinks.datasets import replace_dataset
from tripmill.sources.tables import empty_dataframe
from tripmill.storage import PARQUET_OPTIONS, Location

# Change folders are compacted into one at this limit, without rewriting the base.
MAX_CHANGE_FOLDERS = 32
# The base is rewritten once the changes exceed both this fraction of its size and this many bytes.
REWRITE_THRESHOLD = 0.25
REWRITE_BYTES = 64 * 1024 * 1024

_BUCKET_BYTES = 256 * 1024 * 1024
_FILTER_SLOTS = 2**20
_LOAD_MARKER_PREFIX = "_load-"
_METADATA_COLUMNS = ("is_deleted", "age", "key_hash")


@dataclass(frozen=True)
class Table:
    """A table with one row per key, using null-safe key equality.

    For large tables, `bucket_by` lists the key columns (some or all) that are used for lookups.
    """

    name: str
    schema: str
    keys: Sequence[str]
    bucket_by: Sequence[str] = ()


@dataclass(frozen=True)
class _StoreVersion:
    """Store state after load `number`: its `base` plus changes from load `first_change` onwards."""

    number: int
    base: int
    first_change: int
    buckets: int

    @property
    def base_folder(self) -> str:
        return f"base-{self.base % 2}"

    @property
    def change_folders(self) -> list[str]:
        load_numbers = range(self.first_change, self.number + 1)
        return [
            f"changes-{number % (2 * MAX_CHANGE_FOLDERS):03}" for number in load_numbers
        ]

    @property
    def newest_folder(self) -> str:
        return [self.base_folder, *self.change_folders][-1]


class Store:
    """Tables that are committed together. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str, *tables: Table):
        self._spark = spark
        self._path = path
        self._tables = tables

    def read(self, table: Table) -> DataFrame:
        """Return a table as of the last committed load.

        The result stays valid until its folders are reused: for nearly `MAX_CHANGE_FOLDERS`
        further loads, or until the base has been rewritten twice.
        """
        return Snapshot(self._spark, self._path, self._state()).read(table)

    @contextmanager
    def load(self) -> Iterator["Load"]:
        """Update each table once. Nothing shows unless the block ends without an error."""
        if before := self._state():
            before = self._compacted(before)
            after = replace(before, number=before.number + 1)
        else:
            after = _StoreVersion(0, 0, 1, self._buckets_for(0))
        with self._advance(before, after) as load:
            yield load

    def _compacted(self, before: _StoreVersion) -> _StoreVersion:
        """Compact changes into the base if they are large, or into one folder if there are many."""
        next_number = before.number + 1
        change_bytes = self._bytes(before.change_folders)
        base_bytes = (
            self._bytes([before.base_folder]) if change_bytes > REWRITE_BYTES else None
        )
        if base_bytes is not None and change_bytes > REWRITE_THRESHOLD * base_bytes:
            after = _StoreVersion(
                next_number,
                before.base + 1,
                next_number + 1,
                self._buckets_for(base_bytes + change_bytes),
            )
            with self._advance(before, after) as load:
                for table in self._tables:
                    load.rewrite(table)
            return after
        if len(before.change_folders) < MAX_CHANGE_FOLDERS:
            return before
        after = replace(before, number=next_number, first_change=next_number)
        with self._advance(before, after) as load:
            for table in self._tables:
                load.upsert(
                    table,
                    _latest_per_key(load.changes(table), table),
                    F.col("is_deleted"),
                )
        return after

    @contextmanager
    def _advance(
        self, before: _StoreVersion | None, after: _StoreVersion
    ) -> Iterator["Load"]:
        load = Load(self._spark, self._path, before, after)
        yield load
        if sorted(load.written) != sorted(table.name for table in self._tables):
            raise ValueError(
                f"a load must write each table once, but wrote {load.written}"
            )
        marker = _LOAD_MARKER_PREFIX + "-".join(
            f"{value:012}" for value in astuple(after)
        )
        self._at(self._tables[0], after.newest_folder, marker).make_empty_file()

    def _state(self) -> _StoreVersion | None:
        marker = self._at(self._tables[0]).last_child(f"*/{_LOAD_MARKER_PREFIX}*")
        return (
            _StoreVersion(
                *map(int, marker.removeprefix(_LOAD_MARKER_PREFIX).split("-"))
            )
            if marker
            else None
        )

    def _buckets_for(self, size_bytes: int) -> int:
        shuffle_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return min(max(shuffle_partitions, size_bytes // _BUCKET_BYTES), 100_000)

    def _bytes(self, folders: list[str]) -> int:
        return sum(
            self._at(table, name).size_bytes()
            for table in self._tables
            for name in folders
        )

    def _at(self, table: Table, *path_parts: str) -> Location:
        return Location(self._spark, "/".join([self._path, table.name, *path_parts]))


class Snapshot:
    """A read-only view of a store's tables as of a given load, or before the first load."""

    def __init__(self, spark: SparkSession, path: str, state: _StoreVersion | None):
        self._spark = spark
        self._path = path
        self._state = state

    def read(self, table: Table) -> DataFrame:
        """Return the full table with its changes applied."""
        base = self._base(table)
        changes = self.changes(table)
        if changes is None or not table.bucket_by:
            return _merge_changes(base, changes, table)
        key = F.struct(*table.keys)
        changed_keys = self._beside_base(
            changes.select("key_hash", key).toDF("wanted", "at")
        )
        # Use `between`: an equality would make `key` a join key and Spark would ignore the buckets.
        is_changed = (F.col("key_hash") == F.col("wanted")) & key.between(
            F.col("at"), F.col("at")
        )
        unchanged = base.join(changed_keys, is_changed, "left_anti").drop(
            *_METADATA_COLUMNS
        )
        return unchanged.unionByName(_merge_changes(base.limit(0), changes, table))

    def look_up(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the rows of a bucketed table that match the `bucket_by` keys in `rows`.

        Only hashes are compared, so a rare collision also returns all rows of another key.
        """
        base = self._base(table)
        changes = self.changes(table)
        if self._state is None:
            return base.drop(*_METADATA_COLUMNS)
        hashes = rows.select(F.xxhash64(*table.bucket_by).alias("wanted"))
        hashes = self._beside_base(hashes, repeated=True)

        def filter_by_hash(df: DataFrame) -> DataFrame:
            return df.join(hashes, F.col("key_hash") == F.col("wanted"), "left_semi")

        return _merge_changes(
            filter_by_hash(base),
            None if changes is None else filter_by_hash(changes),
            table,
        )

    def keys_with(self, table: Table, column: str, rows: DataFrame) -> DataFrame:
        """Return the `bucket_by` keys of all stored row versions that match `rows` on `column`.

        The values are broadcast as a fixed-size hash filter, so false positives are possible.
        """
        slot = F.pmod(F.xxhash64(column), F.lit(_FILTER_SLOTS))
        columns = [*table.bucket_by, column]
        stored = self._base(table).select(columns)
        changes = self.changes(table)
        if changes is not None:
            stored = stored.union(changes.select(columns))
        slots = F.broadcast(rows.select(slot.alias("wanted")).distinct())
        return stored.join(slots, slot == F.col("wanted"), "left_semi").drop(column)

    def changes(self, table: Table) -> DataFrame | None:
        """Return rows written since the base, with metadata columns, or None if there are none."""
        if self._state is None or not self._state.change_folders:
            return None
        folders = [
            f"{self._path}/{table.name}/{name}" for name in self._state.change_folders
        ]
        return self._spark.read.schema(_schema_with_metadata(table)).parquet(*folders)

    def _base(self, table: Table) -> DataFrame:
        spark = self._spark
        schema = _schema_with_metadata(table)
        if self._state is None:
            return empty_dataframe(spark, schema)
        folder = f"{self._path}/{table.name}/{self._state.base_folder}"
        if not table.bucket_by:
            return spark.read.schema(schema).parquet(folder).filter("NOT is_deleted")
        with _temporary_table(spark) as name:
            layout = f"USING parquet CLUSTERED BY (key_hash) INTO {self._state.buckets} BUCKETS"
            spark.sql(
                f"CREATE TABLE {name} ({schema}) {layout} LOCATION {{folder}}",
                folder=folder,
            )
            return spark.table(name).filter("NOT is_deleted")

    def _beside_base(self, rows: DataFrame, repeated: bool = False) -> DataFrame:
        """Broadcast `rows` if small enough; otherwise repartition to match the base's buckets."""
        size_bytes = compute_metrics(rows, size=estimate_broadcast_bytes(rows))["size"]
        num_buckets = self._state.buckets
        if can_broadcast(size_bytes):
            return F.broadcast(rows)
        repartitioned = (rows.distinct() if repeated else rows).repartition(
            num_buckets, "wanted"
        )
        return repartitioned.hint(
            "shuffle_hash" if can_broadcast(size_bytes // num_buckets) else "merge"
        )


class Load(Snapshot):
    """A single store transaction. Reads see the tables as they were before the load."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        before: _StoreVersion | None,
        after: _StoreVersion,
    ):
        super().__init__(spark, path, before)
        self._after = after
        self.is_first = before is None
        self.written: list[str] = []

    def dealt(self, table: Table, rows: DataFrame) -> DataFrame:
        """Add `key_hash` and repartition the rows to match the table's buckets.

        As long as that column is kept, neither grouping by it nor `upsert` needs another shuffle.
        """
        hashed = rows.withColumn("key_hash", F.xxhash64(*table.bucket_by))
        return hashed.repartition(self._after.buckets, "key_hash")

    def rewrite(self, table: Table) -> None:
        """Compact a table's base and changes into a new base, shuffling each row once."""
        if not table.bucket_by:
            self.upsert(table, self.read(table))
            return
        rows = self.dealt(table, self._base(table).unionByName(self.changes(table)))
        latest = deduplicate(rows, ["key_hash", *table.keys], order_by=["age"])
        self.upsert(table, latest.filter("NOT is_deleted"))

    def upsert(
        self, table: Table, rows: DataFrame, delete_if: Column | bool = False
    ) -> DataFrame:
        """Insert, update or delete rows by key, and return the rows as written.

        Columns outside the table's schema are returned too, but are not visible to table readers.
        Rows from `dealt` keep their `key_hash`, and stay bucketed when written as a base.
        """
        self.written.append(table.name)
        after = self._after
        metadata = (
            F.lit(delete_if),
            F.lit(-after.number),
            F.xxhash64(*table.bucket_by or table.keys),
        )
        with_metadata = rows.withColumns(
            dict(zip(_METADATA_COLUMNS, metadata, strict=True))
        )
        folder = f"{self._path}/{table.name}/{after.newest_folder}"
        is_bucketed = "key_hash" in rows.columns
        added_columns = [
            column
            for column in _METADATA_COLUMNS
            if not (is_bucketed and column == "key_hash")
        ]
        if after.change_folders or not table.bucket_by:
            return replace_dataset(with_metadata, folder).drop(*added_columns)
        writer = (
            with_metadata if is_bucketed else self.dealt(table, with_metadata)
        ).write.mode("overwrite")
        writer = writer.options(**PARQUET_OPTIONS).bucketBy(after.buckets, "key_hash")
        with _temporary_table(self._spark) as name:
            writer.saveAsTable(name, "parquet", path=folder)
            return self._spark.table(name).drop(*added_columns)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, because Spark tracks bucketing only in the catalog."""
    name = f"tripmill_base_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _schema_with_metadata(table: Table) -> str:
    return f"{table.schema}, is_deleted boolean, age int, key_hash long"


def _latest_per_key(rows: DataFrame, table: Table) -> DataFrame:
    return deduplicate(rows, table.keys, order_by=["age"])


def _merge_changes(
    base: DataFrame, changes: DataFrame | None, table: Table
) -> DataFrame:
    """Return the latest row per key, dropping keys whose latest row is a tombstone."""
    rows = (
        base if changes is None else _latest_per_key(base.unionByName(changes), table)
    )
    return rows.filter("NOT is_deleted").drop(*_METADATA_COLUMNS)
