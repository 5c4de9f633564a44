"""Tables in the session's catalog, which analysts and dashboards query by name.

Each load writes to a folder separate from the live data and then switches the table's location:

    <dataset>/trips.loads/0/                     data files for one load
    <dataset>/trips.loads/0/_load-000000000003   commit marker for that load
"""

import uuid
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill.schema import quoted
from tripmill.sinks.datasets import replace_dataset
from tripmill.sources.tables import empty_dataframe
from tripmill.storage import Location, create_work_folder

# Loads rotate through this many folders, so an in-flight query survives the next two loads.
_FOLDERS_PER_TABLE = 3
_LOADS_DIR = ".loads"
_LOAD_MARKER_PREFIX = "_load-"


@dataclass(frozen=True)
class Warehouse:
    """A dataset (database) of tables, stored at `location` or the catalog's default location."""

    dataset: str
    location: str | None = None

    def __post_init__(self):
        if not self.dataset:
            raise ValueError("the warehouse dataset needs a name")
        if set(self.location or "") & set("*?[]{}\\"):
            raise ValueError(f"Spark would read {self.location} as a glob pattern")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Return a temporary dataset whose files are kept until the application ends."""
        return cls(
            f"tripmill_{uuid.uuid4().hex}", create_work_folder(spark, "warehouse")
        )

    def table_name(self, table: str) -> str:
        """Return the quoted, database-qualified name of a table."""
        return f"{quoted(self.dataset)}.{quoted(table)}"

    def create(self, spark: SparkSession) -> None:
        """Create the dataset if it does not exist."""
        statement = f"CREATE DATABASE IF NOT EXISTS {quoted(self.dataset)}"
        if self.location:
            spark.sql(statement + " LOCATION {location}", location=self.location)
        else:
            spark.sql(statement)

    def replace_table(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace a table, creating the dataset if needed, and return the table.

        The old data stays readable during the write and remains in place if the write fails.
        """
        spark = df.sparkSession
        self.create(spark)
        last_load = self._last_load(spark, table)
        load_number = 0 if last_load is None else last_load + 1
        folder = self._folder(spark, table, load_number)
        stored = replace_dataset(df, folder)
        Location(
            spark, f"{folder}/{_LOAD_MARKER_PREFIX}{load_number:012}"
        ).make_empty_file()
        self._point(spark, table, folder, stored.schema)
        return spark.table(self.table_name(table))

    def reattach(self, spark: SparkSession) -> list[str]:
        """Register every stored table at its last committed load, and return the table names.

        Use this to restore lost catalog entries. No data is copied and no files are changed.
        """
        self.create(spark)
        tables = []
        for name in Location(spark, self._root(spark)).names(f"*{_LOADS_DIR}"):
            table = name.removesuffix(_LOADS_DIR)
            if (load_number := self._last_load(spark, table)) is not None:
                folder = self._folder(spark, table, load_number)
                self._point(spark, table, folder, spark.read.parquet(folder).schema)
                tables.append(table)
        return tables

    def last_loaded(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """Read a table's last committed load with `schema`; the result is empty if there is none."""
        self.create(spark)
        if (load_number := self._last_load(spark, table)) is None:
            return empty_dataframe(spark, schema)
        return spark.read.schema(schema).parquet(
            self._folder(spark, table, load_number)
        )

    def _point(
        self, spark: SparkSession, table: str, folder: str, schema: StructType
    ) -> None:
        """Atomically switch the table's location if its schema matches; otherwise recreate it."""
        name = self.table_name(table)
        catalog = spark.catalog
        is_external = (
            catalog.tableExists(name) and catalog.getTable(name).tableType == "EXTERNAL"
        )
        if is_external and spark.table(name).schema == schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {{folder}}", folder=folder)
        else:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            catalog.createTable(name, folder, "parquet", schema)
        catalog.refreshTable(name)

    def _last_load(self, spark: SparkSession, table: str) -> int | None:
        marker = Location(spark, f"{self._root(spark)}/{table}{_LOADS_DIR}").last_child(
            f"*/{_LOAD_MARKER_PREFIX}*"
        )
        return int(marker.removeprefix(_LOAD_MARKER_PREFIX)) if marker else None

    def _folder(self, spark: SparkSession, table: str, load_number: int) -> str:
        return f"{self._root(spark)}/{table}{_LOADS_DIR}/{load_number % _FOLDERS_PER_TABLE}"

    def _root(self, spark: SparkSession) -> str:
        return unquote(spark.catalog.getDatabase(self.dataset).locationUri)
