"""Publish a store's tables to the Spark catalog, keeping them available to readers during updates.

Each table version is written once to its final directory and registered as an external table.
The public name is a view over the current version. Updating that view is a single atomic catalog change,
so readers see either the complete old version or the new one, and no files are copied on an object store::

    SELECT * FROM tripclock_3fa85f64c1d2.clean_trips WHERE pickup_month = 3

The store commits first and is the source of truth. If the catalog is stale, because a job was interrupted
or the catalog is session-scoped, it is refreshed when the table is next opened.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripclock.functions.sqltext import literal, quoted
from tripclock.sources.store import IN_PLACE, Store, Version

# Config key for the target database. If unset, each output directory gets a database named from its path hash.
DATABASE_SETTING = "spark.tripclock.database"
# Number of versions retained in the catalog, so running queries can finish while their table is replaced.
READABLE_VERSIONS = 2


class Catalog:
    """Publishes one store's tables to a Spark ``database``."""

    def __init__(self, store: Store, database: str | None = None) -> None:
        self.store, self.spark = store, store.spark
        default_database = f"tripclock_{hashlib.sha256(store.files.uri(store.root).encode()).hexdigest()[:12]}"
        self.database = (
            database or self.spark.conf.get(DATABASE_SETTING, None) or default_database
        )

    def identifier(self, name: str) -> str:
        """Return the quoted, database-qualified identifier of the table or view ``name``."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        label: str | None = None,
    ) -> None:
        """Replace the table ``name`` with ``df``, which may have a different schema and may read from that table."""
        metadata = {"schema": df.schema.jsonValue(), "partition_by": list(partition_by)}
        with self.store.new_document(name, metadata, label) as version_dir:
            df.write.parquet(f"{version_dir}/rows", partitionBy=list(partition_by))
        self._catch_up(name)

    def table(self, name: str) -> DataFrame:
        """Return the current version of ``name`` and register a temporary view under its unqualified name."""
        self._catch_up(name)
        return self._opened(name)

    def view(self, name: str, query: str) -> DataFrame:
        """Create or update the view ``name`` from a ``query`` on published tables. It reflects their latest versions."""
        self._define(name, query)
        return self._opened(name)

    def register(
        self,
        name: str,
        table_dir: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register the Parquet files in ``table_dir`` as an external table and recover its existing partitions."""
        database_location = literal(self.store.files.uri(self.store.path("_database")))
        table = self.identifier(name)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        columns = schema.toNullable().toDDL()
        location = literal(self.store.files.uri(table_dir))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {database_location}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {partition_clause} LOCATION {location}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(table)

    def retired_folders(self, name: str) -> list[str]:
        """Return the directories of versions of ``name`` that have expired from the catalog and can be deleted."""
        expired_versions = self.store.versions(name)[:-READABLE_VERSIONS]
        return [
            self.store.written_folder(name, version)
            for version in expired_versions
            if version.mode == IN_PLACE
        ]

    def _opened(self, name: str) -> DataFrame:
        df = self.spark.table(self.identifier(name))
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {quoted(name)} AS SELECT * FROM {self.identifier(name)}"
        )
        return df

    def _define(self, name: str, query: str) -> None:
        # CREATE OR REPLACE is not atomic: it drops the view before recreating it.
        command = (
            "ALTER VIEW"
            if self.spark.catalog.tableExists(self.identifier(name))
            else "CREATE VIEW IF NOT EXISTS"
        )
        self.spark.sql(f"{command} {self.identifier(name)} AS {query}")

    def _shows(self, name: str, version: Version) -> bool:
        view = self.identifier(name)
        exists = self.spark.catalog.tableExists(view)
        return (
            exists
            and _table_name(name, version)
            in self.spark.sql(f"SHOW CREATE TABLE {view}").collect()[0][0]
        )

    def _catch_up(self, name: str) -> None:
        """Point the view ``name`` at the latest commit. Each step is idempotent, and concurrent commits are picked up."""
        while not self._shows(name, version := self.store.current_version(name)):
            metadata = self.store.document(name, version)
            table = _table_name(name, version)
            schema = StructType.fromJson(metadata["schema"])
            self.register(
                table,
                f"{self.store.written_folder(name, version)}/rows",
                schema,
                metadata["partition_by"],
            )
            self._define(
                name,
                f"SELECT {', '.join(map(quoted, schema.names))} FROM {self.identifier(table)}",
            )
            if version.number > READABLE_VERSIONS:
                expired_table = _table_name(
                    name, self.store.version(name, version.number - READABLE_VERSIONS)
                )
                # The table is external, so dropping it does not delete its files.
                self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier(expired_table)}")


def _table_name(name: str, version: Version) -> str:
    return f"{name}_{version.staged.replace('-', '_')}"
