"""Warehouse that exposes copies of the gold tables and the star schema in a Spark catalog database."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame

from forgelake import schemas
from forgelake.plans.gold import replace_tables, table_sizes
from forgelake.storage.folders import Folder
from forgelake.storage.lake import GoldStore, Lake
from forgelake.warehouse.star import StarSchema

log = logging.getLogger(__name__)

_catalog_lock = Lock()


class WarehouseNotBuilt(RuntimeError):
    """Raised when a warehouse table is requested before a rebuild has loaded it."""


class Warehouse:
    """Serving layer over copies of the gold tables, so a load can replace gold without affecting readers.

    The database name is derived from the lake's path unless `database` is given. Table files are stored in the
    lake, so a session without a persistent metastore can re-register them.
    """

    def __init__(self, lake: Lake, database: str | None = None):
        self._lake = lake
        self._spark = lake.spark
        self._files = GoldStore(lake.warehouse)
        self.database = (
            database
            or f"forgelake_{hashlib.sha256(lake.root.uri.encode()).hexdigest()[:12]}"
        )

    def rebuild(
        self, gold: GoldStore | None = None, tables: Sequence[str] = schemas.GOLD_TABLES
    ) -> DataFrame:
        """Create or replace `tables` from `gold` (default: the lake's gold store) and return a per-table report.

        A table missing from gold is `skipped` with a warning and keeps its previous data. A table whose write
        fails also keeps its previous data and is named in the resulting `TableReplaceError`.
        """
        gold = gold or self._lake.gold
        available = [name for name in tables if gold.has(name)]
        for name in sorted(set(tables) - set(available)):
            log.warning("gold has no %s; the warehouse keeps its older table", name)
        try:
            replace_tables(self._files, gold.read, available)
        finally:
            with _catalog_lock:
                self._attach_copies(tables)
        report = {
            (name, "loaded" if name in available else "skipped"): self._files.read(name)
            for name in tables
        }
        return table_sizes(report, ("table_name", "status"))

    def missing_tables(self) -> list[str]:
        """Return the tables that have never been loaded. The warehouse is ready when the list is empty."""
        return [name for name in schemas.GOLD_TABLES if not self._files.has(name)]

    def table(self, name: str) -> DataFrame:
        folder = self._files.table(name).current()
        if not folder:
            raise WarehouseNotBuilt(
                f"the warehouse has no table {name}: run a load, then rebuild the warehouse"
            )
        return folder.read_table(schemas.GOLD_SCHEMAS[name])

    def sql(
        self, query: str, parameters: dict[str, Any] | list | None = None
    ) -> DataFrame:
        """Run Spark SQL with unqualified warehouse table names, binding `:name` or `?` parameter markers."""
        catalog = self._spark.catalog
        with _catalog_lock:
            self._attach_copies(schemas.GOLD_TABLES)
            for name, definition in StarSchema(self._lake).stored_tables().items():
                self._attach(name, *definition)
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(self.database)
            try:
                return self._spark.sql(query, parameters)
            finally:
                catalog.setCurrentDatabase(previous_database)

    def _attach_copies(self, names: Sequence[str]) -> None:
        location = self._lake.warehouse.qualified_path
        self._spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [self.database, location],
        )
        for name in names:
            if folder := self._files.table(name).current():
                self._attach(name, folder, schemas.GOLD_SCHEMAS[name])

    def _attach(
        self, name: str, folder: Folder, schema: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Register an external table or update its location, as another session may have written newer files."""
        table = f"`{self.database}`.{name}"
        location = [folder.qualified_path]
        if self._spark.catalog.tableExists(table):
            self._spark.sql(f"ALTER TABLE {table} SET LOCATION ?", location)
        else:
            partition_clause = (
                f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            )
            self._spark.sql(
                f"CREATE TABLE {table} ({schema}) USING parquet {partition_clause} LOCATION ?",
                location,
            )
        if partition_by:
            self._spark.catalog.recoverPartitions(table)
