"""The folder layout of a data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake import schemas
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import new_folder
from forgelake.storage.tables import EventTable
from forgelake.storage.versions import SnapshotTable


class GoldStore:
    """The gold tables. Each overwrite is staged as a new snapshot and committed only once complete."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.folder / name, schemas.GOLD_SCHEMAS[name])

    def has(self, name: str) -> bool:
        return self.table(name).current() is not None

    def read(self, name: str) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if the table was never written."""
        return self.table(name).read()

    def write(self, name: str, df: DataFrame) -> None:
        self.table(name).replace(df)


class Lake:
    """All data for one archive source, under a single root on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.raw = self.root / "raw"
        self.bronze = EventTable(self.root / "bronze", schemas.BRONZE_SCHEMA)
        self.silver = EventTable(self.root / "silver", schemas.SILVER_SCHEMA)
        self.gold = GoldStore(self.root / "gold")
        self.warehouse = self.root / "warehouse"
        self.marts = self.root / "marts"
        self.models = self.root / "models"
        self.live = self.root / "live"
        self.quarantine = self.root / "quarantine"
        self.control = self.root / "control"

    @classmethod
    def fresh(cls, spark: SparkSession) -> Lake:
        """Return an empty lake in the cluster's shared folder, for runs that need no fixed output path."""
        return cls(spark, new_folder(spark).path)
