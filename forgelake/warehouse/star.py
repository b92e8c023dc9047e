"""Star schema built from silver, so warehouse SQL can query all accounts and repositories, not just the top 100."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.operators.joins import lookup_join
from forgelake.operators.ranking import with_position
from forgelake.storage.folders import Folder
from forgelake.storage.lake import Lake
from forgelake.storage.scratch import materialize, scratch_folder
from forgelake.storage.tables import PartitionedTable, partition_filter

FACT_SCHEMA = "date string, actor_key bigint, repo_key bigint, type string, events bigint, org_events bigint"


class ReferentialIntegrityError(RuntimeError):
    """Raised when a foreign key in the fact table does not match exactly one dimension row."""


@dataclass(frozen=True)
class Dimension:
    """Append-only dimension table mapping natural keys to stable, monotonically increasing surrogate keys."""

    folder: Folder
    key: str
    name: str

    @property
    def schema(self) -> str:
        return f"{self.key} bigint, {self.name} string"

    def read(self) -> DataFrame:
        self.folder.create()
        return self.folder.read_table(self.schema)

    def admit(self, df: DataFrame, scratch: Folder) -> None:
        """Append new natural keys from `df` with surrogate keys. After a partial write, the next run adds the rest."""
        existing_df = self.read()
        max_key = existing_df.agg(F.max(self.key)).first()[0] or 0
        new_df = with_position(
            df.select(self.name).distinct().join(existing_df, self.name, "anti"),
            [self.name],
            scratch,
        )
        keyed_df = new_df.select(
            (F.col("position") + max_key).alias(self.key), self.name
        )
        keyed_df.write.mode("append").parquet(self.folder.path)

    def check(self, facts: DataFrame) -> None:
        unique_keys = self.read().groupBy(self.key).count().filter("count = 1")
        if (
            violation := facts.select(self.key)
            .distinct()
            .join(unique_keys, self.key, "anti")
            .first()
        ):
            raise ReferentialIntegrityError(
                f"{self.key} {violation[0]} does not have exactly one row in {self.folder.path}"
            )


class StarSchema:
    """`dim_accounts`, `dim_repos` and `fact_activity` (event counts per archive date, account, repository and type)."""

    def __init__(self, lake: Lake):
        self.dimensions = {
            "dim_accounts": Dimension(
                lake.warehouse / "dim_accounts", "actor_key", "actor_login"
            ),
            "dim_repos": Dimension(
                lake.warehouse / "dim_repos", "repo_key", "repo_name"
            ),
        }
        self.facts = PartitionedTable(
            lake.warehouse / "fact_activity", FACT_SCHEMA, ["date"]
        )

    def load(self, silver: DataFrame, dates: Collection[str]) -> None:
        """Overwrite the fact partitions for `dates`, reading only those dates. Existing surrogate keys never change."""
        partitions = [(date,) for date in dates]
        activity = silver.filter(partition_filter(["date"], partitions)).groupBy(
            "date", "actor_login", "repo_name", "type"
        )
        activity = activity.agg(
            F.count("*").alias("events"), F.count("org").alias("org_events")
        )
        self.facts.folder.create()
        with scratch_folder(silver.sparkSession) as scratch:
            facts = activity = materialize(activity, scratch)
            for dimension in self.dimensions.values():
                dimension.admit(activity, scratch)
                facts = lookup_join(facts, dimension.read(), dimension.name)
            self.facts.replace(facts, partitions)
        for dimension in self.dimensions.values():
            dimension.check(self.facts.read(partitions))

    def stored_tables(self) -> dict[str, tuple[Folder, str, tuple[str, ...]]]:
        """Return the folder, schema and partition columns of each table that exists in storage."""
        tables = {
            name: (dimension.folder, dimension.schema, ())
            for name, dimension in self.dimensions.items()
        }
        tables["fact_activity"] = (
            self.facts.folder,
            FACT_SCHEMA,
            self.facts.partition_by,
        )
        return {
            name: definition
            for name, definition in tables.items()
            if definition[0].exists()
        }
