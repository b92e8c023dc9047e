"""Versioned tables that tolerate failed writes and replayed batches.

Folders are reused in rotation, and a write is committed only once its version marker exists. This keeps storage
bounded and leaves the last committed version intact after a failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.operators.frames import union_by_name
from forgelake.session import create_small_df
from forgelake.storage.folders import Folder

_VERSION_MARKER_PREFIX = "_version-"


class SnapshotTable:
    """A table that is fully overwritten on each write. A new snapshot may be derived from the current one."""

    def __init__(self, folder: Folder, schema: str):
        self._folder = folder
        self._schema = schema

    def version(self) -> int:
        """Return the current version, or -1 if none has been committed."""
        return max(_list_versions(self._folder), default=-1)

    def current(self) -> Folder | None:
        """Return the folder of the current snapshot, if any."""
        slots = _list_versions(self._folder)
        return slots[max(slots)] if slots else None

    def read(self) -> DataFrame:
        slot = self.current()
        return (
            slot.read_table(self._schema)
            if slot
            else create_small_df(self._folder.spark, [], self._schema)
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write `df` as `version` (the next by default). No-op if the table is already at or past that version."""
        slots = _list_versions(self._folder)
        latest = max(slots, default=-1)
        version = latest + 1 if version is None else version
        if version > latest:
            inactive_slot = next(
                slot
                for slot in (self._folder / "a", self._folder / "b")
                if slot != slots.get(latest)
            )
            _write_version(inactive_slot, df, version)


class Journal:
    """A log of versioned batches waiting to be merged into a table. Batches up to `merged_version` are ignored."""

    def __init__(self, folder: Folder, schema: str):
        self._folder = folder
        self._schema = schema

    def versions(self, merged_version: int = -1) -> list[int]:
        return sorted(
            version
            for version in _list_versions(self._folder)
            if version > merged_version
        )

    def batches(self, merged_version: int) -> dict[int, DataFrame]:
        slots = _list_versions(self._folder)
        return {
            version: slot.read_table(self._schema)
            for version, slot in slots.items()
            if version > merged_version
        }

    def append(self, df: DataFrame, version: int, merged_version: int) -> None:
        """Append a batch. No-op if the journal is already at or past `version`."""
        pending_versions = self.versions(merged_version)
        if version > max(pending_versions, default=merged_version):
            _write_version(self._folder / str(len(pending_versions)), df, version)


class UpsertTable:
    """A merge-on-read table for scattered updates that would otherwise rewrite every partition.

    Each batch is appended to a journal. Reads return the latest row per key, and the journal is merged
    into the base snapshot every `fold_after` batches.
    """

    def __init__(
        self, folder: Folder, schema: str, keys: Sequence[str], fold_after: int = 24
    ):
        self._base = SnapshotTable(folder / "base", schema)
        self._changes = Journal(folder / "changes", schema)
        self._keys = list(keys)
        self._fold_after = fold_after

    def read(self) -> DataFrame:
        base_df = self._base.read()
        dfs_by_version = self._changes.batches(self._base.version())
        if self._base.version() >= 0:
            dfs_by_version[-1] = base_df
        if len(dfs_by_version) <= 1:
            return next(iter(dfs_by_version.values()), base_df)
        union_df = union_by_name(
            df.withColumn("version", F.lit(version))
            for version, df in dfs_by_version.items()
        )
        latest_row = F.max_by(
            F.struct(*base_df.drop(*self._keys).columns), "version"
        ).alias("newest")
        return (
            union_df.groupBy(self._keys)
            .agg(latest_row)
            .select(*self._keys, "newest.*")
            .select(base_df.columns)
        )

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df`, which must be unique by key. No-op if the table is already at or past `version`."""
        merged_version = self._base.version()
        self._changes.append(df, version, merged_version)
        if (
            len(pending_versions := self._changes.versions(merged_version))
            >= self._fold_after
        ):
            self._base.replace(self.read(), pending_versions[-1])


def _list_versions(parent: Folder) -> dict[int, Folder]:
    markers = (
        path.partition(f"/{_VERSION_MARKER_PREFIX}")
        for path in parent.glob(f"*/{_VERSION_MARKER_PREFIX}*")
    )
    return {int(version): parent / slot for slot, _, version in markers}


def _write_version(slot: Folder, df: DataFrame, version: int) -> None:
    slot.write_table(df)
    slot.write_json(f"{_VERSION_MARKER_PREFIX}{version}", version)
