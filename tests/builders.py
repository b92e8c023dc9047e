"""Builders for synthetic events, JSON lines, archives and input tables."""

import gzip
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelake import ArchiveHour, schemas
from forgelake.plans.silver import to_silver
from forgelake.session import create_small_df
from forgelake.sources.datasets import DATASET_SCHEMAS

START = datetime(2024, 1, 1)


def hour(offset: int) -> ArchiveHour:
    """Return the archive hour `offset` hours after `START`."""
    return ArchiveHour.containing(START).plus(offset)


def event(
    actor="ann", repo="ann/app", type="PushEvent", second=0, **overrides
) -> tuple:
    """Build a bronze row for an event that occurred `second` seconds after `START` and arrived on time."""
    event_time = START + timedelta(seconds=second)
    values = (
        "1",
        type,
        actor,
        repo,
        event_time,
        True,
        None,
        *ArchiveHour.containing(event_time),
    )
    return tuple((dict(zip(schemas.BRONZE_COLUMNS, values)) | overrides).values())


def line(actor="ann", repo="ann/app", **overrides) -> str:
    defaults = {
        "id": "1",
        "type": "PushEvent",
        "actor": {"login": actor},
        "repo": {"id": 1, "name": repo},
    }
    return json.dumps(
        defaults | {"public": True, "created_at": "2024-01-01T00:00:00Z"} | overrides
    )


def packed(lines) -> bytes:
    return gzip.compress("".join(f"{text}\n" for text in lines).encode())


def write_archive(folder, archive_hour: ArchiveHour, content) -> None:
    """Write an archive to a local folder. `content` is either lines to compress or the raw file bytes."""
    path = Path(getattr(folder, "path", folder))
    path.mkdir(parents=True, exist_ok=True)
    (path / archive_hour.file_name).write_bytes(
        content if isinstance(content, bytes) else packed(content)
    )


def bronze(spark, events):
    return create_small_df(spark, events, schemas.BRONZE_SCHEMA)


def silver(spark, events):
    return to_silver(bronze(spark, events))


def write_table(path: Path, name: str, rows) -> None:
    schema = to_arrow_schema(StructType.fromDDL(DATASET_SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, **tables) -> str:
    """Write the given input tables to `folder` as Parquet and return its path."""
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def list_parquet_files(folder) -> set[Path]:
    return set(Path(folder.path).rglob("*.parquet"))


class SimulatedCrash(BaseException):
    """Simulates the application being killed. Extends `BaseException` to bypass error handlers and retries."""


def stop(*args, **kwargs):
    raise SimulatedCrash
