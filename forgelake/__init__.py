"""Load, audit and analyse hourly archives of code-hosting activity on Apache Spark."""

from forgelake.hours import ArchiveHour, hours_between
from forgelake.plans.etl import backfill, resume_backfill, run_hour
from forgelake.session import build_session
from forgelake.sources.fetch import ArchiveSource
from forgelake.storage.lake import Lake
from forgelake.warehouse.catalog import Warehouse

__all__ = [
    "ArchiveHour",
    "ArchiveSource",
    "Lake",
    "Warehouse",
    "backfill",
    "build_session",
    "hours_between",
    "resume_backfill",
    "run_hour",
]
