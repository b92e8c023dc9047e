"""Archive hours, the unit in which events are published, loaded and replaced.

A list of hours scales with the time range (8,760 per year) rather than with event volume, so jobs keep such lists
as plain Python values on the driver.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from contextlib import suppress
from datetime import datetime, timedelta
from typing import NamedTuple

ARCHIVE_SUFFIX = ".json.gz"
ARCHIVE_GLOB = (
    "[0-9][0-9][0-9][0-9]-[01][0-9]-[0-3][0-9]-{[0-9],1[0-9],2[0-3]}" + ARCHIVE_SUFFIX
)
_HOUR_NAME = re.compile(r"(\d{4})-(\d{2})-(\d{2})-(\d{1,2})")


class ArchiveHour(NamedTuple):
    """The UTC hour of an event's source archive file. Instances sort chronologically."""

    date: str
    hour: int

    @classmethod
    def of(cls, year: int, month: int, day: int, hour: int) -> ArchiveHour:
        """Create an archive hour, raising ValueError if the date or hour is invalid."""
        return cls.containing(datetime(year, month, day, hour))

    @classmethod
    def containing(cls, timestamp: datetime) -> ArchiveHour:
        return cls(timestamp.date().isoformat(), timestamp.hour)

    @classmethod
    def parse(cls, text: str) -> ArchiveHour:
        """Parse `YYYY-MM-DD-H`, with or without the archive suffix."""
        match = _HOUR_NAME.fullmatch(text.removesuffix(ARCHIVE_SUFFIX))
        if not match:
            raise ValueError(f"expected an hour as YYYY-MM-DD-H, got {text!r}")
        return cls.of(*map(int, match.groups()))

    @property
    def start(self) -> datetime:
        return datetime.fromisoformat(self.date) + timedelta(hours=self.hour)

    @property
    def file_name(self) -> str:
        """The archive file name. The source does not zero-pad the hour."""
        return f"{self}{ARCHIVE_SUFFIX}"

    def plus(self, hours: int) -> ArchiveHour:
        return self.containing(self.start + timedelta(hours=hours))

    def __str__(self) -> str:
        return f"{self.date}-{self.hour}"


def hours_between(first: ArchiveHour, last: ArchiveHour) -> list[ArchiveHour]:
    """Return every hour from `first` to `last`, inclusive."""
    if last < first:
        raise ValueError(f"the range from {first} to {last} is reversed")
    return [
        first.plus(offset)
        for offset in range((last.start - first.start) // timedelta(hours=1) + 1)
    ]


def hours_spanning(hours: Collection[ArchiveHour]) -> list[ArchiveHour]:
    """Return every hour from the earliest to the latest of `hours`, filling any gaps."""
    return hours_between(min(hours), max(hours)) if hours else []


def parse_file_hours(file_names: Iterable[str]) -> list[ArchiveHour]:
    """Parse file names into a sorted list of archive hours, skipping invalid names."""
    hours = []
    for name in file_names:
        with suppress(ValueError):
            hours.append(ArchiveHour.parse(name))
    return sorted(hours)


def describe_hours(hours: Collection[ArchiveHour]) -> str:
    """Format `hours` for a log message, collapsing consecutive hours into ranges."""
    ranges: list[list[ArchiveHour]] = []
    for hour in sorted(hours):
        if ranges and ranges[-1][1].plus(1) == hour:
            ranges[-1][1] = hour
        else:
            ranges.append([hour, hour])
    return ", ".join(
        str(first) if first == last else f"{first} to {last}" for first, last in ranges
    )
