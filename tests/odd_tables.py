"""Small input tables with many edge cases. All data is synthetic, including the malformed lines.

They cover nulls in every field, duplicates, ties, a hot account and repository (key skew), names whose code point
order differs from their UTF-16 order, intervals exactly equal to the session gap, and hours around a DST transition.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from forgelake import ArchiveHour
from tests.builders import packed, write_tables

FIRST_DAY = datetime(2024, 2, 26)
HOURS = [
    FIRST_DAY + timedelta(days=day, hours=hour)
    for day in (0, 3, 4, 12, 13, 14, 18)
    for hour in (1, 2, 23)
]
NAMES = [
    "",
    " ann",
    "Ann",
    "ann",
    "～",
    "\U0001f600",
    "ci[bot]",
    "x[BOT]",
    *[f"user{n}" for n in range(8)],
]
REPOS = [
    "",
    "/",
    "solo",
    "ann/",
    "/app",
    "ann/a/b",
    "～/a",
    "\U0001f600/a",
    *[f"user{n}/app" for n in range(6)],
]
TYPES = [
    *["PushEvent", "WatchEvent", "WatchEvent", "ForkEvent", "PullRequestEvent"] * 3,
    *["PullRequestReviewEvent", "IssuesEvent", "IssueCommentEvent"] * 2,
    *["ReleaseEvent", "pushevent", "PushEvent ", ""],
]
SECONDS = [
    0,
    0,
    1,
    599,
    600,
    601,
    900,
    901,
    1800,
    1801,
    3599,
    3600,
    -1,
    -7200,
    -86400,
    -400000,
]
INVALID_TIMESTAMPS = [
    "",
    "soon",
    "2024-02-30T00:00:00Z",
    "2024-03-10T24:00:00Z",
    "2024-03-10T02:30:60Z",
    "2024-03-10T02:30:00.5Z",
    "2024-03-10T02:30:00+00:00",
    "2024-3-10T02:30:00Z",
    " 2024-03-10T02:30:00Z",
    "2024-03-10T02:30:00Z\n",
]
INVALID_VALUES = [None, "7", "", 7.5, True, [], [{"login": "x"}], {}]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    events = [_random_event(rng, rng.choice(HOURS)) for _ in range(1500)]
    events += [
        _random_event(rng, HOURS[13], type="WatchEvent", repo="solo") for _ in range(80)
    ]
    events += rng.sample(events, 100)
    reissued_hours = [*HOURS[12:16], HOURS[-1] + timedelta(hours=1)]
    line_hours = [datetime(2024, 1, 1, hour) for hour in (0, 1, 2, 10, 11)]
    lines = [
        (_archive_file_name(hour_start), _random_archive_line(rng, hour_start))
        for hour_start in line_hours
        for _ in range(250)
    ]
    chunks = [(name, packed([text])) for name, text in lines[::25]]
    return write_tables(
        data_dir,
        bronze_events=events,
        reissued_events=[
            _random_reissued_event(rng, hour_start)
            for hour_start in reissued_hours
            for _ in range(60)
        ],
        archive_lines=[(3 * i, *entry) for i, entry in enumerate(lines)],
        archive_chunks=[(i, *entry) for i, entry in enumerate(chunks)],
        landed_files=[
            ("2024-03-10-3.json.gz",),
            ("2024-03-10-04.json.gz",),
            ("2024-01-01-2.json.gz",),
        ],
        backfill_requests=[
            (request_id, _random_time_bound(rng), _random_time_bound(rng))
            for request_id in range(30)
        ],
        actor_labels=[
            (name, _maybe_null(rng, name.endswith("]")), rng.random() < 0.3)
            for name in NAMES
        ],
        resent_chunks=[(0, chunks[0][0], b"<html>")],
        erasure_requests=[
            (request_id, name, None)
            for request_id, name in enumerate(["ann", "ann", "", None, "%", "rare7"])
        ],
    )


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.05 else value


def _archive_file_name(hour_start: datetime) -> str:
    return ArchiveHour.containing(hour_start).file_name


def _random_time_bound(rng: Random):
    return _maybe_null(
        rng, rng.choice(HOURS) + timedelta(minutes=rng.choice([0, 0, 30, -90, 3000]))
    )


def _pick_skewed_value(rng: Random, hot_key: str, common_values: list[str]) -> str:
    return rng.choices(
        [hot_key, rng.choice(common_values), f"rare{rng.randrange(150)}"], [3, 5, 2]
    )[0]


def _random_event(rng: Random, hour_start: datetime, type=None, repo=None) -> tuple:
    fields = (
        str(rng.randrange(1200)),
        type or rng.choice(TYPES),
        _pick_skewed_value(rng, "hot", NAMES),
        repo or _pick_skewed_value(rng, "hot/app", REPOS),
        hour_start + timedelta(seconds=rng.choice(SECONDS)),
        rng.random() < 0.8,
        rng.choice([None, None, "", "acme", "Acme"]),
    )
    return (
        *[_maybe_null(rng, field) for field in fields],
        *ArchiveHour.containing(hour_start),
    )


def _random_reissued_event(rng: Random, hour_start: datetime) -> tuple:
    _, event_type, actor, repo, event_time, public, org, _, _ = _random_event(
        rng, hour_start
    )
    created_at = event_time and f"{event_time.isoformat()}Z"
    if hour_start == HOURS[12] and rng.random() < 0.5:
        created_at = rng.choice(INVALID_TIMESTAMPS)
    actor = None if hour_start == HOURS[14] else actor
    return (
        _maybe_null(rng, str(rng.randrange(1150, 1230))),
        event_type,
        actor,
        repo,
        created_at,
        public,
        org,
        _archive_file_name(hour_start),
    )


def _random_archive_line(rng: Random, hour_start: datetime) -> str:
    def maybe_corrupt(value):
        return rng.choice(INVALID_VALUES) if rng.random() < 0.05 else value

    def sample_fields(**fields) -> dict:
        return {name: value for name, value in fields.items() if rng.random() > 0.03}

    def make_commit():
        author = maybe_corrupt(sample_fields(email=maybe_corrupt(rng.choice(NAMES))))
        return maybe_corrupt(
            sample_fields(
                sha=maybe_corrupt(f"c{rng.randrange(9)}"),
                author=author,
                message=maybe_corrupt(' a\n"b" '),
            )
        )

    created_at = f"{(hour_start + timedelta(seconds=rng.choice(SECONDS))).isoformat()}Z"
    payload = sample_fields(
        action=maybe_corrupt(rng.choice(["opened", "opened", "closed", "reopened"])),
        commits=maybe_corrupt([make_commit() for _ in range(rng.randrange(4))]),
        number=maybe_corrupt(rng.randrange(2)),
        ref=maybe_corrupt(rng.choice(["main", "next"])),
        pull_request=maybe_corrupt(
            sample_fields(
                number=maybe_corrupt(rng.randrange(2)),
                merged=maybe_corrupt(rng.random() < 0.4),
            )
        ),
        issue=maybe_corrupt(sample_fields(number=maybe_corrupt(rng.randrange(2)))),
        forkee=maybe_corrupt(
            sample_fields(id=maybe_corrupt(2**60 + rng.randrange(40)), public=False)
        ),
    )
    record = sample_fields(
        id=_maybe_null(rng, rng.choice(["12", 13])),
        type=_maybe_null(rng, rng.choice(TYPES)),
        actor=maybe_corrupt(sample_fields(login=_maybe_null(rng, rng.choice(NAMES)))),
        repo=maybe_corrupt(
            sample_fields(
                id=maybe_corrupt(2**60 + rng.randrange(6)),
                name=_maybe_null(rng, rng.choice(REPOS[:3])),
            )
        ),
        payload=maybe_corrupt(payload),
        public=maybe_corrupt(rng.random() < 0.8),
        created_at=(
            rng.choice(INVALID_TIMESTAMPS)
            if hour_start.hour == 10 and rng.random() < 0.2
            else _maybe_null(rng, created_at)
        ),
        org=maybe_corrupt(rng.choice([None, {}, {"login": "acme"}, {"login": ""}])),
    )
    text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    edge_case_lines = [
        *[
            "",
            " \t",
            "null",
            "7",
            '"text"',
            "{}",
            "[]",
            f"[{text}]",
            text.replace('"', "'"),
            text[:-1],
        ],
        *[
            text + suffix
            for suffix in (" x", "}", "]", ",1", text, "]}", '],"values":[{}')
        ],
        *[f" {text}\t", text.replace("Event", "\\u0045vent")] * 3,
    ]
    return rng.choice(edge_case_lines) if rng.random() < 0.15 else text
