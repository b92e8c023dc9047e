"""Parse the raw event fields that bronze omits: repository ids and event payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.strict_json import (
    is_json,
    parse_object_entries,
    starts_with_object,
    typed_value,
    with_parsed_document,
)
from forgelake.functions.times import parse_event_time

# Leaf fields are variants, so that a value of the wrong type becomes null instead of being coerced.
DETAILED_EVENT_SCHEMA = """
    type variant,
    created_at variant,
    actor struct<login variant>,
    repo struct<id variant, name variant>,
    payload struct<
        action variant,
        number variant,
        ref variant,
        commits array<string>,
        pull_request struct<number variant, merged variant>,
        issue struct<number variant>,
        forkee struct<id variant>
    >
"""

# Output column: (JSON path, data type).
_FIELDS = {
    "type": ("type", "string"),
    "actor_login": ("actor.login", "string"),
    "repo_id": ("repo.id", "bigint"),
    "repo_name": ("repo.name", "string"),
    "action": ("payload.action", "string"),
    "number": ("payload.number", "bigint"),
    "ref": ("payload.ref", "string"),
    "pull_request_number": ("payload.pull_request.number", "bigint"),
    "merged": ("payload.pull_request.merged", "boolean"),
    "issue_number": ("payload.issue.number", "bigint"),
    "fork_id": ("payload.forkee.id", "bigint"),
}
_COMMIT_SCHEMA = "sha variant, author struct<email variant>, message variant"


def parse_detailed_events(lines_df: DataFrame, *event_types: str) -> DataFrame:
    """Flatten each `line` that is exactly one JSON object into a row, optionally filtering by event type.

    Missing values, type mismatches and a malformed `created_at` become null.
    """
    return parse_event_documents(lines_df, DETAILED_EVENT_SCHEMA, *event_types).select(
        *[
            typed_value(f"document.{path}", data_type).alias(name)
            for name, (path, data_type) in _FIELDS.items()
        ],
        parse_event_time(typed_value("document.created_at", "string")).alias(
            "created_at"
        ),
        F.transform(
            parse_object_entries("payload.commits", _COMMIT_SCHEMA), _parse_commit
        ).alias("commits"),
    )


def parse_event_documents(
    lines_df: DataFrame, schema: str, *event_types: str
) -> DataFrame:
    """Parse lines that are exactly one JSON object into `document`, optionally filtering by event type."""
    if event_types:
        lines_df = lines_df.filter(_event_type_prefilter(event_types))
    parsed_df = with_parsed_document(lines_df, schema).filter(
        F.col("conforms") | (starts_with_object("line") & is_json("line"))
    )
    return (
        parsed_df.filter(typed_value("document.type", "string").isin(*event_types))
        if event_types
        else parsed_df
    )


def _event_type_prefilter(event_types: tuple[str, ...]) -> Column:
    """Build a cheap filter to avoid parsing most lines: a type appears literally or has Unicode-escaped letters."""
    line = F.col("line")
    is_candidate = line.contains("\\u00") & line.rlike(r"\\u00[4-7]")
    for event_type in event_types:
        is_candidate = line.contains(f'"{event_type}"') | is_candidate
    return is_candidate


def _parse_commit(entry: Column) -> Column:
    fields = {
        "sha": entry.sha,
        "author_email": entry.author.email,
        "message": entry.message,
    }
    return F.struct(
        *[typed_value(value, "string").alias(name) for name, value in fields.items()]
    )
