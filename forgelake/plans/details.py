"""Typed pull request, review, issue and comment tables, built from the payload fields that bronze drops."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.events import ISSUE, ISSUE_COMMENT, PULL_REQUEST, REVIEW
from forgelake.functions.strict_json import parse_object_entries, typed_value
from forgelake.functions.times import file_hour_columns, parse_event_time
from forgelake.hours import parse_file_hours
from forgelake.operators.frames import union_by_name
from forgelake.sources.payloads import parse_event_documents
from forgelake.storage.lake import Lake
from forgelake.storage.scratch import materialize, scratch_folder
from forgelake.storage.tables import HourlyTable

_LINE_SCHEMA = """
    type variant,
    created_at variant,
    actor struct<login variant>,
    repo struct<id variant>,
    payload struct<
        action variant,
        number variant,
        pull_request struct<
            number variant, title variant, body variant, merged variant, additions variant, deletions variant
        >,
        review struct<state variant>,
        issue struct<number variant, title variant, body variant, labels array<string>>,
        comment struct<body variant>
    >
"""

_COMMON_SCHEMA = "line_id bigint, repo_id bigint, actor_login string, created_at timestamp_ntz, action string"
_COLUMN_TYPES = {
    "number": "bigint",
    "title": "string",
    "body": "string",
    "merged": "boolean",
    "additions": "bigint",
    "deletions": "bigint",
    "state": "string",
    "labels": "array<string>",
}


class DetailSpec(NamedTuple):
    """A detail table's event type and payload field paths. The last segment of each path is its column name."""

    event_type: str
    paths: tuple[str, ...]

    @property
    def columns(self) -> dict[str, str]:
        return {path.rpartition(".")[2]: f"payload.{path}" for path in self.paths}


DETAIL_SPECS = {
    "pull_requests": DetailSpec(
        PULL_REQUEST,
        (
            "number",
            *[
                f"pull_request.{name}"
                for name in ("title", "body", "merged", "additions", "deletions")
            ],
        ),
    ),
    "reviews": DetailSpec(REVIEW, ("pull_request.number", "review.state")),
    "issues": DetailSpec(
        ISSUE, ("issue.number", "issue.title", "issue.body", "issue.labels")
    ),
    "comments": DetailSpec(ISSUE_COMMENT, ("issue.number", "comment.body")),
}


def detail_table(lake: Lake, name: str) -> HourlyTable:
    payload_schema = ", ".join(
        f"{column} {_COLUMN_TYPES[column]}" for column in DETAIL_SPECS[name].columns
    )
    return HourlyTable(
        lake.marts / name, f"{_COMMON_SCHEMA}, {payload_schema}, date string, hour int"
    )


def build_detail_tables(lake: Lake, lines: DataFrame) -> None:
    """Overwrite the archive hours covered by `lines` in all four detail tables.

    Each line is parsed once and duplicates are kept. Missing values, type mismatches and malformed
    timestamps become null.
    """
    hours = parse_file_hours(
        name for (name,) in lines.select("file_name").distinct().collect()
    )
    with_line_id = (
        lines
        if "line_id" in lines.columns
        else lines.withColumn("line_id", F.lit(None).cast("long"))
    )
    documents = parse_event_documents(
        with_line_id, _LINE_SCHEMA, *[spec.event_type for spec in DETAIL_SPECS.values()]
    )
    flattened = documents.withColumn(
        "type", typed_value("document.type", "string")
    ).select(
        "type",
        "line_id",
        typed_value("document.repo.id", "bigint").alias("repo_id"),
        typed_value("document.actor.login", "string").alias("actor_login"),
        parse_event_time(typed_value("document.created_at", "string")).alias(
            "created_at"
        ),
        typed_value("document.payload.action", "string").alias("action"),
        *[_extract_payload_value(column).alias(column) for column in _COLUMN_TYPES],
        *file_hour_columns(),
    )
    with scratch_folder(lake.spark) as scratch:
        parsed = materialize(flattened, scratch)
        for name, spec in DETAIL_SPECS.items():
            detail_table(lake, name).replace(
                parsed.filter(F.col("type") == spec.event_type), hours
            )


def read_all_details(lake: Lake) -> DataFrame:
    """Union the four detail tables, adding `table_name` and filling missing columns with null."""
    df = union_by_name(
        detail_table(lake, name).read().withColumn("table_name", F.lit(name))
        for name in DETAIL_SPECS
    )
    return df.select(
        "line_id",
        "table_name",
        "repo_id",
        "actor_login",
        "created_at",
        "action",
        *_COLUMN_TYPES,
    )


def _extract_payload_value(column: str) -> Column:
    """Extract `column` from the payload, using the path defined for the row's event type."""

    def extract_field(path: str) -> Column:
        if column != "labels":
            return typed_value(f"document.{path}", _COLUMN_TYPES[column])
        names = F.transform(
            parse_object_entries(path, "name variant"),
            lambda label: typed_value(label["name"], "string"),
        )
        return F.array_compact(names)

    specs = [spec for spec in DETAIL_SPECS.values() if column in spec.columns]
    return F.coalesce(
        *[
            F.when(
                F.col("type") == spec.event_type, extract_field(spec.columns[column])
            )
            for spec in specs
        ]
    )
