"""Test parsing of archive hours, raw JSON lines and event timestamps. The malformed lines are synthetic."""

import json
from contextlib import suppress
from datetime import datetime
from random import Random

import pytest

from forgelake import ArchiveHour, hours_between
from forgelake.functions.times import is_invalid_time, parse_event_time
from forgelake.hours import describe_hours
from forgelake.quality.schema_drift import field_inventory
from forgelake.session import create_small_df
from forgelake.sources.archives import parse_lines
from forgelake.sources.payloads import parse_detailed_events
from tests.builders import hour, line
from tests.comparison import assert_same_rows, collect_tuples
from tests.odd_tables import INVALID_TIMESTAMPS


def build_lines_df(spark, lines):
    return create_small_df(
        spark,
        [(hour(0).file_name, text) for text in lines],
        "file_name string, line string",
    )


def generate_fuzzed_lines(num_lines: int) -> list[str]:
    """Generate copies of one JSON event, each mutated with random insertions and deletions."""
    rng = Random(8)
    payload = {
        "commits": [{"sha": "a"}, {"sha": "b"}],
        "issue": {"number": 3},
        "ref": "main",
    }
    tokens = ["", "", *'{}[]",:\\ \t0-.e', "null", "[]", "{}", '"x":', '"id":2,', "},{"]

    def mutate(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(tokens)
                + text[index + rng.choice([0, 0, 1, 4, 16, 27]) :]
            )
        return text

    return [
        mutate(line(payload=payload, org={"login": "acme"})) for _ in range(num_lines)
    ]


def get_typed_value(document, path: str, expected_type: type):
    for key in path.split("."):
        document = document.get(key) if isinstance(document, dict) else None
    return document if type(document) is expected_type else None


def test_parsing_fuzzed_lines_matches_strict_json_parser(spark):
    lines, objects = generate_fuzzed_lines(50_000), []
    for text in lines:
        with suppress(ValueError):
            if isinstance(document := json.loads(text), dict):
                objects.append((text, document))
    field_types = {"actor": dict, "repo": dict, "org": dict, "public": bool}
    valid_lines = [
        (text,)
        for text, doc in objects
        if all(isinstance(doc.get(k), field_types[k] | None) for k in field_types)
    ]
    path_types = {
        "actor.login": str,
        "repo.id": int,
        "payload.issue.number": int,
        "payload.ref": str,
    }
    expected_fields = [
        tuple(get_typed_value(document, *spec) for spec in path_types.items())
        for _, document in objects
    ]

    lines_df = build_lines_df(spark, lines)

    assert_same_rows(
        collect_tuples(parse_lines(lines_df).filter("problem IS NULL"), "line"),
        valid_lines,
    )
    assert_same_rows(
        collect_tuples(
            parse_detailed_events(lines_df),
            "actor_login",
            "repo_id",
            "issue_number",
            "ref",
        ),
        expected_fields,
    )


def test_file_names_do_not_zero_pad_the_hour():
    assert ArchiveHour.of(2024, 3, 5, 7).file_name == "2024-03-05-7.json.gz"
    assert ArchiveHour.parse("2024-03-05-7.json.gz") == ("2024-03-05", 7)


@pytest.mark.parametrize(
    "text", ["2024-02-30-1", "2024-01-01-24", "2024-01-01", "notes.txt"]
)
def test_invalid_archive_hours_are_rejected(text):
    with pytest.raises(ValueError):
        ArchiveHour.parse(text)


def test_hours_between_includes_leap_day_and_rejects_reversed_range():
    start = ArchiveHour("2024-02-28", 23)
    end = ArchiveHour("2024-03-01", 0)
    assert len(hours_between(start, end)) == 26
    with pytest.raises(ValueError):
        hours_between(end, start)


def test_consecutive_hours_are_described_as_ranges():
    assert (
        describe_hours([hour(24), hour(2), hour(23)])
        == "2024-01-01-2, 2024-01-01-23 to 2024-01-02-0"
    )


def test_malformed_lines_are_classified_by_error_type(spark):
    expected_errors = {
        "": "blank",
        " \t": "blank",
        "not json": "not_json",
        '{"id":"6","type":"Pu': "not_json",
        "{'id':'7'}": "not_json",
        '{"id":"1"} trailing': "not_json",
        '{"id":"1"}{"id":"2"}': "not_json",
        '{"id":"1"},{"id":"2"}': "not_json",
        '{"id":"1"}]}': "not_json",
        '{"id":"1"},{"_line_edge":true}]} junk': "not_json",
        '{"id":"2","_line_edge":"x"}': None,
        '{"id":"1"}],"values":[{"id":"2"}': "not_json",
        '{"actor":{"login":"a",}}': "not_json",
        '{"size":NaN}': "not_json",
        '{"size":01}': "not_json",
        '[{"id":"8"}]': "not_object",
        "null": "not_object",
        '""': "not_object",
        '{"public":1}': "wrong_shape",
        '{"public":"true"}': "wrong_shape",
        '{"actor":""}': "wrong_shape",
        '{"org":[]}': "wrong_shape",
        "{}": None,
        ' {"actor":null,"payload":7}\t': None,
    }
    assert (
        dict(
            collect_tuples(
                parse_lines(build_lines_df(spark, expected_errors)), "line", "problem"
            )
        )
        == expected_errors
    )


def test_fields_are_flattened_with_defaults(spark):
    expected_fields = {
        '{"id":"1","public":true,"org":{"login":"g"}}': ("1", True, "g"),
        '{"id":123456789012345678901234567890}': (
            "123456789012345678901234567890",
            True,
            None,
        ),
        '{"id":"3","public":null}': ("3", None, None),
        '{"id":"4","org":{}}': ("4", True, None),
        '{"id":"5","public":false,"org":null}': ("5", False, None),
        '{"id":"6","payload":{"public":false}}': ("6", True, None),
        '{"id":"0","id":"7","org":{"login":"\\ud83d\\ude00"}}': (
            "7",
            True,
            "\U0001f600",
        ),
    }
    parsed_rows = collect_tuples(
        parse_lines(build_lines_df(spark, expected_fields)),
        "line",
        "id",
        "public",
        "org",
    )
    assert {row[0]: row[1:] for row in parsed_rows} == expected_fields


def test_event_time_requires_valid_timestamp_in_exact_format(spark):
    valid = {
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        *INVALID_TIMESTAMPS,
        "0000-01-01T00:00:00Z",
        "2024-01-01t00:00:00z",
        "٢024-01-01T00:00:00Z",
    ]
    df = create_small_df(
        spark, [(text,) for text in [*valid, *invalid, None]], "text string"
    )
    for text, timestamp, is_invalid in collect_tuples(
        df.select("text", parse_event_time("text"), is_invalid_time("text"))
    ):
        assert (timestamp, is_invalid) == (valid.get(text), text in invalid)


def test_payload_type_mismatches_become_null_without_affecting_other_fields(spark):
    text = (
        '{"type":"Push\\u0045vent","actor":[1],"repo":{"id":"5","name":"a/b"},'
        '"payload":{"commits":[7,{"sha":1},{"sha":"c","author":"x"}],"number":2.0,"issue":3,"ref":"main"}}'
    )
    [row] = parse_detailed_events(build_lines_df(spark, [text]), "PushEvent").collect()
    assert (row.actor_login, row.repo_id, row.number, row.issue_number) == (
        None,
        None,
        None,
        None,
    )
    assert (row.repo_name, row.ref) == ("a/b", "main")
    assert [commit.sha for commit in row.commits] == [None, None, "c"]


def test_duplicate_key_or_stringified_object_does_not_affect_other_commits(spark):
    commits = '[{"sha":"a"},{"sha":"b","message":"x","message":"y"},"{\\"sha\\":\\"no\\"}",{"sha":"c 😀"}]'
    text = f'{{"type":"PushEvent","payload":{{"commits":{commits},"ref":"main"}}}}'
    [row] = parse_detailed_events(build_lines_df(spark, [text]), "PushEvent").collect()
    assert [commit.sha for commit in row.commits] == ["a", "b", None, "c 😀"]
    assert (row.commits[1].message, row.ref) == ("y", "main")


def test_field_inventory_counts_each_line_once_per_field(spark):
    inventory_df = field_inventory(
        build_lines_df(spark, ['{"a":{"b":"x","b":1},"a.b":2}', "{}"])
    )
    assert sorted(
        collect_tuples(inventory_df, "field", "json_kind", "line_count", "share")
    ) == [
        ("a", "object", 1, 0.5),
        ("a.b", "number", 1, 0.5),
    ]
