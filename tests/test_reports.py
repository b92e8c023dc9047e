"""Test reports against manually calculated results."""

from datetime import date, datetime

from forgelake import schemas
from forgelake.analytics import accounts, development, repos
from forgelake.plans import details, reissues
from forgelake.plans import queries as plans
from forgelake.plans.gold import build_gold
from forgelake.quality.reconciliation import reconcile_categories
from forgelake.session import create_small_df
from forgelake.sources import queries as sources
from forgelake.sources.datasets import DATASET_SCHEMAS
from tests.builders import START, bronze, event, hour, line, silver, write_tables
from tests.comparison import collect_tuples

WEEK_SECONDS = 7 * 86_400


def build_lines_df(spark, lines, hour_offset=0):
    rows = [
        (line_id, hour(hour_offset).file_name, text)
        for line_id, text in enumerate(lines)
    ]
    return create_small_df(spark, rows, DATASET_SCHEMAS["archive_lines"])


def action(
    name: str, time_of_day: str, number=1, type="PullRequestEvent", **pull_request
) -> str:
    payload = {
        "action": name,
        "number": number,
        "pull_request": {"number": number, **pull_request},
    }
    return line(type=type, created_at=f"2024-01-01T{time_of_day}:00Z", payload=payload)


def test_bus_factor_requires_more_than_half_of_pushes(spark):
    pushes = [event(actor) for actor in ["bob", "bob", "ann", "cy", *["ci[bot]"] * 9]]
    assert collect_tuples(repos.bus_factor(silver(spark, pushes))) == [
        ("ann/app", 4, 3, "bob", 0.5, 2)
    ]


def test_cohorts_and_contributor_flow(spark):
    events = silver(
        spark,
        [
            event("ann"),
            event("bob"),
            event("ann", second=WEEK_SECONDS),
            event("bob", second=2 * WEEK_SECONDS),
        ],
    )
    assert sorted(
        row[-1] for row in collect_tuples(accounts.build_retention_cohorts(events))
    ) == [0.5, 0.5, 1.0]
    flow = (
        repos.compute_contributor_flow(events, date(2024, 1, 15))
        .orderBy("week")
        .drop("repo_name", "week")
    )
    assert collect_tuples(flow) == [(2, 0, 0, 0), (0, 1, 0, 1), (0, 0, 1, 1)]


def test_lead_time_is_measured_from_open_to_last_close(spark):
    reviews = [
        action("created", time_of_day, type="PullRequestReviewEvent")
        for time_of_day in ("00:05", "00:20")
    ]
    actions = [
        action("opened", "00:10"),
        *reviews,
        action("closed", "00:30"),
        action("closed", "01:10", merged=True),
    ]
    timestamps = [
        datetime(2024, 1, 1, *hour_minute)
        for hour_minute in ((0, 10), (0, 20), (1, 10))
    ]
    assert collect_tuples(
        development.compute_pull_request_lead_time(build_lines_df(spark, actions))
    ) == [(1, 1, *timestamps, 3600, True)]


def test_renamed_repo_is_ranked_once_under_latest_name(spark):
    lines = [
        line(repo="z/old"),
        line(repo="z/old"),
        line(repo="a/new", created_at="2024-01-02T00:00:00Z"),
    ]
    assert collect_tuples(
        development.get_top_repos_across_renames(build_lines_df(spark, lines))
    ) == [(1, "a/new", 2, 3)]


def test_backlog_tracks_item_state_and_resolves_timestamp_ties_as_closed(spark):
    actions = [
        *[action("opened", "00:10")] * 2,
        action("opened", "00:59", 2),
        action("closed", "00:20", 3),
    ]
    actions += [
        action("closed", "02:00"),
        action("reopened", "02:00"),
        action("reopened", "05:00", 3),
    ]
    backlog = development.compute_open_work_backlog(
        build_lines_df(spark, actions)
    ).orderBy("hour_start")
    assert collect_tuples(backlog, "touched_items", "open_items", "net_change") == [
        (3, 2, 2),
        (1, 1, -1),
        (1, 2, 1),
    ]


def test_detail_tables_have_separate_schemas_and_rerun_overwrites_only_input_hours(
    spark, lake
):
    labels = [
        {"name": "bug"},
        7,
        {"name": None},
        {"name": "a", "name ": 1},
        {"name": "bug"},
    ]
    payloads = [
        {"issue": {"title": " é\n", "labels": value}} for value in (labels, [], "x")
    ]
    issues = [line(type="IssuesEvent", payload=payload) for payload in payloads]
    details.build_detail_tables(
        lake,
        build_lines_df(spark, issues).union(
            build_lines_df(spark, [action("opened", "01:00")], 1)
        ),
    )
    details.build_detail_tables(lake, build_lines_df(spark, [line()], 1))

    issues_df = details.detail_table(lake, "issues").read().orderBy("line_id")
    assert collect_tuples(issues_df, "title", "labels") == [
        (" é\n", ["bug", "a", "bug"]),
        (" é\n", []),
        (" é\n", None),
    ]
    assert (
        "merged" not in issues_df.columns
        and details.read_all_details(lake).count() == 3
    )


def test_reissue_preview_counts_ids_by_change_type(spark):
    existing_df = bronze(
        spark,
        [
            event(id=event_id)
            for event_id in ("same", "same", "edited", "gone", "also gone")
        ],
    )
    reissued_rows = [
        (
            event_id,
            "PushEvent",
            actor,
            "ann/app",
            "2024-01-01T00:00:00Z",
            True,
            None,
            hour(0).file_name,
        )
        for event_id, actor in (("same", "ann"), ("edited", "bob"), ("new", "ann"))
    ]
    preview = reissues.preview_changes(
        existing_df, create_small_df(spark, reissued_rows, schemas.PARSED_EVENT_SCHEMA)
    )
    assert collect_tuples(preview) == [(*hour(0), 1, 1, 1, 2)]


def test_invalid_requests_and_reconciliation_mismatches_are_logged(
    spark, lake, tmp_path, caplog
):
    requests = [(1, START, START), (2, None, START), (3, hour(5).start, START)]
    assert (
        sources.hour_manifest(
            spark, write_tables(tmp_path, backfill_requests=requests)
        ).count()
        == 1
    )
    build_gold(lake, silver=silver(spark, [event()]), tables=["event_distribution"])
    reconcile_categories(lake.gold, silver(spark, [event(), event(type="ForkEvent")]))
    assert caplog.messages == [
        "request 2 covers no hour: missing_bound",
        "request 3 covers no hour: reversed",
        "gold and silver disagree on the categories social",
    ]


def test_event_distribution_and_hourly_activity_are_sorted(spark, tmp_path):
    events = [
        event(type="WatchEvent", second=7200),
        event(type="WatchEvent", created_at=None),
        event(),
    ]
    data_dir = write_tables(tmp_path, bronze_events=events)
    assert collect_tuples(plans.event_distribution(spark, data_dir), "type") == [
        ("WatchEvent",),
        ("PushEvent",),
    ]
    assert collect_tuples(plans.hourly_activity(spark, data_dir), "hour_of_day") == [
        (0,),
        (2,),
        (None,),
    ]
