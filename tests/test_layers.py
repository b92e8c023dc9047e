"""Test the silver and gold layers on small, hand-written datasets."""

from datetime import datetime

from forgelake import schemas
from forgelake.plans import gold
from forgelake.session import create_small_df
from tests.builders import event, hour, silver
from tests.comparison import assert_same_rows, connect, collect_tuples

SAMPLE_EVENTS = [
    event("ann", "acme/api", "PushEvent"),
    event("bob", "acme/api", "PushEvent", 3600),
    event("cy", "labs/ui", "WatchEvent", 3600, org="labs"),
    event("ann", "acme/api", "PullRequestEvent", 7200),
    event("bob", "bob/notes", "IssuesEvent", created_at=None),
]


def test_silver_drops_only_rows_with_null_type_actor_or_repo(spark):
    invalid_rows = [event(type=None), event(actor=None), event(repo=None)]
    valid_rows = [
        event("", "", ""),
        event(id=None),
        event(created_at=None),
        event(public=False),
        event(),
        event(),
    ]
    assert_same_rows(
        collect_tuples(
            silver(spark, invalid_rows + valid_rows), *schemas.BRONZE_COLUMNS
        ),
        valid_rows,
    )


def test_silver_matches_declared_schema(spark):
    assert (
        silver(spark, []).dtypes
        == create_small_df(spark, [], schemas.SILVER_SCHEMA).dtypes
    )


def test_repo_name_splits_into_owner_and_short_name(spark):
    expected = [
        ("a/b", "a", "b"),
        ("a/b/c", "a", "b"),
        ("a/", "a", ""),
        ("/b", "", "b"),
        ("a", "a", None),
    ]
    silver_df = silver(spark, [event(repo=name) for name, _, _ in expected])
    assert (
        collect_tuples(silver_df, "repo_name", "repo_owner", "repo_short_name")
        == expected
    )


def test_event_category_requires_exact_type_match(spark):
    categories = {
        "DeleteEvent": "code",
        "PullRequestReviewCommentEvent": "review",
        "IssueCommentEvent": "issues",
        "PublicEvent": "social",
        "ReleaseEvent": "other",
        "pushevent": "other",
        "PushEvent ": "other",
    }
    silver_df = silver(spark, [event(type=event_type) for event_type in categories])
    assert dict(collect_tuples(silver_df, "type", "event_category")) == categories


def test_time_parts_use_event_time_not_archive_hour(spark):
    timestamps = [
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        None,
    ]
    silver_df = silver(spark, [event(created_at=timestamp) for timestamp in timestamps])
    assert collect_tuples(silver_df, "hour", "hour_of_day", "day_of_week") == [
        (0, 23, 7),
        (0, 0, 1),
        (0, 2, 7),
        (0, None, None),
    ]


def test_empty_org_string_counts_as_org_event(spark):
    assert collect_tuples(
        silver(spark, [event(org=""), event(org=None)]), "is_org_event"
    ) == [(True,), (False,)]


def test_gold_tables_contain_expected_aggregates(spark, lake):
    gold.build_gold(lake, silver=silver(spark, SAMPLE_EVENTS))
    expected = {
        "top_repos": [
            ("acme/api", 3, 2, 0, 0, 1, 2),
            ("bob/notes", 1, 0, 0, 0, 0, 1),
            ("labs/ui", 1, 0, 1, 0, 0, 1),
        ],
        "event_distribution": [
            ("PushEvent", "code", 2),
            ("IssuesEvent", "issues", 1),
            ("PullRequestEvent", "review", 1),
            ("WatchEvent", "social", 1),
        ],
        "hourly_activity": [(0, 1, 1, 1), (1, 2, 1, 2), (2, 1, 0, 1), (None, 1, 0, 1)],
        "top_contributors": [
            ("ann", 2, 1, 1, 0),
            ("bob", 2, 2, 1, 0),
            ("cy", 1, 1, 0, 1),
        ],
        "org_summary": [(False, 4, 2, 2), (True, 1, 1, 1)],
    }
    for table_name, rows in expected.items():
        assert_same_rows(collect_tuples(lake.gold.read(table_name)), rows)


def test_gold_is_fully_overwritten_with_requested_hours(spark, lake):
    gold.build_gold(lake, silver=silver(spark, SAMPLE_EVENTS), tables=["top_repos"])
    gold.build_gold(lake, [hour(2)], silver(spark, SAMPLE_EVENTS), ["top_repos"])
    assert collect_tuples(lake.gold.read("top_repos")) == [
        ("acme/api", 1, 0, 0, 0, 1, 1)
    ]


def test_top_repos_breaks_ties_at_cutoff_by_name(spark):
    names = [f"repo{i:03d}" for i in range(101)]
    ranking_df = gold.top_repos(
        silver(spark, [event(repo=name) for name in reversed(names)])
    )
    assert [row.repo_name for row in ranking_df.collect()] == names[:100]
