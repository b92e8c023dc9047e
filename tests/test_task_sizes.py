"""Test that per-account sorts scale their partition count with input size, regardless of the session setting."""

import re
from datetime import datetime

import pytest

from forgelake.analytics.accounts import sessions
from forgelake.analytics.journeys import push_before_pull_request, type_transitions
from forgelake.analytics.sketches import gap_quantiles
from tests.comparison import collect_tuples
from tests.test_plans import get_formatted_plan


@pytest.mark.parametrize("job", [gap_quantiles, type_transitions, sessions])
@pytest.mark.parametrize("hot_events", [0, 100_000])
def test_events_per_sort_task_are_bounded(spark, job, hot_events):
    events = spark.range(-hot_events, 5_000_000).selectExpr(
        "string(greatest(id, -1) % 1000) AS actor_login",
        "'ann/site' AS repo_name",
        "if(id % 3 = 0, 'PushEvent', 'ForkEvent') AS type",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01') AS created_at",
    )
    partition_counts = re.findall(
        r"hashpartitioning\(actor_login#\d+, (\d+)\), REPARTITION_BY_NUM",
        get_formatted_plan(job(events)),
    )
    assert partition_counts and min(map(int, partition_counts)) >= 20


@pytest.fixture
def hot_history(spark):
    """Return five million events in which every account and repository is a hot key."""
    return spark.range(5_000_000).selectExpr(
        "string(id % 10) AS actor_login",
        "string(id % 7) AS repo_name",
        "if(id % 3 = 0, 'PushEvent', 'PullRequestEvent') AS type",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2014-01-01') AS created_at",
    )


def get_shuffle_partitioning(df) -> list[tuple[str, int]]:
    """Return the key columns and partition count of each hash shuffle in the plan."""
    matches = re.findall(
        r"Arguments: hashpartitioning\((.*), (\d+)\), [A-Z]", get_formatted_plan(df)
    )
    return [
        (re.sub(r"#\d+L?", "", keys), int(num_partitions))
        for keys, num_partitions in matches
    ]


@pytest.mark.parametrize(
    "job, groupings",
    [
        (
            type_transitions,
            ["actor_login, repo_name, step_hour", "actor_login, repo_name"],
        ),
        (gap_quantiles, ["actor_login, type, step_hour", "actor_login, type"]),
        (push_before_pull_request, ["repo_name, created_at", "repo_name, day"]),
    ],
)
def test_events_per_sort_task_are_bounded_for_hot_keys(hot_history, job, groupings):
    actual = {
        (keys, num_partitions >= 20)
        for keys, num_partitions in get_shuffle_partitioning(job(hot_history))
        if keys in groupings
    }
    assert actual == {(keys, True) for keys in groupings}


def test_all_hot_key_sessionization_shuffles_scale_with_event_count(hot_history):
    unskewed_df = hot_history.withColumn(
        "actor_login", hot_history.created_at.cast("date").cast("string")
    )
    assert (
        min(
            num_partitions
            for _, num_partitions in get_shuffle_partitioning(
                sessions(hot_history.union(unskewed_df))
            )
        )
        >= 20
    )


def test_sessions_count_distinct_repos_across_partitions(spark):
    events = spark.range(4 * 86_400).selectExpr(
        "'busy' AS actor_login",
        "string(id % 25000) AS repo_name",
        "if(id % 3 = 0, 'PushEvent', 'ForkEvent') AS type",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 SECOND * if(id < 86400, id, id + 1800) AS created_at",
    )
    assert sorted(collect_tuples(sessions(events))) == [
        (
            "busy",
            datetime(2024, 1, 1),
            datetime(2024, 1, 1, 23, 59, 59),
            86_400,
            28_800,
            25_000,
        ),
        (
            "busy",
            datetime(2024, 1, 2, 0, 30),
            datetime(2024, 1, 5, 0, 29, 59),
            259_200,
            86_400,
            25_000,
        ),
    ]
