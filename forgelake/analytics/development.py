"""Reports on commits, repository renames, pull requests and issues, parsed from raw event payloads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.events import (
    ISSUE,
    ISSUE_COMMENT,
    PULL_REQUEST,
    PUSH,
    REVIEW,
    has_type,
    is_complete,
    is_declared_bot,
)
from forgelake.functions.times import hour_number, hour_start, seconds_between
from forgelake.operators.joins import lookup_join
from forgelake.operators.sequences import with_next, with_previous
from forgelake.plans.gold import RANKING_SIZE, ranking_order
from forgelake.sources.payloads import parse_detailed_events
from forgelake.storage.scratch import materialize, scratch_folder

_WORK_ITEM_KEYS = ["repo_id", "number"]


def extract_push_commits(lines: DataFrame) -> DataFrame:
    """Return one row per repository and commit, with its author, message, first push time and branch count."""
    commits = parse_detailed_events(lines, PUSH).select(
        "repo_id", "ref", "created_at", F.inline("commits")
    )
    return (
        commits.dropna(subset=["repo_id", "sha"])
        .groupBy("repo_id", "sha")
        .agg(
            F.min("author_email").alias("author_email"),
            F.min("message").alias("message"),
            F.min("created_at").alias("first_pushed_at"),
            F.count_distinct("ref").alias("branches"),
        )
    )


def build_name_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per repository id. Reverting to an earlier name starts a new period."""
    observations = (
        parse_detailed_events(lines)
        .select("repo_id", "created_at", "repo_name")
        .dropna()
    )
    with scratch_folder(lines.sparkSession) as scratch:
        names = observations.groupBy("repo_id", F.col("created_at").alias("valid_from"))
        names = materialize(names.agg(F.max("repo_name").alias("repo_name")), scratch)
        order_by = ["valid_from", "repo_name"]
        is_rename = ~F.col("previous.repo_name").eqNullSafe(F.col("repo_name"))
        renames = materialize(
            with_previous(names, ["repo_id"], order_by)
            .filter(is_rename)
            .drop("previous")
        )
    return with_next(renames, ["repo_id"], order_by).select(
        *renames.columns,
        F.col("next.valid_from").alias("valid_to"),
        F.isnull("next").alias("is_current")
    )


def get_top_repos_across_renames(lines: DataFrame) -> DataFrame:
    """Return the 100 most active repositories with their latest names, grouped by id so renames don't split counts."""
    events = parse_detailed_events(lines).filter(is_complete() & F.isnotnull("repo_id"))
    name_stats = events.groupBy("repo_id", "repo_name")
    name_stats = name_stats.agg(
        F.count("*").alias("total_events"), F.max("created_at").alias("last_seen")
    )
    repos = name_stats.groupBy("repo_id").agg(
        F.max(F.struct("last_seen", "repo_name"))["repo_name"].alias("repo_name"),
        F.count("*").alias("names"),
        F.sum("total_events").alias("total_events"),
    )
    return repos.orderBy(ranking_order("repo_id")).limit(RANKING_SIZE)


def compute_pull_request_lead_time(lines: DataFrame) -> DataFrame:
    """Compute each opened pull request's first review time, last close time, lead time and merge status."""
    number = F.when(has_type(REVIEW), F.col("pull_request_number")).otherwise(
        F.col("number")
    )
    step = F.when(has_type(REVIEW), "reviewed").when(
        F.col("action").isin("opened", "closed"), F.col("action")
    )
    events = parse_detailed_events(lines, PULL_REQUEST, REVIEW).withColumns(
        {"number": number, "step": step}
    )
    # Materialize to avoid parsing the raw lines again for each side of the join below.
    steps = materialize(
        events.select(*_WORK_ITEM_KEYS, "step", "created_at", "merged")
        .fillna({"merged": False})
        .dropna()
    )
    opened_prs = (
        steps.filter(F.col("step") == "opened")
        .groupBy(_WORK_ITEM_KEYS)
        .agg(F.min("created_at").alias("opened_at"))
    )

    def is_step_since_open(step_name: str) -> Column:
        return (F.col("step") == step_name) & (
            F.col("created_at") >= F.col("opened_at")
        )

    closed_at = F.max(F.when(is_step_since_open("closed"), F.col("created_at")))
    return (
        lookup_join(steps, opened_prs, *_WORK_ITEM_KEYS)
        .groupBy(*_WORK_ITEM_KEYS, "opened_at")
        .agg(
            F.min(F.when(is_step_since_open("reviewed"), F.col("created_at"))).alias(
                "first_review_at"
            ),
            closed_at.alias("closed_at"),
            seconds_between("opened_at", closed_at).alias("lead_seconds"),
            F.bool_or(is_step_since_open("closed") & F.col("merged")).alias("merged"),
        )
    )


def compute_issue_first_response(lines: DataFrame) -> DataFrame:
    """Compute each opened issue's time to first response, ignoring comments by its author or declared bots."""
    events = parse_detailed_events(lines, ISSUE, ISSUE_COMMENT).withColumn(
        "number", F.col("issue_number")
    )
    events = events.filter(has_type(ISSUE_COMMENT) | (F.col("action") == "opened"))
    issue_events = materialize(
        events.select(*_WORK_ITEM_KEYS, "type", "created_at", "actor_login").dropna()
    )
    first_open = F.min(
        F.struct(
            F.col("created_at").alias("opened_at"), F.col("actor_login").alias("author")
        )
    )
    issues = (
        issue_events.filter(has_type(ISSUE))
        .groupBy(_WORK_ITEM_KEYS)
        .agg(first_open.alias("first"))
        .select(*_WORK_ITEM_KEYS, "first.*")
    )
    is_response = (
        has_type(ISSUE_COMMENT)
        & (F.col("created_at") >= F.col("opened_at"))
        & (F.col("actor_login") != F.col("author"))
        & ~is_declared_bot()
    )
    return (
        lookup_join(issue_events, issues, *_WORK_ITEM_KEYS)
        .groupBy(issues.columns)
        .agg(
            F.min(
                F.when(is_response, seconds_between("opened_at", "created_at"))
            ).alias("response_seconds"),
            F.count_distinct(F.when(is_response, F.col("actor_login"))).alias(
                "responders"
            ),
        )
    )


def compute_open_work_backlog(lines: DataFrame) -> DataFrame:
    """Compute touched items, end-of-hour open items and net change per repository, item kind and active hour.

    Items are initially closed, and a close takes precedence on timestamp ties. Actions are pre-aggregated to one state
    per item and hour, so the per-item and per-repository window partitions are bounded by the time range.
    """
    key_columns = {
        "kind": F.when(has_type(ISSUE), "issue").otherwise("pull_request"),
        "number": F.when(has_type(ISSUE), F.col("issue_number")).otherwise(
            F.col("number")
        ),
        "hour_start": hour_start(hour_number("created_at")),
    }
    events = parse_detailed_events(lines, PULL_REQUEST, ISSUE).filter(
        F.col("action").isin("opened", "reopened", "closed")
    )
    actions = events.withColumns(key_columns).dropna(subset=["repo_id", *key_columns])
    last_action = F.max(
        F.struct("created_at", (F.col("action") == "closed").alias("closes"))
    )
    states = actions.groupBy("repo_id", *key_columns).agg(
        (~last_action.closes).cast("long").alias("is_open")
    )
    was_open = F.lag("is_open", default=0).over(
        Window.partitionBy("repo_id", "kind", "number").orderBy("hour_start")
    )
    hourly = states.withColumn("change", F.col("is_open") - was_open).groupBy(
        "repo_id", "kind", "hour_start"
    )
    hourly = hourly.agg(
        F.count("*").alias("touched_items"), F.sum("change").alias("net_change")
    )
    open_items = F.sum("net_change").over(
        Window.partitionBy("repo_id", "kind").orderBy("hour_start")
    )
    return hourly.select(
        "repo_id",
        "kind",
        "hour_start",
        "touched_items",
        open_items.alias("open_items"),
        "net_change",
    )
