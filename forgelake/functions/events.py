"""Column expressions for event categories, repository owners, bot detection and event counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgelake.functions.columns import ColumnOrName, to_column

PUSH = "PushEvent"
STAR = "WatchEvent"
FORK = "ForkEvent"
PULL_REQUEST = "PullRequestEvent"
REVIEW = "PullRequestReviewEvent"
ISSUE = "IssuesEvent"
ISSUE_COMMENT = "IssueCommentEvent"

# Event types by category. Matching is exact; any other type or spelling maps to "other".
CATEGORY_TYPES = {
    "code": ("PushEvent", "CreateEvent", "DeleteEvent"),
    "review": (
        "PullRequestEvent",
        "PullRequestReviewEvent",
        "PullRequestReviewCommentEvent",
    ),
    "issues": ("IssuesEvent", "IssueCommentEvent"),
    "social": ("WatchEvent", "ForkEvent", "PublicEvent"),
}
OTHER_CATEGORY = "other"
CATEGORIES = (*CATEGORY_TYPES, OTHER_CATEGORY)

# The measures that count a single event type.
COUNTED_TYPES = {
    "push_count": PUSH,
    "star_count": STAR,
    "fork_count": FORK,
    "pr_count": PULL_REQUEST,
}

BOT_SUFFIX = "[bot]"


def is_complete() -> Column:
    """Return true if `type`, `actor_login` and `repo_name` are all non-null. Empty strings count as present."""
    return F.isnotnull("type") & F.isnotnull("actor_login") & F.isnotnull("repo_name")


def has_type(*types: str) -> Column:
    return F.col("type").isin(*types)


def is_declared_bot(login: ColumnOrName = "actor_login") -> Column:
    return to_column(login).endswith(BOT_SUFFIX)


def event_category() -> Column:
    matches = [
        F.when(has_type(*types), category) for category, types in CATEGORY_TYPES.items()
    ]
    return F.coalesce(*matches, F.lit(OTHER_CATEGORY))


def repo_owner(name: ColumnOrName = "repo_name") -> Column:
    """Return the part of a repository name before the first slash, or the whole name if it has no slash."""
    return F.substring_index(name, "/", 1)


def repo_short_name(name: ColumnOrName = "repo_name") -> Column:
    """Return the second slash-separated segment of a repository name, or null if it has no slash."""
    return F.when(
        to_column(name).contains("/"),
        F.substring_index(F.substring_index(name, "/", 2), "/", -1),
    )


def type_counts(*measures: str) -> list[Column]:
    """Return count aggregates for the given `COUNTED_TYPES` measures."""
    return [
        F.count_if(has_type(COUNTED_TYPES[measure])).alias(measure)
        for measure in measures
    ]


def category_counts() -> list[Column]:
    """Return per-category count aggregates (`code_events`, `review_events`, etc.) over silver rows."""
    return [
        F.count_if(F.col("event_category") == name).alias(f"{name}_events")
        for name in CATEGORIES
    ]
