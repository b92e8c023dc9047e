"""Explicit schemas for the event layers and gold tables. The lake never uses schema inference."""

# The raw JSON fields read during ingestion. `public` is a variant to distinguish a missing key, which
# defaults to true, from an explicit null.
RAW_EVENT_SCHEMA = (
    "id string, type string, actor struct<login string>, repo struct<name string>, "
    "created_at string, public variant, org struct<login string>"
)

EVENT_COLUMNS = (
    "id",
    "type",
    "actor_login",
    "repo_name",
    "created_at",
    "public",
    "org",
)
HOUR_COLUMNS = ("date", "hour")
BRONZE_COLUMNS = EVENT_COLUMNS + HOUR_COLUMNS

PARSED_EVENT_SCHEMA = (
    "id string, type string, actor_login string, repo_name string, "
    "created_at string, public boolean, org string, file_name string"
)

EVENT_SCHEMA = (
    "id string, type string, actor_login string, repo_name string, "
    "created_at timestamp_ntz, public boolean, org string"
)

BRONZE_SCHEMA = f"{EVENT_SCHEMA}, date string, hour int"

SILVER_SCHEMA = (
    f"{BRONZE_SCHEMA}, repo_owner string, repo_short_name string, hour_of_day int, day_of_week int, "
    "event_category string, is_org_event boolean"
)

REPO_MEASURES_SCHEMA = (
    "total_events bigint, push_count bigint, star_count bigint, fork_count bigint, "
    "pr_count bigint, unique_contributors bigint"
)

CONTRIBUTOR_MEASURES_SCHEMA = (
    "total_events bigint, unique_repos bigint, push_count bigint, org_events bigint"
)

GOLD_SCHEMAS = {
    "top_repos": f"repo_name string, {REPO_MEASURES_SCHEMA}",
    "event_distribution": "type string, event_category string, count bigint",
    "hourly_activity": "hour_of_day int, total_events bigint, push_count bigint, unique_actors bigint",
    "top_contributors": f"actor_login string, {CONTRIBUTOR_MEASURES_SCHEMA}",
    "org_summary": "is_org_event boolean, total_events bigint, unique_actors bigint, unique_repos bigint",
}

GOLD_TABLES = tuple(GOLD_SCHEMAS)
