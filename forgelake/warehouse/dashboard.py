"""Dashboard chart data, built only from warehouse tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.operators.frames import union_by_name
from forgelake.plans.gold import ranking_order
from forgelake.warehouse import serving
from forgelake.warehouse.catalog import Warehouse

# Row limits for each chart.
EVENT_TYPES_LIMIT = 10
MIN_REPOS, DEFAULT_REPOS, MAX_REPOS = 5, 15, 50
CONTRIBUTORS_LIMIT = 15
CONTRIBUTOR_PROFILE_LIMIT = 20


def top_event_types(warehouse: Warehouse) -> DataFrame:
    """Return the most frequent event types with their categories."""
    return serving.event_distribution(warehouse).limit(EVENT_TYPES_LIMIT)


def contributor_profile(warehouse: Warehouse) -> DataFrame:
    """Return the most active accounts, for plotting event count against distinct repository count."""
    return serving.top_contributors(warehouse, CONTRIBUTOR_PROFILE_LIMIT)


def dashboard_panels(warehouse: Warehouse, repos: int = DEFAULT_REPOS) -> DataFrame:
    """Return all chart data, one row per `panel` and `position`. Measures that a panel does not use are null.

    Raises `WarehouseNotBuilt` if a required table has not been loaded yet.
    """
    serving.require_between("repos", repos, MIN_REPOS, MAX_REPOS)
    contributors = serving.top_contributors(warehouse, CONTRIBUTORS_LIMIT)
    profile_cols = ("push_count", "unique_repos", "org_events")
    return union_by_name(
        [
            _build_panel("event_types", top_event_types(warehouse), "type", "count"),
            _build_panel(
                "categories",
                serving.category_totals(warehouse),
                "event_category",
                "count",
            ),
            _build_panel(
                "repos",
                serving.top_repos(warehouse, repos),
                "repo_name",
                "total_events",
                "push_count",
            ),
            _build_panel(
                "contributors",
                contributors,
                "actor_login",
                "total_events",
                "push_count",
            ),
            _build_panel(
                "contributor_spread",
                contributor_profile(warehouse),
                "actor_login",
                "total_events",
                *profile_cols,
            ),
        ]
    )


def _build_panel(
    name: str, df: DataFrame, label_col: str, count_col: str, *measure_cols: str
) -> DataFrame:
    return df.select(
        F.lit(name).alias("panel"),
        F.row_number()
        .over(Window.orderBy(ranking_order(label_col, count_col)))
        .alias("position"),
        F.col(label_col).alias("label"),
        F.col(count_col).alias("events"),
        *measure_cols,
    )
