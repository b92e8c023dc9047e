"""Named warehouse queries over the input tables in `data_dir`.

If `data_dir` is a lake, its warehouse is queried as is. Otherwise gold tables are first built from the input
history and loaded into the warehouse of `lake`, which defaults to a new lake in the shared folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.plans.gold import RANKING_SIZE, build_gold
from forgelake.plans.silver import read_silver_history
from forgelake.schemas import GOLD_TABLES
from forgelake.sources.datasets import history_dates, is_lake, latest_date
from forgelake.storage.lake import Lake
from forgelake.warehouse import dashboard, serving
from forgelake.warehouse.catalog import Warehouse
from forgelake.warehouse.star import StarSchema

REPO_SHARES_SQL = """
    WITH repos AS (
        SELECT repo_name, total_events, substring_index(repo_name, :separator, 1) AS repo_owner
        FROM top_repos
    )
    SELECT repos.repo_name,
           repos.total_events,
           repos.total_events / (SELECT sum(count) FROM event_distribution) AS event_share,
           repos.repo_owner,
           owners.total_events AS owner_events
    FROM repos
    LEFT JOIN top_contributors AS owners ON owners.actor_login = repos.repo_owner
"""

DENORMALIZED_FACTS_SQL = """
    SELECT date, actor_key, actor_login, repo_key, repo_name, type, events, org_events
    FROM fact_activity JOIN dim_accounts USING (actor_key) JOIN dim_repos USING (repo_key)
"""

# Scratch lakes reuse one catalog database, so a session does not accumulate a database per query.
SCRATCH_DATABASE = "forgelake_scratch"

_SUMMARY_TABLES = ("top_repos", "event_distribution", "top_contributors")


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse without the latest date, then rebuild it from a newer gold store that lacks org_summary."""
    silver = read_silver_history(spark, data_dir)
    max_date = latest_date(spark, data_dir).isoformat()
    old_lake = Lake.fresh(spark)
    new_lake = Lake.fresh(spark)
    build_gold(old_lake, silver=silver.filter(F.col("date") < max_date))
    warehouse = Warehouse(old_lake, SCRATCH_DATABASE)
    warehouse.rebuild()
    build_gold(
        new_lake,
        silver=silver,
        tables=[name for name in GOLD_TABLES if name != "org_summary"],
    )
    return warehouse.rebuild(new_lake.gold)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    repos: int = dashboard.DEFAULT_REPOS,
    lake: Lake | None = None,
) -> DataFrame:
    """Return the data for all dashboard charts."""
    serving.require_between("repos", repos, dashboard.MIN_REPOS, dashboard.MAX_REPOS)
    return dashboard.dashboard_panels(
        _prepare_warehouse(spark, data_dir, lake, _SUMMARY_TABLES), repos
    )


def summary_stats(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return one row of summary metrics."""
    return serving.summary_stats(
        _prepare_warehouse(spark, data_dir, lake, _SUMMARY_TABLES)
    )


def serve_top_repos(
    spark: SparkSession,
    data_dir: str,
    limit: int = serving.DEFAULT_LIMIT,
    lake: Lake | None = None,
) -> DataFrame:
    """Return the most active repositories in rank order."""
    serving.require_between("limit", limit, 1, RANKING_SIZE)
    return serving.top_repos(
        _prepare_warehouse(spark, data_dir, lake, ["top_repos"]), limit
    )


def serve_top_contributors(
    spark: SparkSession,
    data_dir: str,
    limit: int = serving.DEFAULT_LIMIT,
    lake: Lake | None = None,
) -> DataFrame:
    """Return the most active accounts in rank order."""
    serving.require_between("limit", limit, 1, RANKING_SIZE)
    return serving.top_contributors(
        _prepare_warehouse(spark, data_dir, lake, ["top_contributors"]), limit
    )


def serve_event_distribution(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the stored event counts per type in descending order."""
    return serving.event_distribution(
        _prepare_warehouse(spark, data_dir, lake, ["event_distribution"])
    )


def serve_hourly_activity(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the stored activity per hour of day, ordered by hour."""
    return serving.hourly_activity(
        _prepare_warehouse(spark, data_dir, lake, ["hourly_activity"])
    )


def most_common_event(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the most frequent event type."""
    return serving.most_common_event(
        _prepare_warehouse(spark, data_dir, lake, ["event_distribution"])
    )


def top_event_types(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the ten most frequent event types."""
    return dashboard.top_event_types(
        _prepare_warehouse(spark, data_dir, lake, ["event_distribution"])
    )


def contributor_profile(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return event and distinct repository counts for the twenty most active accounts."""
    return dashboard.contributor_profile(
        _prepare_warehouse(spark, data_dir, lake, ["top_contributors"])
    )


def warehouse_sql_query(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Query each top repository's event share in SQL, plus the owner's event count if they are a top contributor."""
    return _prepare_warehouse(spark, data_dir, lake, _SUMMARY_TABLES).sql(
        REPO_SHARES_SQL, {"separator": "/"}
    )


def star_schema_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Incrementally load the star schema through the latest date and return the denormalized facts.

    Backfills missing dates and reloads the newest existing partition, which may have received more events. The
    latest date is loaded as a separate batch, as in a daily run.
    """
    target_lake = lake or Lake.fresh(spark)
    star = StarSchema(target_lake)
    silver = read_silver_history(spark, data_dir)
    pending_dates = sorted(
        set(history_dates(spark, data_dir)) - set(star.facts.leading_values()[:-1])
    )
    if pending_dates[:-1]:
        star.load(silver, pending_dates[:-1])
    star.load(silver, pending_dates[-1:])
    return Warehouse(target_lake).sql(DENORMALIZED_FACTS_SQL)


def _prepare_warehouse(
    spark: SparkSession, data_dir: str, lake: Lake | None, tables: Sequence[str]
) -> Warehouse:
    if is_lake(spark, data_dir):
        return Warehouse(Lake(spark, data_dir))
    target_lake = lake or Lake.fresh(spark)
    build_gold(target_lake, silver=read_silver_history(spark, data_dir), tables=tables)
    warehouse = Warehouse(target_lake, None if lake else SCRATCH_DATABASE)
    warehouse.rebuild(tables=tables)
    return warehouse
