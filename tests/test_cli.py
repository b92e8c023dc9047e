"""End-to-end tests for common CLI workflows."""

import json

import pytest

from forgelake import cli
from tests.builders import hour, write_archive, line


@pytest.fixture
def run(spark, lake, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_command(*args, status=0):
        assert cli.main(["--lake", lake.root.path, *args]) == status
        return [
            json.loads(output_line)
            for output_line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_backfill_and_query_end_to_end(spark, run, tmp_path):
    source = tmp_path / "source"
    write_archive(source, hour(0), [line("ann"), line("bob"), line("bob", "bob/notes")])
    write_archive(source, hour(1), [line("ann")])

    backfill_report = run(
        "backfill",
        "2024-01-01-0",
        "2024-01-01-1",
        "--source",
        str(source),
        "--resumable",
    )
    assert sorted(entry["silver_rows"] for entry in backfill_report) == [1, 3]
    assert {table["status"] for table in run("rebuild-warehouse")} == {"loaded"}
    assert [repo["repo_name"] for repo in run("show", "repos", "--limit", "1")] == [
        "ann/app"
    ]
    assert run(
        "sql",
        "SELECT count(*) AS n FROM top_repos WHERE total_events > :low",
        "--param",
        "low=1",
    ) == [{"n": 1}]

    run("compact")
    assert run("query", "raw_type_counts") == [{"type": "PushEvent", "count": 4}]
    assert run("query", "coverage_gaps") == []
    run("query", "flatten_event", "--output", str(tmp_path / "flat"))
    assert spark.read.parquet(str(tmp_path / "flat")).count() == 4


def test_corrupt_archive_can_be_refetched(lake, run, tmp_path):
    # The error page is synthetic test data.
    write_archive(lake.raw, hour(1), b"<html>try again</html>")
    write_archive(tmp_path / "source", hour(1), [line()])
    run("run-hour", status=1)
    [report] = run(
        "fetch",
        "2024-01-01-1",
        "2024-01-01-1",
        "--source",
        str(tmp_path / "source"),
        "--again",
    )
    assert report["status"] == "fetched"
    run("watch")
    assert lake.silver.read().count() == 1


def test_user_errors_exit_with_error_message(run, caplog):
    run("show", "summary", status=1)
    run("sql", "SELECT nothing", status=1)
    run("query", "top_repos", status=1)
    run("backfill", "2024-01-02-0", "2024-01-01-0", status=1)
    assert "rebuild the warehouse" in caplog.text and "reversed" in caplog.text


def test_incomplete_backfill_fails_and_maintenance_commands_succeed(
    lake, run, tmp_path
):
    # The error page is synthetic test data.
    source = tmp_path / "source"
    hour_range = ("2024-01-01-23", "2024-01-02-0")
    write_archive(lake.raw, hour(23), [line("ann")])
    write_archive(lake.raw, hour(24), b"<html>")
    write_archive(source, hour(24), [line("bob"), line("cy")])
    run("gold", *hour_range, status=1)
    assert [entry["status"] for entry in run("backfill", *hour_range, status=1)] == [
        "loaded",
        "damaged",
    ]
    assert [
        entry["status"] for entry in run("repair", *hour_range, "--source", str(source))
    ] == ["repaired"]
    assert [entry["erased_rows"] for entry in run("erase", "cy")] == [1]
    run("silver", *hour_range)
    assert [layer["event_count"] for layer in run("query", "layer_row_counts")] == [
        2,
        2,
        1,
        1,
        1,
        1,
        1,
    ]
    run("gold", *hour_range)
    assert lake.gold.read("top_contributors").count() == 2
    assert [day["status"] for day in sorted(run("expire", "1"), key=str)] == [
        "expired",
        "kept",
    ]
    assert len(run("retired")) == 2
    assert [entry["gold_events"] for entry in run("rebuild-stale")] == [1]
