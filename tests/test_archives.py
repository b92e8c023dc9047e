"""Tests for fetching, validating and ingesting archive files. The corrupt files are synthetic."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgelake import ArchiveSource
from forgelake.session import create_small_df
from forgelake.sources import file_tasks
from forgelake.sources.archives import ingest_archives, check_archives
from forgelake.sources.datasets import DATASET_SCHEMAS
from forgelake.sources.fetch import fetch_hours
from forgelake.sources.file_tasks import SOUND, inspect_gzip, read_blocks, write_blocks
from forgelake.sources.integrity import check_chunked_archives, mark_for_refetch
from tests.builders import hour, write_archive, line, packed
from tests.comparison import collect_tuples

VALID_ARCHIVE = packed(["one", "two"])
CORRUPT_ARCHIVES = {
    "cut": VALID_ARCHIVE[:-5],
    "wrong checksum": VALID_ARCHIVE[:-8] + bytes(4) + VALID_ARCHIVE[-4:],
    "error page": b"<html>try again</html>",
    "trailing zeros": VALID_ARCHIVE + bytes(4),
    "not UTF-8": gzip.compress(b"\xff\n"),
    "half a character": gzip.compress("é".encode()[:1]),
    "empty": b"",
}


class FakeResponse(io.BytesIO):
    """A fake HTTP response that declares `length` more bytes than it returns."""

    length = 0


@settings(database=None, deadline=None)
@given(st.lists(st.text(st.characters(codec="utf-8"))), st.integers(1, 64))
def test_inspect_gzip_is_independent_of_block_boundaries(texts, block_size):
    compressed = b"".join(gzip.compress(text.encode()) for text in texts)
    text = "".join(texts).encode()
    result = inspect_gzip(
        compressed[start : start + block_size]
        for start in range(0, len(compressed), block_size)
    )
    assert result == (
        SOUND,
        len(text),
        text.count(b"\n"),
        not text.endswith(b"\n") if text else None,
    )


def test_inspect_gzip_handles_text_larger_than_block_size():
    size = 5 * file_tasks.BLOCK_BYTES
    assert inspect_gzip([gzip.compress(b"\n" * size) * 2]) == (
        SOUND,
        2 * size,
        2 * size,
        False,
    )


def test_check_archives_classifies_readable_corrupt_and_missing_hours(lake):
    contents = [VALID_ARCHIVE, gzip.compress(b""), *CORRUPT_ARCHIVES.values()]
    hours = [hour(i) for i in range(len(contents) + 1)]
    for archive_hour, content in zip(hours, contents):
        write_archive(lake.raw, archive_hour, content)
    inventory = check_archives(lake.raw, hours)
    assert (inventory.readable, inventory.damaged, inventory.missing) == (
        hours[:2],
        hours[2:-1],
        hours[-1:],
    )


def test_oversized_file_is_repartitioned(spark, lake):
    write_archive(lake.raw, hour(0), ["quiet"] * 10)
    write_archive(lake.raw, hour(1), ["flood"] * 5000)
    lines_df = check_archives(lake.raw, [hour(0), hour(1)]).lines(min_task_bytes=100)
    grouped_lines = lines_df.withColumn("task", F.spark_partition_id()).groupBy(
        "file_name", "line"
    )
    small_file_stats, large_file_stats = sorted(
        collect_tuples(grouped_lines.agg(F.count("*"), F.count_distinct("task")))
    )
    parallelism = spark.sparkContext.defaultParallelism
    assert small_file_stats == (hour(0).file_name, "quiet", 10, 1)
    assert large_file_stats == (
        hour(1).file_name,
        "flood",
        5000,
        parallelism if parallelism > 2 else 1,
    )


def test_chunked_archives_are_validated_as_concatenated_bytes(spark, lake):
    multibyte_char = "é".encode()
    valid_files = {
        "members": (
            [VALID_ARCHIVE, b"", gzip.compress(b"open"), gzip.compress(b"")],
            12,
            3,
        ),
        "member over chunks": (
            [VALID_ARCHIVE, VALID_ARCHIVE[:9], VALID_ARCHIVE[9:], VALID_ARCHIVE],
            24,
            6,
        ),
        "character over members": (
            [gzip.compress(multibyte_char[:1]), gzip.compress(multibyte_char[1:])],
            2,
            1,
        ),
        "no text": ([gzip.compress(b"")], 0, 0),
    }
    corrupt_files = {
        name: [VALID_ARCHIVE, content, VALID_ARCHIVE]
        for name, content in CORRUPT_ARCHIVES.items()
        if content
    }
    corrupt_files |= {
        "empty": [b""],
        "interleaved": [VALID_ARCHIVE[:12], VALID_ARCHIVE, VALID_ARCHIVE[12:]],
    }
    files = valid_files | {
        name: (chunks, None, None) for name, chunks in corrupt_files.items()
    }
    file_chunks = [
        (name, chunk) for name, (chunks, _, _) in files.items() for chunk in chunks
    ]
    rows = [(i, *file_chunk) for i, file_chunk in enumerate(file_chunks)]

    validation_df = check_chunked_archives(
        create_small_df(spark, reversed(rows), DATASET_SCHEMAS["archive_chunks"])
    )

    expected = {
        (name, len(b"".join(chunks)), name in valid_files, *text_stats)
        for name, (chunks, *text_stats) in files.items()
    }
    assert set(collect_tuples(validation_df)) == expected
    assert {
        name for (name,) in collect_tuples(mark_for_refetch(validation_df, lake))
    } == set(corrupt_files)


def test_fetch_reports_skipped_fetched_and_failed_files(lake, tmp_path, caplog):
    source = tmp_path / "the source"
    write_archive(source, hour(0), VALID_ARCHIVE)
    write_archive(source, hour(1), CORRUPT_ARCHIVES["cut"])
    write_archive(lake.raw, hour(0), b"")

    report_df = fetch_hours(
        [hour(0), hour(1), hour(2)],
        ArchiveSource(str(source), wait_seconds=0),
        lake.raw,
    )

    assert sorted(collect_tuples(report_df.drop("error"))) == [
        (hour(0).file_name, "skipped", 0, None, None),
        (
            hour(1).file_name,
            "fetched",
            1,
            len(CORRUPT_ARCHIVES["cut"]),
            hashlib.sha256(CORRUPT_ARCHIVES["cut"]).hexdigest(),
        ),
        (hour(2).file_name, "failed", 3, None, None),
    ]
    stored_files = {
        path.name: path.read_bytes() for path in Path(lake.raw.path).iterdir()
    }
    assert stored_files == {
        hour(0).file_name: b"",
        hour(1).file_name: CORRUPT_ARCHIVES["cut"],
    }
    assert f"could not fetch {hour(2).file_name}" in caplog.text


def test_http_download_passes_timeout_and_writes_file(tmp_path, monkeypatch):
    calls = []

    def fake_urlopen(request, timeout):
        calls.append((request.full_url, timeout))
        return FakeResponse(VALID_ARCHIVE)

    monkeypatch.setattr(file_tasks, "urlopen", fake_urlopen)
    write_blocks(
        read_blocks("https://archive.example/a.json.gz", 60),
        tmp_path.as_uri(),
        "a.json.gz",
    )
    assert calls == [("https://archive.example/a.json.gz", 60)]
    assert (tmp_path / "a.json.gz").read_bytes() == VALID_ARCHIVE


def test_truncated_download_leaves_no_partial_file(tmp_path, monkeypatch):
    monkeypatch.setattr(FakeResponse, "length", 5)
    monkeypatch.setattr(
        file_tasks, "urlopen", lambda request, timeout: FakeResponse(VALID_ARCHIVE[:-5])
    )
    with pytest.raises(ConnectionError):
        write_blocks(
            read_blocks("https://archive.example/a.json.gz"),
            tmp_path.as_uri(),
            "a.json.gz",
        )
    assert not list(tmp_path.iterdir())


def test_ingest_loads_valid_archives_and_skips_corrupt_archives(lake, tmp_path, caplog):
    source = tmp_path / "source"
    write_archive(
        source,
        hour(0),
        packed([line(id="a"), "junk"])
        + packed([line(id="a"), line(id="b", created_at="soon")]),
    )
    write_archive(source, hour(1), packed([line(id="lost")]) + CORRUPT_ARCHIVES["cut"])

    with caplog.at_level("INFO", "forgelake"):
        events_df = ingest_archives(
            [hour(0), hour(1)], ArchiveSource(str(source)), lake.raw
        )

    assert sorted(collect_tuples(events_df, "id", "created_at")) == [
        ("a", "2024-01-01T00:00:00Z")
    ] * 2 + [("b", "soon")]
    assert "damaged archives: 2024-01-01-1" in caplog.text
    assert "skipped 1 malformed" in caplog.text
