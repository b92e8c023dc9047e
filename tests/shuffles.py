"""Helpers for measuring the shuffle write size of a job."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Event

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the total size in bytes of the shuffle files that `job` writes in a local session.

    Spark cleans up shuffle files asynchronously, so their sizes are polled while the job runs.
    """
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    initial_sizes = _get_shuffle_file_sizes(local_dirs)
    observed_sizes = {}
    job_done = Event()

    def poll_shuffle_files() -> None:
        while not job_done.wait(0.2):
            observed_sizes.update(_get_shuffle_file_sizes(local_dirs))

    with ThreadPoolExecutor(1) as pool:
        pool.submit(poll_shuffle_files)
        try:
            job()
        finally:
            job_done.set()
    return sum(
        size
        for path, size in (observed_sizes | _get_shuffle_file_sizes(local_dirs)).items()
        if path not in initial_sizes
    )


def _get_shuffle_file_sizes(local_dirs: list[str]) -> dict[Path, int]:
    sizes = {}
    for path in (
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes
