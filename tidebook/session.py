"""Spark session setup, shared scratch space and reliable checkpoints that survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the legacy INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs run many short stages; these three settings reduce the per-stage overhead.
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folder_lock = threading.Lock()
_cleanup_lock = threading.Lock()
# Per session: the number of active freeing_shuffles contexts and the original setting to restore.
_cleanup_steps: dict[SparkSession, tuple[int, str | None]] = {}


def build_session(
    app_name: str = "tidebook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return configure(
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL defaults to a running session without overriding user settings."""
    defaults = {
        # List date partitions with one task per core instead of one task per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        ),
        # Avoid launching a job to count files when registering partitions.
        "spark.sql.hive.gatherFastStats": "false",
        # Small shuffles often feed expensive work, such as exploding days or writing daily files.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # Feed JSON may contain duplicate keys in nested objects; the last value is kept.
        "spark.sql.variant.allowDuplicateKeys": "true",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = _delete_on_exit(spark, tempfile.mkdtemp(prefix="tidebook-"))
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a uniquely named shared folder that is deleted when the application exits."""
    return _delete_on_exit(
        spark, f"{get_shared_folder(spark)}/tidebook-{uuid.uuid4().hex}"
    )


def _delete_on_exit(spark: SparkSession, temp_folder: str) -> str:
    file_system, path = _get_filesystem_and_path(spark, temp_folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return temp_folder


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder exists, supporting any file system that Spark can read."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.exists(path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return bool(file_system.globStatus(path))


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified path, including the scheme."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.makeQualified(path).toString()


def _get_filesystem_and_path(spark: SparkSession, folder: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query started in this context as soon as it completes.

    Otherwise they remain until JVM garbage collection, and a multi-step run needs disk space for
    all of them at once. Contexts may overlap; the last to exit restores the original setting.
    """
    with _cleanup_lock:
        ref_count, original_setting = _cleanup_steps.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP, None),
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        _cleanup_steps[spark] = ref_count + 1, original_setting
    try:
        yield
    finally:
        with _cleanup_lock:
            ref_count, original_setting = _cleanup_steps.pop(spark)
            if ref_count > 1:
                _cleanup_steps[spark] = ref_count - 1, original_setting
            elif original_setting is None:
                spark.conf.unset(_SHUFFLE_CLEANUP)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_setting)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    with freeing_shuffles(df.sparkSession):
        # A DataFrame captures the shuffle cleanup setting at creation, so a new one is needed.
        df_with_cleanup = df.select("*")
    return df_with_cleanup.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
