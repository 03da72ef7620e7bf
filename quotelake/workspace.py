"""Intermediate results, kept in the folder that the cluster names in ``spark.checkpoint.dir``.

Every executor can reach that folder, so what is kept there outlives the loss of any of them.
"""

import atexit
import contextlib
import functools
import io
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quotelake.session import with_setting
from quotelake.sources.paths import SparkPath, escape_glob

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]

_applications_with_package: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory, which must be configured except in local mode."""
    configured_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    if folder := configured_dir or spark.sparkContext.getCheckpointDir():
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return _get_local_temp_dir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory and return the checkpointed DataFrame."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but materialize to Parquet so the optimizer has accurate size statistics.

    Iterative algorithms need this: a checkpoint retains the size estimate, which every self-join
    squares. The staged table is deleted when the application exits.
    """
    folder = make_unique_path(rows.sparkSession, "stage")
    staged_df = _materialize(rows, folder)
    SparkPath(rows.sparkSession, folder).remove_at_exit()
    return staged_df


@contextlib.contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `stage` whose tables are deleted when the block exits."""
    folder = make_unique_path(spark, "scratch")
    try:
        yield lambda rows: _materialize(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        SparkPath(spark, folder).remove()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so tasks can import it without a local install."""
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    # If the package is not a directory, it came from an archive that Spark already distributed.
    if app_id in _applications_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    zip_path = SparkPath(spark, f"{make_unique_path(spark, package_dir.name)}.zip")
    zip_path.write(buffer.getvalue())
    zip_path.remove_at_exit()
    spark.sparkContext.addPyFile(zip_path.qualified())
    _applications_with_package.add(app_id)


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, cleaning up shuffle files no longer needed."""
    spark = rows.sparkSession
    with with_setting(spark, _SHUFFLE_CLEANUP_CONFIG_KEY, "true"):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder))


@functools.cache
def _get_local_temp_dir() -> str:
    folder = tempfile.mkdtemp(prefix="quotelake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
