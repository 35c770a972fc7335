"""Folders on shared storage: default output locations and staged intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from movemart.files import get_filesystem_and_path
from movemart.session import is_local

_active_staging_area: ContextVar[str | None] = ContextVar("staging_area", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="movemart-"))
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/movemart/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new path under the shared folder."""
    return output_dir or new_folder_path(spark, "output")


def stage(
    rows: DataFrame,
    read_with: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, by default in the same session.

    This truncates lineage in a way that survives executor loss and gives Spark accurate size
    statistics. Outside a ``staging_area`` the files are kept, as a lazy result may still read them.
    """
    spark = read_with or rows.sparkSession
    return _materialize(spark, rows, _new_staging_path(spark), compression)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate data it staged."""
    folder = _new_staging_path(spark)
    with staging_area(spark):
        return _materialize(spark, compute(), folder)


def _new_staging_path(spark: SparkSession) -> str:
    staging_dir = _active_staging_area.get()
    return (
        f"{staging_dir}/{uuid.uuid4().hex}"
        if staging_dir
        else new_folder_path(spark, "stage")
    )


def _materialize(
    spark: SparkSession, rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged within the block on exit. Publish results before the block ends."""
    folder = new_folder_path(spark, "stage")
    token = _active_staging_area.set(folder)
    try:
        yield
    finally:
        _active_staging_area.reset(token)
        filesystem, path = get_filesystem_and_path(spark, folder)
        filesystem.delete(path, True)
