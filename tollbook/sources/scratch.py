"""Intermediate tables in the cluster's shared checkpoint folder."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tollbook.errors import StorageError
from tollbook.sources.files import Folder

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_application_folder(spark: SparkSession) -> str:
    """Return the root folder for this application's scratch data."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise StorageError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="tollbook-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tollbook-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for scratch data."""
    return f"{_temporary_folder.get() or get_application_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. That data must not be used outside the block."""
    with Folder(spark, get_application_folder(spark)).temporary_subfolder() as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to scratch and read it back, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build` and delete any intermediate scratch data it creates."""
    folder = new_scratch_path(spark, label)
    with temporary_scratch(spark):
        df = build()
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
