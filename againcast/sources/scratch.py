"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from againcast.sources.folders import Location

_scratch_folder = ContextVar("own_folder", default=f"againcast-{uuid4().hex}")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return (
        f"{_shared_folder(spark)}/{_scratch_folder.get()}/{prefix}-{uuid4().hex[:12]}"
    )


def stage(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Materialize the DataFrame to a scratch table that survives executor loss, and read it back."""
    spark = read_session or df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store scratch tables created in this context in a new directory that is deleted on exit."""
    name = f"againcast-{uuid4().hex}"
    scratch_dir = Location(spark, _shared_folder(spark)) / name
    token = _scratch_folder.set(name)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        scratch_dir.remove()


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] in ("local", "local-cluster"):
        return _local_temp_folder()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


@cache
def _local_temp_folder() -> str:
    """Return a temporary directory for local mode that is deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="againcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
