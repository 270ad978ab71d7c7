"""Temporary storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pricelake.sources import files

_scoped_folders: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = f"file://{tempfile.mkdtemp(prefix='pricelake-')}"
    fs, hadoop_path = files.get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a file or folder name that is unique across runs."""
    return f"{prefix}-{uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Make a uniquely named folder under ``spark.checkpoint.dir``.

    It is removed when the enclosing :func:`scope` ends or, outside one, with the application.
    """
    path = f"{_checkpoint_dir(spark)}/{unique_name(prefix)}"
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    temp_folders = _scoped_folders.get()
    if temp_folders is None:
        fs.deleteOnExit(hadoop_path)
    else:
        temp_folders.append((fs, hadoop_path))
    return path


@contextmanager
def scope() -> Iterator[None]:
    """Delete temporary folders created in the block on exit, so they do not accumulate."""
    temp_folders = []
    token = _scoped_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for fs, hadoop_path in temp_folders:
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once by writing it to temporary Parquet files and reading it back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics
    for deciding whether to broadcast.
    """
    spark = df.sparkSession
    path = f"{create_temp_folder(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
