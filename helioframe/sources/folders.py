"""Helpers for directories and small text files on any Hadoop-compatible file system."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Stored as a Spark local property, so it applies only to the current thread and its child threads.
_SCOPE_PROPERTY = "helioframe.scratch.folder"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="helioframe-"))
    return sc.getCheckpointDir()


def generate_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory, for use when the caller gives no output location."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the shared one, deleted when the application or a ``scratch_scope`` exits."""
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    scratch_dir = (
        f"{scope_dir}/{prefix}-{uuid4().hex}"
        if scope_dir
        else generate_output_path(spark, prefix)
    )
    file_system, path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    if not scope_dir:
        file_system.deleteOnExit(path)
    return scratch_dir


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new, empty directory under the shared one and delete it when the block exits."""
    temp_dir = create_scratch_dir(spark, prefix)
    try:
        yield temp_dir
    finally:
        file_system, path = _resolve_hadoop_path(spark, temp_dir)
        file_system.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created by jobs in the block when it exits, even on error.

    This keeps a long-running session from filling the shared directory. Consume or write job results inside the
    block. Job outputs are not deleted.
    """
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    with temporary_folder(spark, "scope") as scope_dir:
        sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a path or glob pattern matches anything."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return bool(file_system.globStatus(path))


def is_fully_written(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names in a directory, excluding those Spark treats as hidden, or ``[]`` if it is missing."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, directory: str, name: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    file_system, temp_path = _resolve_hadoop_path(spark, f"{directory}/_{uuid4().hex}")
    _, target_path = _resolve_hadoop_path(spark, f"{directory}/{name}")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{directory}/{name} was written by someone else.")


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
