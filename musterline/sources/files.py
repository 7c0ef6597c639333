"""File utilities that complement Spark's readers and work on any Hadoop file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import SparkSession

# Folders with more entries than this are listed on the executors instead of the driver.
_MAX_DRIVER_LISTED_FILES = 32

_scoped_temp_folders: ContextVar[list | None] = ContextVar(
    "made_in_block", default=None
)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def mark(spark: SparkSession, path: str) -> None:
    """Create a marker at ``path`` as an empty folder, which is safe for concurrent writers."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so non-Spark readers resolve it the same way."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create the folder at ``path`` if it is missing and return its fully qualified URI."""
    mark(spark, path)
    return resolve_uri(spark, path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a new folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/scratch-{uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (temp_folders := _scoped_temp_folders.get()) is not None:
        temp_folders.append((fs, hadoop_path))
    return path


@contextmanager
def short_lived_folders() -> Iterator[None]:
    """Delete the temporary folders created inside the ``with`` block when it exits."""
    temp_folders: list = []
    reset_token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(reset_token)
        for fs, hadoop_path in temp_folders:
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or []]


def compute_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the metadata of the data files under ``paths`` to detect changes without opening them."""
    signature = len(paths) == 1 and _list_file_stats_if_few(spark, paths[0])
    if paths and not signature:
        listing = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
        signature = listing.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    return sha256(repr(signature).encode()).hexdigest()[:16]


def _list_file_stats_if_few(spark: SparkSession, path: str) -> list[tuple] | None:
    """Return (path, size, mtime) per file at ``path``, or None for a large or nested folder."""
    fs, hadoop_path = _resolve(spark, path)
    entries = fs.listStatus(hadoop_path)
    if len(entries) > _MAX_DRIVER_LISTED_FILES or any(
        entry.isDirectory() for entry in entries
    ):
        return None
    return sorted(
        (str(entry.getPath()), entry.getLen(), entry.getModificationTime())
        for entry in entries
    )
