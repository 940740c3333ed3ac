"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Looked up by fully qualified name, since each dotted segment would search the JVM classpath again.
_PATH_CLASS = "org.apache.hadoop.fs.Path"
_CONTENT_FILE_NAME = "content.txt"
# Spark and Hadoop skip names with a leading underscore when they read a folder.
_REPLACED = "_replaced"


class UnmanagedFolderError(FileExistsError):
    """Raised when an output folder contains files that this library did not write."""


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, _PATH_CLASS)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence:
    """Return the file statuses that match a glob ``pattern``, sorted by name."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return file_system.globStatus(path) or []


def attempt_name(prefix: str) -> str:
    """Generate a unique name so that a write never collides with a failed attempt's output."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def glob_paths(spark: SparkSession, pattern: str, last_only: bool = False) -> list[str]:
    """Return the sorted paths that match a glob ``pattern``, or only the last if ``last_only``."""
    statuses = _glob_statuses(spark, pattern)
    return [
        status.getPath().toString()
        for status in (statuses[-1:] if last_only else statuses)
    ]


def sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file that matches a glob ``pattern``, keyed by file name."""
    return {
        status.getPath().getName(): status.getLen()
        for status in _glob_statuses(spark, pattern)
    }


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a folder that the caller has just created."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.delete(path, True)


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file, failing if the destination already exists."""
    file_system, path = _get_fs_and_path(spark, location)
    _, new_path = _get_fs_and_path(spark, new_location)
    if file_system.exists(new_path) or not file_system.rename(path, new_path):
        raise FileExistsError(new_location)


def read_published_text(spark: SparkSession, folder: str) -> str | None:
    """Return the text that :func:`publish` wrote to ``folder``, or None if there is none."""
    file_system, path = _get_fs_and_path(spark, f"{folder}/{_CONTENT_FILE_NAME}")
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish(spark: SparkSession, folder: str, text: str) -> bool:
    """Atomically create ``folder`` with a small text file, unless it already exists.

    Returns whether the published content equals ``text``. Exactly one concurrent writer succeeds,
    because a folder rename, unlike a file rename, never overwrites a non-empty destination.
    """
    if (existing := read_published_text(spark, folder)) is not None:
        return existing == text
    file_system, path = _get_fs_and_path(
        spark, f"{attempt_name(folder)}/{_CONTENT_FILE_NAME}"
    )
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    file_system.rename(path.getParent(), _get_fs_and_path(spark, folder)[1])
    if (existing := read_published_text(spark, folder)) is None:
        raise OSError(f"could not create {folder}")
    return existing == text


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path whose files replace those in ``folder`` if the block succeeds.

    Existing files are archived in the ``_replaced`` subfolder. ``_SUCCESS`` is moved out first and
    moved in last, so it is present only when the output is complete. A non-empty folder that is
    not a previous output raises :class:`UnmanagedFolderError`.
    """
    file_system, archive_path = _get_fs_and_path(spark, f"{folder}/{_REPLACED}")
    if not file_system.exists(archive_path) and _glob_statuses(spark, f"{folder}/*"):
        raise UnmanagedFolderError(f"{folder} is neither empty nor an earlier output")
    file_system.mkdirs(archive_path)
    staging_dir = attempt_name(f"{folder}/_incoming")
    suffix = attempt_name("old")
    try:
        yield staging_dir
        for name in sorted(sizes(spark, f"{folder}/{{_SUCCESS,part-*}}")):
            rename(spark, f"{folder}/{name}", f"{folder}/{_REPLACED}/{name}.{suffix}")
        for name in sorted(
            sizes(spark, f"{staging_dir}/{{_SUCCESS,part-*}}"), reverse=True
        ):
            rename(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
    finally:
        remove(spark, staging_dir)
