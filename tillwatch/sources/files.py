"""Hadoop FileSystem helpers for listing, moving and small-file I/O on any Spark file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists as a literal path or has matches as a glob pattern."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path) or bool(file_system.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the path is a regular file."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.isFile(path)


def list_data_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the relative paths of all data files under the folder, recursively."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.isDirectory(path):
        return
    prefix = file_system.makeQualified(path).toString()
    statuses = file_system.listStatusIterator(path)
    while statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory():
            yield from (
                f"{name}/{subpath}"
                for subpath in list_data_files(spark, f"{prefix}/{name}")
            )
        else:
            yield name


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def parent(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of the parent folder."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).getParent().toString()


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files and folders that match a glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    statuses = file_system.globStatus(path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def paths_overlap(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    shorter, longer = sorted(
        (f"{qualify_path(spark, path)}/" for path in (one, other)), key=len
    )
    return longer.startswith(shorter)


def list_names(spark: SparkSession, location: str) -> set[str]:
    """Return a folder's entry names, a file's own name, or an empty set for a missing path."""
    file_system, path = _get_fs_and_path(spark, location)
    statuses = file_system.listStatus(path) if file_system.exists(path) else ()
    return {status.getPath().getName() for status in statuses}


def create_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file and its parent folders. An existing file is not overwritten."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.createNewFile(path)


def rename(spark: SparkSession, location: str, destination: str) -> None:
    """Move a file or folder, creating parent folders as needed. The destination must not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    _, target = _get_fs_and_path(spark, qualify_path(spark, destination))
    if file_system.exists(target):
        raise FileExistsError(f"{destination} exists already")
    if not (
        file_system.mkdirs(target.getParent()) and file_system.rename(path, target)
    ):
        raise OSError(f"could not move {location} to {destination}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Fails if the file already exists."""
    with scratch_folder(spark, parent(spark, location)) as staging_folder:
        file_system, path = _get_fs_and_path(spark, f"{staging_folder}/text")
        with closing(file_system.create(path, False)) as stream:
            stream.write(text.encode())
        rename(spark, f"{staging_folder}/text", location)


def concatenate_files(spark: SparkSession, parts: Iterable[str], location: str) -> None:
    """Stream the part files, in order, into a new file. Fails if the destination already exists."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.create(path, False)) as output_stream:
        for part in parts:
            part_file_system, part_path = _get_fs_and_path(spark, part)
            with closing(part_file_system.open(part_path)) as input_stream:
                input_stream.transferTo(output_stream)


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, within: str) -> Iterator[str]:
    """Yield a unique staging path that readers ignore, and delete it on exit."""
    folder = f"{within}/_staged-{unique_name()}"
    try:
        yield folder
    finally:
        discard(spark, folder)


def discard(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a folder. Use only for uniquely named folders created by this run."""
    file_system, path = _get_fs_and_path(spark, own_folder)
    file_system.delete(path, True)
