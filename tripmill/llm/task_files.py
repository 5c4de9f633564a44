"""File I/O for tasks that write to shared storage in formats that Spark has no writer for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tripmill.sources.zones import open_zone
from tripmill.storage import Location

_BUFFER_BYTES = 1024 * 1024


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its URI. Raise `FileExistsError` if it is not empty."""
    folder = Location(spark, path)
    if folder.last_child("*"):
        raise FileExistsError(f"{path} is not empty")
    folder.make_folder()
    return folder.uri.rstrip("/")


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and a path within it."""
    filesystem, path = open_zone(uri)
    return filesystem, path.removesuffix("/")


def task_file_name(suffix: str) -> str:
    """Return the output file name for the current task. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def whole_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `name` on success.

    A failed attempt leaves at most a hidden temporary file, and a retry overwrites the same target.
    """
    filesystem, folder = resolve_uri(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file, given by URI or absolute path, for random-access reads."""
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_file(path)
