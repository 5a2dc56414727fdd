"""Direct binary file I/O from Spark tasks, on storage shared by all executors."""

import io
import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from siftline.storage import qualify_path, list_folder, make_folder


def prepare_output_dir(spark: SparkSession, folder: str) -> str:
    """Create an output directory and return its fully qualified path. Raise if it is not empty."""
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    return qualify_path(spark, folder)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a qualified Hadoop path, which is not URL-encoded."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), os.path.normpath(rest)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def open_file(path: str) -> io.BufferedReader:
    """Open a file for buffered, seekable reading."""
    fs, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(fs.open_input_file(fs_path), 1 << 20)


@contextmanager
def create_file_atomically(path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to `path` on success.

    A retried task therefore replaces its previous output in full. A task that fails mid-write
    leaves a temporary file prefixed with `_`, which readers skip.
    """
    fs, fs_path = _resolve_filesystem(path)
    folder, name = posixpath.split(fs_path)
    temp_path = posixpath.join(folder, f"_{name}.{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)
