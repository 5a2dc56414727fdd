"""Small-file I/O and temporary directories on any Hadoop-compatible file system."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_COPY_BUFFER_BYTES = 1 << 20


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each entry's name to its size in bytes. A missing directory is treated as empty."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return dict(
        sorted((status.getPath().getName(), status.getLen()) for status in statuses)
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """List file paths recursively, excluding the hidden entries that Spark readers skip."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    data_files = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if "=" in name or not name.startswith(("_", ".")):
            path = posixpath.join(folder, name)
            data_files += (
                list_data_files(spark, path) if status.isDirectory() else [path]
            )
    return data_files


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to `target`, overwriting any existing file."""
    hadoop = spark._jvm.org.apache.hadoop
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    rename_options = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
    rename_options[0] = hadoop.fs.Options.Rename.OVERWRITE
    file_context = hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(hadoop.fs.Path(source), target_path, rename_options)


def read_note(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, or return an empty string if it does not exist."""
    return read_text(spark, path) if exists(spark, path) else ""


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file in full."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Read the first line of a UTF-8 file of any size, without the line terminator."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    java_io = spark._jvm.java.io
    with closing(fs.open(hadoop_path)) as stream:
        return java_io.BufferedReader(
            java_io.InputStreamReader(stream, "UTF-8")
        ).readLine()


def write_file(
    spark: SparkSession,
    path: str,
    content: str | bytes,
    followed_by: Iterable[str] = (),
) -> None:
    """Write `content` (UTF-8 if text) to a single file, then append the files in `followed_by`.

    The data goes to a temporary file that is renamed when complete, so readers never see a
    partial write.
    """
    hadoop = spark._jvm.org.apache.hadoop
    folder, name = posixpath.split(path)
    fs, temp_path = _get_fs_and_path(
        spark, posixpath.join(folder, f"_{name}.{uuid.uuid4().hex}")
    )
    try:
        with closing(fs.create(temp_path, False)) as target:
            target.write(
                content.encode("utf-8") if isinstance(content, str) else content
            )
            for part in followed_by:
                part_fs, part_path = _get_fs_and_path(spark, part)
                with closing(part_fs.open(part_path)) as source:
                    hadoop.io.IOUtils.copyBytes(
                        source, target, _COPY_BUFFER_BYTES, False
                    )
        move(spark, temp_path.toString(), path)
    finally:
        fs.delete(temp_path, False)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Where it is unset, a session on one machine gets a temporary folder until it ends. A cluster
    gets an error, since its executors could not see such a folder.
    """
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if folder:
        return folder
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = Path(tempfile.mkdtemp(prefix="siftline-")).as_uri()
        fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
        fs.deleteOnExit(hadoop_path)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str, parent: str | None = None) -> str:
    """Return a unique path under `parent`, which defaults to the shared directory."""
    return posixpath.join(
        parent or shared_folder(spark), f"siftline-{purpose}-{uuid.uuid4().hex}"
    )


class WorkFolder:
    """A temporary directory for intermediate tables, under `parent` or the shared directory.

    When used as a context manager, it is deleted on exit. If `hidden`, readers of `parent` skip it.
    """

    def __init__(
        self, spark: SparkSession, parent: str | None = None, hidden: bool = False
    ) -> None:
        self._spark = spark
        parent, name = posixpath.split(new_temp_path(spark, "work", parent))
        self.path = posixpath.join(parent, f"_{name}" if hidden else name)
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def __enter__(self) -> "WorkFolder":
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)

    def until_exit(self) -> "WorkFolder":
        """Schedule deletion at application exit, for tables that back a lazy result."""
        self._file_system.deleteOnExit(self._location)
        return self

    def store(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to a new Parquet table in this directory and read it back.

        Unlike a cache, the table survives executor loss and is never recomputed. Its size is also
        known, so Spark can tell whether it is small enough to broadcast.
        """
        path = posixpath.join(self.path, uuid.uuid4().hex)
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` exactly once and persist them in shared storage until application exit."""
    return WorkFolder(rows.sparkSession).until_exit().store(rows)


@contextmanager
def snapshot(rows: DataFrame) -> Iterator[DataFrame]:
    """Compute `rows` exactly once and persist them in shared storage until the context exits."""
    with WorkFolder(rows.sparkSession) as work_folder:
        yield work_folder.store(rows)
