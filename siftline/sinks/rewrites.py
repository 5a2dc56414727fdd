"""Copy-on-write upserts and deletes that rewrite only the files containing the affected keys."""

import json
import logging
import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import partial
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftline import storage
from siftline.formats import get_file_format
from siftline.frames import create_empty_df, has_input_files, run_concurrently
from siftline.functions.columns import quoted_cols, quoted_col, quoted, whole_row
from siftline.operators.skew import find_hot_keys, salted_join
from siftline.sinks.tables import write_empty_file, write_table
from siftline.sources.files import FileTable

# Both are inside the table directory, where readers ignore them and a full export removes them.
_STAGING_FOLDER = "_staged"
_REWRITE_MARKER = "_pending_rewrite"

# While this marker is non-empty, some of the table's rows may exist only in a compaction's copy.
COMPACTION_MARKER = "_pending_compaction"

_FILE_ID_COLUMN = "rewritten_file"
_MAX_CONCURRENT_MOVES = 8

# Maximum size of the keys broadcast per file group, and the overhead added for each key.
_GROUP_KEY_BYTES = 16 << 20
_ENTRY_BYTES = 32

# Smaller groups would underuse the cluster, so a file over its share of bytes uses a shuffle join.
_MIN_GROUP_FILES = 4

_log = logging.getLogger(__name__)


class _AffectedFile(NamedTuple):
    path: str
    tag: int
    key_bytes: int


def replace_rows_by_key(
    table: FileTable,
    key: str,
    keys_df: DataFrame,
    new_rows: DataFrame | Callable[[DataFrame], DataFrame],
) -> None:
    """Delete the rows that match the distinct keys in `keys_df`, and insert `new_rows`.

    Affected files are found by scanning only the key column, filtered to the range of the keys.
    Each is rewritten without the matching rows and keeps its original name; a large file may be
    split into several parts. New rows go into new files, with null for any missing partition
    column, such as `run_no`.

    To derive the new rows from the deleted ones, pass a function as `new_rows`. The rewrite then
    stages the deleted rows as its input, which avoids a separate scan.

    All files are staged and listed in a marker file before any is moved, and the next call resumes
    an interrupted commit. An interruption therefore cannot lose rows, and the call is idempotent
    if `keys_df` covers the new rows. Concurrent rewrites of the same table are not supported.
    """
    if not table.partition_by or table.schema is None:
        raise ValueError(
            f"{table.path} must be partitioned and have its schema to be rewritten"
        )
    spark = keys_df.sparkSession
    keys_df = keys_df.select(quoted_col(key))
    resume_interrupted_rewrite(spark, table)
    declared_table, table = table, resolve_stored_layout(spark, table)

    with storage.snapshot(_locate_keys(table, key, keys_df)) as hits:
        touched = _find_affected_files(table, key, hits)
        staging_dir = storage.WorkFolder(
            spark, posixpath.join(table.path, _STAGING_FOLDER)
        )
        staging_path = partial(posixpath.join, staging_dir.path)
        stage_retained = partial(
            _stage_retained_rows, table, key, hits, touched, staging_path("kept")
        )
        stage_inserts = partial(_stage_inserts, table, folder=staging_path("added"))
        if isinstance(new_rows, DataFrame):
            retained_files, new_files = run_concurrently(
                spark, [stage_retained, partial(stage_inserts, new_rows)]
            )
        else:
            deleted_table = replace(declared_table, path=staging_path("deleted"))
            storage.make_folder(spark, deleted_table.path)
            retained_files = stage_retained(aside=deleted_table.path)
            new_files = stage_inserts(new_rows(deleted_table.read(spark)))
    emptied = [file for file in touched if file.path not in retained_files]
    placeholder_files = _stage_empty_files(spark, table, emptied, staging_path("blank"))
    emptied_partitions = _find_emptied_partitions(spark, table, emptied, new_files)

    moves = {
        source.removeprefix(table.path): target.removeprefix(table.path)
        for target, source in (retained_files | placeholder_files | new_files).items()
    }
    storage.write_file(
        spark, posixpath.join(table.path, _REWRITE_MARKER), json.dumps(moves)
    )
    _commit_staged_files(spark, table, moves)
    staging_dir.remove()
    for partition in emptied_partitions:
        _truncate_partition(spark, table, partition)


def resume_interrupted_rewrite(spark: SparkSession, table: FileTable) -> None:
    """Complete any rewrite that was interrupted while committing its staged files."""
    if storage.read_note(spark, posixpath.join(table.path, COMPACTION_MARKER)):
        raise RuntimeError(
            f"A compaction of {table.path} has stopped; run it again first"
        )
    if pending_moves := storage.read_note(
        spark, posixpath.join(table.path, _REWRITE_MARKER)
    ):
        _commit_staged_files(spark, table, json.loads(pending_moves))
        _log.warning("Completed a stopped rewrite of %s", table.path)


def resolve_stored_layout(spark: SparkSession, table: FileTable) -> FileTable:
    """Return the table with a qualified path and any undeclared subpartitions, such as `run_no`.

    Raise if the stored partition columns do not start with the declared ones, since a rewrite
    would mix the two layouts.
    """
    table = replace(table, path=storage.qualify_path(spark, table.path))
    stored_df = _read_with_partition_discovery(spark, table)
    partition_columns = list(table.partition_by)
    expected_columns = [
        name for name in table.schema.names if name not in partition_columns
    ] + partition_columns
    if (
        has_input_files(stored_df)
        and stored_df.columns[: len(expected_columns)] != expected_columns
    ):
        raise ValueError(
            f"The subfolders of {table.path} are not those of {partition_columns}"
        )
    extra_fields = stored_df.schema[len(expected_columns) :]
    schema = StructType([*table.schema, *extra_fields])
    return replace(
        table, schema=schema, partition_by=(*partition_columns, *extra_fields.names)
    )


def _read_with_partition_discovery(spark: SparkSession, table: FileTable) -> DataFrame:
    """Read the table's data columns, followed by the partition columns that Spark discovers."""
    file_format = get_file_format(table.format)
    schema = file_format.stored_schema(table.schema)
    return spark.read.load(
        table.path, file_format.provider, schema, partitionOverwriteMode="static"
    )


def _file_id() -> Column:
    """Hash the file path to a non-negative ID, so its bitwise complement can mark deleted rows."""
    return F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 1).alias(
        _FILE_ID_COLUMN
    )


def _read_key_range(table: FileTable, key: str, keys_df: DataFrame) -> DataFrame:
    min_key, max_key = keys_df.agg(
        F.min(quoted_col(key)), F.max(quoted_col(key))
    ).first()
    return table.read(keys_df.sparkSession).where(
        quoted_col(key).between(min_key, max_key)
    )


def _locate_keys(table: FileTable, key: str, keys_df: DataFrame) -> DataFrame:
    """Return the distinct (key, file ID) pairs for the given keys that exist in the table.

    Detecting hot keys would take an extra scan, so skew is left to adaptive query execution.
    """
    stored_keys_df = _read_key_range(table, key, keys_df).select(
        quoted_col(key), _file_id()
    )
    return salted_join(
        stored_keys_df, keys_df, key, "left_semi", hot_keys={}
    ).distinct()


def _find_affected_files(
    table: FileTable, key: str, hits: DataFrame
) -> list[_AffectedFile]:
    """Collect one entry per affected file, which is bounded by Spark's own file listing.

    The paths come from that listing: `binaryFile` only opens a file if its content is selected.
    """
    entry_bytes = F.octet_length(quoted_col(key).cast("string")) + _ENTRY_BYTES
    key_bytes_df = hits.groupBy(_FILE_ID_COLUMN).agg(F.sum(entry_bytes))
    listing_df = hits.sparkSession.read.load(
        table.path, "binaryFile", recursiveFileLookup=True
    )
    files_df = listing_df.select("_metadata.file_path", _file_id()).join(
        key_bytes_df, _FILE_ID_COLUMN
    )
    touched = [
        _AffectedFile(unquote(uri), file_id, *rest)
        for file_id, uri, *rest in files_df.collect()
    ]
    if len({file.tag for file in touched}) < len(touched):
        raise RuntimeError(
            f"The paths of two files of {table.path} hash alike; rename one"
        )
    return touched


def _group_files_for_broadcast(files: list[_AffectedFile]) -> list[list[_AffectedFile]]:
    """Group files so that each group's keys fit within the broadcast size limit."""
    groups, remaining_bytes = [], 0
    for file in files:
        if file.key_bytes > remaining_bytes:
            groups.append([])
            remaining_bytes = _GROUP_KEY_BYTES
        groups[-1].append(file)
        remaining_bytes -= file.key_bytes
    return groups


def _stage_retained_rows(
    table: FileTable,
    key: str,
    hits: DataFrame,
    touched: list[_AffectedFile],
    folder: str,
    aside: str | None = None,
) -> dict[str, str]:
    """Stage the retained rows of the affected files and return staged paths by target path.

    Each file group is broadcast-joined with its own keys, so a row is read and written by the same
    task. Only files with too many deleted keys to broadcast use a shuffle join.

    If `aside` is set, the same pass writes the deleted rows there, partitioned like the table.
    """
    spark = hits.sparkSession
    max_key_bytes = _GROUP_KEY_BYTES // _MIN_GROUP_FILES

    def stage_group(files: list[_AffectedFile], shuffle: bool) -> dict[str, str]:
        df = table.read_files(spark, [file.path for file in files])
        tagged_df = df.select("*", _file_id())
        keys_df = hits.where(
            F.col(_FILE_ID_COLUMN).isin([file.tag for file in files])
        ).drop(_FILE_ID_COLUMN)
        keys_df, join_type = (
            (keys_df.distinct(), "left") if aside else (keys_df, "left_anti")
        )
        if shuffle:
            joined_df = salted_join(
                tagged_df, keys_df, key, join_type, find_hot_keys(df, key)
            )
        else:
            joined_df = tagged_df.join(F.broadcast(keys_df), key, join_type)
        if aside:
            is_deleted = keys_df[quoted(key)].isNotNull()
            file_id = F.when(is_deleted, F.bitwise_not(_FILE_ID_COLUMN)).otherwise(
                F.col(_FILE_ID_COLUMN)
            )
            joined_df = joined_df.withColumn(_FILE_ID_COLUMN, file_id)
        output_df = joined_df.select(*quoted_cols(tagged_df.columns)).drop(
            *table.partition_by
        )
        path = posixpath.join(folder, str(files[0].tag))
        options = {"maxRecordsPerFile": "0"}
        write_table(
            output_df,
            path,
            table.format,
            _FILE_ID_COLUMN,
            options=options,
            rebalance=shuffle,
        )
        if aside:
            _move_deleted_rows(spark, table, files, path, aside)
        return _assign_target_paths(files, storage.list_data_files(spark, path))

    groups = _group_files_for_broadcast(
        [file for file in touched if file.key_bytes <= max_key_bytes]
    )
    staging_jobs = [partial(stage_group, files, shuffle=False) for files in groups]
    if shuffle_files := [file for file in touched if file.key_bytes > max_key_bytes]:
        staging_jobs.append(partial(stage_group, shuffle_files, shuffle=True))
    return dict(
        move
        for staged_paths in run_concurrently(spark, staging_jobs)
        for move in staged_paths.items()
    )


def _assign_target_paths(
    files: list[_AffectedFile], part_paths: list[str]
) -> dict[str, str]:
    """Map target paths to staged parts. A file's first part replaces it; others become siblings."""
    file_by_folder = {f"{_FILE_ID_COLUMN}={file.tag}": file for file in files}
    staged_paths = {}
    for part_path in part_paths:
        *_, folder, name = part_path.split("/")
        file = file_by_folder[folder]
        sibling_path = posixpath.join(
            posixpath.dirname(file.path), f"piece{file.tag}-{name}"
        )
        staged_paths[sibling_path if file.path in staged_paths else file.path] = (
            part_path
        )
    return staged_paths


def _move_deleted_rows(
    spark: SparkSession,
    table: FileTable,
    files: list[_AffectedFile],
    folder: str,
    aside: str,
) -> None:
    """Move the staged files of deleted rows to their partition directories under `aside`."""
    target_files = [
        f._replace(path=aside + f.path.removeprefix(table.path), tag=~f.tag)
        for f in files
    ]
    deleted_prefix = posixpath.join(folder, f"{_FILE_ID_COLUMN}=-")
    part_paths = [
        path
        for path in storage.list_data_files(spark, folder)
        if path.startswith(deleted_prefix)
    ]
    staged_paths = _assign_target_paths(target_files, part_paths)
    moves = [
        partial(storage.move, spark, source, target)
        for target, source in staged_paths.items()
    ]
    run_concurrently(spark, moves, _MAX_CONCURRENT_MOVES)


def _stage_inserts(
    table: FileTable, new_rows: DataFrame, folder: str
) -> dict[str, str]:
    """Stage the new rows and return staged paths by target path."""
    missing_columns = [
        name for name in table.partition_by if name not in new_rows.columns
    ]
    new_rows = new_rows.withColumns(
        {n: F.lit(None).cast(table.schema[n].dataType) for n in missing_columns}
    )
    df = new_rows.select(*quoted_cols(table.schema.names))
    rebalanced_df = df.hint("rebalance", *quoted_cols(table.partition_by))
    write_table(rebalanced_df, folder, table.format, table.partition_by)
    staged_paths = storage.list_data_files(df.sparkSession, folder)
    return {table.path + path.removeprefix(folder): path for path in staged_paths}


def _stage_empty_files(
    spark: SparkSession, table: FileTable, emptied: list[_AffectedFile], folder: str
) -> dict[str, str]:
    """Stage an empty placeholder for each file whose rows are all deleted."""
    staged_paths = {
        file.path: posixpath.join(folder, str(file.tag)) for file in emptied
    }
    if staged_paths:
        write_empty_file(spark, table, folder)
        template_paths = storage.list_data_files(spark, folder)
        for path in staged_paths.values():
            storage.write_file(spark, path, "", followed_by=template_paths)
    return staged_paths


def _commit_staged_files(
    spark: SparkSession, table: FileTable, moves: dict[str, str]
) -> None:
    def move_if_exists(source: str, target: str) -> None:
        if storage.exists(spark, table.path + source):
            storage.move(spark, table.path + source, table.path + target)

    run_concurrently(
        spark,
        [partial(move_if_exists, *paths) for paths in moves.items()],
        _MAX_CONCURRENT_MOVES,
    )
    storage.write_file(spark, posixpath.join(table.path, _REWRITE_MARKER), "")


def _find_emptied_partitions(
    spark: SparkSession,
    table: FileTable,
    emptied: list[_AffectedFile],
    added: Iterable[str],
) -> list[tuple[Any, ...]]:
    """Return the partitions the rewrite will empty, reading their values from one file each."""
    files_by_folder = defaultdict(list)
    insert_folders = set(map(posixpath.dirname, added))
    for file in emptied:
        files_by_folder[posixpath.dirname(file.path)].append(file)
    paths = [
        files[0].path
        for folder, files in files_by_folder.items()
        if folder not in insert_folders
        and len(files) == len(storage.list_data_files(spark, folder))
    ]
    if not paths:
        return []
    partitions_df = (
        table.read_files(spark, paths).select(whole_row(table.partition_by)).distinct()
    )
    return [partition for (partition,) in partitions_df.collect()]


def _truncate_partition(
    spark: SparkSession, table: FileTable, partition: tuple[Any, ...]
) -> None:
    """Truncate with a static partition spec, as dynamic overwrite skips partitions without rows."""
    target_df = _read_with_partition_discovery(spark, table)
    params = {f"value{index}": value for index, value in enumerate(partition)}
    spec = ", ".join(
        f"{quoted(name)} = :{param}" for name, param in zip(table.partition_by, params)
    )
    empty_df = create_empty_df(
        spark, [f for f in target_df.schema if f.name not in table.partition_by]
    )
    statement = (
        f"INSERT OVERWRITE {{target}} PARTITION ({spec}) SELECT * FROM {{nothing}}"
    )
    spark.sql(statement, params, target=target_df, nothing=empty_df)
