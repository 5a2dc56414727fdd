"""Read WARC archives in parallel byte ranges, without mistaking payload bytes for a record.

A range can start at any offset, and a payload can contain bytes that look like a valid record, as
in a nested archive. However, each record determines where the next one starts, so the real records
are those on the chain from offset 0. Files are read in three steps:

1. Scan each range for candidate records and their successors, then use pointer jumping to find
   where each candidate's chain exits the range.
2. Self-join those exits in Spark, doubling the jump length each iteration, to find where the chain
   from offset 0 enters each range. This takes log2(ranges per file) iterations.
3. Read each range's records starting from its entry point.
"""

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.llm.files import open_file
from siftline.llm.warc_records import (
    BLANK_LINE,
    GZIP_MAGIC,
    PLAIN_MAGIC,
    WarcRecord,
    payload_digest,
    read_record_at,
)
from siftline.llm.workers import map_partitions, map_rows
from siftline.storage import WorkFolder, materialize

RANGE_BYTES = 4 << 20
_RANGES_PER_TASK = 32
_BATCH_BYTES = 4 << 20
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length: *([0-9]{1,18})\b", re.IGNORECASE)
_RECORD_COLUMNS = (
    "path string, offset long, record_type string, page_id long, url string, refers_to long, "
    "payload binary, payload_bytes long, payload_digest string, fields map<string, string>"
)


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES, strict: bool = True
) -> DataFrame:
    """Read uncompressed or per-record gzipped WARC archives at `path`, one row per record.

    The columns are `path`, `offset`, `record_type`, `page_id`, `url`, `refers_to`, `payload`
    (excluding the HTTP header), `payload_bytes`, `payload_digest` and all header `fields`. For
    revisit records the payload is null, and the length and digest describe the original payload.
    Missing fields are null. Records may span multiple ranges. Empty files and folders produce no
    rows.

    If a record chain breaks before the end of its file, raise an error with the file and offset.
    With `strict=False`, return the records before the break, since later ones cannot be verified.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .where(F.col("length") > 0)
        .select(F.col("_metadata.file_path").alias("path"), "length")
    )
    with WorkFolder(spark) as work_dir:
        files = work_dir.store(files)
        range_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
        total_ranges, max_ranges = files.agg(
            F.sum(F.size(range_starts)), F.max(F.size(range_starts))
        ).first()
        num_partitions = max(
            (total_ranges or 0) // _RANGES_PER_TASK,
            spark.sparkContext.defaultParallelism,
        )
        ranges = files.select("path", F.explode(range_starts).alias("start"))
        candidates = work_dir.store(
            map_rows(
                ranges.repartitionByRange(num_partitions, "path", "start"),
                partial(_find_candidates, range_bytes),
                "path string, offset long, successor long, exit long",
            )
        )
        entry_points = materialize(
            _find_range_entry_points(
                work_dir, candidates, ((max_ranges or 1) - 1).bit_length()
            )
        )
        if strict:
            _validate_record_chains(files, entry_points)
    repartitioned = entry_points.repartitionByRange(num_partitions, "path", "offset")
    return map_partitions(repartitioned, _read_records, _RECORD_COLUMNS)


def _find_candidates(range_bytes: int, path: str, start: int) -> list:
    """Find each well-formed record starting in a range, with its `successor` and chain `exit`."""
    with open_file(unquote(path)) as stream:
        magic = (
            GZIP_MAGIC if stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC else PLAIN_MAGIC
        )
        stream.seek(start)
        matches = re.finditer(
            re.escape(magic), stream.read(range_bytes + len(magic) - 1)
        )
        links = [
            (start + match.start(), record.end)
            for match in matches
            if (
                record := read_record_at(
                    stream, start + match.start(), with_block=False
                )
            )
        ]
    offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
    jumps = np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(links)),
    )
    for _ in range(len(links).bit_length()):
        jumps = jumps[jumps]
    return [[path] * len(links), offsets, successors, successors[jumps]]


def _find_range_entry_points(
    work_dir: WorkFolder, candidates: DataFrame, num_iterations: int
) -> DataFrame:
    """Return the entry `offset` and the `exit` of each file's real record chain in each range.

    After n iterations each `jump` spans 2^n entry points, and the chain's first 2^n are `reached`.
    """
    join_keys = ["path", "offset"]
    targets = candidates.select(
        "path", F.explode(F.array("exit", F.lit(0))).alias("offset")
    )
    entry_points = candidates.join(targets.distinct(), join_keys, "left_semi").select(
        *join_keys,
        "exit",
        F.col("exit").alias("jump"),
        (F.col("offset") == 0).alias("reached"),
    )
    for _ in range(num_iterations):
        entry_points = work_dir.store(entry_points)
        reached_targets = (
            entry_points.where("reached")
            .select("path", "jump", "reached")
            .toDF(*join_keys, "landed")
        )
        next_jumps = entry_points.select(*join_keys, "jump").toDF(
            "path", "jump", "onward"
        )
        entry_points = (
            entry_points.join(reached_targets, join_keys, "left")
            .join(next_jumps, ["path", "jump"], "left")
            .select(
                *join_keys,
                "exit",
                F.col("onward").alias("jump"),
                F.coalesce("landed", "reached").alias("reached"),
            )
        )
    return entry_points.where("reached").select(*join_keys, "exit")


def _validate_record_chains(files: DataFrame, entry_points: DataFrame) -> None:
    chain_ends = entry_points.groupBy("path").agg(F.max("exit").alias("end"))
    corrupt_files = files.join(chain_ends, "path", "left").where(
        ~F.col("end").eqNullSafe(F.col("length"))
    )
    if corrupt_file := corrupt_files.orderBy("path").first():
        raise ValueError(
            f"No WARC record at offset {corrupt_file.end or 0} of {unquote(corrupt_file.path)}"
        )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for entry_point in (row for batch in batches for row in batch.to_pylist()):
        path = unquote(entry_point["path"])
        offset = entry_point["offset"]
        with open_file(path) as stream:
            while offset < entry_point["exit"]:
                rows, batch_bytes = [], 0
                while offset < entry_point["exit"] and batch_bytes < _BATCH_BYTES:
                    record = read_record_at(stream, offset)
                    rows.append((path, offset, *_record_to_row(record)))
                    offset, batch_bytes = record.end, batch_bytes + len(record.block)
                yield [list(column) for column in zip(*rows)]


def _record_to_row(record: WarcRecord) -> tuple:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
    if fields.get("warc-type") == "revisit":
        length_match = _HTTP_LENGTH.search(http_header)
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
        payload_values = None, length_match and int(length_match[1]), digest or None
    else:
        payload_values = payload, len(payload), payload_digest(payload)
    page_id, refers_to = (
        (
            int(fields[name])
            if re.fullmatch(r"-?[0-9]{1,19}", fields.get(name, ""))
            else None
        )
        for name in ("page-id", "refers-to-page-id")
    )
    url = fields.get("warc-target-uri")
    return (
        fields.get("warc-type"),
        page_id,
        url,
        refers_to,
        *payload_values,
        list(fields.items()),
    )
