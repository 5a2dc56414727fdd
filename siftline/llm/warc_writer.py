"""Write web pages to WARC archives with payload deduplication."""

import posixpath
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.llm.files import create_file_atomically, prepare_output_dir
from siftline.llm.warc_records import format_record, payload_digest
from siftline.llm.workers import map_partitions, iter_slices
from siftline.operators.skew import find_hot_keys, salted_join
from siftline.storage import WorkFolder

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compressed: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per row of `page_id`, `url` and `html`, and return the record count.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id becomes a response record, and the others become
    revisit records that reference it. Smaller payloads are always written as responses. Ids are
    stored in the `Page-ID` and `Refers-To-Page-ID` fields. Each task streams one file to the
    folder, which must be new or empty.

    Null HTML becomes an empty payload, and HTML is never truncated. A null URL becomes
    `about:blank`, and characters that are invalid in a URL are percent-encoded. A page with a null
    id is never referenced, and rows tied for the largest id are all written as responses. Other
    columns are ignored. Empty input produces an empty folder.
    """
    spark = pages.sparkSession
    folder = prepare_output_dir(spark, folder)
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    hashed_pages = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).cast("binary").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    with WorkFolder(spark) as work_dir:
        payload_hashes = work_dir.store(
            hashed_pages.select(
                "page_id", "content", F.length("payload").alias("payload_bytes")
            )
        )
        canonical_pages = work_dir.store(
            payload_hashes.where(F.col("payload_bytes") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
        )
        records = salted_join(
            hashed_pages,
            canonical_pages,
            "content",
            "left",
            find_hot_keys(payload_hashes, "content"),
        ).select(
            "page_id",
            "url",
            "payload",
            F.nullif("original", "page_id").alias("refers_to"),
        )
        write_partition = partial(
            _write_file, folder, f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}", compressed
        )
        return (
            map_partitions(records, write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def _write_file(
    folder: str, date: str, compressed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    sub_batches = (
        batch[chunk]
        for batch in batches
        if len(batch)
        for chunk in iter_slices(batch["payload"])
    )
    if (first_batch := next(sub_batches, None)) is None:
        return
    filename = f"pages-{TaskContext.get().partitionId():06}.warc" + (
        ".gz" if compressed else ""
    )
    record_count = 0
    with create_file_atomically(posixpath.join(folder, filename)) as stream:
        for sub_batch in chain([first_batch], sub_batches):
            for page in sub_batch.to_pylist():
                stream.write(
                    format_record(*_build_fields_and_block(date, **page), compressed)
                )
            record_count += len(sub_batch)
    yield [[record_count]]


def _build_fields_and_block(
    date: str, page_id: int | None, url: bytes, payload: bytes, refers_to: int | None
) -> tuple[dict, bytes]:
    """Build a record's header fields and content block.

    Revisit records omit the payload but keep the HTTP header, which preserves the payload length.
    """
    digest = payload_digest(payload)

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return fields, _HTTP_HEADER % len(payload) + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(refers_to),
        "Refers-To-Page-ID": refers_to,
    }
    return fields | revisit_fields, _HTTP_HEADER % len(payload)
