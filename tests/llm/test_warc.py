"""Tests for writing WARC archives and finding record boundaries from arbitrary byte ranges."""

import base64
import gzip
import hashlib

import pytest

from siftline.llm.queries import archive_and_summarize_pages
from siftline.llm.warc_reader import read_archives
from siftline.llm.warc_records import format_record
from siftline.llm.warc_writer import write_archives
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    create_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

PAGES = "page_id long, url string, html string"

# A synthetic record to embed in the payloads of other records.
DECOY_RECORD = format_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"decoy", compressed=False
)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trips_pages_table(spark, small_dir):
    pages = sorted(read_table_rows(small_dir, "pages", "page_id", "html"))
    max_id_by_html = {html: page_id for page_id, html in pages}
    assert_rows_equal(
        archive_and_summarize_pages(spark, small_dir),
        [
            (i, len(html.encode()), digest(html))
            + (
                ("response", None)
                if max_id_by_html[html] == i
                else ("revisit", max_id_by_html[html])
            )
            for i, html in pages
        ],
    )


@pytest.mark.parametrize("compressed", [True, False])
def test_round_trips_edge_case_pages_and_revisit_records(spark, tmp_path, compressed):
    cases = [
        (1, "http://a.example/é b\r\nPage-ID: 5", "<p>sameé</p>", 9),
        (9, None, "<p>sameé</p>", None),
        (9, None, "<p>sameé</p>", None),
        (None, "", "<p>sameé</p>", 9),
        (-2, "u", None, None),
        (3, "u", "", None),
        (4, "u", DECOY_RECORD.decode() * 40 + DECOY_RECORD.decode().rstrip(), None),
        (5, "u", random_text(0, 5000), None),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [case[:3] for case in cases], PAGES), "payload"
    )
    archive_dir = str(tmp_path / "my archives")
    assert write_archives(
        pages_df, archive_dir, min_revisit_bytes=1, compressed=compressed
    ) == len(cases)
    records_df = read_archives(spark, archive_dir, range_bytes=3000)
    assert_rows_equal(
        records_df.select(
            "page_id", "refers_to", "payload", "payload_bytes", "payload_digest"
        ),
        [
            (
                i,
                refers_to,
                None if refers_to else (html or "").encode(),
                len((html or "").encode()),
                digest(html),
            )
            for i, _, html, refers_to in cases
        ],
    )


@pytest.mark.parametrize("compressed", [True, False])
def test_ignores_embedded_records_even_if_they_end_at_real_boundary(
    spark, tmp_path, compressed
):
    def maybe_compress(record):
        return gzip.compress(record, compresslevel=0) if compressed else record

    # The last uncompressed decoy shares the outer record's trailing blank line, so a real record follows it.
    outer_records = [
        maybe_compress(
            format_record(
                {"Page-ID": n},
                maybe_compress(DECOY_RECORD) * (n % 9) + DECOY_RECORD[:-4],
                False,
            )
        )
        for n in range(30)
    ]
    (tmp_path / "nested.warc").write_bytes(b"".join(outer_records))
    (tmp_path / "empty.warc").write_bytes(b"")
    records_df = read_archives(spark, str(tmp_path), range_bytes=601).select(
        "page_id", "offset"
    )
    assert_rows_equal(
        records_df, [(n, sum(map(len, outer_records[:n]))) for n in range(30)]
    )


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    # The archive is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(DECOY_RECORD * 2 + DECOY_RECORD[:-7])
    with pytest.raises(
        ValueError, match=f"offset {2 * len(DECOY_RECORD)} of .*cut.warc"
    ):
        read_archives(spark, str(tmp_path))
    assert read_archives(spark, str(tmp_path), strict=False).count() == 2


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(create_df(spark, [], PAGES), str(tmp_path)) == 0
    assert read_archives(spark, str(tmp_path)).collect() == []
