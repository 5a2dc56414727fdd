"""Tests for k-d tree partitioning and shard writing."""

import re
import zlib
from collections import Counter, defaultdict

import pytest

from siftline.llm.queries import shard_documents
from siftline.llm.sharding import build_shard_tree, write_shards
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.plans import physical_plan


def assert_contiguous_slots(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_shards_are_balanced_and_colocate_duplicates(spark, medium_dir):
    texts = {
        i: text.encode()
        for i, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
    }
    rows = shard_documents(spark, medium_dir).collect()
    assert sorted(row[:4] for row in rows) == [
        (i, len(text) + 1, zlib.crc32(text), "bytes")
        for i, text in sorted(texts.items())
    ]
    assert_contiguous_slots(rows)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(8)]
    assert max(sizes) < 1.1 * min(sizes)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    text_counts = Counter(texts.values())
    assert all(
        len(shards_by_text[t]) == 1
        for t in shards_by_text
        if text_counts[t] * (len(t) + 1) <= sum(sizes) / 128
    )


def test_splits_grid_into_quadrants_along_widest_dimension(spark):
    grid = [(8 * x + y, f"{x}{y}.", x, 1000.0 * y) for x in range(8) for y in range(8)]
    docs_df = create_df(spark, grid, "doc_id long, text string, x int, y double")
    tree = build_shard_tree(docs_df, ["x", "y"], target_bytes=64)
    assert tree.shards == 4
    assert not re.search(
        "NestedLoop|Exchange (hash|range)", physical_plan(tree.assign(docs_df))
    )
    for row in tree.assign(docs_df).collect():
        assert row.shard == 2 * (row.x >= 4) + (row.y >= 4000)


def test_balances_skewed_duplicates_across_odd_shard_count(spark, tmp_path):
    rows = [(i, random_text(i if i % 2 else 0, 10), "hot") for i in range(400)]
    docs_df = create_df(spark, rows, "doc_id long, text string, source string")
    tree = build_shard_tree(docs_df, ["source"], shards=5)
    sharded_df = write_shards(docs_df, tree, f"{tmp_path}/shards", file_bytes=2_000)
    assert len(sharded_df.inputFiles()) == 5 * 3
    assert_contiguous_slots(sharded_df.collect())
    sizes = Counter()
    for row in sharded_df.collect():
        sizes[row.shard] += len(row.text) + 1
    assert all(abs(sizes[shard] - sizes.total() / 5) <= 100 for shard in range(5))


def test_write_preserves_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    scores = [None, float("nan"), float("inf"), -1.0, 2.0]
    rows = [(*row, scores[n % 5]) for n, row in enumerate(edge_case_documents())]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, axis double")
    )
    sharded_df = write_shards(
        docs_df, build_shard_tree(docs_df, ["axis", "a.b"], shards=3), f"{tmp_path}/s"
    )
    assert_contiguous_slots(sharded_df.collect())
    assert_rows_equal(sharded_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))


def test_empty_input_writes_empty_shards(spark, tmp_path):
    docs_df = create_df(spark, [])
    tree = build_shard_tree(docs_df, ["doc_id"], shards=2)
    assert write_shards(docs_df, tree, f"{tmp_path}/shards").count() == 0
    with pytest.raises(ValueError, match="either"):
        build_shard_tree(docs_df, ["doc_id"])
