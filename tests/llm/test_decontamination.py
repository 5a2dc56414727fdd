"""Tests for detecting and removing benchmark contamination."""

import random
import re

import pytest

from siftline.llm import queries
from siftline.llm.decontamination import (
    BROADCAST_BYTES,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_matches_sql, assert_rows_equal, open_tables
from tests.llm.corpora import (
    ascii_lower,
    create_df,
    edge_case_documents,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_overlap(text, items, window_words):
    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(len(item), window_words)
        ngrams = [
            item[start : start + width]
            for start in range(len(item) - width + 1)
            if item
        ]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(item_ids - {None})


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.measure_benchmark_contamination(spark, medium_dir)
    assert_matches_sql(
        result_df, open_tables(medium_dir), queries.BENCHMARK_CONTAMINATION_SQL
    )
    assert 0 < result_df.where("contaminated").count() < 200


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_matches_brute_force_for_edge_cases_and_varied_lengths(
    spark, set_conf, broadcast_bytes
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)

    def generate_text(count):
        return "".join(rng.choices(["a ", "A, ", "b_", "é ", "É\n", "7-"], k=count))

    items = [(i, generate_text(i % 7 + 2)) for i in range(14)]
    items += [
        (None, "one"),
        (20, None),
        (21, "?!"),
        (22, "日本語。"),
        items[3],
        (3, generate_text(9)),
    ]
    rows = [(i, generate_text(i)) for i in range(60)] + edge_case_documents()
    docs_df = with_conflicting_columns(create_df(spark, rows), "hit_words", "n_words")
    result_df = find_contamination(
        docs_df,
        create_df(spark, items, ITEMS_SCHEMA),
        window_words=4,
        broadcast_bytes=broadcast_bytes,
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "hit_words", "item_ids", "words"),
        [
            (doc_id, *brute_force_overlap(text, items, 4), "mine")
            for doc_id, text in rows
        ],
    )


def test_removes_contaminated_spans_or_documents(spark):
    items_df = create_df(spark, [(1, "What is two plus two")], ITEMS_SCHEMA)
    clean_rows = [(2, "what is two, minus two"), (3, None), (1, "same id")]
    docs_df = create_df(
        spark, [(1, " - Quiz: WHAT is two\nplus two? Four."), *clean_rows]
    )
    assert_rows_equal(drop_contaminated(docs_df, items_df), clean_rows)
    cleaned_df = remove_contaminated_spans(docs_df, items_df).select("doc_id", "text")
    assert_rows_equal(cleaned_df, [(1, " - Quiz: Four."), *clean_rows])


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(
        create_df(spark, [(1, "a")]), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert result_df.collect() == [(1, "a", 1, [], [])]
