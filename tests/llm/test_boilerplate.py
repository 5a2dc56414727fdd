"""Tests for cross-site boilerplate line removal."""

from collections import defaultdict

import pytest

from siftline.llm import queries
from siftline.llm.boilerplate import remove_boilerplate
from tests.compare import assert_matches_sql, assert_rows_equal, open_tables
from tests.llm.corpora import create_df, edge_case_documents, with_conflicting_columns
from tests.plans import physical_plan

SCHEMA = "doc_id long, text string, source string"


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.get_texts_without_boilerplate(spark, medium_dir)
    assert_matches_sql(
        result_df, open_tables(medium_dir), queries.TEXTS_WITHOUT_BOILERPLATE_SQL
    )
    assert result_df.where(
        "n_removed > 0"
    ).count() > 100 and "Python" not in physical_plan(result_df)


def test_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = {f"line {count}": count for count in [*range(180, 220), 20, 600]}
    rows = [
        (
            i,
            "\n".join(line for line in site_counts if i < site_counts[line]),
            f"site{i}",
        )
        for i in range(600)
    ]
    docs_df = create_df(spark, rows, SCHEMA)
    cleaned_df = remove_boilerplate(
        docs_df, min_sites=200, keep_first=False, sketch_bits=6
    )
    remaining_counts = defaultdict(int)
    for row in cleaned_df.collect():
        for line in row.text.splitlines():
            remaining_counts[line] += 1
    assert remaining_counts == {
        line: count for line, count in site_counts.items() if count < 200
    }


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_edge_case_rows(spark, keep_first):
    cases = [
        (
            1,
            "menu\nown\n\nlocal",
            "a",
            "menu\nown\n\nlocal" if keep_first else "own\n\nlocal",
        ),
        (2, "local\n menu\r\n \nmenu", "a", "local\n "),
        (3, "menu", "b", ""),
        (3, "menu", "b", ""),
        (3, "other\nmenu\n", "b", "other\n"),
        (None, "local\nmenu", None, "local"),
        (4, "menu\nlong\n" * 30_000, "c", "long\n" * 30_000),
        *[(doc_id, text, "a", text) for doc_id, text in edge_case_documents()],
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [case[:3] for case in cases], SCHEMA), "n_lines"
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=2, keep_first=keep_first)
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_lines", "row_key"),
        [
            (doc_id, expected, 0 if text is None else text.count("\n") + 1, "mine")
            for doc_id, text, _, expected in cases
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(create_df(spark, [], SCHEMA)).collect() == []
