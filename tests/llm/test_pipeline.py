"""Tests for the five-stage corpus pipeline, where each stage consumes the previous stage's output."""

import pytest

import corpus_pipeline
from siftline.storage import materialize
from tests.compare import assert_rows_equal, to_multiset
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_filter_stage(spark, small_dir, tmp_path):
    (benchmark_text,), *_ = read_table_rows(small_dir, "benchmark", "text")
    texts = {i: f"{random_text(i, 200)}\nAccept our cookies" for i in range(6)}
    texts |= {10: "too short", 11: "buy now " * 90}
    texts |= {
        20: random_text(3, 200) + " indeed",
        21: random_text(4, 200),
        30: f"{random_text(30)} {benchmark_text}",
    }
    texts |= {i: random_text("mirrored") for i in range(40, 46)}
    rows = [(i, text, "en", f"site{i}", len(text)) for i, text in texts.items()]
    create_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "benchmark.parquet").symlink_to(f"{small_dir}/benchmark.parquet")

    expected_texts = {0: texts[0], 40: texts[40]} | {
        i: random_text(i, 200) for i in range(1, 6)
    }
    expected_df = STAGES["packing"](
        spark, create_df(spark, expected_texts.items()), str(tmp_path)
    )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), expected_df)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", 9),
        ("line_dedup", 0),
        ("near_dedup", 2),
        ("decontamination", 0),
    ],
)
def test_filters_do_not_modify_edge_case_rows_or_conflicting_columns(
    spark, small_dir, name, dropped
):
    rows = [(doc_id, text, None, None, None) for doc_id, text in edge_case_documents()]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, SCHEMA), "kept", "n_words", "removed_lines"
    )
    filtered_df = materialize(STAGES[name](spark, docs_df, small_dir))
    assert filtered_df.dtypes == docs_df.dtypes
    assert (
        to_multiset(filtered_df) <= to_multiset(docs_df)
        and filtered_df.count() == len(rows) - dropped
    )


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, small_dir, name):
    assert STAGES[name](spark, create_df(spark, [], SCHEMA), small_dir).collect() == []
