"""Tests for text statistics and learned decision lists."""

import random
import re
from collections import Counter

import numpy as np

from siftline.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from siftline.llm.quality_rules import (
    apply_quality_rules,
    drop_low_quality,
    learn_quality_rules,
)
from siftline.llm.queries import evaluate_document_quality
from siftline.llm.text_statistics import STATISTICS
from siftline.queries import tables
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.plans import physical_plan


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_match_brute_force(spark, small_dir):
    texts = read_table_rows(small_dir, "documents", "doc_id", "text")
    quality_df = evaluate_document_quality(spark, small_dir)
    assert_rows_equal(
        quality_df.drop("kept", "rejected_by"),
        [(i, *brute_force_quality_metrics(t)) for i, t in texts],
    )
    assert quality_df.where("kept and base_failed").isEmpty()
    assert not re.search("Python|Exchange", physical_plan(quality_df))


def test_statistics_for_edge_case_and_repetitive_text(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "é#", "\n", "\r"], k=n)) for n in range(150)
    ]
    rows = [*enumerate(random_texts), (-1, "again " * 50_000), *edge_case_documents()]
    docs_df = with_conflicting_columns(create_df(spark, rows), "n_words", "KEPT")
    quality_df = apply_quality_rules(docs_df, DecisionList())
    stats_df = quality_df.select("doc_id", *STATISTICS[:5], "base_failed")
    assert_rows_equal(
        stats_df,
        [(doc_id, *brute_force_quality_metrics(text)) for doc_id, text in rows],
    )
    passing_rows = [
        row
        for row in docs_df.collect()
        if not brute_force_quality_metrics(row.text)[-1]
    ]
    assert_rows_equal(drop_low_quality(docs_df, DecisionList()), passing_rows)


def test_learned_rules_predict_held_out_labels(spark, medium_dir):
    docs_df, labels_df = (
        tables.read(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = apply_quality_rules(docs_df, rules).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    rows = held_out_df.where("not base_failed").select("quality", "kept").collect()
    for quality in (0, 1):
        predictions = [row.kept for row in rows if row.quality == quality]
        assert predictions.count(bool(quality)) >= 0.95 * len(predictions) > 0


def test_sequential_covering_learns_conjunction_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] > 0.9)
    rules = learn_decision_list(features, true_labels ^ (rng.random(6000) < 0.01)).rules
    assert (
        np.any([rule.holds(features) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99
    assert len(rules) <= 5
    assert any({"a", "b"} <= {c.statistic for c in rule.conditions} for rule in rules)


def test_reports_first_matching_rule_with_exclusive_threshold(spark):
    length_rules = [
        Rule((Condition("words", True, threshold),)) for threshold in (70.0, 60.0)
    ]
    docs_df = create_df(
        spark, [(count, random_text(0, count)) for count in (60, 70, 71)]
    )
    quality_df = apply_quality_rules(docs_df, DecisionList(tuple(length_rules)))
    assert_rows_equal(
        quality_df.select("doc_id", "rejected_by", "kept"),
        [(60, None, True), (70, "words > 60.0", False), (71, "words > 70.0", False)],
    )


def test_learns_no_rules_from_null_conflicting_or_missing_labels(spark):
    docs_df = create_df(spark, [(i, random_text(i)) for i in range(4)])
    label_rows = [(None, 0), (0, None), (1, 0), (1, 1), (2, 1)]
    labels_df = create_df(spark, label_rows, "doc_id long, quality int")
    assert learn_quality_rules(docs_df, labels_df) == DecisionList()
    assert (
        learn_quality_rules(create_df(spark, []), labels_df.limit(0)) == DecisionList()
    )
    assert apply_quality_rules(create_df(spark, []), DecisionList()).collect() == []
