"""Filter out low-quality documents using interpretable rules learned from labelled examples."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.llm.corpus import text_or_empty
from siftline.llm.decision_list import DecisionList, learn_decision_list
from siftline.llm.text_statistics import STATISTICS, compute_text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TRAINING_ROWS = 20_000


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> DecisionList:
    """Learn rules that identify documents with `quality` 0 among those that pass the base rules.

    `labels` has `doc_id` and `quality` columns. The rules are fitted to the statistics of at most
    `training_rows` labelled documents, sampled by id hash; texts are not collected to the driver.
    Labels with a null in either column are ignored, and conflicts resolve to the highest label.
    Unless both classes are present, the decision list is empty and rejects nothing.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("is_bad"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(training_rows)
    )
    features = _build_ratio_features()
    rows = (
        _with_statistics(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
        )
        .where(~_fails_base_rules())
        .select(
            F.xxhash64("doc_id", "text").alias("draw"), "is_bad", *features.values()
        )
        .orderBy("draw")
        .take(training_rows)
    )
    is_bad, *feature_values = (
        np.array([row[1:] for row in rows], float).reshape(-1, 1 + len(features)).T
    )
    return learn_decision_list(dict(zip(features, feature_values)), is_bad == 1)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `compute_text_statistics` counts, `base_failed`, `rejected_by` and `kept`.

    A text fails the base rules if it has fewer than 50 words or over half are in repeated n-grams.
    Otherwise `rejected_by` is the first matching learned rule, and the document is `kept` if none
    matches. A value equal to a threshold does not count as exceeding it.

    Runs in a single pass using built-in functions, with no shuffle. Each row is evaluated on its
    full text, regardless of its id or any duplicates. Null text is treated as empty and fails the
    base rules. Empty input returns no rows.
    """
    base_failed = _fails_base_rules()
    rejected_by = F.when(~base_failed, rules.first_match(_build_ratio_features()))
    return _with_statistics(docs).withColumns(
        {
            "base_failed": base_failed,
            "rejected_by": rejected_by,
            "kept": ~base_failed & rejected_by.isNull(),
        }
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the documents kept by `apply_quality_rules`, with their columns unchanged."""
    evaluated_docs = apply_quality_rules(
        docs.select(F.struct("*").alias("row"), "text"), rules
    )
    return evaluated_docs.where("kept").select("row.*")


def _with_statistics(docs: DataFrame) -> DataFrame:
    """Add text statistics through a generator so that downstream filters do not recompute them."""
    return docs.drop(*STATISTICS).select(
        "*", F.inline(F.array(compute_text_statistics(text_or_empty())))
    )


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _build_ratio_features() -> dict[str, Column]:
    """Return the feature expressions available to learned rules, keyed by display name."""
    n_words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / n_words,
        "repeated_word_share": F.col("n_repeat_words") / n_words,
        "capital_runs_per_word": F.col("n_capital_runs") / n_words,
        "repeated_lines_per_word": F.col("n_dup_lines") / n_words,
        "mean_word_length": F.col("word_chars") / n_words,
        "words": F.col("n_words"),
    }
