"""Tests for the imputation and anomaly models, using held-out labels and injected errors."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from siftline import validate
from siftline.frames import union_all
from siftline.operators.anomalies import Signal, rank_anomalies
from siftline.operators.imputation import CategoryModel
from siftline.queries import sql, tables
from siftline.queries.learning import impute_missing_channel, row_anomaly_scores
from tests.compare import assert_matches_sql, assert_rows_equal, open_tables

LABELLED_SUBQUERY = f"""(
    SELECT transaction_id, nullif({sql.trimmed("channel")}, '') AS known_channel,
        known_channel IS NOT NULL AND transaction_id % 5 <> 0 AS is_example
    FROM (SELECT DISTINCT * FROM bank_transactions))"""


def count_training_labels(data_dir):
    labels = open_tables(data_dir).sql(
        f"SELECT known_channel FROM {LABELLED_SUBQUERY} WHERE is_example"
    )
    return Counter(label for (label,) in labels.fetchall())


def write_transactions(df, folder):
    df.write.parquet(tables.source(str(folder), tables.TRANSACTIONS).path)
    return str(folder)


def test_every_held_out_or_unlabelled_row_gets_a_known_label(spark, data_dir):
    predictions_df = impute_missing_channel(spark, data_dir)
    labels = count_training_labels(data_dir)
    assert_matches_sql(
        predictions_df.select("transaction_id", "known_channel"),
        open_tables(data_dir),
        f"SELECT transaction_id, known_channel FROM {LABELLED_SUBQUERY} WHERE NOT is_example",
    )
    for row in predictions_df.collect():
        assert row.predicted_channel in labels and 0 <= row.confidence <= 1


def test_held_out_accuracy_exceeds_majority_class_baseline(spark, medium_dir):
    held_out_rows = impute_missing_channel(spark, medium_dir).dropna().collect()
    ((majority_label, _),) = count_training_labels(medium_dir).most_common(1)
    model_correct = sum(
        row.predicted_channel == row.known_channel for row in held_out_rows
    )
    baseline_correct = sum(majority_label == row.known_channel for row in held_out_rows)
    assert (model_correct - baseline_correct) / len(held_out_rows) > 0.5


def test_held_out_labels_do_not_leak_into_predictions(spark, small_dir, tmp_path):
    is_held_out = F.col("transaction_id") % 5 == 0
    scrambled_df = tables.read(spark, small_dir, tables.TRANSACTIONS).withColumn(
        "channel", F.when(is_held_out, F.reverse("channel")).otherwise(F.col("channel"))
    )
    data_dirs = small_dir, write_transactions(scrambled_df, tmp_path)
    assert_rows_equal(
        *[
            impute_missing_channel(spark, path).drop("known_channel")
            for path in data_dirs
        ]
    )


def test_model_handles_single_label_and_empty_training_sets(spark):
    examples_df = spark.createDataFrame(
        [("pos", ["a"])], "label string, tokens array<string>"
    )
    for training_df, expected in [
        (examples_df, ("pos", 1.0)),
        (examples_df.limit(0), (None, None)),
    ]:
        predictions_df = CategoryModel.fit(training_df).predict(examples_df)
        assert_rows_equal(predictions_df.select("predicted", "confidence"), [expected])


def test_every_valid_row_is_scored_and_ranked(spark, data_dir):
    scored_df = row_anomaly_scores(spark, data_dir)
    valid_ids_sql = f"SELECT transaction_id FROM {sql.VALID_TRANSACTIONS}"
    assert_matches_sql(
        scored_df.select("transaction_id"), open_tables(data_dir), valid_ids_sql
    )
    rank_by_score = {}
    for position, row in enumerate(
        scored_df.orderBy(F.desc("anomaly_score")).collect(), start=1
    ):
        assert math.isfinite(row.anomaly_score)
        assert row.anomaly_rank == rank_by_score.setdefault(row.anomaly_score, position)


def test_injected_anomalies_rank_first(spark, small_dir, tmp_path):
    rng = random.Random(0)
    midnight = datetime(2024, 1, 1, tzinfo=timezone.utc)

    def make_transaction(transaction_id, currency, raw_amount, hour, total_factor=1):
        amount, total = (
            Decimal(f"{value:.2f}") for value in (raw_amount, raw_amount * total_factor)
        )
        timestamp = midnight + timedelta(hours=hour)
        return (
            transaction_id,
            1,
            "C1",
            "west",
            "batch",
            currency,
            str(amount),
            total,
            "2024",
            "",
            timestamp,
        )

    # Night-time transactions, where a typical JPY amount would be an extreme outlier in USD.
    normal_rows = [
        make_transaction(
            transaction_id,
            currency,
            scale * rng.lognormvariate(0, 0.5),
            rng.gauss(0, 1),
        )
        for currency, scale in [("USD", 50), ("JPY", 5_000)]
        for transaction_id in range(300)
    ]
    anomalous_rows = [
        make_transaction(-1, "usd", 5_000, 0),
        make_transaction(-2, "JPY", 50, 23),
        make_transaction(-3, "USD", 50, 12),
        make_transaction(-4, "USD", 50, 0, total_factor=0),
    ]
    schema = tables.read(spark, small_dir, tables.TRANSACTIONS).schema
    folder = write_transactions(
        spark.createDataFrame(normal_rows + anomalous_rows, schema), tmp_path
    )
    top_anomalies_df = row_anomaly_scores(spark, folder).where(
        F.col("anomaly_rank") <= len(anomalous_rows)
    )
    assert_rows_equal(
        top_anomalies_df.select("transaction_id", "main_signal"),
        [(-1, "size"), (-2, "size"), (-3, "hour"), (-4, "fee")],
    )


def test_model_predicts_high_cardinality_labels(spark):
    label = F.concat(F.lit("label"), F.col("id") % 150)
    examples_df = spark.range(600).select(
        label.alias("label"), F.array(label).alias("tokens")
    )
    assert (
        CategoryModel.fit(examples_df)
        .predict(examples_df)
        .where("predicted = label")
        .count()
        == 600
    )


def test_many_groups_keep_separate_baselines_and_extreme_scores_do_not_tie(spark):
    normal_df = spark.range(52_000 * 10).selectExpr(
        "id div 10 AS peer", "double(peer % 2) AS value"
    )
    outliers_df = spark.createDataFrame(
        [(0, 1e6), (0, 1e9), (0, math.inf)], normal_df.schema
    )
    signals = [Signal("value", F.col("value"), min_spread=0.5)]
    ranked_df = rank_anomalies(normal_df.union(outliers_df), ["peer"], signals)
    assert_rows_equal(
        ranked_df.where("anomaly_rank <= 3").select("anomaly_rank", "value"),
        [(1, math.inf), (2, 1e9), (3, 1e6)],
    )
    assert (
        ranked_df.where("peer > 0").select("value", "anomaly_score").distinct().count()
        == 2
    )


def test_decimal_shift_errors_rank_highest(spark, medium_dir, tmp_path):
    valid_df = validate(tables.read(spark, medium_dir, tables.TRANSACTIONS)).valid
    # Exclude existing data entry errors so only the injected ones compete for the top ranks.
    clean_df = valid_df.where(
        "try_divide(try_cast(amount AS double), total_price) BETWEEN 0.5 AND 1"
    )
    factors = ["100", "10", "0.1"]
    bucket = F.pmod(F.xxhash64("transaction_id"), 200)
    factor = F.get(F.lit(factors), bucket).cast("decimal(4,1)")
    shifted_amount = F.col("amount").cast("decimal(14,2)") * factor
    injected_df = clean_df.withColumn(
        "amount", F.coalesce(shifted_amount.cast("string"), "amount")
    )
    outlier_dfs = [
        clean_df.limit(1).withColumn("amount", F.lit("9" * digits))
        for digits in (400, 300)
    ]
    ranked_df = row_anomaly_scores(
        spark, write_transactions(union_all([injected_df, *outlier_dfs]), tmp_path)
    )

    rows = ranked_df.select(
        "anomaly_rank", F.length("amount"), bucket.alias("kind")
    ).collect()
    assert [row[1] for row in sorted(rows)[:2]] == [400, 300]
    top_k = len(outlier_dfs) + sum(row.kind < len(factors) for row in rows)
    for factor_index in range(len(factors)):
        in_top_k = [
            row.anomaly_rank <= top_k for row in rows if row.kind == factor_index
        ]
        assert sum(in_top_k) >= 0.9 * len(in_top_k) > 30
