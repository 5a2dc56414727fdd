"""Models trained on the transactions for missing value imputation and anomaly detection."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.functions.dates import utc_hour
from siftline.functions.numbers import parse_number
from siftline.functions.text import keep_money_characters, trim_to_null
from siftline.operators.anomalies import Signal, rank_anomalies
from siftline.operators.duplicates import deduplicate_rows
from siftline.operators.imputation import (
    CategoryModel,
    category_tokens,
    log_bucket,
    word_tokens,
)
from siftline.operators.validation import validate
from siftline.queries import tables
from siftline.storage import materialize

_HOLD_OUT_ONE_IN = 5


def _channel_features() -> Column:
    """Build feature tokens for channel prediction from the amount, fee, hour and note."""
    price = F.abs("total_price").cast("double")
    amount = F.abs(parse_number(keep_money_characters(F.col("amount"))))
    fee_ratio = F.try_divide(price - amount, amount)
    currency = keep_money_characters(F.col("currency"), fold_case=True)
    categorical_features = category_tokens(
        size=F.concat_ws("/", currency, log_bucket(F.coalesce(price, amount), 3)),
        fee=F.when(fee_ratio == 0, "none").otherwise(
            log_bucket(fee_ratio, 8).cast("string")
        ),
        in_banknotes=amount % 10 == 0,
        hour=utc_hour(F.col("created_at")),
    )
    return F.concat(categorical_features, word_tokens(F.col("note"))).alias("tokens")


def impute_missing_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing channel values for the deduplicated transactions.

    Every fifth id is held out from training and also scored, so model accuracy can be evaluated
    by comparing `known_channel` with `predicted_channel` on those rows.
    """
    transactions_df = deduplicate_rows(
        tables.read(spark, data_dir, tables.TRANSACTIONS)
    )
    label = trim_to_null(F.col("channel")).alias("label")
    features_df = materialize(
        transactions_df.select("transaction_id", label, _channel_features())
    )
    is_training_row = F.col("label").isNotNull() & (
        F.col("transaction_id") % _HOLD_OUT_ONE_IN != 0
    )

    model = CategoryModel.fit(features_df.where(is_training_row))
    return model.predict(features_df.where(~is_training_row)).select(
        "transaction_id",
        F.col("label").alias("known_channel"),
        F.col("predicted").alias("predicted_channel"),
        "confidence",
    )


def _log10_amount(amount_str: Column) -> Column:
    """Return log10(amount + 0.01) for a numeric string, or its digit count on double overflow."""
    value = parse_number(amount_str)
    digit_count = F.length(F.regexp_extract(amount_str, r"^0*(\d+)", 1))
    return F.when(value < math.inf, F.log10(value + 0.01)).otherwise(digit_count)


def row_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid transactions by anomaly score relative to their currency and channel.

    `main_signal` names the strongest signal: `size` for a misplaced decimal point, `fee` for a
    mismatch between amount and total, or `hour` for a time outside the channel's operating hours.
    """
    valid_df = validate(tables.read(spark, data_dir, tables.TRANSACTIONS)).valid.select(
        "transaction_id",
        keep_money_characters(F.col("currency"), fold_case=True).alias("currency"),
        F.trim("channel").alias("channel"),
        "amount",
        "total_price",
        "created_at",
    )
    log_amount, log_price = (
        _log10_amount(F.col(name).cast("string")) for name in ("amount", "total_price")
    )
    signals = [
        Signal("size", F.greatest(log_amount, log_price), min_spread=0.1),
        Signal("fee", log_amount - log_price, min_spread=0.05),
        Signal("hour", utc_hour(F.col("created_at")), min_spread=2.0, period=24),
    ]
    return rank_anomalies(valid_df, ["currency", "channel"], signals)
