"""Imputation of missing categorical values from a row's other columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftline.operators.skew import salted_join
from siftline.storage import materialize, snapshot

_SMOOTHING = 0.1

# Added to every row to provide the class prior and ensure every label is scored for every row.
_ALL_ROWS_TOKEN = ""


def category_tokens(**values: Column) -> Column:
    """Return one `name=value` token per value. Null is treated as its own category."""
    return F.array(
        *[F.concat_ws("=", F.lit(name), value) for name, value in values.items()]
    )


def word_tokens(text: Column) -> Column:
    """Tokenize the full text into distinct lowercase words."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    return F.array_distinct(words)


def log_bucket(value: Column, buckets_per_decade: int) -> Column:
    """Return the log-scale bucket of a positive number, or null for any other value."""
    return F.floor(
        F.log10(F.when(value.between(1e-300, 1e300), value)) * buckets_per_decade
    )


def _explode_tokens() -> Column:
    return F.explode(
        F.array_append(F.array_remove("tokens", _ALL_ROWS_TOKEN), _ALL_ROWS_TOKEN)
    )


@dataclass(frozen=True, eq=False)
class CategoryModel:
    """A naive Bayes classifier over token arrays, trained in a single pass.

    The model is a DataFrame, so it scales to any number of labels and tokens. A label's
    log-likelihood is its `unseen` value times the row's token count, plus the `weight` of each
    token seen with that label in training.
    """

    weights: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> "CategoryModel":
        """Fit the model on rows with `tokens` and a non-null `label`."""
        is_prior = F.col("token") == _ALL_ROWS_TOKEN
        count = F.col("count")
        label_tokens = training_df.select("label", _explode_tokens().alias("token"))
        with snapshot(label_tokens.groupBy("label", "token").count()) as counts:
            vocab_size = counts.select("token").distinct().count()
            token_count = F.sum(F.when(is_prior, 0).otherwise(count))
            unseen = F.log(_SMOOTHING / (token_count + _SMOOTHING * vocab_size)).alias(
                "unseen"
            )
            weight = F.when(is_prior, F.log(count)).otherwise(
                F.log1p(count / _SMOOTHING)
            )
            weights = salted_join(counts, counts.groupBy("label").agg(unseen), "label")
            return cls(materialize(weights.withColumn("weight", weight).drop("count")))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted` and `confidence` from `tokens`. Both are null without training data."""
        indexed = materialize(
            df.select(
                F.monotonically_increasing_id().alias("row_no"),
                F.struct("*").alias("row"),
            )
        )
        row_tokens = indexed.select("row_no", "row.tokens").select(
            "row_no", F.size("tokens").alias("length"), _explode_tokens().alias("token")
        )
        # Decimal addition is order-independent, which keeps tie-breaking deterministic.
        weight_sum = F.sum(F.col("weight").cast("decimal(8, 6)"))
        log_likelihood = F.col("likelihood")
        row_window = Window.partitionBy("row_no")
        predictions = (
            salted_join(row_tokens, self.weights, "token")
            .groupBy("row_no", "label")
            .agg(
                (weight_sum + F.first(F.col("length") * F.col("unseen"))).alias(
                    "likelihood"
                )
            )
            .withColumn(
                "odds", F.exp(log_likelihood - F.max(log_likelihood).over(row_window))
            )
            .groupBy("row_no")
            .agg(
                F.max(F.struct(log_likelihood, "label"))["label"].alias("predicted"),
                F.round(1 / F.sum("odds"), 6).alias("confidence"),
            )
        )
        return indexed.join(predictions, "row_no", "left").select(
            "row.*", "predicted", "confidence"
        )
