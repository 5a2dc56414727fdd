"""Document quality scoring from trusted positive examples, with no negative labels."""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.llm.buffers import tokenize_words, hash_ngrams, sorted_distinct
from siftline.llm.corpus import let, text_or_empty
from siftline.llm.pu_learning import LogisticModel, fit_positive_unlabelled
from siftline.llm.workers import map_values
from siftline.operators.skew import salted_join
from siftline.storage import WorkFolder

RIDGE_PENALTY = 0.01

# Character classes used to categorise words. Each has one bit in `_CHARACTER_CLASS_MASKS`.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>=+~^_@/\\{}[]",
    "\n",
)
_CHARACTER_CLASS_MASKS = bytes(
    sum(
        1 << bit
        for bit, char_class in enumerate(_CHARACTER_CLASSES)
        if chr(byte) in char_class
    )
    for byte in range(256)
)
_NUM_RAW_FEATURES = len(_CHARACTER_CLASSES) + 5
# Added to denominators to avoid extreme ratios for very short texts.
_SMOOTHING_WORDS = 2
_MAX_Z_SCORE = 4.0


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic model with the corpus means and standard deviations used to scale its features."""

    means: tuple[float, ...]
    spreads: tuple[float, ...]
    model: LogisticModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1: the probability that a document is as good as the trusted set.

        The score depends only on the full text, so identical texts score the same regardless of id.
        Null text is treated as empty. No shuffle is needed, and empty input returns no rows.
        """
        features = _build_feature_vector(
            _extract_raw_features(docs), self.means, self.spreads
        )
        return docs.withColumn("score", self.model.score(features))


def train_quality_classifier(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    ridge: float = RIDGE_PENALTY,
) -> QualityClassifier:
    """Train with documents whose `doc_id` is in `trusted` as positive and all documents as unlabelled.

    Trusted documents should be representative of the good ones. The fraction of good documents in
    the corpus is estimated unless `prior` is given. There is no sampling: twelve raw features are
    extracted once per text, and every training iteration reads all rows.

    Null ids are never trusted. Ids in `trusted` are deduplicated, but documents are not. If there
    are no trusted documents or the input is empty, every score is 0.5.
    """
    trusted_ids = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    with WorkFolder(docs.sparkSession) as work_folder:
        doc_features = work_folder.store(
            docs.select("doc_id", _extract_raw_features(docs).alias("traits"))
        )
        raw_features = [F.col("traits")[index] for index in range(_NUM_RAW_FEATURES)]
        means, stddevs = doc_features.agg(
            F.array(*[F.zeroifnull(F.avg(feature)) for feature in raw_features]),
            F.array(
                *[
                    F.greatest(F.stddev_pop(feature), F.lit(1e-3))
                    for feature in raw_features
                ]
            ),
        ).first()
        features = _build_feature_vector(F.col("traits"), means, stddevs).cast(
            "array<float>"
        )
        examples = work_folder.store(
            salted_join(doc_features, trusted_ids, "doc_id", "left").select(
                features.alias("features"),
                F.col("trusted").isNotNull().alias("trusted"),
            )
        )
        model = fit_positive_unlabelled(
            examples, 1 + 2 * _NUM_RAW_FEATURES, ridge, prior
        )
    return QualityClassifier(tuple(means), tuple(stddevs), model)


def _build_feature_vector(
    raw_features: Column, means: tuple[float, ...], stddevs: tuple[float, ...]
) -> Column:
    """Concatenate a bias term, the clipped z-scores, and max(|z| - 1, 0) for each z-score.

    The bias term is large so that the ridge penalty has little effect on the intercept.
    """

    def compute_clipped_z_score(feature: Column, index: Column) -> Column:
        z_score = (feature - F.lit(list(means))[index]) / F.lit(list(stddevs))[index]
        return F.greatest(F.least(z_score, F.lit(_MAX_Z_SCORE)), F.lit(-_MAX_Z_SCORE))

    def compute_hinge_feature(z_score: Column) -> Column:
        return F.greatest(F.abs(z_score) - 1, F.lit(0.0))

    return let(
        F.transform(raw_features, compute_clipped_z_score),
        lambda z_scores: F.concat(
            F.lit([10.0]), z_scores, F.transform(z_scores, compute_hinge_feature)
        ),
    )


def _extract_raw_features(docs: DataFrame) -> Column:
    return map_values(
        docs.sparkSession, text_or_empty(), _compute_raw_feature_batch, "array<float>"
    )


def _compute_raw_feature_batch(texts: pa.Array) -> pa.Array:
    """Return the square root of the fraction of each text's words that meet each condition.

    The conditions are: has no lowercase letters, contains or precedes a character of each other
    class, is very short or very long, or repeats the previous word, an earlier word or a trigram.
    """
    words = tokenize_words(texts)
    lengths = words.ends - words.starts
    trigrams = hash_ngrams(words.hashes, 3)
    char_masks = np.frombuffer(
        words.data.tobytes().translate(_CHARACTER_CLASS_MASKS), np.uint8
    )
    word_masks = np.bitwise_or.reduceat(char_masks, words.starts) ^ 1
    mask_bits = (np.arange(256) >> np.arange(len(_CHARACTER_CLASSES))[:, None]) & 1
    fractions = np.zeros((len(texts), _NUM_RAW_FEATURES), np.float32)
    for row, (start, end) in zip(fractions, pairwise(words.word_offsets)):
        word_hashes = words.hashes[start:end]
        trigram_hashes = trigrams[start : max(end - 2, start)]
        counts = [
            *(mask_bits @ np.bincount(word_masks[start:end], minlength=256)),
            np.count_nonzero(lengths[start:end] <= 3),
            np.count_nonzero(lengths[start:end] > 20),
            np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
            len(word_hashes) - len(sorted_distinct(word_hashes)),
            len(trigram_hashes) - len(sorted_distinct(trigram_hashes)),
        ]
        row[:] = np.divide(counts, end - start + _SMOOTHING_WORDS)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * _NUM_RAW_FEATURES
    return pa.ListArray.from_arrays(offsets, np.sqrt(fractions).ravel())
