"""Detect licence texts and notices in documents by fuzzy matching against templates."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.llm.buffers import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedTexts,
    tokenize_words,
    hash_ngrams,
)
from siftline.llm.corpus import text_or_empty
from siftline.llm.license_templates import TEMPLATES, LicenseTemplate
from siftline.llm.workers import map_values

MIN_DICE = 0.85

# Spelling variants mapped to their canonical form.
_SPELLING_REPLACEMENTS = {"licence": "license", "licenced": "licensed", "https": "http"}
_SENTENCE_END = re.compile(rb"\n|[.!?][\"')\]]*\s")
_FILTER_SLOTS = 1 << 20
_EPSILON = 1e-9
_MATCHES_TYPE = "array<struct<license: string, dice: double, start: long, stop: long>>"
_MATCH_FIELDS = {
    "license": pa.string(),
    "dice": pa.float64(),
    "start": "int64",
    "stop": "int64",
}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add `license_matches` to each document, plus the `license` and `dice` of its best match.

    Text is normalised to case-insensitive ASCII alphanumeric words, with a single spelling of
    "license". A passage is any run of whole sentences or lines. It matches a template if the
    Dice coefficient of their word bigram multisets is at least `min_dice`.

    Matches are sorted best first by shared minus mismatched bigrams, with ties broken by passage
    position, then template order. A match that overlaps a better one is dropped. Each match has
    `license`, `dice` and the zero-based character offsets `start` and `stop` (exclusive).

    Each row is scanned independently and in full, without a shuffle, so ids and duplicates have no
    effect. Null or empty text has no matches and a null `license`. Empty input returns no rows.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    scanner = _LicenseScanner(templates, min_dice)
    matches = map_values(
        docs.sparkSession, text_or_empty(), scanner.scan, _MATCHES_TYPE
    )
    best_match = F.get("license_matches", 0)
    return docs.withColumn("license_matches", matches).withColumns(
        {"license": best_match["license"], "dice": best_match["dice"]}
    )


class _LicenseMatch(NamedTuple):
    """A template match over the word range `[first, end)`. Better matches sort first."""

    cost: int
    first: int
    end: int
    template: int
    dice: float


def _hash_bigrams(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and the hash of the normalised bigram starting at each word."""
    words = tokenize_words(texts, ALPHANUMERIC_TRANSLATION)
    spellings = tokenize_words(
        pa.array(map(" ".join, _SPELLING_REPLACEMENTS.items()))
    ).hashes.reshape(-1, 2)
    for variant, canonical in spellings:
        words.hashes[words.hashes == variant] = canonical
    return words, hash_ngrams(words.hashes, 2)


class _LicenseScanner:
    """Matches passages against templates using bigram counts and bounds on passage length."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float) -> None:
        words, bigrams = _hash_bigrams(
            pa.array([template.text for template in templates], pa.string())
        )
        bags = [
            bigrams[first : max(end - 1, first)]
            for first, end in pairwise(words.word_offsets)
        ]
        if not bags or not all(map(len, bags)):
            raise ValueError(
                "Give at least one template, and at least two words in each"
            )
        self._licenses = [template.license for template in templates]
        self._min_dice = min_dice
        self._known = np.unique(np.concatenate(bags))
        self._bags = [
            Counter(np.searchsorted(self._known, bag).tolist()) for bag in bags
        ]
        self._sizes = np.array([len(bag) for bag in bags])
        # To reach `min_dice`, the overlap, and hence each bag's size, must be at least this
        # fraction of the other bag's size.
        self._share = min_dice / (2 - min_dice) - _EPSILON
        inverted_index = [[] for _ in self._known]
        for template_id, bag in enumerate(self._bags):
            for bigram_id in bag:
                inverted_index[bigram_id].append(template_id)
        self._holders = [np.array(template_ids) for template_ids in inverted_index]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the licence matches for each text."""
        words, bigrams = _hash_bigrams(texts)
        bigram_ids = self._numbers(bigrams)
        spans = zip(pairwise(words.text_offsets.tolist()), pairwise(words.word_offsets))
        matches = [
            self._scan_text(
                words.data[start:stop],
                words.starts[first:end] - start,
                words.ends[first:end] - start,
                bigram_ids[first : max(end - 1, first)],
            )
            for (start, stop), (first, end) in spans
        ]
        return pa.array(matches, pa.list_(pa.struct(_MATCH_FIELDS)))

    def _numbers(self, bigrams: np.ndarray) -> np.ndarray:
        """Map each bigram hash to its id in the template vocabulary, or -1 if it is absent."""
        prefilter = np.zeros(_FILTER_SLOTS, bool)
        prefilter[self._known & (_FILTER_SLOTS - 1)] = True
        positions = np.flatnonzero(prefilter[bigrams & (_FILTER_SLOTS - 1)])
        candidate_ids = np.searchsorted(self._known, bigrams[positions])
        bigram_ids = np.full(len(bigrams), -1, np.int32)
        is_known = self._known.take(candidate_ids, mode="clip") == bigrams[positions]
        bigram_ids[positions[is_known]] = candidate_ids[is_known]
        return bigram_ids

    def _scan_text(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        bigram_ids: np.ndarray,
    ) -> list[tuple]:
        template_ids = self._candidate_templates(bigram_ids)
        if not template_ids:
            return []
        sentence_ends = [
            match.end() for match in _SENTENCE_END.finditer(data.tobytes())
        ]
        boundaries = np.unique(np.searchsorted(starts, [0, *sentence_ends]))
        matches = [
            m
            for template_id in template_ids
            for m in self._matches(template_id, bigram_ids, boundaries)
        ]
        is_covered = np.zeros(len(starts), bool)
        selected = []
        char_offsets = np.append(0, np.cumsum(data >> 6 != 0b10))
        for _, first, end, template_id, dice in sorted(matches):
            if not is_covered[first:end].any():
                is_covered[first:end] = True
                span = char_offsets[[starts[first], ends[end - 1]]]
                selected.append((self._licenses[template_id], dice, *span.tolist()))
        return selected

    def _candidate_templates(self, bigram_ids: np.ndarray) -> list[int]:
        """Return the ids of templates sharing enough bigrams with the full text to possibly match."""
        counts = Counter(bigram_ids[bigram_ids >= 0].tolist())
        if not counts:
            return []
        overlap_bounds = np.zeros(len(self._sizes), np.int64)
        for bigram_id, count in counts.items():
            overlap_bounds[self._holders[bigram_id]] += count
        return [
            template_id
            for template_id in np.flatnonzero(
                overlap_bounds >= self._share * self._sizes
            ).tolist()
            if (counts & self._bags[template_id]).total()
            >= self._share * self._sizes[template_id]
        ]

    def _matches(
        self, template_id: int, bigram_ids: np.ndarray, boundaries: np.ndarray
    ) -> Iterator[_LicenseMatch]:
        """Score sentence-aligned passages within the length bounds and yield those that match."""
        bag = self._bags[template_id]
        size = int(self._sizes[template_id])
        min_size = size * self._share
        max_size = int(size / self._share)
        cumulative_hits = np.append(
            0, np.cumsum(np.isin(bigram_ids, list(bag), kind="table"))
        )
        starts = boundaries[:-1]
        overlap_bounds = (
            cumulative_hits.take(starts + max_size, mode="clip")
            - cumulative_hits[starts]
        )
        for first in starts[overlap_bounds >= min_size].tolist():
            low, high = np.searchsorted(
                boundaries, [first + 1 + min_size, first + 2 + max_size]
            )
            for end in boundaries[low:high].tolist():
                overlap = (Counter(bigram_ids[first : end - 1].tolist()) & bag).total()
                total_size = size + end - 1 - first
                if 2 * overlap / total_size >= self._min_dice:
                    yield _LicenseMatch(
                        total_size - 3 * overlap,
                        first,
                        end,
                        template_id,
                        2 * overlap / total_size,
                    )
