"""Executor-side near-duplicate detection: MinHash sketches and per-tile pair verification."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from siftline.llm.buffers import (
    to_binary_array,
    tokenize_words,
    flatten,
    mix64,
    hash_ngrams,
    sorted_distinct,
)

SKETCH_TYPE = (
    "struct<n_shingles: long, digest: binary, signature: array<long>, codes: binary>"
)
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `min_percent` percent. A signature has `coordinates` MinHash values. The
    match threshold is chosen so that the false negative rate is at most `miss_rate` for pairs at
    exactly `min_percent`, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.min_matches < 1
        ):
            raise ValueError(
                f"{self} needs a positive width and percentage, or more coordinates"
            )

    @cached_property
    def min_matches(self) -> int:
        """The minimum number of coordinates on which two signatures must agree."""
        n, p = self.coordinates, self.min_percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    @property
    def prefix_collisions(self) -> int:
        """The number of prefix postings that a pair with `min_matches` is guaranteed to share."""
        return min(3, self.min_matches)

    @property
    def prefix_length(self) -> int:
        """The number of a signature's rarest postings to use for prefix filtering."""
        return self.coordinates - self.min_matches + self.prefix_collisions


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A non-empty text with fewer than `width` words produces a single shingle.
    """
    words = tokenize_words(texts)
    shingles = hash_ngrams(words.hashes, width)
    return [
        (
            sorted_distinct(shingles[first : end - width + 1])
            if end - first >= width
            else hash_ngrams(words.hashes[first:end], max(end - first, 1))
        )
        for first, end in pairwise(words.word_offsets)
    ]


def compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Compute each text's `n_shingles`, shingle set `digest`, MinHash `signature` and `codes`.

    Each coordinate stores the full hash of the minimum shingle under its permutation, which avoids
    accidental collisions regardless of corpus size. `codes` keeps one byte per coordinate for
    counting matches.
    """
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    n_hashes = similarity.coordinates
    seeds = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64))[:, None]
    multipliers = (seeds | 1).astype(np.uint32)
    increments = (seeds >> 32).astype(np.uint32)
    signatures = np.zeros((len(shingle_sets), n_hashes), np.uint64)
    for signature, shingles in zip(signatures, shingle_sets):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE]
            candidates = np.concatenate([signature, batch]) if start else batch
            permuted = multipliers * (candidates >> 32).astype(np.uint32)
            permuted += increments
            signature[:] = candidates[permuted.argmin(axis=1)]
    offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * n_hashes
    fields = {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "digest": pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        ),
        "signature": pa.ListArray.from_arrays(
            offsets, signatures.ravel().view(np.int64)
        ),
        "codes": to_binary_array(signatures.ravel().astype(np.uint8), offsets),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def find_candidate_nodes(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> list[np.ndarray]:
    """Return the `tile`, `side` and `node` of every row that belongs to a candidate pair."""
    rows = np.union1d(*_find_candidate_pairs(similarity, tile))
    return [tile[name].to_numpy()[rows] for name in ("tile", "side", "node")]


def find_verified_edges(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> list[np.ndarray]:
    """Return the `side`, `node` and `neighbour` (component root) of each row in a verified pair.

    Candidate pairs are verified against the full shingle sets of their `text`.
    """
    shingle_sets = compute_shingle_sets(tile["text"], similarity.shingle_words)
    src, dst = _filter_similar_pairs(
        shingle_sets, *_find_candidate_pairs(similarity, tile), similarity.min_percent
    )

    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        roots = roots[roots]
    rows = np.union1d(src, dst)
    nodes = tile["node"].to_numpy()
    return [tile["side"].to_numpy()[rows], nodes[rows], nodes[roots[rows]]]


def _find_candidate_pairs(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that meet the signature match threshold and pass the size filter.

    Rows on side 0 are compared with rows on side 1, or with each other if there is no side 1.
    """
    codes = flatten(tile["codes"])[0].reshape(len(tile), -1)
    sides = tile["side"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    left = np.flatnonzero(sides == 0)
    right = np.flatnonzero(sides) if sides.any() else left
    match_counts = (codes[left, None] == codes[None, right]).sum(
        axis=2, dtype=np.uint16
    )
    left_idx, right_idx = np.nonzero(match_counts >= similarity.min_matches)
    src, dst = left[left_idx], right[right_idx]
    smaller = np.minimum(sizes[src], sizes[dst])
    larger = np.maximum(sizes[src], sizes[dst])
    is_candidate = (100 * smaller >= similarity.min_percent * larger) & (
        sides.any() | (src > dst)
    )
    return src[is_candidate], dst[is_candidate]


def _filter_similar_pairs(
    shingle_sets: list[np.ndarray], src: np.ndarray, dst: np.ndarray, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs whose Jaccard similarity reaches `min_percent`. Sets must be non-empty.

    A shingle unique to one set cannot be in any intersection, which gives an upper bound on the
    overlap. Among many near misses, this bound prunes most pairs before any sets are compared.
    """
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    offsets = np.cumsum([0, *map(len, shingle_sets)])
    total_sizes = np.diff(offsets)[src] + np.diff(offsets)[dst]
    overlap_bounds = np.add.reduceat(
        doc_freqs.take(shingle_ids) > 1, offsets[:-1], dtype=np.int64
    )
    overlaps = np.minimum(overlap_bounds[src], overlap_bounds[dst])
    for row in np.unique(dst[100 * overlaps >= min_percent * (total_sizes - overlaps)]):
        is_member = np.zeros(len(doc_freqs), np.int32)
        is_member[shingle_ids[offsets[row] : offsets[row + 1]]] = 1
        pair_mask = dst == row
        overlaps[pair_mask] = np.add.reduceat(
            is_member.take(shingle_ids), offsets[:-1]
        )[src[pair_mask]]
    is_similar = 100 * overlaps >= min_percent * (total_sizes - overlaps)
    return src[is_similar], dst[is_similar]
