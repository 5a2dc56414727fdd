"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from siftline.llm import minhash
from siftline.llm.minhash import SimilarityConfig
from siftline.llm.near_duplicates import find_near_duplicates
from siftline.llm.queries import find_near_duplicate_components
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_df,
    random_words,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def shingles(text, shingle_size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_clusters(rows, shingle_size):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingle_sets[i]), min(clusters[i]), i == min(clusters[i]))
        for i in shingle_sets
    ]


def mutate_words(words, num_edits, rng):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return words


def test_components_match_brute_force(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        find_near_duplicate_components(spark, medium_dir), brute_force_clusters(rows, 2)
    )


def test_dense_clusters_chains_and_threshold_ties_with_small_cells(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(0)
    base = random_words(0, 100)
    chain = [random_words(1, 100)]
    for _ in range(60):
        chain.append(mutate_words(chain[-1], rng.randint(3, 6), rng))
    variants = [mutate_words(base, rng.randint(0, 9), rng) for _ in range(200)]
    ties = [
        random_words(seed, count)
        for seed in range(10, 40)
        for count in (101, 81 - seed % 2)
    ]
    long_doc = random_words(2, 20_000)
    texts = [
        *map(
            " ".join,
            [*chain, *variants, *ties, long_doc, mutate_words(long_doc, 500, rng)],
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    result_df = find_near_duplicates(
        create_df(spark, rows), SimilarityConfig(shingle_words=2), cell_nodes=8
    )
    assert_rows_equal(result_df.drop("row_key"), brute_force_clusters(rows, 2))


@pytest.mark.parametrize("most_edits", [4, 8, 12])
def test_single_tile_reduces_to_connected_components(most_edits):
    rng = random.Random(most_edits)
    config = SimilarityConfig(shingle_words=2)
    variants = (
        mutate_words(random_words(0, 100), rng.randint(2, most_edits), rng)
        for _ in range(150)
    )
    texts = pa.array(map(" ".join, variants))
    tile = pa.RecordBatch.from_struct_array(minhash.compute_sketches(config, texts))
    for name, values in {"text": texts, "side": [0] * 150, "node": range(150)}.items():
        tile = tile.append_column(name, pa.array(values))
    components = dict(zip(*minhash.find_verified_edges(config, tile)[1:]))
    expected = brute_force_clusters(enumerate(texts.to_pylist()), 2)
    assert [components.get(node, node) for node in range(150)] == [
        row[2] for row in expected
    ]


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text_a, text_b = random_text(1), random_text(2)
    rows = [
        (None, text_a),
        (4, text_a),
        (4, text_a),
        (7, text_a + " more"),
        (7, text_b),
        (None, None),
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(create_df(spark, rows), "node", "kept")
    )
    assert_rows_equal(
        result_df.select("doc_id", "component_id", "kept"),
        [
            (None, 4, False),
            *[(4, 4, True)] * 2,
            (7, 4, False),
            (7, 7, True),
            (None, None, True),
        ],
    )


def test_signature_match_counts_follow_binomial_distribution():
    config = SimilarityConfig(shingle_words=1)
    texts = [
        " ".join(f"{pair}-{n}" for n in range(k))
        for pair in range(2000)
        for k in (40, 50)
    ]
    signatures = (
        minhash.compute_sketches(config, pa.array(texts)).field("signature").to_pylist()
    )
    matches = np.equal(signatures[::2], signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(128 * 0.8, abs=0.5)
    assert matches.std() == pytest.approx((128 * 0.8 * 0.2) ** 0.5, rel=0.1)
    assert matches.min() >= config.min_matches


def test_rejects_signature_too_short_for_false_negative_rate():
    with pytest.raises(ValueError, match="coordinates"):
        SimilarityConfig(coordinates=4)
