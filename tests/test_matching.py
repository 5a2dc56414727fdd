"""Tests for fuzzy matching, clustering and key discovery against brute-force implementations."""

import random
from functools import cache
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from siftline.operators.clusters import cluster_records, connected_components
from siftline.operators.keys import find_minimal_keys
from siftline.operators.matching import find_fuzzy_matches
from siftline.queries import profiling, tables
from tests.compare import assert_rows_equal
from tests.plans import measure_shuffle_bytes


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    if a[0] == b[0]:
        return edit_distance(a[1:], b[1:])
    return 1 + min(
        edit_distance(a[1:], b), edit_distance(a, b[1:]), edit_distance(a[1:], b[1:])
    )


@pytest.mark.parametrize(
    ("max_edits", "crowded_names"), [(2, 1_000), (2, 5), (2, 0), (1, 5), (3, 5), (0, 5)]
)
def test_fuzzy_matching_finds_all_pairs_at_any_segmentation_depth(
    spark, max_edits, crowded_names
):
    rng = random.Random(0)
    records = [
        (record_id, record_id % 2, "".join(rng.choices("ab🙂", k=rng.randrange(11))))
        for record_id in range(300)
    ]
    expected = [
        (a, b, block, edit_distance(name, other_name))
        for (a, block, name), (b, other_block, other_name) in combinations(records, 2)
        if block == other_block and edit_distance(name, other_name) <= max_edits
    ]
    records_with_nulls = [(-1, None, "a"), (-2, None, "a"), (-3, 0, None)]
    df = spark.createDataFrame(
        records + records_with_nulls, "id int, block int, name string"
    )
    assert_rows_equal(find_fuzzy_matches(df, max_edits, crowded_names), expected)


def test_long_names_are_compared_without_truncation(spark):
    prefix = "abcde" * 1_000
    records = [(1, 0, prefix + "xy"), (2, 0, prefix), (3, 0, prefix + "12345")]
    df = spark.createDataFrame(records, "id int, block int, name string")
    assert_rows_equal(find_fuzzy_matches(df), [(1, 2, 0, 2)])


def test_large_block_with_common_prefix_avoids_all_pairs_comparison(spark):
    prefix = "THE TRUSTEES OF THE STAFF PENSION FUND OF "
    block_df = spark.range(30_000).select(
        "id",
        F.lit(0).alias("block"),
        F.concat(F.lit(prefix), F.md5(F.hex("id"))).alias("name"),
    )
    misspelt_df = block_df.where("id = 7").selectExpr(
        "-1L", "block", "replace(name, 'STAFF', 'STAF')"
    )
    assert_rows_equal(find_fuzzy_matches(block_df.union(misspelt_df)), [(-1, 7, 0, 1)])


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(1_000)),
        *[(2_000, leaf) for leaf in range(2_001, 2_500)],
        *[
            (rng.randrange(3_000, 4_000), rng.randrange(3_000, 4_000))
            for _ in range(500)
        ],
    ]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected |= dict.fromkeys(merged, merged)

    components_df = connected_components(
        spark.createDataFrame(edges, "node long, neighbour long")
    )
    members_df = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_rows_equal(
        members_df, [(sorted(nodes),) for nodes in set(expected.values())]
    )


def test_placeholders_and_blanks_do_not_link_records(spark):
    records = [
        (1, "a", "none"),
        (2, "a", "none"),
        (3, None, "none"),
        (4, "", "a"),
        (5, "", None),
    ]
    df = spark.createDataFrame(records, "id int, email string, phone string")
    clusters_df = cluster_records(
        df, "id", [F.col("email"), F.col("phone")], placeholder_above=2
    )
    assert_rows_equal(
        clusters_df, [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1), (5, 5, 1)]
    )


def brute_force_keys(df, max_size=4):
    rows = [row.asDict() for row in df.collect()]
    keys = []
    for size in range(1, max_size + 1):
        for columns in combinations(df.columns, size):
            if any(set(key) < set(columns) for key in keys):
                continue
            if len({tuple(row[name] for name in columns) for row in rows}) == len(rows):
                keys.append(columns)
    return [(",".join(key), len(key)) for key in keys]


def test_minimal_account_keys_match_brute_force(spark, data_dir):
    expected = brute_force_keys(tables.read(spark, data_dir, tables.ACCOUNTS))
    assert_rows_equal(profiling.minimal_key_discovery(spark, data_dir), expected)


def test_single_unsampled_duplicate_disqualifies_candidate_key(spark):
    df = spark.range(40_000).selectExpr(
        "if(id IN (17, 39000), NULL, id) AS nearly",
        "id % 200 AS low",
        "id DIV 200 AS high",
    )
    assert_rows_equal(find_minimal_keys(df), brute_force_keys(df))


def test_table_with_duplicate_rows_has_no_key(spark):
    assert find_minimal_keys(
        spark.createDataFrame([(1, None)] * 2, "a int, b int")
    ).isEmpty()


def test_matches_from_skewed_block_are_balanced_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "8")
    block_df = spark.range(4_000, numPartitions=1).selectExpr(
        "id", "0 AS block", "'ANN LEE' AS name"
    )
    partition_sizes = dict(
        find_fuzzy_matches(block_df).groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert (
        sum(partition_sizes) == 4_000 * 3_999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_key_discovery_does_not_shuffle_raw_values(spark):
    long_text = (
        "array_join(transform(sequence(1, 30), n -> sha2(concat(id, '-', n), 256)), '')"
    )
    df = spark.range(2_000).selectExpr("id % 2 AS parity", f"{long_text} AS note")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: assert_rows_equal(find_minimal_keys(df), [("note", 1)])
    )
    assert 0 < shuffle_bytes < 2_000 * 30 * 64 / 20


def test_key_discovery_handles_hash_collisions(spark):
    df = spark.createDataFrame(
        [([None, 1], 0), ([1, None], 0)], "items array<int>, zero int"
    )
    assert_rows_equal(find_minimal_keys(df), [("items", 1)])
