"""Clustering of records that are linked, directly or transitively, by shared contact details."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftline.functions.columns import quoted_col
from siftline.operators.skew import salted_join
from siftline.storage import WorkFolder

PLACEHOLDER_THRESHOLD = 50


def cluster_records(
    df: DataFrame,
    key: str,
    contacts: Sequence[Column],
    placeholder_above: int = PLACEHOLDER_THRESHOLD,
) -> DataFrame:
    """Return each record's unique `key`, `cluster_id` (its cluster's min key) and `cluster_size`.

    Records are linked if they match on any of the `contacts`, and clusters are the connected
    components of those links. Null and empty contacts are ignored. So are contacts shared by more
    than `placeholder_above` records, which are treated as placeholders for "unknown".
    """
    edges = build_shared_contact_edges(df, key, contacts, placeholder_above)
    components = connected_components(edges)
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    clustered_nodes = salted_join(components, clusters, "component")
    return (
        df.select(quoted_col(key).alias("node"))
        .join(clustered_nodes, "node", "left")
        .select(
            F.col("node").alias(key),
            F.coalesce("cluster_id", "node").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def build_shared_contact_edges(
    df: DataFrame, key: str, contacts: Sequence[Column], placeholder_above: int
) -> DataFrame:
    """Build edges from each `node` to a `neighbour`, the smallest key with the same contact.

    Detecting a placeholder takes only `placeholder_above + 1` records. Spark pushes that limit
    down to every map task, so a placeholder's records are never all shuffled to one reducer.
    """
    contact_window = Window.partitionBy("kind", "contact")
    return (
        df.select(quoted_col(key).alias("node"), F.posexplode(F.array(*contacts)))
        .toDF("node", "kind", "contact")
        .where(F.col("contact") != "")
        .withColumn("place", F.row_number().over(contact_window.orderBy("node")))
        .where(F.col("place") <= placeholder_above + 1)
        .select(
            "node",
            F.min("node").over(contact_window).alias("neighbour"),
            F.max("place").over(contact_window).alias("holders"),
        )
        .where(
            (F.col("holders") <= placeholder_above)
            & (F.col("node") != F.col("neighbour"))
        )
        .drop("holders")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its `component`, identified by one of its members.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each round, every node merges
    into the lowest-hashing node among itself and its neighbours. The graph shrinks by a constant
    fraction per round, so the number of rounds is logarithmic in the size of the largest component
    and the total cost is a small multiple of the first round. Each round is materialized to
    truncate the lineage.
    """
    work_folder = WorkFolder(edges.sparkSession).until_exit()
    edges = work_folder.store(edges.select("node", "neighbour"))
    rounds = [work_folder.store(_select_merge_targets(edges, seed=0))]
    while not (
        edges := work_folder.store(_contract_edges(edges, rounds[-1]))
    ).isEmpty():
        rounds.append(work_folder.store(_select_merge_targets(edges, seed=len(rounds))))

    components = rounds.pop()
    for targets in reversed(rounds):
        components = targets.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return work_folder.store(components)


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    endpoints = F.array("node", "neighbour")
    target = F.when(hash_node("node") < hash_node("neighbour"), endpoints[0]).otherwise(
        endpoints[1]
    )
    return (
        edges.select(F.explode(endpoints).alias("node"), target.alias("target"))
        .groupBy("node")
        .agg(F.min_by("target", hash_node("target")).alias("component"))
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Map edge endpoints to their merge targets, dropping self-loops and duplicate edges.

    Both sides of each join are plain shuffles, so AQE can split partitions skewed by a
    high-degree node.
    """
    return (
        edges.join(targets.toDF("node", "one"), "node")
        .join(targets.toDF("neighbour", "another"), "neighbour")
        .where(F.col("one") != F.col("another"))
        .select(
            F.greatest("one", "another").alias("node"),
            F.least("one", "another").alias("neighbour"),
        )
        .distinct()
    )
