"""K-d tree partitioning of documents into equal-sized shards clustered by metadata."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from siftline.functions.columns import (
    quoted_col,
    get_column_type,
    make_unique_column_name,
    whole_row,
)
from siftline.llm.corpus import text_or_empty
from siftline.operators.ordering import (
    row_number_from_marker,
    cumulative_bucket_offset,
    with_exclusive_prefix_sum,
)
from siftline.storage import materialize

# The tree is broadcast. It holds one split key and up to `_GROUPS_PER_SHARD` large groups per shard.
MAX_SHARDS = 1 << 20
_GROUPS_PER_SHARD = 16

FILE_BYTES = 128 << 20


def document_size() -> Column:
    """Return a document's size within a shard: its UTF-8 bytes plus one separator byte."""
    return F.octet_length(text_or_empty()).cast("long") + 1


@dataclass(frozen=True)
class ShardTree:
    """A k-d tree whose leaves are shards of roughly `shard_bytes` each.

    A node is identified by its first `shard`. Each DataFrame in `levels` holds, per internal node,
    the split `axis` (an index into `dimensions`) and the `cut` (the upper child's smallest key).
    `large_groups` holds the hashes of texts whose duplicate groups are too large to co-locate.
    """

    shards: int
    shard_bytes: float
    dimensions: tuple[str, ...]
    large_groups: DataFrame
    levels: tuple[DataFrame, ...] = ()

    def assign(self, docs: DataFrame) -> DataFrame:
        """Assign each document a `shard` by traversing the tree, without a shuffle."""
        row = whole_row(name for name in docs.columns if name.lower() != "shard")
        points = self._at_root(docs, row.alias("row"))
        for splits in self.levels:
            points = points.join(F.broadcast(splits), "shard", "left")
            points = _assign_to_child_nodes(points, _split_key() >= F.col("cut")).drop(
                "axis", "cut"
            )
        return points.select("row.*", "shard")

    def _at_root(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        """Map documents to points in the root node: `shard` 0, with a `span` of all shards."""
        points = docs.select(
            passthrough_col,
            "doc_id",
            F.array(*[_coordinate(docs, name) for name in self.dimensions]).alias(
                "coordinates"
            ),
            F.xxhash64(text_or_empty()).alias("digest"),
        )
        # A plain literal for the root's shard id would turn the first join into a nested loop join.
        root = F.inline(F.array(F.struct(F.lit(0), F.lit(self.shards)))).alias(
            "shard", "span"
        )
        return (
            points.join(F.broadcast(self.large_groups), "digest", "left")
            .withColumn(
                "copy", F.when(F.col("group_bytes").isNotNull(), F.col("doc_id"))
            )
            .select("*", root)
            .drop("doc_id", "group_bytes")
        )


def build_shard_tree(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> ShardTree:
    """Build a k-d tree with leaves of about `target_bytes`, or with exactly `shards` leaves.

    Each node is split on its widest dimension, relative to the whole corpus, at the exact
    byte-weighted median. A node with an odd number of leaves is split at the quantile that keeps
    them equal in size. All medians of a level come from a single range sort of the metadata,
    excluding the text. Numeric dimensions are used directly, and other types are hashed.

    Ties at a median are broken by text hash, so a hot value is spread over as many shards as it
    fills. Duplicate texts with identical metadata are co-located unless they exceed 1/16 of a
    shard, in which case `doc_id` breaks the tie. A shard deviates from the mean size by at most
    that amount, or by its largest document. Duplicate rows with the same id count as a single
    document. Null and non-finite values sort first, and null text is treated as empty. Some shards
    may be empty if there are few documents, and all are empty for empty input.
    """
    if (target_bytes is None) == (shards is None) or not dimensions:
        raise ValueError(
            "Give at least one dimension, and either target_bytes or shards"
        )
    group_sizes = materialize(
        docs.groupBy(F.xxhash64(text_or_empty()).alias("digest")).agg(
            F.sum(document_size()).alias("group_bytes")
        )
    )
    total_bytes = group_sizes.agg(F.sum("group_bytes")).first()[0] or 0
    if shards is None:
        shards = max(math.ceil(total_bytes / target_bytes), 1)
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"{shards} shards are not between 1 and {MAX_SHARDS}")
    shard_bytes = total_bytes / shards
    large_groups = group_sizes.where(
        F.col("group_bytes") > int(shard_bytes / _GROUPS_PER_SHARD)
    )
    tree = ShardTree(shards, shard_bytes, tuple(dimensions), large_groups)

    points = materialize(
        tree._at_root(docs, document_size().alias("size"))
        .groupBy("coordinates", "digest", "copy", "shard", "span")
        .agg(F.sum("size").alias("size"))
    )
    axes = [F.col("coordinates")[i] for i in range(len(dimensions))]
    widths = [F.max(axis) - F.min(axis) for axis in axes]
    global_widths = points.agg(*widths).first()
    relative_widths = F.array(
        *[
            F.zeroifnull(w / (global_w or 1.0))
            for w, global_w in zip(widths, global_widths)
        ]
    )
    widest_axis = (
        F.array_position(relative_widths, F.array_max(relative_widths)) - 1
    ).alias("axis")

    levels = []
    for _ in range((shards - 1).bit_length()):
        keyed = points.join(
            F.broadcast(materialize(points.groupBy("shard").agg(widest_axis))), "shard"
        )
        keyed = with_exclusive_prefix_sum(
            keyed, ["shard", _split_key()], F.col("size"), "before"
        )
        # Offsets are global to the corpus, so rounding error in one split does not shift the next.
        median = (F.col("shard") + _lower_child_span()) * shard_bytes
        is_upper = (F.col("span") > 1) & (F.col("before") + F.col("size") / 2 > median)
        splits = (
            keyed.where(is_upper)
            .groupBy("shard", "axis")
            .agg(F.min(_split_key()).alias("cut"))
        )
        levels.append(materialize(splits))
        points = _assign_to_child_nodes(keyed, is_upper).drop("axis", "before")
    return replace(tree, levels=tuple(levels))


def write_shards(
    docs: DataFrame, tree: ShardTree, folder: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write documents to `<folder>/shard=<n>/` as Parquet, with one shuffle, and read them back.

    The folder must not exist. The result includes each document's `shard` and `slot`, its
    zero-based position within the shard, ordered by a hash of id and text. Each file is written by
    one task and holds at most about `file_bytes` of text, even if its shard contains all the long
    documents.
    """
    assigned = tree.assign(docs).drop("slot")
    marker_col = make_unique_column_name("position", assigned.columns)
    files_per_shard = max(math.ceil(tree.shard_bytes / file_bytes), 1)
    doc_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 32)
    partition_id = F.col("shard") * files_per_shard + F.shiftright(
        doc_hash * files_per_shard, 32
    )
    sorted_docs = (
        assigned.repartitionById(
            tree.shards * files_per_shard, partition_id.cast("int")
        )
        .sortWithinPartitions("shard", doc_hash, "doc_id")
        .withColumn(marker_col, F.monotonically_increasing_id())
    )
    sorted_docs.write.partitionBy("shard").parquet(folder, compression="zstd")
    stored = docs.sparkSession.read.schema(sorted_docs.schema).parquet(folder)
    slot = row_number_from_marker(stored, marker_col) - cumulative_bucket_offset(
        stored, F.col("shard"), F.lit(1)
    )
    return stored.withColumn("slot", slot).drop(marker_col)


def _coordinate(docs: DataFrame, col_name: str) -> Column:
    if isinstance(get_column_type(docs, col_name), NumericType):
        value = quoted_col(col_name).cast("double")
        return F.when(F.abs(value) < math.inf, value)
    return F.when(
        quoted_col(col_name).isNotNull(),
        F.xxhash64(quoted_col(col_name)).cast("double"),
    )


def _split_key() -> Column:
    return F.struct(
        F.col("coordinates")[F.col("axis")].alias("coordinate"), "digest", "copy"
    )


def _lower_child_span() -> Column:
    return F.shiftright("span", 1)


def _assign_to_child_nodes(points: DataFrame, is_upper: Column) -> DataFrame:
    """Assign each point to its node's lower or upper child. Points in a leaf are unchanged."""
    shard = F.col("shard")
    span = F.col("span")
    lower_span = _lower_child_span()
    return points.withColumns(
        {
            "shard": F.when(is_upper, shard + lower_span).otherwise(shard),
            "span": F.when(is_upper, span - lower_span).otherwise(
                F.greatest(lower_span, F.lit(1))
            ),
        }
    )
