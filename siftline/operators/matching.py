"""Fuzzy name matching by edit distance, without comparing all pairs.

Each name is split into `max_edits + 1` segments. Any matching name must contain one of those
segments near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011), so joining on
segments produces no false negatives.

A hot segment, such as a common first name, is shared by many names. Two matching names that share
a segment still match once it is removed, so hot segments are removed and the remainders are split
again. This repeats until no segment is hot, or the remainders are so short that they all match.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.frames import union_all
from siftline.operators.skew import find_hot_keys, salted_join
from siftline.storage import WorkFolder

HOT_SEGMENT_THRESHOLD = 100
_RECORDS_PER_BUCKET = 256


def find_fuzzy_matches(
    records: DataFrame, max_edits: int = 2, hot_threshold: int = HOT_SEGMENT_THRESHOLD
) -> DataFrame:
    """Find all record pairs in the same block whose names are at most `max_edits` edits apart.

    Args:
        records: Rows with a unique `id`, a `block` and a `name`. Nulls never match.
        hot_threshold: Maximum number of distinct names that may share a segment before they are
            split again. Limits the comparisons per segment and does not affect the result.

    Returns:
        `id_a`, `id_b` (the greater ID), `block` and the Levenshtein `distance`.
    """
    work_folder = WorkFolder(records.sparkSession).until_exit()
    records = work_folder.store(records.select("id", "block", "name").dropna())
    name_counts = work_folder.store(records.groupBy("block", "name").count())
    exact_matches = name_counts.where(F.col("count") > 1).select(
        "block", "name", F.col("name").alias("other"), F.lit(0).alias("distance")
    )
    candidates = union_all(
        _generate_candidate_pairs(name_counts, max_edits, hot_threshold, work_folder)
    )
    name_pairs = (
        _filter_by_edit_distance(candidates, max_edits)
        .distinct()
        .unionByName(exact_matches)
    )
    return _expand_to_record_pairs(name_pairs, records, name_counts, work_folder)


def _generate_candidate_pairs(
    names: DataFrame, max_edits: int, hot_threshold: int, work_folder: WorkFolder
) -> Iterator[DataFrame]:
    """Yield the name pairs that share a non-hot segment, one DataFrame per round of splitting."""
    full_names = names.select(
        "block",
        "name",
        F.col("name").alias("rest"),
        F.xxhash64("block").alias("signature"),
    )
    index_names = full_names.withColumn("longer_by", F.lit(0))
    probe_names = full_names.withColumn(
        "longer_by", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    )
    while True:
        segments = _split_into_segments(index_names, max_edits, shifted=False)
        probes = _split_into_segments(probe_names, max_edits, shifted=True)
        segment_counts = (
            segments.where(F.length("rest") > max_edits).groupBy("signature").count()
        )
        hot_segments = work_folder.store(
            segment_counts.where(F.col("count") > hot_threshold).select("signature")
        )
        if hot_segments.isEmpty():
            yield probes.join(_prepare_right_side(segments), "signature")
            return
        hot_keys = find_hot_keys(probes, "signature")
        non_hot_segments = salted_join(
            segments, hot_segments, "signature", "left_anti", hot_keys
        )
        yield salted_join(
            probes,
            _prepare_right_side(non_hot_segments),
            "signature",
            "inner",
            hot_keys,
        )
        index_names = work_folder.store(
            salted_join(segments, hot_segments, "signature", "left_semi", hot_keys)
        )
        probe_names = work_folder.store(
            salted_join(probes, hot_segments, "signature", "left_semi", hot_keys)
        )


def _split_into_segments(names: DataFrame, max_edits: int, shifted: bool) -> DataFrame:
    """Return one row per segment of `rest`, removing it from `rest` and hashing it into `signature`.

    Segment boundaries are those of a candidate match that is `longer_by` characters shorter. With
    `shifted`, each segment is also extracted at the offsets that edits could have moved it to. Few
    offsets are needed, because at least one unedited segment has no more edits than segments on
    either side of it.
    """
    segment_shifts = [
        F.struct(F.lit(index).alias("piece"), F.lit(offset).alias("shift"))
        for index in range(max_edits + 1)
        for offset in (range(-index, index + 1) if shifted else [0])
    ]
    segment_index = F.col("piece")
    shift = F.col("shift")
    length_diff = F.col("longer_by")
    length = F.length("rest") - length_diff
    start, end = (
        (length * bound / (max_edits + 1)).cast("int")
        for bound in (segment_index, segment_index + 1)
    )
    position, size = start + shift + 1, end - start
    signature = F.xxhash64(
        "signature", length, segment_index, F.substring("rest", position, size)
    )
    return (
        names.select("*", F.inline(F.array(*segment_shifts)))
        .where(
            (F.abs(length_diff - shift) <= max_edits - segment_index)
            & (length >= 0)
            & (position >= 1)
        )
        .withColumns(
            {
                "signature": signature,
                "rest": F.overlay("rest", F.lit(""), position, size),
            }
        )
        .drop("piece", "shift")
    )


def _prepare_right_side(segments: DataFrame) -> DataFrame:
    right_df = segments.select("signature", "block", "name", "rest")
    # Force a sort-merge join: Spark's size estimate ignores the explode and would pick a broadcast.
    return right_df.toDF("signature", "other_block", "other", "other_rest").hint(
        "merge"
    )


def _filter_by_edit_distance(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Keep pairs within `max_edits`, in one direction only: the longer or later-sorting name first.

    The remainders are compared first, because they are short and eliminate most candidates.
    """
    name = F.col("name")
    other_name = F.col("other")
    length_diff = F.col("longer_by")
    is_ordered = (length_diff > 0) | (name > other_name)
    return (
        candidates.where((F.col("block") == F.col("other_block")) & is_ordered)
        .where(F.levenshtein("rest", "other_rest", max_edits) >= 0)
        .where(F.length(name) - F.length(other_name) == length_diff)
        .select(
            "block",
            name,
            other_name,
            F.levenshtein(name, other_name, max_edits).alias("distance"),
        )
        .where(F.col("distance") >= 0)
    )


def _expand_to_record_pairs(
    name_pairs: DataFrame,
    records: DataFrame,
    name_counts: DataFrame,
    work_folder: WorkFolder,
) -> DataFrame:
    """Expand name pairs into the corresponding record pairs.

    Each name's records are hashed into buckets, whose number depends on the exact record count.
    Each pair of buckets forms a tile with a bounded number of record pairs, and the tiles are
    repartitioned across all tasks before they are exploded.
    """
    left_keys = ["block", "name"]
    right_keys = ["block", "other"]
    hot_names = work_folder.store(
        name_counts.where(F.col("count") > _RECORDS_PER_BUCKET).select(
            *left_keys, F.ceil(F.col("count") / _RECORDS_PER_BUCKET).alias("buckets")
        )
    )
    bucket_count = F.coalesce("buckets", F.lit(1))
    buckets = work_folder.store(
        salted_join(records, hot_names, left_keys, "left")
        .groupBy(*left_keys, F.pmod(F.xxhash64("id"), bucket_count).alias("bucket"))
        .agg(F.collect_list("id").alias("ids"))
    )

    def join_buckets(
        pairs: DataFrame, join_keys: list[str], bucket_col: str, ids_col: str
    ) -> DataFrame:
        return (
            pairs.join(hot_names.toDF(*join_keys, "buckets"), join_keys, "left")
            .withColumn(bucket_col, F.explode(F.sequence(F.lit(0), bucket_count - 1)))
            .drop("buckets")
            .join(
                buckets.toDF(*join_keys, bucket_col, ids_col), [*join_keys, bucket_col]
            )
        )

    tiles = join_buckets(
        join_buckets(name_pairs, left_keys, "row", "ids"),
        right_keys,
        "column",
        "other_ids",
    )
    # Set the partition count explicitly, or AQE would coalesce based on the small pre-explode size.
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiles.repartition(num_partitions, *left_keys, "other", "row", "column")
        .withColumn("first_id", F.explode("ids"))
        .withColumn("id", F.explode("other_ids"))
        .where((F.col("distance") > 0) | (F.col("first_id") < F.col("id")))
        .select(
            F.least("first_id", "id").alias("id_a"),
            F.greatest("first_id", "id").alias("id_b"),
            "block",
            "distance",
        )
    )
