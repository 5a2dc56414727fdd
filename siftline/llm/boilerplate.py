"""Remove boilerplate lines shared across many sites, such as cookie notices and footers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.frames import eager_shuffle_cleanup
from siftline.functions.columns import quoted_col
from siftline.llm.corpus import ROW_KEY, join_on_row_key, row_key, remove_at_indices
from siftline.operators.skew import HotKeys, find_hot_keys, salted_join
from siftline.storage import WorkFolder, materialize

MIN_SITES = 5
SKETCH_BITS = 12
_STANDARD_ERRORS = 6
_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def remove_boilerplate(
    docs: DataFrame,
    site_col: str | Column = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = True,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines from `text` that appear on at least `min_sites` distinct sites.

    Lines are split on line feeds and trimmed of whitespace for comparison. Repeats within a site
    count once. With `keep_first`, the document with the smallest id keeps the line, which
    preserves one copy of an article mirrored on many sites. Adds `n_lines`, the original line
    count, and `removed_lines`, the zero-based indices of the removed lines.

    Blank lines are always kept. Null text stays null and has zero lines, and text that is all
    boilerplate becomes empty. Null sites are not counted, but their documents are still cleaned.
    Null ids sort last, and duplicate rows get the same result. Texts are never truncated, and
    empty input produces no rows. Uses only built-in Spark functions.
    """
    spark = docs.sparkSession
    with WorkFolder(spark) as work_dir, eager_shuffle_cleanup(spark):
        lines_df = work_dir.store(extract_line_occurrences(docs, site_col))
        hot_lines = find_hot_keys(lines_df, "line")
        boilerplate_df = work_dir.store(
            find_boilerplate_lines(lines_df, min_sites, sketch_bits, hot_lines)
        )
        matches_df = salted_join(
            lines_df.drop("site"), boilerplate_df, "line", hot_keys=hot_lines
        )
        if keep_first:
            matches_df = matches_df.where(F.col(ROW_KEY)["id"] != F.col("first_id"))
        removals_df = materialize(
            matches_df.groupBy(ROW_KEY).agg(
                F.sort_array(F.collect_set("place")).alias("removed_lines")
            )
        )
    removed_indices = F.col("removed_lines")
    cleaned_text = F.array_join(
        remove_at_indices(_split_lines(), removed_indices), "\n"
    )
    return join_on_row_key(docs, removals_df).withColumns(
        {
            "text": F.when(removed_indices.isNull(), F.col("text")).otherwise(
                cleaned_text
            ),
            "n_lines": F.coalesce(F.array_size(_split_lines()), F.lit(0)).cast("long"),
            "removed_lines": F.coalesce(removed_indices, F.array()),
        }
    )


def extract_line_occurrences(docs: DataFrame, site_col: str | Column) -> DataFrame:
    """Return one row per non-blank line: `row_key`, index (`place`), `line` and `site` hashes."""
    site_col = quoted_col(site_col) if isinstance(site_col, str) else site_col
    trimmed_line = F.btrim("line", F.lit(_WHITESPACE_CHARS))
    return (
        docs.select(
            row_key().alias(ROW_KEY),
            F.when(site_col.isNotNull(), F.xxhash64(site_col)).alias("site"),
            "text",
        )
        .select(ROW_KEY, "site", F.posexplode(_split_lines()).alias("place", "line"))
        .where(trimmed_line != "")
        .withColumn("line", F.xxhash64(trimmed_line))
    )


def find_boilerplate_lines(
    lines_df: DataFrame,
    min_sites: int,
    sketch_bits: int,
    hot_lines: HotKeys | None = None,
) -> DataFrame:
    """Return each `line` on at least `min_sites` sites, with its smallest doc id as `first_id`.

    Distinct sites per line are estimated by merging per-task HyperLogLog sketches, so a line on a
    million sites needs only a few kilobytes. Estimates far from the threshold are used as is.
    Lines within six standard errors of it get an exact distinct count, which is cheap because
    they appear on only about `min_sites` sites.
    """
    margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    approx_site_count = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    candidates_df = materialize(
        lines_df.groupBy("line")
        .agg(
            approx_site_count.alias("sites"),
            F.min(F.col(ROW_KEY)["id"]).alias("first_id"),
        )
        .where(F.col("sites") > min_sites - margin)
    )
    is_above_margin = F.col("sites") >= min_sites + margin
    borderline_df = candidates_df.where(~is_above_margin).drop("sites")
    verified_df = (
        salted_join(
            lines_df.select("line", "site"), borderline_df, "line", hot_keys=hot_lines
        )
        .groupBy("line", "first_id")
        .agg(F.count_distinct("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return candidates_df.where(is_above_margin).unionByName(verified_df).drop("sites")


def _split_lines() -> Column:
    return F.split("text", "\n")
