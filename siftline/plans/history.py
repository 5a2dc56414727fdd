"""Maintain an SCD Type 2 history: every version of each published row, with its validity period."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.functions.columns import quoted_cols, quoted_col, get_column_type
from siftline.operators.corrections import (
    VOID,
    CorrectionLayout,
    is_usable,
    screen_corrections,
)
from siftline.operators.ordering import with_row_number
from siftline.operators.skew import find_hot_keys, salted_join
from siftline.plans.corrections import quarantine_path
from siftline.plans.job import Job
from siftline.sinks.reports import write_error_report
from siftline.sinks.rewrites import resume_interrupted_rewrite, replace_rows_by_key
from siftline.sinks.tables import Increment, write_table
from siftline.sources.files import FileTable
from siftline.storage import WorkFolder

ORIGINAL = "original"


@dataclass(frozen=True)
class History:
    """A history `table` of the rows that `job` published and all their usable corrections.

    Each row has the published columns, `version_no` (0 for an original, then from 1 in order of
    precedence), the correction's kind and ID, `valid_from`, `valid_to` and `is_current`. A void is
    a tombstone that keeps only its key and is never current. The current rows match the result of
    `merge_into`.
    """

    table: FileTable
    layout: CorrectionLayout
    job: Job

    @classmethod
    def start(
        cls,
        published_df: DataFrame,
        feed_df: DataFrame,
        layout: CorrectionLayout,
        job: Job,
        path: str,
    ) -> "History":
        """Overwrite `path` with the published rows. Only the schema of `feed_df` is used."""
        null_id, null_timestamp = (
            F.lit(None).cast(get_column_type(feed_df, name))
            for name in (layout.correction_id, layout.submitted_at)
        )
        originals_df = published_df.withColumns(
            {
                "version_no": F.lit(0),
                layout.kind: F.lit(ORIGINAL),
                layout.correction_id: null_id,
                "valid_from": null_timestamp,
                "valid_to": null_timestamp,
                "is_current": F.lit(True),
            }
        )
        return cls(
            write_table(originals_df, path, job.output_format, job.partition_by),
            layout,
            job,
        )

    def add(self, corrections_df: DataFrame, load_no: int) -> FileTable:
        """Merge a load of corrections into the history and return that load's quarantine table.

        Only the keys in the load are renumbered and rewritten. Loads may arrive in any order, and
        rerunning one is idempotent, even after an interruption.
        """
        spark = corrections_df.sparkSession
        layout = self.layout
        resume_interrupted_rewrite(spark, self.table)
        screened_df = screen_corrections(corrections_df, layout, self.job.roles)
        with WorkFolder(spark) as staging:
            incoming_df = staging.store(
                self._as_versions(screened_df.where(is_usable()))
            )
            keys_df = staging.store(
                incoming_df.select(quoted_col(layout.key)).distinct()
            )

            def merge_versions(existing_df: DataFrame) -> DataFrame:
                prior_changes_df = existing_df.where(~layout.is_kind(ORIGINAL)).select(
                    *quoted_cols(incoming_df.columns)
                )
                changes_df = staging.store(
                    prior_changes_df.union(incoming_df).dropDuplicates(
                        [layout.correction_id]
                    )
                )
                return self._in_sequence(
                    existing_df.where(layout.is_kind(ORIGINAL)), changes_df
                )

            replace_rows_by_key(self.table, layout.key, keys_df, merge_versions)
        quarantine_dir = Increment("load_no", load_no).folder_in(
            quarantine_path(self.job)
        )
        return write_error_report(
            screened_df.where(~is_usable()).distinct(), quarantine_dir
        )

    def _as_versions(self, usable_df: DataFrame) -> DataFrame:
        layout = self.layout
        value_cols = [
            F.when(
                F.lit(name == layout.key) | ~layout.is_kind(VOID), quoted_col(name)
            ).alias(name)
            for name in layout.corrected_rows(usable_df).columns
        ]
        valid_from = quoted_col(layout.submitted_at).alias("valid_from")
        metadata = F.struct(
            *quoted_cols([layout.kind, layout.correction_id]), valid_from
        ).alias("_change")
        cleansed_df = self.job.cleanse(usable_df.select(*value_cols, metadata))
        return cleansed_df.select("*", "_change.*").drop("_change")

    def _in_sequence(self, originals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Assign version numbers and validity periods, using one range sort to handle key skew."""
        key, row_number = self.layout.key, F.col("_place")
        sort_cols = quoted_cols([key, "valid_from", self.layout.correction_id])
        numbered_df = with_row_number(changes_df, sort_cols, "_place")
        first_changes_df = numbered_df.groupBy(quoted_col(key)).agg(
            F.min(F.struct(row_number, "valid_from")).alias("_first")
        )
        next_changes_df = numbered_df.select(
            quoted_col(key),
            (row_number - 1).alias("_place"),
            F.col("valid_from").alias("valid_to"),
            F.lit(False).alias("is_current"),
        )
        end_dated_df = numbered_df.join(next_changes_df, [key, "_place"], "left")
        versioned_df = salted_join(
            end_dated_df,
            first_changes_df,
            key,
            hot_keys=find_hot_keys(numbered_df, key),
        )
        versioned_df = versioned_df.withColumns(
            {
                "version_no": (row_number - F.col("_first._place") + 1).cast("int"),
                "is_current": F.coalesce("is_current", ~self.layout.is_kind(VOID)),
            }
        )
        superseded_df = salted_join(originals_df, first_changes_df, key).withColumns(
            {"valid_to": F.col("_first.valid_from"), "is_current": F.lit(False)}
        )
        return superseded_df.unionByName(versioned_df.drop("_place")).drop("_first")
