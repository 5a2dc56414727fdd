"""Jobs that merge submitted corrections and replay error reports against them."""

import posixpath
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.frames import run_concurrently
from siftline.functions.columns import quoted_cols, quoted_col, whole_row
from siftline.operators.corrections import (
    REPLACE,
    VOID,
    CorrectionLayout,
    is_usable,
    screen_corrections,
    winning_corrections,
)
from siftline.operators.skew import salted_join
from siftline.operators.validation import ERRORS_COLUMN
from siftline.plans.job import Job
from siftline.sinks.reports import write_error_report
from siftline.sinks.rewrites import replace_rows_by_key
from siftline.sinks.tables import write_table
from siftline.sources.files import FileTable
from siftline.storage import materialize, snapshot

RECOVERED = "recovered"
VOIDED = "voided"
STILL_INVALID = "still_invalid"
OPEN = "open"


def quarantine_path(job: Job) -> str:
    """Return the output path for corrections that cannot be applied to the job's table."""
    return job.report_path("unusable_corrections")


def apply_winning_corrections(
    table: FileTable, winners_df: DataFrame, layout: CorrectionLayout, job: Job
) -> None:
    """Apply the winning correction for each key to a published table."""
    replace_rows_by_key(
        table, layout.key, winners_df, job.cleanse(layout.replacements(winners_df))
    )


def merge_into(
    table: FileTable, corrections_df: DataFrame, layout: CorrectionLayout, job: Job
) -> FileTable:
    """Merge corrections into the partitioned table published by `job`, without reading its source.

    A void deletes all rows with its key. A replacement is validated and cleansed like the rest of
    the table, then upserted as the only row for its key. The merge is idempotent, even after an
    interruption. Precedence is resolved only within `corrections_df`, so pass the full history of
    the affected keys, or use the streaming merge, which tracks that history.

    Returns the quarantine table: the deduplicated unusable corrections and their rejection reasons.
    """
    screened_df = screen_corrections(corrections_df, layout, job.roles)

    def write_quarantine() -> FileTable:
        return write_error_report(
            screened_df.where(~is_usable()).distinct(), quarantine_path(job)
        )

    def merge() -> None:
        with snapshot(winning_corrections(screened_df, layout)) as winners_df:
            apply_winning_corrections(table, winners_df, layout, job)

    quarantine_table, _ = run_concurrently(
        corrections_df.sparkSession, [write_quarantine, merge]
    )
    return quarantine_table


def with_corrections(
    published_df: DataFrame,
    corrections_df: DataFrame,
    layout: CorrectionLayout,
    job: Job,
) -> DataFrame:
    """Return the rows that `merge_into` would produce, for writing as a separate table version."""
    screened_df = screen_corrections(corrections_df, layout, job.roles)
    winners_df = materialize(winning_corrections(screened_df, layout))
    unchanged_df = salted_join(
        published_df, winners_df.select(quoted_col(layout.key)), layout.key, "left_anti"
    )
    merged_df = unchanged_df.unionByName(job.cleanse(layout.replacements(winners_df)))
    return merged_df.select(*quoted_cols(published_df.columns))


@dataclass(frozen=True)
class ReplayResult:
    """The tables written by replaying an error report.

    Attributes:
        outcomes: One row per key in the report, with `rejected_rows`, `outcome` and `winner`
            (the full winning correction, or null).
        recovered: The winning replacements, cleansed.
        remaining: A new error report containing the rows of unresolved keys.
    """

    outcomes: FileTable
    recovered: FileTable
    remaining: FileTable


def replay_error_report(
    report_df: DataFrame,
    corrections_df: DataFrame,
    layout: CorrectionLayout,
    job: Job,
    folder: str,
) -> ReplayResult:
    """Match rejected rows to their corrections and write the results under `folder`.

    A key is `recovered` or `voided` if a usable correction wins, `still_invalid` if it has only
    replacements that also fail validation, and `open` otherwise.
    """
    spark = report_df.sparkSession
    build_path = partial(posixpath.join, folder)
    screened_df = screen_corrections(corrections_df, layout, job.roles)
    outcomes_table = write_table(
        _classify_outcomes(report_df, screened_df, layout), build_path("outcomes")
    )

    winners_df = (
        outcomes_table.read(spark).where(F.col("winner").isNotNull()).select("winner.*")
    )
    recovered_df = job.cleanse(layout.replacements(winners_df))
    unresolved_df = salted_join(
        report_df, winners_df.select(quoted_col(layout.key)), layout.key, "left_anti"
    )
    writes = [
        partial(
            write_table,
            recovered_df,
            build_path("recovered"),
            "parquet",
            job.partition_by,
        ),
        partial(
            write_error_report,
            unresolved_df.select(*quoted_cols(report_df.columns)),
            build_path("errors"),
        ),
    ]
    return ReplayResult(outcomes_table, *run_concurrently(spark, writes))


def _classify_outcomes(
    report_df: DataFrame, screened_df: DataFrame, layout: CorrectionLayout
) -> DataFrame:
    key = quoted_col(layout.key)
    # Usable corrections rank highest, so if the top one is unusable, the key has no winner.
    top_correction = F.max_by(
        whole_row(screened_df.columns), F.struct(is_usable(), *layout.precedence)
    )
    candidates_df = screened_df.where(layout.is_kind(VOID) | layout.is_kind(REPLACE))
    joined_df = (
        report_df.groupBy(key)
        .agg(F.count("*").alias("rejected_rows"))
        .join(
            candidates_df.groupBy(key).agg(top_correction.alias("best")),
            layout.key,
            "left",
        )
    )
    has_winner = F.col("best")[ERRORS_COLUMN] == ""
    outcome = (
        F.when(F.col("best").isNull(), OPEN)
        .when(~has_winner, STILL_INVALID)
        .when(F.col("best")[layout.kind] == VOID, VOIDED)
        .otherwise(RECOVERED)
    )
    return joined_df.select(
        key,
        "rejected_rows",
        outcome.alias("outcome"),
        F.when(has_winner, F.col("best")).alias("winner"),
    )
