"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. All stages except the last preserve the input columns, regardless of name.
Every stage processes texts of any length without truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.llm.boilerplate import remove_boilerplate
from siftline.llm.decontamination import drop_contaminated
from siftline.llm.near_duplicates import drop_near_duplicates
from siftline.llm.packing import pack_documents
from siftline.llm.queries import BENCHMARK, DOCUMENTS, LABELS, get_training_encoder
from siftline.llm.quality_rules import drop_low_quality, learn_quality_rules
from siftline.llm.text_statistics import WORD_PATTERN
from siftline.queries import tables
from siftline.storage import WorkFolder, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from `labels`.

    Null and empty texts are dropped. Rows with null or duplicate ids are evaluated individually
    by their text.
    """
    return drop_low_quality(
        docs, learn_quality_rules(docs, tables.read(spark, sf_dir, LABELS))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, except from the first document that contains them.

    Modified documents get an updated `n_chars` and are dropped if no words remain. All other
    documents pass through unchanged, including null texts, empty texts and duplicate rows.
    """
    wrapped_df = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    is_unchanged = F.size("removed_lines") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
        row = row.withField("n_chars", length)
    cleaned_df = remove_boilerplate(wrapped_df).where(
        is_unchanged | F.col("text").rlike(WORD_PATTERN)
    )
    return cleaned_df.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked at 80% similarity of their five-word shingles. Null ids sort last,
    duplicate rows are kept once, and texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram, or an entire short item, with `benchmark`.

    Null and empty texts are kept. Rows with null or duplicate ids are evaluated individually
    by their text.
    """
    return drop_contaminated(docs, tables.read(spark, sf_dir, BENCHMARK))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments with their token ids.

    Every row is packed, even with a null or duplicate id. Null text is treated as empty.
    """
    return pack_documents(docs, get_training_encoder(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet for the next stage to read."""
    docs = tables.read(spark, sf_dir, DOCUMENTS)
    *filter_stages, (_, final_stage) = STAGES
    with WorkFolder(spark) as work_dir:
        for _, stage in filter_stages:
            docs = work_dir.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
