"""Queries that apply the corpus operators to full tables, as functions of `(spark, data_dir)`.

`data_dir` contains `documents`, `labels`, `benchmark` and `pages`. Results use digests in place of
texts and token ids. Where a query has a DuckDB equivalent, the SQL is defined next to it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.llm.boilerplate import MIN_SITES, remove_boilerplate
from siftline.llm.corpus import ROW_KEY, text_or_empty
from siftline.llm.decontamination import find_contamination
from siftline.llm.licenses import scan_licenses
from siftline.llm.minhash import SimilarityConfig
from siftline.llm.near_duplicates import find_near_duplicates
from siftline.llm.packing import pack_documents
from siftline.llm.quality_classifier import train_quality_classifier
from siftline.llm.quality_rules import apply_quality_rules, learn_quality_rules
from siftline.llm.sharding import build_shard_tree, document_size, write_shards
from siftline.llm.token_store import write_tokens
from siftline.llm.tokenizing import DocumentEncoder
from siftline.llm.warc_reader import read_archives
from siftline.llm.warc_writer import write_archives
from siftline.queries import tables
from siftline.storage import new_temp_path

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"
PAGES = "pages"

_MIN_QUALITY_SCORE = 0.3


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to eight shards balanced by byte size and return each document's location.

    The tree splits by length and language. Both derive from the text, so duplicates share a shard.
    """
    docs = tables.read(spark, data_dir, DOCUMENTS)
    tree = build_shard_tree(docs, ["n_chars", "lang"], shards=8)
    return write_shards(docs, tree, new_temp_path(spark, "shards")).select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, using positive labels outside a 20% id holdout as the trusted set."""
    docs = tables.read(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    trusted = tables.read(spark, data_dir, LABELS).where(
        (F.col("quality") == 1) & ~_is_held_out()
    )
    scored_docs = train_quality_classifier(docs, trusted).score(docs)
    return scored_docs.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= _MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def get_training_encoder(spark: SparkSession) -> DocumentEncoder:
    """Load the encoder (tokenizer and end token id) used to pack training sequences."""
    return DocumentEncoder.load(spark, "word_bpe_49k.json", end_id=1)


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each piece."""
    pieces = pack_documents(
        tables.read(spark, data_dir, DOCUMENTS), get_training_encoder(spark)
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def detect_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all passages that grant a licence."""
    scanned_docs = scan_licenses(tables.read(spark, data_dir, DOCUMENTS))
    return scanned_docs.select("doc_id", "license", "dice", "license_matches")


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    docs = tables.read(spark, data_dir, DOCUMENTS)
    rules = learn_quality_rules(docs, tables.read(spark, data_dir, LABELS))
    return apply_quality_rules(docs, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def find_near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at an 80% word bigram similarity threshold."""
    docs = tables.read(spark, data_dir, DOCUMENTS)
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=2)).drop(ROW_KEY)


def write_and_summarize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token shards, then read them back and summarize them."""
    encoder = DocumentEncoder.load(spark, "byte_bpe_50k.json", end_id=2)
    docs = tables.read(spark, data_dir, DOCUMENTS)
    stored_docs = write_tokens(
        docs, new_temp_path(spark, "tokens"), encoder
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def get_texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from all but the first document containing them."""
    return remove_boilerplate(tables.read(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "text",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
    )


TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
    WITH lines AS (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)),
    judged AS (
        SELECT *, content <> '' AND count(DISTINCT source) OVER alike >= {MIN_SITES}
            AND doc_id > min(doc_id) OVER alike AS removed
        FROM (SELECT *, trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) AS content
              FROM lines)
        WINDOW alike AS (PARTITION BY content))
    SELECT doc_id,
        CASE WHEN count(line) > 0 THEN
            coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') END AS text,
        count(line) AS n_lines, count(*) FILTER (removed) AS n_removed
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def measure_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    docs = tables.read(spark, data_dir, DOCUMENTS)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, tables.read(spark, data_dir, BENCHMARK)).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
    windows AS (
        SELECT item_id, width, unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS wording
        FROM items WHERE width > 0),
    runs AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM docs)),
    hits AS (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
        FROM (SELECT *, array_to_string(run[1:width], ' ') AS wording
              FROM runs, (SELECT DISTINCT width FROM windows))
        JOIN windows USING (width, wording)),
    found AS (
        SELECT doc_id, count(DISTINCT hit) AS hit_words, count(DISTINCT item_id) AS hit_items,
            string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
        FROM hits GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
        coalesce(hit_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
        n_hit > 0 AS contaminated
    FROM docs LEFT JOIN found USING (doc_id)"""


def archive_and_summarize_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, then read the records back and summarize them."""
    archive_dir = new_temp_path(spark, "archives")
    write_archives(tables.read(spark, data_dir, PAGES), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
