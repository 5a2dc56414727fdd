"""Detect and remove benchmark contamination in training documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    index_range,
    row_key,
    text_or_empty,
    remove_at_indices,
)
from siftline.storage import materialize, snapshot

WINDOW_WORDS = 10
BROADCAST_BYTES = 64 << 20

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed
# individually so that Java's regex engine uses a lookup table instead of a chain of range checks.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_FIRST_WORD_BUCKETS = 1 << 16
_ENTRY_BYTES = 64


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Annotate documents with their overlap with a benchmark table of `item_id` and `text`.

    Texts are compared word by word, ignoring ASCII case and punctuation. By default a window is a
    10-gram of a benchmark item, or the whole item if it is shorter. `options` are passed to
    `find_window_matches`. Adds the columns `n_words`, `hit_words` (sorted zero-based positions of
    all words in a matched window) and `item_ids` (sorted ids of the items with a matched window).

    Null or empty text in either table has no words. Items with a null id still match but are
    omitted from `item_ids`, and duplicate items are listed once. Each row is matched on its own
    full text, even if its document id is null or duplicated. An empty benchmark matches nothing,
    and empty input returns no rows. Uses only built-in Spark functions.
    """
    with_counts = docs.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    )
    return join_on_row_key(
        with_counts, find_window_matches(docs, benchmark, **options)
    ).withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag, leaving the columns unchanged."""
    return join_on_row_key(
        docs,
        find_window_matches(docs, benchmark, **options).select(ROW_KEY),
        "left_anti",
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the result of `find_contamination` with contaminated spans removed from `text`.

    Each matched word is removed along with its trailing separators. All other text is preserved.
    """
    prefix = F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    tokens = F.regexp_extract_all("text", F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0)
    clean_text = F.concat(
        prefix, F.array_join(remove_at_indices(tokens, F.col("hit_words")), "")
    )
    return find_contamination(docs, benchmark, **options).withColumn(
        "text", F.when(F.size("hit_words") > 0, clean_text).otherwise(F.col("text"))
    )


def find_window_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the `row_key`, `hit_words` and `item_ids` of each contaminated document.

    Benchmark windows are broadcast and joined on their hash during the document scan. Each hash
    match is verified against the actual words, so only true matches are shuffled. If the windows
    exceed `broadcast_bytes`, a shuffle join is used instead, with the same result.
    """
    with snapshot(_build_benchmark_windows(benchmark, window_words)) as windows:
        entry_bytes = F.octet_length("wording") + _ENTRY_BYTES * (1 + F.size("items"))
        can_broadcast = (
            windows.agg(F.sum(entry_bytes)).first()[0] or 0
        ) <= broadcast_bytes
        lookup = windows.select("hash", "wording", "items")
        doc_windows = _build_document_windows(
            docs, windows.select("opening", "width").distinct()
        )
        # A plain equality would become a second join key and be evaluated for every window.
        is_exact_match = F.array_contains(
            F.array("wording"), F.array_join("window", " ")
        )
        matches = doc_windows.join(
            F.broadcast(lookup) if can_broadcast else lookup, "hash"
        ).where(is_exact_match)
        spans = F.collect_set(
            F.sequence("place", F.col("place") + F.size("window") - 1)
        )
        return materialize(
            matches.groupBy(ROW_KEY).agg(
                _sorted_union(spans).alias("hit_words"),
                _sorted_union(F.collect_set("items")).alias("item_ids"),
            )
        )


def _tokenize_texts(texts: DataFrame, id_col: Column) -> DataFrame:
    """Select `id_col` and normalised `words` through a generator so each is evaluated only once."""
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words")
    return texts.select(F.inline(F.array(F.struct(id_col, words))))


def _first_word_bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), _FIRST_WORD_BUCKETS)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window's `hash`, `wording`, `width`, `opening` bucket and `items`."""
    n_words = F.size("words")
    starts = index_range(
        F.greatest(n_words - window_words + 1, F.least(n_words, F.lit(1)))
    )
    return (
        _tokenize_texts(benchmark, F.col("item_id"))
        .withColumn("place", F.explode(starts))
        .groupBy(F.slice("words", F.col("place") + 1, window_words).alias("window"))
        .agg(F.collect_set("item_id").alias("items"))
        .select(
            F.xxhash64("window").alias("hash"),
            F.array_join("window", " ").alias("wording"),
            F.size("window").alias("width"),
            _first_word_bucket(F.col("window")[0]).alias("opening"),
            "items",
        )
    )


def _build_document_windows(docs: DataFrame, bucket_widths: DataFrame) -> DataFrame:
    """Build a `window` and `hash` at each word position, for each width in that word's bucket.

    `bucket_widths` has at most one row per bucket and width, regardless of the benchmark's size.
    """
    return (
        _tokenize_texts(docs, row_key().alias(ROW_KEY))
        .withColumn("place", F.explode(index_range(F.size("words"))))
        .withColumn("opening", _first_word_bucket(F.col("words")[F.col("place")]))
        .join(F.broadcast(bucket_widths), "opening")
        .withColumn("window", F.slice("words", F.col("place") + 1, F.col("width")))
        .select(ROW_KEY, "place", "window", F.xxhash64("window").alias("hash"))
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))
