"""Text statistics computed with built-in Spark functions, without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftline.llm.corpus import let, index_range

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_UPPERCASE_RUN_PATTERN = "[A-Z]{2,}"
_WINDOW_WORDS = 3
_POSITION_BITS = 32

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capital_runs",
)


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of counts computed over the full text, which must not be null.

    - `n_words`: words delimited by ASCII whitespace; `word_chars`: their total code points.
    - `n_symbols`: characters in `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by any word trigram that occurs more than once.
    - `n_capital_runs`: runs of two or more uppercase ASCII letters.
    """
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_statistics(words: Column) -> Column:
        counts = [
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_repeated_words(words),
            F.regexp_count(text, F.lit(_UPPERCASE_RUN_PATTERN)),
        ]
        return F.struct(
            *[n.cast("long").alias(name) for n, name in zip(counts, STATISTICS)]
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_statistics)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Finds candidates by truncated hash, then verifies by text."""

    def ngram_at(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(_WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**_POSITION_BITS - 1)
        return F.struct(
            F.concat_ws(" ", *ngram_at(pos)).alias("wording"), pos.alias("place")
        )

    packed_ngrams = F.transform(
        index_range(F.size(words) - _WINDOW_WORDS + 1),
        lambda pos: F.shiftleft(F.xxhash64(*ngram_at(pos)), _POSITION_BITS) + pos,
    )
    candidates = _filter_to_duplicate_keys(
        packed_ngrams, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    duplicates = _filter_to_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["wording"]
    )
    covered_positions = F.transform(
        duplicates["place"], lambda pos: F.sequence(pos, pos + _WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_to_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return entries whose key occurs more than once. Sorting the entries must order them by key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            ),
        )

    return let(F.sort_array(entries), keep_adjacent_duplicates)
