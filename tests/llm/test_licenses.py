"""Tests for license detection, including comparison with a brute-force search."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from siftline.llm.license_templates import TEMPLATES, LicenseTemplate
from siftline.llm.licenses import scan_licenses
from siftline.llm.queries import detect_document_licenses
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def brute_force_license_matches(text, templates, min_dice):
    lines = [line.split() for line in text.split("\n")]
    candidates = []
    for start, end in combinations(range(len(lines) + 1), 2):
        span_bigrams = Counter(pairwise(sum(lines[start:end], [])))
        for template_index, template in enumerate(templates):
            template_bigrams = Counter(pairwise(template.text.split()))
            overlap = (span_bigrams & template_bigrams).total()
            total = span_bigrams.total() + template_bigrams.total()
            if 2 * overlap / total >= min_dice:
                candidates.append(
                    (
                        total - 3 * overlap,
                        start,
                        end,
                        template_index,
                        2 * overlap / total,
                    )
                )
    matched_lines, matches = set(), []
    for _, start, end, template_index, dice in sorted(candidates):
        if matched_lines.isdisjoint(range(start, end)):
            matched_lines.update(range(start, end))
            matches.append((templates[template_index].license, dice))
    return matches


def test_size_bounds_do_not_drop_matches(spark):
    rng = random.Random(3)

    def generate_line(max_words):
        return " ".join(rng.choices("abcd", k=rng.randint(2, max_words)))

    templates = [LicenseTemplate(str(i), generate_line(14)) for i in range(12)]
    texts = [
        "\n".join(generate_line(6) for _ in range(rng.randint(1, 8)))
        for _ in range(200)
    ]
    rows = scan_licenses(
        create_df(spark, enumerate(texts)), templates, min_dice=0.6
    ).collect()
    assert sum(bool(row.license) for row in rows) > 100
    for row in rows:
        assert [
            match[:2] for match in row.license_matches
        ] == brute_force_license_matches(row.text, templates, 0.6)


def test_detects_each_template_embedded_in_text(spark):
    rows = [
        (n, f"{random_text(n)} é.\n{t.text}\n{random_text(-n)}")
        for n, t in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(create_df(spark, rows)).collect():
        (match,) = row.license_matches
        assert (row.license, row.dice) == (TEMPLATES[row.doc_id].license, 1.0)
        assert row.text[match.start : match.stop] == TEMPLATES[row.doc_id].text.rstrip(
            "./"
        )


def test_tolerates_comment_markers_case_spelling_and_small_edits(spark):
    mit_text = max((t.text for t in TEMPLATES if t.license == "MIT"), key=len)
    edited_text = (
        "// "
        + mit_text.replace("\n", "\r\n// ").replace("free of charge", "gratis").lower()
    )
    texts = [
        edited_text,
        "Hello. RELEASED under the “MIT” Licence! Bye.",
        "Released under pressure.",
    ]
    rows = sorted(scan_licenses(create_df(spark, enumerate(texts))).collect())
    assert [row.license for row in rows] == ["MIT", "MIT", None]
    assert 0.95 < rows[0].dice < 1


def test_detects_document_notices_without_false_positives(spark, medium_dir):
    texts_by_id = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    rows = detect_document_licenses(spark, medium_dir).collect()
    assert len(rows) == len(texts_by_id) and any(row.license for row in rows)
    for row in rows:
        text, detected = texts_by_id[row.doc_id], {
            match.license for match in row.license_matches
        }
        assert {
            NOTICES[line] for line in text.split("\n") if line in NOTICES
        } <= detected
        assert not detected or re.search("(?i)licen[sc]e|rights", text)


def test_detects_no_license_in_edge_case_rows_or_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, edge_case_documents()), "License", "license_matches"
    )
    rows = (
        scan_licenses(docs_df)
        .select("license", "dice", "license_matches", "row")
        .collect()
    )
    assert rows == [(None, None, [], "mine")] * len(edge_case_documents())
    assert scan_licenses(create_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(docs_df, [LicenseTemplate("X", "word")])
