"""Tests for tokenization, Hilbert-curve sequence packing and the grammar-compressed token store."""

import itertools
import os
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from siftline.llm import tokenizing
from siftline.llm.grammar import compress
from siftline.llm.hilbert import compute_hilbert_keys
from siftline.llm.packing import assemble_sequences, pack_documents
from siftline.llm.queries import pack_training_sequences, write_and_summarize_tokens
from siftline.llm.token_store import write_tokens
from siftline.llm.tokenizing import DocumentEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    random_words,
    edge_case_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t.,!#'sS1aé\u0301\u00a0\u0085\u2003\u3000\x1c”😀",
    "'ll",
    "<|endoftext|>",
    "word",
]


@cache
def load_tokenizer(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(name, text, end_id):
    return [
        *load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_cached_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 5000)
    encoder = DocumentEncoder.load(spark, name, end_id=7)
    fragment_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            fragment_strategy | st.text() | st.sampled_from(EDGE_CASE_TEXTS[1:]),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            reference_token_ids(name, text, 7) for text in texts
        ]

    assert_matches_reference()


def test_other_tokenizers_fall_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_str(load_tokenizer(BYTES).to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "other.json"))
    encoder = DocumentEncoder.load(
        spark, "other.json", end_id=70_000, folder=str(tmp_path)
    )
    assert encode_texts(encoder, ["one, two."]) == [
        [*tokenizer.encode("one, two.").ids, 70_000]
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_packed_chunks_cover_each_token_once_without_gaps(spark, small_dir):
    texts = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = {doc_id: reference_token_ids(WORDS, text, 1) for doc_id, text in texts}
    position, packed_counts = 0, Counter()
    for chunk in (
        pack_training_sequences(spark, small_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        ids = expected[chunk.doc_id]
        assert divmod(position, 2048) == (chunk.sequence_id, chunk.offset)
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids_to_bytes(ids[chunk.start :][: chunk.length])
        )
        assert 0 < chunk.length <= 2048 - chunk.offset
        position += chunk.length
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}


def test_packing_round_trips_edge_case_documents(spark):
    rows, end_id = edge_case_documents(), 60_000
    docs_df = with_conflicting_columns(create_df(spark, rows), "ids", "first")
    chunks_df = pack_documents(
        docs_df, DocumentEncoder.load(spark, WORDS, end_id), sequence_length=100
    )
    sequences = sorted(
        assemble_sequences(chunks_df, pad_id=0, sequence_length=100).collect()
    )
    assert all(
        len(row.ids) == 400 or row.n_tokens.bit_count() == 1 for row in sequences
    )
    ids = np.frombuffer(
        b"".join(row.ids[: 4 * row.n_tokens] for row in sequences), "<u4"
    )
    documents = np.split(ids, np.flatnonzero(ids == end_id)[:-1] + 1)
    expected = sorted(reference_token_ids(WORDS, text, end_id) for _, text in rows)
    assert sorted(document.tolist() for document in documents) == expected


def test_large_document_is_not_copied_per_chunk(spark):
    docs_df = create_df(spark, [(1, "word " * 999_999)])
    chunks_df = pack_documents(
        docs_df, DocumentEncoder.load(spark, WORDS, 1), sequence_length=20
    )
    assert chunks_df.selectExpr("count(*)", "sum(length(ids))").first() == (
        50_000,
        4_000_000,
    )


def test_packing_groups_documents_by_topic(spark):
    rng = np.random.default_rng(1)
    topics = [random_words(topic, 12) for topic in range(5)]
    docs_df = create_df(
        spark, [(i, " ".join(rng.choice(topics[i % 5], 300))) for i in range(200)]
    )
    chunks_df = pack_documents(docs_df, DocumentEncoder.load(spark, WORDS, 1)).where(
        "start = 0"
    )
    topic_order = [
        row.doc_id % 5 for row in chunks_df.orderBy("sequence_id", "offset").collect()
    ]
    assert np.count_nonzero(np.diff(topic_order)) < 30


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=6), max_size=20),
    st.data(),
)
def test_grammar_extracts_arbitrary_token_ranges(phrases, data):
    ids = np.array([id_ for phrase in phrases for id_ in phrase * 7], "<u4")
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    grammar = compress(ids)
    assert grammar.extract(0, len(ids)).tolist() == ids.tolist()
    assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("different", [1, 300, 70_000])
def test_repeated_tokens_compress_to_nested_rules(different):
    ids = np.r_[
        np.arange(different), np.tile(np.arange(min(different, 300)), 2000)
    ].astype("<u4")
    grammar = compress(ids)
    assert (
        len(grammar.symbols) < different + len(ids) / 20 and grammar.lengths.max() > 32
    )
    assert (grammar.extract(0, len(ids)) == ids).all()


def test_token_store_round_trips_documents_table(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    ):
        ids = reference_token_ids(BYTES, text, 2)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids_to_bytes(ids))))
        start += len(ids)
    assert sorted(write_and_summarize_tokens(spark, small_dir).collect()) == expected


def test_token_store_reads_edge_case_rows_and_ranges_across_shards(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = edge_case_documents() + [(i - 20, random_text(i % 7)) for i in range(60)]
    encoder = DocumentEncoder.load(spark, BYTES, 2)
    store_dir = str(tmp_path / "100% tokens")
    docs_df = with_conflicting_columns(create_df(spark, rows), "origin")
    store = write_tokens(docs_df, store_dir, encoder, shard_tokens=2000)
    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    assert store.index().count() > 8
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *sorted_doc_ids]
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == Counter(
        (doc_id, ids_to_bytes(reference_token_ids(BYTES, text, 2)))
        for doc_id, text in rows
    )
    token_bytes = b"".join(row.ids for row in stored_rows)
    assert all(token_bytes[4 * row.start :].startswith(row.ids) for row in stored_rows)
    chunks = sorted(store.between(777, 9001).collect())
    assert b"".join(chunk.ids for chunk in chunks) == token_bytes[4 * 777 : 4 * 9001]
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, store_dir, encoder)


def test_empty_input_produces_no_chunks_and_empty_store(spark, tmp_path):
    docs_df = create_df(spark, [])
    encoder = DocumentEncoder.load(spark, BYTES, 2)
    assert pack_documents(docs_df, encoder).collect() == []
    assert write_tokens(docs_df, str(tmp_path), encoder).documents().collect() == []
