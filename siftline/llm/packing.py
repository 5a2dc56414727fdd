"""Pack documents into training sequences so that similar documents share a context window."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.llm.buffers import to_binary_array, flatten, mix64
from siftline.llm.corpus import let
from siftline.llm.hilbert import compute_hilbert_keys
from siftline.llm.tokenizing import SLICE_BYTES, DocumentEncoder, encodable_text
from siftline.llm.workers import map_values
from siftline.operators.ordering import with_exclusive_prefix_sum
from siftline.storage import materialize

SEQUENCE_LENGTH = 2048
_HASH_BUCKETS = 256
_DIMENSIONS = 4
_BITS_PER_DIMENSION = 15


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    sequence_length: int = SEQUENCE_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Concatenate documents in Hilbert curve order and split them into sequences.

    Each document's hashed token counts are projected to four dimensions, and documents are
    range-sorted by the Hilbert key of that point. Every sequence except the last is full.

    Each output row is one piece of a document: `doc_id`, `curve_key`, `doc_tokens`, `start` within
    the document, `length`, `sequence_id`, `offset` within the sequence, and `ids` as little-endian
    unsigned 32-bit integers. Texts are tokenised once, and only keys and lengths are sorted.

    Every input row is treated as a document, including duplicates and rows with null ids. A null or
    empty text yields only the end token, and a long text spans as many sequences as needed. Ties on
    the key are broken by id. Other columns are ignored, and empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    spark = docs.sparkSession
    encoding = map_values(
        spark,
        encodable_text(),
        partial(_encode_with_hilbert_keys, encoder, seed),
        "struct<curve_key: long, doc_tokens: long, ids: binary>",
        SLICE_BYTES,
    )
    encoded_docs = materialize(
        docs.select(
            "doc_id", F.xxhash64("text").alias("digest"), encoding.alias("described")
        )
        .select("doc_id", "digest", "described.*")
        .withColumn("row", F.monotonically_increasing_id())
    )
    doc_offsets = with_exclusive_prefix_sum(
        encoded_docs.drop("ids"),
        ["curve_key", "doc_id", "digest", "row"],
        F.col("doc_tokens"),
        "first",
    )
    docs_with_offsets = encoded_docs.join(
        doc_offsets.select("row", "first").hint("shuffle_hash"), "row"
    )
    pieces = _split_at_sequence_boundaries(
        docs_with_offsets, sequence_length, encoder.id_type.itemsize
    )
    widened_ids = map_values(
        spark, F.col("ids"), partial(_widen_token_ids, encoder.id_type), "binary"
    )
    return pieces.withColumn("ids", widened_ids)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per `sequence_id` with its `doc_ids`, `n_tokens` and padded `ids`.

    A sequence is padded to `sequence_length` unless its unpadded length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = (
        pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        token_ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, token_ids)
        .otherwise(padded_ids)
        .alias("ids"),
    )


def _encode_with_hilbert_keys(
    encoder: DocumentEncoder, seed: int, texts: pa.Array
) -> pa.Array:
    token_ids, offsets = encoder.encode(texts)
    lengths = np.diff(offsets)
    token_to_bucket = (
        mix64(np.arange(encoder.id_count, dtype=np.uint64)) % _HASH_BUCKETS
    ).astype(np.uint8)
    flat_indices = np.repeat(
        np.arange(len(texts)) * _HASH_BUCKETS, lengths
    ) + token_to_bucket.take(token_ids)
    counts = np.bincount(flat_indices, minlength=len(texts) * _HASH_BUCKETS).reshape(
        -1, _HASH_BUCKETS
    )
    # Square roots of relative frequencies have unit norm, so projections are roughly standard normal.
    projection_matrix = np.random.default_rng(seed).standard_normal(
        (_HASH_BUCKETS, _DIMENSIONS)
    )
    points = np.sqrt(counts / lengths[:, None]) @ projection_matrix
    grid_coords = (1 + np.tanh(points)) / 2 * (2**_BITS_PER_DIMENSION - 1)
    return pa.StructArray.from_arrays(
        [
            compute_hilbert_keys(grid_coords, _BITS_PER_DIMENSION),
            lengths,
            to_binary_array(token_ids, offsets),
        ],
        ["curve_key", "doc_tokens", "ids"],
    )


def _split_at_sequence_boundaries(
    docs_with_offsets: DataFrame, sequence_length: int, bytes_per_id: int
) -> DataFrame:
    """Split each document at sequence boundaries, given its global token offset in `first`.

    Token ids are sliced before exploding to avoid copying the whole document into every row.
    """
    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("doc_tokens")
    sequence_id_bounds = [
        F.call_function("div", position, F.lit(sequence_length))
        for position in (doc_start, doc_end - 1)
    ]

    def build_piece(token_ids: Column, sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_length
        piece_start = F.greatest(doc_start, sequence_start)
        start_in_doc = piece_start - doc_start
        length = F.least(doc_end, sequence_start + sequence_length) - piece_start
        return F.struct(
            start_in_doc.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (piece_start - sequence_start).alias("offset"),
            F.substring(
                token_ids, start_in_doc * bytes_per_id + 1, length * bytes_per_id
            ).alias("ids"),
        )

    pieces = let(
        F.col("ids"),
        lambda token_ids: F.transform(
            F.sequence(*sequence_id_bounds), partial(build_piece, token_ids)
        ),
    )
    return docs_with_offsets.select(
        "doc_id", "curve_key", "doc_tokens", F.inline(pieces)
    )


def _widen_token_ids(id_type: np.dtype, pieces: pa.Array) -> pa.Array:
    id_bytes, offsets = flatten(pieces)
    return to_binary_array(
        id_bytes.view(id_type).astype("<u4"), offsets // id_type.itemsize
    )
