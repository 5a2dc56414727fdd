"""Random-access storage for a tokenized corpus, using grammar-compressed shards.

    <folder>/shard-<task>-<number>.arrow   whole documents, sorted by ascending `doc_id`
    <folder>/index/                        Parquet: each shard's `name`, `start` and `n_tokens`

A shard is an Arrow IPC file with a single row of list columns: the `Grammar` fields, `doc_ids`,
and `offsets` (each document's starting token offset, followed by the final end offset). The index
is written last, so a store without one is incomplete.
"""

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.llm.buffers import to_binary_array, flatten
from siftline.llm.files import create_file_atomically, open_file, prepare_output_dir
from siftline.llm.grammar import Grammar, compress
from siftline.llm.tokenizing import SLICE_BYTES, DocumentEncoder, encodable_text
from siftline.llm.workers import map_partitions, map_rows, iter_slices
from siftline.operators.ordering import with_exclusive_prefix_sum
from siftline.storage import qualify_path, snapshot

SHARD_TOKENS = 1 << 20
_INDEX = "index"


@dataclass(frozen=True)
class TokenStore:
    """Reader for the output of `write_tokens`. Token ids are returned as little-endian uint32."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return each shard's file `name`, `n_tokens`, `n_rules`, `n_symbols` and `start`."""
        return self.spark.read.parquet(posixpath.join(self.folder, _INDEX))

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, global token offset `start`, `n_tokens` and `ids`."""
        return map_rows(
            self._spread(self.index()),
            partial(_read_documents, qualify_path(self.spark, self.folder)),
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in `[start, stop)`, as one row of `start` and `ids` per shard."""
        overlap_start = F.greatest("start", F.lit(start))
        overlap_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
        return map_rows(
            self._spread(self.index().where(overlap_start < overlap_end)),
            partial(
                _read_range, qualify_path(self.spark, self.folder), range(start, stop)
            ),
            "start long, ids binary",
        )

    def _spread(self, shards: DataFrame) -> DataFrame:
        """Repartition shards with an explicit count, as Spark would derive it from the index size."""
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return shards.select("name", "start").repartitionByRange(
            num_partitions, "start"
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize documents and write them to a new or empty folder, sorted by ascending `doc_id`.

    A shard is closed after the document that brings it to `shard_tokens`, which bounds task memory.
    Each shard is compressed with its own Re-Pair grammar.

    Every input row is stored. Null ids sort first, and duplicate ids are ordered by text hash. Null
    or empty text produces only the end-of-document token, and a very long text produces an
    oversized shard. Other columns are ignored. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    folder = prepare_output_dir(spark, folder)
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    # Including the source partition id lets a range boundary fall within a run of duplicate rows.
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), encodable_text().alias("text"))
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
    )
    shard_metadata = map_partitions(
        sorted_docs,
        partial(_write_shards, folder, encoder, shard_tokens),
        "task int, number int, name string, n_tokens long, n_rules long, n_symbols long",
    )
    with snapshot(shard_metadata) as shards:
        index = with_exclusive_prefix_sum(
            shards, ["task", "number"], F.col("n_tokens"), "start"
        )
        index.drop("task", "number").write.parquet(posixpath.join(folder, _INDEX))
    return TokenStore(spark, folder)


def _encode_shards(
    encoder: DocumentEncoder, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode a sorted partition of documents, yielding one batch of `doc_id` and `ids` per shard."""
    pending, remaining_tokens = [], shard_tokens
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in iter_slices(batch["text"], SLICE_BYTES)
    ):
        ids, offsets = encoder.encode(docs["text"])
        encoded = pa.record_batch(
            {"doc_id": docs["doc_id"], "ids": to_binary_array(ids, offsets)}
        )
        start = 0
        while (
            stop := np.searchsorted(offsets, offsets[start] + max(remaining_tokens, 1))
        ) <= len(docs):
            yield pa.concat_batches([*pending, encoded[start:stop]])
            pending = []
            remaining_tokens = shard_tokens
            start = stop
        if start < len(docs):
            pending.append(encoded[start:])
            remaining_tokens -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def _write_shards(
    folder: str,
    encoder: DocumentEncoder,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    partition_id = TaskContext.get().partitionId()
    for shard_number, shard in enumerate(
        _encode_shards(encoder, shard_tokens, batches)
    ):
        id_bytes, byte_offsets = flatten(shard["ids"])
        ids = id_bytes.view(encoder.id_type)
        grammar = compress(ids)
        fields = {
            field: pa.array(values) for field, values in grammar._asdict().items()
        }
        fields |= {
            "doc_ids": shard["doc_id"],
            "offsets": pa.array(byte_offsets // ids.itemsize),
        }
        row = pa.record_batch(
            {
                field: pa.ListArray.from_arrays([0, len(v)], v)
                for field, v in fields.items()
            }
        )
        name = f"shard-{partition_id:06}-{shard_number:04}.arrow"
        with create_file_atomically(posixpath.join(folder, name)) as stream:
            with pa.ipc.new_file(stream, row.schema) as writer:
                writer.write_batch(row)
        yield [
            [partition_id],
            [shard_number],
            [name],
            [len(ids)],
            [len(grammar.left)],
            [len(grammar.symbols)],
        ]


def _read_shard(folder: str, name: str) -> tuple[Grammar, pa.Array, np.ndarray]:
    with open_file(posixpath.join(folder, name)) as stream:
        row = pa.ipc.open_file(stream).get_batch(0)
    grammar = Grammar(*[row[field].flatten().to_numpy() for field in Grammar._fields])
    return grammar, row["doc_ids"].flatten(), row["offsets"].flatten().to_numpy()


def _read_documents(folder: str, name: str, start: int) -> list:
    grammar, doc_ids, offsets = _read_shard(folder, name)
    ids = grammar.extract(0, offsets[-1])
    return [
        doc_ids,
        start + offsets[:-1],
        np.diff(offsets),
        to_binary_array(ids, offsets),
    ]


def _read_range(folder: str, wanted: range, name: str, start: int) -> list:
    grammar, _, offsets = _read_shard(folder, name)
    local_start = max(wanted.start - start, 0)
    local_stop = min(wanted.stop - start, offsets[-1])
    return [[start + local_start], [grammar.extract(local_start, local_stop).tobytes()]]
