"""Helpers for building small synthetic text corpora."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "row_key",
    "Shard",
    "slot",
    "copy",
    "digest",
    "words",
    "line",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Élan \u00a0 élan\u2003 naïve \u0085 日本語。 😀😀  \n\n end ",
    "nul\x00inside it's <|endoftext|> can't,'ll e\u0301 \u0301x 12,5%!! ΟΔΟΣ. İ",
    "x" * 3000,
]


def create_df(spark, rows, schema="doc_id long, text string", num_partitions=3):
    """Create a DataFrame from `rows` with the given number of partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df, *extra_names):
    """Add columns with conflicting names, each set to the literal "mine"."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]}
    )


def read_table_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*[column.to_pylist() for column in table.columns]))


def random_words(seed, count):
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(seed)
    lengths = (rng.randint(3, 9) for _ in range(count))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]


def random_text(seed, count=80):
    """Generate a string of space-separated random words."""
    return " ".join(random_words(seed, count))


def edge_case_documents(first_id=9000):
    """Return rows with edge-case texts, a very long text, duplicate rows and IDs, and null IDs."""
    return [
        *enumerate([*EDGE_CASE_TEXTS, random_text("long", 30_000)], first_id),
        *[(first_id + 50, random_text("repeated"))] * 2,
        (first_id + 50, random_text("same id")),
        (None, random_text("no id")),
        (None, None),
    ]


def ascii_lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
