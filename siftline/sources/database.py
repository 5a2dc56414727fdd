"""JDBC source for database tables and queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from siftline.functions.columns import resolve_column_names
from siftline.sources.connections import Connection
from siftline.sources.ranges import (
    KeySpan,
    choose_split_column,
    compute_split_points,
    build_range_predicates,
)

DEFAULT_NUM_RANGES = 8

# A key span is subdivided while it exceeds this fraction of the target row count per range.
_SKEW_THRESHOLD = 0.25
_BUCKETS_PER_RANGE = 64
_MAX_HISTOGRAM_QUERIES = 8

# Use SUM instead of COUNT, which overflows at 2^31 rows in SQL Server.
_SPAN_COLUMNS = (
    "MIN(k) AS low_key, MAX(k) AS high_key, SUM(CAST(1 AS DECIMAL(19))) AS key_rows"
)


@dataclass(frozen=True)
class DatabaseTable:
    """A database table read in parallel over up to `ranges` JDBC connections.

    Attributes:
        name: `table`, `schema.table` or a query in parentheses. It is sent to the database
            unescaped, so it must come from someone authorized to run SQL there.
        ranges: The maximum number of connections. They do not share a transaction.
        split_column: The integer column used to partition the read. Its values must not change
            during extraction. By default it is inferred from the schema. A query is only
            partitioned if this is set, since the database reruns it for each range.
        live: Whether the table receives writes during extraction. If so, no split column is
            inferred, since a row whose split value is updated could be read twice or missed.
    """

    connection: Connection
    name: str
    ranges: int = DEFAULT_NUM_RANGES
    split_column: str | None = None
    live: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read each row once. An invalid connection or table name fails before any row is read.

        Falls back to a single partition if there is no integer column with two distinct values.
        """
        unpartitioned_df = self._load(spark, self._relation)
        column = (
            self._split_column_in(unpartitioned_df.schema) if self.ranges > 1 else None
        )
        if column is None:
            return unpartitioned_df
        key = self.connection.quoted(column)
        splits = self._find_cuts(spark, key)
        return (
            self._load(spark, self._relation, build_range_predicates(key, splits))
            if splits
            else unpartitioned_df
        )

    @property
    def _relation(self) -> str:
        name = self.name.strip()
        return (
            f"{name} source_rows"
            if name.startswith("(") and name.endswith(")")
            else name
        )

    def _split_column_in(self, schema: StructType) -> str | None:
        if self.split_column is None:
            is_query = self.name.lstrip().startswith("(")
            return None if self.live or is_query else choose_split_column(schema)
        (column,) = resolve_column_names(self.split_column, schema.names)
        if not isinstance(schema[column].dataType, IntegralType):
            raise ValueError(f"The split column {column} must hold integers")
        return column

    def _load(
        self, spark: SparkSession, relation: str, predicates: list[str] | None = None
    ) -> DataFrame:
        url = self.connection.url
        properties = self.connection.properties()
        return spark.read.jdbc(
            url, relation, predicates=predicates, properties=properties
        )

    def _find_cuts(self, spark: SparkSession, key: str) -> list[int]:
        """Compute split points by querying the key's bounds, then histograms of its dense spans.

        Equal-width ranges would be skewed: with one large gap in the keys, nearly all rows would
        fall into the first and last ranges.
        """
        keys_query = f"SELECT {key} AS k FROM {self._relation}"
        spans = self._fetch_spans(
            spark, f"SELECT {_SPAN_COLUMNS} FROM ({keys_query}) split_keys"
        )
        total_rows = sum(span.rows for span in spans)
        max_span_rows = _SKEW_THRESHOLD * total_rows / self.ranges
        for _ in range(_MAX_HISTOGRAM_QUERIES):
            dense_spans = [
                span
                for span in spans
                if span.rows > max_span_rows and span.low < span.high
            ]
            if not dense_spans:
                break
            largest_span = max(dense_spans, key=lambda span: span.rows)
            spans.remove(largest_span)
            spans += self._divide(spark, key, largest_span)
        null_rows = max(total_rows - sum(span.rows for span in spans), 0)
        return compute_split_points(spans, self.ranges, null_rows)

    def _divide(self, spark: SparkSession, key: str, span: KeySpan) -> list[KeySpan]:
        bucket_width = (span.high - span.low) // (_BUCKETS_PER_RANGE * self.ranges) + 1
        buckets_query = (
            f"SELECT {key} AS k, FLOOR({key} / {bucket_width} - ({span.low // bucket_width})) AS key_step"
            f" FROM {self._relation} WHERE {key} BETWEEN {span.low} AND {span.high}"
        )
        query = f"SELECT {_SPAN_COLUMNS} FROM ({buckets_query}) split_keys GROUP BY key_step"
        return self._fetch_spans(spark, query)

    def _fetch_spans(self, spark: SparkSession, query: str) -> list[KeySpan]:
        rows = map(tuple, self._load(spark, f"({query}) key_spans").collect())
        return [KeySpan(*map(int, row)) for row in rows if None not in row]
