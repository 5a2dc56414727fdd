"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

Documents with the same shingle set are deduplicated into one *node*, which is indexed under each
of its coordinate-value pairs. Two nodes collide once per matching coordinate, and candidate pairs
with enough collisions are verified on their full shingle sets. Three optimisations limit the cost:

- **Prefix filtering.** A pair above the match threshold collides several times among the rarest
  postings of both nodes. Only these short posting lists are merged. Long lists are skipped, then
  checked against the signatures of the remaining candidates (DivideSkip; Li, Lu and Lu, 2008).
- **Anchors.** A node's anchor is the central node that heads most of its posting lists. Nodes in a
  large anchor group are compared with their anchor first. Those that match are already connected,
  so the merge skips pairs among them, and a group of near-duplicates costs one comparison per node.
- **Cells.** Posting lists are merged over *cells*, which are size-limited blocks of related nodes.
  Two colliding cells form a *tile*, which one task compares and reduces to a spanning forest.
  Candidate pairs are never materialised as rows, and posting lists are never truncated.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftline.frames import eager_shuffle_cleanup
from siftline.functions.columns import make_unique_column_name
from siftline.llm import minhash
from siftline.llm.corpus import ROW_KEY, let, row_key, text_or_empty
from siftline.llm.minhash import SimilarityConfig
from siftline.llm.workers import map_groups, map_values
from siftline.operators.clusters import connected_components
from siftline.operators.ordering import row_number_from_marker, sort_with_row_marker
from siftline.operators.skew import salted_join
from siftline.storage import WorkFolder, materialize

NODES_PER_CELL = 256
_SHINGLES_PER_CELL = 1 << 19


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_nodes: int = NODES_PER_CELL,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `n_shingles`, `component_id` and `kept` for each document.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle
    counts as one shingle. Matches are grouped transitively into connected components. Each
    component is identified by its smallest id, and that document is marked `kept`. `cell_nodes`
    bounds memory per task and never affects the result.

    Each input row produces one output row, and texts are never truncated. Null texts and texts
    without words match nothing. The similarity threshold is inclusive. Null ids sort last. If
    different texts in a component share an id, only one can be kept; duplicate rows all get the
    same result. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", row_key().alias(ROW_KEY), text_or_empty().alias("text")
    )
    sketch = map_values(
        spark,
        texts.text,
        partial(minhash.compute_sketches, similarity),
        minhash.SKETCH_TYPE,
    )
    with WorkFolder(spark) as work_folder, eager_shuffle_cleanup(spark):
        sketches = work_folder.store(
            texts.withColumn("sketch", sketch).select("doc_id", ROW_KEY, "sketch.*")
        )
        nodes = work_folder.store(_deduplicate_shingle_sets(sketches))
        edges = _InvertedIndexJoin(work_folder, similarity, cell_nodes).links(
            nodes, texts
        )
        representatives = _find_component_representatives(
            work_folder, nodes, connected_components(edges)
        )
        doc_digests = sketches.select("doc_id", ROW_KEY, "n_shingles", "digest")
        return materialize(
            salted_join(doc_digests, representatives, "digest", "left").select(
                "doc_id",
                ROW_KEY,
                "n_shingles",
                F.coalesce("component_id", "doc_id").alias("component_id"),
                (F.coalesce("leader", ROW_KEY) == F.col(ROW_KEY)).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by `find_near_duplicates`, unchanged and without duplicate rows."""
    key_col = make_unique_column_name(ROW_KEY, docs.columns)
    row_number_col = make_unique_column_name("copy", docs.columns)
    kept_keys = (
        find_near_duplicates(docs, similarity)
        .where("kept")
        .select(F.col(ROW_KEY).alias(key_col))
    )
    # Spark pushes the row number limit down to each map task, ahead of the single shuffle.
    return (
        docs.withColumn(key_col, row_key())
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id")),
        )
        .where(F.col(row_number_col) == 1)
        .join(kept_keys, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return a unique `node` id and the first document for each distinct non-empty shingle set."""
    return (
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            *[F.min(name).alias(name) for name in ("doc_id", ROW_KEY)],
            *[
                F.first(name).alias(name)
                for name in ("n_shingles", "signature", "codes")
            ],
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_component_representatives(
    work_folder: WorkFolder, nodes: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Map each shingle set's `digest` to its component's smallest id and row key (`leader`)."""
    labelled_nodes = work_folder.store(
        nodes.join(memberships, "node", "left").select(
            "digest",
            "doc_id",
            ROW_KEY,
            F.coalesce("component", "node").alias("component"),
        )
    )
    components = labelled_nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min(ROW_KEY).alias("leader")
    )
    representatives = salted_join(
        labelled_nodes.select("digest", "component"),
        work_folder.store(components),
        "component",
    )
    return representatives.drop("component")


class _InvertedIndexJoin:
    """Builds similarity edges from signatures. Each step is stored to survive executor loss."""

    def __init__(
        self, work_folder: WorkFolder, similarity: SimilarityConfig, cell_nodes: int
    ) -> None:
        self._store = work_folder.store
        self._similarity = similarity
        self._cell_nodes = cell_nodes

    def links(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return (`node`, `neighbour`) edges with the same components as the full similarity graph."""
        anchored_nodes = self._store(
            self._with_anchors(self._store(self._prefixes(nodes)))
        )
        candidates = self._store(
            anchored_nodes.join(nodes, "node").select(
                *anchored_nodes.columns, ROW_KEY, "n_shingles", "codes"
            )
        )
        contents = self._store(
            texts.join(candidates.hint("shuffle_hash"), ROW_KEY)
            .select("node", "n_shingles", "codes", "text")
            .dropDuplicates(["node"])
        )

        anchor_edges = self._store(self._linked_to_anchors(candidates, contents))
        labelled_nodes = candidates.join(anchor_edges, "node", "left").select(
            "node",
            "postings",
            "n_shingles",
            "label",
            F.coalesce("label", "region").alias("kin"),
        )
        tile_assignments = self._merged_seats(
            self._cells(labelled_nodes, ["kin", "label"])
        )
        edges = (
            self._compare(tile_assignments, contents).drop("side").union(anchor_edges)
        )
        return edges.where(F.col("node") != F.col("neighbour"))

    def _linked_to_anchors(
        self, candidates: DataFrame, contents: DataFrame
    ) -> DataFrame:
        """Return each `node` in a large group that matches its anchor, with the anchor as `label`."""
        nodes = candidates.select("node", "anchor", "n_shingles")
        large_groups = (
            nodes.groupBy("anchor")
            .count()
            .where(F.col("count") > self._cell_nodes // 8)
        )
        members = salted_join(nodes, self._store(large_groups), "anchor", "left_semi")
        cells = self._cells(members, ["anchor"])
        matches = self._compare(_build_anchor_tiles(cells), contents).where(
            F.col("side") == 0
        )
        return cells.join(matches, "node").select(
            "node", F.col("anchor").alias("label")
        )

    def _prefixes(self, nodes: DataFrame) -> DataFrame:
        """Return each node's unshared posting count (`lone`) and the shared postings in its `prefix`."""
        similarity = self._similarity
        postings = nodes.select("node", F.posexplode_outer("signature")).select(
            "node", F.xxhash64("pos", "col").alias("posting")
        )
        shared_postings = self._store(
            postings.groupBy("posting").count().where(F.col("count") > 1)
        )
        singleton_count = similarity.coordinates - F.size("shared")
        shared_prefix_length = similarity.prefix_length - singleton_count
        return (
            salted_join(postings, shared_postings, "posting")
            .repartition("node")
            .groupBy("node")
            .agg(F.collect_list(F.struct("count", "posting")).alias("shared"))
            .where(shared_prefix_length >= similarity.prefix_collisions)
            .select(
                "node",
                singleton_count.alias("lone"),
                F.slice(F.sort_array("shared"), 1, shared_prefix_length)[
                    "posting"
                ].alias("prefix"),
            )
        )

    def _with_anchors(self, prefixes: DataFrame) -> DataFrame:
        """Return `postings`, `anchor` and `region` for nodes that can meet the collision threshold.

        A posting list's head is its most central node, the one with the fewest unshared postings.
        A node's region is the head of its longest list; nodes in a region are likely to collide.
        """
        entries = prefixes.select("node", "lone", F.explode("prefix").alias("posting"))
        list_heads = self._store(
            entries.groupBy("posting")
            .agg(
                F.count("*").alias("length"),
                F.min(F.struct("lone", "node")).alias("best"),
            )
            .where(F.col("length") > 1)
            .select("posting", "length", F.col("best.node").alias("head"))
        )
        return (
            salted_join(entries.drop("lone"), list_heads, "posting")
            .repartition("node")
            .groupBy("node")
            .agg(
                F.collect_list("posting").alias("postings"),
                F.mode("head", deterministic=True).alias("anchor"),
                F.max(F.struct("length", "head"))["head"].alias("region"),
            )
            .where(F.size("postings") >= self._similarity.prefix_collisions)
        )

    def _cells(self, nodes: DataFrame, blocking_keys: list[str]) -> DataFrame:
        """Assign each node a `cell` by `blocking_keys`, with fewer nodes per cell for long texts."""
        size_class = F.pow(4, F.ceil(F.log(4.0, "n_shingles")))
        capacity = F.least(
            F.floor(_SHINGLES_PER_CELL / size_class), F.lit(self._cell_nodes)
        )
        nodes_with_capacity = nodes.withColumn(
            "capacity", F.greatest(capacity, F.lit(1))
        )
        sorted_nodes = self._store(
            sort_with_row_marker(
                nodes_with_capacity, [*blocking_keys, "n_shingles", "node"], "mark"
            )
        )
        cell_index = F.call_function(
            "div", row_number_from_marker(sorted_nodes, "mark"), F.col("capacity")
        )
        return sorted_nodes.withColumn(
            "cell", F.xxhash64(*blocking_keys, "capacity", cell_index)
        )

    def _merged_seats(self, cells: DataFrame) -> DataFrame:
        """Merge prefix posting lists and assign nodes to tiles where they have enough collisions.

        A cell's `label` is the anchor that all of its members match, if any. Within a posting list,
        cells with the most frequent label are marked `settled` and are never joined to each other.
        The join also skips members whose shingle sets differ too much in size to be similar.
        """
        entries = self._store(
            cells.withColumn("posting", F.explode("postings"))
            .groupBy("posting", "cell", "label")
            .agg(
                F.collect_list("node").alias("members"),
                (self._similarity.min_percent * F.min("n_shingles")).alias("needs"),
                (100 * F.max("n_shingles")).alias("offers"),
            )
        )
        most_frequent_labels = entries.groupBy("posting").agg(
            F.mode("label", True).alias("commonest")
        )
        posting_lists = self._store(
            salted_join(entries, most_frequent_labels, "posting")
            .withColumn(
                "settled",
                F.coalesce(F.col("label") == F.col("commonest"), F.lit(False)),
            )
            .drop("commonest")
        )
        left_cell = F.col("one.cell")
        right_cell = F.col("other.cell")
        already_connected = F.coalesce(
            F.col("one.label") == F.col("other.label"), F.lit(False)
        )
        collisions = (
            posting_lists.where(~F.col("settled"))
            .alias("one")
            .join(posting_lists.alias("other"), "posting")
            .where(
                ~already_connected
                & (F.col("other.settled") | (left_cell <= right_cell))
            )
            .where((left_cell != right_cell) | (F.size("one.members") > 1))
            .where("one.offers >= other.needs AND other.offers >= one.needs")
        )
        sides = (
            F.when(left_cell < right_cell, F.array("one.members", "other.members"))
            .when(left_cell > right_cell, F.array("other.members", "one.members"))
            .otherwise(F.array("one.members"))
        )
        tile_id = F.xxhash64(
            F.least(left_cell, right_cell), F.greatest(left_cell, right_cell)
        )
        # Each tile side collects at most one cell's nodes, once per posting in their prefixes.
        merged_members = F.flatten(F.collect_list("members"))
        return (
            collisions.select(
                tile_id.alias("tile"), F.posexplode(sides).alias("side", "members")
            )
            .groupBy("tile", "side")
            .agg(
                _find_repeated_values(
                    merged_members, self._similarity.prefix_collisions
                ).alias("nodes")
            )
            .select("tile", "side", F.explode("nodes").alias("node"))
        )

    def _compare(self, tile_assignments: DataFrame, contents: DataFrame) -> DataFrame:
        """Filter each tile's nodes by full collision count, then join their texts to verify edges."""
        candidates = map_groups(
            tile_assignments.join(contents.drop("text"), "node"),
            "tile",
            partial(minhash.find_candidate_nodes, self._similarity),
            "tile long, side int, node long",
        )
        return map_groups(
            candidates.join(contents, "node"),
            "tile",
            partial(minhash.find_verified_edges, self._similarity),
            "side int, node long, neighbour long",
        )


def _find_repeated_values(values: Column, min_count: int) -> Column:
    """Return the distinct values that occur at least `min_count` times in an array."""

    def filter_repeated(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, index: value == F.get(sorted_values, index - min_count + 1),
        )

    return F.array_distinct(let(F.sort_array(values), filter_repeated))


def _build_anchor_tiles(cells: DataFrame) -> DataFrame:
    """Build one tile per cell, with its members on side 0 and their anchor on side 1."""

    def assign_to_side(side: int, node: Column) -> DataFrame:
        return cells.select(F.col("cell"), F.lit(side), node).toDF(
            "tile", "side", "node"
        )

    return assign_to_side(0, F.col("node")).union(
        assign_to_side(1, F.col("anchor")).distinct()
    )
