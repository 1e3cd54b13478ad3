"""Exact Jaccard self-join on word shingles, using prefix filters under multiple global orderings.

1. A corpus-wide sketch defines the first ordering, rarest shingle first. Most documents have only
   unique shingles in that prefix and are pruned. Identical sets are deduplicated.
2. Sets that share a prefix token form a group, keyed by its most central member, the pivot.
   Tokens with the same pivot share one group, which avoids comparing a pair once per token.
3. Each group is compared in tiles of bounded size, where the prefix filters of all orderings are
   intersected and the remaining candidates verified. Candidate pairs are never materialized as rows.

Shingles are compared as 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from equilake.llm.arrays import lengths_to_offsets, rolling_hashes, sorted_distinct
from equilake.llm.blocks import DocumentBlocks
from equilake.llm.corpus import Row, filter_documents, map_rows, read_table
from equilake.llm.count_min import CountMin
from equilake.llm.prefix_filter import BOTH, INDEXED, PROBING, Tile, prefix_length
from equilake.llm.words import split_words
from equilake.operators.components import with_components
from equilake.operators.keyed import skew_join, first_per_key
from equilake.session import materialize, shuffle_partitions

# Target number of shingles per chunk of a group, and the minimum that each set counts towards it.
CHUNK_SHINGLES = 1 << 19
_LEAST_SHINGLES = 1 << 10

_SETS = (
    "doc_id long, row_hash long, size long, digest binary, own long, prefix array<long>,"
    " shingles binary"
)
_LABELS = "pivot long, chunks long, node long, size long, label long"
_PAIRS = "doc_id long, other_id long, similarity double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two texts match if their sets of `shingle_words`-word shingles meet the Jaccard `threshold`.
    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words forms a single
    shingle; a null text, or one without words, has no shingles and never matches. `orders` is the
    number of prefix filters, which affects performance but not the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.orders < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "Words and orders must be positive, and the threshold in (0, 1]."
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each input row.

    `component_id` is the smallest id in the row's connected component. The threshold is inclusive.
    Repeated rows are each reported, and rows that share an id may be connected through it. A row
    with a null id never matches and has a null component. Other columns are ignored, and empty
    input returns no rows.

    A large group is first compared chunk by chunk, with the pivot replicated to each chunk. Only
    nodes still disconnected from the pivot are then compared with the other chunks, so the cost for
    near-identical documents is linear.
    """
    return _find_components(docs, similarity).drop("row_hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, with all columns."""
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return filter_documents(
        docs, _find_components(docs, similarity).withColumn("kept", is_kept)
    )


def _find_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shingle_sets = _build_shingle_sets(docs, similarity)
    distinct_sets = _deduplicate_sets(shingle_sets)
    members = _build_pivot_groups(distinct_sets, similarity.ratio)
    all_chunk_ids = sequence(lit(0), col("chunks") - 1)
    is_pivot = col("node") == col("pivot")
    tile_id = explode(
        when(is_pivot, all_chunk_ids).otherwise(array(_chunk_id("chunks")))
    )
    chunk_tiles = members.withColumn("tile", tile_id).withColumn("role", lit(BOTH))
    labels = materialize(
        _compare_tiles(
            chunk_tiles, shingle_sets, similarity, _label_tile_components, _LABELS
        )
    )

    multi_chunk_members = labels.where((col("chunks") > 1) & ~is_pivot)
    is_disconnected = col("label") != col("pivot")
    if not multi_chunk_members.where(is_disconnected).isEmpty():
        cross_chunk_tiles = _build_cross_chunk_tiles(
            multi_chunk_members, is_disconnected
        )
        labels = labels.union(
            _compare_tiles(
                cross_chunk_tiles, shingle_sets, similarity, _emit_merge_edges, _LABELS
            )
        )

    edges = labels.select(col("node").alias("source"), col("label").alias("target"))
    components = with_components(distinct_sets.select("digest", "node"), edges, "node")
    rows = shingle_sets.select(
        "doc_id", col("size").alias("n_shingles"), "digest", "row_hash"
    )
    clustered = skew_join(
        rows.where(col("digest").isNotNull()),
        components.select("digest", col("component").alias("component_id")),
        ["digest"],
        spread=col("doc_id"),
    )
    singletons = rows.where(col("digest").isNull()).withColumn(
        "component_id", col("doc_id")
    )
    return clustered.unionByName(singletons).drop("digest")


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each matching pair as `doc_id`, a larger `other_id` and their `similarity`.

    Documents with identical sets are paired with the smallest id among them, which represents them
    in all other pairs. Edge cases are handled as in `near_duplicate_groups`. Prefer that function
    when groups are enough: n distinct, mutually similar texts produce O(n^2) pairs.
    """
    doc_nodes, edges = _build_similarity_graph(
        _build_shingle_sets(docs, similarity), similarity
    )
    identical_pairs = doc_nodes.where(col("node") != col("doc_id")).select(
        "node", "doc_id", lit(1.0)
    )
    return edges.union(identical_pairs).distinct()


def link_counts(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest id with an identical set) and `n_links` per row.

    `n_links` is the number of other similar rows, including repeats of the row itself. Identical
    sets are counted rather than paired, so the cost is that of `similar_pairs`. A row with a null id
    or no words has no matches and forms its own class. Different texts must have different ids.
    """
    shingle_sets = _build_shingle_sets(docs, similarity)
    doc_nodes, edges = _build_similarity_graph(shingle_sets, similarity)
    doc_nodes = materialize(doc_nodes)
    class_sizes = materialize(doc_nodes.groupBy("node").count())
    both_directions = explode(create_map("doc_id", "other_id", "other_id", "doc_id"))
    adjacency = materialize(
        edges.select(both_directions.alias("node", "neighbour")).distinct()
    )
    neighbour_counts = skew_join(adjacency, class_sizes, ["node"]).select(
        "neighbour", "count"
    )
    totals = (
        class_sizes.union(neighbour_counts)
        .groupBy("node")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    doc_link_counts = skew_join(doc_nodes, totals, ["node"]).withColumnRenamed(
        "node", "class_id"
    )
    return doc_link_counts.union(
        shingle_sets.where(col("digest").isNull()).select("doc_id", "doc_id", lit(0))
    )


def _build_similarity_graph(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the `node` of each candidate `doc_id`, and the edges between nodes, which may repeat."""
    distinct_sets = _deduplicate_sets(shingle_sets)
    tiles = _build_cross_chunk_tiles(
        materialize(_build_pivot_groups(distinct_sets, similarity.ratio)), lit(True)
    )
    candidates = shingle_sets.where(col("digest").isNotNull()).select(
        "doc_id", "digest"
    )
    doc_nodes = skew_join(
        candidates, distinct_sets.select("digest", "node"), ["digest"]
    ).drop("digest")
    return doc_nodes, _compare_tiles(
        tiles, shingle_sets, similarity, _emit_similar_pairs, _PAIRS
    )


def _compute_shingles(
    rows: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with offsets."""
    words = split_words(pc.ascii_lower(rows["text"]))
    word_hashes = words.digests()[0][words.codes]
    shingle_hashes = rolling_hashes(word_hashes, shingle_words)
    shingle_sets = [
        (
            sorted_distinct(shingle_hashes[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else rolling_hashes(word_hashes[start:end], end - start)
        )
        for start, end in pairwise(words.offsets.tolist())
    ]
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def _build_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle set `size`, plus a `digest` of the set for rows that could match.

    The first row with a given digest in each block also stores its `shingles` (rarest first), the
    number of shingles unique to it (`own`), and its `prefix` without those unique shingles.
    """
    blocks = DocumentBlocks(docs)
    sketch = CountMin.for_words_of(blocks, depth=1)
    shingle_words = similarity.shingle_words
    threshold = similarity.ratio
    schema = to_arrow_schema(StructType.fromDDL(_SETS))

    def build_block_sets(_: int, rows: pa.Table, sketch_counts: pa.Table) -> pa.Table:
        shingles, offsets = _compute_shingles(rows, shingle_words)
        frequency_levels = sketch.levels(shingles, sketch_counts)
        unique_counts = np.diff(
            lengths_to_offsets(frequency_levels == 0)[offsets]
        ).tolist()
        records = rows.select(["doc_id", "row_hash"]).to_pylist()
        seen_digests = set()
        for row, num_unique, (start, end) in zip(
            records, unique_counts, pairwise(offsets.tolist())
        ):
            row["size"] = end - start
            prefix_end = min(prefix_length(end - start, threshold), end - start)
            if row["doc_id"] is None or num_unique >= prefix_end:
                continue
            row["digest"] = xxhash.xxh3_128_digest(shingles[start:end])
            if row["digest"] not in seen_digests:
                seen_digests.add(row["digest"])
                sorted_shingles = shingles[start:end][
                    np.argsort(frequency_levels[start:end], kind="stable")
                ]
                prefix = sorted_shingles[num_unique:prefix_end].view(np.int64)
                row.update(
                    own=num_unique, prefix=prefix, shingles=sorted_shingles.tobytes()
                )
        return pa.Table.from_pylist(records, schema)

    sketch_counts = sketch.count(
        blocks, lambda rows: _compute_shingles(rows, shingle_words)[0]
    )
    return materialize(blocks.zip_rows(sketch_counts, build_block_sets, _SETS))


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its smallest document id as `node`."""
    candidate_sets = shingle_sets.where(col("prefix").isNotNull()).drop("shingles")
    distinct_sets = first_per_key(candidate_sets, ["digest"], ["doc_id"])
    return materialize(distinct_sets.withColumnRenamed("doc_id", "node"))


def _build_pivot_groups(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `node`s in each `pivot`'s group, with the group's number of `chunks`."""
    postings = distinct_sets.select(
        "node", "size", "own", posexplode("prefix").alias("at", "token")
    )
    postings = postings.withColumn("rest", col("size") - col("own") - col("at"))
    token_stats = postings.groupBy("token").agg(
        min_by("node", struct(col("own") / col("size"), "node")).alias("pivot"),
        count("*").alias("holders"),
        F.min("size").alias("least_size"),
        F.max("rest").alias("most_rest"),
    )
    shared_postings = skew_join(
        postings, token_stats.where("holders > 1"), ["token"], spread=col("node")
    )
    # Positional filter: two sets' overlap must fit in each suffix from their first shared token.
    max_overlap = least("rest", "most_rest")
    min_union = col("size") + col("least_size") - max_overlap
    can_match = max_overlap * threshold.denominator >= min_union * threshold.numerator
    candidates = shared_postings.where(can_match | (col("node") == col("pivot")))
    members = materialize(candidates.select("pivot", "node", "size").distinct())
    groups = members.groupBy("pivot").agg(
        _chunk_count().alias("chunks"), count("*").alias("members")
    )
    groups = groups.where("members > 1").drop("members")
    members_with_chunks = skew_join(members, groups, ["pivot"], spread=col("node"))
    return members_with_chunks.withColumn("label", col("node"))


def _chunk_count() -> Column:
    return ceil(F.sum(greatest("size", lit(_LEAST_SHINGLES))) / CHUNK_SHINGLES)


def _chunk_id(num_chunks_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_chunks_col))


def _build_cross_chunk_tiles(members: DataFrame, is_probing: Column) -> DataFrame:
    """Build tiles that pair each chunk of probing members with every chunk of their group."""
    batch_counts = (
        members.where(is_probing).groupBy("pivot").agg(_chunk_count().alias("batches"))
    )
    members = materialize(
        skew_join(members, batch_counts, ["pivot"], spread=col("node"))
    )
    width, height = col("batches"), col("chunks")
    tile_row = sequence(
        _chunk_id("chunks") * width, (_chunk_id("chunks") + 1) * width - 1
    )
    tile_column = sequence(_chunk_id("batches"), height * width - 1, width)
    indexed = members.select(
        "*", explode(tile_row).alias("tile"), lit(INDEXED).alias("role")
    )
    probing = members.where(is_probing).select("*", explode(tile_column), lit(PROBING))
    return indexed.union(probing).drop("batches")


def _compare_tiles(
    places: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    process_tile: Callable[[Tile, list[Row]], Iterator[Row]],
    schema: str,
) -> DataFrame:
    """Join shingle sets to the tile assignments in `places` and run `process_tile` on each tile."""
    threshold = similarity.ratio
    num_orderings = similarity.orders

    def process_partition(partition_rows: Iterator[Row]) -> Iterator[Row]:
        for _, tile_rows in groupby(partition_rows, itemgetter("pivot", "tile")):
            rows = list(tile_rows)
            token_sets = [np.frombuffer(row.pop("shingles"), np.uint64) for row in rows]
            yield from process_tile(
                Tile(
                    token_sets, [row["role"] for row in rows], threshold, num_orderings
                ),
                rows,
            )

    stored_sets = shingle_sets.where(col("shingles").isNotNull())
    tiles = (
        stored_sets.select(col("doc_id").alias("node"), "shingles")
        .join(places.hint("shuffle_hash"), "node")
        .repartition(shuffle_partitions(shingle_sets.sparkSession), "pivot", "tile")
        .sortWithinPartitions("pivot", "tile", "role", col("node") != col("pivot"))
    )
    return map_rows(tiles, process_partition, schema)


def _label_tile_components(tile: Tile, rows: list[Row]) -> Iterator[Row]:
    """Label each row with the pivot if connected to it within the tile, else with another member."""
    labels = tile.connect([row["label"] for row in rows], leader=rows[0]["pivot"])
    return (row | {"label": label} for row, label in zip(rows, labels))


def _emit_merge_edges(tile: Tile, rows: list[Row]) -> Iterator[Row]:
    """Emit one edge for each label that is merged into another within the tile."""
    label_mapping = {
        old["label"]: new["label"]
        for old, new in zip(rows, _label_tile_components(tile, rows))
    }
    return (
        {"node": old, "label": new} for old, new in label_mapping.items() if old != new
    )


def _emit_similar_pairs(tile: Tile, rows: list[Row]) -> Iterator[Row]:
    nodes = [row["node"] for row in rows]
    for row, other, similarity in tile.links():
        if nodes[row] < nodes[other]:
            yield {
                "doc_id": nodes[row],
                "other_id": nodes[other],
                "similarity": similarity,
            }


def run_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=3, threshold=0.9))
