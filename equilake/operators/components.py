"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from equilake.operators.keyed import null_safe_join
from equilake.session import materialize


def with_components(nodes: DataFrame, edges: DataFrame, node_col: str) -> DataFrame:
    """Add `component` (the smallest node ID in the connected component) and `component_size`.

    `nodes` must be unique on `node_col`; `edges` holds undirected edges as `source` and `target`.
    Each iteration contracts every node into a representative from its neighbourhood. This removes a
    constant fraction of the nodes, so even a long chain converges in O(log n) iterations.
    """
    mappings = []
    remaining = _normalize_edges(edges)
    while not remaining.isEmpty():
        # Use each seed twice, so the second iteration contracts all of a hub's neighbours at once.
        mapping = materialize(
            _choose_representatives(remaining, seed=len(mappings) // 2)
        )
        remaining = _normalize_edges(
            _relabel(_relabel(remaining, "source", mapping), "target", mapping)
        )
        mappings.append(mapping)

    labelled = nodes.withColumn("_label", col(node_col))
    while len(mappings) > 1:
        later_mapping = mappings.pop()
        mappings.append(_relabel(mappings.pop(), "representative", later_mapping))
    if mappings:
        labelled = materialize(_relabel(labelled, "_label", mappings[0]))
    components = labelled.groupBy("_label").agg(
        F.min(node_col).alias("component"), count("*").alias("component_size")
    )
    return null_safe_join(labelled, components, ["_label"]).drop("_label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    cols = ("source", "target")
    non_loop_edges = edges.filter(col("source") != col("target"))
    ordered = non_loop_edges.select(
        least(*cols).alias("source"), greatest(*cols).alias("target")
    )
    return materialize(ordered.distinct())


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""

    def get_priority(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("hash"), col(node_col).alias("node")
        )

    return (
        edges.select(
            explode(array("source", "target")).alias("merged"),
            least(get_priority("source"), get_priority("target")).alias("offer"),
        )
        .groupBy("merged")
        .agg(F.min("offer")["node"].alias("representative"))
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(
        col("merged").alias(column), col("representative").alias("_new")
    )
    relabelled = null_safe_join(df, lookup, [column], "left")
    return relabelled.withColumn(column, coalesce("_new", column)).drop("_new")
