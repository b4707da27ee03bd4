"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the lowest hash among itself and its neighbours.
The graph shrinks by a constant factor per iteration regardless of topology, so even long chains
take a logarithmic number of iterations and the total work is linear.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from snapledger.operators.skew import lookup, get_min_hot_rows
from snapledger.sources.scratch import materialize


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its component's `smallest` node and `size`."""
    edges_df = _symmetrize_edges(edge_list_df.toDF("node", "other"))
    # Skip skew detection when the graph is too small to have a hot node.
    join = (
        lookup
        if edges_df.count() >= get_min_hot_rows(edge_list_df.sparkSession)
        else DataFrame.join
    )

    def relabel(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
        joined_df = join(df, mapping_df.toDF(column, "target"), [column], "left")
        return joined_df.withColumn(column, coalesce("target", column)).select(
            *df.columns
        )

    mappings = []
    for seed in count():
        mapping_df = materialize(_min_neighbour_labels(edges_df, seed))
        mappings.append(mapping_df)
        source_relabelled_df = relabel(
            edges_df.filter("node < other"), "node", mapping_df
        )
        edges_df = _symmetrize_edges(relabel(source_relabelled_df, "other", mapping_df))
        if edges_df.isEmpty():
            break
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        labels_df = materialize(relabel(mapping_df, "label", labels_df))
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return join(labels_df, components_df, ["label"], "inner").drop("label")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
    directed_edges = inline(array(struct("node", "other"), reverse_edge))
    return materialize(
        edges_df.filter("node != other").select(directed_edges).distinct()
    )


def _min_neighbour_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    candidates_df = edges_df.select(
        "node", explode(array("node", "other")).alias("candidate")
    )
    min_hash_node = min_by(
        "candidate", struct(xxhash64(lit(seed), "candidate"), "candidate")
    )
    return candidates_df.groupBy("node").agg(min_hash_node.alias("label"))
