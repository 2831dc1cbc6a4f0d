"""Connected components by iterative graph contraction.

Implements the algorithm of Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020). Each iteration shrinks the graph by a constant factor on average, so even a long chain takes a
logarithmic number of iterations, and no component has to be collected into a single partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.operators.joins import lookup_join
from wellwatch.sources.workspace import materialize_as_table

# Each edge has two nodes, and each node's label is a row of two numbers.
_LABEL_BYTES_PER_EDGE = 48


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` and its `component`, given edges between numeric ids `a` and `b`."""
    contractions = []
    remaining_edges = _deduplicate_edges(edges)
    while label_bytes := remaining_edges.count() * _LABEL_BYTES_PER_EDGE:
        representatives = materialize_as_table(
            _choose_representatives(remaining_edges, seed=len(contractions))
        )
        contractions.append((representatives, label_bytes))
        for endpoint in ("a", "b"):
            remaining_edges = _relabel(
                remaining_edges, endpoint, representatives, label_bytes
            )
        remaining_edges = _deduplicate_edges(remaining_edges)

    if not contractions:
        return remaining_edges.toDF("node", "component")
    components, component_bytes = contractions.pop()
    for representatives, label_bytes in reversed(contractions):
        components = materialize_as_table(
            _relabel(representatives, "component", components, component_bytes)
        )
        component_bytes = label_bytes
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized_df = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_as_table(
        normalized_df.filter(F.col("a") != F.col("b")).distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(hash_a, hash_b).alias("hash"),
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("leader", "hash").alias("component")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, label_bytes: int
) -> DataFrame:
    """Replace the node ids in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined_df = lookup_join(df, lookup_df, [column], "left", size_bound=label_bytes)
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )
