"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleet_telemetry.functions.sql import aliased_columns
from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each connected ``node`` and its ``component``, labelled by one of its nodes.

    Each iteration merges every node into the node with the lowest hash within two hops. This collapses a star graph
    in one iteration and shrinks any graph, including long chains, by a constant fraction on average. The iteration
    count is therefore logarithmic in the size of the largest component, and each processes less data than the last.
    """
    adjacency_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    mappings = []
    while not (
        adjacency_df := materialize(adjacency_df.filter("a != b").distinct())
    ).isEmpty():
        rank_a, rank_b = (
            f"struct(xxhash64({len(mappings)}, {node_col}) AS rank, {node_col} AS node)"
            for node_col in "ab"
        )
        min_rank_df = adjacency_df.groupBy("b").agg(
            *aliased_columns(_lowest=f"min(least({rank_a}, {rank_b}))")
        )
        two_hop_df = join_lookup(adjacency_df, min_rank_df, ["b"], "inner")
        mapping_df = materialize(
            two_hop_df.groupBy(*aliased_columns(_from="a")).agg(
                *aliased_columns(_into="min(_lowest).node")
            )
        )
        mappings.append(mapping_df)
        adjacency_df = _relabel_nodes(
            _relabel_nodes(adjacency_df, "a", mapping_df), "b", mapping_df
        )

    labels_df = mappings.pop() if mappings else adjacency_df
    while mappings:
        labels_df = _relabel_nodes(mappings.pop().toDF("a", "b"), "b", labels_df).toDF(
            "_from", "_into"
        )
    return labels_df.toDF("node", "component")


def _relabel_nodes(
    pairs_df: DataFrame, node_col: str, mapping_df: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with the node it was merged into, leaving unmapped nodes unchanged."""
    joined_df = join_lookup(
        pairs_df.withColumnRenamed(node_col, "_from"), mapping_df, ["_from"]
    )
    return joined_df.withColumn(node_col, expr("coalesce(_into, _from)")).select(
        "a", "b"
    )
