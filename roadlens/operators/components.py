"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from roadlens.operators.joins import (
    LOOKUP_ROWS_PER_SALT,
    HotKeys,
    find_hot_keys,
    lookup,
)
from roadlens.sources.scratch import ScratchTable, materialize


def _simple_edges(edges: DataFrame) -> ScratchTable:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return ScratchTable(edges.filter(col("a") != col("b")).select(endpoints).distinct())


def _relabel_nodes(
    df: DataFrame, node_col: str, leaders: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, leaving unmatched nodes unchanged."""
    mapping = leaders.select(
        col("node").alias(node_col), col("component").alias("_leader")
    )
    joined = lookup(df, mapping, [node_col], hot=hot_keys)
    return joined.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")


def _choose_leaders(node_edges: DataFrame, hot_nodes: HotKeys, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours, then pointer-jump once."""
    candidates = [
        struct(xxhash64(lit(seed), end), col(end).alias("node")) for end in "ab"
    ]
    parents = node_edges.groupBy("node").agg(
        F.min(least(*candidates))["node"].alias("component")
    )
    return materialize(_relabel_nodes(parents, "component", parents, hot_nodes))


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns ``node`` and ``component`` for every node with an edge to another node. Each component
    is identified by one of its node ids.

    Each iteration contracts every node into a randomly chosen nearby leader, removing a constant
    fraction of the nodes on average. Even long chains therefore take a logarithmic number of
    iterations, each over a smaller graph. Every iteration is materialized, so losing an executor
    only requires recomputing the current one.
    """
    graph = _simple_edges(edges.toDF("a", "b"))
    iterations = []
    while graph.row_count:
        node_edges = graph.rows.withColumn("node", explode(array("a", "b")))
        hot_nodes = HotKeys(2 * graph.row_count, {})
        if graph.row_count > LOOKUP_ROWS_PER_SALT:
            hot_nodes = find_hot_keys(node_edges, ["node"])
        # Use each seed twice so that a high-degree node merges with all its neighbours, not half.
        leaders = _choose_leaders(node_edges, hot_nodes, seed=len(iterations) // 2)
        iterations.append((leaders, hot_nodes))
        contracted = _relabel_nodes(
            _relabel_nodes(graph.rows, "a", leaders, hot_nodes), "b", leaders, hot_nodes
        )
        graph, previous_graph = _simple_edges(contracted), graph
        previous_graph.release()
    if not iterations:
        return graph.rows.toDF("node", "component")

    components, _ = iterations.pop()
    for leaders, hot_nodes in reversed(iterations):
        # A leader can be a hot key without a high degree, so rerun skew detection on large graphs.
        hot_keys = hot_nodes if hot_nodes.row_count <= LOOKUP_ROWS_PER_SALT else None
        components = _relabel_nodes(leaders, "component", components, hot_keys)
    return components.select("node", "component")
