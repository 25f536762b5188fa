"""Connected components of an edge list, computed by iterative graph contraction."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tapeloom.llm.staging import Staging


def connected_components(
    edges: DataFrame, staging: Staging, known: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its component. Root nodes are omitted.

    ``edges`` has two columns of node ids. To update a previous result incrementally, pass it as ``known`` and express
    the new edges in terms of its roots.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees. The number of nodes
    with edges at least halves every two iterations. Skew from high-degree nodes only affects partial aggregations and
    joins of staged tables, which adaptive query execution can split. Each step is written to a table rather than
    checkpointed, because a checkpoint retains its size estimate, which each join would square.
    """
    active_edges = staging.table(_orient_edges(edges))
    roots = known
    while not active_edges.isEmpty():
        forest = _compress_paths(
            staging.table(
                active_edges.groupBy("node").agg(F.min("root").alias("root"))
            ),
            staging,
        )
        roots = (
            forest
            if roots is None
            else staging.table(map_to_roots(roots, "root", forest).unionByName(forest))
        )
        active_edges = staging.table(
            _orient_edges(
                map_to_roots(map_to_roots(active_edges, "node", forest), "root", forest)
            ).distinct()
        )
    return active_edges if roots is None else roots


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the node ids in a column with their root ids."""
    joined_df = df.join(
        roots.selectExpr("node AS _node", "root AS _root"),
        F.col(column) == F.col("_node"),
        "left",
    )
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop(
        "_node", "_root"
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )


def _compress_paths(parents: DataFrame, staging: Staging) -> DataFrame:
    """Map every node in a forest to its root by pointer jumping, which halves path lengths in each iteration."""
    while True:
        observation = Observation()
        updated_parents = map_to_roots(
            parents.withColumn("parent", F.col("root")), "root", parents
        )
        parents = staging.table(
            updated_parents.observe(
                observation, F.expr("count_if(root != parent) AS moved")
            ).drop("parent")
        )
        if not observation.get["moved"]:
            return parents
