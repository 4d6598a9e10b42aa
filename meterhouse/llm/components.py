"""Connected components as a union-find forest of ``(node, root)`` rows. Root nodes have no row.

Each step is a join or a partially aggregated group-by over materialized tables. The number of
steps is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from meterhouse.llm.frames import Workspace


def with_root(
    df: DataFrame, forest_df: DataFrame, node_column: str, root_column: str
) -> DataFrame:
    """Set ``root_column`` to the component root of the node in ``node_column``."""
    parents_df = forest_df.select(
        col("node").alias(node_column), col("root").alias("parent")
    )
    joined_df = df.join(parents_df, node_column, "left")
    return joined_df.withColumn(root_column, coalesce("parent", node_column)).drop(
        "parent"
    )


def flatten(workspace: Workspace, parents_df: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the root of its tree by pointer jumping.

    The input must be acyclic, with one parent per node in the ``root`` column.
    """
    forest_df = workspace.store(parents_df.select("node", "root"))
    while True:
        ancestors_df = workspace.store(with_root(forest_df, forest_df, "root", "top"))
        if ancestors_df.filter("top != root").isEmpty():
            return forest_df
        forest_df = ancestors_df.select("node", col("top").alias("root"))


def union_components(
    workspace: Workspace, forest_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Merge the components of a flattened forest connected by the two-column ``edges_df``."""
    edges_df = edges_df.toDF("a", "b")
    while True:
        edges_df = with_root(
            with_root(edges_df, forest_df, "a", "a"), forest_df, "b", "b"
        ).filter("a != b")
        oriented_df = edges_df.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        edges_df = workspace.store(oriented_df.distinct())
        if edges_df.isEmpty():
            return forest_df
        parents_df = edges_df.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("root")
        )
        forest_df = flatten(workspace, forest_df.unionByName(parents_df))
