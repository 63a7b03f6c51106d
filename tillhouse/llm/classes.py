"""Connected components for graphs that already form shallow trees, such as duplicate clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import materialize_and_clean_shuffle
from tillhouse.operators.joins import skew_join


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Input edges point from ``node`` to a smaller ``root``. The smallest node of a component has no
    output row of its own.

    Each iteration sets a node's parent to its smallest neighbour, shortcuts that edge to the
    grandparent, and rewires every other edge to the parents of its endpoints (Liu and Tarjan,
    2019). Path lengths halve each time, so even long chains converge in a few iterations.
    """
    node, root = F.col("node"), F.col("root")
    while True:
        parents_df = materialize_and_clean_shuffle(
            edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        joined_df = skew_join(edges_df, parents_df, ["node"], "left")
        joined_df = skew_join(
            joined_df, parents_df.toDF("root", "above"), ["root"], "left"
        )
        new_src = F.when(root == F.col("parent"), node).otherwise(F.col("parent"))
        new_dst = F.coalesce("above", "root")
        edges_df = materialize_and_clean_shuffle(
            joined_df.filter(new_src != new_dst).select(
                F.greatest(new_src, new_dst).alias("node"),
                F.least(new_src, new_dst).alias("root"),
                ((new_src != node) | (new_dst != root)).alias("moved"),
            )
        )
        if edges_df.filter("moved").isEmpty():
            return edges_df.select("node", "root").distinct()
