"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.operators.reuse import Materializer


def find_component_roots(edges_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each input edge must point from a ``node`` to a smaller ``root``. The iteration count is logarithmic in the
    length of the longest path, and the edge count never increases. The neighbours of high-degree nodes are
    partially aggregated before each shuffle, and the aggregated side of every join is materialized so that
    adaptive query execution can split skewed partitions on the other side.
    """
    while True:
        edges_df = materializer(edges_df.distinct())
        undirected_df = edges_df.unionByName(
            edges_df.select(F.col("root").alias("node"), F.col("node").alias("root"))
        )
        min_neighbour_df = materializer(
            undirected_df.groupBy("node")
            .agg(F.min("root").alias("lowest"), F.count("*").alias("degree"))
            .where((F.col("lowest") < F.col("node")) & (F.col("degree") > 1))
            .select(F.col("node").alias("root"), "lowest")
        )
        if min_neighbour_df.isEmpty():
            return edges_df

        large_star_df = edges_df.join(min_neighbour_df, "root", "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        min_root_df = materializer(
            large_star_df.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        edges_df = large_star_df.join(min_root_df, "node").select(
            source_node.alias("node"), F.col("lowest").alias("root")
        )
