"""Connected components of a graph of documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.lookup import LookupTable
from txnrisk.sources.scratch import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each `doc_id` and its `component_id`, the smallest id in its component.

    The smallest id of a component gets no row. In each iteration, a document takes its smallest neighbour as
    its parent and is relinked to its grandparent, while its other edges move to the parents of their endpoints.
    This pointer jumping halves path lengths, and no step collects a document's full adjacency list.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = checkpoint(edges.filter("high > low"))
    while True:
        parents = LookupTable.of(
            edges.groupBy("high").agg(F.min("low").alias("high_parent")), ["high"]
        )
        low_parents = parents.renamed({"high": "low", "high_parent": "low_parent"})
        edges_with_parents = low_parents.join(
            parents.join(edges), "left", key_source=edges
        )

        is_parent_edge = F.col("low") == F.col("high_parent")
        new_src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
        new_dst = F.coalesce("low_parent", "low")
        is_changed = ~is_parent_edge | F.col("low_parent").isNotNull()
        edges = checkpoint(
            edges_with_parents.filter(new_src != new_dst)
            .groupBy(
                F.greatest(new_src, new_dst).alias("high"),
                F.least(new_src, new_dst).alias("low"),
            )
            .agg(F.max(is_changed).alias("moved"))
        )
        if not edges.filter("moved").count():
            return edges.select(
                F.col("high").alias("doc_id"), F.col("low").alias("component_id")
            )
