"""Distributed connected components for graphs too large to fit in memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from againcast.llm.staging import salted_lookup, materialize
from againcast.operators.keyed import lookup_join


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given undirected (``node``, ``root``) edges.

    The root is the smallest node in the component and has no output row of its own. In each iteration,
    a node attaches its other smaller neighbours to the smallest one and points itself at its grandparent
    (pointer jumping). The edge count never grows, path lengths halve, and the loop converges when every
    component is a star. Each iteration is materialized, so losing an executor recomputes at most part
    of one iteration.
    """
    edges_df = materialize(
        df.select(*_orient_edge(F.col("node"), F.col("root")))
        .where("node != root")
        .distinct()
    )
    while True:
        updated_df = materialize(_propagate_roots(edges_df))
        edges_df = updated_df.drop("moved")
        if updated_df.where("moved").isEmpty():
            return edges_df


def _propagate_roots(edges_df: DataFrame) -> DataFrame:
    parents_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
    grandparents_df = parents_df.selectExpr("node AS root", "parent AS above")
    joined_df = salted_lookup(
        edges_df, grandparents_df, "root", spread_by="node", how="left"
    )
    endpoints = _orient_edge(
        F.expr("IF(root = parent, node, parent)"), F.coalesce("above", "root")
    )
    has_changed = F.expr("max(root != parent OR above IS NOT NULL) AS moved")
    return (
        lookup_join(joined_df, parents_df, ["node"])
        .groupBy(*endpoints)
        .agg(has_changed)
        .where("node != root")
    )


def _orient_edge(src: Column, dst: Column) -> tuple[Column, Column]:
    return F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
