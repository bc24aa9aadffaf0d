"""Connected components of a document graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.corpus import DOC_ID
from curbcast.llm.staging import with_join_hint, stored

COMPONENT = "component_id"


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for every node except component roots.

    ``pairs`` is an edge list with two id columns. In each iteration, every node takes its smallest neighbour
    as parent and shortcuts to its grandparent, and the other edges are rewired to their endpoints' parents.
    The graph converges to stars in a polylogarithmic number of iterations (Liu and Tarjan, 2019),
    without ever collecting a node's adjacency list.
    """
    edges = _canonicalize_edges(pairs, *map(F.col, pairs.columns))
    while True:
        endpoints = edges.unionByName(
            edges.select(F.col(COMPONENT).alias(DOC_ID)), allowMissingColumns=True
        )
        nodes = endpoints.groupBy(DOC_ID).agg(
            F.min(COMPONENT).alias("parent"), F.count("*").alias("degree")
        )
        children = stored(nodes.filter(F.col("parent").isNotNull()))
        n_children, n_internal = children.agg(
            F.count("*"), F.count_if(F.col("degree") > 1)
        ).first()
        if not n_internal:
            return edges
        parents = with_join_hint(children.select(DOC_ID, "parent"), n_children)
        with_parents = edges.join(parents, DOC_ID).join(
            parents.toDF(COMPONENT, "far_parent"), COMPONENT, "left"
        )
        new_src = F.when(F.col(COMPONENT) == F.col("parent"), F.col(DOC_ID)).otherwise(
            F.col("parent")
        )
        edges = _canonicalize_edges(
            with_parents, new_src, F.coalesce("far_parent", COMPONENT)
        )


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias(DOC_ID), F.least(src, dst).alias(COMPONENT)
    return stored(edges.filter(src != dst).select(*endpoints).distinct())
