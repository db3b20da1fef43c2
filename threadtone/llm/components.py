"""Connected components of a document graph stored as an edge list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.llm.frames import materialize
from threadtone.operators.joins import skew_safe_join

LINKS_PER_TASK = 500_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Assign each ``doc_id`` the minimum id reachable via ``other`` as its ``component_id``.

    The document with the minimum id in each component is omitted. Each task first contracts its
    own bucket of edges. Large-star and small-star steps (Kiveris et al., 2014) then converge in a
    number of iterations logarithmic in the component size.
    """
    n_buckets = max(1, math.ceil(links.count() / links_per_task))
    edges = links.filter(F.col("doc_id") != F.col("other")).select(
        F.greatest("doc_id", "other").alias("child"),
        F.least("doc_id", "other").alias("parent"),
    )
    edges = materialize(
        edges.withColumn("share", F.pmod(F.xxhash64("child"), F.lit(n_buckets)))
        .groupBy("share")
        .applyInArrow(_contract, "child long, parent long")
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("doc_id", "component_id")


def _contract(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["child"].to_numpy(), edges["parent"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"child": nodes[children], "parent": nodes[roots[children]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return nodes.filter((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()


def _min_parents(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("child").alias(key)).agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = skew_safe_join(edges, _min_parents(edges, "parent"), "parent", "left")
    return joined.select(
        "child", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = skew_safe_join(edges, _min_parents(edges, "child"), "child")
    child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined.select(
        child.alias("child"), F.col("least").alias("parent")
    ).distinct()
