"""Distributed connected components for graphs that need not fit on one machine."""

from __future__ import annotations

from itertools import count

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

from gaugelake.llm.common.tasks import store
from gaugelake.operators.lookups import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``root`` of each ``node``, given ``edges`` from ``one`` to ``other``.

    Two nodes share a root if and only if a path connects them. Each iteration contracts every node
    into the minimum of itself and its neighbours under a new pseudo-random ordering. This shrinks
    the graph by a constant factor per iteration, even if it is one long chain.
    """
    edges = store(_normalize_edges(edges))
    roots = None
    for iteration in count():
        mapping = store(_find_min_neighbours(edges, iteration))
        roots = (
            mapping if roots is None else store(_relabel_nodes(roots, "root", mapping))
        )
        edges = store(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "one", mapping), "other", mapping)
            )
        )
        if edges.isEmpty():
            return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("one", "other").alias("one"), greatest("one", "other").alias(
        "other"
    )
    return edges.filter(col("one") != col("other")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    sort_keys = (
        struct(
            xxhash64(endpoint, lit(iteration)).alias("place"),
            col(endpoint).alias("root"),
        )
        for endpoint in ("one", "other")
    )
    candidates = edges.select(
        explode(array("one", "other")).alias("node"), least(*sort_keys).alias("first")
    )
    return candidates.groupBy("node").agg(F.min("first")["root"].alias("root"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    targets = mapping.select(col("node").alias(column), col("root").alias("target"))
    joined = join_lookup(df, targets, [column], "left")
    return joined.withColumn(column, coalesce("target", column)).select(df.columns)
