"""Connected components of an edge table, in a few shuffles whatever the graph's shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import stable


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges``.

    ``edges`` has two columns of one orderable type, one row per undirected
    link.  Each round reconnects neighbours to the smallest node around them,
    first the larger ones and then the smaller ones, until every component is a
    star around its smallest node; long chains shrink geometrically.  Rows with
    a null end are ignored.  Returns ``node`` and ``component``; a node linked
    only to itself isn't listed.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))
    )
    links, before = stable(links.distinct()), None
    while True:
        links = stable(_small_star(_large_star(links)))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        before = now


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node among its neighbours and itself."""
    both = links.union(links.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest).distinct()
