"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with.

    ``edges`` has columns ``a`` and ``b``. Nodes without an edge are not listed;
    every other node is, the roots included. Alternates two steps that hang
    neighbours onto the smallest one known (large-star and small-star), so long
    chains shrink by a constant factor each time. Hubs are joined, never gathered.
    """
    links = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(links), None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = links.union(both.filter("b < a").join(smallest, "a").select("a", F.col("m").alias("b")))
        links = links.filter("a != b").distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        hung = links.join(smallest, "a")
        links = materialize(
            hung.select("a", F.col("m").alias("b"))
            .union(hung.select(F.col("b").alias("a"), F.col("m").alias("b")))
            .filter("a != b")
            .distinct()
        )
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct()
    )
