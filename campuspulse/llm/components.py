"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuspulse.llm.text import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _smallest(links: DataFrame) -> DataFrame:
    """Per node the smallest of itself and what it links to; partly done before the shuffle."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _contract(edges: DataFrame) -> DataFrame:
    """Larger neighbours, then the node and its smaller neighbours, are linked to the smallest one."""
    links = _both_ways(edges)
    outer = links.filter("b > a").join(_smallest(links), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    down = outer.filter("a > b").distinct()
    low = _smallest(down)
    inner = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        low.select("a", F.col("low").alias("b")))
    return inner.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node of ``edges`` (``a``, ``b``).

    Each pass is a few joins and sums over the links; none gathers a component
    in one place.  It ends when a pass changes nothing.  An edge from a node to
    itself adds the node only.
    """
    nodes = _both_ways(edges).select(F.col("a").alias("node")).distinct()
    links, before = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                                .filter("a > b").distinct()), None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before or not now[0]:
            break
        links, before = cut_lineage(_contract(links)), now
    return nodes.join(links, nodes["node"] == links["a"], "left").select("node", F.coalesce("b", "node").alias("root"))
