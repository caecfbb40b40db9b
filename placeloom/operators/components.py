"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.session import stored


def _stars(links: DataFrame) -> DataFrame:
    """Link every node, and its larger neighbours, to its smallest neighbour.

    `links` (node, other) holds each link in both directions or only from the
    larger to the smaller node; either way the components stay the same.
    """
    hubs = links.groupBy("node").agg(F.min("other").alias("low")).select(
        F.col("node").alias("hub"), F.least("node", "low").alias("low"))
    return links.join(hubs, F.col("node") == F.col("hub")).select("node", "other", "low")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links`, a table of two columns.

    component is the smallest node that links lead to. Each round first links
    the larger neighbours of a node to its smallest one, then the node and
    its smaller neighbours, until every component is a star around its
    smallest node; long chains shrink to a fraction each round. A frequent
    node only meets the rows that name it, which Spark can split. Links with
    a null end or from a node to itself are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    state = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                   .distinct(), "links")
    before = None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other")),
                         F.sum(F.pmod(F.xxhash64("other", "node"), F.lit(1 << 20)))).first()
        if mark == before:
            return state.select("node", F.col("other").alias("component")).union(
                state.select("other", "other").distinct())
        before = mark
        both = state.union(state.select("other", "node"))
        larger = _stars(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        smaller = _stars(larger.distinct())
        smaller = smaller.select("other", "low").union(smaller.select("node", "low")).toDF("node", "other")
        state = stored(smaller.where("node != other").distinct(), "links")
