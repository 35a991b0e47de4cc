"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked node reaches.

    `links` has long columns `a` and `b`; order, repeats and links of a node
    with itself don't matter. Returns `node` and `component_id`, one row per
    node that has a link, except the smallest node of each component.

    Each round hangs a node's lower neighbours on the lowest of them and then
    moves every node one step further down, so paths shorten by half or more.
    A round's links are written to the shared folder, which keeps the plan
    short and lets joins on well-connected nodes be split.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    while True:
        lowest = stored(edges.groupBy("high").agg(F.min("low").alias("root")), "roots")
        hung = lowest.select("high", F.col("root").alias("low"), F.lit(False).alias("new")).unionByName(
            edges.join(lowest, "high").where("low > root")
            .select(F.col("low").alias("high"), F.col("root").alias("low"), F.lit(True).alias("new")))
        below = lowest.select(F.col("high").alias("low"), "root")
        # Repeats may stay: no link becomes more than one, and the next round's minima take equal ones together.
        moved = hung.join(below, "low", "left").select(
            "high", F.coalesce("root", "low").alias("low"), (F.col("root").isNotNull() | F.col("new")).alias("new"))
        edges = stored(moved, "links")
        changed = edges.where("new").limit(1).count()
        edges = edges.select("high", "low")
        if not changed:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component_id"))
