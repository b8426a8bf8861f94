"""Connected components of a graph given as a table of edges.

Each round every node takes the smallest label among its own and its neighbours', and
then follows the label of that label.  Labels travel over doubling distances, so the number
of rounds follows the logarithm of a component's diameter.  Each round's labels are written
as a table, which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.frames import land


def component_labels(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has the columns ``a long`` and ``b long``; direction, repeated edges and
    loops make no difference, and edges with a null end are ignored.  Returns
    ``node long, label long``; no edges give an empty table.
    """
    edges = edges.where("a is not null and b is not null").select("a", "b")
    both = land(edges.union(edges.select("b", "a")).distinct(), "edges")
    labels = land(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        # the smallest label around each node; the maximum per node is taken on pre-aggregated rows
        around = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        own = labels.join(around, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = land(own.join(ahead, "label").select("node", "old", F.least("label", "next").alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("old <> label").isEmpty():
            return labels
