"""Connected components over an edge list, as iterated DataFrame joins.

Every node carries a label, at first itself. Each round a node learns the
smallest label among its neighbours (a hash aggregate with map-side combine, so
hub nodes do not gather their edges into one task), takes it, and also offers
it to the node its old label names. Whole groups thus merge at once instead of
one node at a time, and labels are then shortened by pointer jumping. Long
chains settle in about as many rounds as their length has binary digits.
Lineage is cut with ``checkpoint()`` every round so the plan stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import ensure_checkpoint_dir


def _label_total(labels: DataFrame):
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]


def _jumped(labels: DataFrame) -> DataFrame:
    """Follow every label to its own label."""
    parent = labels.select(F.col("node").alias("p"), F.col("label").alias("pl"))
    return (labels.join(parent, labels["label"] == parent["p"], "left")
                  .select("node", F.least("label", F.coalesce("pl", "label")).alias("label")))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return (node, component) where component is the smallest node id
    reachable from the node. ``edges`` are undirected; self loops are fine."""
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")).checkpoint()
    # labels only ever decrease, so a round changed something exactly when
    # the label total dropped: one aggregate, no join with the last round
    total = _label_total(labels)
    while True:
        near = (both.join(labels, both["b"] == labels["node"])
                    .groupBy("a").agg(F.min("label").alias("offer")))
        met = labels.join(near, labels["node"] == near["a"]).select("node", "label", "offer")
        hooked = (met.select(F.explode(F.array(
                        F.struct("node", F.least("label", "offer").alias("label")),
                        F.struct(F.col("label").alias("node"), F.col("offer").alias("label")))).alias("m"))
                     .select("m.*").groupBy("node").agg(F.min("label").alias("label")))
        labels = _jumped(_jumped(hooked)).checkpoint()
        new_total = _label_total(labels)
        if new_total == total:
            return labels.select("node", F.col("label").alias("component"))
        total = new_total
