"""Follow something that is handed on in order of time, such as money.

Every round hands on from the nodes that were reached, or reached earlier than
known so far, in the round before, and keeps the earliest hand-over per
receiver (an aggregate that is combined before the shuffle). No node can still
be reached before the earliest of these, so older hand-overs are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import ensure_checkpoint_dir


def earliest_arrivals(handovers: DataFrame, start: int) -> DataFrame:
    """Nodes reached from ``start``: (node, at, id, sender, steps).

    ``handovers`` has (id, at, sender, receiver). One counts if its sender is
    ``start`` or was reached before ``at``; of those that reach a node the
    earliest is returned, then the smallest id. ``handovers`` is read once a
    round, best from a table stored in order of ``at``.
    """
    ensure_checkpoint_dir(handovers.sparkSession)
    found = F.struct("at", "id", "sender", "steps")
    onward = handovers.where((F.col("receiver") != start) & (F.col("sender") != F.col("receiver")))
    first = onward.where(F.col("sender") == start).withColumn("steps", F.lit(1))
    reached = new = first.groupBy(F.col("receiver").alias("node")).agg(F.min(found).alias("by")).checkpoint()
    while True:
        since = new.agg(F.min("by.at")).first()[0]
        if since is None:
            return reached.select("node", "by.*")
        origin = new.select(F.col("node").alias("sender"), F.col("by.at").alias("since"),
                            (F.col("by.steps") + 1).alias("steps"))
        offers = (onward.where(F.col("at") > F.lit(since)).join(origin, "sender").where(F.col("at") > F.col("since"))
                        .groupBy(F.col("receiver").alias("node")).agg(F.min(found).alias("offer")))
        # the same hand-over comes again if its sender was reached in fewer or more steps than known
        order, known = F.struct("offer.at", "offer.id"), F.struct("by.at", "by.id")
        better = F.col("by").isNull() | (order < known) | ((order == known) & (F.col("offer.steps") != F.col("by.steps")))
        both = (reached.join(offers, "node", "full")
                       .withColumn("new", F.col("offer").isNotNull() & better)
                       .select("node", F.when(F.col("new"), F.col("offer")).otherwise(F.col("by")).alias("by"), "new")
                       .checkpoint())
        reached, new = both.drop("new"), both.where("new").drop("new")
