"""Connected components of links between rows, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.frames import settle


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id that can be reached) of every row that has a link.

    ``links`` has two columns of one type; direction and repeats don't matter.  In each round a row takes the
    smallest label among its neighbours and then that label's own label, so long chains halve.  The rounds end
    when no label changes.  Only counts reach the driver; an empty table gives an empty result.
    """
    a, b = links.columns
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    edges = settle(edges.unionAll(edges.select("b", "a")).distinct(), "links")
    labels = settle(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "components")
    while True:
        near = edges.join(labels, edges["b"] == labels["id"]).groupBy(F.col("a").alias("_a")).agg(F.min("component").alias("_near"))
        taken = labels.join(near, labels["id"] == near["_a"]).select("id", F.col("component").alias("was"), F.least("component", "_near").alias("label"))
        jump = labels.select(F.col("id").alias("_id"), F.col("component").alias("_next"))
        new = settle(taken.join(jump, taken["label"] == jump["_id"]).select("id", F.least("label", "_next").alias("component"), "was"), "components")
        changed = new.where("component <> was").limit(1).count()
        labels = new.select("id", "component")
        if not changed:
            return labels
