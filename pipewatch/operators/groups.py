"""Connected groups of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.session import ensure_checkpoint_dir


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links ``a`` - ``b``: nodes have equal labels, the
    smallest node among them, exactly where links lead from one to the other.

    Each round a node takes the smallest label among its neighbours' and then the label of
    the node its label names, which shortens long chains quickly.  Rounds end when no label
    changes; each is checkpointed, so a lost executor repeats one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    one_way = links.filter("a != b").select("a", "b")
    both = one_way.unionAll(one_way.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    labels = labels.checkpoint()
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "b"), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("_offer")))
        step = labels.join(offered, "node").select("node", F.col("label").alias("_old"),
                                                   F.least("label", "_offer").alias("label"))
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("_ahead"))
        labels = (step.join(ahead, "label", "left")
                  .select("node", "_old", F.least("label", "_ahead").alias("label"))).checkpoint()
        if labels.filter("label < _old").isEmpty():
            return labels.drop("_old")
        labels = labels.drop("_old")
