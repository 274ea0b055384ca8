"""Connected components of an undirected graph given as an edge list.

Min-label propagation with DataFrames: every node starts with its own id as
label and repeatedly takes the smallest label among itself and its
neighbours, until no label changes.  After each propagation step every node
also takes its label's own label (pointer jumping), which halves long chains,
so a path of n nodes settles in about log n rounds instead of n.  Each round
is a few joins and one aggregation; the labels are written out after every
round so the plan stays short and a lost executor costs one round at most.
Labels of earlier rounds are deleted once the next ones are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.operators.lineage import cut_lineage, drop_stored


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id in its component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction).  Returns ``id`` and ``component``.  Labels only decrease and
    always name a node of the same component, so the loop ends, with each
    component labelled by its smallest id.
    """
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = cut_lineage(spark, both.where("src <> dst").distinct(), "edges")
    labels = nodes.select("id").distinct().withColumn("component", F.col("id"))
    labels = cut_lineage(spark, labels, "labels")
    while True:
        offers = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), F.col("component").alias("offer"))
        best = offers.groupBy("id").agg(F.min("offer").alias("offer"))
        updated = labels.join(best, "id", "left").select(
            "id", F.least("component", F.coalesce("offer", "component")).alias("component"))
        parent = updated.select(F.col("id").alias("_parent"), F.col("component").alias("_grand"))
        jumped = updated.join(parent, updated["component"] == parent["_parent"], "left").select(
            "id", F.least("component", F.coalesce("_grand", "component")).alias("component"))
        updated = cut_lineage(spark, jumped, "labels")
        changed = updated.join(labels.withColumnRenamed("component", "old"), "id").where(
            F.col("component") != F.col("old")).limit(1).count()
        drop_stored(spark, labels)
        labels = updated
        if changed == 0:
            drop_stored(spark, both)
            return labels
