"""Connected components of a link graph, as iterated DataFrame joins.

Every node starts labelled with itself.  Each round (1) sends each node's
label across its edges and keeps the minimum per node, then (2) jumps each
label to its own label's label.  Labels only decrease and stay inside the
component, so the loop ends when a round changes nothing; the jump step
halves chain lengths, so rounds grow with the log of the component diameter
rather than the diameter itself.

Each round's labels are checkpointed to the shared checkpoint folder, which
cuts the lineage (a lost executor recomputes one round, not all of them).
All steps are joins and grouped minimums: a giant component is one hot key,
which partial aggregation and adaptive skew-join splitting absorb.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.session import ensure_checkpoint_dir

log = logging.getLogger("waybill.graph")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int | None = None) -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the
    least node of its component.  ``max_rounds`` is a safety stop that raises
    rather than return a partial answer."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    undirected = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = undirected.groupBy("a").agg(F.min(F.least("a", "b")).alias("label")).withColumnRenamed("a", "node").checkpoint()
    rounds = 0
    while True:
        rounds += 1
        sent = undirected.join(labels.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "label")
        spread = labels.unionByName(sent).groupBy("node").agg(F.min("label").alias("label"))
        parent = spread.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = spread.join(parent, "label", "left").select("node", F.least("label", F.coalesce("grand", "label")).alias("label"))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        log.info("connected components: round %d, labels changed: %s", rounds, bool(changed))
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
