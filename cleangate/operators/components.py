"""Connected components of an undirected graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleangate.session import ensure_checkpoint_dir


def component_roots(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``src``, ``dst``) to the smallest node of its component.

    Returns ``node`` and ``root``.  Each round takes the smallest root among a
    node's neighbours and then the root's own root, so the distance left to
    the smallest node shrinks by half or more each round and long chains need
    few rounds.  Rounds are checkpointed to the shared folder: a lost executor
    costs at most the current round.  Nodes without edges are not returned.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where("src <> dst")
        .distinct()
        .checkpoint()
    )
    roots = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("root"))
    roots = roots.select("node", F.least("node", "root").alias("root")).checkpoint()
    while True:
        offers = both.join(roots, both["dst"] == roots["node"]).groupBy("src").agg(F.min("root").alias("offer"))
        nearer = roots.join(offers, roots["node"] == offers["src"]).select(
            "node", F.col("root").alias("old"), F.least("root", "offer").alias("via")
        )
        above = roots.select(F.col("node").alias("via"), F.col("root").alias("above"))
        updated = nearer.join(above, "via").select(
            "node", F.least("via", "above").alias("root"), (F.least("via", "above") < F.col("old")).alias("moved")
        ).checkpoint()
        roots = updated.select("node", "root")
        if updated.where("moved").isEmpty():
            return roots


def connected_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Give every node the smallest label of its component.

    ``labels`` has ``node`` and a ``label`` per node; ``edges`` has ``src``
    and ``dst`` node pairs (either direction suffices).
    """
    roots = component_roots(edges)
    rooted = labels.select("node", "label").join(roots, "node", "left").select(
        "node", "label", F.coalesce("root", "node").alias("root")
    )
    best = rooted.groupBy("root").agg(F.min("label").alias("label"))
    return rooted.select("node", "root").join(best, "root").select("node", "label")
