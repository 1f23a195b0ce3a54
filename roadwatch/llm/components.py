"""Connected components of a graph held as a DataFrame of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.sources.storage import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``, both long.

    Randomised contraction: in each round every node moves onto the neighbour,
    or itself, with the smallest hash, and links within a node vanish.  The
    order changes each round, so the number of nodes falls by a constant factor
    whatever the graph looks like.  Each round is checkpointed, which keeps the
    plans short and survives lost executors.  ``component`` is one of the
    component's nodes, chosen by the hashes.
    """
    shared_dir(links.sparkSession)
    both = links.where("a <> b").union(links.where("a <> b").select("b", "a")).distinct()
    edges = both.checkpoint()
    members = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    turn = 0
    while not edges.isEmpty():
        turn += 1
        own, other = (F.xxhash64(name, F.lit(turn)) for name in ("a", "b"))
        nearest = F.min(F.struct(other.alias("rank"), F.col("b").alias("node")))
        moves = (
            edges.groupBy("a")
            .agg(nearest.alias("near"))
            .select(
                F.col("a").alias("from"),
                F.when(own < F.col("near.rank"), F.col("a")).otherwise(F.col("near.node")).alias("to"),
            )
            .checkpoint()
        )
        members = (
            members.join(moves, F.col("component") == F.col("from"), "left")
            .select("node", F.coalesce("to", "component").alias("component"))
            .checkpoint()
        )
        edges = (
            edges.join(moves, F.col("a") == F.col("from"))
            .select(F.col("to").alias("a"), "b")
            .join(moves, F.col("b") == F.col("from"))
            .select("a", F.col("to").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
    return members
