"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortia.session import checkpoint, checkpoint_dir


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table beside the checkpoints.

    A checkpoint keeps the size that the optimiser guessed.  A join multiplies the guesses of its sides, so over many rounds
    they would grow to numbers of millions of digits; a table is as large as its files.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/components-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links(a, b)``; a component is named by its smallest node.

    In each round every node moves to its neighbour of lowest priority, or stays if it is lower itself,
    and links between nodes that now stand together go.  Priorities are hashed anew in each round, so a
    constant share of the nodes disappears whatever the shape of the graph, chains included.  All steps
    are joins and pre-aggregated minima: no neighbourhood is ever gathered.
    """
    edges = _written(links.select("a", "b").where("a <> b").distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    place = nodes.withColumn("label", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        low = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("p"), F.col(c).alias("v"))
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = (both.groupBy("a").agg(F.min(low("b")).alias("m"))
                 .select(F.col("a").alias("old"), F.least(F.col("m"), low("a"))["v"].alias("new")))
        moves = checkpoint(moves)
        edges = _written(
            edges.join(moves, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
            .join(moves, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
            .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        place = _written(place.join(moves, F.col("label") == F.col("old"), "left")
                         .select("node", F.coalesce("new", "label").alias("label")))
    names = place.groupBy("label").agg(F.min("node").alias("component"))
    return place.join(names, "label").select("node", "component")
