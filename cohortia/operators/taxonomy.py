"""The word taxonomy: ancestors by repeated squaring of the parent relation, and Wu-Palmer similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortia.session import checkpoint


def taxonomy_nodes(hypernyms: DataFrame, senses: DataFrame) -> DataFrame:
    return (
        senses.select(F.col("synset_id").alias("node"))
        .unionByName(hypernyms.select(F.col("synset_id").alias("node")))
        .unionByName(hypernyms.select(F.col("parent_id").alias("node")))
        .distinct()
    )


def taxonomy_ancestors(hypernyms: DataFrame, senses: DataFrame) -> DataFrame:
    """``(synset_id, ancestor_id, distance, ancestor_depth)`` for every node and reachable ancestor.

    Shortest distances by repeated squaring: the table starts with every node as its own ancestor
    (distance 0) and every parent edge (distance 1); each round joins the table to itself on the
    middle node and keeps the shortest distance per pair, so after ``r`` rounds every shortest path
    of up to ``2^r`` edges is known.  Cycles only add longer paths, which the minimum discards.  The
    loop stops when a round changes neither the pair count nor the distance total, which takes
    about ``log2(depth) + 1`` rounds instead of one per level.  Each round is checkpointed to cut
    lineage.  ``ancestor_depth`` is one more than the shortest distance to a root (a node without a
    parent), null when no root is reachable.
    """
    edges = hypernyms.select(F.col("synset_id").alias("child"), F.col("parent_id").alias("parent")).distinct()
    nodes = taxonomy_nodes(hypernyms, senses)
    start = nodes.select(F.col("node").alias("synset_id"), F.col("node").alias("ancestor_id"), F.lit(0).alias("distance")).unionByName(
        edges.filter(F.col("child") != F.col("parent")).select(
            F.col("child").alias("synset_id"), F.col("parent").alias("ancestor_id"), F.lit(1).alias("distance")))
    known = checkpoint(start.groupBy("synset_id", "ancestor_id").agg(F.min("distance").alias("distance")))
    stats = known.agg(F.count(F.lit(1)), F.sum("distance")).first()
    while True:
        near = known.alias("n")
        far = known.alias("f")
        longer = near.join(far, F.col("n.ancestor_id") == F.col("f.synset_id")).select(
            F.col("n.synset_id").alias("synset_id"), F.col("f.ancestor_id").alias("ancestor_id"),
            (F.col("n.distance") + F.col("f.distance")).alias("distance"))
        known = checkpoint(longer.groupBy("synset_id", "ancestor_id").agg(F.min("distance").alias("distance")))
        now = known.agg(F.count(F.lit(1)), F.sum("distance")).first()
        if tuple(now) == tuple(stats):
            break
        stats = now
    roots = nodes.join(edges, nodes["node"] == edges["child"], "left_anti").select(F.col("node").alias("root"))
    depth = (
        known.join(roots, known["ancestor_id"] == roots["root"])
        .groupBy("synset_id").agg((F.min("distance") + 1).alias("ancestor_depth"))
        .withColumnRenamed("synset_id", "ancestor_id")
    )
    return known.join(depth, "ancestor_id", "left").select(
        "synset_id", "ancestor_id", F.col("distance").cast("int"), F.col("ancestor_depth").cast("int"))


def most_common_senses(senses: DataFrame) -> DataFrame:
    """For each word and part of speech only the sense with the lowest ``sense_rank``."""
    return senses.groupBy("word", "pos").agg(F.min_by("synset_id", "sense_rank").alias("synset_id"))


def _reached(words: DataFrame, senses: DataFrame, ancestors: DataFrame) -> DataFrame:
    """The shortest distance from any sense of a word to each ancestor, by part of speech."""
    return (
        words.distinct().join(senses.select("word", "pos", "synset_id").distinct(), "word")
        .join(ancestors.filter(F.col("ancestor_depth").isNotNull()), "synset_id")
        .groupBy("word", "pos", "ancestor_id")
        .agg(F.min("distance").alias("distance"), F.max("ancestor_depth").alias("depth"))
    )


def word_similarity(pairs: DataFrame, senses: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Wu-Palmer similarity of each ``(word, keyword)`` pair.

    ``2 depth(a) / (dist(s1, a) + dist(s2, a) + 2 depth(a))`` maximised over same-part-of-speech
    sense pairs and shared ancestors with a known depth; 1 for identical words, 0 when nothing is
    shared.  Only the shortest distance to an ancestor can give the maximum, so senses are reduced to it
    before they meet.  Keying by the keyword as well as the ancestor means a shared root never gathers
    all pairs under one key.
    """
    pairs = pairs.select("word", "keyword").distinct()
    left = pairs.join(_reached(pairs.select("word"), senses, ancestors), "word")
    right = _reached(pairs.select(F.col("keyword").alias("word")), senses, ancestors).select(
        F.col("word").alias("keyword"), "pos", "ancestor_id", F.col("distance").alias("other"))
    twice = F.lit(2.0) * F.col("depth")
    scored = (
        left.join(right, ["keyword", "pos", "ancestor_id"])
        .groupBy("word", "keyword").agg(F.max(twice / (F.col("distance") + F.col("other") + twice)).alias("_s"))
    )
    return pairs.join(scored, ["word", "keyword"], "left").select(
        "word", "keyword",
        F.when(F.col("word") == F.col("keyword"), F.lit(1.0))
        .otherwise(F.least(F.lit(1.0), F.coalesce(F.col("_s"), F.lit(0.0)))).alias("sim"),
    )


def similar_pairs(words: DataFrame, keywords: DataFrame, senses: DataFrame, ancestors: DataFrame,
                  bucket_size: int = 20) -> DataFrame:
    """``(word, keyword, sim)`` for the pairs with a similarity above 0, as ``word_similarity`` defines it.

    Keywords stand in an inverted index under every ancestor they reach, and a word looks up its own ancestors, so pairs
    without a common one never meet.  Under an ancestor with many keywords, such as a root, these are spread over
    buckets of about ``bucket_size``.
    """
    words, keywords = words.select("word").distinct(), keywords.select("keyword").distinct()
    index = _reached(keywords.select(F.col("keyword").alias("word")), senses, ancestors).select(
        F.col("word").alias("keyword"), "pos", "ancestor_id", F.col("distance").alias("other"))
    buckets = index.groupBy("pos", "ancestor_id").agg(F.ceil(F.count(F.lit(1)) / bucket_size).alias("_n"))
    spread = index.join(buckets, ["pos", "ancestor_id"]).withColumn("_b", F.pmod(F.xxhash64("keyword"), F.col("_n"))).drop("_n")
    asked = _reached(words, senses, ancestors).join(buckets, ["pos", "ancestor_id"]).withColumn(
        "_b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)))
    twice = F.lit(2.0) * F.col("depth")
    shared = asked.join(spread, ["pos", "ancestor_id", "_b"]).select(
        "word", "keyword", (twice / (F.col("distance") + F.col("other") + twice)).alias("sim"))
    same = words.join(keywords, F.col("word") == F.col("keyword")).select("word", "keyword", F.lit(1.0).alias("sim"))
    return shared.unionByName(same).groupBy("word", "keyword").agg(F.least(F.lit(1.0), F.max("sim")).alias("sim"))
