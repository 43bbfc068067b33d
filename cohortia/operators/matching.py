"""Matching topics to segments: kept topic terms, similarity-weighted scores and rankings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType
from pyspark.sql.window import Window

from cohortia.functions.stats import llr
from cohortia.session import checkpoint

ROUND_PLACES = 12
_DOCUMENTS_AT_ONCE = 100_000
_SEGMENTS_AT_ONCE = 32


def topic_words(topic_terms: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Non-zero topic weights with term ids resolved to words: ``(topic_id, term, prob)``."""
    return (
        topic_terms.filter(F.col("prob") != 0)
        .join(dictionary.select("term_id", "term"), "term_id")
        .select("topic_id", "term", "prob")
    )


def normalise_topics(model_terms: DataFrame) -> DataFrame:
    """``(topic_id, term, weight)`` to ``(topic_id, term, prob)`` with ``prob = weight / topic total``."""
    totals = model_terms.groupBy("topic_id").agg(F.sum("weight").alias("_t"))
    return model_terms.join(totals, "topic_id").select(
        "topic_id", "term", F.when(F.col("_t") > 0, F.col("weight") / F.col("_t")).otherwise(F.lit(0.0)).alias("prob"))


def top_terms_by_mass(topic_words: DataFrame, pct: float = 80.0) -> DataFrame:
    """Per topic the shortest heaviest-first prefix whose mass reaches ``pct/100``, crossing term included.

    Terms are ordered by probability descending, ties by term; a term is kept while the mass before
    it (rounded to 12 places) is below the threshold, so at least one term is kept and all of them
    when the threshold is never reached.  Probabilities are not renormalised.

    A topic can hold the whole vocabulary, so no task sorts one.  Terms are dealt into ranges of that order, the
    count and mass of each range tell where it starts, and only ranges that start below the threshold
    are sorted, each by itself.
    """
    if not 0 < pct <= 100:
        raise ValueError("pct must be in (0, 100]")
    threshold = F.lit(round(pct / 100.0, ROUND_PLACES))
    ranges = checkpoint(  # ranges come from a sample, so they must not be drawn again
        topic_words.filter(F.col("prob") != 0).select("topic_id", "term", "prob")
        .repartitionByRange("topic_id", F.desc("prob"), F.asc("term"))
        .withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy("topic_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.groupBy("topic_id", "_range").agg(F.count(F.lit(1)).alias("_n"), F.sum("prob").alias("_mass"))
        .select("topic_id", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_terms_before"),
                F.coalesce(F.sum("_mass").over(earlier), F.lit(0.0)).alias("_mass_before"))
        .filter((F.col("_terms_before") == 0) | (F.round("_mass_before", ROUND_PLACES) < threshold))
    )
    order = Window.partitionBy("topic_id", "_range").orderBy(F.desc("prob"), F.asc("term"))
    inside = F.coalesce(F.sum("prob").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return (
        ranges.join(starts, ["topic_id", "_range"])
        .withColumn("rank", F.col("_terms_before") + F.row_number().over(order))
        .withColumn("_before", F.col("_mass_before") + inside)
        .filter((F.col("rank") == 1) | (F.round("_before", ROUND_PLACES) < threshold))
        .select("topic_id", "term", "prob", F.col("rank").cast("int"))
    )


def similarity_pairs(words: DataFrame, keywords: DataFrame, bucket_size: int = 100) -> DataFrame:
    """Every distinct (word, keyword) pair of the two word lists.

    Keywords are spread over hash buckets of about ``bucket_size``, each word is copied once per bucket, and the
    two sides meet in an equi-join on the bucket, so no list is held whole anywhere.
    """
    kws = keywords.select("keyword").distinct()
    buckets = kws.count() // bucket_size + 1
    spread = kws.withColumn("_b", F.pmod(F.xxhash64("keyword"), F.lit(buckets)))
    every = F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))
    copies = words.select("word").distinct().select("word", F.explode(every).alias("_b"))
    return copies.join(spread, "_b").select("word", "keyword")


def topic_segment_scores(top_terms: DataFrame, segments: DataFrame, similarity: DataFrame, pct: float = 80.0,
                         topics: DataFrame | None = None) -> DataFrame:
    """``score(t, s) = mean over the keyword list of [sum_w min(1, sim(w, kw)) p(w|t)] / (pct/100)``.

    Zero similarities contribute nothing, so only positive pairs are joined: terms to keywords,
    summed per (topic, keyword), then to the segments' keyword multiplicities.  Every (topic,
    segment) pair gets a row, for the topics of ``topics`` (``topic_id``; by default those with
    kept terms); the topic ids, at most K of them, travel as one array value.
    """
    scale = pct / 100.0
    sims = similarity.filter(F.col("sim") > 0).select(F.col("word").alias("term"), "keyword", F.least(F.lit(1.0), F.col("sim")).alias("sim"))
    per_keyword = (
        top_terms.select("topic_id", "term", "prob").join(sims, "term")
        .groupBy("topic_id", "keyword").agg(F.sum(F.col("sim") * F.col("prob")).alias("s"))
    )
    seg_kw = (
        segments.select("segment_id", F.explode("keywords").alias("keyword"))
        .groupBy("segment_id", "keyword").agg(F.count(F.lit(1)).alias("mult"))
    )
    sizes = segments.select("segment_id", F.size("keywords").alias("n_kw"))
    sums = (
        per_keyword.join(seg_kw, "keyword")
        .groupBy("topic_id", "segment_id").agg(F.sum(F.col("s") * F.col("mult")).alias("total"))
    )
    topic_ids = (topics if topics is not None else top_terms).select("topic_id").distinct().agg(
        F.collect_list("topic_id")).scalar()
    grid = sizes.select("segment_id", "n_kw", F.explode(topic_ids).alias("topic_id"))
    return grid.join(sums, ["topic_id", "segment_id"], "left").select(
        F.col("topic_id").cast("int"), F.col("segment_id").cast("long"),
        (F.coalesce(F.col("total"), F.lit(0.0)) / F.col("n_kw") / F.lit(scale)).alias("score"),
    )


def rank_segments_per_topic(scores: DataFrame, top: int | None = None) -> DataFrame:
    """``topic_rank``: segments by descending score (12 places), ties by ascending segment id."""
    w = Window.partitionBy("topic_id").orderBy(F.desc(F.round("score", ROUND_PLACES)), F.asc("segment_id"))
    out = scores.withColumn("topic_rank", F.row_number().over(w))
    return out if top is None else out.filter(F.col("topic_rank") <= top)


def rank_topics_per_segment(scores: DataFrame, top: int | None = None) -> DataFrame:
    """``segment_rank``: topics by descending score (12 places), ties by ascending topic id."""
    w = Window.partitionBy("segment_id").orderBy(F.desc(F.round("score", ROUND_PLACES)), F.asc("topic_id"))
    out = scores.withColumn("segment_rank", F.row_number().over(w))
    return out if top is None else out.filter(F.col("segment_rank") <= top)


def best_segment_per_topic(ranked: DataFrame) -> DataFrame:
    return ranked.filter(F.col("topic_rank") == 1).select("topic_id", "segment_id", "score")


def align_topics(learned: DataFrame, earlier: DataFrame, k: int) -> DataFrame:
    """Pair each learned topic with the earlier topic of the closest term distribution.

    Both inputs are ``(topic_id, term, prob)`` with topics ``0..k-1``.  ``distance`` is half the summed absolute
    difference over all terms, a missing term counting 0; ties go to the lowest id.  ``mutual`` marks pairs that
    are closest from both sides.  Earlier topics without any mass take no part.  Each term gives k x k
    differences, summed before the shuffle.
    """
    def by_term(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("term").agg(F.array(*[
            F.sum(F.when(F.col("topic_id") == t, F.col("prob")).otherwise(0.0)) for t in range(k)]).alias(name))

    none = F.array_repeat(F.lit(0.0), k)
    both = by_term(learned, "p").join(by_term(earlier, "q"), "term", "full_outer").select(
        F.coalesce("p", none).alias("p"), F.coalesce("q", none).alias("q"))
    pairs = (
        both.select("q", F.posexplode("p").alias("learned_topic", "p"))
        .select("learned_topic", "p", F.posexplode("q").alias("prior_topic", "q"))
        .groupBy("learned_topic", "prior_topic")
        .agg(F.round(F.sum(F.abs(F.col("p") - F.col("q"))) / 2, 12).alias("distance"), F.sum("q").alias("mass"))
        .filter(F.col("mass") > 0)
    )
    to_prior = Window.partitionBy("learned_topic").orderBy("distance", "prior_topic")
    to_learned = Window.partitionBy("prior_topic").orderBy("distance", "learned_topic")
    return (
        pairs.withColumn("mutual", F.row_number().over(to_learned) == 1)
        .withColumn("_place", F.row_number().over(to_prior)).filter(F.col("_place") == 1)
        .select("learned_topic", "prior_topic", "distance", "mutual")
    )


def _best_of_portion(ids: np.ndarray, theta: np.ndarray, segments: np.ndarray, scores: np.ndarray,
                     top: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(segment ids, document ids, fits)`` of the best documents of a portion, some segments at a time."""
    order = np.argsort(ids, kind="stable")
    ids, theta = ids[order], theta[order]
    for low in range(0, len(segments), _SEGMENTS_AT_ONCE):
        block = scores[low:low + _SEGMENTS_AT_ONCE]
        fits = np.zeros((len(block), len(ids)))
        for t in range(theta.shape[1]):  # topic by topic, so that a sum doesn't depend on the portion
            fits += block[:, t, None] * theta[None, :, t]
        fits = np.round(fits, 9)
        rows = []
        for fit in fits:
            if len(fit) > top:
                cut = np.partition(fit, len(fit) - top)[len(fit) - top]
                above, level = np.flatnonzero(fit > cut), np.flatnonzero(fit == cut)
                best = np.concatenate([above, level[:top - len(above)]])  # ids ascend, so ties go to the lowest
            else:
                best = np.arange(len(fit))
            rows.append(best[fit[best] > 0])
        sizes = [len(best) for best in rows]
        yield (np.repeat(segments[low:low + _SEGMENTS_AT_ONCE], sizes), ids[np.concatenate(rows)],
               np.concatenate([fit[best] for fit, best in zip(fits, rows)]))


def best_documents_per_segment(mixtures: DataFrame, scores: DataFrame, k: int, top: int, doc_col: str = "doc_id") -> DataFrame:
    """The ``top`` documents with the highest fit to each segment: ``(segment_id, doc_col, rank, fit)``.

    ``fit`` is the sum over topics of the document's probability ``theta[t]`` times the score of (t, segment), with
    9 places; ties go to the lower document id, and only positive fits count.  The K scores of every segment travel
    to each task, so the catalogue must fit in one (100,000 segments take about 10 MB).  A task multiplies portions
    of documents with blocks of segments and emits only the best of a portion, so the product of documents and
    segments is never written anywhere.
    """
    per_segment = scores.groupBy("segment_id").agg(F.array(*[
        F.coalesce(F.sum(F.when(F.col("topic_id") == t, F.col("score"))), F.lit(0.0)) for t in range(k)]).alias("scores"))
    catalogue = per_segment.toPandas()
    segments = catalogue["segment_id"].to_numpy(dtype=np.int64)
    table = np.array(catalogue["scores"].tolist(), dtype=np.float64).reshape(-1, k)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def flush() -> Iterator[pd.DataFrame]:
            rows = pd.concat(held)
            held.clear()
            theta = np.array(rows["theta"].tolist(), dtype=np.float64)
            for found in _best_of_portion(rows[doc_col].to_numpy(), theta, segments, table, top):
                yield pd.DataFrame(dict(zip(("segment_id", doc_col, "fit"), found)))

        for batch in batches:
            if len(batch):
                held.append(batch)
            if sum(map(len, held)) >= _DOCUMENTS_AT_ONCE:
                yield from flush()
        if held:
            yield from flush()

    rows = mixtures.select(doc_col, "theta")
    order = Window.partitionBy("segment_id").orderBy(F.desc("fit"), F.asc(doc_col))
    schema = StructType([StructField("segment_id", LongType()), rows.schema[doc_col], StructField("fit", DoubleType())])
    found = rows.mapInPandas(best, schema) if len(segments) else rows.sparkSession.createDataFrame([], schema)
    return (
        found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        .select("segment_id", doc_col, "rank", "fit")
    )


def distinctive_terms(doc_terms: DataFrame, groups: DataFrame, top: int, doc_col: str = "doc_id",
                      group_col: str = "segment_id") -> DataFrame:
    """The ``top`` terms that set each group of documents apart: ``(group_col, term, rank, users, lift, llr)``.

    ``doc_terms`` has each (document, term) once and ``groups`` the group of each document.  Terms must be more
    frequent in the group than overall; they are ordered by Dunning's log-likelihood ratio (6 places), ties by term.
    """
    members = doc_terms.join(groups, doc_col)
    sizes = members.select(doc_col, group_col).distinct().groupBy(group_col).agg(F.count(F.lit(1)).alias("m"))
    n = sizes.agg(F.sum("m")).scalar()
    counts = members.groupBy(group_col, "term").agg(F.count(F.lit(1)).alias("users"))
    overall = counts.groupBy("term").agg(F.sum("users").alias("with_term"))
    k11, m, both = F.col("users"), F.col("m"), F.col("with_term")
    order = Window.partitionBy(group_col).orderBy(F.desc(F.round("llr", 6)), F.asc("term"))
    return (
        counts.join(overall, "term").join(sizes, group_col).withColumn("n", n)
        .filter(k11 * F.col("n") > m * both)
        .withColumn("llr", llr(k11, m - k11, both - k11, F.col("n") - m - (both - k11)))
        .withColumn("lift", (k11 / m) / (both / F.col("n")))
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        .select(group_col, "term", "rank", "users", "lift", "llr")
    )
