"""Topic modelling by CVB0 over packed term vectors, with documents and model both spread over the cluster.

The corpus is packed once per run: documents are hashed into blocks of bounded size, and for every
term the blocks that use it are kept.  The model is a table with one row per term.  Each pass sends
a block only the model rows of its own terms, runs the NumPy kernel on the block and sums the
partial counts by term.  Only the K topic totals reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortia.functions import cvb0
from cohortia.functions.hashing import bkdr_hash
from cohortia.session import checkpoint

cloudpickle.register_pickle_by_value(cvb0)

# Vector entries of one block on average.  Larger blocks share more terms, so a pass sends fewer model rows.
BLOCK_ENTRIES = 1_000_000


def corpus_stats(weights: DataFrame, doc_col: str = "doc_id", term_col: str = "term_id") -> DataFrame:
    """One row: documents, terms with a non-zero weight, non-zero entries and total absolute weight."""
    return weights.agg(
        F.countDistinct(doc_col).alias("docs"),
        F.countDistinct(F.when(F.col("weight") != 0, F.col(term_col))).alias("terms"),
        F.count_if(F.col("weight") != 0).alias("nonzeros"),
        F.coalesce(F.sum(F.abs("weight")), F.lit(0.0)).alias("total_weight"),
    ).select(*[F.col(c).cast("long") for c in ("docs", "terms", "nonzeros")], "total_weight")


@dataclass
class Corpus:
    """Packed documents ``(block, doc_id, indices, values)`` and the blocks of every term ``(term_id, blocks)``."""

    docs: DataFrame
    term_blocks: DataFrame
    blocks: int

    def part(self, number: int) -> Corpus:
        """The documents of one part of a corpus that was packed in parts."""
        first, last = number * self.blocks, (number + 1) * self.blocks - 1
        inside = F.filter("blocks", lambda b: b.between(first, last))
        return Corpus(self.docs.filter(F.col("block").between(first, last)),
                      self.term_blocks.select("term_id", inside.alias("blocks")).filter(F.size("blocks") > 0), self.blocks)

    def where(self, condition: F.Column) -> Corpus:
        """The documents that meet a condition on ``doc_id``, in fewer blocks if they are few.

        Every block gets model rows for all of its terms, so small blocks would get the same rows again and again.
        """
        docs = self.docs.filter(condition)
        entries = docs.agg(F.coalesce(F.sum(F.size("indices")), F.lit(0))).first()[0]
        blocks = min(self.blocks, _block_count(docs, entries))
        part = F.floor(F.col("block") / self.blocks)
        docs = checkpoint(docs.withColumn("block", (part * blocks + _own_block("doc_id", blocks)).cast("int")))
        return Corpus(docs, _term_blocks(docs), blocks)

    def entries(self) -> DataFrame:
        """The documents as ``(doc_id, term_id, weight)`` rows again."""
        entry = F.explode(F.arrays_zip("indices", "values")).alias("e")
        return self.docs.select("doc_id", entry).select("doc_id", F.col("e.indices").alias("term_id"), F.col("e.values").alias("weight"))

    def starting_at(self, starts: DataFrame, everyone: bool = True) -> Corpus:
        """The corpus with ``starts(doc_id, start, rounds)``: mixtures to begin inference with, and how many rounds to run.

        Documents without a row begin evenly and run the usual number, or are left out unless ``everyone`` stays.
        """
        return Corpus(self.docs.join(starts, "doc_id", "left" if everyone else "inner"), self.term_blocks, self.blocks)


def _block_count(df: DataFrame, entries: int, block_entries: int = BLOCK_ENTRIES) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(entries / block_entries))


def _own_block(doc_col: str, blocks: int) -> F.Column:
    return F.pmod(F.xxhash64(doc_col), F.lit(blocks))


def _term_blocks(docs: DataFrame) -> DataFrame:
    # Repeated pairs go first: plain values are hashed, while many growing sets at once would be sorted.
    pairs = docs.select("block", F.explode("indices").alias("term_id")).distinct()
    return checkpoint(pairs.groupBy("term_id").agg(F.collect_list("block").alias("blocks")))


def pack_corpus(weights: DataFrame, doc_col: str = "doc_id", block_entries: int = BLOCK_ENTRIES,
                part_col: str | None = None, parts: int = 1, entries: int | None = None, unit_length: bool = False) -> Corpus:
    """Pack ``(doc, term_id, weight)`` rows, one sparse vector per document, in blocks of documents.

    With ``part_col``, an integer from 0 to ``parts - 1``, the rows of each part are packed in blocks of their own; see
    :meth:`Corpus.part`.  ``unit_length`` divides the weights of a document by their L2 norm.  ``entries`` says about how many
    rows there are; without it they are counted, which reads ``weights`` twice, so it should be materialised.
    """
    blocks = _block_count(weights, (weights.count() if entries is None else entries) / parts, block_entries)
    part = F.col(part_col) if part_col else F.lit(0)
    rows = weights.select(
        (part * blocks + _own_block(doc_col, blocks)).cast("int").alias("block"),
        F.col(doc_col).alias("doc_id"), "term_id", F.col("weight").cast("double").alias("weight"))
    # Dealt out by document first: before that, grouping would sort all rows only to find few of a document together.
    packed = rows.repartition("block", "doc_id").groupBy("block", "doc_id").agg(
        F.collect_list(F.struct("term_id", "weight")).alias("_e"), F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_norm"))
    values = F.col("_e.weight")
    if unit_length:
        values = F.when(F.col("_norm") > 0, F.transform(values, lambda x: x / F.col("_norm"))).otherwise(values)
    docs = checkpoint(packed.select("block", "doc_id", F.col("_e.term_id").alias("indices"), values.alias("values")))
    return Corpus(docs, _term_blocks(docs), blocks)


def seeded_weight(seed: int, topic: F.Column, term: F.Column) -> F.Column:
    """``(first 32 bits of md5('seed:topic:term') + 0.5) / 2^32``: in (0, 1), independent of partitioning."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), topic.cast("string"), term))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + F.lit(0.5)) / F.lit(4294967296.0)


def lda_init_model(dictionary: DataFrame, k: int, seed: int = 1234) -> DataFrame:
    """Seeded random counts for every topic and dictionary term: ``(topic_id, term_id, term, weight)``."""
    return (
        dictionary.select("term_id", "term", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("topic_id"))
        .select("topic_id", "term_id", "term", seeded_weight(seed, F.col("topic_id"), F.col("term")).alias("weight"))
    )


def seeded_counts(dictionary: DataFrame, k: int, seed: int = 1234) -> DataFrame:
    """The same counts with one row per term: ``(term_id, c0..c{K-1})``."""
    return dictionary.select("term_id", *[seeded_weight(seed, F.lit(t), F.col("term")).alias(c)
                                          for t, c in enumerate(count_columns(k))])


def model_on_dictionary(model_terms: DataFrame, dictionary: DataFrame, k: int) -> DataFrame:
    """A term-keyed model ``(topic_id, term, weight)`` restricted to the dictionary, as ``(topic_id, term_id, weight)``.

    Topics outside ``0..k-1`` and terms outside the dictionary are ignored.
    """
    return (
        model_terms.filter((F.col("topic_id") >= 0) & (F.col("topic_id") < k))
        .join(dictionary.select("term", "term_id"), "term")
        .groupBy("topic_id", "term_id").agg(F.sum("weight").alias("weight"))
    )


@dataclass
class TopicModel:
    """Counts ``(term_id, c0..c{K-1})``, absent terms counting 0, with topic totals and the dictionary size.

    Several models over one dictionary may stand side by side; ``sizes`` then lists their numbers of topics.
    """

    counts: DataFrame
    totals: np.ndarray
    vocabulary: int
    sizes: tuple[int, ...] | None = None


def count_columns(k: int) -> list[str]:
    return [f"c{t}" for t in range(k)]


def wide_counts(model: DataFrame, k: int) -> DataFrame:
    """``(topic_id, term_id, weight)`` rows as one row per term: ``(term_id, c0..c{K-1})``."""
    return model.groupBy("term_id").agg(*[
        F.sum(F.when(F.col("topic_id") == t, F.col("weight")).otherwise(0.0)).alias(c)
        for t, c in enumerate(count_columns(k))])


def topic_model(counts: DataFrame, k: int, vocabulary: int, sizes: tuple[int, ...] | None = None) -> TopicModel:
    """A model over materialised ``counts``; their K totals are summed here."""
    totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in count_columns(k)]).first()
    return TopicModel(counts, np.array(totals, dtype=np.float64), vocabulary, sizes)


def side_by_side(counts: DataFrame, vocabulary: int, sizes: tuple[int, ...]) -> TopicModel:
    """Models of the given sizes that all begin as the first topics of ``counts``."""
    topics = [t for size in sizes for t in range(size)]
    wide = counts.select("term_id", *[F.col(f"c{t}").alias(c) for t, c in zip(topics, count_columns(len(topics)))])
    return topic_model(wide, len(topics), vocabulary, sizes)


def _per_block(corpus: Corpus, model: TopicModel, kernel: Callable, alpha: float, eta: float, doc_iters: int,
               schema: str) -> DataFrame:
    """Run ``kernel`` on every block of documents with the model rows of its terms."""
    columns = count_columns(len(model.totals))
    rows = corpus.term_blocks.join(model.counts, "term_id", "left").select(
        F.explode("blocks").alias("block"), "term_id", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in columns])
    run = partial(kernel, totals=model.totals, eta=eta, vocabulary=model.vocabulary, alpha=alpha, iters=doc_iters,
                  sizes=model.sizes or (len(model.totals),))
    # A stated number, so that small blocks still run side by side; four places per block, so that few blocks share a task.
    docs = corpus.docs.repartition(4 * corpus.blocks, "block")
    return docs.groupBy("block").cogroup(rows.groupBy("block")).applyInArrow(
        lambda docs, terms: run(docs, terms), schema)


def lda_train_pass(corpus: Corpus, model: TopicModel, alpha: float, eta: float, doc_iters: int = 10) -> DataFrame:
    """One pass against the frozen ``model``: expected counts of a fresh model, ``(term_id, c0..c{K-1})``."""
    columns = count_columns(len(model.totals))
    parts = _per_block(corpus, model, cvb0.train_block, alpha, eta, doc_iters,
                       "term_id int, " + ", ".join(f"{c} double" for c in columns))
    return parts.groupBy("term_id").agg(*[F.sum(c).alias(c) for c in columns])


def doc_mixtures(corpus: Corpus, model: TopicModel, alpha: float, eta: float, doc_iters: int = 10) -> DataFrame:
    """Mixture of every document under the frozen ``model``, one row each: ``(doc_id, theta)``."""
    doc_type = corpus.docs.schema["doc_id"].dataType.simpleString()
    return _per_block(corpus, model, cvb0.infer_block, alpha, eta, doc_iters, f"doc_id {doc_type}, theta array<double>")


def doc_topic_inference(corpus: Corpus, model: TopicModel, alpha: float, eta: float, doc_iters: int = 10) -> DataFrame:
    """Mixtures with one row per document and topic: ``(doc_id, topic_id, prob)``."""
    mixtures = doc_mixtures(corpus, model, alpha, eta, doc_iters)
    return mixtures.select("doc_id", F.posexplode("theta").alias("topic_id", "prob"))


def lda_perplexity(corpus: Corpus, model: TopicModel, alpha: float, eta: float, doc_iters: int = 10) -> DataFrame:
    """One row ``(perplexity, docs, weight)``: summed document scores over summed weights, not exponentiated."""
    return _block_scores(corpus, model, alpha, eta, doc_iters).agg(
        (F.sum("score") / F.sum("weight")).alias("perplexity"),
        F.coalesce(F.sum("docs"), F.lit(0)).cast("long").alias("docs"),
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight"),
    )


def _block_scores(corpus: Corpus, model: TopicModel, alpha: float, eta: float, doc_iters: int) -> DataFrame:
    return _per_block(corpus, model, cvb0.score_block, alpha, eta, doc_iters,
                      "topics int, score double, weight double, docs long")


def perplexity_by_size(corpus: Corpus, model: TopicModel, alpha: float, eta: float, doc_iters: int = 10) -> DataFrame:
    """``(topics, perplexity, docs)`` for each of several models side by side, whose sizes differ; no rows without documents."""
    return _block_scores(corpus, model, alpha, eta, doc_iters).groupBy("topics").agg(
        (F.sum("score") / F.sum("weight")).alias("perplexity"), F.sum("docs").alias("docs"))


def holdout_flag(doc_id: F.Column, test_fraction: float) -> F.Column:
    """True for every ``1/fraction``-th document by the 31-bit id hash; a fraction of 0 holds out nothing."""
    if test_fraction <= 0:
        return F.lit(False)
    modulus = int(round(1.0 / test_fraction))
    return F.pmod(bkdr_hash(doc_id.cast("string")), F.lit(modulus)) == 0


def holdout_split(docs: DataFrame, test_fraction: float, doc_col: str = "doc_id") -> DataFrame:
    """``(doc_id, held_out)`` for each distinct document."""
    return docs.select(doc_col).distinct().withColumn("held_out", holdout_flag(F.col(doc_col), test_fraction))


def topic_term_distribution(model: DataFrame) -> DataFrame:
    """``prob = weight / topic total`` per row, unsmoothed; the topic total is a grouped sum joined back."""
    totals = model.groupBy("topic_id").agg(F.sum("weight").alias("_total"))
    return (
        model.join(totals, "topic_id")
        .withColumn("prob", F.when(F.col("_total") > 0, F.col("weight") / F.col("_total")).otherwise(F.lit(0.0)))
        .drop("_total")
    )


@dataclass
class FitResult:
    model: TopicModel
    perplexity: list[float | None] = field(default_factory=list)
    passes: int = 0


def converged(history: list[float], passes: int, min_iter: int | None, tol: float | None) -> bool:
    """True after the first pass beyond ``min_iter`` whose relative perplexity change is ``<= tol``."""
    if tol is None or min_iter is None or passes <= min_iter or len(history) < 2:
        return False
    prev, cur = history[-2], history[-1]
    if prev is None or cur is None:  # nobody is held out
        return False
    return prev != 0 and abs(prev - cur) / abs(prev) <= tol


def lda_fit(train: Corpus, model: TopicModel, alpha: float, eta: float, max_iter: int,
            doc_iters: int = 10, min_iter: int | None = None, tol: float | None = None,
            evaluate: Corpus | None = None, start_pass: int = 0, history: list[float | None] | None = None,
            keep_pass: Callable[[int, DataFrame], DataFrame] | None = None,
            record: Callable[[int, float | None], None] | None = None) -> FitResult:
    """Repeat passes from ``model``; each pass's expected counts replace it.

    With ``evaluate`` the perplexity of those documents is recorded after each pass; with ``tol``
    the loop stops after the first pass beyond ``min_iter`` whose relative change is at most
    ``tol``.  ``keep_pass(pass_no, counts)`` stores a pass's counts (a snapshot; else a checkpoint)
    and returns them as read back, so the next pass starts from stored data; ``record`` receives
    each perplexity.  A stopped run resumes by passing its last snapshot as ``model`` with
    ``start_pass`` and ``history``.
    """
    hist = list(history or [])
    p = start_pass
    while p < max_iter and not converged(hist, p, min_iter, tol):
        counts = lda_train_pass(train, model, alpha, eta, doc_iters)
        p += 1
        stored = keep_pass(p, counts) if keep_pass is not None else checkpoint(counts)
        model = topic_model(stored, len(model.totals), model.vocabulary, model.sizes)
        perp = None
        if evaluate is not None:
            perp = lda_perplexity(evaluate, model, alpha, eta, doc_iters).first()["perplexity"]
            hist.append(perp)
        if record is not None:
            record(p, perp)
    return FitResult(model=model, perplexity=hist, passes=p)


def faded_update(batch: Corpus, model: TopicModel, alpha: float, eta: float, doc_iters: int = 10,
                 model_weight: float = 1.0) -> DataFrame:
    """Counts of ``model`` times ``model_weight``, plus the expected counts of ``batch`` against that faded model."""
    columns = count_columns(len(model.totals))
    faded = model.counts.select("term_id", *[(F.col(c) * model_weight).alias(c) for c in columns])
    fresh = lda_train_pass(batch, TopicModel(faded, model.totals * model_weight, model.vocabulary), alpha, eta, doc_iters)
    return faded.unionByName(fresh).groupBy("term_id").agg(*[F.sum(c).alias(c) for c in columns])


def lda_online_update(batches: list[Corpus], model: TopicModel, alpha: float, eta: float, doc_iters: int = 10,
                      model_weight: float = 1.0) -> TopicModel:
    """Mini-batches in order: each is inferred against the old model times ``model_weight``, then added to it.

    A weight below 1 fades old counts, so that recent documents weigh more.
    """
    for batch in batches:
        counts = checkpoint(faded_update(batch, model, alpha, eta, doc_iters, model_weight))
        model = topic_model(counts, len(model.totals), model.vocabulary)
    return model
