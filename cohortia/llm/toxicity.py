"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Texts without a label are a mixture of toxic and harmless, so treating them as harmless would teach a
classifier to miss what it looks for.  The risk used here subtracts the toxic share, the class prior, from the
unlabelled part; since that estimate can sink below zero on what the model has memorised, such steps are
undone (non-negative positive-unlabelled learning).  Several linear classifiers over word presence are trained
in parallel, each on other unlabelled texts, and averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.llm.shingles import text_blocks, word_hashes
from cohortia.tables import read_table

#: Words here are runs of letters; all bytes beyond ASCII count as letters.
_NO_LETTER = np.ones(256, dtype=bool)
_NO_LETTER[65:91] = _NO_LETTER[97:123] = _NO_LETTER[128:] = False


@dataclass(frozen=True)
class Training:
    """Each of ``members`` classifiers learns from ``positives`` toxic and ``unlabelled`` other texts at most."""

    members: int = 5
    positives: int = 3_000
    unlabelled: int = 4_000
    features: int = 200
    least_texts: int = 3
    steps: int = 400
    rate: float = 0.05
    decay: float = 0.002
    slack: float = 0.0
    seed: int = 5


@dataclass(frozen=True)
class LinearModel:
    """Weights of hashed words (ascending) and a bias; the logistic function of their sum is the score."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _word_presence(data, ends, words) -> tuple[np.ndarray, np.ndarray]:
    """``(text, column)`` for each of ``words`` that a text holds, once."""
    found, counts = word_hashes(data, ends, space=_NO_LETTER)
    owner = np.repeat(np.arange(len(ends)), counts)
    column = np.minimum(np.searchsorted(words, found), max(len(words) - 1, 0))
    hit = words[column] == found if len(words) else np.zeros(len(found), bool)
    pairs = np.unique(owner[hit] * max(len(words), 1) + column[hit])
    return pairs // max(len(words), 1), pairs % max(len(words), 1)


def fit_nnpu(x: np.ndarray, positive: np.ndarray, prior: float, how: Training) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with the sigmoid loss, by Adam steps."""
    a, u = x[positive], x[~positive]
    w, b = np.zeros(x.shape[1]), -1.0
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, how.steps + 1):
        pa_, pu = sigmoid(a @ w + b), sigmoid(u @ w + b)
        slope_a, slope_u = pa_ * (1 - pa_) / len(a), pu * (1 - pu) / len(u)
        # Loss of a positive is 1 - p, of a negative p; unlabelled negatives are what is left without the prior.
        rest = pu.mean() - prior * pa_.mean()
        up = lambda s, z: np.append(z.T @ s, s.sum())
        of_rest = up(slope_u, u) - prior * up(slope_a, a)
        grad = -prior * up(slope_a, a) + of_rest if rest >= -how.slack else -of_rest
        grad[:-1] += how.decay * prior * w
        mean = 0.9 * mean + 0.1 * grad
        square = 0.999 * square + 0.001 * grad * grad
        move = how.rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-10)
        w, b = w - move[:-1], b - move[-1]
    return w, b - _cut(a @ w + b, u @ w + b, prior)


def _cut(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """The threshold of least estimated error: missed positives weigh twice the prior, since each one found
    is also called toxic among the unlabelled."""
    steps = np.unique(np.concatenate([positive, unlabelled]))
    missed = np.searchsorted(np.sort(positive), steps) / len(positive)
    called = 1 - np.searchsorted(np.sort(unlabelled), steps) / len(unlabelled)
    best = int((2 * prior * missed + called).argmin())
    return float((steps[best] + steps[max(best - 1, 0)]) / 2)


def _train_member(how: Training, prior: float):
    def run(rows: pa.Table) -> pa.Table:
        positive = rows.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        words, owners, base = [], [], 0
        for row, data, ends in text_blocks(rows.column("text").combine_chunks()):
            found, counts = word_hashes(data, ends, space=_NO_LETTER)
            by = np.lexsort((found, owner := np.repeat(np.arange(row, row + len(ends)), counts)))
            found, owner = found[by], owner[by]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
            words.append(found[new])
            owners.append(owner[new])
        words, owners = np.concatenate(words), np.concatenate(owners)
        if not positive.any() or positive.all() or not len(words):
            return pa.table({"words": [b""], "weights": [b""], "bias": [-5.0]})
        vocabulary, column = np.unique(words, return_inverse=True)
        with_pos = np.bincount(column[positive[owners]], minlength=len(vocabulary))
        with_other = np.bincount(column[~positive[owners]], minlength=len(vocabulary))
        # How far apart the shares of toxic and other texts with a word are, in standard errors.
        p, q = positive.sum(), (~positive).sum()
        pooled = (with_pos + with_other + 1) / (p + q + 2)
        z = (with_pos / p - with_other / q) / np.sqrt(pooled * (1 - pooled) * (1 / p + 1 / q))
        z[with_pos + with_other < how.least_texts] = 0
        chosen = np.sort(np.argsort(-np.abs(z), kind="stable")[:how.features])
        number = np.full(len(vocabulary), -1)
        number[chosen] = np.arange(len(chosen))
        x = np.zeros((len(positive), len(chosen)), dtype=np.float32)
        hit = number[column] >= 0
        x[owners[hit], number[column[hit]]] = 1
        weights, bias = fit_nnpu(x, positive, prior, how)
        return pa.table({"words": [vocabulary[chosen].tobytes()], "weights": [weights.tobytes()], "bias": [float(bias)]})
    return run


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   how: Training = Training()) -> LinearModel:
    """Learns from the texts that ``labels(id, toxic)`` marks as toxic, against texts of ``docs`` at large.

    The class prior is the toxic share of ``labels``.  The sample is bounded by ``how`` and drawn by a hash
    of the ids.  Without toxic texts the model calls nothing toxic.
    """
    labels = labels.where("toxic IS NOT NULL")
    counts = labels.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    n_toxic = counts["toxic"] or 0
    prior = min(0.5, max(0.001, n_toxic / max(1, counts["n"])))
    lot = F.xxhash64("doc", F.lit(how.seed))
    toxic = (labels.where("toxic = 1").select(F.col(id_col).alias("doc")).orderBy(lot).limit(how.positives)
             .withColumn("toxic", F.lit(True)))
    others = docs.select(F.col(id_col).alias("doc"))
    share = min(1.0, 1.2 * how.members * how.unlabelled / max(1, others.count()))
    others = (others.where(F.pmod(lot, F.lit(1_000_000)) < share * 1_000_000).orderBy(lot)
              .limit(how.members * how.unlabelled).withColumn("toxic", F.lit(False)))
    # At most members * unlabelled + positives ids, whatever the size of the corpus.
    chosen = F.broadcast(toxic.union(others))
    every = F.sequence(F.lit(0), F.lit(how.members - 1))
    sample = (docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")).join(chosen, "doc")
              .withColumn("member", F.explode(F.when(F.col("toxic"), every).otherwise(
                  F.array(F.pmod(F.xxhash64("doc"), F.lit(how.members)).cast("int")))))
              .select("member", "toxic", "text"))
    rows = sample.groupBy("member").applyInArrow(_train_member(how, prior), "words binary, weights binary, bias double").collect()
    if not rows:
        return LinearModel(np.zeros(0, np.uint64), np.zeros(0), -5.0)
    words = np.concatenate([np.frombuffer(r["words"], np.uint64) for r in rows])
    weights = np.concatenate([np.frombuffer(r["weights"]) for r in rows]) / len(rows)
    known, at = np.unique(words, return_inverse=True)
    return LinearModel(known, np.bincount(at, weights, minlength=len(known)), sum(r["bias"] for r in rows) / len(rows))


def _score_rows(model: LinearModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, ends in text_blocks(batch.column(batch.num_columns - 1)):
                owner, column = _word_presence(data, ends, model.words)
                total = model.bias + np.bincount(owner, model.weights[column], minlength=len(ends))
                score = 1 / (1 + np.exp(-np.clip(total, -40, 40)))
                yield pa.RecordBatch.from_arrays([*(c.slice(row, len(ends)) for c in batch.columns[:-1]), pa.array(score)],
                                                 [*batch.schema.names[:-1], "score"])
    return run


def score_toxicity(docs: DataFrame, model: LinearModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and ``score`` from 0 to 1 for each whole text; null and empty texts get the base score."""
    rows = docs.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(keep)), F.col(text_col).cast("string").alias("text"))
    kinds = "".join(f"k{i} {rows.schema[i].dataType.simpleString()}, " for i in range(len(keep)))
    return rows.mapInArrow(_score_rows(model), f"{kinds}score double").toDF(*keep, "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without the fifth of the documents that is held out for testing."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
