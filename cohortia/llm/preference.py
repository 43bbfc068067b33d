"""A text classifier that joins naive Bayes and a support vector machine.

A text is the set of its n-grams: one and two words, and one to three word shapes (capitals, digits, trailing signs,
the same word again), which carry over to words never seen before.  Each n-gram counts as much as the logarithm of
how much more often it occurs in good than in bad texts.  On these values a linear model with hinge loss is fitted by
dual coordinate descent, several times on other texts, and averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.llm.shingles import lower_case, mix, span_hashes, text_blocks, word_spans
from cohortia.tables import read_table

_LOWER, _UPPER, _DIGIT, _SIGN = range(4)
_KIND = np.full(256, _SIGN, dtype=np.uint8)
_KIND[97:123] = _KIND[128:] = _LOWER
_KIND[65:91] = _UPPER
_KIND[48:58] = _DIGIT


@dataclass(frozen=True)
class Training:
    """N-grams fall into ``buckets`` by hash.  Ratios are counted over about ``counted`` labelled texts at most, and each
    of ``members`` models is fitted on about ``texts`` of them."""

    buckets: int = 1 << 18
    counted: int = 100_000
    members: int = 4
    texts: int = 4_000
    smoothing: float = 1.0
    cost: float = 1.0
    rounds: int = 20
    seed: int = 11


@dataclass(frozen=True)
class LinearModel:
    """Weights of n-gram buckets and a bias; ``ratios`` scale a text's n-grams before its length is evened out."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def _shapes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, again: np.ndarray) -> np.ndarray:
    """A small number for the look of each word."""
    kind = _KIND[data]

    def amount(of: int, most: int) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind == of, dtype=np.int32)])
        return np.minimum(total[stops] - total[starts], most)

    parts = ((kind[starts], 4), (kind[stops - 1], 4), (amount(_LOWER, 1), 2), (amount(_UPPER, 2), 3),
             (amount(_DIGIT, 1), 2), (amount(_SIGN, 3), 4), (again, 2))
    out = np.zeros(len(starts), np.uint64)
    for value, size in parts:
        out = out * np.uint64(size) + value.astype(np.uint64)
    return out


def ngram_sets(data: np.ndarray, ends: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, bucket)`` for every n-gram bucket of texts laid end to end, once for each text, in order."""
    starts, stops, counts = word_spans(data, ends)
    words = span_hashes(lower_case(data), starts, stops)
    owner = np.repeat(np.arange(len(ends)), counts)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    pairs = []
    for stream, longest in ((words, 2), (mix(_shapes(data, starts, stops, again)), 3)):
        gram = stream
        for size in range(1, longest + 1):
            inside = owner[size - 1:] == owner[:len(owner) - size + 1]
            pairs.append(owner[:len(inside)][inside] * buckets + (gram[inside] % np.uint64(buckets)).astype(np.int64))
            gram = mix(gram[:-1] * np.uint64(3) + stream[size:])
    found = np.unique(np.concatenate(pairs))
    return found // buckets, found % buckets


def _count_ngrams(buckets: int):
    """Texts with each n-gram, by class; one row for each bucket that a task has seen."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, buckets), np.int64)
        for batch in batches:
            good = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, ends in text_blocks(batch.column(1)):
                owner, bucket = ngram_sets(data, ends, buckets)
                of_good = good[row + owner]
                counts[0] += np.bincount(bucket[~of_good], minlength=buckets)
                counts[1] += np.bincount(bucket[of_good], minlength=buckets)
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
                                         ["bucket", "bad", "good"])
    return run


def log_ratios(counts: pa.Table, how: Training) -> np.ndarray:
    """The log-count ratio of every bucket; 0 for buckets without texts."""
    at = counts.column("bucket").to_numpy()
    share = []
    for name in ("good", "bad"):
        n = counts.column(name).to_numpy() + how.smoothing
        share.append(np.log(n / n.sum()))
    out = np.zeros(how.buckets, np.float32)
    out[at] = share[0] - share[1]
    return out


def _scaled(owner: np.ndarray, bucket: np.ndarray, ratios: np.ndarray, texts: int) -> np.ndarray:
    """Values of a text's n-grams, of length 1 together."""
    value = ratios[bucket].astype(np.float64)
    norm = np.sqrt(np.bincount(owner, value * value, minlength=texts))
    return value / np.where(norm > 0, norm, 1)[owner]


def fit_hinge(ends: np.ndarray, column: np.ndarray, value: np.ndarray, good: np.ndarray, columns: int,
              how: Training) -> tuple[np.ndarray, float]:
    """Weights and bias of least hinge loss by dual coordinate descent over sparse rows.

    Both classes weigh the same in total.
    """
    sign = np.where(good, 1.0, -1.0)
    most = how.cost * len(good) / 2 / np.where(good, good.sum(), (~good).sum())
    weights, bias, dual = np.zeros(columns), 0.0, np.zeros(len(good))
    starts = np.concatenate([[0], ends[:-1]])
    square = np.add.reduceat(np.append(value * value, 0.0), starts) * (ends > starts) + 1.0
    order = np.random.default_rng(how.seed)
    for _ in range(how.rounds):
        moved = 0.0
        for i in order.permutation(len(good)):
            at, x = column[starts[i]:ends[i]], value[starts[i]:ends[i]]
            slope = sign[i] * (weights[at] @ x + bias) - 1
            now = min(max(dual[i] - slope / square[i], 0.0), most[i])
            step = (now - dual[i]) * sign[i]
            if step:
                weights[at] += step * x
                bias += step
                dual[i] = now
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, bias


def _fit_member(ratios: np.ndarray, how: Training):
    def run(rows: pa.Table) -> pa.Table:
        good = rows.column("good").to_numpy(zero_copy_only=False).astype(bool)
        sizes, columns, values = [], [], []
        for _, data, ends in text_blocks(rows.column("text").combine_chunks()):
            owner, bucket = ngram_sets(data, ends, how.buckets)
            sizes.append(np.bincount(owner, minlength=len(ends)))
            columns.append(bucket)
            values.append(_scaled(owner, bucket, ratios, len(ends)))
        if good.all() or not good.any():
            weights, bias = np.zeros(how.buckets), 1.0 if good.all() else -1.0
        else:
            weights, bias = fit_hinge(np.cumsum(np.concatenate(sizes)), np.concatenate(columns), np.concatenate(values),
                                      good, how.buckets, how)
        return pa.table({"weights": [weights.astype(np.float32).tobytes()], "bias": [float(bias)]})
    return run


def train_preference(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     how: Training = Training()) -> LinearModel:
    """Learns from the texts of ``docs`` that ``labels(id, good)`` marks as good or not; null marks are left out.

    Larger tables of labels are thinned out to the sizes that ``how`` states, by a hash of the ids.  With labels of one
    class every text gets that class; without labels every score is 0.5.
    """
    labels = labels.where("good IS NOT NULL").select(F.col(id_col).alias("doc"), F.col("good").cast("boolean").alias("good"))
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    share = 1_000_000 / max(1, labels.count())
    lot = F.pmod(F.xxhash64("doc", F.lit(how.seed)), F.lit(1_000_000))
    # Both samples hold about `counted` ids at most, however many labels there are.
    counted = F.broadcast(labels.where(lot < how.counted * share))
    drawn = F.broadcast(labels.where(lot < how.members * how.texts * share))
    counts = (texts.join(counted, "doc").select("good", "text")
              .mapInArrow(_count_ngrams(how.buckets), "bucket long, bad long, good long")
              .groupBy("bucket").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    ratios = log_ratios(counts.toArrow(), how)  # at most one row for each bucket
    member = F.pmod(F.xxhash64("doc"), F.lit(how.members)).alias("member")
    fitted = (texts.join(drawn, "doc").select(member, "good", "text").repartition(how.members, "member")
              .groupBy("member").applyInArrow(_fit_member(ratios, how), "weights binary, bias double").collect())
    if not fitted:
        return LinearModel(ratios, np.zeros(how.buckets, np.float32), 0.0)
    weights = sum(np.frombuffer(r["weights"], np.float32) for r in fitted) / len(fitted)
    return LinearModel(ratios, weights, sum(r["bias"] for r in fitted) / len(fitted))


def _score_rows(model: LinearModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, ends in text_blocks(batch.column(batch.num_columns - 1)):
                owner, bucket = ngram_sets(data, ends, len(model.ratios))
                value = _scaled(owner, bucket, model.ratios, len(ends))
                margin = model.bias + np.bincount(owner, value * model.weights[bucket], minlength=len(ends))
                score = 1 / (1 + np.exp(-np.clip(2 * margin, -40, 40)))
                yield pa.RecordBatch.from_arrays([*(c.slice(row, len(ends)) for c in batch.columns[:-1]), pa.array(score)],
                                                 [*batch.schema.names[:-1], "score"])
    return run


def score_preference(docs: DataFrame, model: LinearModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and ``score`` from 0 to 1 for each whole text; null and empty texts get the base score."""
    rows = docs.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(keep)), F.col(text_col).cast("string").alias("text"))
    kinds = "".join(f"k{i} {rows.schema[i].dataType.simpleString()}, " for i in range(len(keep)))
    return rows.mapInArrow(_score_rows(model), f"{kinds}score double").toDF(*keep, "score")


def document_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt without the third of the documents that is held out for testing."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", (F.col("quality") == 1).alias("good"))
    model = train_preference(docs.where(~held_out), labels)
    return score_preference(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
