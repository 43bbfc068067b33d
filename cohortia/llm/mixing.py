"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times, drawn from a Poisson distribution whose mean is the
repetition rate its source needs.  Draws are independent, so no source has to be ordered, ranked or gathered,
and they are a hash of the document's id, so a task that runs again repeats them.  Everything here is
DataFrame and SQL work inside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.session import checkpoint
from cohortia.tables import read_table

#: A source whose rate is higher draws several times with a part of the rate each.
_MOST_RATE = 32.0
#: Sources up to which their rates travel to each task; beyond, documents are joined to them by source.
_MOST_SOURCES = 100_000


def repetition_rates(docs: DataFrame, source_col: str = "source", weights: dict[str, float] | None = None,
                     flatten: float = 0.5, size: float = 1.0) -> DataFrame:
    """``(source, n, rate)``: mean repetitions that bring each source to its weight.

    ``weights`` are relative and count documents; sources that it lacks get none.  Without weights a source of
    n documents weighs ``n ** flatten``.  The mixture has about ``size`` times as many documents as came in.
    """
    sources = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(float(flatten)))
    else:
        pairs = [F.lit(x) for k, v in weights.items() for x in (str(k), float(v))]
        table = F.create_map(*pairs) if pairs else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(F.try_element_at(table, F.col("source").cast("string")), F.lit(0.0))
    weighed = checkpoint(sources.withColumn("weight", weight))
    n_docs, total = weighed.agg(F.sum("n"), F.sum("weight")).first()
    scale = size * n_docs / total if total else 0.0
    return weighed.select("source", "n", (F.lit(float(scale)) * F.col("weight") / F.col("n")).alias("rate"))


def _distribution(mean: str) -> str:
    """SQL for the cumulative Poisson probabilities of 0, 1, 2, ... until nothing is left in double precision."""
    return f"""aggregate(
        sequence(1, cast(ceil({mean} + 12 * sqrt({mean}) + 16) AS int)),
        named_struct('p', exp(-{mean}), 'up_to', array(exp(-{mean}))),
        (s, k) -> named_struct('p', s.p * {mean} / k, 'up_to', concat(s.up_to, array(element_at(s.up_to, -1) + s.p * {mean} / k))),
        s -> s.up_to)"""


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                weights: dict[str, float] | None = None, flatten: float = 0.5, size: float = 1.0,
                seed: int = 17, number_col: str | None = None) -> DataFrame:
    """The rows of ``docs``, each repeated by its draw, in random order.

    Documents without a source form one of their own.  Rows that repeat an id draw alike.  With
    ``number_col``, that column tells the repetitions of a row apart, replacing any column of this name.
    """
    rates = checkpoint(
        repetition_rates(docs, source_col, weights, flatten, size).where("rate > 0")
        .withColumn("draws", F.ceil(F.col("rate") / _MOST_RATE).cast("int"))
        .withColumn("mean", F.col("rate") / F.col("draws"))
        .select("source", "draws", F.expr(_distribution("mean")).alias("up_to")))
    if rates.count() <= _MOST_SOURCES:
        rates = F.broadcast(rates)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("of"))
    chance = (F.shiftrightunsigned(F.xxhash64("id", "draw", F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    copies = (
        rows.join(rates, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.col("draws"))))
        .withColumn("chance", chance)
        .withColumn("times", F.size(F.filter("up_to", lambda p: p < F.col("chance"))))
        .where("times > 0").select("row", "id", "draw", "times")
        .withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times"))))
        .withColumn("place", F.xxhash64("id", "draw", "time", F.lit(seed + 1))))
    shuffled = copies.repartition("place").sortWithinPartitions("place")
    number = F.when(F.col("draw") == 1, F.col("time")).otherwise((F.col("draw") - 1) * 1000 + F.col("time")).cast("long")
    added = [number.alias(number_col)] if number_col else []
    return shuffled.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != number_col), *added)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, mixed so that a source's share follows the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"), number_col="copy")
