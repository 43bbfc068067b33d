"""Token counts of a corpus for every context limit, from one exact histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortia.llm.bpe import PATTERN, default_ranks, load_encoder
from cohortia.tables import read_table


def _count_rows(path: str, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_encoder(path, pattern).count
        for batch in batches:
            lengths = [count(t.as_py() or "") for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["length"])
    return run


def length_histogram(docs: DataFrame, ranks_path: str, text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``(length, n_docs)``: documents by their exact number of tokens; null and empty texts have length 0."""
    lengths = docs.select(F.col(text_col).cast("string")).mapInArrow(_count_rows(ranks_path, pattern), "length long")
    return lengths.groupBy("length").agg(F.count(F.lit(1)).alias("n_docs"))


def context_table(histogram: DataFrame) -> DataFrame:
    """One row per length in the histogram, read as a context limit.

    ``docs_from`` and ``tokens_from`` count the documents at least that long and their tokens,
    ``tokens_cut`` the tokens that remain if all texts are cut to the limit, ``docs_share`` the share of documents
    no longer than it: the smallest length with a share of q or more is the q-quantile.  Only the
    histogram is ordered, which has a row per distinct length, not per document.
    """
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("length") * F.col("n_docs")
    return (
        histogram
        .withColumn("docs_from", F.sum("n_docs").over(longer)).withColumn("tokens_from", F.sum(tokens).over(longer))
        .withColumn("docs", F.sum("n_docs").over(everything)).withColumn("tokens", F.sum(tokens).over(everything))
        .select("length", "n_docs", "docs_from", "tokens_from",
                (F.col("tokens") - F.col("tokens_from") + F.col("length") * F.col("docs_from")).alias("tokens_cut"),
                ((F.col("docs") - F.col("docs_from") + F.col("n_docs")) / F.col("docs")).alias("docs_share")))


def tokens_at(table: DataFrame, limits: list[int]) -> DataFrame:
    """``(limit, tokens_cut, docs_longer)`` for any context limits, from a ``context_table``.

    Between two lengths of the table the total grows in a straight line, so the next longer length decides.
    """
    wanted = table.sparkSession.createDataFrame([(int(x),) for x in set(limits)], "limit long")
    total = table.agg(F.max("tokens_from")).first()[0] or 0
    after = F.struct("length", "tokens_cut", "docs_from", "n_docs")
    return (
        F.broadcast(wanted).join(table, F.col("length") >= F.col("limit"), "left").groupBy("limit").agg(F.min(after).alias("next"))
        .select("limit",
                F.coalesce(F.col("next.tokens_cut") - (F.col("next.length") - F.col("limit")) * F.col("next.docs_from"),
                           F.lit(total)).alias("tokens_cut"),
                F.coalesce(F.when(F.col("next.length") > F.col("limit"), F.col("next.docs_from"))
                           .otherwise(F.col("next.docs_from") - F.col("next.n_docs")), F.lit(0)).alias("docs_longer")))


def token_lengths(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """The context table of all documents under the multilingual byte-level vocabulary."""
    return context_table(length_histogram(read_table(spark, data_dir, "documents"), ranks_path or default_ranks()))
