"""Inputs and shared intermediate tables of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.functions.text import tokens as token_column
from cohortia.operators import features as feat
from cohortia.operators.vectorize import lp_normalize, term_dictionary
from cohortia.session import checkpoint, run_folder
from cohortia.tables import DEFAULTS, RunConfig, read_table


def browse_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "browse_log")


def page_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_keywords")


def enriched(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """The windowed views with page keywords and the qualification flag."""
    return feat.enriched_actions(browse_log(spark, data_dir), page_keywords(spark, data_dir), cfg.action_type,
                                 cfg.as_of, cfg.span_minutes, cfg.lang_prefix, cfg.min_keywords)


def user_documents(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """``(uid, action_count, text)`` for every user in the window."""
    return feat.user_keyword_documents(enriched(spark, data_dir, cfg))


def page_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed pages as documents: ``doc_id`` = url, ``text`` = keywords."""
    return feat.processed_pages(page_keywords(spark, data_dir)).select(F.col("url").alias("doc_id"),
                                                                       F.col("keywords").alias("text"))


def page_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_corpus(spark, data_dir).select("doc_id", token_column(F.col("text")).alias("tokens"))


def user_term_counts(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULTS,
                     rows: DataFrame | None = None, keys: tuple[str, ...] = ("uid",)) -> DataFrame:
    """``(uid, term, count)``: unigram counts of every user document, or of the documents of other ``keys``.

    Each page is tokenised once; a user's count of a term is the sum over the pages they
    qualified on of visits times the page's count.  This equals tokenising the concatenated
    document (pages are joined by a space, which never merges tokens) without ever building a
    heavy user's text.  Pages are tokenised without first asking which ones were visited: that
    question would scan and join the log window a second time, and the log is the largest input.
    ``rows`` passes windowed rows a caller has already materialised.
    """
    visits = feat.user_url_visits(rows if rows is not None else enriched(spark, data_dir, cfg), keys)
    page_terms = (
        feat.processed_pages(page_keywords(spark, data_dir))
        .select("url", F.explode(token_column(F.col("keywords"))).alias("term"))
        .groupBy("url", "term").agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        visits.join(page_terms, "url")
        .groupBy(*keys, "term").agg(F.sum(F.col("visits") * F.col("c")).alias("count"))
    )


def user_dictionary(counts: DataFrame, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """The terms with at least ``min_support_users`` occurrences in user documents, with ids in byte order."""
    totals = counts.groupBy("term").agg(F.sum("count").alias("term_count"))
    return term_dictionary(totals.filter(F.col("term_count") >= cfg.min_support_users))


def user_vectors(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULTS,
                 keep: bool = True, rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(dictionary, vectors)`` of the user documents as the segment run builds them.

    Dictionary: terms with at least ``min_support_users`` occurrences, ids in byte order.
    Vectors: ``(uid, term, term_id, weight)``, counts divided by the document's L2 norm.  With
    ``keep`` both are checkpointed, since every topic job reads them several times.
    """
    if not keep:
        counts = user_term_counts(spark, data_dir, cfg, rows)
        dictionary = user_dictionary(counts, cfg)
        return dictionary, unit_vectors(counts, dictionary)
    dictionary, counts = stored_user_counts(spark, data_dir, cfg, rows)
    return dictionary, checkpoint(unit_vectors(counts, dictionary))


def stored_user_counts(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULTS,
                       rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(dictionary, counts)`` of the user documents, both checkpointed; the counts hold terms outside the dictionary too."""
    counts = checkpoint(user_term_counts(spark, data_dir, cfg, rows))
    return checkpoint(user_dictionary(counts, cfg)), counts


def unit_vectors(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(uid, term, term_id, weight)``: the counts of dictionary terms divided by the L2 norm of their document."""
    known = counts.join(dictionary.select("term", "term_id"), "term").withColumnRenamed("uid", "doc_id")
    return lp_normalize(known, 2.0, value_col="count", out_col="weight").select(
        F.col("doc_id").alias("uid"), "term", "term_id", "weight")


def write_table(df: DataFrame, spark: SparkSession, job: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet in a new run folder of ``job``; returns the path."""
    path = f"{run_folder(spark, job)}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
