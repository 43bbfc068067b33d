"""Text vectorisation over any ``(doc_id, text)`` table: tokens, dictionary, TF, TF-IDF, norms."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortia.functions.ids import dense_ids
from cohortia.functions.stats import llr
from cohortia.functions.text import tokens as token_column
from cohortia.session import checkpoint, stored


def tokenize_documents(docs: DataFrame, text_col: str = "text", analyzer=None) -> DataFrame:
    """``(doc_id, tokens)``; ``analyzer`` maps a text Column to an array Column (default tokeniser)."""
    analyse = analyzer or token_column
    return docs.select("doc_id", analyse(F.col(text_col)).alias("tokens"))


def explode_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.select("doc_id", F.explode("tokens").alias("term"))


def term_counts(tokens: DataFrame, min_support: int = 2) -> DataFrame:
    """Total occurrences of each term over the corpus (not document frequency), ``>= min_support``.

    A negative support falls back to 2.  The count is partially aggregated before the shuffle.
    """
    support = 2 if min_support < 0 else min_support
    return (
        explode_tokens(tokens).groupBy("term").agg(F.count(F.lit(1)).alias("term_count"))
        .filter(F.col("term_count") >= support)
    )


def ngrams_column(toks: Column, max_n: int) -> Column:
    """All 1..max_n-grams of a token array: for each position the unigram, then the longer grams."""
    n = F.size(toks)
    grams = F.transform(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: F.filter(
            F.transform(F.sequence(F.lit(1), F.lit(max_n)),
                        lambda k: F.when(i + k <= n, F.array_join(F.slice(toks, i + 1, k), " "))),
            lambda g: g.isNotNull()),
    )
    return F.when(n == 0, F.array().cast("array<string>")).otherwise(F.flatten(grams))


def ngram_expand(tokens: DataFrame, max_n: int) -> DataFrame:
    """``(doc_id, ngrams)``: at each position the unigram, then the bigram ... up to ``max_n``."""
    return tokens.select("doc_id", ngrams_column(F.col("tokens"), max_n).alias("ngrams"))


def phrase_counts(tokens: DataFrame, max_n: int = 2) -> DataFrame:
    """How often every document has each phrase of 1 to ``max_n`` adjacent tokens: ``(doc_id, head, tail, tf)``.

    ``tail`` is the phrase's last token and ``head`` what comes before it, joined by spaces; null for a single token.
    """
    size = F.size("tokens")
    phrases = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda end: F.transform(
        F.sequence(F.lit(0), F.least(F.lit(max_n), end) - 1), lambda before: F.struct(
            F.when(before > 0, F.array_join(F.slice("tokens", end - before, before), " ")).alias("head"),
            F.element_at("tokens", end).alias("tail")))))
    # Whole documents are shuffled, so that their phrases, several times as large, are counted where they are.
    return (
        tokens.filter(size > 0).repartition("doc_id").select("doc_id", F.explode(phrases).alias("p"))
        .groupBy("doc_id", "p.head", "p.tail").agg(F.count(F.lit(1)).alias("tf"))
    )


def phrase_text() -> Column:
    """The text of a ``(head, tail)`` phrase."""
    return F.concat_ws(" ", "head", "tail")


def llr_phrases(counts: DataFrame, min_support: int = 2, min_llr: float = 1.0) -> DataFrame:
    """Phrases of two or more tokens kept by support and Dunning's log-likelihood ratio: ``(ngram, ngram_count, llr)``.

    ``counts`` comes from :func:`phrase_counts`.  Head and tail totals count the occurrences of phrases with that head
    and with that tail; all lengths are counted together.  The phrases' totals are stored once; from them come three
    grouped sums joined on a term key and a one-row total.
    """
    grams = stored(counts.filter(F.col("head").isNotNull()).groupBy("head", "tail").agg(F.sum("tf").alias("k11")), "phrases")
    heads = grams.groupBy("head").agg(F.sum("k11").alias("head_total"))
    tails = grams.groupBy("tail").agg(F.sum("k11").alias("tail_total"))
    total = grams.agg(F.sum("k11")).scalar()
    scored = (
        grams.filter(F.col("k11") >= min_support)
        .join(heads, "head").join(tails, "tail")
        .withColumn("n_total", total)
        .withColumn("k12", F.col("head_total") - F.col("k11"))
        .withColumn("k21", F.col("tail_total") - F.col("k11"))
        .withColumn("k22", F.col("n_total") - F.col("head_total") - F.col("tail_total") + F.col("k11"))
        .withColumn("llr", llr(F.col("k11"), F.col("k12"), F.col("k21"), F.col("k22")))
    )
    return scored.filter(F.col("llr") >= min_llr).select(
        phrase_text().alias("ngram"), F.col("k11").cast("long").alias("ngram_count"), "llr")


def llr_collocations(tokens: DataFrame, min_support: int = 2, min_llr: float = 1.0, max_n: int = 2) -> DataFrame:
    """The phrases of 2 to ``max_n`` tokens that occur more often than chance; see :func:`llr_phrases`."""
    return llr_phrases(phrase_counts(tokens, max_n), min_support, min_llr)


def counted_corpus(tokens: DataFrame, min_support: int = 2, max_n: int = 1, min_llr: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """``(dictionary, tf)``: frequent terms with their ids, and how often each document has them.

    With ``max_n`` above 1 the phrases of up to so many tokens that pass the likelihood test are terms as well.  The texts are
    read and tokenised once: the counts by document are stored, and everything else comes from them.  A negative
    support falls back to 2.
    """
    support = 2 if min_support < 0 else min_support
    counts = stored(phrase_counts(tokens, max_n), "phrase_counts")
    terms = (
        counts.filter(F.col("head").isNull()).groupBy(F.col("tail").alias("term")).agg(F.sum("tf").alias("term_count"))
        .filter(F.col("term_count") >= support)
    )
    if max_n > 1:
        terms = terms.unionByName(llr_phrases(counts, support, min_llr).select(
            F.col("ngram").alias("term"), F.col("ngram_count").alias("term_count")))
    dictionary = checkpoint(term_dictionary(terms))
    tf = counts.select("doc_id", phrase_text().alias("term"), "tf").join(dictionary.select("term", "term_id"), "term")
    return dictionary, tf.select("doc_id", "term_id", "tf")


def term_dictionary(counts: DataFrame) -> DataFrame:
    """Dense ids 0..m-1 for the terms in ascending UTF-8 byte order: ``(term, term_id, term_count)``."""
    return dense_ids(counts, "term", "term_id").select("term", "term_id", F.col("term_count").cast("long"))


def tf_vectors(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(doc_id, term_id, tf)`` for dictionary terms; unknown terms are ignored, empty docs give no rows."""
    return (
        explode_tokens(tokens).join(dictionary.select("term", "term_id"), "term")
        .groupBy("doc_id", "term_id").agg(F.count(F.lit(1)).alias("tf"))
    )


def empty_vector_docs(tokens: DataFrame, tf: DataFrame) -> DataFrame:
    """Documents left without a vector."""
    return tokens.select("doc_id").join(tf.select("doc_id").distinct(), "doc_id", "left_anti")


def lp_normalize(weights: DataFrame, p: float, value_col: str = "tf", out_col: str = "weight") -> DataFrame:
    """Divide each document's weights by their Lp norm (``p >= 0`` or infinity; L0 counts non-zeros)."""
    if p < 0:
        raise ValueError("norm power must be >= 0")
    w = Window.partitionBy("doc_id")
    x = F.col(value_col).cast("double")
    if math.isinf(p):
        norm = F.max(F.abs(x)).over(w)
    elif p == 0:
        norm = F.count_if(x != 0).over(w).cast("double")
    elif p == 1:
        norm = F.sum(F.abs(x)).over(w)
    elif p == 2:
        norm = F.sqrt(F.sum(x * x).over(w))
    else:
        norm = F.pow(F.sum(F.pow(F.abs(x), p)).over(w), 1.0 / p)
    return weights.withColumn(out_col, F.when(norm > 0, x / norm).otherwise(x))


def log_normalize(weights: DataFrame, p: float, value_col: str = "tf", out_col: str = "weight") -> DataFrame:
    """``ln(1 + x) / (||x||_p * ln p)``; needs a finite ``p > 1``."""
    if not (p > 1 and math.isfinite(p)):
        raise ValueError("log normalisation needs a finite power above 1")
    w = Window.partitionBy("doc_id")
    x = F.col(value_col).cast("double")
    norm = F.sqrt(F.sum(x * x).over(w)) if p == 2 else F.pow(F.sum(F.pow(F.abs(x), p)).over(w), 1.0 / p)
    return weights.withColumn(out_col, F.log1p(x) / (norm * F.lit(math.log(p))))


def document_frequencies(tf: DataFrame) -> DataFrame:
    """``(term_id, df, n_docs)``: documents per term and the number of non-empty vectors."""
    dfs = tf.groupBy("term_id").agg(F.count(F.lit(1)).alias("df"))
    n_docs = tf.agg(F.countDistinct("doc_id")).scalar()
    return dfs.select("term_id", F.col("df").cast("long"), n_docs.cast("long").alias("n_docs"))


def prune_high_df(tf: DataFrame, max_df_sigma: float) -> DataFrame:
    """Drop terms with ``100 df / n`` above ``int(100 * sigma_mult * sqrt(sum df^2 / (m - 1)) / n)``.

    A single term has no spread to be judged by and stays.
    """
    dfs = document_frequencies(tf)
    cutoff = dfs.agg(F.floor(
        F.lit(100.0 * max_df_sigma) * F.sqrt(F.try_divide(F.sum(F.col("df") * F.col("df")), F.count(F.lit(1)) - 1))
        / F.first("n_docs"))).scalar()
    keep = dfs.filter(F.coalesce(F.lit(100.0) * F.col("df") / F.col("n_docs") <= cutoff, F.lit(True))).select("term_id")
    return tf.join(keep, "term_id", "left_semi")


def tfidf_vectors(tf: DataFrame, min_df: int = 1, max_df_pct: float = 99.0) -> DataFrame:
    """``sqrt(tf) * (1 + ln(n / (max(df, min_df) + 1)))``, dropping terms with ``100 df / n > max_df_pct``."""
    dfs = document_frequencies(tf)
    return (
        tf.join(dfs, "term_id")
        .filter(F.lit(100.0) * F.col("df") / F.col("n_docs") <= F.lit(float(max_df_pct)))
        .withColumn("weight", F.sqrt(F.col("tf").cast("double")) * (
            F.lit(1.0) + F.log(F.col("n_docs") / (F.greatest(F.col("df"), F.lit(min_df)) + F.lit(1)))))
        .drop("df", "n_docs")
    )


def pack_vectors(weights: DataFrame, dim: int | Column, value_col: str = "tf",
                 values_name: str = "tf_values") -> DataFrame:
    """One index-sorted sparse vector per document: ``(doc_id, size, indices, values)``."""
    packed = weights.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("term_id").alias("i"), F.col(value_col).cast("double").alias("v"))))
        .alias("_e"))
    size = dim if isinstance(dim, Column) else F.lit(int(dim))
    return packed.select(
        "doc_id", size.cast("int").alias("size"),
        F.transform("_e", lambda e: e["i"]).alias("indices"),
        F.transform("_e", lambda e: e["v"]).alias(values_name),
    )


def vectorize_corpus(docs: DataFrame, weight: str = "tfidf", min_support: int = 2, max_n: int = 1,
                     min_llr: float = 1.0, min_df: int = 1, max_df_pct: float = 99.0,
                     max_df_sigma: float = -1.0, norm: float | None = None, log_norm: bool = False,
                     analyzer=None) -> tuple[DataFrame, DataFrame]:
    """The whole vectoriser: returns ``(dictionary, weights)`` with ``weights(doc_id, term_id, weight)``.

    ``weight`` is ``'tf'`` or ``'tfidf'``; n-grams up to ``max_n`` join the dictionary when they pass
    the likelihood test; sigma pruning runs when ``max_df_sigma >= 0``; the norm is applied once,
    after pruning.
    """
    dictionary, tf = counted_corpus(tokenize_documents(docs, analyzer=analyzer), min_support, max_n, min_llr)
    if max_df_sigma >= 0:
        tf = prune_high_df(tf, max_df_sigma)
    if weight == "tfidf":
        out = tfidf_vectors(tf, min_df, max_df_pct)
    elif weight == "tf":
        out = tf.withColumn("weight", F.col("tf").cast("double"))
    else:
        raise ValueError("weight must be 'tf' or 'tfidf'")
    if norm is not None:
        out = (log_normalize if log_norm else lp_normalize)(out, norm, value_col="weight", out_col="weight")
    return dictionary, out.select("doc_id", "term_id", "weight")
