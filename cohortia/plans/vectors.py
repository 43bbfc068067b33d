"""Vectoriser jobs over the crawled page corpus, the user documents and a stand-alone text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.functions.text import STOP_WORDS
from cohortia.operators import lda
from cohortia.operators import reports
from cohortia.operators import vectorize as vec
from cohortia.plans.activity import USER_FEATURE_EXTRACT_SQL, bkdr_hash_sql
from cohortia.plans.common import page_corpus, page_tokens, user_documents, user_vectors, write_table
from cohortia.session import checkpoint
from cohortia.tables import DEFAULTS, read_table

STOP_WORDS_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)

# Token lists of the processed pages, as DuckDB computes them (letters/digits runs, stop words out).
PAGE_TOKENS_SQL = """
WITH p AS (SELECT url AS doc_id, keywords FROM page_keywords WHERE status = 'T'),
t AS (SELECT doc_id, unnest(regexp_extract_all(lower(coalesce(keywords, '')), '[\\p{L}\\p{Nd}]+')) AS term,
             generate_subscripts(regexp_extract_all(lower(coalesce(keywords, '')), '[\\p{L}\\p{Nd}]+'), 1) AS pos
      FROM p)
SELECT doc_id, term, pos FROM t
WHERE length(term) <= 255 AND term NOT IN ('a','an','and','are','as','at','be','but','by','for','if','in','into',
  'is','it','no','not','of','on','or','such','that','the','their','then','there','these','they','this','to','was',
  'will','with')
"""

# Token lists of the processed pages (empty list for a null or token-free text).
TOKENIZE_DOCUMENTS_SQL = f"""
SELECT url AS doc_id,
       list_filter(regexp_extract_all(lower(coalesce(keywords, '')), '[\\p{{L}}\\p{{N}}]+'),
                   lambda x: length(x) <= 255 AND NOT list_contains([{STOP_WORDS_SQL}], x)) AS tokens
FROM page_keywords WHERE status = 'T'
"""

NGRAM_EXPAND_SQL = f"""
WITH t AS ({TOKENIZE_DOCUMENTS_SQL})
SELECT doc_id, CASE WHEN len(tokens) = 0 THEN []::VARCHAR[] ELSE flatten(list_transform(range(1, len(tokens) + 1),
    lambda i: CASE WHEN i < len(tokens) THEN [tokens[i], tokens[i] || ' ' || tokens[i + 1]] ELSE [tokens[i]] END)) END
    AS ngrams
FROM t
"""

# Adjacent token pairs of every page, one row per occurrence.
_BIGRAMS_SQL = f"""
WITH t AS ({TOKENIZE_DOCUMENTS_SQL})
SELECT doc_id, tokens[i] AS head, tokens[i + 1] AS tail
FROM (SELECT doc_id, tokens, unnest(range(1, len(tokens))) AS i FROM t WHERE len(tokens) >= 2)
"""


def _xlx(x: str) -> str:
    return f"(CASE WHEN ({x}) > 0 THEN ({x}) * ln({x}) ELSE 0 END)"


def _h(*ks: str) -> str:
    return _xlx(" + ".join(ks)) + "".join(f" - {_xlx(k)}" for k in ks)


LLR_COLLOCATIONS_SQL = f"""
WITH o AS ({_BIGRAMS_SQL}),
g AS (SELECT head, tail, count(*) AS k11 FROM o GROUP BY head, tail),
h AS (SELECT head, sum(k11) AS ht FROM g GROUP BY head),
tl AS (SELECT tail, sum(k11) AS tt FROM g GROUP BY tail),
n AS (SELECT sum(k11) AS n FROM g),
k AS (SELECT head, tail, CAST(k11 AS DOUBLE) AS k11, CAST(ht - k11 AS DOUBLE) AS k12, CAST(tt - k11 AS DOUBLE) AS k21,
             CAST(n - ht - tt + k11 AS DOUBLE) AS k22
      FROM g JOIN h USING (head) JOIN tl USING (tail), n WHERE k11 >= 2),
s AS (SELECT head || ' ' || tail AS ngram, CAST(k11 AS BIGINT) AS ngram_count,
             2 * ({_h("k11 + k12", "k21 + k22")} + {_h("k11 + k21", "k12 + k22")} - ({_h("k11", "k12", "k21", "k22")})) AS llr
      FROM k)
SELECT ngram, ngram_count, llr FROM s WHERE llr >= 1.0
"""

COLLOCATION_VECTORS_SQL = f"""
WITH t AS ({TOKENIZE_DOCUMENTS_SQL}),
u AS (SELECT doc_id, unnest(tokens) AS term FROM t),
uc AS (SELECT term FROM u GROUP BY term HAVING count(*) >= 2),
b AS (SELECT ngram AS term FROM ({LLR_COLLOCATIONS_SQL})),
d AS (SELECT term, row_number() OVER (ORDER BY encode(term)) - 1 AS term_id FROM (SELECT term FROM uc UNION SELECT term FROM b)),
occ AS (SELECT doc_id, term FROM u UNION ALL SELECT doc_id, head || ' ' || tail FROM ({_BIGRAMS_SQL}))
SELECT doc_id, term, CAST(term_id AS INTEGER) AS term_id, CAST(count(*) AS BIGINT) AS tf
FROM occ JOIN d USING (term) GROUP BY doc_id, term, term_id
"""

TERM_COUNTS_SQL = f"""
WITH t AS ({PAGE_TOKENS_SQL})
SELECT term, CAST(count(*) AS BIGINT) AS term_count FROM t GROUP BY term HAVING count(*) >= 2
"""

TERM_DICTIONARY_SQL = f"""
WITH c AS ({TERM_COUNTS_SQL})
SELECT term, CAST(row_number() OVER (ORDER BY encode(term)) - 1 AS INTEGER) AS term_id, term_count FROM c
"""

TF_VECTORS_SQL = f"""
WITH t AS ({PAGE_TOKENS_SQL}), d AS ({TERM_DICTIONARY_SQL})
SELECT doc_id, term_id, CAST(count(*) AS BIGINT) AS tf FROM t JOIN d USING (term) GROUP BY doc_id, term_id
"""

DOCUMENT_FREQUENCIES_SQL = f"""
WITH tf AS ({TF_VECTORS_SQL})
SELECT term_id, CAST(count(*) AS BIGINT) AS df, CAST((SELECT count(DISTINCT doc_id) FROM tf) AS BIGINT) AS n_docs
FROM tf GROUP BY term_id
"""

LP_NORMALIZE_SQL = f"""
WITH tf AS ({TF_VECTORS_SQL})
SELECT doc_id, term_id, tf / max(tf) OVER (PARTITION BY doc_id) AS weight FROM tf
"""

LOG_NORMALIZE_SQL = f"""
WITH tf AS ({TF_VECTORS_SQL})
SELECT doc_id, term_id, ln(1 + tf) / (sqrt(sum(tf * tf) OVER (PARTITION BY doc_id)) * ln(2)) AS weight FROM tf
"""

TFIDF_VECTORS_SQL = f"""
WITH tf AS ({TF_VECTORS_SQL}), df AS ({DOCUMENT_FREQUENCIES_SQL})
SELECT doc_id, term_id, sqrt(tf) * (1 + ln(n_docs / (greatest(df, 1) + 1))) AS weight
FROM tf JOIN df USING (term_id) WHERE 100.0 * df / n_docs <= 99
"""

PRUNE_HIGH_DF_SQL = f"""
WITH tf AS ({TF_VECTORS_SQL}), df AS ({DOCUMENT_FREQUENCIES_SQL}),
c AS (SELECT floor(100.0 * sqrt(sum(df * df) / (count(*) - 1)) / max(n_docs)) AS cutoff, max(n_docs) AS n FROM df)
SELECT doc_id, term_id, tf FROM tf JOIN df USING (term_id), c WHERE 100.0 * df / n <= cutoff
"""


PACK_VECTORS_SQL = f"""
WITH tf AS ({TF_VECTORS_SQL}), d AS ({TERM_DICTIONARY_SQL})
SELECT doc_id, CAST((SELECT count(*) FROM d) AS INTEGER) AS size, list(term_id ORDER BY term_id) AS indices,
       list(CAST(tf AS DOUBLE) ORDER BY term_id) AS tf_values
FROM tf GROUP BY doc_id
"""

# Stand-alone corpus: English documents, support 2, TF-IDF without normalisation, max DF 99%.
VECTORIZE_CORPUS_SQL = f"""
WITH t AS (SELECT doc_id, unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\\p{{L}}\\p{{N}}]+'),
                  lambda x: length(x) <= 255 AND NOT list_contains([{STOP_WORDS_SQL}], x))) AS term
           FROM documents WHERE lang = 'en'),
c AS (SELECT term FROM t GROUP BY term HAVING count(*) >= 2),
d AS (SELECT term, row_number() OVER (ORDER BY encode(term)) - 1 AS term_id FROM c),
tf AS (SELECT doc_id, term, term_id, count(*) AS tf FROM t JOIN d USING (term) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT doc_id) AS n FROM tf)
SELECT CAST(doc_id AS BIGINT) AS doc_id, term, CAST(term_id AS INTEGER) AS term_id,
       sqrt(tf) * (1 + ln(n / (df + 1))) AS weight
FROM tf JOIN df USING (term), n WHERE 100.0 * df / n <= 99
"""

# As above, with phrases of two and three tokens that pass the likelihood test.
PHRASE_TFIDF_CORPUS_SQL = f"""
WITH t AS (SELECT doc_id, list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\\p{{L}}\\p{{N}}]+'),
                  lambda x: length(x) <= 255 AND NOT list_contains([{STOP_WORDS_SQL}], x)) AS tokens
           FROM documents WHERE lang = 'en'),
p AS (SELECT doc_id, tokens, unnest(range(1, len(tokens) + 1)) AS i FROM t),
o AS (SELECT doc_id, NULL AS head, tokens[i] AS tail FROM p
      UNION ALL SELECT doc_id, tokens[i - 1], tokens[i] FROM p WHERE i >= 2
      UNION ALL SELECT doc_id, tokens[i - 2] || ' ' || tokens[i - 1], tokens[i] FROM p WHERE i >= 3),
c AS (SELECT doc_id, head, tail, count(*) AS tf FROM o GROUP BY ALL),
g AS (SELECT head, tail, sum(tf) AS k11 FROM c WHERE head IS NOT NULL GROUP BY ALL),
k AS (SELECT head, tail, CAST(k11 AS DOUBLE) AS k11, CAST(ht - k11 AS DOUBLE) AS k12, CAST(tt - k11 AS DOUBLE) AS k21,
             CAST(n - ht - tt + k11 AS DOUBLE) AS k22
      FROM g JOIN (SELECT head, sum(k11) AS ht FROM g GROUP BY head) USING (head)
      JOIN (SELECT tail, sum(k11) AS tt FROM g GROUP BY tail) USING (tail), (SELECT sum(k11) AS n FROM g) WHERE k11 >= 2),
d AS (SELECT term, row_number() OVER (ORDER BY encode(term)) - 1 AS term_id FROM (
      SELECT tail AS term FROM c WHERE head IS NULL GROUP BY tail HAVING sum(tf) >= 2
      UNION ALL SELECT head || ' ' || tail FROM k
      WHERE 2 * ({_h("k11 + k12", "k21 + k22")} + {_h("k11 + k21", "k12 + k22")} - ({_h("k11", "k12", "k21", "k22")})) >= 1.0)),
tf AS (SELECT doc_id, term, term_id, tf FROM (SELECT doc_id, concat_ws(' ', head, tail) AS term, tf FROM c) JOIN d USING (term)),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT doc_id) AS n FROM tf)
SELECT CAST(doc_id AS BIGINT) AS doc_id, term, CAST(term_id AS INTEGER) AS term_id,
       sqrt(tf) * (1 + ln(n / (df + 1))) AS weight
FROM tf JOIN df USING (term), n WHERE 100.0 * df / n <= 99
"""

# User documents tokenised whole, support 3, counts over the document's L2 norm.
VECTORIZE_USER_DOCS_SQL = f"""
WITH u AS ({USER_FEATURE_EXTRACT_SQL}),
t AS (SELECT uid, unnest(list_filter(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+'),
                  lambda x: length(x) <= 255 AND NOT list_contains([{STOP_WORDS_SQL}], x))) AS term FROM u),
c AS (SELECT term FROM t GROUP BY term HAVING count(*) >= 3),
d AS (SELECT term, row_number() OVER (ORDER BY encode(term)) - 1 AS term_id FROM c),
tf AS (SELECT uid, term, term_id, count(*) AS n FROM t JOIN d USING (term) GROUP BY ALL)
SELECT uid, term, CAST(term_id AS INTEGER) AS term_id, n / sqrt(sum(n * n) OVER (PARTITION BY uid)) AS weight FROM tf
"""

CORPUS_STATS_SQL = f"""
WITH v AS ({VECTORIZE_USER_DOCS_SQL})
SELECT CAST(count(DISTINCT uid) AS BIGINT) AS docs, CAST(count(DISTINCT term) FILTER (WHERE weight != 0) AS BIGINT) AS terms,
       CAST(count(*) FILTER (WHERE weight != 0) AS BIGINT) AS nonzeros, coalesce(sum(abs(weight)), 0.0) AS total_weight
FROM v
"""

def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered, normalised token lists of every processed page."""
    return page_tokens(spark, data_dir)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of page-corpus terms with at least two occurrences."""
    return vec.term_counts(page_tokens(spark, data_dir), DEFAULTS.min_support_pages)


def ngram_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's unigrams and bigrams in text order."""
    return vec.ngram_expand(page_tokens(spark, data_dir), 2)


def llr_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs of the page corpus that pass support 2 and a log-likelihood ratio of 1."""
    return vec.llr_collocations(page_tokens(spark, data_dir), 2, 1.0)


def _page_tf(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The dictionary of the page corpus and the term counts of every page, from one reading of the pages."""
    return vec.counted_corpus(page_tokens(spark, data_dir), DEFAULTS.min_support_pages)


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids, in byte order, for page terms with at least two occurrences."""
    return _page_tf(spark, data_dir)[0]


def tf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse term counts of every page; also writes the count of pages left without a vector."""
    tf = checkpoint(_page_tf(spark, data_dir)[1])
    empty = vec.empty_vector_docs(page_corpus(spark, data_dir), tf).agg(F.count(F.lit(1)).alias("empty_docs"))
    write_table(empty, spark, "tf_vectors", "empty_docs")
    return tf


def lp_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page vectors scaled by their infinity norm."""
    return vec.lp_normalize(_page_tf(spark, data_dir)[1], float("inf")).select("doc_id", "term_id", "weight")


def log_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page vectors log-scaled and normalised by their 2-norm."""
    return vec.log_normalize(_page_tf(spark, data_dir)[1], 2.0).select("doc_id", "term_id", "weight")


def document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages per dictionary term, with the number of non-empty page vectors."""
    return vec.document_frequencies(_page_tf(spark, data_dir)[1])


def prune_high_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page vectors without the terms of unusually high document frequency (one sigma)."""
    return vec.prune_high_df(_page_tf(spark, data_dir)[1], 1.0).select("doc_id", "term_id", "tf")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF page vectors, dropping terms in more than 99% of pages."""
    return vec.tfidf_vectors(_page_tf(spark, data_dir)[1], 1, 99.0).select("doc_id", "term_id", "weight")


def pack_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One index-sorted sparse count vector per page."""
    dictionary, tf = _page_tf(spark, data_dir)
    size = dictionary.agg(F.count(F.lit(1))).scalar()
    return vec.pack_vectors(tf, size)


def collocation_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page counts over a dictionary of unigrams plus significant word pairs."""
    dictionary, tf = vec.counted_corpus(page_tokens(spark, data_dir), 2, max_n=2, min_llr=1.0)
    return tf.join(dictionary.select("term_id", "term"), "term_id").select(
        "doc_id", "term", "term_id", F.col("tf").cast("long"))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent page-corpus tokens with their counts."""
    return reports.top_terms_approx(vec.explode_tokens(page_tokens(spark, data_dir)), 100)


def _english_corpus(spark: SparkSession, data_dir: str, job: str, max_n: int) -> DataFrame:
    """TF-IDF vectors of the English documents; writes them, the dictionary and the count of documents without a vector."""
    docs = read_table(spark, data_dir, "documents").filter(F.col("lang") == "en").select("doc_id", "text")
    dictionary, weights = vec.vectorize_corpus(docs, weight="tfidf", min_support=2, max_n=max_n, min_df=1,
                                               max_df_pct=99.0, max_df_sigma=-1.0, norm=None)
    path = write_table(weights, spark, job, "vectors")
    folder = path.rsplit("/", 1)[0]
    dictionary.write.parquet(f"{folder}/dictionary")
    out = spark.read.parquet(path)
    vec.empty_vector_docs(docs, out).agg(F.count(F.lit(1)).alias("empty_docs")).write.parquet(f"{folder}/empty_docs")
    return out.join(dictionary.select("term_id", "term"), "term_id").select(
        F.col("doc_id").cast("long"), "term", "term_id", "weight")


def vectorize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF vectors of the English documents with the vectoriser's stand-alone defaults."""
    return _english_corpus(spark, data_dir, "vectorize_corpus", max_n=1)


def phrase_tfidf_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF vectors of the English documents over words and the significant phrases of two or three words."""
    return _english_corpus(spark, data_dir, "phrase_tfidf_corpus", max_n=3)


def vectorize_user_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary and L2-normalised term-frequency vectors of the user documents.

    Writes the dictionary with term counts, the vectors, and the count of users without a vector.
    """
    dictionary, vectors = user_vectors(spark, data_dir)
    path = write_table(vectors, spark, "vectorize_user_docs", "vectors")
    folder = path.rsplit("/", 1)[0]
    dictionary.write.parquet(f"{folder}/dictionary")
    users = user_documents(spark, data_dir).select("uid")
    users.join(vectors.select("uid").distinct(), "uid", "left_anti").agg(
        F.count(F.lit(1)).alias("users_without_vector")).write.parquet(f"{folder}/users_without_vector")
    return spark.read.parquet(path)


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, terms, non-zero entries and total weight of the user vectors."""
    _, vectors = user_vectors(spark, data_dir, keep=False)
    return lda.corpus_stats(vectors, doc_col="uid", term_col="term")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tenth user document (by id hash) marked as held out."""
    _, vectors = user_vectors(spark, data_dir, keep=False)
    return lda.holdout_split(vectors, DEFAULTS.test_fraction, doc_col="uid").select("uid", "held_out")


HOLDOUT_SPLIT_SQL = f"""
WITH u AS (SELECT DISTINCT uid FROM ({VECTORIZE_USER_DOCS_SQL}))
SELECT uid, {bkdr_hash_sql("uid")} % 10 = 0 AS held_out FROM u
"""
