"""Topic jobs: CVB0 training, resuming, online updates, inference and perplexity over user vectors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.functions.hashing import bkdr_hash
from cohortia.functions.ids import dense_ids
from cohortia.functions.text import tokens as token_column
from cohortia.operators import lda
from cohortia.operators.keyed import cells_to_rows
from cohortia.operators.matching import align_topics
from cohortia.operators.profiles import inferred_dominant_topic, largest_topic, parse_mixture
from cohortia.operators.vectorize import lp_normalize
from cohortia.plans.activity import bkdr_hash_sql
from cohortia.plans.common import stored_user_counts, unit_vectors, user_vectors, write_table
from cohortia.plans.vectors import VECTORIZE_USER_DOCS_SQL, STOP_WORDS_SQL
from cohortia.plans.store import USER_DOCS_FROM_DROPS_SQL, user_docs_from_drops
from cohortia.session import checkpoint, run_folder
from cohortia.sources.snapshot import commit_snapshot, latest_snapshot, read_manifest, save_snapshot, write_snapshot_tables
from cohortia.tables import DEFAULTS, read_table


TOPIC_TERM_DISTRIBUTION_SQL = """
SELECT topic_id, term, CASE WHEN sum(weight) OVER (PARTITION BY topic_id) > 0
                            THEN weight / sum(weight) OVER (PARTITION BY topic_id) ELSE 0.0 END AS prob
FROM prior_topics
"""


def cvb0_chain_sql(x: str, model: str, vocab: str, prefix: str = "", k: int = 12, iters: int = 10,
                   alpha: float = 1e-4, eta: float = 1e-4, start: str | None = None) -> list[str]:
    """CTEs of the CVB0 inner loop of documents ``x`` (``uid, term, x``) against ``model`` (``k, term, n``).

    Mixtures begin as those of ``start`` (``uid, k, theta``), by default evenly.  Names carry ``prefix``; the chain defines ``{prefix}th{iters}`` (final mixtures ``uid, k, theta``)
    and ``{prefix}n{iters}`` (last responsibilities ``uid, term, x, k, gamma``).
    """
    p = prefix
    ctes = [
        f"{p}nk AS (SELECT k, sum(n) AS nk FROM {model} GROUP BY k)",
        f"{p}phi AS (SELECT m.k, m.term, (m.n + {eta}) / (nk.nk + {eta} * (SELECT count(*) FROM {vocab})) AS phi "
        f"FROM {model} m JOIN {p}nk nk USING (k))",
        f"{p}xp AS (SELECT x.uid, x.term, x.x, phi.k, phi.phi FROM {x} x JOIN {p}phi phi USING (term))",
        f"{p}th0 AS (SELECT uid, k, theta FROM {start})" if start else
        f"{p}th0 AS (SELECT DISTINCT uid, k, 1.0 / {k} AS theta FROM {p}xp)",
    ]
    for i in range(1, iters + 1):
        ctes.append(
            f"{p}n{i} AS (SELECT uid, term, x, k, g / sum(g) OVER (PARTITION BY uid, term) AS gamma FROM "
            f"(SELECT xp.uid, xp.term, xp.x, xp.k, xp.phi * (th.theta + {alpha}) AS g "
            f"FROM {p}xp xp JOIN {p}th{i - 1} th USING (uid, k)))")
        ctes.append(
            f"{p}th{i} AS (SELECT uid, k, s / sum(s) OVER (PARTITION BY uid) AS theta FROM "
            f"(SELECT uid, k, sum(x * gamma) AS s FROM {p}n{i} GROUP BY uid, k))")
    return ctes


def prior_model_ctes(x_sql: str, vocab_sql: str, k: int = 12) -> list[str]:
    return [
        f"x AS ({x_sql})",
        f"vocab AS ({vocab_sql})",
        f"topics AS (SELECT CAST(unnest(range({k})) AS INTEGER) AS k)",
        "pm AS (SELECT topic_id, term, sum(weight) AS w FROM prior_topics GROUP BY topic_id, term)",
        "m0 AS (SELECT t.k, v.term, coalesce(pm.w, 0.0) AS n FROM topics t CROSS JOIN vocab v "
        "LEFT JOIN pm ON pm.topic_id = t.k AND pm.term = v.term)",
    ]


def cvb0_sql(x_sql: str, vocab_sql: str, k: int = 12, iters: int = 10, alpha: float = 1e-4, eta: float = 1e-4) -> str:
    """CTEs of the CVB0 inner loop against the frozen prior model restricted to the vocabulary.

    ``x_sql`` gives ``(uid, term, x)``, ``vocab_sql`` the vocabulary ``(term)``.  Defines ``x``,
    ``topics``, ``xp``, ``phi``, ``th{iters}`` and ``n{iters}``.
    """
    return ",\n".join(prior_model_ctes(x_sql, vocab_sql, k) + cvb0_chain_sql("x", "m0", "vocab", "", k, iters, alpha, eta))


def online_update_sql(x_sql: str, batches: int = 4, k: int = 12, iters: int = 10) -> str:
    """CTEs of mini-batch updates: batch ``b`` (``batch`` column of ``x``) runs against ``m{b}``,
    and ``m{b+1}`` adds its expected counts; defines ``m{batches}``."""
    ctes = prior_model_ctes(x_sql, "SELECT DISTINCT term FROM x", k)
    for b in range(batches):
        ctes.append(f"x{b} AS (SELECT uid, term, x FROM x WHERE batch = {b})")
        ctes += cvb0_chain_sql(f"x{b}", f"m{b}", "vocab", f"b{b}_", k, iters)
        ctes.append(f"c{b} AS (SELECT k, term, sum(x * gamma) AS w FROM b{b}_n{iters} GROUP BY k, term)")
        ctes.append(f"m{b + 1} AS (SELECT m.k, m.term, m.n + coalesce(c.w, 0.0) AS n "
                    f"FROM m{b} m LEFT JOIN c{b} c USING (k, term))")
    return ",\n".join(ctes)



def training_sql(x_sql: str, seeded: bool, passes: int = 10, k: int = 12, iters: int = 10, seed: int = 1234) -> str:
    """CTEs of ``passes`` training passes over all documents of ``x_sql``; defines ``m{passes}``.

    The start is the prior model on the vocabulary, or with ``seeded`` the hashed seed weights
    ``(first 8 hex digits of md5('seed:topic:term') + 0.5) / 2^32``.  Each pass replaces the model
    with the expected counts of its last inner iteration.
    """
    ctes = prior_model_ctes(x_sql, "SELECT DISTINCT term FROM x", k)
    if seeded:
        ctes[-1] = (f"m0 AS (SELECT t.k, v.term, (CAST(('0x' || substr(md5('{seed}:' || t.k || ':' || v.term), 1, 8)) "
                    f"AS BIGINT) + 0.5) / 4294967296.0 AS n FROM topics t CROSS JOIN vocab v)")
    for p in range(passes):
        ctes += cvb0_chain_sql("x", f"m{p}", "vocab", f"p{p}_", k, iters)
        ctes.append(f"m{p + 1} AS (SELECT m.k, m.term, coalesce(c.w, 0.0) AS n FROM m{p} m LEFT JOIN "
                    f"(SELECT k, term, sum(x * gamma) AS w FROM p{p}_n{iters} GROUP BY k, term) c USING (k, term))")
    return ",\n".join(ctes)

# One number of a stored mixture pair 'k:p'.
MIXTURE_NUMBER_SQL = "[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?"


def user_vectors_sql() -> str:
    """The user vectors as ``(uid, term, x)``."""
    return f"SELECT uid, term, weight AS x FROM ({VECTORIZE_USER_DOCS_SQL})"


_USER_X_SQL = user_vectors_sql()
_USER_VOCAB_SQL = "SELECT DISTINCT term FROM x"
USER_CVB0_CTES = cvb0_sql(_USER_X_SQL, _USER_VOCAB_SQL)

DOC_TOPIC_INFERENCE_SQL = f"""
WITH {USER_CVB0_CTES}
SELECT uid, k AS topic_id, theta AS prob FROM th10
"""

LDA_TRAIN_PASS_SQL = f"""
WITH {USER_CVB0_CTES}
SELECT k AS topic_id, term, sum(x * gamma) AS weight FROM n10 GROUP BY k, term
"""

LDA_ONLINE_UPDATE_SQL = f"""
WITH {online_update_sql(f"SELECT uid, term, weight AS x, {bkdr_hash_sql('uid')} % 4 AS batch FROM ({VECTORIZE_USER_DOCS_SQL})")}
SELECT k AS topic_id, term, n AS weight FROM m4
"""

TRAIN_TOPIC_MODEL_SQL = f"""
WITH {training_sql(_USER_X_SQL, seeded=True)}
SELECT k AS topic_id, term, n / sum(n) OVER (PARTITION BY k) AS prob FROM m10
"""

RESUME_TOPIC_TRAINING_SQL = f"""
WITH {training_sql(_USER_X_SQL, seeded=False)}
SELECT k AS topic_id, term, n / sum(n) OVER (PARTITION BY k) AS prob FROM m10
"""

LDA_PERPLEXITY_SQL = f"""
WITH {USER_CVB0_CTES},
held AS (SELECT DISTINCT uid FROM x WHERE {bkdr_hash_sql("uid")} % 10 = 0),
inner_sum AS (SELECT xp.uid, xp.term, xp.x, sum(xp.phi * (th10.theta + 0.0001)) / (1 + 12 * 0.0001) AS s
              FROM xp JOIN th10 USING (uid, k) WHERE xp.uid IN (SELECT uid FROM held) GROUP BY xp.uid, xp.term, xp.x)
SELECT sum(-x * ln(s)) / sum(x) AS perplexity, CAST(count(DISTINCT uid) AS BIGINT) AS docs, sum(x) AS weight FROM inner_sum
"""

USER_TOPIC_DRIFT_SQL = f"""
WITH {USER_CVB0_CTES},
c AS (SELECT row_key AS uid, arg_max_null(value, version) AS v FROM profile_cells WHERE qualifier = 'dt' GROUP BY row_key),
ok AS (SELECT uid, v FROM c WHERE regexp_full_match(v, '[0-9]+:{MIXTURE_NUMBER_SQL}(,[0-9]+:{MIXTURE_NUMBER_SQL})*')
       AND uid IN (SELECT uid FROM th10)),
st AS (SELECT uid, CAST(split_part(pr, ':', 1) AS INTEGER) AS k, CAST(split_part(pr, ':', 2) AS DOUBLE) AS p
       FROM (SELECT uid, unnest(string_split(v, ',')) AS pr FROM ok)),
grid AS (SELECT ok.uid, t.k FROM ok, topics t),
j AS (SELECT g.uid, g.k, coalesce(n.theta, 0.0) AS p_now, coalesce(s.p, 0.0) AS p_stored
      FROM grid g LEFT JOIN th10 n ON n.uid = g.uid AND n.k = g.k
      LEFT JOIN (SELECT uid, k, sum(p) AS p FROM st GROUP BY uid, k) s ON s.uid = g.uid AND s.k = g.k)
SELECT uid, sum(abs(p_now - p_stored)) AS l1_distance,
       arg_min(k, struct_pack(a := -round(p_now, 12), b := k)) != arg_min(k, struct_pack(a := -round(p_stored, 12), b := k))
       AS dominant_changed
FROM j GROUP BY uid
"""

_DROP_X_SQL = f"""
SELECT uid, term, n / sqrt(sum(n * n) OVER (PARTITION BY uid)) AS x FROM (
    SELECT uid, term, count(*) AS n FROM (
        SELECT uid, unnest(list_filter(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+'),
               lambda t: length(t) <= 255 AND NOT list_contains([{STOP_WORDS_SQL}], t))) AS term
        FROM ({USER_DOCS_FROM_DROPS_SQL}))
    WHERE term IN (SELECT term FROM prior_topics) GROUP BY uid, term)
"""

SCORE_NEW_DOCUMENTS_SQL = f"""
WITH {cvb0_sql(_DROP_X_SQL, "SELECT DISTINCT term FROM prior_topics")}
SELECT uid, k AS topic_id, theta AS prob FROM th10
"""

@dataclass
class TopicCorpus:
    """The users' term counts for topic learning, with their dictionary and its size; packed as vectors when first used."""

    dictionary: DataFrame
    counts: DataFrame
    v: int

    @property
    def vectors(self) -> DataFrame:
        """The user vectors with one row per term: ``(uid, term, term_id, weight)``."""
        return unit_vectors(self.counts, self.dictionary)

    @cached_property
    def everyone(self) -> lda.Corpus:
        known = self.counts.join(self.dictionary.select("term", "term_id"), "term")
        return lda.pack_corpus(known.withColumnRenamed("count", "weight"), "uid", entries=self.counts.count(), unit_length=True)

    @cached_property
    def train(self) -> lda.Corpus:
        return self.everyone.where(~self._held_out())

    @cached_property
    def held_out(self) -> lda.Corpus:
        return self.everyone.where(self._held_out())

    def batches(self, n: int) -> list[lda.Corpus]:
        """The users in ``n`` batches by the hash of their id."""
        batch = F.pmod(bkdr_hash(F.col("doc_id")), F.lit(n))
        return [self.everyone.where(batch == b) for b in range(n)]

    @staticmethod
    def _held_out() -> F.Column:
        return lda.holdout_flag(F.col("doc_id"), DEFAULTS.test_fraction)


def topic_corpus(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> TopicCorpus:
    """The current user vectors; ``rows`` passes already materialised windowed rows, so the log is not read again."""
    dictionary, counts = stored_user_counts(spark, data_dir, rows=rows)
    return TopicCorpus(dictionary, counts, dictionary.count())


def prior_model(spark: SparkSession, data_dir: str, dictionary: DataFrame, v: int) -> lda.TopicModel:
    """The earlier model's counts on a dictionary (0 where it lacks a term)."""
    k = DEFAULTS.topics
    prior = lda.model_on_dictionary(read_table(spark, data_dir, "prior_topics"), dictionary, k)
    return lda.topic_model(checkpoint(lda.wide_counts(prior, k)), k, v)


def seeded_model(tc: TopicCorpus) -> lda.TopicModel:
    """Seeded random counts for every topic and term."""
    k = DEFAULTS.topics
    return lda.topic_model(checkpoint(lda.seeded_counts(tc.dictionary, k, DEFAULTS.seed)), k, tc.v)


def topic_rows(wide: DataFrame, dictionary: DataFrame, k: int, normalise: bool) -> DataFrame:
    """One row per topic and dictionary term from wide counts; absent terms count 0.

    With ``normalise`` the weight becomes ``prob``, the count over the topic total.
    """
    full = dictionary.select("term_id", "term").join(wide, "term_id", "left").fillna(0.0)
    long = full.select("term", F.posexplode(F.array(*[F.col(f"c{t}") for t in range(k)])).alias("topic_id", "weight"))
    long = long.select(F.col("topic_id").cast("int"), "term", "weight")
    if not normalise:
        return long
    return lda.topic_term_distribution(long).select("topic_id", "term", "prob")


def train_topics(spark: SparkSession, tc: TopicCorpus, start: lda.TopicModel, passes: int, root: str,
                 train_on_all: bool = True, min_iter: int | None = None, tol: float | None = None,
                 resume: bool = True) -> lda.FitResult:
    """Train from ``start`` with a snapshot per pass under ``root``, resuming from its latest one.

    The starting model is saved as the first snapshot (pass 0), so a stopped run restarts from
    the newest snapshot with the same pass count and perplexity history.
    """
    c = DEFAULTS
    model, done, history = start, 0, []
    latest = latest_snapshot(spark, root) if resume else None
    if latest is None:
        save_snapshot(spark, root, {"topic_counts": start.counts}, {"pass": 0, "history": []})
    else:
        meta = read_manifest(spark, latest)["meta"]
        model = lda.topic_model(spark.read.parquet(f"{latest}/topic_counts"), c.topics, tc.v)
        done, history = int(meta["pass"]), list(meta.get("history", []))
    hist_box = list(history)
    pending: dict[int, str] = {}

    def keep(p: int, wide: DataFrame) -> DataFrame:
        pending[p] = write_snapshot_tables(spark, root, {"topic_counts": wide}, version=p + 1)
        return spark.read.parquet(f"{pending[p]}/topic_counts")

    def record(p: int, perp: float | None) -> None:
        hist_box.append(perp)
        commit_snapshot(spark, pending.pop(p), ["topic_counts"], {"pass": p, "history": hist_box})

    result = lda.lda_fit(tc.everyone if train_on_all else tc.train, model, c.alpha, c.eta, passes, c.doc_iters,
                         min_iter=min_iter, tol=tol, evaluate=tc.held_out, start_pass=done, history=history,
                         keep_pass=keep, record=record)
    return result


def train_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve CVB0 topics from the user vectors: ``(topic_id, term, prob)``.

    Seeded start, ten passes over all users; per pass the counts are snapshotted and the held-out
    perplexity recorded; the final user mixtures are written next to the model.
    """
    c = DEFAULTS
    tc = topic_corpus(spark, data_dir)
    folder = run_folder(spark, "train_topic_model")
    result = train_topics(spark, tc, seeded_model(tc), c.passes, f"{folder}/models")
    spark.createDataFrame([(i + 1, p) for i, p in enumerate(result.perplexity)],
                          "pass int, perplexity double").write.parquet(f"{folder}/perplexity")
    lda.doc_topic_inference(tc.everyone, result.model, c.alpha, c.eta, c.doc_iters).withColumnRenamed("doc_id", "uid").write.parquet(f"{folder}/user_topics")
    return topic_rows(result.model.counts, tc.dictionary, c.topics, normalise=True)


def learned_topic_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each freshly learned topic with its closest earlier topic, so that topic ids can be carried across retraining.

    The learned distributions that the pairs refer to are written.
    """
    path = write_table(train_topic_model(spark, data_dir), spark, "learned_topic_alignment", "topics")
    return align_topics(spark.read.parquet(path), topic_term_distribution(spark, data_dir), DEFAULTS.topics)


def resume_topic_training(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                          stop_after: int | None = None) -> DataFrame:
    """Continue learning from the earlier model (on the current dictionary) for up to ten passes.

    The newest snapshot under ``state_dir`` is loaded if there is one, and each pass writes a new
    version; ``stop_after`` ends the run early, as a stop would, so a later call resumes.
    """
    c = DEFAULTS
    tc = topic_corpus(spark, data_dir)
    root = state_dir or f"{run_folder(spark, 'resume_topic_training')}/models"
    passes = c.passes if stop_after is None else min(c.passes, stop_after)
    result = train_topics(spark, tc, prior_model(spark, data_dir, tc.dictionary, tc.v), passes, root)
    return topic_rows(result.model.counts, tc.dictionary, c.topics, normalise=True)


def lda_fit_to_convergence(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           stop_after: int | None = None) -> DataFrame:
    """Passes on the training users until held-out perplexity settles: ``(pass, perplexity)``.

    At least 5 passes, at most 30, stopping after the first pass beyond 5 whose relative change
    is at most 0.001; a snapshot per pass, and a stopped run resumes from the newest one.
    """
    c = DEFAULTS
    tc = topic_corpus(spark, data_dir)
    root = state_dir or f"{run_folder(spark, 'lda_fit_to_convergence')}/models"
    max_iter = 30 if stop_after is None else stop_after
    result = train_topics(spark, tc, seeded_model(tc), max_iter, root, train_on_all=False, min_iter=5, tol=0.001)
    return spark.createDataFrame([(i + 1, p) for i, p in enumerate(result.perplexity)],
                                 "pass int, perplexity double")


def lda_init_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random counts for 12 topics over the user-vector dictionary."""
    tc_dictionary, _ = user_vectors(spark, data_dir, keep=False)
    return lda.lda_init_model(tc_dictionary, DEFAULTS.topics, DEFAULTS.seed).select("topic_id", "term", "weight")


def user_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's topic mixture under the frozen earlier model, one row per user: ``(uid, theta)``."""
    c = DEFAULTS
    tc = topic_corpus(spark, data_dir)
    model = prior_model(spark, data_dir, tc.dictionary, tc.v)
    return lda.doc_mixtures(tc.everyone, model, c.alpha, c.eta, c.doc_iters).withColumnRenamed("doc_id", "uid")


def doc_topic_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's topic mixture under the frozen earlier model, one row per user and topic."""
    return user_mixtures(spark, data_dir).select("uid", F.posexplode("theta").alias("topic_id", "prob"))


def lda_train_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass of every user against the earlier model, summed into a fresh model."""
    c = DEFAULTS
    tc = topic_corpus(spark, data_dir)
    model = prior_model(spark, data_dir, tc.dictionary, tc.v)
    counts = lda.lda_train_pass(tc.everyone, model, c.alpha, c.eta, c.doc_iters)
    return topic_rows(counts, tc.dictionary, c.topics, normalise=False)


def lda_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of the earlier model on the held-out users."""
    c = DEFAULTS
    tc = topic_corpus(spark, data_dir)
    return lda.lda_perplexity(tc.held_out, prior_model(spark, data_dir, tc.dictionary, tc.v), c.alpha, c.eta, c.doc_iters)


def topic_term_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier model's term probabilities per topic."""
    prior = read_table(spark, data_dir, "prior_topics")
    return lda.topic_term_distribution(prior).select("topic_id", "term", "prob")


def lda_online_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier model updated by four hash-assigned mini-batches of users in turn."""
    c = DEFAULTS
    tc = topic_corpus(spark, data_dir)
    start = prior_model(spark, data_dir, tc.dictionary, tc.v)
    model = lda.lda_online_update(tc.batches(4), start, c.alpha, c.eta, c.doc_iters)
    return topic_rows(model.counts, tc.dictionary, c.topics, normalise=False)


def prior_topics_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, lda.TopicModel]:
    """The earlier model over its own terms: ``(vocabulary, model)``."""
    terms = read_table(spark, data_dir, "prior_topics").select("term").distinct()
    vocabulary = checkpoint(dense_ids(terms, "term", "term_id"))
    return vocabulary, prior_model(spark, data_dir, vocabulary, vocabulary.count())


def score_new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic mixtures of documents rebuilt from dropped text files, under the earlier model."""
    c = DEFAULTS
    vocab, model = prior_topics_model(spark, data_dir)
    docs = user_docs_from_drops(spark, data_dir)
    counts = (
        docs.select("uid", F.explode(token_column(F.col("text"))).alias("term"))
        .join(vocab, "term").groupBy("uid", "term_id").agg(F.count(F.lit(1)).alias("n"))
        .withColumnRenamed("uid", "doc_id")
    )
    corpus = lda.pack_corpus(checkpoint(lp_normalize(counts, 2.0, value_col="n", out_col="weight")))
    return lda.doc_topic_inference(corpus, model, c.alpha, c.eta, c.doc_iters).withColumnRenamed("doc_id", "uid")


def user_topic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 distance between stored and freshly inferred mixtures, and whether the dominant topic moved."""
    cells = cells_to_rows(read_table(spark, data_dir, "profile_cells"), ["dt"])
    stored = cells.select(F.col("row_key").alias("uid"), parse_mixture(F.col("dt")).alias("_m")).filter(
        F.col("_m").isNotNull())
    # The stored probability of every topic in order, 0 where the mixture lacks it.
    before = F.transform(F.sequence(F.lit(0), F.lit(DEFAULTS.topics - 1)), lambda t: F.aggregate(
        F.filter("_m", lambda e: e["topic_id"] == t), F.lit(0.0), lambda total, e: total + e["prob"]))
    both = user_mixtures(spark, data_dir).join(stored.select("uid", before.alias("before")), "uid")
    moved = F.zip_with("theta", "before", lambda now, then: F.abs(now - then))
    return both.select(
        "uid", F.aggregate(moved, F.lit(0.0), lambda total, d: total + d).alias("l1_distance"),
        (inferred_dominant_topic(F.col("theta")) != largest_topic(F.col("before"))).alias("dominant_changed"))
