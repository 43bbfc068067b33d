"""Audience jobs: the best-fitting users of every segment, and what sets a segment's users apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.functions.formats import parse_long
from cohortia.operators import matching as mt
from cohortia.operators.keyed import cells_to_rows
from cohortia.plans.common import user_vectors
from cohortia.plans.matching import MATCH_TOPICS_TO_SEGMENTS_SQL, match_scores
from cohortia.plans.store import profile_cells
from cohortia.plans.topics import DOC_TOPIC_INFERENCE_SQL, user_mixtures
from cohortia.plans.vectors import VECTORIZE_USER_DOCS_SQL, _h
from cohortia.session import checkpoint
from cohortia.tables import DEFAULTS

AUDIENCE_SIZE = 1_000
AUDIENCE_TERMS = 20

SEGMENT_BEST_USERS_SQL = f"""
WITH th AS ({DOC_TOPIC_INFERENCE_SQL}), sc AS ({MATCH_TOPICS_TO_SEGMENTS_SQL}),
f AS (SELECT sc.segment_id, th.uid, round(sum(th.prob * sc.score), 9) AS fit
      FROM th JOIN sc ON th.topic_id = sc.topic_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY segment_id ORDER BY fit DESC, encode(uid)) AS rank FROM f WHERE fit > 0)
SELECT segment_id, uid, rank, fit FROM r WHERE rank <= {AUDIENCE_SIZE}
"""

SEGMENT_AUDIENCE_TERMS_SQL = f"""
WITH v AS ({VECTORIZE_USER_DOCS_SQL}),
cur AS (SELECT row_key AS uid, arg_max_null(value, version) AS m FROM profile_cells WHERE qualifier = 'm' GROUP BY row_key),
s AS (SELECT uid, TRY_CAST(m AS BIGINT) AS segment_id FROM cur WHERE regexp_matches(m, '^[+-]?[0-9]+$')),
u AS (SELECT uid, term, segment_id FROM v JOIN s USING (uid) WHERE segment_id IS NOT NULL),
n AS (SELECT count(DISTINCT uid) AS n FROM u),
m AS (SELECT segment_id, count(DISTINCT uid) AS m FROM u GROUP BY segment_id),
t AS (SELECT term, count(*) AS k1 FROM u GROUP BY term),
k AS (SELECT segment_id, term, count(*) AS users FROM u GROUP BY ALL),
c AS (SELECT segment_id, term, users, CAST(users AS DOUBLE) AS k11, m - users AS k12, k1 - users AS k21,
             n - m - (k1 - users) AS k22, m, k1, n
      FROM k JOIN t USING (term) JOIN m USING (segment_id), n WHERE users * n > m * k1),
l AS (SELECT *, greatest(0.0, 2 * ({_h("k11 + k12", "k21 + k22")} + {_h("k11 + k21", "k12 + k22")}
                                   - ({_h("k11", "k12", "k21", "k22")}))) AS llr FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY segment_id ORDER BY round(llr, 6) DESC, encode(term)) AS rank FROM l)
SELECT segment_id, term, rank, users, (users / m) / (k1 / n) AS lift, llr FROM r WHERE rank <= {AUDIENCE_TERMS}
"""


def segment_best_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 best-fitting users of every catalogue segment.

    Assigning users by their dominant topic leaves a segment empty that is no topic's best match; ranking users
    by fit gives every segment an audience.
    """
    mixtures = checkpoint(user_mixtures(spark, data_dir))
    return mt.best_documents_per_segment(mixtures, match_scores(spark, data_dir), DEFAULTS.topics, AUDIENCE_SIZE, "uid")


def segment_audience_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 terms that the current users of each stored segment view most unusually often."""
    _, vectors = user_vectors(spark, data_dir)
    current = cells_to_rows(profile_cells(spark, data_dir), ["m"]).select(
        F.col("row_key").alias("uid"), parse_long(F.col("m")).alias("segment_id")).filter(F.col("segment_id").isNotNull())
    return mt.distinctive_terms(vectors.select("uid", "term"), current, AUDIENCE_TERMS, "uid")
