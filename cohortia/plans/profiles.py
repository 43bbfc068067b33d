"""Profile jobs: assigning segments, refreshing the versioned store, audience and change reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortia.functions.formats import parse_long
from cohortia.operators import profiles as pf
from cohortia.operators import quality
from cohortia.operators.keyed import cells_to_rows
from cohortia.operators.features import action_window_scan
from cohortia.plans.activity import USER_FEATURE_EXTRACT_SQL
from cohortia.plans.common import browse_log, user_documents, write_table
from cohortia.plans.matching import MATCH_MODEL_LOAD_SQL, stored_best_segments
from cohortia.plans.store import CELLS_TO_ROWS_SQL, PROFILE_QUALIFIERS, profile_cells
from cohortia.plans.topics import MIXTURE_NUMBER_SQL, USER_CVB0_CTES, user_mixtures
from cohortia.session import run_folder
from cohortia.tables import DEFAULTS

PROFILE_SEGMENT_CHANGES_SQL = """
WITH m AS (SELECT row_key, version, value,
                  row_number() OVER (PARTITION BY row_key ORDER BY version DESC) AS rn
           FROM profile_cells WHERE qualifier = 'm'),
n AS (SELECT row_key, value AS new_value, version AS changed_at FROM m WHERE rn = 1),
o AS (SELECT row_key, value AS old_value FROM m WHERE rn = 2)
SELECT row_key, old_value, new_value, changed_at FROM n JOIN o USING (row_key)
WHERE old_value IS DISTINCT FROM new_value
"""

SEGMENT_AUDIENCE_SIZES_SQL = """
WITH c AS (SELECT * FROM profile_cells WHERE qualifier IN ('ac', 'dt', 'm')),
cur AS (SELECT row_key, arg_max_null(value, version) AS m FROM c WHERE qualifier = 'm' GROUP BY row_key),
n AS (SELECT count(DISTINCT row_key) AS total FROM profile_cells),
s AS (SELECT CAST(m AS BIGINT) AS segment_id, count(*) AS users FROM cur
      WHERE regexp_matches(m, '^[+-]?[0-9]{1,18}$') GROUP BY 1)
SELECT segment_id, CAST(users AS BIGINT) AS users, users / (SELECT total FROM n) AS share FROM s
"""


_DECIMAL_SQL = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)"
# Exactly twelve pairs 'k:p' with k = 0..11 in order.
_MIXTURE_SQL = ",".join(f"{i}:{_DECIMAL_SQL}" for i in range(12))

PROFILE_CELLS_VALIDATION_SQL = f"""
WITH r AS (
    SELECT row_key, qualifier, version, CASE
        WHEN qualifier NOT IN ('ac', 'dt', 'm') AND lower(qualifier) IN ('ac', 'dt', 'm') THEN 'qualifier_case'
        WHEN qualifier NOT IN ('ac', 'dt', 'm') THEN 'unknown_qualifier'
        WHEN value IS NULL THEN 'null_value'
        WHEN qualifier = 'ac' AND NOT regexp_full_match(value, '[0-9]+') THEN 'bad_ac'
        WHEN qualifier = 'dt' AND NOT regexp_full_match(value, '{_MIXTURE_SQL}') THEN 'bad_dt'
        WHEN qualifier = 'm' AND NOT regexp_full_match(value, '[0-9]+') THEN 'bad_m'
    END AS reason FROM profile_cells)
SELECT * FROM r WHERE reason IS NOT NULL
"""

# Newest non-null stored mixture per user, its dominant topic (ties to the lowest) and that topic's segment.
ASSIGN_USER_SEGMENTS_SQL = f"""
WITH dt AS (SELECT row_key AS uid, arg_max(value, version) AS v FROM profile_cells
            WHERE qualifier = 'dt' AND value IS NOT NULL GROUP BY row_key),
ok AS (SELECT uid, v FROM dt
       WHERE regexp_full_match(v, '[0-9]+:{MIXTURE_NUMBER_SQL}(,[0-9]+:{MIXTURE_NUMBER_SQL})*')),
pairs AS (SELECT uid, unnest(string_split(v, ',')) AS pr FROM ok),
p AS (SELECT uid, CAST(split_part(pr, ':', 1) AS INTEGER) AS i, CAST(split_part(pr, ':', 2) AS DOUBLE) AS p FROM pairs),
dom AS (SELECT uid, arg_min(i, struct_pack(a := -round(p, 12), b := i)) AS dominant_topic FROM p GROUP BY uid),
mm AS ({MATCH_MODEL_LOAD_SQL})
SELECT uid, CAST(dominant_topic AS INTEGER) AS dominant_topic, mm.segment_id
FROM dom LEFT JOIN mm ON mm.topic_id = dom.dominant_topic
"""

# This run's 'ac' and 'm' values over the newest stored non-null value of each cell (qualifier case ignored).
PROFILE_REFRESH_SQL = f"""
WITH u AS ({USER_FEATURE_EXTRACT_SQL}),
a AS ({ASSIGN_USER_SEGMENTS_SQL}),
fresh AS (SELECT uid AS row_key, 'ac' AS qualifier, CAST(action_count AS VARCHAR) AS value, 1764374400000 AS version FROM u
          UNION ALL
          SELECT uid, 'm', CAST(segment_id AS VARCHAR), 1764374400000 FROM a WHERE segment_id IS NOT NULL),
old AS (SELECT row_key, lower(qualifier) AS qualifier, arg_max(value, version) AS value, max(version) AS version
        FROM profile_cells WHERE value IS NOT NULL AND lower(qualifier) IN ('ac', 'dt', 'm') GROUP BY 1, 2)
SELECT row_key, qualifier, value, CAST(version AS BIGINT) AS version FROM fresh
UNION ALL
SELECT row_key, qualifier, value, CAST(version AS BIGINT) FROM old
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.row_key = old.row_key AND f.qualifier = old.qualifier)
"""

USER_SEGMENT_ASSIGNMENT_SQL = f"""
WITH {USER_CVB0_CTES},
mm AS ({MATCH_MODEL_LOAD_SQL}),
d AS (SELECT uid, string_agg(k || ':' || printf('%.6f', round_even(theta, 6)), ',' ORDER BY k) AS topic_dist,
             arg_min(k, struct_pack(a := -round(theta, 12), b := k)) AS dominant_topic
      FROM th10 GROUP BY uid)
SELECT uid, topic_dist, CAST(dominant_topic AS INTEGER) AS dominant_topic, mm.segment_id
FROM d LEFT JOIN mm ON mm.topic_id = d.dominant_topic
"""

SEGMENT_DAILY_REACH_SQL = f"""
WITH a AS ({USER_SEGMENT_ASSIGNMENT_SQL}),
v AS (SELECT DISTINCT uid, CAST(ts AS DATE) AS day FROM browse_log
      WHERE action_type = 1 AND ts >= TIMESTAMP '2025-11-17 00:00:00' AND ts < TIMESTAMP '2025-11-29 00:00:00')
SELECT day, segment_id, CAST(count(DISTINCT uid) AS BIGINT) AS users
FROM v JOIN a USING (uid) WHERE segment_id IS NOT NULL GROUP BY day, segment_id
"""

# Users with a vector, by stored segment (newest 'm' cell as an integer) and freshly assigned segment.
SEGMENT_TRANSITIONS_SQL = f"""
WITH f AS ({USER_SEGMENT_ASSIGNMENT_SQL}),
s AS (SELECT row_key AS uid, CASE WHEN regexp_full_match(m, '[+-]?[0-9]{{1,18}}') THEN CAST(m AS BIGINT) END AS stored
      FROM ({CELLS_TO_ROWS_SQL}))
SELECT s.stored AS stored_segment, f.segment_id AS fresh_segment, CAST(count(*) AS BIGINT) AS users
FROM f LEFT JOIN s USING (uid) GROUP BY ALL
"""

def assign_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profiled user's segment: the best segment of the dominant topic of the newest stored mixture.

    Writes an ``m`` cell for every user with a segment.
    """
    assigned = pf.stored_mixture_segments(profile_cells(spark, data_dir), stored_best_segments(spark, data_dir))
    path = write_table(assigned, spark, "assign_user_segments", "assignments")
    out = spark.read.parquet(path)
    pf.new_cells(out, "uid", "segment_id", "m", DEFAULTS.as_of_millis).write.parquet(
        path.rsplit("/", 1)[0] + "/m_cells")
    return out


def user_segment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixture string, dominant topic and best segment of every user with a vector, under the earlier models.

    Writes ``dt`` and ``m`` cells for these users.
    """
    assigned = pf.user_segment_assignment(user_mixtures(spark, data_dir), stored_best_segments(spark, data_dir), "uid")
    path = write_table(assigned, spark, "user_segment_assignment", "assignments")
    out = spark.read.parquet(path)
    folder = path.rsplit("/", 1)[0]
    v = DEFAULTS.as_of_millis
    pf.new_cells(out, "uid", "topic_dist", "dt", v).unionByName(pf.new_cells(out, "uid", "segment_id", "m", v)).write.parquet(
        f"{folder}/cells")
    return out.select("uid", "topic_dist", "dominant_topic", "segment_id")


def profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's counts and segments merged into the store as new versions; returns the current view.

    A new store snapshot (at most three versions per cell) is written to a new folder, never over
    the store being read.
    """
    v = DEFAULTS.as_of_millis
    stored = profile_cells(spark, data_dir)
    counts = user_documents(spark, data_dir)
    segs = pf.stored_mixture_segments(stored, stored_best_segments(spark, data_dir))
    fresh = pf.new_cells(counts, "uid", "action_count", "ac", v).unionByName(
        pf.new_cells(segs, "uid", "segment_id", "m", v))
    folder = run_folder(spark, "profile_refresh")
    fresh.write.parquet(f"{folder}/fresh_cells")
    fresh = spark.read.parquet(f"{folder}/fresh_cells")
    pf.refreshed_store(stored, fresh, DEFAULTS.version_limit).write.parquet(f"{folder}/profile_cells")
    return pf.merged_current_view(stored, fresh, PROFILE_QUALIFIERS)


def segment_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users currently assigned to each segment, and their share of all profiled users."""
    rows = cells_to_rows(profile_cells(spark, data_dir), PROFILE_QUALIFIERS)
    total = rows.agg(F.count(F.lit(1))).scalar()
    seg = parse_long(F.col("m"))
    return rows.select(seg.alias("segment_id")).filter(F.col("segment_id").isNotNull()).groupBy("segment_id").agg(
        F.count(F.lit(1)).cast("long").alias("users")).select("segment_id", "users", (F.col("users") / total).alias("share"))


def segment_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per day and segment among viewers of the window, by today's assignment.

    Views are reduced to distinct (user, day) pairs and each user has one segment, so a plain
    count per (day, segment) counts distinct users.
    """
    c = DEFAULTS
    assigned = user_segment_assignment(spark, data_dir).filter(F.col("segment_id").isNotNull()).select("uid", "segment_id")
    views = action_window_scan(browse_log(spark, data_dir), c.action_type, c.as_of, c.span_minutes).select(
        "uid", F.to_date("ts").alias("day")).distinct()
    return views.join(assigned, "uid").groupBy("day", "segment_id").agg(
        F.count(F.lit(1)).cast("long").alias("users"))


def profile_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose two newest stored segments differ."""
    m = profile_cells(spark, data_dir).filter(F.col("qualifier") == "m")
    w = Window.partitionBy("row_key").orderBy(F.desc("version"))
    top2 = m.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
    pair = top2.groupBy("row_key").agg(
        F.max_by(F.struct("value", "version"), F.col("version")).alias("_new"),
        F.min_by(F.struct("value", "version"), F.col("version")).alias("_old"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") == 2)
    return pair.filter(~F.col("_new.value").eqNullSafe(F.col("_old.value"))).select(
        "row_key", F.col("_old.value").alias("old_value"), F.col("_new.value").alias("new_value"),
        F.col("_new.version").alias("changed_at"))


def profile_cells_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile cells later jobs cannot read, with the first failing reason; written apart from the store."""
    _, bad = quality.profile_cell_checks(profile_cells(spark, data_dir))
    path = write_table(bad, spark, "profile_cells_validation", "quarantine")
    return spark.read.parquet(path).select("row_key", "qualifier", "version", "reason")


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users with a vector move from each stored segment to each freshly assigned one.

    The stored segment is the newest ``m`` cell read as an integer (null when absent or not a
    number); the fresh one is this run's assignment under the earlier models.  Null segments form
    groups of their own, so users entering or leaving every segment are counted too.
    """
    fresh = user_segment_assignment(spark, data_dir).select("uid", F.col("segment_id").alias("fresh_segment"))
    stored = cells_to_rows(profile_cells(spark, data_dir), ["m"]).select(
        F.col("row_key").alias("uid"), parse_long(F.col("m")).alias("stored_segment"))
    return fresh.join(stored, "uid", "left").groupBy("stored_segment", "fresh_segment").agg(
        F.count(F.lit(1)).cast("long").alias("users"))
