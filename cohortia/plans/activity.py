"""Jobs over the browsing log: the feature window, user documents, log hygiene and activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.functions.formats import ntz
from cohortia.operators import features as feat
from cohortia.operators import quality, reports
from cohortia.operators.profiles import new_cells
from cohortia.plans.common import browse_log, enriched, page_keywords, user_documents, write_table
from cohortia.sources.kv_text import kv_text_export as export_lines
from cohortia.session import checkpoint, run_folder
from cohortia.tables import DEFAULTS

# Views of the 12-day window before 2025-11-29, de-duplicated, with their processed page.
WINDOWED_VIEWS_SQL = """
WITH w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY ingest_ts) AS rn FROM browse_log
        WHERE action_type = 1 AND ts >= TIMESTAMP '2025-11-17 00:00:00' AND ts < TIMESTAMP '2025-11-29 00:00:00'
    ) WHERE rn = 1
),
p AS (SELECT url AS purl, lang, keywords FROM page_keywords WHERE status = 'T'),
j AS (
    SELECT w.log_id, w.uid, w.url, w.ts, p.purl IS NOT NULL AS matched, p.lang, p.keywords,
           CAST(CASE WHEN p.keywords IS NULL THEN 0 WHEN p.keywords = '' THEN 1
                     WHEN rtrim(p.keywords, ' ') = '' THEN 0
                     ELSE len(string_split(rtrim(p.keywords, ' '), ' ')) END AS INTEGER) AS keyword_count
    FROM w LEFT JOIN p ON w.url = p.purl
)
SELECT *, matched AND coalesce(starts_with(lang, 'en'), false) AND keyword_count >= 1 AS qualifies FROM j
"""

ENRICHED_ACTIONS_SQL = WINDOWED_VIEWS_SQL

USER_FEATURE_EXTRACT_SQL = f"""
WITH e AS ({WINDOWED_VIEWS_SQL})
SELECT uid, CAST(count(*) FILTER (WHERE qualifies) AS BIGINT) AS action_count,
       coalesce(string_agg(rtrim(keywords, ' '), ' ' ORDER BY ts, url, log_id) FILTER (WHERE qualifies), '') AS text
FROM e GROUP BY uid
"""

USER_DAILY_DOCUMENTS_SQL = f"""
WITH e AS ({WINDOWED_VIEWS_SQL})
SELECT uid, CAST(ts AS DATE) AS day, CAST(count(*) FILTER (WHERE qualifies) AS BIGINT) AS action_count,
       coalesce(string_agg(rtrim(keywords, ' '), ' ' ORDER BY ts, url, log_id) FILTER (WHERE qualifies), '') AS text
FROM e GROUP BY ALL
"""

KV_TEXT_EXPORT_SQL = f"""
SELECT uid, uid || ',' || text AS line FROM ({USER_FEATURE_EXTRACT_SQL})
"""


def bkdr_hash_sql(col: str) -> str:
    """DuckDB expression of the 31-bit uid hash: ``h = h * 131 + unit`` over UTF-16 code units, mod 2^32."""
    units = (f"flatten(list_transform(list_transform(string_split({col}, ''), lambda ch: unicode(ch)), "
             "lambda cp: CASE WHEN cp >= 65536 THEN [55296 + ((cp - 65536) >> 10), 56320 + ((cp - 65536) & 1023)] "
             "ELSE [cp] END))")
    return (f"CAST(CASE WHEN {col} = '' THEN 0 ELSE list_reduce({units}, lambda h, c: (h * 131 + c) % 4294967296, "
            f"CAST(0 AS BIGINT)) & 2147483647 END AS INTEGER)")


UID_HASH_MAPPING_SQL = f"""
WITH u AS (SELECT DISTINCT uid FROM browse_log),
h AS (SELECT uid, {bkdr_hash_sql("uid")} AS hash FROM u)
SELECT uid, hash, CAST(count(*) OVER (PARTITION BY hash) AS BIGINT) AS collisions FROM h
"""

FEATURE_EXTRACT_COUNTERS_SQL = f"""
WITH e AS ({WINDOWED_VIEWS_SQL}),
raw AS (SELECT count(*) AS n FROM browse_log
        WHERE action_type = 1 AND ts >= TIMESTAMP '2025-11-17 00:00:00' AND ts < TIMESTAMP '2025-11-29 00:00:00')
SELECT CAST(count(*) AS BIGINT) AS window_actions,
       CAST(count(*) FILTER (WHERE NOT matched) AS BIGINT) AS url_misses,
       CAST(count(*) FILTER (WHERE qualifies) AS BIGINT) AS qualifying,
       CAST(count(DISTINCT uid) AS BIGINT) AS users,
       CAST(count(DISTINCT uid) FILTER (WHERE qualifies) AS BIGINT) AS users_with_text,
       CAST((SELECT n FROM raw) - count(*) AS BIGINT) AS replays_dropped
FROM e
"""

ACTION_WINDOW_SCAN_SQL = """
SELECT log_id, uid, url, ts FROM browse_log
WHERE action_type = 1 AND ts >= TIMESTAMP '2025-11-17 00:00:00' AND ts < TIMESTAMP '2025-11-29 00:00:00'
"""

DEDUP_BROWSE_LOG_SQL = """
SELECT DISTINCT log_id, action_type, ts, uid, url, ingest_ts FROM browse_log
"""

OVERWRITTEN_ACTIONS_SQL = """
WITH d AS (SELECT DISTINCT log_id, action_type, ts, uid FROM browse_log),
g AS (SELECT action_type, ts, uid, count(*) AS n FROM d GROUP BY ALL HAVING count(*) > 1)
SELECT uid, CAST(sum(n - 1) AS BIGINT) AS lost, CAST(count(*) AS BIGINT) AS groups FROM g GROUP BY uid
"""

CRAWL_BACKLOG_SQL = f"""
WITH e AS ({WINDOWED_VIEWS_SQL}),
m AS (SELECT url, CAST(count(DISTINCT log_id) AS BIGINT) AS views, CAST(count(DISTINCT uid) AS BIGINT) AS users
      FROM e WHERE NOT matched AND url IS NOT NULL GROUP BY url)
SELECT m.url, views, users,
       EXISTS (SELECT 1 FROM page_keywords p WHERE p.url = m.url AND p.status = 'F') AS pending,
       CAST(row_number() OVER (ORDER BY views DESC, m.url) AS INTEGER) AS rank
FROM m
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT DISTINCT log_id, ts, ingest_ts FROM browse_log)
SELECT CAST(ingest_ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(*) FILTER (WHERE ingest_ts - ts > INTERVAL 1 HOUR) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE ts < TIMESTAMP '2025-11-01 00:00:00') AS BIGINT) AS before_period,
       CAST(max(trunc(epoch_us(ingest_ts - ts) / 1000000.0)) AS BIGINT) AS max_delay_s
FROM d GROUP BY 1
"""

BROWSE_LOG_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT log_id, action_type, uid, url FROM browse_log)
SELECT log_id, CASE WHEN action_type NOT IN (1, 2, 3, 4) THEN 'junk_type'
                    WHEN url IS NULL OR url = '' THEN 'no_url'
                    WHEN regexp_matches(uid, '^\\s*$') THEN 'blank_uid' END AS reason
FROM d WHERE action_type NOT IN (1, 2, 3, 4) OR url IS NULL OR url = '' OR regexp_matches(uid, '^\\s*$')
"""


def action_window_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views in the trailing 12-day window before the run instant, every stored row kept."""
    c = DEFAULTS
    return feat.action_window_scan(browse_log(spark, data_dir), c.action_type, c.as_of, c.span_minutes).select(
        "log_id", "uid", "url", "ts")


def enriched_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each windowed view with its processed page's language and keywords, and whether it qualifies."""
    return enriched(spark, data_dir)


def feature_extract_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of one feature extraction: windowed actions, url misses, qualifying actions, users."""
    c = DEFAULTS
    window = feat.action_window_scan(browse_log(spark, data_dir), c.action_type, c.as_of, c.span_minutes)
    return feat.feature_counters(enriched(spark, data_dir), window.select("log_id"))


def user_feature_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyword document and qualifying-action count per user of the window.

    The windowed views are read from the log once and checkpointed; the document table, an
    ``ac`` cell per user for the profile store and the run counters (with the url misses) are all
    derived from them and written.  Returns the written documents.
    """
    c = DEFAULTS
    rows = checkpoint(enriched(spark, data_dir))
    docs_path = write_table(feat.user_keyword_documents(rows), spark, "user_feature_extract", "user_docs")
    docs = spark.read.parquet(docs_path)
    folder = docs_path.rsplit("/", 1)[0]
    new_cells(docs, "uid", "action_count", "ac", c.as_of_millis).write.parquet(f"{folder}/ac_cells")
    window = feat.action_window_scan(browse_log(spark, data_dir), c.action_type, c.as_of, c.span_minutes)
    feat.feature_counters(rows, window.select("log_id")).write.parquet(f"{folder}/counters")
    return docs


def user_daily_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyword document and qualifying-action count per user and day of the window, written as a table.

    A heavy user's text is spread over its days, and later jobs can weight recent days.
    """
    rows = enriched(spark, data_dir).withColumn("day", F.to_date("ts"))
    daily = feat.user_keyword_documents(rows, ("uid", "day"))
    return spark.read.parquet(write_table(daily, spark, "user_daily_documents", "daily_docs"))


def kv_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """User documents written as ``uid,text`` lines with CRLF ends; returns the lines."""
    docs = user_documents(spark, data_dir)
    path = f"{run_folder(spark, 'kv_text_export')}/lines"
    return export_lines(docs.persist(), path)


def dedup_browse_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with replayed deliveries removed, written partitioned by day of ``ts``."""
    deduped = feat.dedup_deliveries(browse_log(spark, data_dir)).withColumn("day", F.to_date("ts"))
    path = write_table(deduped, spark, "dedup_browse_log", "browse_log", partition_by=["day"])
    return spark.read.parquet(path).select("log_id", "action_type", "ts", "uid", "url", "ingest_ts")


def uid_hash_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id with its 31-bit surrogate hash and how many ids share it."""
    return feat.uid_hash_mapping(browse_log(spark, data_dir))


def overwritten_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the deliveries the keyed store lost to another action of the same type, ms and user."""
    return reports.overwritten_actions(feat.dedup_deliveries(
        browse_log(spark, data_dir).select("log_id", "action_type", "ts", "uid")))


def crawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewed urls without processed keywords, most viewed first, for the crawler's queue."""
    return reports.crawl_backlog(enriched(spark, data_dir), page_keywords(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: deliveries, late ones, ones before the period and the largest delay."""
    return reports.late_arrival_report(feat.dedup_deliveries(
        browse_log(spark, data_dir).select("log_id", "ts", "ingest_ts")), ntz("2025-11-01 00:00:00"))


def browse_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined deliveries with the first reason each fails; the rest pass on, both written."""
    good, bad = quality.browse_log_checks(feat.dedup_deliveries(browse_log(spark, data_dir)))
    path = write_table(bad, spark, "browse_log_validation", "quarantine")
    good.write.parquet(path.rsplit("/", 1)[0] + "/passed")
    return spark.read.parquet(path).select("log_id", "reason")


def approx_distinct_users_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per url over the whole log, from mergeable sketches."""
    return reports.approx_distinct_users_per_url(browse_log(spark, data_dir))


def approx_action_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99 of users' qualifying action counts in the window."""
    return reports.approx_quantiles(user_documents(spark, data_dir), "action_count", [0.5, 0.9, 0.99])
