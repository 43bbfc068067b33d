"""Jobs over the keyed stores and dropped text files: scans, lookups, deletes, upserts, versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.functions.formats import epoch_millis, from_epoch_millis, ntz, parse_long
from cohortia.operators import keyed
from cohortia.plans.activity import USER_FEATURE_EXTRACT_SQL
from cohortia.plans.common import browse_log, user_documents, write_table
from cohortia.plans.vectors import term_dictionary
from cohortia.session import checkpoint, run_folder
from cohortia.sources import kv_text
from cohortia.sources.store_keys import action_key_decode as decode_keys
from cohortia.sources.store_keys import key_prefix_bytes
from cohortia.tables import read_table

PROFILE_QUALIFIERS = ["ac", "dt", "m"]

# Two-field lines of the '0*' data files: one trailing CR and trailing commas dropped, then split.
KV_TEXT_INGEST_SQL = """
WITH l AS (SELECT file_name, line_no, regexp_replace(regexp_replace(line, '\\r$', ''), ',+$', '') AS b
           FROM text_drops WHERE starts_with(file_name, '0')),
f AS (SELECT file_name, line_no, CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, ',') END AS parts FROM l)
SELECT file_name, line_no, parts[1] AS key, parts[2] AS value FROM f WHERE len(parts) = 2
"""

USER_DOCS_FROM_DROPS_SQL = f"""
WITH k AS ({KV_TEXT_INGEST_SQL})
SELECT key AS uid, string_agg(value, ' ' ORDER BY file_name, line_no) AS text, CAST(count(*) AS BIGINT) AS lines
FROM k GROUP BY key
"""

# The documents read back from the SequenceFile equal the documents written.
SEQUENCEFILE_ROUNDTRIP_SQL = f"""
SELECT uid, text FROM ({USER_DOCS_FROM_DROPS_SQL})
"""

COLUMN_VALUE_FILTER_SQL = """
SELECT url, status, lang FROM page_keywords WHERE lang = 'en' OR lang IS NULL
"""

KEY_LOOKUP_SQL = """
SELECT * FROM profile_cells WHERE row_key IN (
    SELECT uid FROM browse_log WHERE ts >= TIMESTAMP '2025-11-28 00:00:00' AND ts < TIMESTAMP '2025-11-29 00:00:00')
"""

DELETE_BY_KEY_SQL = """
SELECT * FROM profile_cells WHERE row_key IN (SELECT uid FROM browse_log)
"""

RETAIN_VERSIONS_SQL = """
SELECT row_key, qualifier, version, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version DESC) AS rn FROM profile_cells
) WHERE rn <= 3
"""

CELLS_TO_ROWS_SQL = """
WITH c AS (SELECT * FROM profile_cells WHERE qualifier IN ('ac', 'dt', 'm')),
n AS (SELECT row_key, qualifier, arg_max_null(value, version) AS value FROM c GROUP BY ALL)
SELECT k.row_key,
       max(value) FILTER (WHERE qualifier = 'ac') AS ac,
       max(value) FILTER (WHERE qualifier = 'dt') AS dt,
       max(value) FILTER (WHERE qualifier = 'm') AS m
FROM (SELECT DISTINCT row_key FROM profile_cells) k LEFT JOIN n USING (row_key) GROUP BY k.row_key
"""

# The wide profile table with fresh counts: updated users take the new count (zero included).
COLUMN_UPSERT_SQL = f"""
WITH b AS (SELECT row_key AS uid,
                  CASE WHEN regexp_full_match(ac, '[+-]?[0-9]{{1,18}}') THEN CAST(ac AS BIGINT) END AS action_count,
                  dt AS topic_dist,
                  CASE WHEN regexp_full_match(m, '[+-]?[0-9]{{1,18}}') THEN CAST(m AS BIGINT) END AS segment_id
           FROM ({CELLS_TO_ROWS_SQL})),
u AS (SELECT uid, action_count FROM ({USER_FEATURE_EXTRACT_SQL}))
SELECT coalesce(u.uid, b.uid) AS uid, CASE WHEN u.uid IS NOT NULL THEN u.action_count ELSE b.action_count END AS action_count,
       b.topic_dist, b.segment_id
FROM b FULL OUTER JOIN u ON b.uid = u.uid
"""

# Key layout: 1 type byte, 8 bytes of big-endian signed epoch milliseconds, then the UTF-8 uid.
ACTION_KEY_DECODE_SQL = """
WITH k AS (SELECT row_key, url, hex(row_key) AS h FROM store_dump),
m AS (SELECT *, CAST(CAST(('0x' || substr(h, 3, 16)) AS UBIGINT) AS HUGEINT) AS u FROM k)
SELECT row_key, CAST(('0x' || substr(h, 1, 2)) AS INTEGER) AS action_type,
       CAST(make_timestamp(CAST(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS BIGINT) * 1000)
            AS TIMESTAMP) AS ts,
       decode(unhex(substr(h, 19))) AS uid, url
FROM m
"""

KEY_PREFIX_SCAN_SQL = """
SELECT row_key, url FROM store_dump WHERE starts_with(hex(row_key), '02')
"""



def _blob(data: bytes) -> str:
    return "'" + "".join(f"\\x{b:02X}" for b in data) + "'::BLOB"


KEY_RANGE_SCAN_SQL = f"""
SELECT row_key, url FROM store_dump
WHERE row_key >= {_blob(key_prefix_bytes(1, datetime(2025, 11, 25)))}
  AND row_key < {_blob(key_prefix_bytes(1, datetime(2025, 11, 26)))}
"""

STORE_LOG_RECONCILIATION_SQL = f"""
WITH l AS (SELECT action_type, epoch_ms(ts) AS ms, uid, url, ingest_ts FROM browse_log
           WHERE ts >= TIMESTAMP '2025-11-22' AND ts < TIMESTAMP '2025-11-29'),
s AS (SELECT action_type, epoch_ms(ts) AS ms, uid, url, true AS stored FROM ({ACTION_KEY_DECODE_SQL})
      WHERE ts >= TIMESTAMP '2025-11-22' AND ts < TIMESTAMP '2025-11-29'),
n AS (SELECT action_type, ms, uid, max(ingest_ts) AS newest FROM l GROUP BY ALL),
r AS (SELECT DISTINCT l.action_type, l.ms, l.uid, l.url FROM l JOIN n USING (action_type, ms, uid) WHERE ingest_ts = newest),
k AS (SELECT CAST(make_timestamp(ms * 1000) AS DATE) AS day, newest IS NOT NULL AS logged, stored IS NOT NULL AS stored,
             EXISTS (SELECT 1 FROM r WHERE r.action_type = s.action_type AND r.ms = s.ms AND r.uid = s.uid
                     AND r.url IS NOT DISTINCT FROM s.url) AS same
      FROM n FULL JOIN s USING (action_type, ms, uid))
SELECT day, count(*) FILTER (WHERE logged) AS log_keys, count(*) FILTER (WHERE stored) AS store_keys,
       count(*) FILTER (WHERE logged AND NOT stored) AS missing_in_store,
       count(*) FILTER (WHERE stored AND NOT logged) AS missing_in_log,
       count(*) FILTER (WHERE logged AND stored AND NOT same) AS url_differs
FROM k GROUP BY day
"""


def key_prefix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows whose binary key starts with the click type byte."""
    return keyed.key_prefix_scan(read_table(spark, data_dir, "store_dump"), "row_key", key_prefix_bytes(2))


def key_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows of views on 2025-11-25: keys in ``[type 1 + that day, type 1 + the next day)``."""
    start = key_prefix_bytes(1, datetime(2025, 11, 25))
    stop = key_prefix_bytes(1, datetime(2025, 11, 26))
    return keyed.key_range_scan(read_table(spark, data_dir, "store_dump"), "row_key", start, stop)


def action_key_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store key split into action type, action time and user id."""
    return decode_keys(read_table(spark, data_dir, "store_dump")).select("row_key", "action_type", "ts", "uid", "url")


def column_value_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled page rows in English exactly, plus rows whose language is missing."""
    return keyed.column_value_filter(read_table(spark, data_dir, "page_keywords"), "lang", "en").select(
        "url", "status", "lang")


def profile_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_cells")


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored cell version of the users active on 2025-11-28."""
    day = browse_log(spark, data_dir).filter(
        (F.col("ts") >= ntz("2025-11-28 00:00:00")) & (F.col("ts") < ntz("2025-11-29 00:00:00")))
    return keyed.key_lookup(profile_cells(spark, data_dir), "row_key", day, "uid")


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store without the profiles of users absent from the log, written as a new snapshot."""
    users = browse_log(spark, data_dir).select("uid")
    kept = keyed.keep_keys(profile_cells(spark, data_dir), "row_key", users, "uid")
    return spark.read.parquet(write_table(kept, spark, "delete_by_key", "profile_cells"))


def retain_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest three versions of every profile cell."""
    return keyed.retain_versions(profile_cells(spark, data_dir), 3)


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per user with ``ac``, ``dt`` and ``m`` strings."""
    return keyed.cells_to_rows(profile_cells(spark, data_dir), PROFILE_QUALIFIERS)


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide profile table ``(uid, action_count, topic_dist, segment_id)`` from the current cells."""
    rows = keyed.cells_to_rows(profile_cells(spark, data_dir), PROFILE_QUALIFIERS)
    return rows.select(
        F.col("row_key").alias("uid"),
        parse_long(F.col("ac")).alias("action_count"),
        F.col("dt").alias("topic_dist"),
        parse_long(F.col("m")).alias("segment_id"),
    )


def column_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh action counts merged into the wide profile table; other columns keep their values."""
    updates = user_documents(spark, data_dir).select("uid", "action_count")
    return keyed.column_upsert(profile_table(spark, data_dir), updates, "uid").select(
        "uid", "action_count", "topic_dist", "segment_id")


def drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_drops")


def kv_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-field ``key,value`` lines of the data files; the dropped-line counts are written per file."""
    lines = drop_lines(spark, data_dir)
    write_table(kv_text.kv_dropped_lines(lines), spark, "kv_text_ingest", "dropped_lines")
    return kv_text.kv_text_ingest(lines)


def user_docs_from_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per key of the dropped files: values in file and line order joined by a space.

    Lines are first joined per (key, file), so a key spread over many files is assembled from one
    ordered piece per file rather than sorted line by line in one task.
    """
    rows = kv_text.kv_text_ingest(drop_lines(spark, data_dir))
    pieces = rows.groupBy(F.col("key").alias("uid"), "file_name").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("_v"),
        F.count(F.lit(1)).alias("_n"),
    ).select("uid", "file_name", "_n", F.array_join(F.transform("_v", lambda e: e["value"]), " ").alias("_piece"))
    return pieces.groupBy("uid").agg(
        F.array_sort(F.collect_list(F.struct("file_name", "_piece"))).alias("_p"),
        F.sum("_n").alias("lines"),
    ).select("uid", F.array_join(F.transform("_p", lambda e: e["_piece"]), " ").alias("text"),
             F.col("lines").cast("long"))


def sequencefile_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents from the dropped files and the page dictionary exchanged as Hadoop SequenceFiles.

    The documents are written as Text to Text records and the dictionary as Text to IntWritable
    records, in a new run folder; returns the documents as read back.
    """
    folder = run_folder(spark, "sequencefile_roundtrip")
    docs = user_docs_from_drops(spark, data_dir)
    kv_text.write_sequencefile(docs, f"{folder}/documents", "uid", "text")
    kv_text.write_sequencefile(term_dictionary(spark, data_dir), f"{folder}/dictionary", "term", "term_id")
    return kv_text.read_sequencefile(spark, f"{folder}/documents", "uid", "text")


def store_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day by day, how far the keyed action store and the action log agree over the week that the store holds.

    Every disagreeing key is written with its reason: missing in the store, missing in the log, or another url.
    """
    start, end = ntz("2025-11-22 00:00:00"), ntz("2025-11-29 00:00:00")
    inside = (F.col("ts") >= start) & (F.col("ts") < end)
    log = browse_log(spark, data_dir).filter(inside).select(
        "action_type", epoch_millis(F.col("ts")).alias("millis"), "uid", F.col("url").alias("log_url"), "ingest_ts")
    stored = action_key_decode(spark, data_dir).filter(inside).select(
        "action_type", epoch_millis(F.col("ts")).alias("millis"), "uid", F.col("url").alias("store_url"), F.lit(True).alias("stored"))
    keys = checkpoint(keyed.compare_keys(log, stored, ["action_type", "millis", "uid"]).select(
        "action_type", from_epoch_millis(F.col("millis")).alias("ts"), "uid", "reason"))
    write_table(keys.filter(F.col("reason").isNotNull()), spark, "store_log_reconciliation", "disagreeing_keys")
    reason = F.coalesce("reason", F.lit(""))
    counted = lambda condition, name: F.count_if(condition).cast("long").alias(name)
    return keys.groupBy(F.to_date("ts").alias("day")).agg(
        counted(reason != "missing_in_log", "log_keys"), counted(reason != "missing_in_store", "store_keys"),
        *(counted(reason == r, r) for r in ("missing_in_store", "missing_in_log", "url_differs")))
