"""Streaming jobs over a landing folder filled in two drops, with a stop and a resume in between."""

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from cohortia.streaming import actions as st

SCHEMA = "log_id long, action_type int, ts timestamp_ntz, uid string, url string, ingest_ts timestamp_ntz"


def _t(day, hour, minute=0):
    return datetime(2025, 11, day, hour, minute)


# Made-up deliveries for the test: replays across the two drops, a late row, a junk type, a null url
# and an empty uid.
FIRST = [
    (1, 1, _t(3, 10), "u1", "http://a", _t(3, 10, 1)),
    (2, 1, _t(3, 10, 30), "u1", "http://b", _t(3, 10, 31)),
    (3, 2, _t(3, 11), "u2", "http://a", _t(3, 11, 1)),
    (1, 1, _t(3, 10), "u1", "http://a", _t(3, 10, 1)),
    (4, 1, _t(3, 12), "", None, _t(3, 12, 1)),
]
SECOND = [
    (1, 1, _t(3, 10), "u1", "http://a", _t(3, 10, 1)),
    (5, 1, _t(3, 10, 45), "u3", "http://a", _t(5, 9)),
    (6, 9, _t(4, 1), "u2", "http://c", _t(5, 9, 5)),
    (7, 1, _t(4, 2), "u2", "http://c", _t(5, 9, 6)),
    (2, 1, _t(3, 10, 30), "u1", "http://b", _t(3, 10, 31)),
]
PAGES = [
    ("http://a", "T", "en-US", "x y"),
    ("http://b", "T", "fr", "z"),
    ("http://c", "T", "en", "   "),
    ("http://c", "F", "en", "w"),
]


def _run(spark, start, drops=(FIRST, SECOND)):
    folder = tempfile.mkdtemp(prefix="cohortia-stream-")
    landing = f"{folder}/landing"
    for drop in drops:
        spark.createDataFrame(drop, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = st.arrival_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema, files_per_trigger=1)
        start(stream, folder).awaitTermination()
    return folder


def test_dedup_emits_each_delivery_once_across_a_restart(spark):
    folder = _run(spark, lambda s, f: st.start_dedup(s, f"{f}/sink", f"{f}/ckpt"))
    out = st.read_dedup_sink(spark, f"{folder}/sink")
    assert sorted(r["log_id"] for r in out.collect()) == [1, 2, 3, 4, 5, 6, 7]
    days = {r[0] for r in spark.read.parquet(f"{folder}/sink").select(F.col("day").cast("string")).distinct().collect()}
    assert days == {"2025-11-03", "2025-11-04"}


def test_hourly_counts_update_emitted_hours_with_late_rows(spark):
    folder = _run(spark, lambda s, f: st.start_hourly_counts(s, f"{f}/changes", f"{f}/ckpt"))
    got = {(r["hour"], r["action_type"]): (r["actions"], r["users"])
           for r in st.hourly_actions(st.read_changes(spark, f"{folder}/changes")).collect()}
    assert got == {
        (_t(3, 10), 1): (3, 2),
        (_t(3, 11), 2): (1, 1),
        (_t(3, 12), 1): (1, 1),
        (_t(4, 1), 9): (1, 1),
        (_t(4, 2), 1): (1, 1),
    }


def test_user_counts_keep_zero_and_last_qualifying_view(spark):
    pages = spark.createDataFrame(PAGES, "url string, status string, lang string, keywords string")
    folder = _run(spark, lambda s, f: st.start_user_counts(s, pages, f"{f}/changes", f"{f}/ckpt"))
    got = {r["uid"]: (r["action_count"], r["last_ts"])
           for r in st.current_user_counts(st.read_changes(spark, f"{folder}/changes")).collect()}
    assert got == {"u1": (1, _t(3, 10)), "": (0, None), "u3": (1, _t(3, 10, 45)), "u2": (0, None)}


def test_replayed_batch_is_read_once_and_unfinished_attempts_ignored(spark):
    folder = tempfile.mkdtemp(prefix="cohortia-changes-")
    write = st._changelog_writer(folder)
    batch = spark.createDataFrame([("u1", 2), ("u2", 5)], "uid string, n long")
    write(batch, 0)
    write(batch, 0)
    write(spark.createDataFrame([("u1", 3)], "uid string, n long"), 1)
    batch.write.parquet(f"{folder}/rows/batch_id=2/attempt=ffff")
    current = {r["uid"]: r["n"] for r in st.latest_per_key(st.read_changes(spark, folder), ["uid"]).collect()}
    assert current == {"u1": 3, "u2": 5}
    assert st.read_changes(spark, folder).count() == 3


def test_dedup_with_a_replay_horizon_catches_replays_within_it(spark):
    folder = _run(spark, lambda s, f: st.start_dedup(s, f"{f}/sink", f"{f}/ckpt", replay_horizon="30 days"))
    out = st.read_dedup_sink(spark, f"{folder}/sink")
    assert sorted(r["log_id"] for r in out.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_counters_accept_a_replay_horizon(spark):
    folder = _run(spark, lambda s, f: st.start_hourly_counts(s, f"{f}/changes", f"{f}/ckpt", replay_horizon="30 days"))
    got = {(r["hour"], r["action_type"]): (r["actions"], r["users"])
           for r in st.hourly_actions(st.read_changes(spark, f"{folder}/changes")).collect()}
    assert got[(_t(3, 10), 1)] == (3, 2) and len(got) == 5


def test_compaction_gives_the_same_current_rows(spark):
    folder = tempfile.mkdtemp(prefix="cohortia-compact-")
    write = st._changelog_writer(f"{folder}/changes")
    write(spark.createDataFrame([("u1", 2), ("u2", 5)], "uid string, n long"), 0)
    write(spark.createDataFrame([("u1", 3)], "uid string, n long"), 1)
    st.compact_changes(spark, f"{folder}/changes", ["uid"], f"{folder}/compact")
    write(spark.createDataFrame([("u2", 7), ("u3", 1)], "uid string, n long"), 2)
    merged = {r["uid"]: r["n"] for r in st.read_current(spark, f"{folder}/changes", ["uid"], f"{folder}/compact").collect()}
    direct = {r["uid"]: r["n"] for r in st.latest_per_key(st.read_changes(spark, f"{folder}/changes"), ["uid"]).collect()}
    assert merged == direct == {"u1": 3, "u2": 7, "u3": 1}


def test_small_files_share_a_micro_batch_and_state_lies_in_rocksdb(spark):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    folder = tempfile.mkdtemp(prefix="cohortia-stream-")
    schema = spark.createDataFrame([], SCHEMA).schema
    for row in FIRST + SECOND:  # more files than a micro-batch used to take
        spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        query = st.start_hourly_counts(st.arrival_stream(spark, f"{folder}/landing", schema), f"{folder}/changes", f"{folder}/ckpt")
        query.awaitTermination()
        assert spark.conf.get(provider).endswith("HDFSBackedStateStoreProvider")
    finally:
        spark.conf.unset(provider) if before is None else spark.conf.set(provider, before)
    changes = st.read_changes(spark, f"{folder}/changes")
    assert [r[0] for r in changes.select("batch_id").distinct().collect()] == [0]
    assert any("rocksdb" in name for op in query.lastProgress.stateOperators for name in op.customMetrics)


def test_large_drops_are_spread_over_micro_batches(spark):
    folder = tempfile.mkdtemp(prefix="cohortia-stream-")
    schema = spark.createDataFrame([], SCHEMA).schema
    for drop in (FIRST, SECOND):
        # Made-up text that hardly compresses makes each file about 40 MB large.
        noise = F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(150_000)), lambda i: F.sha2(F.concat_ws(":", "log_id", i), 256)))
        rows = spark.createDataFrame(drop, SCHEMA).coalesce(1).withColumn("noise", noise)
        rows.write.mode("append").parquet(f"{folder}/landing")
    stream = st.arrival_stream(spark, f"{folder}/landing", schema)
    st.start_hourly_counts(stream, f"{folder}/changes", f"{folder}/ckpt").awaitTermination()
    changes = st.read_changes(spark, f"{folder}/changes")
    assert sorted(r[0] for r in changes.select("batch_id").distinct().collect()) == [0, 1]
    assert {(r["hour"], r["action_type"]): (r["actions"], r["users"]) for r in st.hourly_actions(changes).collect()}[_t(3, 10), 1] == (3, 2)
