"""Structured Streaming jobs over the action log as it arrives.

Three continuously maintained results, each one resumable from its checkpoint:

* ``start_dedup`` writes every delivery exactly once into a Parquet table partitioned by day
  of ``ts``.  The file sink's commit log makes the output exactly-once across restarts, and the
  de-duplication state (one entry per delivery id) lives in the state store, spread over the
  shuffle partitions.
* ``start_hourly_counts`` keeps per (hour, action type, user) delivery counts in update mode;
  late rows update hours that were already emitted.  ``hourly_actions`` folds the change log
  into (hour, action type) action and user counts.
* ``start_user_counts`` keeps each user's qualifying-view count and last qualifying view time;
  ``current_user_counts`` reads the newest value per user from its change log.

Update-mode results go to a change log: every micro-batch writes the keys it changed into its
own ``rows/batch_id=<n>/attempt=<id>`` folder, then a marker row under ``done``.  A batch replayed after a failure adds an attempt with
the same rows; ``read_changes`` reads one finished attempt per batch, so a restart never double
counts and nothing is deleted.  The current result is the newest row per key;
``compact_changes`` folds the log into a snapshot so readers of a long-running stream only read
the batches after it.

Replays of a delivery are whole-row copies, however far apart they arrive, so exact
de-duplication keeps one state entry per delivery id.  ``replay_horizon`` bounds that state
instead: with it, replays further apart in arrival time than the horizon are no longer caught.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortia.functions.formats import hour_start
from cohortia.operators.features import qualifying_actions, url_keyword_join
from cohortia.session import checkpoint
from cohortia.sources.snapshot import latest_snapshot, read_manifest, save_snapshot

HOURLY_KEY = ["hour", "action_type", "uid"]
#: Micro-batches add their changes to the stored state instead of storing all of it again.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # it reads each key before writing it
}


def arrival_stream(spark: SparkSession, landing: str, schema: StructType, files_per_trigger: int | None = None,
                   bytes_per_trigger: int = 64 * 2 ** 20) -> DataFrame:
    """The Parquet files dropped into ``landing`` as a stream, oldest file first.

    A micro-batch takes up to ``bytes_per_trigger`` of files, however many these are, or ``files_per_trigger`` if given.  State
    stays in as many parts as at first, so the size of a micro-batch decides how long a task updates its part, and how many
    changes it holds in memory.  Every micro-batch also costs a commit of all parts, so very small ones are slow.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).option("latestFirst", "false").parquet(landing)


def dedup_deliveries(stream: DataFrame, key: str = "log_id", replay_horizon: str | None = None) -> DataFrame:
    """One row per delivery id; with ``replay_horizon`` the state only spans that much arrival time.

    The horizon is measured on arrival time (``ingest_ts``, as a zoned timestamp for the
    watermark), so a late event time never drops a row; only a replay arriving later than the
    horizon after its first copy would pass again.
    """
    if replay_horizon is None:
        return stream.dropDuplicates([key])
    arrival = "_arrival"
    return (
        stream.withColumn(arrival, F.col("ingest_ts").cast("timestamp"))
        .withWatermark(arrival, replay_horizon)
        .dropDuplicatesWithinWatermark([key])
        .drop(arrival)
    )


def _start(spark: SparkSession, writer, available_now: bool, interval: str, *path: str) -> StreamingQuery:
    """Starts a query whose state lies in RocksDB, whatever the session's default: it may outgrow the memory of the executors.

    A query takes the settings with it when it starts, so the session gets its own back.  A resumed query needs the store that its
    checkpoint names, which Spark takes from there.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    before = {key: spark.conf.get(key, None) for key in STATE_STORE_CONF}
    try:
        for key, value in STATE_STORE_CONF.items():
            spark.conf.set(key, value)
        return writer.start(*path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_dedup(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                interval: str = "1 minute", replay_horizon: str | None = None) -> StreamingQuery:
    """De-duplicated deliveries appended to ``sink`` (Parquet, partitioned by ``day`` of ``ts``)."""
    deduped = dedup_deliveries(stream, replay_horizon=replay_horizon).withColumn("day", F.to_date("ts"))
    writer = (
        deduped.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).partitionBy("day")
    )
    return _start(stream.sparkSession, writer, available_now, interval, sink)


def read_dedup_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The committed rows of a ``start_dedup`` sink, in the log's column order."""
    return spark.read.parquet(sink).select("log_id", "action_type", "ts", "uid", "url", "ingest_ts")


def _changelog_writer(changes: str, rows_of: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        if rows_of is not None:
            batch = rows_of(batch)
        # A letter first keeps the folder value a string when partition values are read back.
        attempt = "a" + uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{changes}/rows/batch_id={batch_id}/attempt={attempt}")
        marker = batch.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{changes}/done/{batch_id}-{attempt}")
    return write


def read_changes(spark: SparkSession, changes: str) -> DataFrame:
    """The committed change log: for every micro-batch, the rows of one finished attempt.

    A micro-batch replayed after a failure writes a new attempt folder instead of replacing the
    old one, so nothing is ever deleted.  Attempts of one batch hold the same rows; an attempt
    counts once its marker row (written after its rows) exists, and of the finished attempts of a
    batch the first by name is read.
    """
    markers = spark.read.option("recursiveFileLookup", "true").parquet(f"{changes}/done")
    done = markers.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    rows = spark.read.parquet(f"{changes}/rows").withColumn("attempt", F.col("attempt").cast("string"))
    return rows.join(done, ["batch_id", "attempt"], "left_semi").drop("attempt")


def start_changelog(updates: DataFrame, changes: str, checkpoint: str, available_now: bool = True,
                    interval: str = "1 minute",
                    rows_of: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Runs an update-mode aggregate, writing each micro-batch's changed keys to its own folder.

    ``rows_of`` turns a micro-batch into the rows to write, for results that need more than one streaming plan.
    """
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_changelog_writer(changes, rows_of))
    )
    return _start(updates.sparkSession, writer, available_now, interval)


def latest_per_key(changes: DataFrame, key: list[str]) -> DataFrame:
    """The newest change of every key: the row of the largest ``batch_id``."""
    values = [c for c in changes.columns if c not in key and c != "batch_id"]
    # One aggregate per column: Spark can hash plain values, but would sort the whole log for structs.
    return changes.groupBy(*key).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])



def latest_rows_per_key(changes: DataFrame, key: list[str]) -> DataFrame:
    """Like :func:`latest_per_key`, keeping the ``batch_id`` each row came from."""
    values = [c for c in changes.columns if c not in key and c != "batch_id"]
    newest = F.max_by(F.struct(F.col("batch_id"), *values), F.col("batch_id")).alias("_v")
    return changes.groupBy(*key).agg(newest).select(*key, "_v.batch_id", *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_changes(spark: SparkSession, changes: str, key: list[str], into: str) -> str:
    """Fold the change log into the newest row per key, saved as a new snapshot version under ``into``.

    The snapshot records the last batch it covers; :func:`read_current` combines the newest
    compaction with the batches after it, so readers of a long-running stream stop re-reading
    every batch.  Earlier compactions and the change log itself are left as they are.
    """
    current = checkpoint(read_current(spark, changes, key, into))
    upto = current.agg(F.max("batch_id")).first()[0]
    return save_snapshot(spark, into, {"current": current}, {"upto_batch": -1 if upto is None else int(upto)})


def read_current(spark: SparkSession, changes: str, key: list[str], into: str | None = None) -> DataFrame:
    """The newest row per key, with its ``batch_id``: the newest compaction plus the later batches."""
    log = read_changes(spark, changes)
    folder = latest_snapshot(spark, into) if into else None
    if folder is None:
        return latest_rows_per_key(log, key)
    upto = read_manifest(spark, folder)["meta"]["upto_batch"]
    base = spark.read.parquet(f"{folder}/current")
    return latest_rows_per_key(base.unionByName(log.filter(F.col("batch_id") > upto)), key)

def hourly_user_counts(stream: DataFrame, replay_horizon: str | None = None) -> DataFrame:
    """Running deliveries per (hour of ``ts``, action type, user).

    Rows count in their ``ts`` hour however late they arrive, so no watermark is set on ``ts``.
    Keying by user as well keeps every state entry small and lets the user count stay exact;
    partial aggregation before the shuffle collapses a heavy user's rows within each task.
    """
    return (
        dedup_deliveries(stream, replay_horizon=replay_horizon)
        .withColumn("hour", hour_start(F.col("ts")))
        .groupBy(*HOURLY_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def start_hourly_counts(stream: DataFrame, changes: str, checkpoint: str, available_now: bool = True,
                        interval: str = "1 minute", replay_horizon: str | None = None) -> StreamingQuery:
    return start_changelog(hourly_user_counts(stream, replay_horizon), changes, checkpoint, available_now, interval)


def hourly_actions(changes: DataFrame) -> DataFrame:
    """``(hour, action_type, actions, users)`` from the change log of ``hourly_user_counts``."""
    current = latest_per_key(changes, HOURLY_KEY)
    return current.groupBy("hour", "action_type").agg(
        F.sum("n").cast("long").alias("actions"),
        F.count(F.lit(1)).cast("long").alias("users"),
    )


def user_view_counts(stream: DataFrame, url_details: DataFrame, action_type: int = 1, lang_prefix: str = "en",
                     min_keywords: int = 1, replay_horizon: str | None = None) -> DataFrame:
    """Running qualifying-view count and last qualifying view time per user.

    Views are joined to the static table of processed pages as they arrive (a stream-static
    left join, so users without any qualifying view still get a count of 0).
    """
    views = dedup_deliveries(stream.filter(F.col("action_type") == F.lit(action_type)), replay_horizon=replay_horizon)
    rows = qualifying_actions(url_keyword_join(views, url_details), lang_prefix, min_keywords)
    return rows.groupBy("uid").agg(
        F.count_if(F.col("qualifies")).cast("long").alias("action_count"),
        F.max(F.when(F.col("qualifies"), F.col("ts"))).alias("last_ts"),
    )


def start_user_counts(stream: DataFrame, url_details: DataFrame, changes: str, checkpoint: str,
                      available_now: bool = True, interval: str = "1 minute",
                      replay_horizon: str | None = None) -> StreamingQuery:
    updates = user_view_counts(stream, url_details, replay_horizon=replay_horizon)
    return start_changelog(updates, changes, checkpoint, available_now, interval)


def current_user_counts(changes: DataFrame) -> DataFrame:
    """``(uid, action_count, last_ts)``: the newest value per user from the change log."""
    return latest_per_key(changes, ["uid"]).select("uid", "action_count", "last_ts")
