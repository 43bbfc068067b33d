"""Session settings, checkpoint folder and output workspace.

Jobs never pick machine-local folders on a cluster: lineage is cut with
``checkpoint()`` into the folder the cluster names in ``spark.checkpoint.dir``,
and written tables go under ``spark.cohortia.output.dir``, or beside the checkpoints.  Only a local-mode
session without those settings gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.cohortia.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "cohortia", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed join partitions (a hot
    url or a heavy user); ``shuffle_partitions`` is the starting count, sized for the cluster so
    that a partition of the largest shuffle fits in executor memory.  Streaming state lives in
    RocksDB, so the exact de-duplication state can outgrow the heap; the provider is recorded in
    each stream's checkpoint, so a resumed stream keeps the one it started with.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "128m")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return re.match(r"local(\[|\Z)", spark.sparkContext.master) is not None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a shared folder before running cohortia jobs")
    folder = tempfile.mkdtemp(prefix="cohortia-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`checkpoint`, as compressed Parquet: much smaller for large tables of repeating texts."""
    path = f"{run_folder(df.sparkSession, 'stored')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables jobs write: the configured one, or one beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark)}/tables"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; earlier runs are never touched."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
