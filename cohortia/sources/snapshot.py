"""Versioned model snapshots: each save writes a new version folder and never touches older ones.

A version folder ``v000001-<tag>`` holds one Parquet table per model part and a ``_manifest``
written last.  The manifest carries the version number; loading reads every manifest under the
root and picks the highest number, so it never depends on the order a file system lists folders
in, and a half-written version (no manifest yet) is never read.  The random tag keeps a retried
or concurrent save from ever writing into another save's folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _manifests(spark: SparkSession, root: str) -> list[tuple[int, str, dict]]:
    """``(version, folder, manifest)`` of every committed version under ``root``, oldest first."""
    try:
        rows = (
            spark.read.text(f"{root.rstrip('/')}/v*/_manifest")
            .select("value", F.col("_metadata.file_path").alias("path"))
            .collect()
        )
    except AnalysisException:
        return []
    out = []
    for row in rows:
        manifest = json.loads(row["value"])
        folder = row["path"].rsplit("/_manifest/", 1)[0]
        out.append((int(manifest["version"]), folder, manifest))
    return sorted(out, key=lambda m: (m[0], m[1]))


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    return [v for v, _, _ in _manifests(spark, root)]


def write_snapshot_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame], version: int | None = None) -> str:
    """Write ``tables`` into a new folder for a version under ``root``, not yet committed.

    Without ``version`` the next number after the newest committed one is used; a writer that
    numbers its own versions (one per training pass) passes it and skips the lookup.
    """
    if version is None:
        versions = list_versions(spark, root)
        version = (versions[-1] + 1) if versions else 1
    folder = f"{root.rstrip('/')}/v{version:06d}-{uuid.uuid4().hex[:8]}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return folder


def commit_snapshot(spark: SparkSession, folder: str, tables: list[str], meta: dict | None = None) -> str:
    """Write the manifest that makes a version folder visible to loaders."""
    version = int(folder.rstrip("/").rsplit("/", 1)[-1][1:].split("-", 1)[0])
    manifest = {"version": version, "tables": sorted(tables), "meta": meta or {}}
    spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1).write.text(f"{folder}/_manifest")
    return folder


def save_snapshot(spark: SparkSession, root: str, tables: dict[str, DataFrame], meta: dict | None = None) -> str:
    """Write ``tables`` as a new committed version under ``root``; returns the version folder."""
    folder = write_snapshot_tables(spark, root, tables)
    return commit_snapshot(spark, folder, list(tables), meta)


def read_manifest(spark: SparkSession, folder: str) -> dict:
    return json.loads(spark.read.text(f"{folder}/_manifest").first()[0])


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder, or None."""
    found = _manifests(spark, root)
    return found[-1][1] if found else None


def load_snapshot(spark: SparkSession, root: str, version: int | None = None) -> tuple[dict[str, DataFrame], dict]:
    """The tables and manifest of one version (the newest by default)."""
    found = [m for m in _manifests(spark, root) if version is None or m[0] == version]
    if not found:
        raise FileNotFoundError(f"no committed snapshot under {root}" + (f" with version {version}" if version else ""))
    _, folder, manifest = found[-1]
    return {name: spark.read.parquet(f"{folder}/{name}") for name in manifest["tables"]}, manifest
