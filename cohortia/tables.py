"""Loading the input tables of a data folder, and the run's fixed settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RunConfig:
    """Defaults of one segment run."""

    as_of: datetime = datetime(2025, 11, 29)
    span_minutes: int = 17_280
    action_type: int = 1
    lang_prefix: str = "en"
    min_keywords: int = 1
    min_support_users: int = 3
    min_support_pages: int = 2
    topics: int = 12
    passes: int = 10
    doc_iters: int = 10
    alpha: float = 1e-4
    eta: float = 1e-4
    seed: int = 1234
    test_fraction: float = 0.1
    topic_mass_pct: float = 80.0
    version_limit: int = 3

    @property
    def as_of_millis(self) -> int:
        return int((self.as_of - datetime(1970, 1, 1)).total_seconds() * 1000)


DEFAULTS = RunConfig()
