"""Validation jobs: quarantine rows later jobs cannot use, with the first failing reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUALIFIERS = ("ac", "dt", "m")
# A decimal number as written in a stored mixture.
DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"


def mixture_pattern(k: int = 12) -> str:
    """Exactly ``k`` pairs ``i:p`` with ``i`` = 0..k-1 in order."""
    return r"\A" + ",".join(f"{i}:{DECIMAL}" for i in range(k)) + r"\z"


def browse_log_checks(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(passed, quarantined)``: junk action type, lost url, blank user id, first failure wins."""
    reason = (
        F.when(~F.col("action_type").isin(1, 2, 3, 4) | F.col("action_type").isNull(), F.lit("junk_type"))
        .when(F.col("url").isNull() | (F.col("url") == ""), F.lit("no_url"))
        .when(F.col("uid").rlike(r"(?U)^\s*$"), F.lit("blank_uid"))
    )
    tagged = deliveries.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def profile_cell_checks(cells: DataFrame, k: int = 12) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)`` profile cells; see the reasons in order below."""
    q = F.col("qualifier")
    v = F.col("value")
    reason = (
        F.when(~q.isin(*QUALIFIERS) & F.lower(q).isin(*QUALIFIERS), F.lit("qualifier_case"))
        .when(~q.isin(*QUALIFIERS), F.lit("unknown_qualifier"))
        .when(v.isNull(), F.lit("null_value"))
        .when((q == "ac") & ~v.rlike(r"\A[0-9]+\z"), F.lit("bad_ac"))
        .when((q == "dt") & ~v.rlike(mixture_pattern(k)), F.lit("bad_dt"))
        .when((q == "m") & ~v.rlike(r"\A[0-9]+\z"), F.lit("bad_m"))
    )
    tagged = cells.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())
