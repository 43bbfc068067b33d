"""Dense, ordered integer ids without a global window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortia.session import checkpoint

_ROW_BITS = 33


def ordered_ids(df: DataFrame, order: list[str | Column], id_col: str, start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` from ``start`` in the given (total) order.

    The rows are range-partitioned (into ``partitions`` ranges, or as many as adaptive execution
    chooses, since coalescing keeps neighbouring ranges together) and sorted, then checkpointed so
    the sampled boundaries stay fixed; a row's id is its position inside its partition plus the row count of all earlier
    partitions.  Only one small row per partition is combined on one task, so nothing is ranked
    by a single global window.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(max(1, partitions), *cols) if partitions else df.repartitionByRange(*cols)
    ordered = checkpoint(ranged.sortWithinPartitions(*cols))
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_pid", F.shiftright(F.col("_mid"), _ROW_BITS))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    pos = F.col("_mid") - F.shiftleft(F.col("_pid"), _ROW_BITS)
    # One offset row per partition of the checkpointed range split: bounded by the partition count.
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (F.col("_off") + pos + F.lit(start)).cast("int"))
        .drop("_mid", "_pid", "_off")
    )


def dense_ids(df: DataFrame, order_col: str, id_col: str, partitions: int | None = None) -> DataFrame:
    """Ids 0..n-1 in ascending ``order_col`` (unique values)."""
    return ordered_ids(df, [order_col], id_col, 0, partitions)
