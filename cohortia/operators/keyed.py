"""Scans, lookups and updates on keyed tables, including the versioned cell store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def key_prefix_scan(df: DataFrame, key: str, prefix: bytes | str) -> DataFrame:
    """Rows whose key starts with ``prefix`` (raw bytes for binary keys); an empty prefix keeps all."""
    if len(prefix) == 0:
        return df
    if isinstance(prefix, (bytes, bytearray)):
        # As a range, so that the scan can skip row groups; after a run of 0xFF bytes there is no next prefix.
        head = bytes(prefix).rstrip(b"\xff")
        after = head[:-1] + bytes([head[-1] + 1]) if head else None
        return key_range_scan(df, key, bytes(prefix), after)
    return df.filter(F.col(key).startswith(prefix))


def key_range_scan(df: DataFrame, key: str, start: bytes | str | None, stop: bytes | str | None) -> DataFrame:
    """Half-open range ``start <= key < stop`` in unsigned byte order; an empty bound is open."""
    cond = F.lit(True)

    def lit(v):
        return F.lit(bytearray(v)) if isinstance(v, (bytes, bytearray)) else F.lit(v)

    if start:
        cond = cond & (F.col(key) >= lit(start))
    if stop:
        cond = cond & (F.col(key) < lit(stop))
    return df.filter(cond)


def column_value_filter(df: DataFrame, col: str, value, keep_missing: bool = True) -> DataFrame:
    """Rows whose column equals ``value`` exactly; rows without a value pass too unless told otherwise."""
    cond = F.col(col) == F.lit(value)
    if keep_missing:
        cond = cond | F.col(col).isNull()
    return df.filter(cond)


def key_lookup(df: DataFrame, key: str, keys: DataFrame, keys_col: str | None = None) -> DataFrame:
    """Rows of the requested keys; a key asked twice still gives each row once, a miss gives nothing.

    The key table is reduced to distinct keys first (partially, in every task), so a key asked
    for by a third of a large table, such as a crawler's uid in the log, is one row by the time it
    reaches the shuffle.
    """
    wanted = keys.select(F.col(keys_col or key).alias(key)).distinct()
    return df.join(wanted, key, "left_semi")


def delete_by_key(df: DataFrame, key: str, keys: DataFrame, keys_col: str | None = None) -> DataFrame:
    """All rows except those of the given keys (reduced to distinct keys before the shuffle)."""
    doomed = keys.select(F.col(keys_col or key).alias(key)).distinct()
    return df.join(doomed, key, "left_anti")


def keep_keys(df: DataFrame, key: str, keys: DataFrame, keys_col: str | None = None) -> DataFrame:
    """Rows whose key appears in ``keys``; the complement of :func:`delete_by_key` for the others."""
    return key_lookup(df, key, keys, keys_col)


def column_upsert(base: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Insert new keys and overwrite, for existing keys, only the columns ``updates`` supplies.

    A supplied value replaces the stored one even when it is a zero; columns the update does not
    carry keep their stored values (null for inserted keys).
    """
    supplied = [c for c in updates.columns if c != key]
    marked = updates.withColumn("_upd", F.lit(True))
    joined = base.alias("b").join(marked.alias("u"), key, "full_outer")
    cols = []
    for c in base.columns:
        if c == key:
            cols.append(F.col(key))
        elif c in supplied:
            cols.append(F.when(F.col("u._upd"), F.col(f"u.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
        else:
            cols.append(F.col(f"b.{c}").alias(c))
    for c in supplied:
        if c not in base.columns:
            cols.append(F.col(f"u.{c}").alias(c))
    return joined.select(*cols)


def retain_versions(cells: DataFrame, n: int = 3, key_cols=("row_key", "qualifier"), version: str = "version") -> DataFrame:
    """The newest ``n`` versions of each cell; ``n = 1`` is the current view."""
    w = Window.partitionBy(*key_cols).orderBy(F.desc(version))
    return cells.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def newest_cells(cells: DataFrame, key_cols=("row_key", "qualifier"), version: str = "version") -> DataFrame:
    """The newest version of each cell as one aggregate (no sort of whole cell histories)."""
    others = [c for c in cells.columns if c not in key_cols]
    return cells.groupBy(*key_cols).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("_n")
    ).select(*key_cols, *[F.col(f"_n.{c}").alias(c) for c in others])


def cells_to_rows(cells: DataFrame, qualifiers: list[str], key: str = "row_key") -> DataFrame:
    """One wide row per key: the newest value of each listed qualifier (compared exactly), null when absent.

    Every key with any cell gets a row, even when none of its qualifiers is listed.
    """
    current = newest_cells(cells.filter(F.col("qualifier").isin(qualifiers)), (key, "qualifier"))
    wide = current.groupBy(key).pivot("qualifier", qualifiers).agg(F.first("value"))
    keys = cells.select(key).distinct()
    return keys.join(wide, key, "left").select(key, *[F.col(q) for q in qualifiers])


def cells_to_map(cells: DataFrame, key: str = "row_key") -> DataFrame:
    """One ``qualifier -> value`` map of the newest values per key."""
    current = newest_cells(cells, (key, "qualifier"))
    return current.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells"))


def compare_keys(log: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """One row per key of either side, with ``reason`` null where the two agree.

    ``log`` has ``log_url`` and ``ingest_ts`` beside the key, possibly several rows per key: the latest arrival is
    right, and each of several that tie.  ``stored`` has one row per key, with ``store_url`` and ``stored`` = true.
    """
    newest = F.max(F.struct("ingest_ts", F.col("log_url").eqNullSafe(F.col("store_url")).alias("same")))
    return log.join(stored, key, "full_outer").groupBy(*key).agg(
        newest.alias("_newest"), F.max("ingest_ts").isNull().alias("_unlogged"), F.max("stored").isNull().alias("_unstored"),
    ).select(*key, F.when(F.col("_unlogged"), "missing_in_log").when(F.col("_unstored"), "missing_in_store")
             .when(~F.col("_newest.same"), "url_differs").alias("reason"))
