"""User features: the windowed action scan, the page-keyword join and the per-user aggregate."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortia.functions.formats import ntz
from cohortia.functions.hashing import bkdr_hash
from cohortia.functions.text import keyword_field_count


def dedup_deliveries(actions: DataFrame, key: str = "log_id") -> DataFrame:
    """One row per delivery id.

    Replayed deliveries are whole-row copies, so removing duplicate rows of the selected columns
    (which must include ``key``) is the same as keeping one row per id, and it runs as a hash
    aggregate that already drops copies before the shuffle, instead of a sort-based ``first``.
    """
    if key not in actions.columns:
        raise ValueError(f"{key} must be among the selected columns")
    return actions.distinct()


def action_window_scan(actions: DataFrame, action_type: int, as_of: datetime, span_minutes: int) -> DataFrame:
    """Actions of one type with ``as_of - span <= ts < as_of``.

    Both bounds are literals on ``ts``, so they reach the Parquet scan as pushed filters and,
    on a date-partitioned log, prune whole partitions.
    """
    start = as_of - timedelta(minutes=span_minutes)
    return actions.filter(
        (F.col("action_type") == F.lit(action_type))
        & (F.col("ts") >= ntz(start))
        & (F.col("ts") < ntz(as_of))
    )


def processed_pages(url_details: DataFrame) -> DataFrame:
    """The keyword rows of pages whose keywords were extracted (status ``T``); one per url."""
    return url_details.filter(F.col("status") == "T").select("url", "lang", "keywords")


def url_keyword_join(actions: DataFrame, url_details: DataFrame) -> DataFrame:
    """Each action with the language and keywords of its processed page; a miss gets nulls.

    Left join on the exact url text, so every action survives and repeat visits repeat.  Adaptive
    execution picks a broadcast join when the page table is small and splits hot urls otherwise.
    """
    pages = processed_pages(url_details).withColumn("matched", F.lit(True))
    return (
        actions.join(pages, "url", "left")
        .withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))
    )


def qualifying_actions(joined: DataFrame, lang_prefix: str = "en", min_keywords: int = 1) -> DataFrame:
    """Adds ``keyword_count`` and ``qualifies``: matched, case-sensitive language prefix, enough keywords."""
    count = keyword_field_count(F.col("keywords"))
    return (
        joined.withColumn("keyword_count", count)
        .withColumn(
            "qualifies",
            F.col("matched")
            & F.coalesce(F.col("lang").startswith(lang_prefix), F.lit(False))
            & (F.col("keyword_count") >= F.lit(min_keywords)),
        )
    )


def enriched_actions(actions: DataFrame, url_details: DataFrame, action_type: int, as_of: datetime,
                     span_minutes: int, lang_prefix: str = "en", min_keywords: int = 1) -> DataFrame:
    """Windowed, de-duplicated actions with page language, keywords and the qualification flag."""
    window = dedup_deliveries(action_window_scan(actions, action_type, as_of, span_minutes))
    joined = qualifying_actions(url_keyword_join(window, url_details), lang_prefix, min_keywords)
    return joined.select("log_id", "uid", "url", "ts", "matched", "lang", "keywords",
                         "keyword_count", "qualifies")


def user_keyword_documents(enriched: DataFrame, keys: tuple[str, ...] = ("uid",)) -> DataFrame:
    """One row per user, or per other ``keys``: qualifying-action count (zero allowed) and the keyword document.

    The document joins the keywords (trailing spaces removed) of qualifying actions ordered by
    ``ts``, ``url``, ``log_id`` with single spaces; a user without any gets ``''``.

    The text is built in two steps so that a heavy user's actions are not sorted in one task:
    first one ordered piece per (user, hour of ``ts``), spread over the cluster by that pair, then
    the user's pieces (at most one per hour of the window) in hour order.  Counts are summed the
    same way.
    """
    entry = F.when(F.col("qualifies"), F.struct(
        F.col("ts").alias("ts"), F.col("url").alias("url"), F.col("log_id").alias("log_id"),
        F.rtrim(F.col("keywords")).alias("kw")))
    pieces = (
        enriched.withColumn("_hour", F.date_trunc("hour", F.col("ts")))
        .groupBy(*keys, "_hour")
        .agg(
            F.count_if(F.col("qualifies")).cast("long").alias("_n"),
            F.array_sort(F.collect_list(entry)).alias("_parts"),
        )
        .select(*keys, "_hour", "_n",
                F.when(F.size("_parts") > 0, F.array_join(F.transform("_parts", lambda p: p["kw"]), " "))
                .alias("_piece"))
    )
    piece = F.when(F.col("_piece").isNotNull(), F.struct(F.col("_hour").alias("h"), F.col("_piece").alias("t")))
    return (
        pieces.groupBy(*keys)
        .agg(
            F.sum("_n").cast("long").alias("action_count"),
            F.array_sort(F.collect_list(piece)).alias("_pieces"),
        )
        .select(*keys, "action_count", F.array_join(F.transform("_pieces", lambda p: p["t"]), " ").alias("text"))
    )


def user_url_visits(enriched: DataFrame, keys: tuple[str, ...] = ("uid",)) -> DataFrame:
    """Qualifying visits per user, or per other ``keys``, and url: the compact form of a document for unigram counting.

    A user document is the concatenation of its pages' keywords, so its unigram counts equal the
    visit-weighted sum of the pages' counts; this never builds a heavy user's text in one task.
    """
    return (
        enriched.filter(F.col("qualifies"))
        .groupBy(*keys, "url")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def feature_counters(enriched_rows: DataFrame, window_rows: DataFrame) -> DataFrame:
    """One row of run counters: windowed actions, url misses, qualifying actions, users, replays.

    ``enriched_rows`` has one row per delivery of the window (see :func:`enriched_actions`);
    ``window_rows`` are the stored rows of the window, replays included, whose count only enters
    the replay counter.  Counters are first summed per user (partially aggregated before the
    shuffle, so a heavy user costs one row per task) and then over users, which gives both
    distinct-user counts without expanding the rows once per distinct aggregate.
    """
    per_user = enriched_rows.groupBy("uid").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(~F.col("matched")).alias("_misses"),
        F.count_if(F.col("qualifies")).alias("_qualifying"),
    )
    stored = window_rows.agg(F.count(F.lit(1))).scalar()
    totals = per_user.agg(
        F.sum("_rows").alias("window_actions"),
        F.sum("_misses").alias("url_misses"),
        F.sum("_qualifying").alias("qualifying"),
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("_qualifying") > 0).alias("users_with_text"),
    ).withColumn("replays_dropped", stored - F.coalesce(F.col("window_actions"), F.lit(0)))
    return totals.select(*[F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")).alias(c) for c in (
        "window_actions", "url_misses", "qualifying", "users", "users_with_text", "replays_dropped")])


def uid_hash_mapping(actions: DataFrame, uid_col: str = "uid") -> DataFrame:
    """Every distinct user id with its 31-bit hash and the number of ids sharing that hash."""
    ids = actions.select(F.col(uid_col).alias("uid")).distinct().withColumn("hash", bkdr_hash(F.col("uid")))
    counts = ids.groupBy("hash").agg(F.count(F.lit(1)).alias("collisions"))
    return ids.join(counts, "hash").select("uid", "hash", F.col("collisions").cast("long"))
