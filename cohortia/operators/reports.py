"""Activity, backlog and audience reports, including the approximate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortia.functions.ids import ordered_ids

# Size of the distinct-user sketch: it keeps up to 2^14 hashes as they are, so smaller sets are
# counted exactly, and larger ones with about 0.8% standard error.
SKETCH_LG_K = 14


def overwritten_actions(deliveries: DataFrame) -> DataFrame:
    """Per user: deliveries lost to a same (type, ms, user) key, and the number of such keys."""
    groups = deliveries.groupBy("action_type", "ts", "uid").agg(F.count(F.lit(1)).alias("g")).filter(F.col("g") > 1)
    return groups.groupBy("uid").agg(
        F.sum(F.col("g") - 1).cast("long").alias("lost"), F.count(F.lit(1)).cast("long").alias("groups"))


def crawl_backlog(enriched: DataFrame, url_details: DataFrame) -> DataFrame:
    """Viewed urls with no processed keywords: views, users, pending crawl flag and rank by views.

    ``enriched`` has one row per delivery, so views are a plain count; users are counted from
    (url, user) pairs aggregated first, so a hot url is pre-aggregated in every task before the
    shuffle and only one distinct aggregate is planned.
    """
    misses = enriched.filter(~F.col("matched") & F.col("url").isNotNull())
    agg = misses.groupBy("url", "uid").agg(F.count(F.lit(1)).alias("_v")).groupBy("url").agg(
        F.sum("_v").cast("long").alias("views"),
        F.count(F.lit(1)).cast("long").alias("users"),
    )
    pending = url_details.filter(F.col("status") == "F").select("url").distinct().withColumn("pending", F.lit(True))
    flagged = agg.join(pending, "url", "left").withColumn("pending", F.coalesce("pending", F.lit(False)))
    return ordered_ids(flagged, [F.desc("views"), F.asc("url")], "rank", start=1).select(
        "url", "views", "users", "pending", "rank")


def late_arrival_report(deliveries: DataFrame, period_start: Column) -> DataFrame:
    """Per arrival day: deliveries, late (over an hour), before the period, largest delay in seconds."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("ingest_ts"))
    return deliveries.groupBy(F.to_date("ingest_ts").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.count_if(delay_us > F.lit(3_600_000_000)).cast("long").alias("late"),
        F.count_if(F.col("ts") < period_start).cast("long").alias("before_period"),
        F.max(F.timestamp_diff("SECOND", F.col("ts"), F.col("ingest_ts"))).cast("long").alias("max_delay_s"),
    )


def approx_distinct_users_per_url(actions: DataFrame) -> DataFrame:
    """Distinct users per url from theta sketches merged across partitions (no pair shuffle).

    The sketch skips empty strings, so every uid is prefixed with one fixed character: the empty
    uid is a user too, and distinct uids stay distinct.
    """
    member = F.concat(F.lit("u"), F.col("uid"))
    return (
        actions.filter(F.col("url").isNotNull())
        .groupBy("url").agg(F.theta_sketch_agg(member, SKETCH_LG_K).alias("_s"))
        .select("url", F.theta_sketch_estimate("_s").cast("double").alias("users_estimate"))
    )


def approx_quantiles(df: DataFrame, col: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """``(q, value)`` rows from one approximate-percentile aggregate (rank error about 1/accuracy)."""
    est = df.agg(F.percentile_approx(col, qs, accuracy).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"))


def top_terms_approx(terms: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent terms with their counts.

    Counting is a partially aggregated group-by (one row per distinct term and partition), and the
    top-n is taken by a distributed take-ordered, so the estimate is in fact exact.
    """
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("term")).limit(n).select(
        "term", F.col("n").cast("double").alias("count_estimate"))
