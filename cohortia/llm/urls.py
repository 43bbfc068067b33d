"""URL filter: listed rules first, then association rules mined from labelled URLs.

Everything here is DataFrame and SQL work inside Spark.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.session import checkpoint
from cohortia.tables import read_table

#: (verdict, host, path): holds for the host and its subdomains where the path starts so; the longest wins.
LISTED = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
_BAD = "=bad"


@dataclass(frozen=True)
class Mining:
    """A combination of tokens blocks if it is on a share ``support`` of the labelled URLs and at least ``least_hits``
    of them, all bad, and at least a share ``confidence`` of all that have it is bad."""

    support: float = 0.002
    least_hits: int = 8
    confidence: float = 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or where ``://`` is missing."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: host labels, words of the path, and runs of digits by their length only."""
    labels = F.transform(F.filter(F.split(host, r"\."), lambda x: x != ""), lambda x: F.concat(F.lit("host:"), x))
    words = F.filter(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda x: x != "")
    shapes = F.transform(words, lambda x: F.when(x.rlike(r"\A[0-9]+\z"), F.concat(F.lit("digits:"), F.length(x).cast("string")))
                         .otherwise(F.concat(F.lit("path:"), x)))
    return F.array_distinct(F.concat(labels, shapes))


def listed_rule(host: Column, path: Column, rules=LISTED) -> Column:
    """The longest listed rule that fits, as ``struct(rule, verdict)``, or null."""
    found = F.lit(None)
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def mine_rules(labelled: DataFrame, mining: Mining = Mining()) -> DataFrame:
    """``(tokens, confidence)``: token combinations that mark bad URLs, from ``labelled(url, bad)``.

    Rules that a shorter one makes superfluous are left out.  An empty or all-good table yields no rule.

    Tokens that are a rule by themselves need no combinations, and tokens on exactly the same URLs count as one
    item until the end.  So a long URL that is stored many times doesn't bring all subsets of its words.
    """
    baskets = checkpoint(
        labelled.where("bad IS NOT NULL")
        .select(url_tokens(*host_and_path(F.col("url"))).alias("tokens"), "bad").where("size(tokens) > 0")
        .select(F.monotonically_increasing_id().alias("id"), "tokens", "bad"))
    least = max(mining.least_hits, math.ceil(mining.support * baskets.count()))
    places = baskets.select("id", "bad", F.explode("tokens").alias("token"))
    # Two hashes of the ids, combined in any order, tell which tokens are on the same URLs.
    tokens = places.groupBy("token").agg(
        F.count(F.lit(1)).alias("uses"), F.count_if("bad").alias("hits"), F.bit_xor(F.xxhash64("id")).alias("one"),
        F.bit_xor(F.xxhash64("id", F.lit("other"))).alias("other")).where(F.col("hits") >= least)
    items = checkpoint(
        tokens.groupBy("uses", "hits", "one", "other").agg(F.array_sort(F.collect_list("token")).alias("members"))
        .select(F.col("members")[0].alias("token"), "members", (F.col("hits") / F.col("uses")).alias("confidence")))
    sure = F.col("confidence") >= mining.confidence
    single = items.where(sure).select(F.explode("members").alias("token"), "confidence").select(F.array("token").alias("tokens"), "confidence")
    unsure = items.where(~sure).select("token", "members")
    reduced = checkpoint(places.join(unsure, "token").groupBy("id", "bad").agg(F.collect_list("token").alias("tokens")))
    # A rule's support counts bad URLs only, so combinations are mined from these alone and then counted in all.
    bad = reduced.where("bad")
    n_bad = bad.count()
    if n_bad < least:
        return single
    sets = (FPGrowth(itemsCol="tokens", minSupport=(least - 0.5) / n_bad).fit(bad).freqItemsets.where("size(items) > 1")
            .select(F.array_sort("items").alias("tokens"), F.col("freq").alias("hits")))
    rules = checkpoint(sets.withColumn("key", F.xxhash64("tokens")))
    counted = _match(reduced, rules).groupBy("key").agg(F.count(F.lit(1)).alias("uses"))
    good = checkpoint(rules.join(counted, "key").withColumn("confidence", F.col("hits") / F.col("uses"))
                      .where(sure).select("key", "tokens", "confidence"))
    longer = (_match(good.select(F.col("key").alias("id"), "tokens"), good.select("key", "tokens"))
              .where("id <> key").select(F.col("id").alias("key")).distinct())
    shortest = good.join(longer, "key", "left_anti")
    choices = (shortest.select("key", "confidence", F.explode("tokens").alias("token")).join(unsure, "token")
               .groupBy("key", "confidence").agg(F.collect_list("members").alias("members")))
    spelt_out = F.aggregate("members", F.array(F.array().cast("array<string>")), lambda found, members: F.flatten(
        F.transform(found, lambda start: F.transform(members, lambda token: F.array_append(start, token)))))
    return single.unionByName(choices.select(F.explode(spelt_out).alias("tokens"), "confidence")
                              .select(F.array_sort("tokens").alias("tokens"), "confidence"))


def _match(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(id, key)`` wherever all tokens of a rule are among the tokens of a URL.

    Rules stand in an inverted index under their least frequent token, so common tokens bring few candidates.
    """
    uses = rules.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    index = (rules.select("key", "tokens", F.explode("tokens").alias("token")).join(uses, "token")
             .groupBy("key").agg(F.min(F.struct("n", "token")).alias("rare"), F.first("tokens").alias("needs"))
             .select("key", "needs", F.col("rare.token").alias("token")))
    return (urls.select("id", "tokens", F.explode("tokens").alias("token")).join(index, "token")
            .where(F.size(F.array_except("needs", "tokens")) == 0).select("id", "key"))


def judge_urls(pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=LISTED,
               mining: Mining = Mining()) -> DataFrame:
    """``(id, host, path, rule, verdict)`` per page.

    ``verdict`` is that of the longest listed rule, named in ``rule``; where none fits, ``rule`` is null and a
    page is blocked if a mined token combination matches.  A null URL has an empty host and path and
    is allowed.  Rows that repeat an id are judged each by its own URL.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("page"), host.alias("host"), path.alias("path"))
    open_urls = (parsed.where(listed_rule(F.col("host"), F.col("path"), rules).isNull()).select("host", "path").distinct()
                 .select(F.struct("host", "path").alias("id"), url_tokens(F.col("host"), F.col("path")).alias("tokens")))
    mined = mine_rules(labelled, mining).withColumn("key", F.xxhash64("tokens"))
    hits = _match(open_urls, mined).select("id.host", "id.path", F.lit("block").alias("mined")).distinct()
    listed = listed_rule(F.col("host"), F.col("path"), rules)
    return (parsed.join(hits, ["host", "path"], "left").withColumn("listed", listed)
            .select(F.col("page").alias(id_col), "host", "path", F.col("listed.rule").alias("rule"),
                    F.coalesce("listed.verdict", "mined", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all pages; labels come from the documents that page URLs name by number in their path.

    A URL counts as bad if its document is labelled as of low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.regexp_extract(host_and_path(F.col("url"))[1], r"/([0-9]{1,18})(?:\.html|/)?\z", 1)
    labelled = pages.select("url", number.try_cast("bigint").alias("doc_id")).join(labels, "doc_id").select("url", "bad")
    return judge_urls(pages, labelled)
