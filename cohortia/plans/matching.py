"""Matching jobs: catalogue and model lines, taxonomy similarity, topic-segment scores and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.operators import matching as mt
from cohortia.operators import taxonomy as tx
from cohortia.plans.common import write_table
from cohortia.session import checkpoint, run_folder
from cohortia.sources import catalog
from cohortia.sources.snapshot import load_snapshot, save_snapshot
from cohortia.tables import DEFAULTS, read_table


# Kept terms per topic: heaviest first (ties by term bytes), while the mass before them is below 0.8.
TOP_TERMS_BY_MASS_SQL = """
WITH p AS (SELECT topic_id, term, weight, weight / sum(weight) OVER (PARTITION BY topic_id) AS prob FROM prior_topics),
r AS (SELECT topic_id, term, prob,
             row_number() OVER (PARTITION BY topic_id ORDER BY prob DESC, encode(term)) AS rank,
             sum(prob) OVER (PARTITION BY topic_id ORDER BY prob DESC, encode(term)
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM p WHERE weight != 0)
SELECT topic_id, term, prob, CAST(rank AS INTEGER) AS rank FROM r WHERE before IS NULL OR round(before, 12) < 0.8
"""

# Every node with every ancestor at its shortest distance; paths longer than the node count are
# never shortest, so the recursion stops there even on cycles.
TAXONOMY_ANCESTORS_SQL = """
WITH RECURSIVE nodes AS (
    SELECT synset_id AS node FROM word_senses UNION SELECT synset_id FROM synset_parents
    UNION SELECT parent_id FROM synset_parents),
edges AS (SELECT DISTINCT synset_id AS child, parent_id AS parent FROM synset_parents),
walk(synset_id, ancestor_id, distance) AS (
    SELECT node, node, 0 FROM nodes
    UNION
    SELECT w.synset_id, e.parent, w.distance + 1 FROM walk w JOIN edges e ON w.ancestor_id = e.child
    WHERE w.distance < (SELECT count(*) FROM nodes)),
best AS (SELECT synset_id, ancestor_id, min(distance) AS distance FROM walk GROUP BY ALL),
roots AS (SELECT node FROM nodes WHERE node NOT IN (SELECT child FROM edges)),
depth AS (SELECT synset_id AS ancestor_id, min(distance) + 1 AS ancestor_depth FROM best
          WHERE ancestor_id IN (SELECT node FROM roots) GROUP BY synset_id)
SELECT synset_id, ancestor_id, CAST(distance AS INTEGER) AS distance, CAST(ancestor_depth AS INTEGER) AS ancestor_depth
FROM best LEFT JOIN depth USING (ancestor_id)
"""

# Catalogue lines: field names quoted, then read as JSON; the lowest line of an id wins.
SEGMENT_CATALOG_LOAD_SQL = """
WITH l AS (SELECT line_no, line,
                  regexp_replace(line, '([{,]\\s*)([A-Za-z_][A-Za-z0-9_]*)\\s*:', '\\1"\\2":', 'g') AS j
           FROM segment_feed WHERE trim(line) != ''),
v AS (SELECT line_no, j FROM l WHERE json_valid(j) AND json_type(j) = 'OBJECT'),
f AS (SELECT line_no,
             CASE WHEN json_type(j, '$.classId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.classId') AS BIGINT)
                  WHEN json_type(j, '$.classId') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.classId'), '-?[0-9]+')
                  THEN CAST(json_extract_string(j, '$.classId') AS BIGINT) END AS segment_id,
             json_extract_string(j, '$.className') AS name,
             CASE WHEN json_type(j, '$.keyWords') = 'ARRAY' THEN CAST(json_extract(j, '$.keyWords') AS VARCHAR[]) END AS kws
      FROM v),
ok AS (SELECT * FROM f WHERE segment_id IS NOT NULL AND len(kws) > 0),
first AS (SELECT segment_id, arg_min(struct_pack(name := name, kws := kws), line_no) AS s FROM ok GROUP BY segment_id)
SELECT segment_id, s.name AS name,
       flatten(list_transform(s.kws, lambda k: string_split(coalesce(k, ''), ','))) AS keywords
FROM first
"""

SEGMENT_KEYWORD_COVERAGE_SQL = f"""
WITH seg AS ({SEGMENT_CATALOG_LOAD_SQL}),
k AS (SELECT segment_id, unnest(keywords) AS keyword FROM seg),
known AS (SELECT DISTINCT word FROM word_senses),
c AS (SELECT segment_id, count(*) AS n, count(*) FILTER (WHERE keyword IN (SELECT word FROM known)) AS known,
             list(DISTINCT keyword ORDER BY encode(keyword)) FILTER (WHERE keyword NOT IN (SELECT word FROM known)) AS unknown
      FROM k GROUP BY segment_id)
SELECT segment_id, CAST(n AS INTEGER) AS keywords, CAST(known AS INTEGER) AS known, known / n AS coverage,
       coalesce(unknown, []::VARCHAR[]) AS unknown_keywords
FROM c
"""

WORD_SIMILARITY_SQL = f"""
WITH anc AS ({TAXONOMY_ANCESTORS_SQL}),
top AS ({TOP_TERMS_BY_MASS_SQL}),
seg AS ({SEGMENT_CATALOG_LOAD_SQL}),
pairs AS (SELECT t.term AS word, k.keyword FROM (SELECT DISTINCT term FROM top) t,
                 (SELECT DISTINCT unnest(keywords) AS keyword FROM seg) k),
ws AS (SELECT DISTINCT word, pos, synset_id FROM word_senses),
a AS (SELECT * FROM anc WHERE ancestor_depth IS NOT NULL),
l AS (SELECT p.word, p.keyword, s.pos, a.ancestor_id, a.distance AS d1, a.ancestor_depth
      FROM pairs p JOIN ws s ON s.word = p.word JOIN a ON a.synset_id = s.synset_id),
r AS (SELECT p.word, p.keyword, s.pos, a.ancestor_id, a.distance AS d2
      FROM pairs p JOIN ws s ON s.word = p.keyword JOIN a ON a.synset_id = s.synset_id),
sc AS (SELECT word, keyword, max(2.0 * ancestor_depth / (d1 + d2 + 2.0 * ancestor_depth)) AS s
       FROM l JOIN r USING (word, keyword, pos, ancestor_id) GROUP BY word, keyword)
SELECT p.word, p.keyword, CASE WHEN p.word = p.keyword THEN 1.0 ELSE least(1.0, coalesce(sc.s, 0.0)) END AS sim
FROM pairs p LEFT JOIN sc USING (word, keyword)
"""

MATCH_TOPICS_TO_SEGMENTS_SQL = f"""
WITH top AS ({TOP_TERMS_BY_MASS_SQL}),
seg AS ({SEGMENT_CATALOG_LOAD_SQL}),
sim AS ({WORD_SIMILARITY_SQL}),
kw AS (SELECT segment_id, unnest(keywords) AS keyword FROM seg),
tot AS (SELECT t.topic_id, k.segment_id, sum(least(1.0, s.sim) * t.prob) AS total
        FROM top t JOIN sim s ON s.word = t.term JOIN kw k ON k.keyword = s.keyword GROUP BY ALL),
grid AS (SELECT t.topic_id, s.segment_id, len(s.keywords) AS n
         FROM (SELECT DISTINCT topic_id FROM prior_topics) t, seg s),
sc AS (SELECT g.topic_id, g.segment_id, coalesce(tot.total, 0.0) / g.n / 0.8 AS score
       FROM grid g LEFT JOIN tot USING (topic_id, segment_id))
SELECT CAST(topic_id AS INTEGER) AS topic_id, CAST(segment_id AS BIGINT) AS segment_id, score,
       CAST(row_number() OVER (PARTITION BY topic_id ORDER BY round(score, 12) DESC, segment_id) AS INTEGER) AS topic_rank,
       CAST(row_number() OVER (PARTITION BY segment_id ORDER BY round(score, 12) DESC, topic_id) AS INTEGER) AS segment_rank
FROM sc
"""

_COMMON_SENSES_SQL = MATCH_TOPICS_TO_SEGMENTS_SQL.replace(
    "SELECT DISTINCT word, pos, synset_id FROM word_senses",
    "SELECT word, pos, arg_min(synset_id, sense_rank) AS synset_id FROM word_senses GROUP BY word, pos")
FIRST_SENSE_MATCH_SQL = f"""
SELECT a.topic_id, a.segment_id AS all_segment, a.score AS all_score, f.segment_id AS first_segment,
       f.score AS first_score, a.segment_id != f.segment_id AS changed
FROM ({MATCH_TOPICS_TO_SEGMENTS_SQL}) a JOIN ({_COMMON_SENSES_SQL}) f USING (topic_id)
WHERE a.topic_rank = 1 AND f.topic_rank = 1
"""

TOPIC_SEGMENT_TOP3_SQL = f"""
WITH m AS ({MATCH_TOPICS_TO_SEGMENTS_SQL})
SELECT 'topic' AS side, CAST(topic_id AS BIGINT) AS id, topic_rank AS rank, segment_id AS other_id, score
FROM m WHERE topic_rank <= 3
UNION ALL
SELECT 'segment', segment_id, segment_rank, CAST(topic_id AS BIGINT), score FROM m WHERE segment_rank <= 3
"""

# Topic lines: JSON objects with an integer id and a segmentMap list; the lowest line of an id wins.
MATCH_MODEL_LOAD_SQL = """
WITH v AS (SELECT line_no, line FROM match_model_feed WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
t AS (SELECT line_no, CAST(json_extract(line, '$.id') AS INTEGER) AS topic_id, json_extract(line, '$.segmentMap') AS sm
      FROM v WHERE json_type(line, '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(line, '$.segmentMap') = 'ARRAY'),
f AS (SELECT topic_id, arg_min(sm, line_no) AS sm FROM t GROUP BY topic_id)
SELECT topic_id, CAST(json_keys(sm->0)[1] AS BIGINT) AS segment_id,
       CAST((sm->0)->>(json_keys(sm->0)[1]) AS DOUBLE) AS score
FROM f
"""

MATCH_MODEL_DIFF_SQL = f"""
WITH s AS ({MATCH_MODEL_LOAD_SQL}),
f AS (SELECT topic_id, segment_id, score FROM ({MATCH_TOPICS_TO_SEGMENTS_SQL}) WHERE topic_rank = 1)
SELECT coalesce(s.topic_id, f.topic_id) AS topic_id, s.segment_id AS stored_segment, f.segment_id AS fresh_segment,
       f.score AS fresh_score, s.segment_id IS DISTINCT FROM f.segment_id AS changed
FROM s FULL OUTER JOIN f ON s.topic_id = f.topic_id
"""

# Description lines: kept terms heaviest first, probabilities with 10 decimals rounded half to even.
TOPIC_DESCRIPTION_EXPORT_SQL = f"""
WITH t AS ({TOP_TERMS_BY_MASS_SQL})
SELECT topic_id, '{{id:' || topic_id || ',topN:[' || coalesce(
       string_agg('{{' || term || ':' || printf('%.10f', round_even(prob, 10)) || '}}', ',' ORDER BY rank) FILTER (WHERE term IS NOT NULL), '') || ']}}' AS line
FROM (SELECT DISTINCT topic_id FROM prior_topics) LEFT JOIN t USING (topic_id) GROUP BY topic_id
"""

MATCH_MODEL_EXPORT_SQL = f"""
WITH m AS ({MATCH_TOPICS_TO_SEGMENTS_SQL})
SELECT 'topic' AS kind, CAST(topic_id AS BIGINT) AS id,
       '{{"id":' || topic_id || ',"segmentMap":[' ||
       string_agg('{{"' || segment_id || '":' || printf('%.10f', round_even(score, 10)) || '}}', ',' ORDER BY topic_rank)
       || ']}}' AS line
FROM m GROUP BY topic_id
UNION ALL
SELECT 'segment', segment_id,
       '{{"id":' || segment_id || ',"topicMap":[' ||
       string_agg('{{"' || topic_id || '":' || printf('%.10f', round_even(score, 10)) || '}}', ',' ORDER BY segment_rank)
       || ']}}'
FROM m GROUP BY segment_id
"""

# Per topic: how many terms reach 80% of the mass, the mass they carry and the heaviest term.
TOPIC_MASS_PROFILE_SQL = f"""
WITH k AS ({TOP_TERMS_BY_MASS_SQL}),
nz AS (SELECT topic_id, CAST(count(*) AS BIGINT) AS terms FROM prior_topics WHERE weight != 0 GROUP BY topic_id)
SELECT topic_id, nz.terms, CAST(count(*) AS BIGINT) AS kept_terms, sum(prob) AS kept_mass,
       arg_min(term, rank) AS top_term
FROM k JOIN nz USING (topic_id) GROUP BY topic_id, nz.terms
"""

# The newest snapshot returns the saved topic model exactly.
MODEL_SNAPSHOT_ROUNDTRIP_SQL = """
SELECT topic_id, term, weight FROM prior_topics
"""

def segment_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid catalogue segments with their keyword lists; rejected lines are quarantined."""
    segments, rejected = catalog.segment_catalog_parse(read_table(spark, data_dir, "segment_feed"))
    write_table(rejected, spark, "segment_catalog_load", "rejected_lines")
    return segments


def match_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best segment per topic of the stored match model; the skipped-line count is written."""
    best, skipped = catalog.match_model_parse(read_table(spark, data_dir, "match_model_feed"))
    write_table(skipped, spark, "match_model_load", "skipped_lines")
    return best


def stored_best_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.match_model_load(read_table(spark, data_dir, "match_model_feed"))


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.segment_catalog_load(read_table(spark, data_dir, "segment_feed"))


def top_terms_by_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per earlier-model topic, the heaviest terms that reach 80% of its mass."""
    prior = read_table(spark, data_dir, "prior_topics")
    return mt.top_terms_by_mass(mt.normalise_topics(prior), DEFAULTS.topic_mass_pct)


def taxonomy_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ancestor of every taxonomy node, with distance and the ancestor's depth."""
    return tx.taxonomy_ancestors(read_table(spark, data_dir, "synset_parents"), read_table(spark, data_dir, "word_senses"))


def ancestor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(taxonomy_ancestors(spark, data_dir))


def keyword_similarity(spark: SparkSession, data_dir: str, top: DataFrame, segs: DataFrame,
                       ancestors: DataFrame | None = None, first_sense_only: bool = False) -> DataFrame:
    """Similarities above 0 between kept topic terms and catalogue keywords; others add nothing to a score."""
    senses = read_table(spark, data_dir, "word_senses")
    return tx.similar_pairs(top.select(F.col("term").alias("word")), segs.select(F.explode("keywords").alias("keyword")),
                            tx.most_common_senses(senses) if first_sense_only else senses,
                            ancestors if ancestors is not None else ancestor_table(spark, data_dir))


def word_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wu-Palmer similarity of every kept topic term with every catalogue keyword."""
    words = top_terms_by_mass(spark, data_dir).select(F.col("term").alias("word"))
    keywords = segments(spark, data_dir).select(F.explode("keywords").alias("keyword"))
    return tx.word_similarity(mt.similarity_pairs(words, keywords), read_table(spark, data_dir, "word_senses"),
                              ancestor_table(spark, data_dir))


def match_scores(spark: SparkSession, data_dir: str, ancestors: DataFrame | None = None,
                 first_sense_only: bool = False) -> DataFrame:
    """Ranked scores of every earlier-model topic against every valid segment (kept for reuse)."""
    top = checkpoint(top_terms_by_mass(spark, data_dir))
    segs = checkpoint(segments(spark, data_dir))
    sims = checkpoint(keyword_similarity(spark, data_dir, top, segs, ancestors, first_sense_only))
    scores = mt.topic_segment_scores(top, segs, sims, DEFAULTS.topic_mass_pct,
                                     topics=read_table(spark, data_dir, "prior_topics"))
    ranked = mt.rank_topics_per_segment(mt.rank_segments_per_topic(scores))
    return checkpoint(ranked.select("topic_id", "segment_id", "score", F.col("topic_rank").cast("int"),
                                    F.col("segment_rank").cast("int")))


def first_sense_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's best segment by all word senses and by the most common ones only.

    A topic whose segment changes was matched through rare senses and deserves a look.  The scores by common
    senses are written for every topic and segment.
    """
    ancestors = ancestor_table(spark, data_dir)
    common = match_scores(spark, data_dir, ancestors, first_sense_only=True)
    write_table(common.select("topic_id", "segment_id", "score"), spark, "first_sense_match", "scores")
    best = mt.best_segment_per_topic(match_scores(spark, data_dir, ancestors)).toDF("topic_id", "all_segment", "all_score")
    first = mt.best_segment_per_topic(common).toDF("topic_id", "first_segment", "first_score")
    return best.join(first, "topic_id").withColumn("changed", F.col("all_segment") != F.col("first_segment"))


def topic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.topic_description_lines(top_terms_by_mass(spark, data_dir), read_table(spark, data_dir, "prior_topics"))


def match_topics_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic-segment scores ranked both ways; the match model and topic description lines are written."""
    ranked = match_scores(spark, data_dir)
    folder = run_folder(spark, "match_topics_to_segments")
    catalog.write_lines_in_order(catalog.match_model_lines(ranked).withColumn(
        "_k", F.when(F.col("kind") == "topic", 0).otherwise(1)), f"{folder}/match_model", ["_k", "id"])
    catalog.write_lines_in_order(topic_lines(spark, data_dir),
                                 f"{folder}/topic_description", ["topic_id"])
    return ranked


def topic_segment_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best segments of each topic and the three best topics of each segment."""
    ranked = match_scores(spark, data_dir)
    topics = ranked.filter(F.col("topic_rank") <= 3).select(
        F.lit("topic").alias("side"), F.col("topic_id").cast("long").alias("id"), F.col("topic_rank").alias("rank"),
        F.col("segment_id").cast("long").alias("other_id"), "score")
    segs = ranked.filter(F.col("segment_rank") <= 3).select(
        F.lit("segment").alias("side"), F.col("segment_id").cast("long").alias("id"),
        F.col("segment_rank").alias("rank"), F.col("topic_id").cast("long").alias("other_id"), "score")
    return topics.unionByName(segs)


def match_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match model as JSON lines, written as one file: topic lines by id, then segment lines."""
    lines = catalog.match_model_lines(match_scores(spark, data_dir))
    ordered = lines.withColumn("_k", F.when(F.col("kind") == "topic", 0).otherwise(1))
    catalog.write_lines_in_order(ordered, f"{run_folder(spark, 'match_model_export')}/match_model", ["_k", "id"])
    return lines


def topic_description_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One description line per earlier-model topic, written as one file in topic order."""
    lines = topic_lines(spark, data_dir)
    catalog.write_lines_in_order(lines, f"{run_folder(spark, 'topic_description_export')}/topics", ["topic_id"])
    return lines


def match_model_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versus freshly computed best segment of each topic."""
    stored = stored_best_segments(spark, data_dir).select("topic_id", F.col("segment_id").alias("stored_segment"))
    fresh = mt.best_segment_per_topic(match_scores(spark, data_dir)).select(
        "topic_id", F.col("segment_id").alias("fresh_segment"), F.col("score").alias("fresh_score"))
    return stored.join(fresh, "topic_id", "full_outer").select(
        F.col("topic_id").cast("int"), F.col("stored_segment").cast("long"), F.col("fresh_segment").cast("long"),
        "fresh_score", (~F.col("stored_segment").eqNullSafe(F.col("fresh_segment"))).alias("changed"))


def segment_keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: list length, keywords the taxonomy knows, coverage and the unknown keywords."""
    segs = segments(spark, data_dir)
    words = read_table(spark, data_dir, "word_senses").select(F.col("word").alias("kw")).distinct().withColumn(
        "known", F.lit(True))
    entries = segs.select("segment_id", F.explode("keywords").alias("kw"))
    flagged = entries.join(words, "kw", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    return flagged.groupBy("segment_id").agg(
        F.count(F.lit(1)).cast("int").alias("keywords"),
        F.count_if("known").cast("int").alias("known"),
        F.array_sort(F.collect_set(F.when(~F.col("known"), F.col("kw")))).alias("unknown_keywords"),
    ).select("segment_id", "keywords", "known", (F.col("known") / F.col("keywords")).alias("coverage"),
             "unknown_keywords")


def model_snapshot_roundtrip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Save the topic model and match table as a new version, then load the newest version back."""
    folder = root or f"{run_folder(spark, 'model_snapshot_roundtrip')}/models"
    prior = read_table(spark, data_dir, "prior_topics")
    save_snapshot(spark, folder, {"topic_model": prior, "match_table": stored_best_segments(spark, data_dir)},
                  {"source": "prior_topics"})
    tables, _ = load_snapshot(spark, folder)
    return tables["topic_model"].select("topic_id", "term", "weight")


def topic_mass_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How concentrated each earlier-model topic is, to flag diffuse topics before matching.

    Per topic: terms with a non-zero weight, the number of heaviest terms that reach 80% of the
    mass (the terms matching uses), the mass they carry and the heaviest term.  A topic that
    needs many terms to reach the share spreads its weight thinly and matches segments weakly.
    """
    prior = read_table(spark, data_dir, "prior_topics")
    kept = mt.top_terms_by_mass(mt.normalise_topics(prior), DEFAULTS.topic_mass_pct)
    sizes = prior.filter(F.col("weight") != 0).groupBy("topic_id").agg(F.count(F.lit(1)).cast("long").alias("terms"))
    profile = kept.groupBy("topic_id").agg(
        F.count(F.lit(1)).cast("long").alias("kept_terms"),
        F.sum("prob").alias("kept_mass"),
        F.min_by("term", "rank").alias("top_term"),
    )
    return profile.join(sizes, "topic_id").select("topic_id", "terms", "kept_terms", "kept_mass", "top_term")
