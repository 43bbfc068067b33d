"""The whole segment run: from the browsing log to refreshed user profiles and a fresh match model.

1. One keyword document and qualifying-action count per user of the 12-day window.
2. A dictionary of user-document terms and L2-normalised term vectors.
3. Twelve CVB0 topics learned from a seeded start, snapshotted after every pass.
4. The learned topics' heaviest terms (80% of the mass) scored against the segment catalogue by
   Wu-Palmer similarity; each topic's best segment.
5. Each user's mixture under the learned model, its dominant topic and that topic's segment.
6. The counts, mixtures and segments merged into the profile store as new cell versions.

The windowed views are read from the log once and checkpointed: both the documents and the
term counts come from them.  Every intermediate the later steps read twice is written or
checkpointed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.functions.formats import parse_long
from cohortia.operators import lda
from cohortia.operators import matching as mt
from cohortia.operators import profiles as pf
from cohortia.operators.features import user_keyword_documents
from cohortia.operators.keyed import cells_to_rows
from cohortia.plans.common import enriched
from cohortia.plans.matching import keyword_similarity, segments
from cohortia.plans.store import PROFILE_QUALIFIERS, profile_cells
from cohortia.plans.topics import seeded_model, topic_corpus, topic_rows, train_topics
from cohortia.session import checkpoint, run_folder
from cohortia.sources import catalog
from cohortia.tables import DEFAULTS


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles after one full run: ``(uid, action_count, topic_dist, segment_id)`` for every stored or active user.

    Written next to the result: the user documents, the per-pass topic snapshots, the match model
    lines, the user assignments and the new profile store snapshot.
    """
    c = DEFAULTS
    folder = run_folder(spark, "segment_users")

    rows = checkpoint(enriched(spark, data_dir))
    user_keyword_documents(rows).write.parquet(f"{folder}/user_docs")
    docs = spark.read.parquet(f"{folder}/user_docs")

    tc = topic_corpus(spark, data_dir, rows=rows)
    result = train_topics(spark, tc, seeded_model(tc), c.passes, f"{folder}/models")
    learned = checkpoint(topic_rows(result.model.counts, tc.dictionary, c.topics, normalise=True))

    top = checkpoint(mt.top_terms_by_mass(learned.filter(F.col("prob") != 0), c.topic_mass_pct))
    segs = checkpoint(segments(spark, data_dir))
    sims = keyword_similarity(spark, data_dir, top, segs)
    scores = mt.topic_segment_scores(top, segs, sims, c.topic_mass_pct, topics=learned)
    ranked = checkpoint(mt.rank_topics_per_segment(mt.rank_segments_per_topic(scores)))
    catalog.write_lines_in_order(catalog.match_model_lines(ranked).withColumn(
        "_k", F.when(F.col("kind") == "topic", 0).otherwise(1)), f"{folder}/match_model", ["_k", "id"])
    best = mt.best_segment_per_topic(ranked)

    mixtures = lda.doc_mixtures(tc.everyone, result.model, c.alpha, c.eta, c.doc_iters)
    assigned = pf.user_segment_assignment(mixtures, best).withColumnRenamed("doc_id", "uid")
    assigned.write.parquet(f"{folder}/assignments")
    assigned = spark.read.parquet(f"{folder}/assignments")

    v = c.as_of_millis
    fresh = (
        pf.new_cells(docs, "uid", "action_count", "ac", v)
        .unionByName(pf.new_cells(assigned, "uid", "topic_dist", "dt", v))
        .unionByName(pf.new_cells(assigned, "uid", "segment_id", "m", v))
    )
    stored = profile_cells(spark, data_dir)
    pf.refreshed_store(stored, fresh, c.version_limit).write.parquet(f"{folder}/profile_cells")

    current = pf.merged_current_view(stored, fresh, PROFILE_QUALIFIERS)
    rows = cells_to_rows(current, PROFILE_QUALIFIERS)
    return rows.select(F.col("row_key").alias("uid"), parse_long(F.col("ac")).alias("action_count"),
                       F.col("dt").alias("topic_dist"), parse_long(F.col("m")).alias("segment_id"))
