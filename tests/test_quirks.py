"""Behaviours chosen on purpose where the segment run could go either way, one test each."""

from datetime import datetime

import pytest

from cohortia.operators import features as feat
from cohortia.operators import matching
from cohortia.operators.keyed import cells_to_rows

AS_OF = datetime(2025, 11, 29)
SPAN = 17_280
ACTIONS = "log_id long, action_type int, ts timestamp_ntz, uid string, url string, ingest_ts timestamp_ntz"
PAGES = "url string, status string, lang string, keywords string"


def _docs(spark, actions, pages):
    a = spark.createDataFrame(actions, ACTIONS)
    p = spark.createDataFrame(pages, PAGES)
    enriched = feat.enriched_actions(a, p, 1, AS_OF, SPAN)
    return enriched, {r["uid"]: (r["action_count"], r["text"]) for r in feat.user_keyword_documents(enriched).collect()}


def test_a_url_miss_contributes_nothing(spark):
    # Made-up log for the test: a matched view, then a view of a page without processed keywords.
    t = datetime(2025, 11, 20)
    actions = [(1, 1, t, "u1", "http://a", t), (2, 1, t.replace(hour=1), "u1", "http://miss", t),
               (3, 1, t, "u2", "http://miss", t)]
    pages = [("http://a", "T", "en", "alpha beta"), ("http://miss", "F", "en", "stale words")]
    enriched, docs = _docs(spark, actions, pages)
    miss = {r["log_id"]: r for r in enriched.collect()}[2]
    assert miss["lang"] is None and miss["keywords"] is None and not miss["matched"]
    assert docs == {"u1": (1, "alpha beta"), "u2": (0, "")}


def test_window_bounds_and_replays(spark):
    start = datetime(2025, 11, 17)
    actions = [(1, 1, start, "u", "http://a", start), (1, 1, start, "u", "http://a", start),
               (2, 1, AS_OF, "u", "http://a", AS_OF), (3, 2, start, "u", "http://a", start)]
    a = spark.createDataFrame(actions, ACTIONS)
    kept = [r["log_id"] for r in feat.action_window_scan(a, 1, AS_OF, SPAN).collect()]
    assert kept == [1, 1]
    enriched, _ = _docs(spark, actions, [("http://a", "T", "en", "x")])
    assert [r["log_id"] for r in enriched.collect()] == [1]


def test_document_order_is_time_then_url_without_trailing_space(spark):
    t = datetime(2025, 11, 20, 8)
    actions = [(1, 1, t.replace(hour=9), "u", "http://b", t), (2, 1, t, "u", "http://c", t),
               (3, 1, t, "u", "http://a", t), (4, 1, t.replace(minute=30), "u", "http://d", t)]
    pages = [("http://a", "T", "en", "a1 "), ("http://b", "T", "en-GB", "b1  b2 "), ("http://c", "T", "en", "c1"),
             ("http://d", "T", "EN", "d1")]
    _, docs = _docs(spark, actions, pages)
    assert docs == {"u": (3, "a1 c1 b1  b2")}


def test_newest_version_wins_even_when_null(spark):
    cells = spark.createDataFrame([("u", "m", 1, "3"), ("u", "m", 2, None), ("u", "M", 3, "9")],
                                  "row_key string, qualifier string, version long, value string")
    assert [tuple(r) for r in cells_to_rows(cells, ["m"]).collect()] == [("u", None)]


def test_score_may_exceed_one_and_ties_go_to_the_lower_id(spark):
    top = spark.createDataFrame([(0, "car", 1.0), (1, "car", 1.0)], "topic_id int, term string, prob double")
    segs = spark.createDataFrame([(5, "A", ["car"]), (4, "B", ["car"])], "segment_id long, name string, keywords array<string>")
    sims = spark.createDataFrame([("car", "car", 1.0)], "word string, keyword string, sim double")
    scores = matching.topic_segment_scores(top, segs, sims, pct=50)
    ranked = matching.rank_topics_per_segment(matching.rank_segments_per_topic(scores)).collect()
    assert all(r["score"] == pytest.approx(2.0) for r in ranked)
    first = {(r["topic_id"], r["segment_id"]) for r in ranked if r["topic_rank"] == 1}
    assert first == {(0, 4), (1, 4)}
    best_topic = {(r["segment_id"], r["topic_id"]) for r in ranked if r["segment_rank"] == 1}
    assert best_topic == {(4, 0), (5, 0)}
