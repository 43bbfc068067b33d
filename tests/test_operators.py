"""Operators on small hand-built tables, including the odd rows each one must handle."""

import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortia.functions.hashing import bkdr_hash, bkdr_hash_py
from cohortia.functions.ids import dense_ids
from cohortia.functions.text import keyword_field_count, tokens
from cohortia.operators import keyed, matching, taxonomy, vectorize
from cohortia.operators.keyed import column_upsert, key_range_scan, retain_versions
from cohortia.sources.kv_text import kv_text_ingest, split_kv_line
from cohortia.sources.store_keys import action_key_decode, encode_action_key


def test_bkdr_hash_examples(spark):
    cases = ["", "a", "2n8a", "user-000001", "\U0001F600"]
    df = spark.createDataFrame([(c,) for c in cases], "uid string")
    got = dict(df.select("uid", bkdr_hash(F.col("uid")).alias("h")).collect())
    assert got == {"": 0, "a": 97, "2n8a": 114299693, "user-000001": 1962136711, "\U0001F600": 7308599}
    assert all(got[c] == bkdr_hash_py(c) for c in cases)


def test_keyword_field_count_follows_java_split(spark):
    cases = {"": 1, "   ": 0, "a  b": 3, "a b ": 2, "a\tb": 1, None: 0}
    df = spark.createDataFrame([(k,) for k in cases], "k string")
    got = {r["k"]: r["n"] for r in df.select("k", keyword_field_count(F.col("k")).alias("n")).collect()}
    assert got == cases


def test_tokens_lower_case_stop_words_and_length(spark):
    long_run = "x" * 256
    df = spark.createDataFrame([("The Café, and 42 dogs! " + long_run + " it's",), (None,)], "t string")
    got = [r["tok"] for r in df.select(tokens(F.col("t")).alias("tok")).collect()]
    assert got == [["café", "42", "dogs", "s"], []]


def test_kv_line_split_drops_trailing_empty_fields(spark):
    lines = ["a,b\r", "a,b,\r", "a,\r", ",b", "a,b,c", "", "k,v,,\r"]
    df = spark.createDataFrame([("0001", i, line) for i, line in enumerate(lines)] + [("part-r-0", 9, "x,y")],
                               "file_name string, line_no long, line string")
    fields = [r["f"] for r in df.orderBy("line_no").select(split_kv_line(F.col("line")).alias("f")).collect()]
    assert fields[:7] == [["a", "b"], ["a", "b"], ["a"], ["", "b"], ["a", "b", "c"], [], ["k", "v"]]
    kept = {(r["line_no"], r["key"], r["value"]) for r in kv_text_ingest(df).collect()}
    assert kept == {(0, "a", "b"), (1, "a", "b"), (3, "", "b"), (6, "k", "v")}


def test_action_key_round_trip(spark):
    rows = [(1, datetime(2025, 11, 25, 12, 0, 0, 123000), "u1"), (255, datetime(1969, 12, 31, 23, 59, 59), ""),
            (2, datetime(2025, 11, 1), "ünï cødé")]
    df = spark.createDataFrame(rows, "action_type int, ts timestamp_ntz, uid string")
    keyed = df.select(encode_action_key(F.col("action_type"), F.col("ts"), F.col("uid")).alias("row_key"))
    back = action_key_decode(keyed).select("action_type", "ts", "uid").collect()
    assert sorted(map(tuple, back)) == sorted(rows)


def test_key_range_scan_is_half_open_in_unsigned_byte_order(spark):
    keys = [b"\x01\x00", b"\x01\x05", b"\x01\x05\x00", b"\x01\xff", b"\x02", b"\x01"]
    df = spark.createDataFrame([(bytearray(k),) for k in keys], "row_key binary")
    got = {bytes(r["row_key"]) for r in key_range_scan(df, "row_key", b"\x01\x05", b"\x01\xff").collect()}
    assert got == {b"\x01\x05", b"\x01\x05\x00"}
    assert len(key_range_scan(df, "row_key", None, b"\x01\x05").collect()) == 2


def test_dense_ids_follow_byte_order_whatever_the_partitioning(spark):
    terms = ["b", "a", "é", "Z", "ab", "aa", "0"]
    df = spark.createDataFrame([(t,) for t in terms], "term string").repartition(5)
    got = dict((r["term"], r["term_id"]) for r in dense_ids(df, "term", "term_id", partitions=3).collect())
    expect = {t: i for i, t in enumerate(sorted(terms, key=lambda s: s.encode("utf-8")))}
    assert got == expect


def test_lp_and_log_normalise_examples(spark):
    tf = spark.createDataFrame([("d", 0, 3), ("d", 1, 4)], "doc_id string, term_id int, tf long")
    inf = {r["term_id"]: r["weight"] for r in vectorize.lp_normalize(tf, math.inf).collect()}
    assert inf == {0: 0.75, 1: 1.0}
    log = {r["term_id"]: round(r["weight"], 6) for r in vectorize.log_normalize(tf, 2.0).collect()}
    assert log == {0: 0.4, 1: 0.464386}


def test_tfidf_example(spark):
    rows = [("d0", 0, 4)] + [(f"d{i}", 1, 1) for i in range(1, 10)]
    tf = spark.createDataFrame(rows, "doc_id string, term_id int, tf long")
    w = {r["doc_id"]: r["weight"] for r in vectorize.tfidf_vectors(tf, min_df=1).filter("term_id = 0").collect()}
    assert round(w["d0"], 6) == 5.218876
    w2 = {r["doc_id"]: r["weight"] for r in vectorize.tfidf_vectors(tf, min_df=2).filter("term_id = 0").collect()}
    assert round(w2["d0"], 6) == 4.407946


def test_top_terms_by_mass_example(spark):
    rows = [(0, "a", 0.5), (0, "b", 0.25), (0, "c", 0.125), (0, "d", 0.125), (1, "x", 0.0), (1, "y", 1.0)]
    words = spark.createDataFrame(rows, "topic_id int, term string, prob double")
    kept75 = matching.top_terms_by_mass(words, 75).collect()
    kept80 = matching.top_terms_by_mass(words, 80).collect()
    assert sorted(r["term"] for r in kept75 if r["topic_id"] == 0) == ["a", "b"]
    assert sorted(r["term"] for r in kept80 if r["topic_id"] == 0) == ["a", "b", "c"]
    assert [r["term"] for r in kept80 if r["topic_id"] == 1] == ["y"]
    with pytest.raises(ValueError):
        matching.top_terms_by_mass(words, 0)


def _toy_taxonomy(spark):
    # Made-up taxonomy for the test: root > animal > {dog, cat}, root > car, plus a two-node cycle.
    parents = spark.createDataFrame(
        [("animal", "root"), ("dog", "animal"), ("cat", "animal"), ("car", "root"), ("p", "q"), ("q", "p")],
        "synset_id string, parent_id string")
    senses = spark.createDataFrame(
        [("dog", "n", "dog", 1), ("cat", "n", "cat", 1), ("car", "n", "car", 1), ("loop", "n", "p", 1)],
        "word string, pos string, synset_id string, sense_rank int")
    return parents, senses


def test_taxonomy_ancestors_handle_cycles_and_depth(spark):
    parents, senses = _toy_taxonomy(spark)
    anc = {(r[0], r[1]): (r[2], r[3]) for r in taxonomy.taxonomy_ancestors(parents, senses).collect()}
    assert anc[("dog", "dog")] == (0, 3)
    assert anc[("dog", "animal")] == (1, 2)
    assert anc[("dog", "root")] == (2, 1)
    assert anc[("p", "q")] == (1, None)
    assert anc[("p", "p")] == (0, None)
    assert len(anc) == len(set(anc))


def test_wu_palmer_example_and_symmetry(spark):
    parents, senses = _toy_taxonomy(spark)
    anc = taxonomy.taxonomy_ancestors(parents, senses)
    words = ["dog", "cat", "car", "loop", "unknown"]
    pairs = spark.createDataFrame([(a, b) for a in words for b in words], "word string, keyword string")
    sim = {(r["word"], r["keyword"]): r["sim"] for r in taxonomy.word_similarity(pairs, senses, anc).collect()}
    assert sim[("dog", "cat")] == pytest.approx(2 / 3)
    assert sim[("dog", "car")] == pytest.approx(0.4)
    assert sim[("unknown", "unknown")] == 1.0
    assert sim[("loop", "dog")] == 0.0
    assert all(sim[(a, b)] == pytest.approx(sim[(b, a)]) for a in words for b in words)
    assert all(0.0 <= v <= 1.0 for v in sim.values())


def test_retain_versions_keeps_newest_n_per_exact_cell(spark):
    rows = [("u", "ac", v, str(v)) for v in range(5)] + [("u", "AC", 1, None)]
    cells = spark.createDataFrame(rows, "row_key string, qualifier string, version long, value string")
    kept = {(r["qualifier"], r["version"]) for r in retain_versions(cells, 3).collect()}
    assert kept == {("ac", 4), ("ac", 3), ("ac", 2), ("AC", 1)}


def test_column_upsert_changes_only_supplied_column(spark):
    base = spark.createDataFrame([("u1", 5, "0:1", 3), ("u2", 7, None, None)],
                                 "uid string, action_count long, topic_dist string, segment_id long")
    upd = spark.createDataFrame([("u1", 0), ("u3", 2)], "uid string, action_count long")
    got = {r["uid"]: tuple(r)[1:] for r in column_upsert(base, upd, "uid").collect()}
    assert got == {"u1": (0, "0:1", 3), "u2": (7, None, None), "u3": (2, None, None)}


def test_similarity_pairs_are_the_same_in_any_number_of_buckets(spark):
    words = spark.createDataFrame([(w,) for w in ["a", "b", "c", "a"]], "word string")
    kws = spark.createDataFrame([(k,) for k in ["x", "y", "z", "w", "x", ""]], "keyword string")
    every = sorted((w, k) for w in "abc" for k in ["x", "y", "z", "w", ""])
    for size in (1, 2, 100):
        assert sorted(tuple(r) for r in matching.similarity_pairs(words, kws, size).collect()) == every


def test_compare_keys_takes_the_latest_arrival_and_any_of_a_tie(spark):
    log = spark.createDataFrame(
        [("same", "a", 1), ("late", "a", 2), ("late", "b", 1), ("tie", "a", 1), ("tie", "b", 1), ("null", None, 1),
         ("lost", "a", 1), ("lost", "a", 1)], "key string, log_url string, ingest_ts long")
    stored = spark.createDataFrame(
        [("same", "a", True), ("late", "b", True), ("tie", "b", True), ("null", None, True), ("new", None, True)],
        "key string, store_url string, stored boolean")
    got = {r["key"]: r["reason"] for r in keyed.compare_keys(log, stored, ["key"]).collect()}
    assert got == {"same": None, "late": "url_differs", "tie": None, "null": None, "lost": "missing_in_store",
                   "new": "missing_in_log"}


def test_best_documents_rank_positive_fits_with_ties_by_id(spark):
    mixtures = spark.createDataFrame([("b", [1.0, 0.0]), ("a", [1.0, 0.0]), ("c", [0.0, 1.0])], "doc_id string, theta array<double>")
    scores = spark.createDataFrame([(0, 7, 0.5), (1, 7, 0.0), (1, 8, 0.2)], "topic_id int, segment_id long, score double")
    got = matching.best_documents_per_segment(mixtures, scores, 2, 5)
    assert sorted(tuple(r) for r in got.collect()) == [(7, "a", 1, 0.5), (7, "b", 2, 0.5), (8, "c", 1, 0.2)]
    assert got.filter("rank = 1").count() == 2


def test_distinctive_terms_leave_out_what_all_groups_share(spark):
    terms = spark.createDataFrame([(d, t) for d in "abcd" for t in ("all", "x" if d in "ab" else "y")], "doc_id string, term string")
    groups = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2), ("d", 2), ("e", 2)], "doc_id string, segment_id long")
    got = matching.distinctive_terms(terms, groups, 3).select("segment_id", "term", "rank", "users", "lift").collect()
    assert sorted(map(tuple, got)) == [(1, "x", 1, 2, 2.0), (2, "y", 1, 2, 2.0)]


def test_only_the_most_common_sense_of_each_part_of_speech_stays(spark):
    senses = spark.createDataFrame([("bank", "n", "river", 2), ("bank", "n", "money", 1), ("bank", "v", "tilt", 3)],
                                   "word string, pos string, synset_id string, sense_rank int")
    got = taxonomy.most_common_senses(senses).collect()
    assert sorted(map(tuple, got)) == [("bank", "n", "money"), ("bank", "v", "tilt")]


def test_vectorize_corpus_options_compose_the_single_steps(spark):
    # Made-up corpus for the test: repeated pairs so that collocations and pruning have work.
    docs = spark.createDataFrame(
        [("d1", "red car fast car"), ("d2", "red car slow"), ("d3", "blue sky red car"), ("d4", "blue sky"),
         ("d5", None), ("d6", "The and of")], "doc_id string, text string")
    toks = vectorize.tokenize_documents(docs)
    dictionary = vectorize.term_dictionary(vectorize.term_counts(toks, 2))
    tf = vectorize.tf_vectors(toks, dictionary)

    def rows(df, col="weight"):
        return {(r["doc_id"], r["term_id"]): round(r[col], 12) for r in df.collect()}

    _, plain_tf = vectorize.vectorize_corpus(docs, weight="tf", max_df_pct=100.0)
    assert rows(plain_tf) == rows(tf.withColumn("weight", F.col("tf").cast("double")))
    _, l2 = vectorize.vectorize_corpus(docs, weight="tf", norm=2.0)
    assert rows(l2) == rows(vectorize.lp_normalize(tf, 2.0))
    _, logn = vectorize.vectorize_corpus(docs, weight="tf", norm=2.0, log_norm=True)
    assert rows(logn) == rows(vectorize.log_normalize(tf, 2.0))
    _, pruned = vectorize.vectorize_corpus(docs, weight="tf", max_df_sigma=1.0)
    assert rows(pruned) == rows(vectorize.prune_high_df(tf, 1.0).withColumn("weight", F.col("tf").cast("double")))
    grams, with_pairs = vectorize.vectorize_corpus(docs, weight="tf", max_n=2)
    assert "red car" in {r["term"] for r in grams.collect()}
    assert with_pairs.count() > plain_tf.count()
    long_phrases, _ = vectorize.vectorize_corpus(docs, weight="tf", max_n=3)
    assert {r["term"] for r in long_phrases.collect()} >= {"car", "red car", "blue sky"}


def test_keyed_variants(spark):
    from cohortia.operators.keyed import cells_to_map, column_value_filter, key_prefix_scan

    cells = spark.createDataFrame([("u", "ac", 1, "3"), ("u", "ac", 2, None), ("u", "dt", 1, "0:1"), ("v", "m", 5, "2")],
                                  "row_key string, qualifier string, version long, value string")
    maps = {r["row_key"]: dict(r["cells"]) for r in cells_to_map(cells).collect()}
    assert maps == {"u": {"ac": None, "dt": "0:1"}, "v": {"m": "2"}}
    pages = spark.createDataFrame([("a", "en"), ("b", None), ("c", "EN")], "url string, lang string")
    assert {r["url"] for r in column_value_filter(pages, "lang", "en").collect()} == {"a", "b"}
    assert {r["url"] for r in column_value_filter(pages, "lang", "en", keep_missing=False).collect()} == {"a"}
    assert {r["url"] for r in key_prefix_scan(pages, "url", "").collect()} == {"a", "b", "c"}
    assert {r["url"] for r in key_prefix_scan(pages, "url", "b").collect()} == {"b"}


def test_holdout_fraction_zero_holds_out_nothing(spark):
    from cohortia.operators import lda

    docs = spark.createDataFrame([(f"u{i}",) for i in range(50)], "doc_id string")
    assert lda.holdout_split(docs, 0.0).filter("held_out").count() == 0
    tenth = lda.holdout_split(docs, 0.1).collect()
    assert len(tenth) == 50 and all(r["held_out"] == (bkdr_hash_py(r["doc_id"]) % 10 == 0) for r in tenth)


def test_topic_words_resolve_ids_and_drop_zero_weights(spark):
    topic_terms = spark.createDataFrame([(0, 0, 0.7), (0, 1, 0.0), (1, 1, 0.3), (1, 2, 1.0)],
                                        "topic_id int, term_id int, prob double")
    dictionary = spark.createDataFrame([("apple", 0), ("pear", 1)], "term string, term_id int")
    got = sorted(tuple(r) for r in matching.topic_words(topic_terms, dictionary).collect())
    assert got == [(0, "apple", 0.7), (1, "pear", 0.3)]


def test_top_terms_equal_a_plain_sort_over_many_ranges(spark):
    rng = random.Random(5)
    rows = []
    for topic in range(3):
        weights = [rng.choice([1, 1, 1, 2, 5, 40]) for _ in range(700)]  # many ties, also at the cut
        rows += [(topic, f"w{i:03d}", w / sum(weights)) for i, w in enumerate(weights)]
    expected = []
    for topic in range(3):
        before = 0.0
        ordered = sorted((r for r in rows if r[0] == topic), key=lambda r: (-r[2], r[1]))
        for rank, (_, term, prob) in enumerate(ordered, 1):
            if rank == 1 or round(before, 12) < 0.8:
                expected.append((topic, term, rank))
            before += prob
    words = spark.createDataFrame(rows, "topic_id int, term string, prob double")
    aqe = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep the ranges apart
    try:
        got = [(r["topic_id"], r["term"], r["rank"]) for r in matching.top_terms_by_mass(words).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", aqe)
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("bucket_size", [1, 2, 100])
def test_similar_pairs_are_the_positive_ones(spark, bucket_size):
    parents, senses = _toy_taxonomy(spark)
    anc = taxonomy.taxonomy_ancestors(parents, senses)
    words = spark.createDataFrame([(w,) for w in ["dog", "cat", "car", "loop", "unknown", "dog"]], "word string")
    keywords = words.withColumnRenamed("word", "keyword")
    every = taxonomy.word_similarity(matching.similarity_pairs(words, keywords), senses, anc)
    got = taxonomy.similar_pairs(words, keywords, senses, anc, bucket_size)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, every.filter("sim > 0").collect()))


def test_best_documents_equal_a_plain_ranking(spark, monkeypatch):
    monkeypatch.setattr(matching, "_SEGMENTS_AT_ONCE", 2)
    rng = random.Random(8)
    docs = [(f"u{i:02d}", rng.choice([[0.5, 0.5], [1.0, 0.0], [0.25, 0.75]])) for i in range(60)]  # ties everywhere
    scores = [(t, s, rng.choice([0.0, 0.25, 1.0])) for t in range(2) for s in range(5)] + [(0, 9, 0.0), (1, 9, 0.0)]
    by_pair = {(t, s): v for t, s, v in scores}
    expected = []
    for s in {s for _, s, _ in scores}:
        fits = sorted((-sum(p * by_pair[t, s] for t, p in enumerate(theta)), uid) for uid, theta in docs)
        expected += [(s, uid, rank, -fit) for rank, (fit, uid) in enumerate(fits[:7], 1) if fit < 0]
    mixtures = spark.createDataFrame(docs, "uid string, theta array<double>")
    table = spark.createDataFrame(scores, "topic_id int, segment_id long, score double")
    got = matching.best_documents_per_segment(mixtures, table, 2, 7, "uid")
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert matching.best_documents_per_segment(mixtures, table.limit(0), 2, 7, "uid").count() == 0


def test_phrases_are_counted_after_whole_documents_are_shuffled(spark, capsys):
    from cohortia.operators import vectorize

    tokens = spark.createDataFrame([(1, ["a", "b", "a", "b"]), (2, ["a", "b"])], "doc_id long, tokens array<string>")
    counts = vectorize.phrase_counts(tokens, 2)
    counts.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    found = {(r["doc_id"], r["head"], r["tail"]): r["tf"] for r in counts.collect()}
    assert found == {(1, None, "a"): 2, (1, None, "b"): 2, (1, "a", "b"): 2, (1, "b", "a"): 1,
                     (2, None, "a"): 1, (2, None, "b"): 1, (2, "a", "b"): 1}
    assert len(shuffles) == 1 and "hashpartitioning(doc_id" in shuffles[0] and "head" not in shuffles[0]
