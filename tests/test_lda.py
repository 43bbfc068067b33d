"""CVB0 passes, inference and perplexity against a plain per-document NumPy loop."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortia.functions import cvb0
from cohortia.operators import lda

ALPHA = 1e-4
ETA = 1e-4
ITERS = 10


def _brute(counts, docs, alpha=ALPHA, eta=ETA, iters=ITERS):
    """Per document: mixture, expected counts and score, one term at a time."""
    k, v = counts.shape
    phi = (counts + eta) / (counts.sum(axis=1, keepdims=True) + eta * v)
    thetas, new, scores = {}, np.zeros((k, v)), {}
    for doc, terms in docs.items():
        theta = np.full(k, 1.0 / k)
        gammas = {}
        for _ in range(iters):
            for term in terms:
                g = phi[:, term] * (theta + alpha)
                gammas[term] = g / g.sum()
            s = sum(x * gammas[t] for t, x in terms.items())
            theta = s / s.sum()
        for t, x in terms.items():
            new[:, t] += x * gammas[t]
        thetas[doc] = theta
        scores[doc] = -sum(x * np.log((phi[:, t] * (theta + alpha)).sum() / (1 + k * alpha)) for t, x in terms.items())
    return thetas, new, scores


def _corpus(spark, docs):
    rows = [(d, t, float(x)) for d, terms in docs.items() for t, x in terms.items()]
    weights = spark.createDataFrame(rows, "doc_id string, term_id int, weight double").repartition(3)
    return lda.pack_corpus(weights, block_entries=3)


def _model(spark, counts):
    """The counts as a table without terms that have none."""
    k, v = counts.shape
    rows = [(t, *map(float, counts[:, t])) for t in range(v) if counts[:, t].any()]
    frame = spark.createDataFrame(rows, "term_id int, " + ", ".join(f"c{t} double" for t in range(k)))
    return lda.topic_model(frame, k, v)


def _matrix(frame, k, v):
    out = np.zeros((k, v))
    for r in frame.collect():
        out[:, r["term_id"]] = [r[f"c{t}"] for t in range(k)]
    return out


def _toy(k=3, v=7, seed=5):
    # Made-up corpus and model for the test, with one single-term document.
    rng = np.random.default_rng(seed)
    counts = rng.uniform(0.0, 5.0, size=(k, v))
    counts[0, 3] = 0.0
    docs = {
        "d1": {0: 0.6, 2: 0.8},
        "d2": {1: 1.0},
        "d3": {3: 0.25, 4: 0.5, 5: 0.5, 6: 0.66},
        "d4": {0: 3.0, 6: 1.0},
    }
    return counts, docs


def test_inference_matches_per_document_loop(spark):
    counts, docs = _toy()
    thetas, _, _ = _brute(counts, docs)
    got = lda.doc_topic_inference(_corpus(spark, docs), _model(spark, counts), ALPHA, ETA, ITERS).collect()
    assert len(got) == len(docs) * counts.shape[0]
    for r in got:
        assert r["prob"] == pytest.approx(thetas[r["doc_id"]][r["topic_id"]], abs=1e-12)


def test_train_pass_matches_loop_and_conserves_weight(spark):
    counts, docs = _toy()
    _, new, _ = _brute(counts, docs)
    wide = lda.lda_train_pass(_corpus(spark, docs), _model(spark, counts), ALPHA, ETA, ITERS)
    got = _matrix(wide, *counts.shape)
    np.testing.assert_allclose(got, new, atol=1e-12)
    total = sum(sum(t.values()) for t in docs.values())
    assert got.sum() == pytest.approx(total, rel=1e-9)


def test_perplexity_matches_loop(spark):
    counts, docs = _toy()
    _, _, scores = _brute(counts, docs)
    row = lda.lda_perplexity(_corpus(spark, docs), _model(spark, counts), ALPHA, ETA, ITERS).first()
    weight = sum(sum(t.values()) for t in docs.values())
    assert row["docs"] == len(docs)
    assert row["weight"] == pytest.approx(weight)
    assert row["perplexity"] == pytest.approx(sum(scores.values()) / weight, rel=1e-10)


def test_training_lowers_perplexity_on_planted_topics(spark):
    # Made-up corpus with two planted topics over disjoint halves of the vocabulary.
    rng = np.random.default_rng(11)
    docs = {}
    for d in range(40):
        half = d % 2
        terms = rng.choice(np.arange(half * 5, half * 5 + 5), size=4, replace=False)
        docs[f"d{d}"] = {int(t): float(rng.integers(1, 4)) for t in terms}
    corpus = _corpus(spark, docs)
    start = _model(spark, np.random.default_rng(3).uniform(0.0, 1.0, size=(2, 10)))
    before = lda.lda_perplexity(corpus, start, ALPHA, ETA, ITERS).first()["perplexity"]
    fit = lda.lda_fit(corpus, start, ALPHA, ETA, max_iter=5, evaluate=corpus)
    assert fit.passes == 5 and len(fit.perplexity) == 5
    assert fit.perplexity[-1] < before
    counts = _matrix(fit.model.counts, 2, 10)
    dist = counts / counts.sum(axis=1, keepdims=True)
    assert np.allclose(dist.sum(axis=1), 1.0)
    separated = sorted(float(dist[k, :5].sum()) for k in range(2))
    assert separated[0] < 0.1 and separated[1] > 0.9


def test_terms_beyond_any_dense_model_are_trained(spark):
    # Made-up documents with term ids near the integer limit and a dictionary of two billion terms.
    docs = {"d1": {2_000_000_000: 1.0, 5: 2.0}, "d2": {1_999_999_999: 1.0}}
    start = lda.topic_model(spark.createDataFrame([(5, 3.0, 1.0)], "term_id int, c0 double, c1 double"), 2, 2_000_000_001)
    got = {r["term_id"]: r["c0"] + r["c1"] for r in lda.lda_train_pass(_corpus(spark, docs), start, ALPHA, ETA).collect()}
    assert got == pytest.approx({2_000_000_000: 1.0, 5: 2.0, 1_999_999_999: 1.0})


def test_old_counts_fade_before_each_batch(spark):
    counts, docs = _toy()
    _, fresh, _ = _brute(0.5 * counts, docs)
    got = lda.lda_online_update([_corpus(spark, docs)], _model(spark, counts), ALPHA, ETA, ITERS, model_weight=0.5)
    np.testing.assert_allclose(_matrix(got.counts, *counts.shape), 0.5 * counts + fresh, atol=1e-12)
    np.testing.assert_allclose(got.totals, (0.5 * counts + fresh).sum(axis=1))


def test_stopped_training_resumes_to_the_same_model(spark, tmp_path):
    import os

    from cohortia.plans import topics
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.001")
    tc = topics.topic_corpus(spark, folder)
    start = topics.seeded_model(tc)
    whole = topics.train_topics(spark, tc, start, 3, str(tmp_path / "whole"))
    topics.train_topics(spark, tc, start, 1, str(tmp_path / "stopped"))
    resumed = topics.train_topics(spark, tc, start, 3, str(tmp_path / "stopped"))
    shape = (len(start.totals), start.vocabulary)
    np.testing.assert_allclose(_matrix(resumed.model.counts, *shape), _matrix(whole.model.counts, *shape),
                               rtol=1e-12, atol=1e-12)
    assert resumed.perplexity == pytest.approx(whole.perplexity, rel=1e-12)


def test_stopping_rule_waits_for_burn_in_then_stops_on_small_change():
    hist = [10.0, 8.0, 7.0, 6.99, 6.989, 6.9889]
    assert not lda.converged(hist[:5], 5, 5, 0.001)
    assert lda.converged(hist, 6, 5, 0.001)
    assert not lda.converged([10.0, 9.0, 8.0, 7.0, 6.0, 5.0], 6, 5, 0.001)
    assert not lda.converged(hist, 6, None, None)


def test_fit_to_convergence_matches_a_plain_loop(spark):
    import hashlib
    import os

    from cohortia.functions.hashing import bkdr_hash_py
    from cohortia.plans import topics, vectors
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.001")
    rows = vectors.vectorize_user_docs(spark, folder).collect()
    terms = sorted({r["term"] for r in rows}, key=lambda t: t.encode("utf-8"))
    index = {t: i for i, t in enumerate(terms)}
    docs = {}
    for r in rows:
        docs.setdefault(r["uid"], {})[index[r["term"]]] = r["weight"]
    held = {u: d for u, d in docs.items() if bkdr_hash_py(u) % 10 == 0}
    train = {u: d for u, d in docs.items() if bkdr_hash_py(u) % 10 != 0}
    counts = np.array([[(int(hashlib.md5(f"1234:{k}:{t}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
                        for t in terms] for k in range(12)])
    history = []
    for p in range(30):
        _, counts, _ = _brute(counts, train)
        _, _, scores = _brute(counts, held)
        history.append(sum(scores.values()) / sum(sum(d.values()) for d in held.values()))
        if p + 1 > 5 and abs(history[-1] - history[-2]) / abs(history[-2]) <= 0.001:
            break
    got = [r["perplexity"] for r in topics.lda_fit_to_convergence(spark, folder).orderBy("pass").collect()]
    assert len(got) == len(history)
    assert got == pytest.approx(history, rel=1e-9)


def test_learned_topics_pair_with_the_closest_earlier_topic(spark):
    from cohortia.operators.matching import align_topics

    schema = "topic_id int, term string, prob double"
    learned = spark.createDataFrame([(0, "a", 1.0), (1, "a", 0.5), (1, "b", 0.5), (2, "new", 1.0)], schema)
    earlier = spark.createDataFrame([(0, "b", 0.0), (1, "a", 0.75), (1, "b", 0.25), (2, "b", 1.0)], schema)
    got = [tuple(r) for r in align_topics(learned, earlier, 3).orderBy("learned_topic").collect()]
    # Topics 0 and 1 are equally near to earlier topic 1; topic 2 shares no term; earlier topic 0 has no mass.
    assert got == [(0, 1, 0.25, True), (1, 1, 0.25, False), (2, 1, 1.0, False)]


def test_inference_needs_little_more_memory_with_more_topics():
    import tracemalloc

    from cohortia.functions import cvb0

    # Made-up documents of 1 to 400 terms.
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 400, size=1_000)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    idx, x = rng.integers(0, 500, size=offsets[-1]), rng.random(offsets[-1])
    phi = rng.random((48, 500))
    tracemalloc.start()
    theta, _, _ = cvb0.infer(phi, offsets, idx, x, ALPHA, ITERS)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(theta.sum(axis=1), 1.0)
    assert peak < len(idx) * 48 * 8 / 4  # one value per entry and topic would take four times as much


def test_parts_of_a_corpus_keep_their_own_terms(spark):
    _, docs = _toy()
    part = _corpus(spark, docs).where(F.col("doc_id") == "d3")
    assert {r["term_id"]: r["weight"] for r in part.entries().collect()} == docs["d3"]
    assert {r["term_id"] for r in part.term_blocks.collect()} == set(docs["d3"])


def test_a_small_part_of_a_corpus_needs_few_blocks(spark):
    # Made-up documents of two terms each, in 20 blocks.
    docs = {f"d{i}": {i: 1.0, i + 1: 2.0} for i in range(30)}
    corpus = _corpus(spark, docs)
    part = corpus.where(F.col("doc_id").isin("d3", "d4", "d5"))
    assert corpus.blocks == 20 and part.blocks == spark.sparkContext.defaultParallelism
    assert part.docs.filter(F.col("block") >= part.blocks).count() == 0
    assert {(r["doc_id"], r["term_id"]): r["weight"] for r in part.entries().collect()} == {
        (d, t): x for d in ("d3", "d4", "d5") for t, x in docs[d].items()}


def test_users_are_packed_as_their_unit_vectors(spark, sf001):
    from cohortia.plans import topics

    tc = topics.topic_corpus(spark, sf001)
    packed = {(r["doc_id"], r["term_id"]): r["weight"] for r in tc.everyone.entries().collect()}
    assert packed == {(r["uid"], r["term_id"]): r["weight"] for r in tc.vectors.collect()}


def test_reading_a_block_holds_its_model_rows_once():
    terms, k = 50_000, 12
    rows = pa.table({"term_id": pa.array(range(terms), pa.int32())} | {f"c{t}": np.ones(terms) for t in range(k)})
    docs = pa.table({"doc_id": ["a"], "indices": pa.array([[3]], pa.list_(pa.int32())), "values": [[1.0]]})
    tracemalloc.start()
    try:
        phi = cvb0.read_block(docs, rows, np.full(k, float(terms)), 1e-4, terms)[1]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.allclose(phi, 1 / terms)
    assert peak < 1.5 * phi.nbytes


def test_terms_without_probability_add_nothing():
    phi = np.array([[0.5, 0.0], [0.5, 0.0]])
    theta, _, ratio = cvb0.infer(phi, np.array([0, 2, 3]), np.array([0, 1, 1]), np.ones(3), 1e-4, 3)
    assert theta.tolist() == [[0.5, 0.5], [0.5, 0.5]] and ratio[1:].tolist() == [0.0, 0.0]
