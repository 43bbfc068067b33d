"""Own starts, several models side by side, fading updates and the choice of the topic count."""

import hashlib
import os

import numpy as np
import pytest
from cohortia.operators import lda
from cohortia.plans import topics
from tests.test_lda import ALPHA, ETA, ITERS, _brute, _corpus, _model, _toy


def plain_theta(phi, terms, theta, rounds):
    for _ in range(rounds):
        g = {t: phi[:, t] * (theta + ALPHA) for t in terms}
        s = sum(x * g[t] / g[t].sum() for t, x in terms.items())
        theta = s / s.sum()
    return theta


def test_documents_continue_from_their_own_start(spark):
    counts, docs = _toy()
    phi = (counts + ETA) / (counts.sum(axis=1, keepdims=True) + ETA * counts.shape[1])
    own = {"d1": ([0.7, 0.2, 0.1], 2), "d3": ([0.0, 0.0, 1.0], 0), "d4": (None, 5)}
    starts = spark.createDataFrame([(d, *v) for d, v in own.items()], "doc_id string, start array<double>, rounds int")
    got = lda.doc_mixtures(_corpus(spark, docs).starting_at(starts), _model(spark, counts), ALPHA, ETA, ITERS).collect()
    assert len(got) == len(docs)
    for r in got:
        start, rounds = own.get(r["doc_id"], (None, ITERS))
        want = plain_theta(phi, docs[r["doc_id"]], np.array(start or [1 / 3] * 3), rounds)
        assert r["theta"] == pytest.approx(want, abs=1e-12)


def test_models_side_by_side_equal_each_alone(spark):
    counts, docs = _toy(k=3)
    corpus, columns = _corpus(spark, docs), _model(spark, counts).counts
    both = lda.side_by_side(columns, counts.shape[1], (2, 3))
    trained = {r["term_id"]: r for r in lda.lda_train_pass(corpus, both, ALPHA, ETA, ITERS).collect()}
    scores = {r["topics"]: r["perplexity"] for r in lda.perplexity_by_size(corpus, both, ALPHA, ETA, ITERS).collect()}
    for size, first in ((2, 0), (3, 2)):
        _, new, score = _brute(counts[:size], docs)
        for t, r in trained.items():
            assert [r[f"c{first + k}"] for k in range(size)] == pytest.approx(new[:, t], abs=1e-12)
        assert scores[size] == pytest.approx(sum(score.values()) / sum(sum(d.values()) for d in docs.values()), rel=1e-10)
