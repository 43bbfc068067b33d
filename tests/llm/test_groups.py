"""Clustering, the preference classifier and spelling variants against plain versions."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortia.llm import centroids, preference, spelling
from tests.llm.rows import odd_documents

ROOT = os.environ["TEST_DATA_DIR"]


def plain_clusters(vectors, start, rounds):
    c = start.copy()
    nearest = lambda: np.stack([((vectors - k) ** 2).sum(axis=1) for k in c], axis=1)
    for _ in range(rounds):
        at = nearest().argmin(axis=1)
        c = np.stack([vectors[at == k].sum(axis=0) // (at == k).sum() if (at == k).any() else c[k] for k in range(len(c))])
    return nearest().argmin(axis=1), nearest().min(axis=1), c


@pytest.mark.parametrize("spread", [4, 200])
def test_clusters_equal_a_plain_loop(spark, spread):
    rng = np.random.default_rng(spread)
    middles = rng.integers(-500, 500, (6, 8))
    vectors = middles[rng.integers(0, 6, 400)] + rng.integers(-spread, spread, (400, 8))
    vectors[50:60] = vectors[49]
    start = np.concatenate([vectors[:6], vectors[:1], np.full((1, 8), 90_000)])  # a tie and a centroid without vectors
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    got, last = centroids.cluster_vectors(table, start, 4)
    at, distance, want = plain_clusters(vectors, start, 4)
    assert sorted(tuple(r) for r in got.collect()) == list(zip(range(400), at.tolist(), distance.tolist()))
    assert (last == want).all()


def test_cells_decide_clear_cases_without_the_vectors():
    rng = np.random.default_rng(3)
    start = np.array([[0] * 8, [1000] * 8])
    vectors = start[rng.integers(0, 2, 500)] + rng.integers(-20, 20, (500, 8))
    cuts = np.quantile(vectors, np.arange(1, centroids.CELLS) / centroids.CELLS, axis=0).T
    import pyarrow as pa
    rows = pa.RecordBatch.from_arrays([pa.array(range(500)), pa.array(vectors.tolist())], ["row", "vector"])
    judged = next(centroids._judge(start, cuts)(centroids._approximate(cuts)(iter([rows]))))
    only = judged.column("only").to_numpy()
    assert (only == (vectors[:, 0] > 500)).all()


def test_integer_vectors_of_odd_rows(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [1.0]), (6, [float("inf"), 0.0]),
            (7, [1e30, 0.0]), (None, [1.0, 1.0]), (1, [0.5, -0.001])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("vector", F.lit("clash"))
    got = [tuple(r) for r in centroids.integer_vectors(table, "vec_id", "embedding", 2, 256).collect()]
    assert got == [(1, [128, -1]), (None, [256, 256]), (1, [128, -1])]


def test_dual_coordinate_descent_finds_the_widest_margin():
    ends, column = np.array([1, 2, 4, 6]), np.array([0, 0, 0, 1, 0, 1])
    value = np.array([3.0, 1.0, 3.0, 2.0, 1.0, 2.0])
    how = preference.Training(cost=1e6, rounds=5000)
    w, b = preference.fit_hinge(ends, column, value, np.array([True, False, True, False]), 2, how)
    assert np.allclose([w[0], w[1]], [1, 0], atol=0.05) and abs(np.sum(w * [2, 0]) + b) < 0.3


def test_ngram_sets_stay_inside_their_text():
    texts = [b"a b", b"", b"b a", b"a b a b"]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    owner, bucket = preference.ngram_sets(data, ends, 1 << 30)
    alone = [preference.ngram_sets(np.frombuffer(t, np.uint8), np.array([len(t)]), 1 << 30)[1].tolist() for t in texts]
    assert [bucket[owner == i].tolist() for i in range(4)] == alone and alone[1] == [] and alone[0] != alone[2]


def test_preference_on_held_out_documents(spark):
    folder = os.path.join(ROOT, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL").select("doc_id", "quality")
    found = preference.document_preference(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(found) > 80 and sum(r["predicted"] == r["quality"] for r in found) >= 0.97 * len(found)
    assert {r["quality"] for r in found} == {0, 1}


def test_preference_of_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, True), (2, True), (7, False), (9, None), (99, True)], "doc_id long, good boolean")
    model = preference.train_preference(docs, labels)
    scored = preference.score_preference(docs, model, ["doc_id", "key", "k0"])
    assert scored.columns == ["doc_id", "key", "k0", "score"] and scored.count() == docs.count()
    score = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert score[1] > 0.5 > score[7] and score[3] == score[4] and 0 <= score[4] <= 1
    nothing = preference.train_preference(docs, labels.limit(0))
    assert {r["score"] for r in preference.score_preference(docs, nothing, ["doc_id"]).collect()} == {0.5}
    assert preference.score_preference(docs.limit(0), model, ["doc_id"]).count() == 0


def plain_neighbours(n):
    """Words one edit apart: they are equal once a letter is masked, or once the longer one loses a letter."""
    masked, near = {}, {w: set() for w in n}
    for w in n:
        for i in range(len(w)):
            masked.setdefault((i, w[:i], w[i + 1:]), []).append(w)
            less = w[:i] + w[i + 1:]
            if less in n:
                near[w].add(less)
                near[less].add(w)
    for same in masked.values():
        for a, b in itertools.combinations(same, 2):
            near[a].add(b)
            near[b].add(a)
    return near


def plain_groups(n, times=5):
    near, form = plain_neighbours(n), {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best is not None and n[best] >= times * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return out


@pytest.mark.parametrize("cell", [20_000, 30])
def test_spelling_groups_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    rng = random.Random(cell)
    n = {}
    for _ in range(250):
        w = "".join(rng.choice("abcdeé") for _ in range(rng.randint(3, 6)))
        n[w] = rng.choice([5, 6, 30, 160, 900, 5000])
    n |= {"a": 5, "ab": 30, "b": 900, "x" * 3000: 5, "x" * 3001: 25, "中文字": 5, "中文": 25}
    table = spark.createDataFrame(list(n.items()), "word string, n long")
    assert {tuple(r) for r in spelling.spelling_groups(table).collect()} == plain_groups(n)


def test_words_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "Élan ÉLAN x2Y"), (2, None), (3, ""), (None, "Élan"), (1, "Élan")], "doc_id long, text string")
    runs = spelling.letter_runs(docs.withColumn("word", F.lit("clash")))
    assert sorted((r["doc_id"] or 0, r["word"]) for r in runs.collect()) == [
        (0, "Élan"), (1, "x"), (1, "y"), (1, "Élan"), (1, "Élan"), (1, "Élan")]
    assert {tuple(r) for r in spelling.frequent_words(runs, 4, 3).collect()} == {("Élan", 4)}
    assert spelling.spelling_groups(spelling.frequent_words(runs, 9, 9)).count() == 0
    assert spelling.frequent_words(spelling.letter_runs(odd_documents(spark)), 6, 4).count() > 0
