"""Operators that compare, filter or sample rows, and the pipeline."""

import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

import corpus_pipeline
from cohortia.llm import jaccard, mixing, neighbours, segments, urls
from cohortia.llm.components import components
from tests.llm.rows import odd_documents, words

ROOT = os.environ["TEST_DATA_DIR"]


def brute_components(rows, size=4, percent=85):
    sets, root = {}, {}
    for doc, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w)} if 0 < len(w) < size else {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}
        root[doc] = doc
    find = lambda x: x if root[x] == x else find(root[x])
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {d: (len(s), find(d)) for d, s in sets.items()}


def edited(seed, n, changes):
    out = words(seed, n).split()
    for k in range(changes):
        out[(k * 37 + seed) % n] = f"edit{seed}x{k}"
    return " ".join(out)


def test_near_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 7)
    monkeypatch.setattr(jaccard, "OUTLINE_BLOCK", 11)
    base = words(1, 120).split()
    rows = [(1000 - i, " ".join(base[:40 + 2 * (i % 40)] + [f"own{i}"] + base[41 + 2 * (i % 40):])) for i in range(60)]
    rows += [(i, edited(i % 9, 30 + i, i % 4)) for i in range(1, 120)]
    rows += [(2000 + i, " ".join(base[:k])) for i, k in enumerate(range(1, 40))]
    rows += [(3000, None), (3001, ""), (3002, "A b"), (3003, "a B"), (3004, "a b c d"), (3005, "A B C D")]
    got = jaccard.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_components(rows)


def test_a_large_family_that_only_its_base_holds_together(spark):
    # Every text differs from the base in one word, which leaves 51 of 61 shingles, and from each other text in two.
    base = words(1, 60).split()
    rows = [(i, " ".join(base[:i % 50 + 5] + [f"own{i}"] + base[i % 50 + 6:])) for i in range(1, 5000)]
    docs = spark.createDataFrame([*rows, (5000, " ".join(base)), (5001, words(2, 60))], "doc_id long, text string")
    got = jaccard.jaccard_components(docs, size=5, percent=80).groupBy("component_id").count().collect()
    assert {tuple(r) for r in got} == {(1, 5000), (5001, 1)}


def test_outlines_never_rule_out_a_link():
    rng = np.random.default_rng(6)
    for _ in range(300):
        a = np.unique(rng.integers(0, 2**63, int(rng.integers(1, 400))).astype(np.uint64))
        b = np.unique(np.concatenate([a[rng.integers(0, len(a) // 5 + 1):], rng.integers(0, 2**63, len(a) // 9).astype(np.uint64)]))
        if len(b):
            first, second = (np.frombuffer(o, np.uint8) for o in jaccard._outlines(
                np.concatenate([a, b]), np.array([len(a), len(b)])).to_pylist())
            size = min(len(first), len(second))
            folded = [np.bitwise_xor.reduce(o.reshape(-1, size)) for o in (first, second)]
            assert np.unpackbits(folded[0] ^ folded[1]).sum() <= len(np.setxor1d(a, b))


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(4)
    for _ in range(1500):
        n = int(rng.integers(1, 300))
        a = rng.integers(0, 2**63, n).astype(np.uint64)
        cut, add = rng.integers(0, n // 6 + 1, 2)
        b = np.concatenate([a[cut:], rng.integers(0, 2**63, add).astype(np.uint64)])
        both = len(np.intersect1d(a, b))
        if both < len(a) + len(b) - both and 100 * both >= 85 * (len(a) + len(b) - both):
            owner, found = segments.signatures(np.concatenate([a, b]), np.array([len(a), len(b)]), 85)
            assert len(np.intersect1d(found[owner == 0], found[owner == 1]))


def test_signatures_travel_in_few_bytes_and_meet_again():
    rng = np.random.default_rng(8)
    key = rng.integers(-2**63, 2**63 - 1, 500)
    held = [(np.repeat(key[i::2], 400), rng.integers(0, 2**63, 250 * 400).astype(np.uint64) * np.uint64(2)) for i in (0, 1)]
    held[1][1][:300] = held[0][1][:300]  # one text of each part; the rest is in one text only
    held[1][1][400:410] = held[0][1][300:310]
    batches = [pa.Table.from_batches([jaccard._packed([part], 3)]) for part in held]
    assert sum(b.nbytes for b in batches) < 6 * 200_000
    rows = pa.concat_tables(batches)
    found = [jaccard._cells(rows.filter(pc.equal(rows["group"], g))).to_pylist() for g in range(3)]
    pairs = [{key[0], key[1]}, {key[0], key[3]}]
    assert {(r["key"], r["cell"]) for part in found for r in part} == {(k, min(pair)) for pair in pairs for k in pair}


def test_only_likely_rows_go_into_a_join(spark):
    rows = spark.range(-20_000, 20_000).withColumn("text", F.lit("any"))
    wanted = spark.range(-20_000, 20_000, 40)
    likely = {r["id"] for r in jaccard._likely(rows, wanted, "id").collect()}
    assert likely >= set(range(-20_000, 20_000, 40)) and len(likely) < 1_100


def test_near_copies_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = jaccard.jaccard_components(docs)
    assert found.count() == docs.count()
    by = {r["doc_id"]: r for r in found.where("doc_id IS NOT NULL").collect()}
    assert by[2]["component_id"] == 1 and by[3]["component_id"] == 3 and by[3]["n_shingles"] == 0
    assert by[11]["component_id"] == 10
    left = jaccard.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {None, 1, 3, 4, 5, 6, 7, 8, 9, 10}
    assert jaccard.jaccard_components(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    pairs = chain.union(spark.createDataFrame([(900, 905), (905, 901), (950, 950)], "a long, b long"))
    got = {r["node"]: r["component"] for r in components(pairs).collect()}
    assert got == {**{i: 1 for i in range(1, 301)}, 900: 900, 901: 900, 905: 900}


def test_neighbours_against_brute_force(spark):
    folder = os.path.join(ROOT, "sf0.1")
    rows = [(r["vec_id"], np.array(r["embedding"], float)) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    ids, x = np.array([r[0] for r in rows]), np.stack([r[1] / np.linalg.norm(r[1]) for r in rows])
    found = {}
    for r in neighbours.embedding_neighbours(spark, folder).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    hits = 0
    for q in np.flatnonzero(ids % 50 == 0):
        score = x @ x[q]
        score[q] = -2
        best = np.lexsort((ids, -score))[:5]
        mine = found[ids[q]]
        assert sorted(mine) == [1, 2, 3, 4, 5]
        assert all(math.isclose(s, score[np.flatnonzero(ids == v)[0]], abs_tol=1e-12) for v, s in mine.values())
        hits += len({v for v, _ in mine.values()} & set(ids[best]))
    assert hits >= 0.95 * 5 * len(found)


def test_neighbours_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]),
            (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [1.0]), (9, [-1e300, 0.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("shard", F.lit("x"))
    got = [tuple(r) for r in neighbours.nearest(vectors, vectors.where("vec_id IN (0, 5)"), 3).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 0.0)]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_host_path_and_listed_rules(spark):
    rows = [
        (1, "https://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"),
        (2, "http://a.net/de/", "a.net", "/de/", "net/", "block"), (3, "x://net", "net", "", None, "allow"),
        (4, "h://example.com/de/1", "example.com", "/de/1", "example.com/de/", "block"),
        (5, "h://b.org/fr/", "b.org", "/fr/", "org/fr/", "allow"), (6, None, "", "", None, "allow"),
        (7, "no scheme", "", "", None, "allow"), (8, "a://b?c/d://e", "b", "", None, "allow"),
        (9, "h://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
    ]
    pages = spark.createDataFrame([(r[0], r[1], "clash") for r in rows], "page_id long, url string, host string")
    labels = spark.createDataFrame([], "url string, bad boolean")
    got = {tuple(r) for r in urls.judge_urls(pages, labels).collect()}
    assert got == {(r[0], *r[2:]) for r in rows}


def test_mined_rules_are_the_shortest_confident_ones(spark):
    rows = [(f"http://casino.x{i}.com/play/{i}", True) for i in range(30)]
    rows += [(f"http://shop.x{i}.com/play/{i}", False) for i in range(30)] + [("http://casino.y.com/", None), (None, True)]
    labelled = spark.createDataFrame(rows, "url string, bad boolean")
    assert [r["tokens"] for r in urls.mine_rules(labelled).collect()] == [["host:casino"]]
    pages = spark.createDataFrame([(1, "http://casino.z.com/"), (2, "http://z.com/play/")], "page_id long, url string")
    assert {r["page_id"]: r["verdict"] for r in urls.judge_urls(pages, labelled).collect()} == {1: "block", 2: "allow"}


def test_a_rule_may_need_four_tokens(spark):
    four = ["a", "b", "c", "d"]
    rows = [("http://h/" + "/".join(four), True)] * 30
    rows += [("http://h/" + "/".join(x for x in four if x != left), False) for left in four for _ in range(30)]
    mined = urls.mine_rules(spark.createDataFrame(rows, "url string, bad boolean")).collect()
    assert [r["tokens"] for r in mined] == [["path:a", "path:b", "path:c", "path:d"]]


def test_mined_rules_equal_a_search_of_all_combinations(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        found = [x for x in "abcdef" if rng.random() < 0.5]
        found += ["g"] if "a" in found else []  # always together
        rows.append((found, rng.random() < (0.95 if {"a", "b"} <= set(found) or {"c", "d", "e"} <= set(found) else 0.2)))
    rows = [r for r in rows if r[0]]
    expected = {}
    for size in range(1, 8):
        for combo in itertools.combinations("abcdefg", size):
            labels = [bad for found, bad in rows if set(combo) <= set(found)]
            if sum(labels) >= 8 and sum(labels) >= 0.8 * len(labels) and not any(set(e) < set(combo) for e in expected):
                expected[combo] = sum(labels) / len(labels)
    labelled = spark.createDataFrame([("://?" if not f else ":///" + "/".join(f), bad) for f, bad in rows], "url string, bad boolean")
    got = {tuple(t.removeprefix("path:") for t in r["tokens"]): r["confidence"] for r in urls.mine_rules(labelled).collect()}
    assert got == expected and any(len(rule) > 1 for rule in expected)


def test_a_long_bad_url_stored_often_is_mined_quickly(spark):
    long = "http://news.example/" + "-".join(f"word{i}x" for i in range(40))
    rows = [(long, True)] * 10 + [(f"http://news.example/word{i % 5}x", False) for i in range(50)]
    mined = [r["tokens"] for r in urls.mine_rules(spark.createDataFrame(rows, "url string, bad boolean")).collect()]
    single = {t for rule in mined if len(rule) == 1 for t in rule}
    assert single == {f"path:word{i}x" for i in range(5, 40)}
    assert {tuple(rule) for rule in mined if len(rule) > 1} == {
        (f"path:word{i}x", f"path:word{j}x") for i in range(5) for j in range(i + 1, 5)}


def test_mixture_reaches_its_weights(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"))
    mixed = mixing.mix_sources(docs, weights={"a": 3.0, "b": 1.0}, number_col="copy")
    n = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["a"] - 30_000) < 900 and abs(n["b"] - 10_000) < 500
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()
    # Repetitions follow the Poisson distribution with mean 3.
    times = mixed.where("source = 'a'").groupBy("doc_id").count().groupBy("count").agg(F.count("*").alias("n")).collect()
    for r in times:
        share = math.exp(-3) * 3 ** r["count"] / math.factorial(r["count"])
        assert abs(r["n"] / 10_000 - share) < 0.02
    again = mixing.mix_sources(docs, weights={"a": 3.0, "b": 1.0}, number_col="copy")
    assert again.exceptAll(mixed).count() == 0


def test_mixture_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0 == mixing.mix_sources(docs, weights={}).count()
    rare = spark.createDataFrame([(1, "a")] + [(i, "b") for i in range(2, 2000)], "doc_id long, source string")
    assert 800 < mixing.mix_sources(rare, weights={"a": 1, "b": 1}).where("source = 'a'").count() < 1200


def test_pipeline_of_odd_rows(spark):
    docs = odd_documents(spark).withColumn("n_chars", F.length("text").cast("long"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns, name
        assert stage(spark, docs.limit(0), "").count() == 0, name
    assert corpus_pipeline.encoded(spark, docs, "").where("NOT intact").count() == 0


def test_pipeline_drops_a_copy_with_a_fifth_of_new_text(spark):
    rows = [(1, words(1, 300)), (2, words(1, 300) + " " + words(2, 60)), (3, words(3, 300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.one_of_each(spark, docs, "").collect()} == {1, 3}


def test_pipeline_runs_through(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    assert out.count() > 50 and out.where("NOT intact OR n_tokens = 0").count() == 0
