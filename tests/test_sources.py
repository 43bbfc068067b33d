"""Catalogue and match-model line parsing against a plain Python parse of the same lines."""

import glob
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from cohortia.plans import store
from cohortia.sources import catalog
from tests.conftest import data_root


def _catalogue_by_hand(rows):
    out = {}
    for line_no, text in sorted(rows):
        if not text.strip():
            continue
        quoted = re.sub(r'([{,]\s*)([A-Za-z_]\w*)\s*:', r'\1"\2":', text)
        try:
            obj = json.loads(quoted)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        cid = obj.get("classId")
        if isinstance(cid, str) and re.fullmatch(r"-?[0-9]+", cid):
            cid = int(cid)
        if isinstance(cid, bool) or not isinstance(cid, int):
            continue
        kws = obj.get("keyWords")
        if not isinstance(kws, list) or not kws or cid in out:
            continue
        out[cid] = (obj.get("className"), [part for k in kws for part in str(k).split(",")])
    return out


def _match_model_by_hand(rows):
    out = {}
    for line_no, text in sorted(rows):
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("segmentMap"), list):
            continue
        tid = obj.get("id")
        if isinstance(tid, bool) or not isinstance(tid, int) or tid in out:
            continue
        entries = obj["segmentMap"]
        if entries:
            key, score = next(iter(entries[0].items()))
            out[tid] = (int(key), float(score))
        else:
            out[tid] = (None, None)
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_catalogue_matches_hand_parse(spark, scale):
    lines = spark.read.parquet(os.path.join(data_root(), scale, "segment_feed.parquet"))
    got = {r["segment_id"]: (r["name"], list(r["keywords"])) for r in catalog.segment_catalog_load(lines).collect()}
    assert got == _catalogue_by_hand([(r["line_no"], r["line"]) for r in lines.collect()])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_match_model_matches_hand_parse(spark, scale):
    lines = spark.read.parquet(os.path.join(data_root(), scale, "match_model_feed.parquet"))
    got = {r["topic_id"]: (r["segment_id"], r["score"]) for r in catalog.match_model_load(lines).collect()}
    assert got == _match_model_by_hand([(r["line_no"], r["line"]) for r in lines.collect()])


def test_catalogue_edge_lines(spark):
    # Made-up catalogue lines for the test: quoted and bare ids, a comma inside a keyword, a repeated
    # id, an empty list, a truncated line, a blank line and a non-integer id.
    rows = [
        (1, '{classId:7,className:"Cars",keyWords:["auto,motor","auto"]}'),
        (2, '{classId:"8",className:"Pets",keyWords:["Dog"]}'),
        (3, '{classId:7,className:"Again",keyWords:["x"]}'),
        (4, '{classId:9,className:"Empty",keyWords:[]}'),
        (5, '{classId:10,className:"Cut",keyWords:["'),
        (6, "   "),
        (7, '{classId:"x1",className:"Bad",keyWords:["y"]}'),
    ]
    lines = spark.createDataFrame(rows, "line_no long, line string")
    segments, rejected = catalog.segment_catalog_parse(lines)
    got = {r["segment_id"]: (r["name"], list(r["keywords"])) for r in segments.collect()}
    assert got == {7: ("Cars", ["auto", "motor", "auto"]), 8: ("Pets", ["Dog"])}
    reasons = {r["line_no"]: r["reason"] for r in rejected.collect()}
    assert reasons == {3: "duplicate_id", 4: "empty_keywords", 5: "unparseable", 6: "blank", 7: "bad_class_id"}


def test_snapshots_are_versioned_and_half_written_ones_ignored(spark, tmp_path):
    from cohortia.sources import snapshot

    root = str(tmp_path / "models")
    assert snapshot.latest_snapshot(spark, root) is None
    first = spark.createDataFrame([(0, "a", 1.0)], "topic_id int, term string, weight double")
    second = spark.createDataFrame([(0, "a", 2.0), (1, "b", 0.0)], "topic_id int, term string, weight double")
    v1 = snapshot.save_snapshot(spark, root, {"topics": first}, {"note": "one"})
    v2 = snapshot.save_snapshot(spark, root, {"topics": second})
    snapshot.write_snapshot_tables(spark, root, {"topics": first})
    assert snapshot.list_versions(spark, root) == [1, 2]
    tables, manifest = snapshot.load_snapshot(spark, root)
    assert manifest["version"] == 2 and sorted(map(tuple, tables["topics"].collect())) == [(0, "a", 2.0), (1, "b", 0.0)]
    old, meta = snapshot.load_snapshot(spark, root, 1)
    assert meta["meta"] == {"note": "one"} and [tuple(r) for r in old["topics"].collect()] == [(0, "a", 1.0)]
    assert v1 != v2


def test_kv_text_export_writes_crlf_lines_that_read_back(spark, tmp_path):
    import glob

    from cohortia.sources import kv_text

    # Made-up documents for the test: an empty text, non-ASCII text and a key with a space.
    docs = spark.createDataFrame([("u1", "alpha beta"), ("u 2", ""), ("u3", "ünï cødé")], "uid string, text string")
    out = str(tmp_path / "lines")
    lines = kv_text.kv_text_export(docs, out)
    assert sorted(r["line"] for r in lines.collect()) == sorted(["u1,alpha beta", "u 2,", "u3,ünï cødé"])
    raw = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{out}/part-*")))
    assert raw.count(b"\r\n") == 3 and raw.replace(b"\r\n", b"").count(b"\n") == 0
    read = kv_text.read_kv_text_lines(spark, out, "part-*").withColumn("line_no", F.lit(1).cast("long"))
    back = {(r["key"], r["value"]) for r in kv_text.kv_text_ingest(read, "part-").collect()}
    assert back == {("u1", "alpha beta"), ("u3", "ünï cødé")}


def test_match_model_needs_a_json_integer_id(spark):
    # Made-up match model lines for the test: a quoted id, a fractional id, a repeated id, an empty
    # list, a segment line and a broken line.
    rows = [
        (1, '{"id":"5","segmentMap":[{"9":0.5}]}'),
        (2, '{"id":6.5,"segmentMap":[{"9":0.5}]}'),
        (3, '{"id":7,"segmentMap":[{"4":0.25},{"9":0.125}]}'),
        (4, '{"id":7,"segmentMap":[{"8":0.9}]}'),
        (5, '{"id":8,"segmentMap":[]}'),
        (6, '{"id":4,"topicMap":[{"7":0.25}]}'),
        (7, '{"id":9,"segmentMap":[{"1":'),
    ]
    lines = spark.createDataFrame(rows, "line_no long, line string")
    got = {r["topic_id"]: (r["segment_id"], r["score"]) for r in catalog.match_model_load(lines).collect()}
    assert got == {7: (4, 0.25), 8: (None, None)}
    assert got == _match_model_by_hand(rows)


def test_a_topic_without_weight_gets_an_empty_description(spark):
    top = spark.createDataFrame([(0, "b", 0.25, 2), (0, "a", 0.75, 1)], "topic_id int, term string, prob double, rank int")
    topics = spark.createDataFrame([(0,), (1,), (1,)], "topic_id int")
    got = {r["topic_id"]: r["line"] for r in catalog.topic_description_lines(top, topics).collect()}
    assert got == {0: "{id:0,topN:[{a:0.7500000000},{b:0.2500000000}]}", 1: "{id:1,topN:[]}"}


def test_reconciliation_writes_every_key_that_it_counts(spark, sf001):
    days = store.store_log_reconciliation(spark, sf001).collect()
    folder = spark.conf.get("spark.cohortia.output.dir")
    last = max(glob.glob(f"{folder}/**/disagreeing_keys", recursive=True), key=os.path.getmtime)
    written = spark.read.parquet(last).groupBy("reason").count().collect()
    reasons = ("missing_in_store", "missing_in_log", "url_differs")
    assert {r["reason"]: r["count"] for r in written} == {r: n for r in reasons if (n := sum(d[r] for d in days))}
    assert all(d["log_keys"] - d["missing_in_store"] == d["store_keys"] - d["missing_in_log"] for d in days)
