"""Malformed lines and borderline values.  All inputs here are made up, some deliberately broken."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortia.functions.formats import epoch_millis, hour_start, parse_long
from cohortia.operators import keyed, quality, reports, vectorize
from cohortia.operators.lda import converged
from cohortia.sources import catalog, kv_text, store_keys


def lines(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts, 1)), "line_no long, line string")


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_match_model_skips_every_malformed_line(spark):
    model = lines(spark, '{"id":1,"segmentMap":[{"7":0.5},{"8":0.1}]}', '{"id":2,"segmentMap":[{}]}',
                  '{"id":3,"segmentMap":[{"x":0.5}]}', '{"id":99999999999,"segmentMap":[{"7":0.5}]}',
                  '{"id":4,"segmentMap":[{"7":0.5}]} trailing', '{"id":5,"segmentMap":[]}', "", '{"id":6',
                  '{"id":8,"segmentMap":[{"7":0.5}]},{"id":9}', '{"id":7,"topicMap":[{"1":0.5}]}')
    best, skipped = catalog.match_model_parse(model)
    assert {tuple(r) for r in best.collect()} == {(1, 7, 0.5), (5, None, None)}
    assert skipped.first()[0] == 8


def test_catalogue_rejects_what_does_not_parse(spark):
    feed = lines(spark, '{classId:1,className:"A",keyWords:["a,b"]}', '{classId:12345678901234567890123,className:"B",keyWords:["a"]}',
                 '{classId:2,className:"C",keyWords:["a"]} x', '{classId:"3",className:"D",keyWords:["c"]}')
    good, rejected = catalog.segment_catalog_parse(feed)
    assert {(r["segment_id"], tuple(r["keywords"])) for r in good.collect()} == {(1, ("a", "b")), (3, ("c",))}
    assert {(r["line_no"], r["reason"]) for r in rejected.collect()} == {(2, "bad_class_id"), (3, "unparseable")}


def test_integers_use_the_whole_range(spark):
    texts = ["9223372036854775807", "-9223372036854775808", "9223372036854775808", "+7", "7\n", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_long(F.col("t"))).collect()] == [2**63 - 1, -(2**63), None, 7, None, None, None]


def test_cell_checks_read_to_the_end(spark):
    cells = spark.createDataFrame([("u", "ac", 1, "12\n"), ("u", "m", 1, "3\n"), ("u", "ac", 2, "12")],
                                  "row_key string, qualifier string, version long, value string")
    good, bad = quality.profile_cell_checks(cells)
    assert [r["version"] for r in good.collect()] == [2]
    assert {r["reason"] for r in bad.collect()} == {"bad_ac", "bad_m"}


def test_small_user_counts_are_exact(spark):
    log = spark.range(40_000).select(F.concat(F.lit("p"), (F.col("id") % 400)).alias("url"), F.col("id").cast("string").alias("uid"))
    assert reports.approx_distinct_users_per_url(log.union(log)).where("users_estimate <> 100").count() == 0


def test_single_term_is_not_pruned(spark):
    tf = spark.createDataFrame([("d1", 0, 2), ("d2", 0, 1)], "doc_id string, term_id int, tf int")
    assert vectorize.prune_high_df(tf, 3.0).count() == 2


def test_training_without_held_out_users_does_not_stop_early():
    assert not converged([None, None], 9, 5, 0.1)


def test_hours_and_keys_ignore_the_session_zone(spark, new_york):
    times = [datetime(2025, 3, 9, 2, 30, 1, 5000), datetime(2025, 11, 2, 1, 59), datetime(1969, 12, 31, 23, 59, 59, 999000)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    key = store_keys.encode_action_key(F.lit(1), F.col("ts"), F.lit("u"))
    rows = df.select("ts", hour_start(F.col("ts")).alias("h"), epoch_millis(F.col("ts")).alias("ms"), key.alias("row_key"))
    for r in store_keys.action_key_decode(rows.withColumnRenamed("ts", "was")).collect():
        assert r["h"] == r["was"].replace(minute=0, second=0, microsecond=0) and r["ts"] == r["was"]
        assert r["ms"] == round((r["was"] - datetime(1970, 1, 1)).total_seconds() * 1000)


def test_key_prefixes_are_ranges(spark):
    keys = [b"\x01", b"\x01\xff", b"\x01\xff\x00", b"\x02", b"\xff", b"\xff\xffz", b"\x00"]
    df = spark.createDataFrame([(bytearray(k),) for k in keys], "k binary")
    for prefix in (b"\x01", b"\x01\xff", b"\xff", b"\xff\xff", b""):
        found = {bytes(r[0]) for r in keyed.key_prefix_scan(df, "k", prefix).collect()}
        assert found == {k for k in keys if k.startswith(prefix)}


@pytest.mark.parametrize("rows", [[], [("a", 1), ("b", 2)]])
def test_sequencefile_of_any_size(spark, tmp_path, rows):
    df = spark.createDataFrame(rows, "k string, v int")
    kv_text.write_sequencefile(df, str(tmp_path / "out"), "k", "v")
    assert sorted(map(tuple, kv_text.read_sequencefile(spark, str(tmp_path / "out"), value_type="int").collect())) == rows
