"""Operators that judge or rewrite single texts."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from cohortia.llm import bpe, lengths, quality, secrets, surrogates, toxicity
from tests.llm.rows import HINDI, PROSE, RUSSIAN, TAMIL, odd_documents, words

ROOT = os.environ["TEST_DATA_DIR"]


def documents(spark, scale="sf0.001"):
    return spark.read.parquet(os.path.join(ROOT, scale, "documents.parquet"))


def test_word_statistics_match_a_plain_count(spark):
    docs = documents(spark).select("doc_id", "text").union(spark.createDataFrame(
        [(-1, "a b c a b c a b c"), (-2, "a\x0bb\x0cc\u00a0d"), (-3, "x\nx\n \nx y\n"), (-4, "a a a a"), (-5, None)],
        "doc_id long, text string"))
    got = {r["doc_id"]: r for r in quality.judge_quality(docs, ["doc_id"]).collect()}
    for doc_id, text in docs.collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(found, found[1:], found[2:]))
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))
        assert r["base_failed"] == (len(found) < 50 or 100 * len(covered) > 50 * len(found))
        assert not (r["kept"] and r["base_failed"])


def test_compression_bands_reject_repetition_and_noise():
    press = __import__("zstandard").ZstdCompressor(level=3).compress
    judge = lambda text: quality.compression(text.encode(), quality.Rules(), press)[2]
    noise = "".join(random.Random(1).choices([chr(c) for c in range(33, 0x2FF)], k=4000))
    assert judge(PROSE) and not judge(PROSE * 40) and not judge(noise) and not judge("")
    assert not judge(PROSE + "buy now " * 1500)


@pytest.mark.parametrize("text", [HINDI, TAMIL, RUSSIAN])
def test_prose_in_other_scripts_passes_and_its_repetition_does_not(text):
    press = __import__("zstandard").ZstdCompressor(level=3).compress
    judge = lambda text: quality.compression(text.encode(), quality.Rules(), press)[2]
    assert judge(text) and judge(text[:len(text) // 2]) and not judge(text * 10)


def test_a_short_rest_is_judged_too():
    press = __import__("zstandard").ZstdCompressor(level=3).compress
    text = words(1, 400)[:2048].encode()
    rules = quality.Rules(bands=((1 << 62, 0.5, 1.0),))
    assert quality.compression(text + words(2, 200)[:952].encode(), rules, press)[1] == 0
    assert quality.compression(text + b"buy now " * 119, rules, press)[1] == 0.5


def test_quality_keeps_odd_rows_defined(spark):
    docs = odd_documents(spark)
    judged = quality.judge_quality(docs, ["doc_id", "row", "kept"])
    assert judged.count() == docs.count()
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} >= {1, 2, None} and kept.where("text IS NULL").count() == 0
    assert quality.keep_good(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def encoder():
    return bpe.load_encoder(bpe.default_ranks())


def test_transducer_equals_the_public_encoder(encoder):
    public = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    r = random.Random(3)
    letters = "aaabeinth  \n\t\x1c\x85\xa0'stéñüßж中文字😀²½٣_-=0123ABĆ\u200d"
    tokens = list(encoder.ranks)
    texts = ["", PROSE, words(5, 500), "a" * 3000, " " * 500 + "x", "<|endoftext|>"]
    texts += ["".join(r.choices(letters, k=r.randint(0, 30))) for _ in range(4000)]
    texts += [b"".join(r.choices(tokens, k=r.randint(1, 4))).decode("utf-8", "replace") for _ in range(4000)]
    for text in texts:
        assert encoder.encode(text).tolist() == public.encode_ordinary(text)


@pytest.mark.parametrize("piece", [b"a" * 3_000, b"international" * 200, b"ab" * 1_500, "\u00e9\u4e2d".encode() * 400, b"=-" * 900, b"x" * 2_999 + b"y"])
def test_tokens_go_out_within_a_fixed_distance(encoder, piece):
    read = 0

    def arriving():
        nonlocal read
        for byte in piece:
            read += 1
            yield byte

    ids, written = [], 0
    for part in encoder.stream(arriving()):
        assert read - written <= bpe._HELD_BYTES + 64
        ids += part
        written += sum(len(encoder.tokens[token]) for token in part)
    assert written == len(piece)
    public = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=encoder.ranks, special_tokens={})
    assert ids == public.encode_ordinary(piece.decode())


def test_full_memory_changes_no_result(encoder, monkeypatch):
    monkeypatch.setattr(bpe, "_MOST_TRANSITIONS", 50)
    monkeypatch.setattr(bpe, "_MOST_PIECES", 5)
    small = bpe.Encoder(encoder.ranks)
    text = words(6, 800)
    assert small.encode(text).tolist() == encoder.encode(text).tolist()


def test_utf8_stream_over_any_cuts():
    data = "aé中😀\u0800\uffff\U0010ffff".encode()
    for size in range(1, 6):
        stream = bpe.Utf8Stream()
        parts = [stream.feed(data[i:i + size]) for i in range(0, len(data), size)]
        assert "".join(parts) + stream.close() == data.decode()
    stream = bpe.Utf8Stream()
    assert stream.feed(b"a\xe4\xb8") == "a" and stream.close() == "\ufffd"


def test_tokens_round_trip_in_tables(spark):
    docs = odd_documents(spark)
    path = bpe.default_ranks()
    back = bpe.decode_tokens(bpe.encode_texts(docs, path, ["doc_id", "text"]), path, ["doc_id", "text"])
    assert back.count() == docs.count()
    assert back.where(F.coalesce("text", F.lit("")) != F.col("decoded")).count() == 0


def test_digests(spark, sf001, encoder):
    texts = {r["doc_id"]: r["text"] for r in documents(spark).collect()}
    for r in bpe.token_digests(spark, sf001).collect():
        ids = encoder.encode(texts[r["doc_id"]]).tolist()
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_context_table_against_a_plain_count(spark, encoder):
    docs = odd_documents(spark)
    sizes = [len(encoder.encode(r["text"] or "")) for r in docs.collect()]
    table = lengths.context_table(lengths.length_histogram(docs, bpe.default_ranks()))
    for r in table.collect():
        limit = r["length"]
        assert r["n_docs"] == sizes.count(limit)
        assert r["docs_from"] == sum(s >= limit for s in sizes) and r["tokens_from"] == sum(s for s in sizes if s >= limit)
        assert r["tokens_cut"] == sum(min(s, limit) for s in sizes)
        assert r["docs_share"] == pytest.approx(sum(s <= limit for s in sizes) / len(sizes))
    for r in lengths.tokens_at(table, [0, 1, 7, 500, 10**7]).collect():
        assert r["tokens_cut"] == sum(min(s, r["limit"]) for s in sizes)
        assert r["docs_longer"] == sum(s > r["limit"] for s in sizes)


def test_held_out_toxicity(spark):
    folder = os.path.join(ROOT, "sf0.1")
    scored = toxicity.document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = scored.where("held_out").select("score", "predicted", "toxic").collect()
    bad, good = ([r["score"] for r in rows if r["toxic"] == t] for t in (1, 0))
    auc = sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))
    found = [r["toxic"] for r in rows if r["predicted"]]
    assert auc > 0.95 and sum(found) > 0.95 * len(found) and sum(found) > 0.7 * len(bad)


def test_toxicity_of_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 0), (6, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scores = toxicity.score_toxicity(docs, model, ["doc_id"]).collect()
    assert len(scores) == docs.count() and all(0 <= r["score"] < 0.5 for r in scores)
    assert toxicity.train_toxicity(docs.limit(0), labels.limit(0)).bias < 0


# Credentials and personal data below are made up for the tests.
SECRET = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


def test_secrets_are_told_from_other_numbers(spark):
    rows = [(i, f'{words(i, 20)} token = "{hashlib.sha1(str(i).encode()).hexdigest()}" {words(i + 99, 20)}') for i in range(40)]
    rows += [(100 + i, f"{words(i, 20)} {4000000000000000 + i * 7919} {words(i, 9)}") for i in range(40)]
    rows += [(200, f"bare {SECRET} here"), (201, None), (202, ""), (203, "no digits at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit(1))
    secret = {r["doc_id"] for r in secrets.scan_secrets(docs).where("secret").collect()}
    assert secret == {*range(40), 200}
    clean = secrets.redact_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert texts[200] == "bare [SECRET] here" and texts[201] is None and texts[100] == dict(rows)[100]
    assert texts[0].startswith(f'{words(0, 20)} token = "[SECRET]" ')


def test_every_value_of_a_credential_word_is_judged(spark):
    rows = [(i, f'{words(i, 9)} token = "{hashlib.sha1(str(i).encode()).hexdigest()}" {4000000000000000 + i}') for i in range(40)]
    rows += [(100 + i, f"password: {x}\nnext") for i, x in enumerate(["required", "null", "${DB_PASSWORD}", "getpass()", "None"] * 4)]
    made_up = {200: ('password = "', "Tr0ub4dor&3", '"'), 201: ("DB_PASSWORD=", "hunter2!", ", ok"),
               202: ("api_key: '", "qWeRtYuIoPaSdFgHjKl", "'"), 203: ('{"pwd": "', "correct horse battery", '"}'),
               204: ("https://example.org/?token=", "abcXYZ", "&page=2"), 205: ('password: str = "', "s3cr3t", '"')}
    docs = spark.createDataFrame(rows + [(i, "".join(x)) for i, x in made_up.items()], "doc_id long, text string")
    texts = dict(secrets.redact_secrets(docs).collect())
    assert {i: texts[i] for i in made_up} == {i: f"{a}[SECRET]{b}" for i, (a, _, b) in made_up.items()}
    assert all(texts[i] == text for i, text in rows if i >= 100)


def test_secret_scan_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert secrets.redact_secrets(docs).count() == docs.count()
    assert secrets.scan_secrets(docs.limit(0)).count() == 0


def test_surrogates_keep_kind_format_and_identity(spark):
    rows = [
        (1, "Mail ann.lee7@corp.example.com or ANN.LEE7@CORP.EXAMPLE.COM, call +1 (212) 555-0100."),
        (2, "Card 4111111111111111 and 4111 1111 1111 1111 from 10.20.30.40; ask Mrs. Ada Stone, not Mr. Ada Stone."),
        (3, "Again ann.lee7@corp.example.com"), (4, None), (5, "nothing here"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    new = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs, b"test").collect()}
    assert new[4] is None and new[5] == "nothing here"
    first, second = re.search(r"Mail (\S+) or (\S+),", new[1]).groups()
    assert first != "ann.lee7@corp.example.com" and second == first.upper() and new[3] == f"Again {first}"
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}\.$", new[1]) and "555-0100" not in new[1]
    card, spaced, ip, woman, man = re.search(
        r"Card (\d{16}) and ((?:\d{4} ){3}\d{4}) from ([\d.]+); ask Mrs. (\w+ \w+), not Mr. (\w+ \w+)\.", new[2]).groups()
    assert card == spaced.replace(" ", "") != "4111111111111111" and surrogates._luhn(card) == 0
    assert all(0 < int(x) < 255 for x in ip.split("."))
    assert woman.split()[0] in surrogates.GIVEN["latin", "f"] and man.split()[0] in surrogates.GIVEN["latin", "m"]


@pytest.mark.parametrize("text, phones", [
    ("Tel. 01 23 45 67 89 ou 01.23.45.67.89.", ["01 23 45 67 89", "01.23.45.67.89"]),
    ("Appelez le +33 1 23 45 67 89 !", ["+33 1 23 45 67 89"]),
    ("Llame al 612 345 678, por favor", ["612 345 678"]),
    ("01 23 45 67 89 06 12 34 56 78", ["01 23 45 67 89", "06 12 34 56 78"]),
    ("+49 (0)30 1234567 and (212) 555-0100", ["+49 (0)30 1234567", "(212) 555-0100"]),
    ("On 01.02.2024 12 of 612 345 678 people, 2024-01-15 10, ISBN 0-306-40615-2, 0.123 0.456 0.789", []),
])
def test_phone_numbers_by_digits_and_surroundings(text, phones):
    assert [span[3] for span in surrogates.find_entities(text) if span[2] == "phone"] == phones


def test_whole_names_and_their_later_mentions_get_parts_of_one_surrogate(spark):
    rows = [(1, "Mr. John Paul Smith met Ms. Anne-Marie Cole. Smith's car was old, John Smith said; J. Smith and SMITH. "
                "Mr. Smith left, Cole stayed. Smithsonian."),
            (2, "Herr Karl von der Heide kam, und Heide ging. Dr. O'Brien? O'Brien!")]
    new = dict(surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), b"test").collect())
    given, middle, family, double, other = re.match(r"Mr\. (\w+) (\w+) (\w+) met Ms\. (\w+-\w+) (\w+)\. ", new[1]).groups()
    assert not {given, middle, family, other, *double.split("-")} & {"John", "Paul", "Smith", "Anne", "Marie", "Cole"}
    assert new[1].endswith(f" {family}'s car was old, {given} {family} said; {given[0]}. {family} and {family.upper()}. "
                           f"Mr. {family} left, {other} stayed. Smithsonian.")
    assert re.fullmatch(r"Herr (?!Karl)\w+ von der (?!Heide)(\w+) kam, und \1 ging\. Dr\. (\w'(?!Brien)\w+)\? \2!", new[2])


def test_no_two_entities_share_a_surrogate(spark):
    many = spark.range(5000).select(F.lit("name_f").alias("kind"), F.concat(F.lit("n"), "id").alias("normal"))
    drawn = surrogates.assign_surrogates(many, b"test")
    assert drawn.count() == 5000 == drawn.select(F.lower("drawn")).distinct().count()


def test_no_two_people_share_a_surname(spark):
    # Made-up people, 400 of them, so that surnames of three syllables would often coincide.
    letters = "abcdefghijklmnopqrst"
    names = [f"{a.upper()}on{b}a" for a in letters for b in letters]
    docs = spark.createDataFrame([(i, f"Mr. Jo {name} came. {name} left.") for i, name in enumerate(names)], "doc_id long, text string")
    texts = [r["text"] for r in surrogates.replace_personal_data(docs, b"test").collect()]
    surnames = {re.fullmatch(r"Mr\. \w+ (\w+) came\. \1 left\.", text)[1] for text in texts}
    assert len(surnames) == len(names) and not surnames & set(names)


def test_a_full_number_space_is_permuted(spark):
    # Made-up numbers: all of two digits that begin with 1, and one with room to spare.
    numbers = [str(n) for n in range(10, 20)] + ["5550100"]
    many = spark.createDataFrame([("phone", n) for n in numbers] + [("name_f", "ann lee")], "kind string, normal string")
    drawn = {r["normal"]: r["drawn"] for r in surrogates.assign_surrogates(many, b"test").collect()}
    assert set(drawn) == {*numbers, "ann lee"} and len(set(drawn.values())) == len(drawn)
    assert {drawn[n] for n in numbers[:10]} == set(numbers[:10]) and all(drawn[n] != n for n in numbers)
    every = [surrogates.permuted(b"k", f"7{n:03}") for n in range(1000)]
    assert len(set(every)) == 1000 and all(new != f"7{n:03}" and new[0] == "7" for n, new in enumerate(every))


def test_surrogates_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert surrogates.replace_personal_data(docs, b"test").count() == docs.count()
    assert surrogates.replace_personal_data(docs.limit(0), b"test").count() == 0
