"""Secret scan: wide candidates, then a random forest that drops false positives."""

from __future__ import annotations

import bisect
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.llm.spans import find_spans, replace_spans
from cohortia.session import checkpoint
from cohortia.tables import read_table

#: Words that announce a secret, words that announce some other identifier, and words found inside harmless ones.
CREDENTIAL_WORDS = ("token", "secret", "password", "passwd", "pwd", "apikey", "api_key", "api-key", "access_key", "auth",
                    "credential", "private_key", "bearer")
IDENTIFIER_WORDS = ("commit", "sha", "sha1", "sha256", "md5", "checksum", "digest", "uuid", "id", "version", "revision",
                    "isbn", "card", "phone", "order", "invoice")
COMMON_WORDS = ("example", "sample", "test", "default", "version", "release", "image", "module", "build", "static", "assets",
                "index", "page", "user", "file", "data", "name", "http", "www", "com", "org", "the", "and", "for", "with")

_DIGIT = re.compile(r"[0-9]")
_RUN = re.compile(r"[A-Za-z0-9+/_\-]+={0,2}")
_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")
_WORD = re.compile(r"[A-Za-z][A-Za-z0-9_\-]*")
_COMMON = re.compile("|".join(COMMON_WORDS))
_ASSIGNED = re.compile(r"""(?:[=:]|=>)\s*["'`]?\Z""")
_SIGN = re.compile(r"=>|:=|={1,3}|:")
#: A credential word, maybe as the end of a longer name and with a type, right before an assignment.
_CREDENTIAL = re.compile(r"""(?i)(?:""" + "|".join(CREDENTIAL_WORDS) + r""")["'`\]]{0,2}\s{0,9}(?::\s?[\w.\[\]| ]{1,20})?\Z""")
_VALUE = re.compile(r"""[^\S\n]*(?:"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|`([^`\n]+)`|["'`]?([^\s"'`]+))""")
#: What stands where a value would: placeholders, references to other places, and types.
_EMPTY = re.compile(r"""(?ix) null|none|nil|true|false|undefined|required|optional|missing|empty|str|string|text|bytes|\*+|\.+
                        |<.*>|\$\{.*\}|(?-i:\$[A-Z][A-Z0-9_]*)|\{\{.*\}\}|%\w+%""")
_CALL = re.compile(r"[A-Za-z_][\w.]*[(\[].*[)\]]")
_READS_ON = re.compile(r"[,;]?[^\S\n]+[a-z]")


@dataclass(frozen=True)
class ForestSettings:
    """Labelled findings used for training at most, the forest's size, and the shortest candidate."""

    most_rows: int = 50_000
    trees: int = 20
    depth: int = 6
    seed: int = 11
    least_length: int = 16


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def features(value: str, before: str, after: str) -> tuple[list[float], list[float]]:
    """What the forest sees: numbers about the candidate itself, and about its path and neighbouring words."""
    n = len(value)
    kinds = [_kind(c) for c in value]
    counts = Counter(value.lower())
    entropy = -sum(k / n * math.log2(k / n) for k in counts.values())
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, n - 1)
    covered = sum(len(m[0]) for m in _COMMON.finditer(value.lower())) / n
    hexadecimal = sum(c in "0123456789abcdefABCDEF" for c in value) / n
    own = [float(n), entropy, changes, covered, hexadecimal, *(kinds.count(k) / n for k in range(4))]
    words = [w.lower() for w in _WORD.findall(before)[-3:]]
    call = before[-1:] not in ('"', "'", "`") and bool(_CALL.fullmatch(value) or _CALL.fullmatch(value + after[:1]))
    sentence = before[-1:].isspace() and value.isalpha() and value.islower() and bool(_READS_ON.match(after))
    around = [
        float(any(w.endswith(CREDENTIAL_WORDS) for w in words)), float(any(w in IDENTIFIER_WORDS for w in words)),
        float(bool(_ASSIGNED.search(before))), float(before[-1:] in ('"', "'", "`") and before[-1:] == after[:1]),
        float(value.count("/") > 1 or before[-1:] in ("/", ".", "\\", "?", "&")),
        float(n < 16 and sentence or call or bool(_EMPTY.fullmatch(value))),
    ]
    return own, around


def assigned_values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every value assigned to a credential word, whatever its length and characters."""
    place = 0
    while sign := _SIGN.search(text, place):
        place = sign.end()
        word = _CREDENTIAL.search(text, max(0, sign.start() - 50), sign.start())
        if word and (value := _VALUE.match(text, place)):
            start, end = value.span(value.lastindex)
            if value.lastindex == 4:  # without quotes, a value ends before closing punctuation or the next URL parameter
                name = re.search(r"[\w\-]*\Z", text[max(0, word.start() - 40):word.start()])[0]
                if text[word.start() - len(name) - 1:word.start() - len(name)] in ("?", "&"):
                    end = start + len(re.split("[&#]", text[start:end])[0])
                end = start + len(text[start:end].rstrip(".,;:)]}>" if text[start] not in "<{$" else ".,;:)"))
            if end > start and not re.match(r"\s*=[^=]", text[end:end + 10]):
                yield start, end
                place = end


def find_candidates(text: str, least_length: int = 16) -> Iterator[tuple]:
    """``(start, end, value, own, around)`` for values of credential words, and long runs of letters and digits
    that hold a digit."""
    whole = list(assigned_values(text))
    for start, end in whole:
        yield start, end, text[start:end], *features(text[start:end], text[max(0, start - 40):start], text[end:end + 10])
    ends = [end for _, end in whole]
    for run in _long_runs(text, least_length):
        i = bisect.bisect_right(ends, run[0])
        if i == len(whole) or whole[i][0] >= run[1]:
            yield run


def _long_runs(text: str, least_length: int) -> Iterator[tuple]:
    """The search goes from digit to digit, since words without any are far more frequent."""
    place = 0
    while digit := _DIGIT.search(text, place):
        start = digit.start()
        while start > place and text[start - 1] in _PART:
            start -= 1
        run = _RUN.match(text, start)
        place = run.end()
        if place - start >= least_length:
            own, around = features(run[0], text[max(0, start - 40):start], text[place:place + 10])
            yield start, place, run[0], own, around


def mark_findings(found: DataFrame) -> DataFrame:
    """Findings whose surroundings leave no doubt, with ``label`` 1 for secrets and 0 for others.

    A value that is assigned to a credential word is a secret, unless it is a placeholder, a reference or the next
    word of a sentence; one that follows an identifier word or consists of digits alone, without any credential word
    near, is not.  Others are left for the forest to judge.
    """
    credential, identifier, assigned = (F.col("around")[i] > 0 for i in range(3))
    label = (F.when(credential & assigned, F.when(F.col("around")[5] > 0, 0.0).otherwise(1.0))
             .when(~credential & (identifier | F.col("value").rlike(r"\A[0-9]+\z")), 0.0))
    return found.withColumn("label", label).where("label IS NOT NULL")


def score_findings(found: DataFrame, labelled: DataFrame, how: ForestSettings = ForestSettings()) -> DataFrame:
    """``found`` with ``score``, the forest's share for "secret", learnt from ``labelled``.

    Each labelled finding is learnt twice, as it stands and without its surroundings, so that bare values are
    judged by their own shape.  If ``labelled`` lacks one of the two classes there is nothing to tell apart:
    then all findings score 1 if it has secrets only, else 0.
    """
    both = labelled.groupBy("label").count().collect()
    if len(both) < 2:
        return found.withColumn("score", F.lit(float(both[0]["label"]) if both else 0.0))
    share = min(1.0, how.most_rows / sum(r["count"] for r in both))
    bare = F.array_repeat(F.lit(0.0), F.size("around"))
    train = labelled.sample(share, seed=how.seed).withColumn("around", F.explode(F.array("around", bare)))
    vector = lambda df: df.withColumn("features", array_to_vector(F.concat("own", "around")))
    forest = RandomForestClassifier(numTrees=how.trees, maxDepth=how.depth, seed=how.seed)
    model = forest.fit(checkpoint(vector(train).select("features", "label").orderBy(F.xxhash64("features"))))
    return (model.transform(vector(found)).withColumn("score", vector_to_array("probability")[1])
            .select(*found.columns, "score"))


_FIELDS = "start long, end long, value string, own array<double>, around array<double>"


def scan_secrets(docs: DataFrame, id_col: str | None = "doc_id", text_col: str = "text", labelled: DataFrame | None = None,
                 threshold: float = 0.5, how: ForestSettings = ForestSettings()) -> DataFrame:
    """``(id, text_key, start, end, value, score, secret)`` for every candidate in whole texts.

    ``labelled`` holds findings with a ``label``, as ``mark_findings`` makes them; without it, the clear cases of
    this scan teach the forest.  Null and empty texts have no candidates.
    """
    least = how.least_length
    found = checkpoint(find_spans(docs, text_col, lambda text: find_candidates(text, least), _FIELDS, id_col))
    scored = score_findings(found, mark_findings(found) if labelled is None else labelled, how)
    head = [F.col("id").alias(id_col)] if id_col else []
    return scored.select(*head, "text_key", "start", "end", "value", "score", (F.col("score") >= threshold).alias("secret"))


def redact_secrets(docs: DataFrame, text_col: str = "text", new: str = "[SECRET]", **scan) -> DataFrame:
    """``docs`` with every secret replaced by ``new``; all rows and other columns stay."""
    found = scan_secrets(docs, None, text_col, **scan).where("secret")
    return replace_spans(docs, found.select("text_key", "start", "end", F.lit(new).alias("new")), text_col)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates in all documents and the forest's verdict on each."""
    return scan_secrets(read_table(spark, data_dir, "documents")).drop("text_key")
