"""Personal data replaced by surrogates of the same kind.

An entity's surrogate is drawn from a keyed hash of its normal form, so all its mentions, in whatever writing and
document, stay one entity.  Draws that meet another entity's surrogate or a real entity are drawn again, so
different entities stay different.  Each mention then gets the surrogate in its own format.

A person's normal form is the fullest name that the document gives after a form of address.  Shorter mentions in the
same document, with or without a title, get the matching parts of that person's surrogate.  People whom a document
never names with a form of address are not found.
"""

from __future__ import annotations

import bisect
import hashlib
import hmac
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.llm.spans import find_spans, replace_spans
from cohortia.session import checkpoint
from cohortia.tables import read_table

#: Given names by script and gender, and syllables of family names by script.
GIVEN = {
    ("latin", "f"): ("Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Maria", "Nina", "Paula", "Sofia"),
    ("latin", "m"): ("Adam", "Daniel", "David", "Hugo", "Jonas", "Leon", "Martin", "Oscar", "Pablo", "Victor"),
    ("cyrillic", "f"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Юлия"),
    ("cyrillic", "m"): ("Антон", "Борис", "Виктор", "Денис", "Иван", "Максим", "Олег", "Роман"),
}
GIVEN |= {(script, "x"): GIVEN[script, "f"] + GIVEN[script, "m"] for script in ("latin", "cyrillic")}
SYLLABLES = {"latin": ("ba", "den", "fi", "gor", "ka", "lin", "mo", "ner", "ri", "sal", "ti", "wen"),
             "cyrillic": ("ба", "ве", "го", "да", "ка", "ли", "мо", "не", "ро", "са", "ти", "ше")}
#: Forms of address and the gender they tell, x for none.
TITLES = {"Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Herr": "m", "Frau": "f", "Monsieur": "m", "Madame": "f",
          "Señor": "m", "Señora": "f", "господин": "m", "госпожа": "f", "Mme": "f", "Mlle": "f", "Mademoiselle": "f",
          "Sr": "m", "Sra": "f", "Srta": "f", "Señorita": "f", "Dr": "x", "Prof": "x"}
#: Small words inside names; they stay as they are.
PARTICLES = frozenset("al bin da de del den der di do dos du el la le van von y zu".split())

_LETTERS = re.compile(r"[^\W\d_]+")
_TITLE = re.compile(r"\b(" + "|".join(TITLES) + r")\b\.?[ \u00a0]+")
_WORD = re.compile(r"[^\W\d_]+(?:(?:['’](?![sS]\b)|-)[^\W\d_]+)*")
_BETWEEN = re.compile(r"[ \u00a0]*")
_INITIALS = re.compile(r"(?<![^\W_])(?:[^\W\d_a-zß-ÿа-я](?:\.[ \u00a0]?|['’]))+\Z")
_INSIDE = re.compile(r"['’\-]|[ \u00a0]+(?:(?:[^\W\d_]\.|" + "|".join(sorted(PARTICLES)) + r")[ \u00a0]+)*")
_NOTHING = re.compile(r"(?!)")
_EMAIL = re.compile(r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+")
_NUMBER = re.compile(
    r"(?<![\w.])(?:(?P<ip>(?:[0-9]{1,3}\.){3}[0-9]{1,3})(?![\w]|\.[0-9])"
    r"|(?P<card>[0-9]{4}(?:[ \-]?[0-9]{4}){2}[ \-]?[0-9]{1,7})(?![\w])"
    r"|(?P<phone>(?:\+[0-9]{1,3}[ .\-]?)?(?:\([0-9]{2,4}\)[ .\-]?|[0-9]{2,4}[.\-])[0-9]{3,4}[ .\-][0-9]{3,4})(?![\w]))"
    r"|(?<!\w)(?P<plus>\+[0-9]{1,3}[ .\-]?\(?[0-9]{2,4}\)?[ .\-]?[0-9]{3,4}[ .\-]?[0-9]{3,4})(?!\w)")
#: Groups of digits as phone numbers have them, and words that announce one, in the languages of the titles.
_GROUPS = re.compile(r"(?<![\w.,+])(?:\+ ?)?\(?[0-9]+(?:(?:\)[ .\-/\u00a0\u202f]?|[ .\-/\u00a0\u202f])?\(?[0-9]+)*(?!\w)")
_GROUP_ENDS = re.compile(r"[0-9](?![0-9])\)?")
_DATE = re.compile(r"[0-9]{1,2}([.\-/ ])[0-9]{1,2}\1(?:19|20)[0-9]{2}(?![0-9])|(?:19|20)[0-9]{2}([.\-/ ])[0-9]{1,2}\2[0-9]{1,2}(?![0-9])")
_PHONE_WORD = re.compile(
    r"(?i)\b(?:tel|tele?fon\w*|t[ée]l|t[ée]l[ée]phon\w*|tel[ée]fono\w*|phone\w*|call\w*|dial|ring|fax|mobile?|m[óo]vil|cell|"
    r"portable|handy|appel\w*|llam\w*|anruf\w*|rufen?|whatsapp|sms|тел|телефон\w*|звон\w*)\b[^0-9\n]{0,25}\Z")
_FIELDS = "start long, end long, kind string, value string, normal string"


def find_phones(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of phone numbers in groups of any length.

    A number counts if it begins with + or 00 (8 to 15 digits) or with another 0 (9 to 11), or if it has 7 to 15
    digits and follows a phone word.  Groups that would make it too long are left to the next number.
    """
    place = 0
    while m := _GROUPS.search(text, place):
        start, place = m.span()
        digits = re.sub(r"\D", "", m[0])
        if len(digits) < 7 or _DATE.match(m[0]):
            continue
        if "+" in m[0][:2] or re.match("00[1-9]", digits):
            least, most = 8, 15
        elif re.match(r"\(?0[1-9]", m[0]):
            least, most = 9, 11
        elif _PHONE_WORD.search(text, max(0, start - 50), start):
            least, most = 7, 15
        else:
            continue
        ends = [e.end() for e in _GROUP_ENDS.finditer(m[0])]
        fit = [e for e in ends if least <= sum(map(str.isdigit, m[0][:e])) <= most]
        if fit:
            yield start, start + fit[-1]
            place = start + fit[-1]


def _name_end(text: str, start: int) -> int:
    """Where the name that begins at ``start`` ends: capitalised words, initials, and particles between them."""
    end = place = start
    while word := _WORD.match(text, place):
        initial = len(word[0]) == 1 and text[word.end():word.end() + 1] == "."
        capital = word[0][0].isupper()
        if word[0] in TITLES or not (capital or word[0] in PARTICLES) or word[0] == "I" and not initial:
            break
        if capital:
            end = word.end() + initial
        between = _BETWEEN.match(text, word.end() + initial)
        if not between or not between[0] and not initial:
            break
        place = between.end()
    return end


def _parts(name: str) -> list[str]:
    words = _LETTERS.findall(name.lower())
    return [w for w in words if w not in PARTICLES] or words


def _same(a: str, b: str) -> bool:
    return a == b or 1 in (len(a), len(b)) and a[0] == b[0]


class _People:
    """People of one text by gender and fullest name, and where they are named."""

    def __init__(self):
        self.places: dict[tuple[str, str], list[int]] = {}
        self.by_word: dict[str, dict] = {}

    def find(self, parts: list[str], gender: str, start: int) -> tuple[str, str] | None:
        """Whom a mention at ``start`` means: of those it fits the one named last before, else first after it."""
        best = None
        for who in {w: None for p in parts if len(p) > 1 for w in self.by_word.get(p, ())}:
            rest = iter(_parts(who[1]))
            if "x" in (gender, who[0]) or gender == who[0]:
                if all(any(_same(p, q) for q in rest) for p in parts):
                    places = self.places[who]
                    i = bisect.bisect(places, start)
                    best = min(best or (2,), (0, start - places[i - 1], who) if i else (1, places[0] - start, who))
        return best and best[2]

    def add(self, who: tuple[str, str], start: int) -> None:
        for word in _parts(who[1]) if who not in self.places else ():
            self.by_word.setdefault(word, {})[who] = None
        bisect.insort(self.places.setdefault(who, []), start)


def find_people(text: str) -> list[tuple]:
    """All mentions of people whom the text names with a form of address at least once."""
    titled = [(m.end(), end, TITLES[m[1]]) for m in _TITLE.finditer(text) if (end := _name_end(text, m.end())) > m.end()]
    if not titled:
        return []
    people, found = _People(), []

    def note(start: int, end: int, who: tuple[str, str]) -> None:
        found.append((start, end, "name_" + who[0], text[start:end], who[1]))

    for start, end, gender in sorted(titled, key=lambda t: (-len(_parts(text[t[0]:t[1]])), t[0] - t[1], t[2] == "x", t[0])):
        parts = _parts(text[start:end])
        who = people.find(parts, gender, start) or (gender, " ".join(text[start:end].lower().split()))
        people.add(who, start)
        note(start, end, who)
    words = {w for start, end, _ in titled for w in _LETTERS.findall(text[start:end]) if len(w) > 1 and w[0].isupper()}
    forms = sorted(words | {w.upper() for w in words} | {w.capitalize() for w in words})
    known = re.compile(r"(?<![^\W_])(?:" + "|".join(forms) + r")(?![^\W_])") if forms else _NOTHING
    place = 0
    for start, end, _ in [*titled, (len(text), len(text), "")]:
        groups: list[list[re.Match]] = []
        for m in known.finditer(text, place, max(place, start)):
            if groups and _INSIDE.fullmatch(text, groups[-1][-1].end(), m.start()):
                groups[-1].append(m)
            else:
                groups.append([m])
        for group in groups:
            first, last = group[0].start(), group[-1].end()
            initials = _INITIALS.search(text, max(place, first - 12), first)
            first = initials.start() if initials else first
            if who := people.find(_parts(text[first:last]), "x", first):
                note(first, last, who)
            else:  # words of several people
                for m in group:
                    if who := people.find([m[0].lower()], "x", m.start()):
                        note(m.start(), m.end(), who)
        place = max(place, end)
    return found


def find_entities(text: str) -> Iterator[tuple]:
    """``(start, end, kind, value, normal form)`` of addresses, numbers and titled names, without overlaps."""
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), "email", m[0], m[0].lower()) for m in _EMAIL.finditer(text)]
    for m in _NUMBER.finditer(text):
        kind = "phone" if m.lastgroup == "plus" else m.lastgroup
        if kind != "ip" or all(int(x) < 256 for x in m[0].split(".")):
            found.append((m.start(), m.end(), kind, m[0], m[0] if kind == "ip" else re.sub(r"\D", "", m[0])))
    fixed = {span[0] for span in found if span[2] in ("ip", "card")}
    found += [(a, b, "phone", text[a:b], re.sub(r"\D", "", text[a:b])) for a, b in find_phones(text) if a not in fixed]
    found += find_people(text)
    last = 0
    for span in sorted(found, key=lambda span: (span[0], -span[1])):
        if span[0] >= last:
            yield span
            last = span[1]


#: Rounds of drawing after which a number space counts as crowded.
DRAWS = 12


class _Draws:
    """A stream of small numbers from a keyed hash."""

    def __init__(self, key: bytes, *parts: str):
        self.left = int.from_bytes(hmac.new(key, "\0".join(parts).encode(), hashlib.sha512).digest(), "big")

    def below(self, n: int) -> int:
        self.left, rest = divmod(self.left, n)
        return rest


def _luhn(digits: str) -> int:
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10


def permuted(key: bytes, digits: str) -> str:
    """Another number of the same length and first digit; different numbers give different ones.

    The other digits, read as ``v``, become ``a * v + b``.  As ``a`` ends in 1 and ``b`` doesn't end in 0, no number stays as it is.
    """
    size = len(digits) - 1
    if not size:
        return digits
    draw = _Draws(key, "permutation", digits[0], str(size))
    a, b = 10 * draw.below(10 ** size) + 1, 10 * draw.below(10 ** size) + 1 + draw.below(9)
    return digits[0] + str((a * int(digits[1:]) + b) % 10 ** size).zfill(size)


def surrogate(key: bytes, kind: str, normal: str, attempt: int = 0) -> str:
    """The normal form of the entity that stands for ``normal``; negative attempts permute numbers instead of drawing them."""
    if attempt < 0:
        return permuted(key, normal)
    draw = _Draws(key, kind, normal, str(attempt))
    if kind == "ip":
        return ".".join(str(1 + draw.below(254)) for _ in range(4))
    if kind in ("phone", "card"):
        digits = normal[0] + "".join(str(draw.below(10)) for _ in normal[1:])
        if kind == "card" and _luhn(normal) == 0:  # a valid number stays valid
            digits = next(d for d in (digits[:-1] + str(c) for c in range(10)) if _luhn(d) == 0)
        return digits
    if kind == "email":
        user, host = normal.rsplit("@", 1)
        letters = "abcdefghijklmnopqrstuvwxyz"
        swap = lambda c: letters[draw.below(26)] if c.isalpha() else str(draw.below(10)) if c.isdigit() else c
        return "".join(map(swap, user)) + "@" + "".join(letters[draw.below(26)] for _ in range(6)) + ".example"
    script = "cyrillic" if re.search("[Ѐ-ӿ]", normal) else "latin"
    family = "".join(SYLLABLES[script][draw.below(12)] for _ in range(3 + attempt // 2)).capitalize()
    last = max(m.start() for m in _LETTERS.finditer(normal))

    def word(m: re.Match) -> str:
        if m.start() == last:
            return family
        given = [g for g in GIVEN[script, kind[-1]] if g.lower() != m[0]]
        return m[0] if m[0] in PARTICLES else given[draw.below(len(given))]

    return _LETTERS.sub(word, normal)


def _name_in_format(value: str, new: str, normal: str) -> str:
    """Each word of ``value`` replaced by the one that stands for it in the surrogate ``new`` of ``normal``."""
    pairs = list(zip(_LETTERS.findall(normal), _LETTERS.findall(new)))
    rest = iter(pairs)

    def word(m: re.Match) -> str:
        if m[0] in PARTICLES:
            return m[0]
        fresh = next((b for a, b in rest if _same(a, m[0].lower())), pairs[-1][1])
        return fresh[0] if len(m[0]) == 1 else fresh.upper() if m[0].isupper() else fresh

    return _LETTERS.sub(word, value)


def in_format(value: str, new: str, kind: str, normal: str) -> str:
    """The surrogate of ``normal`` as the mention ``value`` was written: same words, separators and capitals."""
    if kind.startswith("name"):
        return _name_in_format(value, new, normal)
    if kind in ("phone", "card"):
        digits = iter(new)
        return "".join(next(digits) if c.isdigit() else c for c in value)
    return new.upper() if value.isupper() else new.lower() if value.islower() else new


def _draw_rows(key: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [surrogate(key, *row) for row in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], ["kind", "normal", "attempt", "drawn"])
    return run


def _format_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        new = [in_format(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("value", "drawn", "kind", "normal")))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("text_key", "start", "end")), pa.array(new, pa.string())],
                                         ["text_key", "start", "end", "new"])


def _telling(kind: Column, form: Column) -> Column:
    """The part of a normal form that tells entities apart: of names the last word, as later mentions may have no other."""
    return F.when(kind.startswith("name"), F.regexp_extract(F.lower(form), r"(\p{L}+)\P{L}*\z", 1)).otherwise(F.lower(form))


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """``(kind, normal, drawn)`` for distinct ``entities(kind, normal)``, with no surrogate twice and none real.

    Of names this holds for the surname alone: no two people get the same one, nor that of a real person.

    There are only so many phone numbers of a length and first digit.  Where some find no free one in ``DRAWS`` draws, all
    numbers of that length and first digit are permuted instead: they stay apart, but may be real numbers of others.
    """
    columns = "kind string, normal string, attempt int, drawn string"
    real = entities.select(_telling(F.col("kind"), F.col("normal")).alias("plain")).distinct()
    waiting = entities.distinct().withColumn("attempt", F.lit(0))
    settled, turn = None, 0
    while True:
        drawn = checkpoint(waiting.select("kind", "normal", "attempt").mapInArrow(_draw_rows(key), columns)
                           .withColumn("plain", _telling(F.col("kind"), F.col("drawn"))))
        taken = real if settled is None else real.union(settled.select("plain")).distinct()
        winners = (drawn.groupBy("plain").agg(F.min(F.struct("kind", "normal")).alias("first"))
                   .join(taken, "plain", "left_anti"))
        good = drawn.join(winners.select("first.kind", "first.normal"), ["kind", "normal"], "left_semi")
        settled = checkpoint(good if settled is None else settled.union(good))
        waiting = (drawn.join(good.select("kind", "normal"), ["kind", "normal"], "left_anti")
                   .withColumn("attempt", F.col("attempt") + 1))
        turn += 1
        if turn == DRAWS:
            group = [F.length("normal").alias("digits"), F.substring("normal", 1, 1).alias("first")]
            crowded = checkpoint(waiting.where("kind = 'phone'").select(*group).distinct())
            among = lambda rows, how: rows.withColumns({"digits": group[0], "first": group[1]}).join(
                crowded, ["digits", "first"], how).drop("digits", "first")
            numbers = among(entities.distinct().where("kind = 'phone'"), "left_semi")
            swapped = numbers.withColumn("attempt", F.lit(-1)).select("kind", "normal", "attempt").mapInArrow(_draw_rows(key), columns)
            others = among(settled.where("kind = 'phone'"), "left_anti").union(settled.where("kind <> 'phone'"))
            settled = checkpoint(others.union(swapped.withColumn("plain", F.lower("drawn"))))
            waiting = waiting.where("kind <> 'phone'")
        if waiting.isEmpty():
            return settled.select("kind", "normal", "drawn")


def replace_personal_data(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with every detected entity in ``text_col`` replaced; all rows and other columns stay.

    Null texts stay null.  The same ``key`` gives the same surrogates again, except where a draw had to be
    repeated because of other entities in the corpus.
    """
    found = checkpoint(find_spans(docs, text_col, find_entities, _FIELDS))
    drawn = assign_surrogates(found.select("kind", "normal"), key)
    spans = found.join(drawn, ["kind", "normal"]).select("text_key", "start", "end", "value", "drawn", "kind", "normal")
    return replace_spans(docs, spans.mapInArrow(_format_rows, "text_key string, start long, end long, new string"), text_col)


def private_documents(spark: SparkSession, data_dir: str, key: bytes = b"documents") -> DataFrame:
    """``(doc_id, text, changed)`` of all documents, with surrogates for personal data.

    The default key only makes runs comparable; use a secret one for texts that leave the house.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (replace_personal_data(docs.withColumn("before", F.xxhash64("text")), key)
            .select("doc_id", "text", (F.xxhash64("text") != F.col("before")).alias("changed")))
