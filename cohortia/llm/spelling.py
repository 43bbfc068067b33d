"""Grouping spelling variants: words that differ by one letter, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by one up, one down or both, so close words
are close points.  Words of one length form one tree.  Its top cuts long lists into cells that are
searched side by side; a word goes only to the cells whose box of letter counts it can reach with one edit.  In a cell
the tree goes on to small leaves, where the order of the letters decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortia.session import checkpoint

#: Words of one length that a cell holds, about; shorter lists stay whole.
CELL = 20_000
#: Words drawn to place the cuts between cells.  Every word is indexed, wherever the cuts lie.
SAMPLE = 50_000
_LEAST_SAMPLE = 16
_LEAF = 128
_BINS = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
Boxes = tuple[np.ndarray, np.ndarray]


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, word)`` for every run of Latin letters in the whole texts, with A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all(F.translate(F.col(text_col), _UPPER, _LOWER), F.lit("[a-zÀ-ÿ]+"), 0)
    return docs.select(F.col(id_col), F.explode(runs).alias("word"))


def frequent_words(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``(word, n)``: how often each word of ``words(word)`` occurs, without short and rare ones; null is no word."""
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _counts(letters: np.ndarray) -> np.ndarray:
    """Letter counts: a bin for each of a-z, and six that all other letters share."""
    bins = np.where((letters >= 97) & (letters < 123), letters - 97, 26 + letters % 6).astype(np.intp)
    out = np.zeros((len(letters), _BINS), np.float32)
    rows = np.arange(len(letters))
    for column in bins.T:
        out[rows, column] += 1
    return out


def _reaches(points: np.ndarray, low: np.ndarray, high: np.ndarray, longer: int) -> np.ndarray:
    """Which points can enter the box with one edit; ``longer`` is 1 if the words in it have one letter more."""
    more = np.maximum(low - points, 0).sum(axis=1)
    fewer = np.maximum(points - high, 0).sum(axis=1)
    return (more <= 1) & (fewer <= 1 - longer)


def _cut(points: np.ndarray) -> tuple[int, float] | None:
    """The letter whose counts vary most and the highest count of the lower half; None if all points are equal."""
    letter = int(points.var(axis=0).argmax())
    column = points[:, letter]
    if column.min() == column.max():
        return None
    return letter, min(float(np.median(column)) // 1, float(column.max()) - 1)


def _cells(sample: np.ndarray, words: int) -> Boxes:
    """Boxes that cover the whole space, each with about ``CELL`` of the ``words`` that ``sample`` stands for."""
    share = words / len(sample)
    todo = [(sample, np.zeros(_BINS, np.float32), np.full(_BINS, np.inf, np.float32))]
    done = []
    while todo:
        points, low, high = todo.pop()
        at = _cut(points) if len(points) * share > CELL and len(points) >= _LEAST_SAMPLE else None
        if at is None:
            done.append((low, high))
            continue
        letter, top = at
        left = points[:, letter] <= top
        below, above = high.copy(), low.copy()
        below[letter], above[letter] = top, top + 1
        todo += [(points[left], low, below), (points[~left], above, high)]
    return np.stack([d[0] for d in done]), np.stack([d[1] for d in done])


def _place(boxes: dict[int, Boxes]):
    """Sends every word to its own cell and, as a guest, to the other cells that one edit reaches."""
    whole = (np.zeros((1, _BINS), np.float32), np.full((1, _BINS), np.inf, np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column(0).to_pylist(), dtype=object)
            length = np.array([len(w) for w in words], dtype=np.int64)
            row, cell, guest = [], [], []
            for size in np.unique(length):
                of_size = np.flatnonzero(length == size)
                points = _counts(_letters(words[of_size].tolist()))
                for longer in (0, 1):
                    for i, (low, high) in enumerate(zip(*boxes.get(int(size) + longer, whole))):
                        at = np.flatnonzero(_reaches(points, low, high, longer))
                        home = ((points[at] >= low) & (points[at] <= high)).all(axis=1) & (longer == 0)
                        row.append(of_size[at])
                        cell.append(np.full(len(at), (size + longer << 20) + i))
                        guest.append(~home)
            if row:
                row = pa.array(np.concatenate(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(cell)), pa.array(np.concatenate(guest)), batch.column(0).take(row),
                     batch.column(1).take(row)], ["cell", "guest", "word", "n"])
    return run


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced letter or, if ``b`` is longer, by one inserted letter."""
    size = a.shape[1]
    if b.shape[1] == size:
        return (a != b).sum(axis=1) == 1
    ahead, behind = a != b[:, :size], (a != b[:, 1:])[:, ::-1]
    prefix = np.where(ahead.any(axis=1), ahead.argmax(axis=1), size)
    suffix = np.where(behind.any(axis=1), behind.argmax(axis=1), size)
    return prefix + suffix >= size


def _search(guests: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(guest, member)`` row numbers of all pairs one edit apart, both given as letters; members may be longer by one."""
    longer = members.shape[1] - guests.shape[1]
    q, m = _counts(guests), _counts(members)
    q_norm, m_norm = (q * q).sum(axis=1), (m * m).sum(axis=1)
    found = [np.zeros((2, 0), np.int64)]
    todo = [(np.arange(len(m)), np.arange(len(q)))]
    while todo:
        inside, near = todo.pop()
        points = m[inside]
        near = near[_reaches(q[near], points.min(axis=0), points.max(axis=0), longer)]
        if not len(near):
            continue
        at = _cut(points) if len(inside) > _LEAF else None
        if at is not None:
            left = points[:, at[0]] <= at[1]
            todo += [(inside[left], near), (inside[~left], near)]
            continue
        for some in np.array_split(near, len(near) * len(inside) // 4_000_000 + 1):
            # Squared distances; counts one up and one down have 2, one up alone has 1.
            apart = q_norm[some][:, None] + m_norm[inside] - 2 * (q[some] @ points.T)
            i, j = np.nonzero(apart <= 2 - longer)
            i, j = some[i], inside[j]
            good = _one_edit(guests[i], members[j])
            found.append(np.stack([i[good], j[good]]))
    return tuple(np.concatenate(found, axis=1))


def _search_cell(cell: pa.Table) -> pa.Table:
    """Pairs of a cell's members with its words of the same length, and with shorter ones in both directions."""
    words = np.array(cell.column("word").to_pylist(), dtype=object)
    n, guest = cell.column("n").to_numpy(), cell.column("guest").to_numpy(zero_copy_only=False)
    length = np.array([len(w) for w in words])
    members = np.flatnonzero(~guest)
    parts = [np.zeros((2, 0), np.int64)]
    if len(members):
        letters = _letters(words[members].tolist())
        for size in (letters.shape[1], letters.shape[1] - 1):
            others = np.flatnonzero(length == size)
            if len(others) and size:
                a, b = _search(_letters(words[others].tolist()), letters)
                parts.append(np.stack([others[a], members[b]]))
                if size < letters.shape[1]:
                    parts.append(parts[-1][::-1])
    a, b = np.concatenate(parts, axis=1)
    return pa.table({"word": pa.array(words[a], pa.string()), "near": pa.array(words[b], pa.string()), "near_n": n[b]})


def near_words(counts: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for every two words of ``counts(word, n)`` that differ by exactly one code point.

    One is inserted, deleted or replaced.  Every pair comes in both directions.  Words must be distinct, not null
    and not empty.
    """
    # At most one row for each CELL words.
    long_lists = {r["size"]: r["words"] for r in counts.groupBy(F.length("word").alias("size")).agg(
        F.count(F.lit(1)).alias("words")).where(F.col("words") > CELL).collect()}
    boxes = {}
    if long_lists:
        drawn = (counts.where(F.length("word").isin(list(long_lists))).orderBy(F.xxhash64("word")).limit(SAMPLE)
                 .select("word").collect())
        for size, words in long_lists.items():
            sample = [r["word"] for r in drawn if len(r["word"]) == size]
            if sample:
                boxes[size] = _cells(_counts(_letters(sample)), words)
    tasks = max(counts.sparkSession.sparkContext.defaultParallelism, 2 * sum(len(low) for low, _ in boxes.values()))
    placed = counts.select("word", "n").mapInArrow(_place(boxes), "cell long, guest boolean, word string, n long")
    # A stated number of tasks, since cells are small in bytes but not in work.
    return placed.repartition(tasks, "cell").groupBy("cell").applyInArrow(_search_cell, "word string, near string, near_n long")


def spelling_groups(counts: DataFrame, times: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``counts(word, n)``.

    ``n_near`` counts the words one edit away.  The most frequent of them (ties: the first in code-point order) is
    the word's ``form`` if it occurs at least ``times`` as often, with ``times`` above 1.  ``root`` is reached by following
    forms to the last, and is the word itself if it has none.  An empty table gives an empty result.
    """
    counts = checkpoint(counts.select("word", F.col("n").cast("long").alias("n")))
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    usual = -F.col("best.rank") >= times * F.col("n")
    found = checkpoint(counts.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n")))
    roots = checkpoint(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:  # every round doubles the steps taken; each step multiplies the count, so there are few
        onward = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        moved = checkpoint(roots.join(onward, F.col("root") == F.col("at"), "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
