"""Quality rules: word statistics, and how well a text compresses.

Text that repeats itself compresses far better than prose, and noise far worse.  What is normal depends on
length, since a compressor needs some text to learn from, so each length has limits of its own.  The whole
text is compressed, and fixed chunks of it too, which finds a long bad stretch inside an ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.llm.shingles import SPACE, mix, text_blocks, word_hashes
from cohortia.tables import read_table

#: Up to so many UTF-8 bytes: lowest and highest compressed share of prose at zstandard level 3.
BANDS = (
    (150, 0.55, 9.0),
    (300, 0.45, 1.10),
    (600, 0.48, 0.85),
    (1_200, 0.455, 0.75),
    (2_500, 0.43, 0.70),
    (5_000, 0.41, 0.66),
    (10_000, 0.39, 0.63),
    (30_000, 0.37, 0.62),
    (100_000, 0.35, 0.60),
    (1 << 62, 0.30, 0.60),
)
#: Up to so many UTF-8 bytes a character: what the lowest share is multiplied by.  Scripts whose letters take two
#: or three bytes repeat the first of them all the time, so their prose compresses further.
SCRIPTS = ((1.4, 1.0), (2.2, 0.8), (4.0, 0.65))


@dataclass(frozen=True)
class Rules:
    """``chunk`` bytes are judged at a time; a text may have ``bad_chunks`` of its chunks outside the limits."""

    bands: tuple = BANDS
    scripts: tuple = SCRIPTS
    chunk: int = 2_048
    bad_chunks: float = 0.2
    min_words: int = 50
    max_repeat_percent: int = 50


_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "compressed_share double, bad_chunk_share double, base_failed boolean, kept boolean")


def _per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(np.concatenate([[0], total[ends]]))


def repeated_words(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text: words that lie in a three-word window which the text holds twice or more."""
    stops = np.cumsum(counts)
    window = words.copy()
    for k in (1, 2):
        window[:-k] = mix(window[:-k]) + words[k:]
    order = np.arange(len(words))
    for start, stop in zip(stops - counts, stops - 2):
        if stop > start:
            order[start:stop] = start + np.argsort(window[start:stop])
    owner = np.repeat(np.arange(len(counts)), counts)
    valid = np.arange(len(words)) < (stops - 2)[owner]
    ranked = window[order]
    same = (ranked[1:] == ranked[:-1]) & (owner[1:] == owner[:-1]) & valid[1:] & valid[:-1]
    twice = np.zeros(len(words) + 2, dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = twice[:-2].copy()
    covered[1:] |= twice[:-3]
    covered[2:] |= twice[:-4]
    return _per_text(covered, stops)


def _outside(share: float, raw: bytes, rules: Rules) -> bool:
    low, high = next((low, high) for most, low, high in rules.bands if len(raw) <= most)
    n_chars = max(1, len(raw.translate(None, _CONTINUATION)))
    factor = next((factor for most, factor in rules.scripts if len(raw) <= most * n_chars), rules.scripts[-1][1])
    return not low * factor <= share <= high


def compression(raw: bytes, rules: Rules, press) -> tuple[float, float, bool]:
    """Compressed share of the text, share of its chunks outside their limits, and whether it passes."""
    if not raw:
        return 0.0, 0.0, False
    share = len(press(raw)) / len(raw)
    starts = range(0, max(1, len(raw) - rules.chunk // 2), rules.chunk)
    parts = [raw[s:s + rules.chunk] for s in starts] if len(raw) > rules.chunk else []
    if parts and len(parts) * rules.chunk < len(raw):  # a short rest is judged with what stands before it
        parts.append(raw[-rules.chunk:])
    bad = sum(_outside(len(press(p)) / len(p), p, rules) for p in parts) / max(1, len(parts))
    return share, bad, not _outside(share, raw, rules) and bad <= rules.bad_chunks


def _judge(rules: Rules):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for row, data, ends in text_blocks(batch.column(batch.num_columns - 1)):
                words, n_words = word_hashes(data, ends, fold=False)
                starts = np.concatenate([[0], ends[:-1]])
                n_repeat = repeated_words(words, n_words) if len(words) else np.zeros(len(ends), np.int64)
                letters = _per_text(~SPACE[data] & (data & 0xC0 != 0x80), ends)
                failed = (n_words < rules.min_words) | (100 * n_repeat > rules.max_repeat_percent * n_words)
                n_dup, found = [], []
                for a, b in zip(starts, ends):
                    raw = data[a:b].tobytes()
                    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
                    n_dup.append(len(lines) - len(set(lines)))
                    found.append(compression(raw, rules, press))
                share, bad, good = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [c.slice(row, len(ends)) for c in batch.columns[:-1]]
                    + [pa.array(n_words, pa.int64()), pa.array(letters), pa.array(_per_text(_SYMBOL[data], ends)),
                       pa.array(n_dup, pa.int64()), pa.array(n_repeat, pa.int64()), pa.array(share), pa.array(bad),
                       pa.array(failed), pa.array(np.array(good) & ~failed)],
                    [*batch.schema.names[:-1], *(c.split()[0] for c in _SCHEMA.split(", "))])
    return run


def judge_quality(docs: DataFrame, keep: list[str], text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The columns ``keep`` and the text's statistics and verdict, one row per row of ``docs``.

    Words are runs of characters other than space and tab to carriage return.  ``base_failed`` marks texts
    with too few words or with most of them inside repeated three-word windows; ``kept`` is true if a
    text passes that and its compression is within the limits for its length and script.  Null and empty texts have
    no words and fail.  ``keep`` may hold the text column itself.
    """
    rows = docs.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(keep)), F.col(text_col).cast("string").alias("t"))
    kinds = ", ".join(f"k{i} {rows.schema[i].dataType.simpleString()}" for i in range(len(keep)))
    judged = rows.mapInArrow(_judge(rules), f"{kinds}, {_SCHEMA}" if keep else _SCHEMA)
    return judged.toDF(*keep, *judged.columns[len(keep):])


def keep_good(docs: DataFrame, text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` whose text ``judge_quality`` keeps, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return judge_quality(rows, ["row"], rules=rules).where("kept").select(*(F.col("row")[c].alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the quality verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"), ["doc_id"])
