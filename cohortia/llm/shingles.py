"""Word shingles of whole texts as 64-bit hashes, computed for an Arrow batch at a time.

Words are runs of characters other than space and the ASCII controls tab to carriage return; A-Z are
lower-cased.  All texts of a batch are hashed together on their UTF-8 bytes, so there is no Python loop
over words.  Two different shingles share a hash with probability about 2**-64, which is what "equal
shingles" means below.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = pow(0x9E3779B97F4A7C15, 1, 1 << 64)
_INVERSE = pow(_BASE, -1, 1 << 64)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Bytes hashed at once; longer batches are cut between documents, so a long text only adds its own size.
_BLOCK_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int, base: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    return _table(max(n, _BLOCK_BYTES), base)[:n] if n <= _BLOCK_BYTES else _table.__wrapped__(n, base)


@lru_cache(maxsize=2)
def _table(n: int, base: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done:done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


def word_spans(data: np.ndarray, ends: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop offsets of all words of texts laid end to end in ``data``, and the number of words of each text.

    ``ends`` holds the end offset of each text, and ``space`` marks the bytes between words.
    """
    word = ~space[data]
    before = np.empty_like(word)
    before[:1] = False
    before[1:] = word[:-1]
    edges = np.concatenate([[0], ends[:-1]])
    edges = edges[edges < len(data)]
    before[edges] = False
    starts = np.flatnonzero(word & ~before)
    after = np.empty_like(word)
    after[-1:] = False
    after[:-1] = word[1:]
    last = ends[(ends > 0)] - 1
    after[last] = False
    stops = np.flatnonzero(word & ~after) + 1
    return starts, stops, np.diff(np.concatenate([[0], np.searchsorted(starts, ends)]))


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of parts of ``data``: polynomials in their bytes, read off one running sum over the whole buffer."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(len(data), _BASE), out=total[1:])
    value = (total[stops] - total[starts]) * _powers(len(data), _INVERSE)[starts]
    return mix(value + (stops - starts).astype(np.uint64))


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z lower-cased."""
    return _FOLD[data]


def word_hashes(data: np.ndarray, ends: np.ndarray, fold: bool = True,
                space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts laid end to end in ``data``, and the number of words of each text.

    ``fold`` lower-cases A-Z first; see ``word_spans`` for the rest.
    """
    lower = lower_case(data) if fold else data
    starts, stops, counts = word_spans(lower, ends, space)
    return span_hashes(lower, starts, stops), counts


def shingle_sets(data: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending within a text, and how many each text has.

    A text with fewer than ``size`` words, but at least one, has its whole word sequence as one shingle.
    """
    words, counts = word_hashes(data, ends)
    stops = np.cumsum(counts)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.repeat(stops - counts - (np.cumsum(per_text) - per_text), per_text) + np.arange(per_text.sum())
    value = np.zeros(len(at), dtype=np.uint64)
    short = np.repeat(counts < size, per_text)
    width = np.where(short, np.repeat(counts, per_text), size)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        part = padded[at + k] * np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
        value += np.where(k < width, part, np.uint64(0)) if short.any() else part
    value = mix(value + width.astype(np.uint64))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    for i in range(len(ends)):
        value[bounds[i]:bounds[i + 1]].sort()
    new = np.ones(len(value), dtype=bool)
    new[1:] = value[1:] != value[:-1]
    new[bounds[:-1][per_text > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return value[new], kept[bounds[1:]] - kept[bounds[:-1]]


def text_blocks(texts: pa.Array):
    """``(first row, utf-8 bytes, end offsets)`` of slices of a string array; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + _BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[stop]], offsets[row + 1:stop + 1] - offsets[row]
        row = stop
