"""Signatures of word sets such that any two sets above a Jaccard threshold share at least one.

Sets are grouped into bands by size.  In a band the universe of hashed elements is cut into segments,
just enough of them that two linked sets must have a few segments in which they differ by one element
at most.  Every segment has two halves, and of two sets that differ by one element there, one half is
equal: that half is a signature.  A half with too few elements says little, so a segment with such a half
is indexed by its one-deletion neighbourhood instead: the segment as a whole and without each element
in turn.  How many segments to spare and how small a half may be is chosen per band by expected cost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from cohortia.llm.shingles import mix

_GROWTH = 1.4
#: Chance that an element of a set is one that many unrelated sets hold, and what a signature made of such
#: elements alone costs, in signatures: it brings unrelated sets together.
_COMMON, _COLLISION = 0.05, 200.0


@dataclass(frozen=True)
class Band:
    """Sets of ``lower`` to ``upper`` elements, and how their signatures are made."""

    lower: int
    upper: int
    segments: int
    spare: int
    least_half: int


def _poisson(mean: float, k: int) -> float:
    return math.exp(-mean) * mean ** k / math.factorial(k)


def _cost(upper: int, segments: int, spare: int, least_half: int) -> float:
    """Expected signatures of a set of about ``upper`` elements, counting likely collisions as well."""
    half = 0.85 * upper / segments / 2
    small = sum(_poisson(half, k) for k in range(least_half))
    weak = 1 - (1 - small) ** 2
    rows = 2 * (1 - small) + weak * (2 + half)
    common = sum(_poisson(half, k) * _COMMON ** k for k in range(least_half, least_half + 3)) * 2
    nothing = _poisson(2 * half, 0) + _poisson(2 * half, 1)
    return segments * (rows + _COLLISION * common) + _COLLISION * (segments * nothing) ** (spare + 1)


@lru_cache(maxsize=8)
def bands(percent: int, largest: int) -> tuple[Band, ...]:
    """Bands for sizes up to ``largest`` at a Jaccard threshold of ``percent`` / 100."""
    found, lower = [], 1
    while not found or found[-1].upper < largest:
        upper = max(lower, int((lower - 1) * _GROWTH), 100 * lower // percent)
        apart = 2 * upper * (100 - percent) // (100 + percent)
        options = [(_cost(upper, apart // 2 + 1 + spare, spare, least), apart // 2 + 1 + spare, spare, least)
                   for spare in range(4) for least in (1, 2, 3)]
        _, segments, spare, least = min(options)
        found.append(Band(lower, upper, segments if apart else 0, spare, least))
        lower = upper + 1
    return tuple(found)


def signatures(values: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(set index, signature)`` pairs of hashed sets laid end to end.

    Sets that can only link with equal ones have no signature.  A set near the top of its band also gets
    the signatures of the next band, where it meets the larger sets.
    """
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    table = bands(percent, int(counts.max()))
    table = bands(percent, table[-1].upper + 1)
    uppers = np.array([b.upper for b in table])
    home = np.searchsorted(uppers, counts)
    rises = 100 * counts >= percent * (uppers[home] + 1)
    owner = np.repeat(np.arange(len(counts)), counts)
    parts = [_of_band(values, owner, counts, home, np.ones(len(counts), bool), table),
             _of_band(values, owner, counts, home + 1, rises, table)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _of_band(values, owner, counts, band, wanted, table):
    pad = list(table) + [table[-1]]
    segments = np.array([b.segments for b in pad])[band] * (wanted & (counts > 0))
    least = np.array([b.least_half for b in pad])[band]
    spare = np.array([b.spare for b in pad])[band]
    keep = segments[owner] > 0
    values, owner = values[keep], owner[keep]
    first = np.cumsum(segments) - segments
    segment = first[owner] + ((values >> np.uint64(32)) * segments[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    half = 2 * segment + (values & np.uint64(1)).astype(np.int64)
    element = mix(values ^ np.uint64(0x5851F42D4C957F2D))
    n_segments = int(segments.sum())
    sums = np.zeros(2 * n_segments, dtype=np.uint64)
    np.add.at(sums, half, element)
    size = np.bincount(half, minlength=2 * n_segments).reshape(-1, 2)
    of_set = np.repeat(np.arange(len(counts)), segments)
    # The place of a segment in its band; signatures of different places must not meet.
    place = mix((band[of_set].astype(np.uint64) << np.uint64(32)) + (np.arange(n_segments) - first[of_set]).astype(np.uint64))
    strong = size >= least[of_set][:, None]
    weak = ~strong.all(axis=1)
    whole = sums.reshape(-1, 2).sum(axis=1, dtype=np.uint64)
    total = size.sum(axis=1)
    # Empty signatures are needed only where more segments than the spare ones have next to nothing in them.
    bare = np.bincount(of_set[total <= 1], minlength=len(counts)) > spare
    out = []
    for k in (0, 1):
        at = np.flatnonzero(strong[:, k])
        out.append((of_set[at], mix(place[at] + np.uint64(k + 1) ^ sums[2 * at + k])))
    at = np.flatnonzero(weak & ((total > 0) | bare[of_set]))
    out.append((of_set[at], mix(place[at] + np.uint64(3) ^ whole[at])))
    at = np.flatnonzero(weak[segment] & ((total[segment] > 1) | bare[owner]))
    at_segment = segment[at]
    out.append((owner[at], mix(place[at_segment] + np.uint64(3) ^ (whole[at_segment] - element[at]))))
    return np.concatenate([o[0] for o in out]), np.concatenate([o[1] for o in out])
