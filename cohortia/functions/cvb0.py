"""CVB0 kernel: per-document topic inference in NumPy over Arrow batches of packed vectors.

For a frozen topic-term count matrix ``N`` (K x V) the smoothed term distribution is
``phi[k, v] = (N[k, v] + eta) / (N_k + eta V)``.  Each document starts at ``theta = 1/K`` and
repeats ``gamma[k, v] ~ phi[k, v] (theta[k] + alpha)`` (normalised over k for each of its terms)
and ``theta[k] ~ sum_v x[v] gamma[k, v]`` (normalised to 1).  Training sums ``x[v] gamma[k, v]``
of the last iteration into a fresh count matrix; scoring uses
``-sum_v x[v] ln(sum_k phi[k, v] (theta[k] + alpha) / (1 + K alpha))``.

The documents of a block are laid end to end (CSR), and those with equally many terms are processed together, a
few at a time, so memory hardly grows with the number of topics.  A block comes with the model rows of its own terms only.
Documents may bring their own start and number of iterations, and the rows may hold several models side by
side: ``sizes`` lists their numbers of topics.
The functions here run inside Spark tasks.
"""

from __future__ import annotations

import numpy as np

#: Vector entries whose rounds run together.
CACHED_ENTRIES = 4_096


def smoothed_phi(counts: np.ndarray, totals: np.ndarray, eta: float, vocabulary: int) -> np.ndarray:
    """``phi`` of some terms (K x n) from their counts, the K topic totals and the size of the whole dictionary.

    It takes the place of ``counts``, which are a task's largest array.
    """
    counts += eta
    counts /= totals[:, None] + eta * vocabulary
    return counts


def infer(phi: np.ndarray, offsets: np.ndarray, idx: np.ndarray, x: np.ndarray, alpha: float,
          iters: int, start: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mixtures ``theta`` (D x K) of a CSR batch of documents, and the last round's ``prior`` (D x K) and ``ratio`` (nnz).

    ``start`` holds the mixtures to begin with, by default ``1/K`` everywhere.  ``prior`` is ``theta + alpha`` before the
    last round and ``ratio`` is ``x`` over the sum that normalises ``gamma``, so ``x gamma = phi prior ratio``.  Documents with
    equally many terms go through all rounds together, few enough that their rows of ``phi`` stay in the processor's cache.
    """
    k = phi.shape[0]
    rows = np.ascontiguousarray(phi.T)
    lengths = np.diff(offsets)
    theta = np.full((len(lengths), k), 1.0 / k) if start is None else np.array(start, dtype=np.float64)
    prior, ratio = theta + alpha, np.zeros(len(idx))
    if iters > 0:
        theta[lengths == 0] = 1.0 / k
    positive = alpha > 0 and rows.min(initial=1.0) > 0  # then no norm is 0; looking at each would take as long as all the rest
    by_length = np.argsort(lengths, kind="stable")
    firsts = np.flatnonzero(np.diff(lengths[by_length], prepend=-1))
    for group in np.split(by_length, firsts[1:]):
        n = int(lengths[group[0]]) if len(group) else 0
        step = max(1, CACHED_ENTRIES // max(n, 1))
        for docs in (group[i:i + step] for i in range(0, len(group) if n else 0, step)):
            at = offsets[docs][:, None] + np.arange(n)
            p, weights, mix = rows[idx[at]], x[at], theta[docs]
            for _ in range(iters):
                before = mix + alpha
                norm = np.matmul(p, before[:, :, None])[:, :, 0]
                share = weights / (norm if positive else np.where(norm > 0, norm, np.inf))
                sums = np.matmul(share[:, None, :], p)[:, 0] * before
                total = sums.sum(axis=1, keepdims=True)
                mix = np.where(total > 0, sums / np.where(total > 0, total, 1.0), 1.0 / k)
            if iters > 0:
                theta[docs], prior[docs], ratio[at] = mix, before, share
    return theta, prior, ratio


def infer_own(docs, phi: np.ndarray, offsets: np.ndarray, idx: np.ndarray, x: np.ndarray, alpha: float, iters: int,
              part: slice) -> np.ndarray:
    """Mixtures of a batch whose documents may have their own ``start`` and ``rounds``; null means the defaults.

    ``part`` is the model's share of the start values.  Documents of equal rounds are inferred together, so each
    costs only its own rounds.
    """
    if "rounds" not in docs.column_names:
        return infer(phi, offsets, idx, x, alpha, iters)[0]
    rounds = docs.column("rounds").combine_chunks().fill_null(iters).to_numpy(zero_copy_only=False)
    start = docs.column("start").combine_chunks()
    theta = np.full((len(rounds), phi.shape[0]), 1.0 / phi.shape[0])
    known = start.is_valid().to_numpy(zero_copy_only=False)
    if known.any():
        theta[known] = start.flatten().to_numpy(zero_copy_only=False).reshape(known.sum(), -1)[:, part]
    lengths = np.diff(offsets)
    for n in np.unique(rounds):
        rows = np.flatnonzero(rounds == n)
        ends = np.concatenate([[0], np.cumsum(lengths[rows])])
        at = np.repeat(offsets[:-1][rows] - ends[:-1], lengths[rows]) + np.arange(ends[-1])
        theta[rows] = infer(phi, ends, idx[at], x[at], alpha, int(n), theta[rows])[0]
    return theta


def model_parts(sizes) -> list[slice]:
    """Where each of several models lies among the topic columns."""
    ends = np.cumsum(sizes)
    return [slice(int(end - size), int(end)) for size, end in zip(sizes, ends)]


def doc_scores(phi: np.ndarray, offsets: np.ndarray, idx: np.ndarray, x: np.ndarray, theta: np.ndarray,
               alpha: float) -> np.ndarray:
    """Per-document ``-sum_v x[v] ln(sum_k phi[k,v] (theta[k] + alpha) / (1 + K alpha))``."""
    k = phi.shape[0]
    lengths = np.diff(offsets)
    inner = np.zeros(len(idx))
    for t in range(k):
        inner += phi[t, idx] * np.repeat(theta[:, t] + alpha, lengths)
    contrib = -x * np.log(inner / (1.0 + k * alpha))
    return np.bincount(np.repeat(np.arange(len(lengths)), lengths), weights=contrib, minlength=len(lengths))


def read_block(docs, rows, totals: np.ndarray, eta: float, vocabulary: int):
    """A block of packed documents as CSR over its own terms: ``(terms, phi, offsets, idx, x)``.

    ``rows`` holds ``term_id, c0 .. c{K-1}`` for every term of the block, in any order.
    """
    terms = rows.column("term_id").to_numpy().astype(np.int64)
    order = np.argsort(terms)
    terms = terms[order]
    # Term by term, as inference reads them, so that it needs no copy of its own.
    counts = np.empty((len(terms), len(totals))).T
    for t in range(len(totals)):
        counts[t] = rows.column(f"c{t}").to_numpy()[order]
    indices = docs.column("indices").combine_chunks()
    offsets = np.concatenate([[0], np.cumsum(indices.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    idx = np.searchsorted(terms, indices.flatten().to_numpy(zero_copy_only=False))
    x = docs.column("values").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return terms, smoothed_phi(counts, totals, eta, vocabulary), offsets, idx, x


def train_block(docs, rows, totals, eta: float, vocabulary: int, alpha: float, iters: int, sizes):
    """Expected counts of one block, one row per term: ``term_id, c0 .. c{K-1}``."""
    import pyarrow as pa

    terms, phi, offsets, idx, x = read_block(docs, rows, totals, eta, vocabulary)
    lengths = np.diff(offsets)
    cols = {"term_id": pa.array(terms.astype(np.int32))}
    for part in model_parts(sizes):
        _, prior, ratio = infer(phi[part], offsets, idx, x, alpha, iters)
        for t in range(prior.shape[1]):
            sums = phi[part.start + t] * np.bincount(idx, weights=ratio * np.repeat(prior[:, t], lengths), minlength=len(terms))
            cols[f"c{part.start + t}"] = pa.array(sums)
    return pa.table(cols)


def infer_block(docs, rows, totals, eta: float, vocabulary: int, alpha: float, iters: int, sizes):
    """Final mixtures of one block, one row per document: ``doc_id, theta``; several models' mixtures follow each other."""
    import pyarrow as pa

    _, phi, offsets, idx, x = read_block(docs, rows, totals, eta, vocabulary)
    theta = np.concatenate([infer_own(docs, phi[part], offsets, idx, x, alpha, iters, part) for part in model_parts(sizes)],
                           axis=1)
    ends = np.arange(len(theta) + 1, dtype=np.int32) * len(totals)
    return pa.table({"doc_id": docs.column("doc_id"), "theta": pa.ListArray.from_arrays(ends, theta.reshape(-1))})


def score_block(docs, rows, totals, eta: float, vocabulary: int, alpha: float, iters: int, sizes):
    """Sums of document scores and weights of one block: a row ``topics, score, weight, docs`` per model."""
    import pyarrow as pa

    _, phi, offsets, idx, x = read_block(docs, rows, totals, eta, vocabulary)
    scores = []
    for part in model_parts(sizes):
        theta = infer_own(docs, phi[part], offsets, idx, x, alpha, iters, part)
        scores.append(float(doc_scores(phi[part], offsets, idx, x, theta, alpha).sum()))
    n = len(scores)
    return pa.table({"topics": pa.array(list(sizes), pa.int32()), "score": scores, "weight": [float(np.abs(x).sum())] * n,
                     "docs": [docs.num_rows] * n})
