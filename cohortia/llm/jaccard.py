"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with equal shingle sets fall together first.  Signatures (see ``segments``) then bring every
pair that may be linked into a common cell, named by the smallest set key among the documents that share
a signature.  Cells first compare outlines, bitmaps a small part of a text's size that never rule out a true link.  Every
text is then checked against one other text that its outline allows, which already joins most families.  Only texts whose
outlines still allow a link between different components are sent to their cells and checked exactly,
in blocks of bounded size.  Connected components of the links found are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.llm.components import components
from cohortia.llm.segments import signatures
from cohortia.llm.shingles import mix, shingle_sets, text_blocks
from cohortia.session import checkpoint
from cohortia.tables import read_table

#: Texts, and outlines, of one side of a block; larger cells are cut into blocks and compared block by block.
BLOCK = 500
OUTLINE_BLOCK = 2_000
#: Signatures that are compared together, on average, and that a task packs at once.
GROUP = 4_000_000
PACKED = 1_000_000
_SEEN = 200_000
#: Bytes of a signature that are kept within its group.  If two signatures agree in them by chance, outlines part the texts.
_KEPT = 5


def _keys(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit keys of each hashed set."""
    ends = np.cumsum(counts)
    out = []
    for salt in (0x243F6A8885A308D3, 0x13198A2E03707344):
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(salt)), dtype=np.uint64)])
        out.append(mix(total[ends] - total[ends - counts] + counts.astype(np.uint64)).view(np.int64))
    return out[0], out[1]


def _outlines(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A bitmap for each set in which every element flips one bit.

    Two bitmaps differ in no more bits than their sets do in elements.  Sizes are powers of two, so that a
    longer bitmap can be folded to the length of a shorter one.
    """
    bits = 2 << np.maximum(np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64), 5)
    starts = np.cumsum(bits) - bits
    owner = np.repeat(np.arange(len(counts)), counts)
    at = starts[owner] + (values & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    flips = np.packbits((np.bincount(at, minlength=int(bits.sum())) & 1).astype(np.uint8))
    offsets = np.concatenate([starts, [bits.sum()]]) // 8
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(flips)]).cast(pa.binary())


def _set_keys(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, ends in text_blocks(batch.column(1)):
                values, counts = shingle_sets(data, ends, size)
                key, check = _keys(values, counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(ends)), pa.array(counts, pa.int64()), pa.array(key), pa.array(check),
                     _outlines(values, counts)], ["doc", "n_shingles", "key", "check", "outline"])
    return run


def _signature_groups(size: int, percent: int, groups: int):
    """Signatures packed by group: most occur in one text only, so what is sent of each has to be short."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # of this task; another copy would only repeat the same rows
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, data, ends in text_blocks(batch.column(0)):
                values, counts = shingle_sets(data, ends, size)
                key, _ = _keys(values, counts)
                if len(seen) > _SEEN:
                    seen.clear()
                fresh = np.array([not (k in seen or seen.add(k)) for k in key.tolist()], dtype=bool)
                values, counts, key = values[np.repeat(fresh, counts)], counts[fresh], key[fresh]
                owner, signature = signatures(values, counts, percent)
                held.append((key[owner], signature))
                if sum(len(k) for k, _ in held) >= PACKED:
                    yield _packed(held, groups)
                    held = []
        if held:
            yield _packed(held, groups)
    return run


def _packed(held: list[tuple[np.ndarray, np.ndarray]], groups: int) -> pa.RecordBatch:
    """One row per group: the ends of its signatures sorted by key, a bit for each that begins a new key, and those keys."""
    key, signature = (np.concatenate(part) for part in zip(*held))
    group = ((signature >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((key, group))
    key, signature, group = key[order], signature[order], group[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
    ends = signature.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEPT]
    numbers, starts = np.unique(group, return_index=True)
    slices = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(key)])]
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers.astype(np.int32)), pa.array([ends[s].tobytes() for s in slices], pa.binary()),
         pa.array([np.packbits(new[s]).tobytes() for s in slices], pa.binary()),
         pa.array([key[s][new[s]].tobytes() for s in slices], pa.binary())], ["group", "signatures", "new", "keys"])


def _cells(group: pa.Table) -> pa.Table:
    """``(key, cell)`` of the texts that share a signature of a group; the smallest key names the cell."""
    signature, key = [], []
    for ends, new, keys in zip(*(group.column(c).to_pylist() for c in ("signatures", "new", "keys"))):
        whole = np.zeros((len(ends) // _KEPT, 8), dtype=np.uint8)
        whole[:, :_KEPT] = np.frombuffer(ends, np.uint8).reshape(-1, _KEPT)
        signature.append(whole.view("<u8")[:, 0])
        key.append(np.frombuffer(keys, np.int64)[np.cumsum(np.unpackbits(np.frombuffer(new, np.uint8), count=len(whole)), dtype=np.int64) - 1])
    signature, key = np.concatenate(signature), np.concatenate(key)
    order = np.argsort(signature)
    signature = signature[order]
    again = signature[1:] == signature[:-1]
    shared = np.concatenate([again, [False]]) | np.concatenate([[False], again])
    signature, key = signature[shared], key[order[shared]]
    if not len(key):
        return pa.table({"key": pa.array([], pa.int64()), "cell": pa.array([], pa.int64())})
    starts = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]]))
    sizes = np.diff(np.append(starts, len(key)))
    cell = np.repeat(np.minimum.reduceat(key, starts), sizes)
    several = cell < np.repeat(np.maximum.reduceat(key, starts), sizes)
    return pa.table({"key": key[several], "cell": cell[several]}).group_by(["key", "cell"]).aggregate([])


def _linked(values: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Smallest index that each set reaches over links, from all intersection sizes at once."""
    n = len(counts)
    owner = np.repeat(np.arange(n), counts)
    elements, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], column[shared]
    number = np.cumsum(times > 1) - 1
    column = number[column]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), dtype=np.float32)  # exact: counts stay far below 2**24
    step = 2048
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [low, low + step])
        part = np.zeros((n, step), dtype=np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    union = counts[:, None] + counts[None, :] - common
    link = (100 * common.astype(np.float64) >= percent * union) & (counts > 0)[:, None]
    label = np.full(n, -1)
    for first in range(n):
        if label[first] < 0:
            front = np.array([first])
            while len(front):
                label[front] = first
                front = np.flatnonzero(link[front].any(axis=0) & (label < 0))
    return label


def _check_cell(size: int, percent: int):
    def run(cell: pa.Table) -> pa.Table:
        docs = cell.column("doc").combine_chunks()
        values, counts = [], []
        for _, data, ends in text_blocks(cell.column("text").combine_chunks()):
            v, c = shingle_sets(data, ends, size)
            values.append(v)
            counts.append(c)
        label = _linked(np.concatenate(values), np.concatenate(counts), percent)
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": docs.take(pa.array(label[moved])), "b": docs.take(pa.array(moved))})
    return run


def _alike(percent: int):
    """The sets of a block whose outlines allow a link with a set of another component, each with the first such set."""
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("key")
        n, label = block.column("n_shingles").to_numpy(), block.column("label").to_numpy()
        outlines = [np.frombuffer(o, np.uint8) for o in block.column("outline").to_pylist()]
        size = min(map(len, outlines))
        bits = np.unpackbits(np.stack([np.bitwise_xor.reduce(o.reshape(-1, size)) for o in outlines]), axis=1)
        signs = 1 - 2 * bits.astype(np.float32)
        differing = (8 * size - signs @ signs.T) / 2
        near = (100 + percent) * differing <= (100 - percent) * (n[:, None] + n)
        near &= label[:, None] != label
        found = np.flatnonzero(near.any(axis=1))
        keys = block.column("key").to_numpy()
        return pa.table({"cell": block.column("cell").take(found), "key": keys[found], "partner": keys[near[found].argmax(axis=1)]})
    return run


def _in_blocks(cells: DataFrame, size: int) -> DataFrame:
    """``(cell, key, i, j)``: every two keys of a cell meet in a pair of blocks of about ``size`` keys."""
    blocks = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("int").alias("blocks"))
    return (cells.join(blocks, "cell").withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("cell", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def _possible_links(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(cell, key, partner)`` of the keys of ``cells`` that may link with another component of ``sets``."""
    return (_in_blocks(cells, OUTLINE_BLOCK).join(sets.select("key", "n_shingles", "outline", "label"), "key")
            .groupBy("cell", "i", "j").applyInArrow(_alike(percent), "cell long, key long, partner long"))


def _likely(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``wanted``, so that a join need not move their texts.

    A bitmap of hashes goes to every task; it takes up to 2 MB however many rows are wanted.
    """
    place = F.pmod(F.xxhash64(column), F.lit(1 << 24)) + 1
    bits = wanted.select(place.alias("_at")).groupBy(F.bitmap_bucket_number("_at").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_part")
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(rows.columns)


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4,
                       percent: int = 85) -> DataFrame:
    """``(id, n_shingles, component_id)`` per row: who is linked with whom, directly or over others.

    Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets of ``size``-word
    shingles; ``component_id`` is the smallest id reachable.  Null and wordless texts have no shingles and
    link with nothing.  Rows that repeat an id count as one document; rows without an id come back with
    the component of their text's copies, or null.  Other columns of ``docs`` play no part.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    sets = checkpoint(rows.mapInArrow(_set_keys(size), "doc long, n_shingles long, key long, check long, outline binary"))
    copies = sets.where("n_shingles > 0").groupBy("key", "check").agg(F.min("doc").alias("first"))

    shingles = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    groups = max(spark.sparkContext.defaultParallelism, math.ceil(1.5 * shingles / GROUP))  # about 1.5 signatures a shingle
    cells = checkpoint(
        rows.select("text").mapInArrow(_signature_groups(size, percent, groups), "group int, signatures binary, new binary, keys binary")
        .groupBy("group").applyInArrow(_cells, "key long, cell long").select("cell", "key").distinct())
    # One document stands for all copies, and is its own component at first.
    alone = checkpoint(
        sets.where("n_shingles > 0 AND doc IS NOT NULL").join(cells.select("key").distinct(), "key", "left_semi").groupBy("key")
        .agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("n_shingles"), F.first("outline").alias("outline"))
        .withColumn("label", F.col("doc")))
    possible = checkpoint(_possible_links(cells, alone, percent))
    wanted = checkpoint(alone.join(possible.select("key").distinct(), "key", "left_semi").select("doc", "key"))
    texts = checkpoint(_likely(rows, wanted, "doc").join(wanted, "doc"))
    check = _check_cell(size, percent)

    # Each text with the first that it may link with; popular ones meet their partners in several groups.
    stars = possible.groupBy("key").agg(F.min("partner").alias("cell")).where("cell < key")
    parts = stars.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).cast("int").alias("parts"))
    stars = stars.join(parts, "cell").select("cell", "key", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int").alias("i"))
    stars = stars.union(parts.select("cell", F.col("cell").alias("key"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    links = checkpoint(stars.join(texts, "key").groupBy("cell", "i").applyInArrow(check, "a long, b long"))

    joined = alone.drop("label").join(components(links), F.col("doc") == F.col("node"), "left").withColumn(
        "label", F.coalesce("component", "doc"))
    left = checkpoint(_possible_links(possible.select("cell", "key").distinct(), joined, percent).select("cell", "key").distinct())
    more = checkpoint(_in_blocks(left, BLOCK).join(texts, "key").groupBy("cell", "i", "j").applyInArrow(check, "a long, b long"))
    found = components(links.union(more))
    return (
        sets.join(copies, ["key", "check"], "left").join(found, F.col("first") == F.col("node"), "left")
        .select(F.col("doc").alias(id_col), "n_shingles",
                F.coalesce("component", "first", "doc").alias("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4,
                     percent: int = 85) -> DataFrame:
    """``docs`` with one document of each component left, that of the smallest id.

    Rows that repeat an id stay or go together, and rows without an id stay.
    """
    found = jaccard_components(docs.select(id_col, text_col), id_col, text_col, size, percent)
    gone = found.where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(gone, id_col, "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy component of every document: four-word shingles, a Jaccard similarity of 0.85 or more."""
    return jaccard_components(read_table(spark, data_dir, "documents"))
