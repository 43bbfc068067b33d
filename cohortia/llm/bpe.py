"""Byte-level BPE as a finite-state transducer, and streaming decoding.

BPE with a trained merge list has a local criterion: a sequence of tokens is the encoding of its bytes
exactly if each pair of neighbours is the encoding of that pair's bytes.  So a non-deterministic machine can
read a piece byte by byte, guess every token boundary, and drop a guess as soon as a pair fails.  ``Encoder``
makes this machine deterministic on demand, one transition at a time: a state is the set of live guesses.
A token goes out once all live guesses share it.  A guess lasts no longer than the longest token, and what
follows a border soon rules out all but one way to reach it, so only a short end of the input is held back.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.tables import read_table

#: How texts are split before encoding; no token spans two pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts without characters beyond U+024F, for the standard library's faster engine.
LATIN_PATTERN = ("'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
                 .format(L="A-Za-zªµºÀ-ÖØ-öø-ɏ", N="0-9²³¹¼-¾", S=r"\t-\r \x85\xa0"))
_BEYOND_LATIN = re.compile("[^\x00-\u024f]")
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_NEVER = 1 << 60
_NONE = 1 << 36
_MOST_TRANSITIONS = 150_000
_PORTION = 4_096
_MOST_PIECES = 400_000
_MOST_COUNTS = 1_000_000
_HELD_BYTES = 256


class _Known(dict):
    """What ``work`` gives for a piece of text, remembered for the first ``most`` short pieces."""

    def __init__(self, work: Callable, most: int):
        super().__init__()
        self._work, self._most = work, most

    def __missing__(self, piece: str):
        found = self._work(piece)
        if len(piece) <= 64 and len(self) < self._most:
            self[piece] = found
        return found


class Encoder:
    """Encodes pieces of text; transitions and frequent pieces are remembered up to a fixed number."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self._split = regex.compile(pattern).findall
        self._split_latin = re.compile(LATIN_PATTERN).findall if pattern == PATTERN else self._split
        self.tokens = {i: t for t, i in ranks.items()}
        self._child: dict[int, int] = {}  # (node of the token trie) * 256 + byte: next node
        self._token_at: dict[int, int] = {}
        self._depth = [0]  # bytes from the root to each node
        for token, rank in ranks.items():
            node = 0
            for depth, byte in enumerate(token, 1):
                step = node << 8 | byte
                node = self._child.get(step)
                if node is None:
                    node = self._child[step] = len(self._depth)
                    self._depth.append(depth)
            self._token_at[node] = rank
        self._inner = {step >> 8 for step in self._child}  # nodes where a longer token may still end
        self._length = {i: len(t) for t, i in ranks.items()}
        self._borders: dict[int, tuple[list, list] | None] = {}
        self._bytes = [bytes([b]) for b in range(256)]
        self._forget()

    def _forget(self) -> None:
        # A state has its guesses at -1 and, by byte, its moves: next state, token that would end here, and
        # whether no other guess is left.  A guess is the last whole token and a place in the trie, in one number.
        self._start: dict = {-1: (_NONE << 24,)}
        self._states = {self._start[-1]: self._start}
        self._made = 0
        self._pieces = _Known(lambda piece: np.array(self.encode_piece(piece.encode()), dtype=np.int32).tobytes(), _MOST_PIECES)
        self._counts = _Known(lambda piece: len(self.encode_piece(piece.encode())), _MOST_COUNTS)

    def _edges(self, token: int) -> tuple[list, list] | None:
        """How the first and the last part of a token grow while its bytes are joined.

        Each list has the successive parts, and the rank up to which each of them waits for its
        neighbour inside the token.  None if joining these bytes does not give this token.
        """
        parts = [self._bytes[b] for b in self.tokens[token]]
        first, last, level = [], [], -1
        while len(parts) > 1:
            rank, i = min([(self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))])
            if rank == _NEVER:
                return None
            level = max(level, rank)
            if i == 0:
                first.append((parts[0], level))
            if i == len(parts) - 2:
                last.append((parts[-1], level))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [*first, (parts[0], _NEVER)], [*last, (parts[0], _NEVER)]

    def _may_follow(self, last: int, token: int) -> bool:
        """True unless joining the bytes of both tokens would at some time join parts across their border."""
        for t in (last, token):
            if t != _NONE and t not in self._borders:
                self._borders[t] = self._edges(t)
        right = self._borders[token]
        if last == _NONE or right is None:
            return right is not None
        left, right, i, j, rank_of = self._borders[last][1], right[0], 0, 0, self.ranks.get
        while True:
            (a, until_a), (b, until_b) = left[i], right[j]
            across = rank_of(a + b, _NEVER)
            if across < until_a and across <= until_b:
                return False
            if until_a == until_b == _NEVER:
                return True
            if until_a <= until_b:
                i += 1
            else:
                j += 1

    def _move(self, state: dict, byte: int) -> tuple[dict, int, bool]:
        """Works out one transition.  Exactly one token can end at any place, since the bytes so far have
        exactly one encoding."""
        guesses, ending = [], -1
        for guess in state[-1]:
            node = guess & 0xFFFFFF
            after = self._child.get(node << 8 | byte)
            if after is None:
                continue
            if after in self._inner:
                guesses.append(guess - node + after)
            if ending < 0:
                token = self._token_at.get(after)
                if token is not None and self._may_follow(guess >> 24, token):
                    ending = token
        found = (*guesses, ending << 24)
        after = self._states.get(found) or {-1: found}
        move = after, ending, not guesses
        self._made += 1
        if self._made <= _MOST_TRANSITIONS:  # the first ones met are the frequent ones
            self._states[found] = after
            state[byte] = move
        return move

    def _settle(self, endings: list[int]) -> list[int]:
        """Tokens up to the last place of ``endings``, read backwards from the one that ends there."""
        out, place, length = [], len(endings), self._length
        while place:
            token = endings[place - 1]
            out.append(token)
            place -= length[token]
        return out[::-1]

    def _shared(self, state: dict, endings: list[int]) -> int:
        """The last place of ``endings`` that all live guesses have as a border; 0 if there is none yet."""
        *guesses, ending = state[-1]
        places = {len(endings) - self._depth[guess & 0xFFFFFF] for guess in guesses}
        if ending >= 0:
            places.add(len(endings))
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - self._length[endings[last - 1]])
        return places.pop()

    def stream(self, piece: Iterable[int]) -> Iterator[list[int]]:
        """Token ids of one piece, in portions, while its bytes arrive; at most about ``_HELD_BYTES`` are held back."""
        if self._made > 50 * _MOST_TRANSITIONS:  # what is frequent may have changed
            self._forget()
        state, endings, full = self._start, [], _HELD_BYTES
        for byte in piece:
            state, token, certain = state.get(byte) or self._move(state, byte)
            endings.append(token)
            if certain:
                yield self._settle(endings)
                endings, full = [], _HELD_BYTES
            elif len(endings) >= full:
                place = self._shared(state, endings)
                if place:
                    yield self._settle(endings[:place])
                    endings = endings[place:]
                full = max(_HELD_BYTES, len(endings) + _HELD_BYTES // 4)
        yield self._settle(endings)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself a token stays whole."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else [token for part in self.stream(piece) for token in part]

    def _pieces_of(self, text: str) -> list[str]:
        return self._split(text) if _BEYOND_LATIN.search(text) else self._split_latin(text)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text as 32-bit integers."""
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, self._pieces_of(text))), dtype=np.int32)

    def count(self, text: str) -> int:
        """The number of token ids of a whole text; numbers are small, so more pieces are remembered."""
        return sum(map(self._counts.__getitem__, self._pieces_of(text)))


def _utf8_machine() -> list[list[int]]:
    """Transitions of well-formed UTF-8 by state and byte; state 0 is between characters, -1 is an error."""
    table = [[-1] * 256 for _ in range(8)]
    spans = [  # state, first and last byte, next state
        (0, 0x00, 0x7F, 0), (0, 0xC2, 0xDF, 1), (0, 0xE0, 0xE0, 2), (0, 0xE1, 0xEC, 3), (0, 0xED, 0xED, 4),
        (0, 0xEE, 0xEF, 3), (0, 0xF0, 0xF0, 5), (0, 0xF1, 0xF3, 6), (0, 0xF4, 0xF4, 7), (1, 0x80, 0xBF, 0),
        (2, 0xA0, 0xBF, 1), (3, 0x80, 0xBF, 1), (4, 0x80, 0x9F, 1), (5, 0x90, 0xBF, 3), (6, 0x80, 0xBF, 3),
        (7, 0x80, 0x8F, 3),
    ]
    for state, first, last, after in spans:
        table[state][first:last + 1] = [after] * (last - first + 1)
    return table


_UTF8 = _utf8_machine()


class Utf8Stream:
    """Turns bytes that arrive in arbitrary portions into text, holding back an unfinished character.

    Only the last bytes of a portion can belong to an unfinished character, so the state machine runs
    over those; malformed bytes come out as U+FFFD.
    """

    def __init__(self) -> None:
        self.held = b""

    def feed(self, portion: bytes) -> str:
        data = self.held + portion
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            if data[-back] >= 0xC0:
                state = 0
                for byte in data[-back:]:
                    state = _UTF8[state][byte]
                    if state < 0:
                        break
                if state > 0:
                    cut = len(data) - back
                break
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        """What is left when no more bytes come."""
        rest, self.held = self.held, b""
        return rest.decode("utf-8", "replace")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines)
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Decoder:
    """Bytes of token ids, looked up for many ids at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self._start = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self._length = np.zeros_like(self._start)
        tokens = sorted(ranks.items(), key=lambda item: item[1])
        for token, rank in tokens:
            self._length[rank] = len(token)
        self._start[1:] = np.cumsum(self._length)[:-1]
        self._data = np.frombuffer(b"".join(token for token, _ in tokens), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ``ids`` end to end; an id outside the vocabulary raises an error."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self._length) or not self._length[ids].all()):
            raise ValueError("token id outside the vocabulary")
        length = self._length[ids]
        ends = np.cumsum(length)
        at = np.repeat(self._start[ids] - (ends - length), length)
        return self._data[at + np.arange(len(at))].tobytes()


@lru_cache(maxsize=2)
def load_decoder(path: str) -> Decoder:
    """The decoder of a rank file, once per process."""
    return Decoder(read_ranks(path))


@lru_cache(maxsize=2)
def load_encoder(path: str, pattern: str = PATTERN) -> Encoder:
    """The encoder of a rank file, once per process."""
    return Encoder(read_ranks(path), pattern)


def _decoded(lists: pa.Array, path: str, portion: int) -> pa.Array:
    """The text of each list of ids; null lists give empty texts."""
    decode, texts = load_decoder(path).decode, []
    for ids in lists:
        ids = ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.zeros(0, np.int32)
        stream = Utf8Stream()
        parts = [stream.feed(decode(ids[k:k + portion])) for k in range(0, len(ids), portion)]
        texts.append("".join(parts) + stream.close())
    return pa.array(texts, pa.string())


def _encode_rows(path: str, pattern: str, back: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path, pattern)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for low in range(0, batch.num_rows, 256):
                ids = [encoder.encode(t or "") for t in texts.slice(low, 256).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                more = [_decoded(lists, path, _PORTION)] if back else []
                yield pa.RecordBatch.from_arrays([*(c.slice(low, 256) for c in batch.columns[:-1]), lists, *more],
                                                 [*batch.schema.names[:-1], "token_ids", "decoded"][:batch.num_columns + back])
    return run


def _decode_rows(path: str, portion: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _decoded(batch.column(batch.num_columns - 1), path, portion)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])
    return run


def _with_keys(df: DataFrame, keep: list[str], value) -> tuple[DataFrame, str]:
    rows = df.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(keep)), value)
    return rows, "".join(f"k{i} {rows.schema[i].dataType.simpleString()}, " for i in range(len(keep)))


def encode_texts(docs: DataFrame, ranks_path: str, keep: list[str], text_col: str = "text",
                 pattern: str = PATTERN, back: bool = False) -> DataFrame:
    """The columns ``keep`` and ``token_ids``, the encoding of the whole text; null counts as empty.

    ``ranks_path`` must be readable on every executor.  No special tokens are recognised.  With ``back``, the
    ids are decoded again in the same pass, into ``decoded``.
    """
    rows, kinds = _with_keys(docs, keep, F.col(text_col).cast("string").alias("text"))
    added = ["token_ids array<int>", "decoded string"][:1 + back]
    return (rows.mapInArrow(_encode_rows(ranks_path, pattern, back), kinds + ", ".join(added))
            .toDF(*keep, *(a.split()[0] for a in added)))


def decode_tokens(encoded: DataFrame, ranks_path: str, keep: list[str], ids_col: str = "token_ids",
                  portion: int = _PORTION) -> DataFrame:
    """The columns ``keep``, ``token_ids`` and ``decoded``, the text of the ids, ``portion`` tokens at a time.

    Null ids decode to the empty text; ids outside the vocabulary raise an error.
    """
    rows, kinds = _with_keys(encoded, keep, F.col(ids_col).alias("token_ids"))
    return (rows.mapInArrow(_decode_rows(ranks_path, portion), f"{kinds}token_ids array<int>, decoded string")
            .toDF(*keep, "token_ids", "decoded"))


def default_ranks() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)


def token_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document: its token count and digests of the ids and of the decoded bytes."""
    path = ranks_path or default_ranks()
    return encode_texts(read_table(spark, data_dir, "documents"), path, ["doc_id"], back=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
