"""Byte-level BPE encoding and decoding with a public vocabulary of ranks.

A text is split into pre-tokens by the vocabulary's pattern, and each is
encoded by itself.  Two tiers do this.  Most pre-tokens of natural text are
tokens as a whole: a minimal perfect hash, with one slot for each token and
no empty ones, finds them in one probe.  The others are merged from their
bytes: the parts form a linked list, and a heap gives the pair to merge next,
so a pre-token of n bytes costs n log n however long it is.

Each task keeps what it has encoded, up to a bound, because words repeat.
Texts are cut before single blanks for that; the pattern never joins
characters across such a place.

Null texts count as empty and have no tokens.  Any text is encoded whole, and
decoding gives back its bytes.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import text_or_empty
from encore.llm.pieces import KEPT, PieceMemory

#: The split pattern that the public rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file by their id."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """Slots of a fixed set of byte strings, one for each.

    Keys fall into small groups; each group has the shift that moves its keys
    to free slots.  The fullest groups choose first, and groups of one take
    what is left.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.groups = len(keys), len(keys) // 3 + 1
        self.shifts = np.zeros(self.groups, np.int64)
        self.slots = np.zeros(self.size, np.int64)
        hashes = self._hashes(keys)
        group = (hashes % np.uint64(self.groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        members = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
        taken = np.zeros(self.size, bool)
        for rows in sorted((m for m in members if len(m) > 1), key=len, reverse=True):
            first, good = 0, np.zeros(0, np.int64)
            while not len(good):
                shifts = first + np.arange(128)
                at = np.sort(self._places(hashes[rows], shifts[:, None]), axis=1)
                good = np.flatnonzero(~taken[at].any(axis=1) & (at[:, 1:] != at[:, :-1]).all(axis=1))
                first += 128
            shift = shifts[good[0]]
            at = self._places(hashes[rows], shift)
            taken[at], self.slots[at], self.shifts[group[rows[0]]] = True, rows, shift
        free = iter(np.flatnonzero(~taken).tolist())
        for rows in members:
            if len(rows) == 1:
                at = next(free)
                self.slots[at], self.shifts[group[rows[0]]] = rows[0], -1 - at

    @staticmethod
    def _hashes(keys: list[bytes]) -> np.ndarray:
        return np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)

    def _places(self, hashes: np.ndarray, shift) -> np.ndarray:
        mixed = (hashes ^ np.asarray(shift).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed >> np.uint64(32)).astype(np.int64) % self.size

    def find(self, keys: list[bytes]) -> list[int]:
        """For each string the number of the only key that it can be."""
        if not keys:
            return []
        hashes = self._hashes(keys)
        shift = self.shifts[(hashes % np.uint64(self.groups)).astype(np.int64)]
        return self.slots[np.where(shift < 0, -1 - shift, self._places(hashes, shift))].tolist()


class Merger:
    """Encodes pre-tokens that aren't tokens themselves."""

    def __init__(self, tokens: list[bytes]):
        self.ranks = {t: i for i, t in enumerate(tokens)}
        self.none = len(tokens)
        self.single = [self.ranks[bytes([a])] for a in range(256)]
        self.pairs = [[self.ranks.get(bytes([a, b]), self.none) for b in range(256)] for a in range(256)]

    def ids(self, piece: bytes) -> list[int]:
        """Merge the neighbours that make the token of lowest rank, the first
        of equals, until no two make one."""
        n, none, rank = len(piece), self.none, self.ranks.get
        place = max(20, n.bit_length())
        low = (1 << place) - 1
        end = [*range(1, n + 1), 0]  # where the part that starts here ends; n once it is merged away
        before = list(range(-1, n))
        ids, pairs = [self.single[a] for a in piece], self.pairs
        # The heap holds rank, start and stop of each pair in one number.
        heap = [(r << place | i) << place | i + 2 for i, (a, b) in enumerate(zip(piece, piece[1:])) if (r := pairs[a][b]) < none]
        heapq.heapify(heap)
        pop, push = heapq.heappop, heapq.heappush
        while heap:
            top = pop(heap)
            stop, start = top & low, top >> place & low
            middle = end[start]
            if end[middle] != stop:
                continue  # one of the two has grown since
            end[start], end[middle], before[stop], ids[start] = stop, n, start, top >> 2 * place
            if stop < n and (r := rank(piece[start:end[stop]], none)) < none:
                push(heap, (r << place | start) << place | end[stop])
            if start and (r := rank(piece[before[start]:stop], none)) < none:
                push(heap, (r << place | before[start]) << place | stop)
        out, at = [], 0
        while at < n:
            out.append(ids[at])
            at = end[at]
        return out


class Encoder:
    """Encodes pieces of text; ids come as little-endian 32-bit integers."""

    def __init__(self, tokens: list[bytes], table: PerfectHash, pattern: str):
        self.tokens, self.table, self.split = tokens, table, regex.compile(pattern).findall
        self.merge, self.words = Merger(tokens).ids, {}

    def __call__(self, pieces: list[str]) -> list[bytes]:
        if len(self.words) > KEPT:
            self.words = {}
        parts = [self.split(p) for p in pieces]
        new = list({w for ws in parts for w in ws}.difference(self.words))
        raw = [w.encode() for w in new]
        for word, b, i in zip(new, raw, self.table.find(raw)):
            whole = self.tokens[i] == b
            self.words[word] = i.to_bytes(4, "little") if whole else array("I", self.merge(b)).tobytes()
        ids = self.words.__getitem__
        return [ids(ws[0]) if len(ws) == 1 else b"".join(map(ids, ws)) for ws in parts]


def encode(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, column: str = "tokens") -> DataFrame:
    """``docs`` with a column of token ids, which replaces one of that name."""
    tokens = read_ranks(ranks_path)
    table = PerfectHash(tokens)
    others = [c for c in docs.columns if c != column]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = PieceMemory(Encoder(tokens, table, pattern))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = memory.encode([t.as_py() for t in part.column(part.num_columns - 1)])
                ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], [*others, column])

    schema = docs.select(*others).withColumn(column, F.array().cast("array<int>")).schema
    return docs.select(*others, text_or_empty().alias("_text")).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks_path: str, column: str = "tokens", out: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for."""
    tokens = read_ranks(ranks_path)
    others = [c for c in encoded.columns if c != out]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [b"".join(map(tokens.__getitem__, ids.values.to_numpy().tolist() if ids.is_valid else []))
                         for ids in part.column(others.index(column))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*others, out])

    schema = encoded.select(*others).withColumn(out, F.lit(None).cast("binary")).schema
    return encoded.select(*others).mapInArrow(run, schema)
