"""Near duplicates by SimHash, found through the words of a covering code.

A document's fingerprint has 64 bits, each the majority of that bit among the
XXH64 hashes of its word shingles.  Documents whose fingerprints differ in few
bits are linked, and linked documents form a group.

Comparing all fingerprints isn't possible, so they meet at anchors.  The 64
bits are cut into three blocks, and the anchors of a block are the 4,096 words
of the binary Golay code, which covers every 23-bit word within 3 bits.  Two
fingerprints at most 4 bits apart differ by at most 2 bits over some two of
the blocks, so a word within one bit of both lies between them.  Each
fingerprint therefore goes to the anchors of all words within one bit of it:
the anchors inside the covering radius plus its half of the distance.  That
is about 12 anchors for each pair of blocks.  Fingerprints at an anchor are
compared in full.

Equal fingerprints are one row from the start, so copies add nothing.  An
anchor where more than ``crowd`` different fingerprints meet isn't compared:
its fingerprints go to all the words within 2 bits of them instead, where no
more than 2,081 can meet.

Null texts count as empty.  A row without a doc_id takes part only by its
fingerprint; its group is that of the rows with the same one, or null.  Rows
that repeat an id with another text are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import components, keep_rows, stored, text_or_empty

#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
#: First bit and width of each block.
BLOCKS = ((0, 21), (21, 21), (42, 22))
CROWD = 20_000


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a text; 0 where there are no words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    body = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(body, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(body)]
    ends = ends[shingle - 1:] or ends[-1:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), 50_000):
        hashes = [digest(body[a:b], 42) for a, b in zip(starts[at:at + 50_000], ends[at:at + 50_000])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Rows (doc_id, text_key, print): text_key is a hash of the text, print a
    signed long."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))], ["doc_id", "text_key", "print"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), text_or_empty().alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_key long, print long")


def golay_anchor(words: np.ndarray) -> np.ndarray:
    """The code word nearest to each 23-bit word."""
    def remainder(x):
        for bit in range(22, 10, -1):
            x = np.where(x >> bit & 1, x ^ (GOLAY << (bit - 11)), x)
        return x

    bits = 1 << np.arange(23, dtype=np.int64)
    two = (bits[:, None] | bits).ravel()
    near = np.unique(np.concatenate([[0], two, (two[:, None] | bits).ravel()]))
    errors = np.zeros(2048, np.int64)
    errors[remainder(near)] = near
    # The remainder is linear, so two small tables give it for any word.
    low, high = remainder(np.arange(4096)), remainder(np.arange(2048) << 12)
    return words ^ errors[low[words & 4095] ^ high[words >> 12]]


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors of fingerprints, each pair once."""
    near = []
    for first, width in BLOCKS:
        block = (prints >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)
        flips = np.concatenate([[0], 1 << np.arange(width, dtype=np.int64)])
        near.append(golay_anchor(block[:, None] ^ flips))
    rows, keys = [], []
    for pair, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        own = (near[a][:, :1] << 23) | near[b][:, :1]
        key = np.concatenate([own, (near[a][:, 1:] << 23) | near[b][:, :1], (near[a][:, :1] << 23) | near[b][:, 1:]], 1)
        key = np.sort(key | pair << 46, axis=1)
        new = np.concatenate([np.ones((len(key), 1), bool), key[:, 1:] != key[:, :-1]], 1)
        rows.append(np.nonzero(new)[0])
        keys.append(key[new])
    return np.concatenate(rows), np.concatenate(keys)


def nearby_words(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and all words within 2 bits of fingerprints."""
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    i, j = np.triu_indices(64, 1)
    flips = np.concatenate([[np.uint64(0)], bits, bits[i] | bits[j]])
    return np.repeat(np.arange(len(prints)), len(flips)), (prints[:, None] ^ flips).ravel().view(np.int64)


def _dealt(prints: DataFrame, places, chunk: int) -> DataFrame:
    """Rows (anchor, print, first) for every place of each fingerprint."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, chunk):
                part = batch.slice(at, chunk)
                rows, keys = places(part.column(0).to_numpy().view(np.uint64))
                part = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(keys), part.column(0), part.column(1)], ["anchor", "print", "first"])

    return prints.select("print", "first").mapInArrow(run, "anchor long, print long, first long")


def links_of(prints: np.ndarray, ids: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever chains of near fingerprints connect.

    Each fingerprint, once reached, takes all near ones not reached before, so
    there are fewer links than fingerprints however dense the group.
    """
    left, source, target = np.arange(len(prints)), [], []
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            if near.any():
                found, left = left[near], left[~near]
                source.append(np.full(len(found), ids[at]))
                target.append(ids[found])
                todo.extend(found.tolist())
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *source]), np.concatenate([none, *target])


def _compared(dealt: DataFrame, distance: int, crowd: int) -> DataFrame:
    """Links (a, b) between near fingerprints that share an
    anchor; b is null for those at an anchor with more than ``crowd``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        skipped = None  # an anchor found too full, whose rows pass through

        def batch_of(a, b, full=None):
            full = np.zeros(len(a), bool) if full is None else full
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b, mask=full)], ["a", "b"])

        def settle(key, prints, ids):
            """All the groups of sorted rows."""
            edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
            sizes = np.diff(edges)
            at = edges[:-1][sizes == 2]
            at = at[np.bitwise_count(prints[at] ^ prints[at + 1]) <= distance]
            out = [(ids[at], ids[at + 1])]
            for start, n in zip(edges[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                out.append(links_of(prints[start:start + n], ids[start:start + n], distance))
            return batch_of(*(np.concatenate(x) for x in zip(*out)))

        for batch in batches:
            rows = (batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy())
            if skipped is not None:
                same = rows[0] == skipped
                if same.any():
                    yield batch_of(rows[2][same], rows[2][same], np.ones(same.sum(), bool))
                    rows = tuple(x[~same] for x in rows)
                if not len(rows[0]):
                    continue
                skipped = None
            held.append(rows)
            if sum(len(x[0]) for x in held) < 100_000 and rows[0][0] != rows[0][-1]:
                continue
            key, prints, ids = (np.concatenate(x) for x in zip(*held))
            last = int(np.searchsorted(key, key[-1]))
            if last:
                yield settle(key[:last], prints[:last], ids[:last])
            held = [(key[last:], prints[last:], ids[last:])]
            if len(key) - last > crowd:
                skipped, ids, held = key[-1], ids[last:], []
                yield batch_of(ids, ids, np.ones(len(ids), bool))
        if held:
            yield settle(*(np.concatenate(x) for x in zip(*held)))

    return (dealt.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "a long, b long").distinct())


def group_near(docs: DataFrame, shingle: int = 3, distance: int = 3, crowd: int = CROWD) -> DataFrame:
    """One row for each row of ``docs``: doc_id, fingerprint (16 hex digits),
    component_id, the smallest doc_id that links reach from it, and text_key."""
    if distance > 4:
        raise ValueError("anchors meet within 4 bits only")
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    firsts = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "first-ids")
    # Fingerprints are linked, not ids: two texts may share an id.
    known = firsts.where("first IS NOT NULL").select("print", F.col("print").alias("first"))
    links = stored(_compared(_dealt(known, anchors, 2_000), distance, crowd), "near")
    crowded = links.where("b IS NULL").select(F.col("a").alias("first"))
    if not crowded.isEmpty():
        again = _dealt(known.join(crowded, "first"), nearby_words, 100)
        links = links.where("b IS NOT NULL").unionByName(_compared(again, distance, 1 << 62))
    roots = components(links)
    groups = stored(firsts.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root")), "roots")
    groups = groups.join(groups.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("print", "component_id")
    return (prints.join(groups, "print")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id", "text_key"))


def drop_near(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.
    A row without an id stays if no row with one is near."""
    return keep_rows(docs, group_near(docs, shingle, distance).where("doc_id <=> component_id"))
