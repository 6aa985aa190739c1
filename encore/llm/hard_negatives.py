"""Hard negatives: vectors of another label that lie close to an anchor.

A vector's score for an anchor is the inner product of their components, each
scaled and rounded down to a whole number.  An anchor's positives are its
highest-scoring vectors of the same label.  Its negatives for a positive are the
highest-scoring vectors of other labels within a band of that positive's score.

Scores are exact and come several at a time.  Candidates' components are
shifted until none is negative and packed side by side into one 64-bit
integer, in fields wide enough for whole scores.  One multiplication with an
anchor's component then serves all candidates in the integer; after summing
over the components, the fields are read out and the shift is taken off.

How Spark does it: vectors are dealt to blocks by a hash of their ids, and every
anchor is sent to every block, where it streams past the vectors held there.
A block answers with its best few, and the best of all blocks count.  A task
thus holds one block, however many anchors or rows of one label there are.

Rows with a null id, label, vector or component take no part, nor do those
with a component that isn't finite.  A vector shorter than another counts as
filled up with zeros.  Rows that repeat an id are rows of their own, but none
is a positive of its own id, and of anchors that repeat one the least by label
and vector stands for all.  Scores must fit 63 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import stored

#: Vectors of a block, and scores held at once.
BLOCK, SCORES = 200_000, 2_000_000


def fields(anchors: np.ndarray, rows: np.ndarray) -> tuple[int, int]:
    """How many scores fit one integer, and the bits of each."""
    spread = int(rows.max(initial=0)) - int(rows.min(initial=0))
    most = spread * int(np.abs(anchors).max(initial=0)) * anchors.shape[1]
    width = (2 * most + 1).bit_length()
    return max(1, 63 // width), width


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner product of each anchor with each row, of whole numbers."""
    count, width = fields(anchors, rows)
    if count == 1:  # nothing to separate, so no shift is needed
        return anchors @ rows.T
    least = rows.min()
    shifted = np.concatenate([rows - least, np.zeros((-len(rows) % count, rows.shape[1]), np.int64)])
    places = width * np.arange(count)
    packed = (shifted.reshape(-1, count, rows.shape[1]) << places[:, None]).sum(axis=1)
    # Half a field is added to each sum, so that none is negative.
    half = 1 << (width - 1)
    sums = anchors @ packed.T + int((half << places).sum())
    unpacked = (sums[:, :, None] >> places) & ((1 << width) - 1)
    return unpacked.reshape(len(anchors), -1)[:, :len(rows)] - half + least * anchors.sum(axis=1, keepdims=True)


def best(values: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest values; of equal ones, the first places."""
    if len(values) > n:
        least = np.partition(values, len(values) - n)[len(values) - n]
        above = np.flatnonzero(values > least)
        places = np.concatenate([above, np.flatnonzero(values == least)[:n - len(above)]])
    else:
        places = np.arange(len(values))
    return places[np.lexsort((places, -values[places]))]


def vectors_of(column: pa.ListArray, scale: int) -> np.ndarray:
    """Scaled whole components, one row for each vector."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), int(lengths.max(initial=0))), np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(values * scale)
    return out


@dataclass
class Block:
    """Vectors in order of their ids, against which anchors are scored."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    scale: int

    def where(self, chosen: np.ndarray) -> Block:
        return Block(self.ids[chosen], self.labels[chosen], self.vectors[chosen], self.scale)

    def scored(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Each anchor's place in the batch and its scores for the block."""
        if not len(self.ids):
            return
        anchors, rows = vectors_of(batch.column("vector"), self.scale), self.vectors
        width = max(anchors.shape[1], rows.shape[1])
        anchors, rows = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (anchors, rows))
        step = max(1, SCORES // len(rows))
        for at in range(0, len(anchors), step):
            yield from enumerate(scores(anchors[at:at + step], rows), at)


def block_of(batches: list[pa.RecordBatch], scale: int) -> Block:
    table = pa.Table.from_batches(batches).sort_by("id").combine_chunks()
    return Block(table["id"].to_numpy(), table["label"].to_numpy(), vectors_of(table["vector"].combine_chunks(), scale), scale)


def _meet(vectors: DataFrame, anchors: DataFrame, blocks: int, scale: int, answer: Callable, schema: str) -> DataFrame:
    """``answer(block, anchors)`` for every block of vectors and all anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], None
        for batch in batches:
            rows = int(np.count_nonzero(~batch.column("asks").to_numpy(zero_copy_only=False)))
            if rows:
                held.append(batch.slice(0, rows))
            if rows < batch.num_rows and held:
                block, held = block or block_of(held, scale), held[:1]
                yield from answer(block, batch.slice(rows))

    here = vectors.withColumn("asks", F.lit(False)).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    there = anchors.withColumn("asks", F.lit(True)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return (here.unionByName(there, allowMissingColumns=True).repartitionById(blocks, F.col("block"))
            .sortWithinPartitions("asks").drop("block").mapInArrow(run, schema))


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         scale: int = 256, block: int = BLOCK) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score) from ``vectors`` (id, label, vector).  ``anchors`` tells
    which rows are anchors; ``low`` and ``high`` are percentages of the
    positive's score between which a negative's must lie."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"),
                          anchors.alias("asks")).where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable)
    asking = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("least")).select("id", "least.*")
    rows = rows.drop("asks")
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // block + 1)

    def same(block: Block, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels, out = batch.column("id").to_numpy(), batch.column("label").to_numpy(), []
        for label in np.unique(labels):
            chosen, near = np.flatnonzero(labels == label), block.where(block.labels == label)
            for i, values in near.scored(batch.take(pa.array(chosen))):
                others = np.flatnonzero(near.ids != ids[chosen[i]])
                top = others[best(values[others], positives)]
                out.append((np.full(len(top), ids[chosen[i]]), near.ids[top], values[top]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["id", "other", "score"])

    def first(df: DataFrame, keys: list[str], other: str, score: str, n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    found = _meet(rows, asking, blocks, scale, same, "id long, other long, score long")
    chosen = first(found, ["id"], "other", "score", positives).groupBy("id").agg(F.collect_list(F.struct("other", "score")).alias("positives"))
    asking = stored(asking.join(chosen, "id"), "anchors-with-positives")

    def different(block: Block, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels, near, out = batch.column("id").to_numpy(), batch.column("label").to_numpy(), batch.column("positives").to_pylist(), []
        for i, values in block.scored(batch):
            others = np.flatnonzero(block.labels != labels[i])
            values = values[others]
            for positive in near[i]:
                score = positive["score"]
                inside = np.flatnonzero((values >= -(-low * score // 100)) & (values <= high * score // 100))
                top = inside[best(values[inside], negatives)]
                out.append((np.full(len(top), ids[i]), np.full(len(top), positive["other"]), block.ids[others[top]], np.full(len(top), score), values[top]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out)], names)

    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    found = _meet(rows, asking, blocks, scale, different, ", ".join(f"{n} long" for n in names))
    return first(found, names[:2], "negative_id", "negative_score", negatives).select(*names[:2], "rank", *names[2:])
