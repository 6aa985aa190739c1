"""Exact duplicates by an extendible hash index kept in shared files.

Texts that are equal once each run of white space is one blank are copies; of
each group the row with the smallest doc_id stays.

Each text has a 64-bit key.  The directory maps leading bits of keys to buckets:
it starts with one bucket and doubles while a bucket holds more keys than its
capacity, and only full buckets split.  A bucket holds the texts of its keys.
Texts with one key form a chain, which is longer than one text only where keys
collide.  The index is written sorted by bucket and key, so each owner task
writes and reads a range of them.

A document is looked up by bucket and key and compared with the texts of the
chain, byte by byte.  Only keys that occur more than once need that: the others
have no copy, and their texts are never moved.  Map tasks merge equal texts
before they reach an owner, so a text that fills a third of the table arrives
once from each task.

Null texts count as empty; an empty table gives an empty result.  Rows that
repeat an id and text are one document in all but group_size; rows that repeat
an id with another text are documents of their own.  Of a group whose rows all
lack an id, keep_id is null and all rows stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import keep_rows, single_spaced, stored, text_or_empty

#: Keys that a bucket holds before it splits.
CAPACITY = 200_000


def cell_of(depth: int) -> Column:
    """The first ``depth`` bits of a key."""
    return F.shiftrightunsigned("key", 64 - depth)


def directory(keys: DataFrame, capacity: int) -> tuple[int, DataFrame]:
    """The directory's depth, and the bucket of each of its cells: the fewest
    leading key bits, as text of 0s and 1s, with no more than ``capacity`` keys."""
    # Keys are hashes and fill cells evenly; three more doublings leave room for chance.
    full = (keys.count() // capacity).bit_length() + 3
    levels = (keys.groupBy(cell_of(full).alias("cell")).agg(F.count("*").alias("n"))
              .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(full))))
              .withColumn("prefix", F.expr(f"substr(lpad(bin(cell), {full}, '0'), 1, depth)")))
    held = F.sum("n").over(Window.partitionBy("prefix"))
    fits = levels.withColumn("held", held).where((F.col("held") <= capacity) | (F.col("depth") == full))
    return full, stored(fits.groupBy("cell").agg(F.min_by("prefix", "depth").alias("bucket")), "directory")


def build_index(rows: DataFrame) -> DataFrame:
    """The stored index of rows (bucket, key, body): the chain of each key."""
    chains = rows.groupBy("bucket", "key").agg(F.array_sort(F.collect_set("body")).alias("chain"))
    return stored(chains.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "index")


def find_copies(docs: DataFrame, capacity: int = CAPACITY, key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row for each row of ``docs``: doc_id, keep_id, group_size, kept,
    text_sha256, text_key (a hash of the text as it is), and the text's bucket
    and slot in its chain.  ``key`` makes a text's 64-bit key."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), single_spaced(text_or_empty()).alias("body")).withColumn("key", key(F.col("body")))
    keys = stored(texts.groupBy("key").agg(F.count("*").alias("n")), "keys")
    depth, buckets = directory(keys, capacity)
    shared = stored(keys.where("n > 1").select("key", F.lit(True).alias("shared")), "shared-keys")
    rows = stored(texts.withColumn("cell", cell_of(depth)).join(buckets, "cell").join(shared, "key", "left").select(
        "doc_id", "text_key", F.sha2("body", 256).alias("text_sha256"), "bucket", "key", F.when(F.col("shared"), F.col("body")).alias("body")), "keyed-texts")
    alone = rows.where("body IS NULL").select("*", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(0).alias("slot"))
    rows = rows.where("body IS NOT NULL")
    place = (F.array_position("chain", F.col("body")) - 1).cast("int")
    found = stored(rows.join(build_index(rows), ["bucket", "key"]).withColumn("slot", place).drop("chain", "body"), "found")
    groups = stored(found.groupBy("key", "slot").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    return (found.join(groups, ["key", "slot"]).unionByName(alone.drop("body"))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256", "text_key", "bucket", "slot"))


def drop_copies(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``docs`` without copies: one row of each text, all columns as they were."""
    return keep_rows(docs, find_copies(docs, capacity).where("kept"))
