"""Allowing and blocking URLs by a list of hosts and paths.

A listed entry is a host and the start of a path.  It fits a URL whose host is
the entry's or a subdomain of it and whose path starts with the entry's; of
several, the longest decides, and without any the URL gets a default verdict.

A URL could match as many strings as it has host endings and listed path
lengths.  These candidates are hashed and first looked up in a blocked Bloom
filter: one 512-bit block for each, of which eight bits must be set.  Few
candidates pass, and an exact join with the list removes those that passed by
chance.  The filter grows with the list, up to a size that can be sent to every
task; a list too long for it lets more candidates through to the join, never fewer.

The host is what follows the first ``://`` up to a slash, question mark or
hash, with A-Z in lower case; the path is what follows up to a question mark
or hash.  Null URLs and those without ``://`` have neither and get the default.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries for each block of 64 bytes, and most blocks: 64 MB, enough for 32 million entries.
FILL, BLOCKS = 32, 1 << 20
WORDS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    def part(n):
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))

    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def bits_of(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and its bit in each of the block's words."""
    hashes = hashes.view(np.uint64)
    block = (hashes >> np.uint64(32)) % np.uint64(blocks)
    odd = np.random.default_rng(3).integers(0, 1 << 31, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
    places = ((hashes & np.uint64(0xFFFFFFFF))[:, None] * odd & np.uint64(0xFFFFFFFF)) >> np.uint64(26)
    return block.astype(np.int64), np.uint64(1) << places


def bloom_filter(entries: DataFrame) -> np.ndarray:
    """The filter of the strings in column ``entry``, merged by Spark: at most
    one row for each block reaches the driver."""
    names = ["block", *(f"w{i}" for i in range(WORDS))]
    blocks = min(entries.count() // FILL + 1, BLOCKS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = bits_of(batch.column(0).to_numpy(), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block), *(pa.array(w) for w in bits.view(np.int64).T)], names)

    rows = (entries.select(F.xxhash64("entry").alias("h")).mapInArrow(run, ", ".join(f"{n} long" for n in names))
            .groupBy("block").agg(*(F.bit_or(n).alias(n) for n in names[1:])))
    table = np.zeros((blocks, WORDS), np.uint64)
    for block, *words in rows.toLocalIterator():
        table[block] = np.array(words, np.int64).view(np.uint64)
    return table


def judge(urls: DataFrame, rules: DataFrame, key: str = "page_id", default: str = "allow") -> DataFrame:
    """One row for each row of ``urls``: its key, host, path, the rule that
    decided (or null) and the verdict.

    ``rules`` has host, path and verdict; of rules that repeat a host and path
    the verdict that sorts first holds.
    """
    listed = (rules.select(F.concat("host", "path").alias("entry"), "verdict", F.length("path").alias("n"))
              .groupBy("entry", "n").agg(F.min("verdict").alias("verdict")))
    table = urls.sparkSession.sparkContext.broadcast(bloom_filter(listed))
    # Browsers cut URLs at a few thousand characters, and so many lengths there can be.
    lengths = sorted(r.n for r in listed.select("n").distinct().toLocalIterator())

    def passing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = bits_of(batch.column(batch.num_columns - 1).to_numpy(), len(table.value))
            yield batch.filter(pa.array(((table.value[block] & bits) == bits).all(axis=1)))

    host, path = host_and_path(F.col("url"))
    split = urls.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    endings = F.expr("transform(sequence(1, size(split(host, '[.]'))), k -> substring_index(host, '.', -k))")
    starts = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    each = (split.where("host <> ''").dropDuplicates(["host", "path"])
            .select("host", "path", F.explode(endings).alias("ending"), starts.alias("starts"))
            .select("host", "path", "ending", F.explode("starts").alias("n"))
            .select("host", "path", F.col("n").cast("int").alias("n"), F.expr("concat(ending, substring(path, 1, n))").alias("entry"))
            .withColumn("h", F.xxhash64("entry")))
    hits = each.mapInArrow(passing, each.schema).drop("h").join(listed, ["entry", "n"])
    longest = hits.groupBy("host", "path").agg(
        F.max_by(F.struct("entry", "verdict"), F.struct(F.length("entry"), "n")).alias("best"))
    return (split.join(longest, ["host", "path"], "left")
            .select(F.col("key").alias(key), "host", "path", F.col("best.entry").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
