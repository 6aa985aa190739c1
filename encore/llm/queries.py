"""The corpus operators applied to a folder of Parquet tables.

Each function takes (spark, folder) and returns one row for each document or
page, with counts and digests of what the operator made.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (bpe, collocations, exact_dedup, mixing, phrases, pii, quality, simhash, token_files, toxicity,
                        url_filter)
from encore.session import scratch_path

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int, fold: int):
    """Whether a document is in the fold that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id that links reach."""
    return simhash.group_near(table(spark, folder, "documents")).drop("text_key")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of the sources takes of each document, and
    when training first needs it."""
    plan = mixing.plan_mix(table(spark, folder, "documents"))
    return (plan.select("doc_id", "size", "source_size", "target", "taken", F.get("times", F.lit(0)).alias("first_time"))
            .repartitionByRange("first_time", "doc_id").sortWithinPartitions("first_time", "doc_id"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document each one is a copy of, and whether it stays."""
    return exact_dedup.find_copies(table(spark, folder, "documents")).drop("text_key")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document by kind, and the words that reveal it."""
    found = pii.find(table(spark, folder, "documents"))
    terms = F.transform("terms", lambda s: F.struct(F.lit("term").alias("kind"), s.start.alias("start"), s.stop.alias("stop")))
    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = '{kind}')) AS LONG) AS n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(pii.listed(F.col("base")), 256).alias("base_sha256"),
                        pii.listed(F.concat("base", terms)).alias("spans"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    labels = table(spark, folder, "labels").where(~held_out(5, 0))
    return toxicity.learn(table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model that never saw one fold in five."""
    scores = toxicity.score(table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy of it, and their
    likeness to each other and to the next document."""
    return phrases.compare_in_order(table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and of what they decode to."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), path)
    decoded = bpe.decode(encoded, path)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.values.to_numpy().astype("<u4") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in ids], pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                 batch.column(2)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return decoded.select("doc_id", "tokens", F.sha2("decoded", 256).alias("decoded_sha256")).mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's URL."""
    return url_filter.judge(table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids in the token files."""
    files = token_files.write_tokens(table(spark, folder, "documents"), scratch_path(spark, "token-files"),
                                     tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.offsets(files)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document that quality rules use, and whether it passes."""
    return quality.judge(table(spark, folder, "documents")).drop("row_key")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words keep together the most."""
    return collocations.collocations(table(spark, folder, "documents"))
