"""Token ids in Parquet files for training readers.

Texts are encoded with a public tokenizer file, an end id closes each
document, and the ids become a list column.  Files follow doc_id order.  They
use Parquet's second page format, so ids and counts are stored by dictionary
or as bit-packed differences, row groups of a fixed size, and pages of a fixed
number of rows with an index.  A reader can thus fetch the ids of a few
documents, or the counts alone, without reading the rest.

Texts are cut before single blanks, where the tokenizer never joins
characters, and words are encoded once for as long as a worker remembers them.

Null texts count as empty and have the end id alone.  Rows that repeat an id
follow each other.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import running_total, stored, text_or_empty

#: Parquet's own settings: bytes of a row group, rows and bytes of a page.
LAYOUT = {"parquet.writer.version": "v2", "parquet.block.size": str(64 << 20), "parquet.page.row.count.limit": "1000",
          "parquet.page.size": str(1 << 20), "compression": "zstd"}


#: White space as the tokenizer means it, and separators near it.
WHITE = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}]"
#: Words that are encoded as one text, and bytes of text that are held at once.
TOGETHER, PART = 50, 4 << 20
#: Bytes of known words and their ids, after which an encoder forgets them.
REMEMBERED = 48 << 20


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """The values cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, pa.int32()))


class WordIds:
    """Encodes texts by their words, each different one once."""

    def __init__(self, settings: str, end_id: int):
        from tokenizers import Tokenizer
        self.tokenizer, self.end_id = Tokenizer.from_str(settings), end_id
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.n_bytes[i] = len(token)  # byte-level tokens write each byte as one character
        self.forget()

    def forget(self) -> None:
        """Start anew with the end id alone, which no word stands for."""
        self.known, self.known_ids = pa.array([None], pa.string()), lists(np.array([self.end_id]), np.array([1]))

    def ids(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        # A few at a time, as the library's results take far more memory than the ids.
        each = [np.array(e.ids, np.int32) for at in range(0, len(texts), 500)
                for e in self.tokenizer.encode_batch_fast(texts.slice(at, 500).to_pylist(), add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.int32), *each]), np.array([len(x) for x in each], np.int64)

    def joined_ids(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that start with a blank and end without white
        space.  Many are encoded as one text, and each one's ids are told by
        their number of bytes."""
        groups = np.append(np.arange(0, len(words), TOGETHER), len(words))
        ids, _ = self.ids(pc.binary_join(pa.ListArray.from_arrays(pa.array(groups, pa.int32()), words), ""))
        ends = np.cumsum(pc.binary_length(words).to_numpy(), dtype=np.int64)
        return ids, np.diff(np.searchsorted(np.cumsum(self.n_bytes[ids]), ends, "right"), prepend=0)

    def places(self, words: pa.StringArray) -> np.ndarray:
        """Where the ids of different words are among the known ones, which new words join."""
        if self.known.nbytes + self.known_ids.nbytes > REMEMBERED:
            self.forget()
        place = pc.fill_null(pc.index_in(words, self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(place < 0)
        words = words.take(pa.array(new))
        joined = pc.and_not(pc.starts_with(words, " "), pc.match_substring_regex(words, f"{WHITE}$"))
        groups = words.filter(joined), words.filter(pc.invert(joined))
        found = [self.joined_ids(groups[0]), self.ids(groups[1])]
        place[new[np.argsort(~joined.to_numpy(zero_copy_only=False), kind="stable")]] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, *groups])
        self.known_ids = pa.concat_arrays([self.known_ids, lists(*map(np.concatenate, zip(*found)))])
        return place

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Ids of each text, and the end id."""
        # A text with a blank after other white space can't be cut at every blank.
        whole = pc.match_substring_regex(texts, f"{WHITE} ")
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts, words = cut.offsets.to_numpy(), cut.flatten()
        first = np.zeros(len(words), bool)
        first[starts[:-1]] = True
        coded = pc.binary_join_element_wise(pc.if_else(pa.array(first), "", " "), words, "").dictionary_encode()
        places = self.places(coded.dictionary)[coded.indices.to_numpy()]

        # Texts that stay whole come after the known words; the end id is the first of those.
        at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        places[starts[at]] = len(self.known) + np.arange(len(at))
        table = pa.concat_arrays([self.known_ids, lists(*self.ids(texts.filter(whole)))]) if len(at) else self.known_ids
        ids = table.take(pa.array(np.insert(places, starts[1:], 0)))
        ends = ids.offsets.to_numpy()[starts + np.arange(len(starts))]
        return lists(ids.flatten().to_numpy(), np.diff(ends))


@lru_cache(1)
def word_ids(settings: str, end_id: int) -> WordIds:
    """One encoder for all tasks of a Python worker: each takes much memory."""
    return WordIds(settings, end_id)


def parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about PART bytes of text, of one row at least."""
    piece = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(), dtype=np.int64) // PART
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    return (batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:]) if i < j)


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Rows (doc_id, n_tokens, tokens) in ascending doc_id order."""
    with open(tokenizer_path, encoding="utf-8") as file:
        settings = file.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        words = word_ids(settings, end_id)
        for batch in batches:
            for part in parts(batch, 1):
                ids = words.encode(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), ids.value_lengths().cast(pa.int64()), ids], ["doc_id", "n_tokens", "tokens"])
                pa.default_memory_pool().release_unused()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(run, "doc_id long, n_tokens long, tokens array<int>"))


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write the token files to a new folder and return them as a table."""
    tokenized(docs, tokenizer_path, end_id).write.options(**LAYOUT).parquet(path)
    return docs.sparkSession.read.schema("doc_id long, n_tokens long, tokens array<int>").parquet(path)


def offsets(files: DataFrame) -> DataFrame:
    """Where each document starts in the stream of all ids, its number of
    ids, and their CRC-32 as little-endian 32-bit integers."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.values.to_numpy().astype("<u4") for x in batch.column(1)]
            sums, sizes = pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()), pa.array([len(x) for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, sums], ["doc_id", "n_tokens", "ids_crc32"])

    # Written first, as dealing rows to ranges computes them twice.
    read = stored(files.select("doc_id", "tokens").mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long"), "token-sums")
    return (running_total(read, ["doc_id", "n_tokens", "ids_crc32"], "n_tokens", "start", "token-counts")
            .select("doc_id", "start", "n_tokens", "ids_crc32"))
