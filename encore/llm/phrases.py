"""Document fingerprints from the phrases of a Lempel-Ziv parse.

A text is parsed as a compressor would: each phrase is the shortest stretch
not met before.  Texts that share much compress alike and share phrases, so
the likeness of two texts is the share of phrases they have in common.  It is
read off signatures: for each of 128 hash functions, 16 bits of the smallest
hash over the phrases.

``compare_in_order`` fingerprints each document, the next one by doc_id, and
the document with its last quarter replaced from the next one's start, which
shows how far an edit moves a fingerprint.  The parse of the unchanged part is
shared.  After the last document comes the first.

Null texts count as empty; two texts without phrases are alike in full, and
one without is unlike any other.  Rows that repeat an id follow each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from encore.llm.common import in_ranges, text_or_empty

HASHES = 128
_DRAWN = np.random.default_rng(20_240_229).integers(0, 1 << 63, (2, HASHES), np.uint64)
FACTORS, OFFSETS = _DRAWN[0] | np.uint64(1), _DRAWN[1]
NONE = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)


def parse(text: str, start: int, stop: int, met: set[str]) -> tuple[int, list[str]]:
    """New phrases of text[start:stop], and where the open phrase starts."""
    found = []
    for end in range(start + 1, stop + 1):
        phrase = text[start:end]
        if phrase not in met:
            met.add(phrase)
            found.append(phrase)
            start = end
    return start, found


def signature(phrases: list[str]) -> np.ndarray:
    """Smallest hash of the phrases under each function."""
    least = NONE
    for at in range(0, len(phrases), 4_096):
        hashes = np.array([xxhash.xxh3_64_intdigest(p) for p in phrases[at:at + 4_096]], np.uint64)
        least = np.minimum(least, (hashes[:, None] * FACTORS + OFFSETS).min(axis=0))
    return least


def fingerprint(least: np.ndarray) -> np.ndarray:
    return (least >> np.uint64(16) & np.uint64(0xFFFF)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal places: an estimate of the share of common phrases."""
    return float(np.mean(a == b))


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the next one."""
    part = len(text) // 4
    return text[:len(text) - part] + following[:part]


class Document:
    """A text parsed up to its last quarter and on to its end."""

    def __init__(self, doc_id, text: str):
        self.doc_id, self.text, self.cut = doc_id, text, len(text) - len(text) // 4
        self.met: set[str] = set()
        self.open, head = parse(text, 0, self.cut, self.met)
        self.head = signature(head)
        met = set(self.met) if self.cut < len(text) else self.met
        self.print = self._print(text, met)

    def _print(self, text: str, met: set[str]) -> np.ndarray:
        # What is left open at the end is a phrase met before.
        return fingerprint(np.minimum(self.head, signature(parse(text, self.open, len(text), met)[1])))

    def edited_print(self, text: str) -> np.ndarray:
        """The fingerprint of a text that differs only after the cut; once."""
        return self._print(text, self.met)


def compare_in_order(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next for each row."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for doc_id, text, _, guest in zip(*batch.columns):
                if held is None and guest.as_py():
                    continue  # one guest ends a range
                new = Document(doc_id.as_py(), text.as_py())
                if held is not None:
                    text = edited(held.text, new.text)
                    other = held.edited_print(text)
                    out.append((held.doc_id, len(held.text), hashlib.sha256(text.encode()).hexdigest(),
                                held.print.tobytes().hex(), other.tobytes().hex(), likeness(held.print, other),
                                likeness(held.print, new.print)))
                held = None if guest.as_py() else new
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) if i else pa.array(x, pa.int64()) for i, x in enumerate(zip(*out))], names)

    rows = docs.select(docs.doc_id.cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return in_ranges(rows, "doc_id", ["doc_id", "text"]).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
