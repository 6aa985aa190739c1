"""Encoding texts by their pieces, each different piece once."""

from __future__ import annotations

import re
from collections.abc import Callable

#: Pieces that a task keeps before it forgets them all.
KEPT = 500_000


class PieceMemory:
    """Encodes texts through a function on lists of pieces, and keeps what it
    has seen, because words repeat.

    A text is cut before each single blank between other characters.  Split
    patterns of byte-level vocabularies put a word's blank in front of it, so
    they never join characters across such a place.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode_new, self.known = encode, {}
        self.spaced: set[str] = set()  # pieces that touch other white space
        self.cut = re.compile(r"(?<=\S)(?= \S)").split

    def pieces(self, text: str) -> list[str]:
        if "\0" in text:
            return self.cut(text)
        pieces = text.replace(" ", "\0 ").split("\0")
        new = set(pieces).difference(self.known, self.spaced)
        self.spaced.update(p for p in new if p and (p == " " or p[-1].isspace() or p[0] == " " and p[1].isspace()))
        return pieces if self.spaced.isdisjoint(pieces) else self.cut(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) + len(self.spaced) > KEPT:
            self.known, self.spaced = {}, set()
        cut = [self.pieces(text) for text in texts]
        new = list({p for pieces in cut for p in pieces}.difference(self.known))
        if new:
            self.known.update(zip(new, self.encode_new(new)))
        known = self.known.__getitem__
        return [b"".join(map(known, pieces)) for pieces in cut]
