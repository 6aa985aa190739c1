"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon is learned from labelled documents: words, and word beginnings,
that toxic documents use far more often than others, each with its log odds.

Words of a text are looked up through one automaton.  It is the lexicon's trie
walked by a Levenshtein automaton, so it accepts each term of five letters or
more with one letter changed, missing or added.  Its states are made when a
text first leads to them; most words leave the trie after a few letters.

Words that clean documents use are no misspellings, however near a term.

A hit counts by where it stands.  Between a pair of quotation marks, or near
words of reporting, a term is being talked about; elsewhere it is used.  Marks
pair up within a line: the first stands before a word, the second after one.
A mark without its counterpart, such as a sign for inches, quotes nothing.  A logistic
regression weighs the terms used, quoted and misspelt.

Null, empty and very long texts get a score like any other; a text without
hits gets the score of its lack of hits.  Without labelled documents of both
kinds every score is the share of toxic ones, or 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import stored, text_or_empty

#: Labelled documents that are learned from, at most.
SAMPLE = 10_000
#: What a term's likelihood ratio must reach; by chance about one in ten thousand does.
EVIDENCE = 15.0
#: Letters of a word beginning.
STEM = 5
FEATURES = 7
WORD = re.compile(r"[^\W_]+")
REPORTING = frozenset("said says saying quote quoted quotes called wrote word words term".split())
QUOTED = re.compile(r"(?<!\w)[\"“„«][^\n\"“”„«»]+[\"“”»](?!\w)")


@dataclass
class Model:
    """What scoring needs: documents of each term by label, and weights."""
    terms: dict[str, tuple[int, int]]
    toxic: int
    clean: int
    weights: np.ndarray
    ordinary: frozenset[str] = frozenset()  # words that only look like a misspelt term


class Automaton:
    """The union of the lexicon's terms and their near misspellings."""

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        self.stems: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                    self.stems.append(None)
                node = self.children[node][letter]
            (self.stems if term.endswith("*") else self.ends)[node] = term
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.accepts: list[str | None] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """places: trie nodes, each with the errors made on the way to it."""
        exact = {node for node, errors in places if not errors}
        skipped = {(child, 1) for node in exact for child in self.children[node].values()}
        state = frozenset(places | skipped)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            ends = sorted((errors, self.ends[node]) for node, errors in state
                          if self.ends[node] and (not errors or len(self.ends[node]) >= 5))
            self.accepts.append(ends[0][1] if ends else None)
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, errors in self.states[state]:
            if letter in self.children[node]:
                places.add((self.children[node][letter], errors))
            if not errors:
                places.add((node, 1))
                places.update((child, 1) for child in self.children[node].values())
        self.steps[state][letter] = new = self._state(places) if places else -1
        return new

    def find(self, word: str) -> str | None:
        """The term that a word is, nearly is, or begins with."""
        state, steps = self.start, self.steps
        for letter in word:
            state = steps[state].get(letter) if letter in steps[state] else self._step(state, letter)
            if state < 0:
                break
        if state >= 0 and self.accepts[state]:
            return self.accepts[state]
        node = 0
        for letter in word:
            node = self.children[node].get(letter)
            if node is None:
                return None
            if self.stems[node]:
                return self.stems[node]
        return None


class Reader:
    """Finds a model's terms in texts and turns them into features."""

    def __init__(self, model: Model):
        self.model, self.automaton, self.known = model, Automaton(model.terms), {}

    def weight(self, term: str, label: int | None) -> float:
        """Log odds of a term, without the document itself while learning."""
        m, (bad, good) = self.model, self.model.terms[term]
        bad, good, toxic, clean = bad - (label == 1), good - (label == 0), m.toxic - (label == 1), m.clean - (label == 0)
        share = m.toxic / (m.toxic + m.clean)
        return float(np.log((max(bad, 0) + share) / max(toxic, 1)) - np.log((max(good, 0) + 1 - share) / max(clean, 1)))

    def features(self, text: str, label: int | None = None) -> list[float]:
        text = text.lower()
        words = WORD.findall(text)
        if len(self.known) > 500_000 or len(self.automaton.states) > 50_000:
            self.known = {}
            self.automaton.forget()
        for word in set(words).difference(self.known):
            term = self.automaton.find(word)
            near = term and term != word and term[-1] != "*"
            self.known[word] = None if near and word in self.model.ordinary else term
        hits = {w: t for w in set(words) if (t := self.known[w])}
        used: dict[str, bool] = {}  # of each word hit, whether it stands outside quotations
        if hits:
            quotations = np.array([m.span() for m in QUOTED.finditer(text)]).reshape(-1, 2)
            for i, m in enumerate(WORD.finditer(text)):
                if m[0] in hits and not used.get(m[0]):
                    before = np.searchsorted(quotations[:, 0], m.start())
                    inside = before and m.start() < quotations[before - 1, 1]
                    used[m[0]] = not (inside or REPORTING.intersection(words[max(0, i - 4):i + 5]))
        exact, near, quoted = {}, {}, {}
        for word, plain in used.items():
            term = hits[word]
            into = quoted if not plain else exact if term == word or term[-1] == "*" else near
            into[term] = self.weight(term, label)
        best = lambda found: max([0.0, *found.values()])
        return [1.0, best(exact), float(np.log1p(max(0.0, sum(exact.values())))) if best(exact) else 0.0, best(near), float(np.log1p(len(near))),
                best(quoted), float(np.log1p(len(words)))]


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit lexicon and weights on at most ``sample`` labelled documents, drawn
    by a hash of their ids.  ``labels`` has doc_id and toxic (0 or 1)."""
    chosen = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def used(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count: dict[str, list[int]] = {"": [0, 0]}
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words = set(WORD.findall(text.as_py().lower()))
                for term in {"", *words, *(w[:STEM] + "*" for w in words if len(w) > STEM)}:
                    count.setdefault(term, [0, 0])[1 - toxic] += 1
            bad, good = zip(*count.values())
            yield pa.RecordBatch.from_arrays([pa.array(count), pa.array(bad, pa.int64()), pa.array(good, pa.int64())],
                                             ["term", "bad", "good"])

    counts = stored(rows.mapInArrow(used, "term string, bad long, good long").groupBy("term")
                    .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")), "terms")
    total = counts.where("term = ''").first()
    toxic, clean = (total.bad, total.good) if total else (0, 0)
    if not toxic or not clean:
        return Model({}, toxic, clean, np.zeros(FEATURES))
    # How far a term's documents are from the usual share of toxic ones (twice the log likelihood ratio).
    share, both = toxic / (toxic + clean), F.col("bad") + F.col("good")
    far = 2 * (F.col("bad") * F.log(F.col("bad") / both / share)
               + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / both / (1 - share))).otherwise(0))
    best = (counts.where((F.col("term") != "") & (F.col("bad") > share * both * 2)).withColumn("far", far)
            .where(F.col("far") >= EVIDENCE).orderBy("term").collect())  # words of the sample only
    lexicon = {r.term: (r.bad, r.good) for r in best}

    def lookalikes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(lexicon)
        for batch in batches:
            yield batch.filter(pa.array([bool(automaton.find(w)) for w in batch.column(0).to_pylist()], pa.bool_()))

    words = counts.where("good >= 2 AND term NOT LIKE '%*'").select("term")
    ordinary = frozenset(r.term for r in words.mapInArrow(lookalikes, "term string").collect())
    model = Model(lexicon, toxic, clean, np.zeros(FEATURES), ordinary)

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        for batch in batches:
            values = [[*reader.features(t.as_py(), y), float(y)] for t, y in zip(batch.column(0), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.list_(pa.float64()))], ["x"])

    # One short row for each document of the sample.
    table = np.array([r.x for r in rows.mapInArrow(described, "x array<double>").collect()])
    x, y, w = table[:, :-1], table[:, -1], np.zeros(FEATURES)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(FEATURES), slope)
    return Model(lexicon, toxic, clean, w, ordinary)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Rows (doc_id, score): the probability that a document is toxic."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model) if model.terms else None
        rest = model.toxic / max(1, model.toxic + model.clean)
        for batch in batches:
            scores = [rest if reader is None else float(1 / (1 + np.exp(-np.clip(reader.features(t.as_py()) @ model.weights, -30, 30))))
                      for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score at or above the threshold."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model) if model.terms else None
        at = None
        for batch in batches:
            at = batch.schema.get_field_index("text") if at is None else at
            kept = [reader is None or 1 / (1 + np.exp(-np.clip(reader.features(t.as_py() or "") @ model.weights, -30, 30))) < threshold
                    for t in batch.column(at)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
