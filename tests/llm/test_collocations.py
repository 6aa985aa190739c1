import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from encore.llm import collocations
from rows import ODD_TEXTS


def plain_collocations(rows, least, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            found = counts[lang or "und"]
            found[()] += len(words)
            for i in range(len(words)):
                found.update(tuple(words[i:i + k]) for k in range(1, 6) if i + k <= len(words))
    out = []
    for lang, f in counts.items():
        often = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        inside = defaultdict(int)
        for p, n in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], n)
        scored = []
        for p, a in often.items():
            score, k = min((1000 * a * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if inside[p] < a:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, f[()], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def texts():
    """Sentences made up of few words, some of which go together."""
    r = random.Random(2)
    phrases = ["new york city", "hot dog", "Été \U0001f600", "as far as I know", "a a a", "the", "of", "dog", "new"]
    return [(r.choice(["en", "fr", None, "und"]), "".join(r.choice(phrases) + r.choice([" ", " ", "\t", ", ", ".\n", "! "]) for _ in range(40))) for _ in range(150)]


def test_phrases_as_in_plain_python(spark, monkeypatch):
    rows = texts() + [("en", t) for t in ODD_TEXTS] + [("en", "."), (None, None)]
    df = spark.createDataFrame([(*row, "x", "x") for row in rows], "lang string, text string, n string, phrase string")
    for least, top in ((10, 1_000), (60, 7)):
        found = sorted(tuple(r) for r in collocations.collocations(df, least=least, top=top).collect())
        assert found == plain_collocations(rows, least, top)
        assert len(found) > 10
    assert collocations.collocations(df.limit(0)).count() == 0


def test_chunks_and_full_tables_change_nothing(monkeypatch):
    class Batch(list):
        def column(self, i):
            return self[i]

    import pyarrow as pa
    rows = texts()
    batches = [Batch([pa.array([(x or "und").encode() for x, _ in rows[i:i + 50]]), pa.array([t.encode() for _, t in rows[i:i + 50]])]) for i in (0, 50, 100)]

    def counted():
        total = Counter()
        for lang, words, numbers in collocations.chunks(batches):
            runs = collocations.runs(collocations.word_keys(lang, words), numbers, [])
            columns, count = collocations.windows(words, numbers, *(possible for _, possible in runs))
            for *window, n in zip(*columns, count.tolist()):
                total[lang, *window] += n
        return {k: n for k, n in total.items() if k[1]}

    whole = counted()
    monkeypatch.setattr(collocations, "CHUNK", 100)
    assert counted() == whole and len(whole) > 100


def test_strength_beyond_64_bits(spark):
    a, n, left, right = 10 ** 14 + 7, 3 * 10 ** 14 + 1, 2 * 10 ** 14 + 3, 10 ** 14 + 9
    df = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert df.select(collocations.strength(*map(F.col, "anlr"))).first()[0] == 1000 * a * n // (left * right)
