import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from encore.llm import quality
from rows import ODD_TEXTS, documents, prose

LINES = "one two three\nfour\n \n \none two three\none two three\n\n five\n five"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_as_in_plain_python(spark):
    passage, other = prose(1, 11), prose(2, 8)
    texts = [*ODD_TEXTS[:9], "a " * 9, "a " * 8, "ab " * 3_000, LINES, f"{passage} x {passage} {other}\n{other}", f"{other} {other}", "# a|b <c> \\n $5 \x1c",
             " ".join(prose(i % 7, 12) for i in range(30)), *[prose(i, 25) for i in range(20)]]
    df = documents(spark, texts, extra="n_words of kept")
    rows = {r.doc_id: r for r in quality.judge(df).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == plain_counts(text), repr(text)[:50]
        assert r.base_failed == (found[0] < 20 or 100 * found[4] > 30 * found[0])
        assert not (r.base_failed and r.kept)


def test_thresholds_follow_language_and_source(spark):
    # Code-like texts are full of symbols; the same text is out of place among letters.
    texts = [prose(i, 40) + " #" * (i % 3) for i in range(300)] + [prose(i, 30 + i % 9).replace(" ", "<> ") for i in range(300)]
    texts += [prose(5, 34).replace(" ", "<> ")] * 2
    df = documents(spark, texts, ["letters"] * 300 + ["code"] * 300 + ["letters", "code"])
    rows = {r.doc_id: r for r in quality.judge(df).collect()}
    assert rows[600].failed == ["symbols"] and not rows[600].kept and rows[601].kept
    assert sum(not r.kept for r in rows.values()) < 10
    kept = quality.keep_good(df)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.kept}


def test_quantiles_of_merged_sketches(spark):
    rows = quality.measured(documents(spark, [prose(i, 60) + "#" * (i % 50) for i in range(500)], ["a", "b"] * 250))
    values = np.array([r[0] for r in rows.selectExpr(quality.MEASURES["symbols"]).collect()])
    low, high = (np.sort(values)[int(q * 500) - 1] for q in (0.05, 0.95))
    limits = quality.thresholds(quality.sketches(rows), group=1_000, reach=1.0).collect()
    assert len(limits) == 2
    for row in limits:  # each source has too few documents, so both use those of all
        assert abs(row.bands["symbols"].high - (2 * high - low)) < 0.03 * high


def test_null_groups_and_empty_table(spark):
    df = documents(spark, [prose(i, 30) for i in range(5)]).withColumn("lang", F.lit(None).cast("string"))
    df = df.withColumn("source", F.when(F.col("doc_id") > 2, "s"))
    assert quality.judge(df.unionByName(df)).where("kept").count() == 10
    assert quality.judge(df.limit(0)).count() == 0 and quality.keep_good(df.limit(0)).count() == 0
