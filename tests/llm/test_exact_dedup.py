import hashlib
import re

from pyspark.sql import functions as F

from encore.llm import exact_dedup
from rows import ODD_TEXTS, documents, prose


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    return {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def found(df, capacity, **key):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.find_copies(df, capacity, **key).collect()}


def test_copies_as_in_plain_python(spark):
    texts = ODD_TEXTS + [prose(i % 40, 30) for i in range(100)] + [" ".join(["a", "b"]), "a  b", "a\n\tb", "ab"]
    df = documents(spark, texts, extra="key body keep_id")
    assert found(df, 1_000) == expected(enumerate(texts))
    assert found(df, 3) == expected(enumerate(texts))
    # Keys that collide: texts are told apart by their place in the chain.
    assert found(df, 3, key=lambda body: F.shiftleft(F.length(body) % 5, 61)) == expected(enumerate(texts))


def test_buckets_hold_no_more_than_their_capacity(spark):
    rows = exact_dedup.find_copies(documents(spark, [prose(i, 9) for i in range(500)] * 2), 20)
    sizes = [r.n for r in rows.groupBy("bucket").agg(F.count_distinct("text_sha256").alias("n")).collect()]
    assert sum(sizes) == 500 and max(sizes) <= 20 and len(sizes) > 25
    names = sorted(r.bucket for r in rows.select("bucket").distinct().collect())
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_texts_that_share_an_id_are_judged_apart(spark):
    rows = [(1, "a b"), (5, "a  b"), (5, "c"), (6, "c"), (None, "c"), (None, "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, exact_dedup.drop_copies(df).collect()), key=str) == sorted([rows[0], rows[2], rows[5]], key=str)


def test_kept_rows_keep_their_columns(spark):
    df = documents(spark, ["a b", "a  b", "c", None, ""], extra="kept")
    df = df.unionByName(df)  # every row twice
    out = exact_dedup.drop_copies(df)
    assert out.columns == df.columns
    assert sorted(r.doc_id for r in out.collect()) == [0, 2, 3]


def test_rows_without_id_and_empty_table(spark):
    df = documents(spark, ["a", "a", "b"]).selectExpr("nullif(doc_id, 2) AS doc_id", "text")
    assert sorted(exact_dedup.drop_copies(df).collect(), key=str) == [(0, "a"), (None, "b")]
    assert exact_dedup.find_copies(df.limit(0)).count() == 0
    assert exact_dedup.drop_copies(df.limit(0)).count() == 0
