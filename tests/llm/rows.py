"""Small document tables made up for the tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, extra=""):
    """Documents numbered from 0; ``extra`` adds columns of SQL type string."""
    rows = [(i, t, "en", sources[i] if sources else "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", *[f"'x' AS {c}" for c in extra.split()])


def prose(seed, n):
    """Words made up at random, but always the same for a seed."""
    import random
    r = random.Random(seed)
    return " ".join("".join(r.choice("th er on an re he in ed nd ha".split()) for _ in range(r.randint(1, 4))) for _ in range(n))


ODD_TEXTS = [None, "", " ", "\t\n", "a", "a", "A", "été \U0001f600", "x" * 50_000, "word " * 20_000, "word " * 20_000, "a\x00b", "end."]
