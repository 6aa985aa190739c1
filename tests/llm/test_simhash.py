import numpy as np
import pytest
import xxhash

from encore.llm import simhash
from rows import ODD_TEXTS, documents, prose


def plain_print(text):
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text or "") if w]
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(prints):
    """Smallest row number that links reach, by comparing all pairs."""
    root = list(range(len(prints)))
    for i, p in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j]).bit_count() <= 3 and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = [a if x == b else x for x in root]
    return root


def varied(n):
    """Texts of which many differ in a word or two from an earlier one."""
    r, texts = np.random.default_rng(5), []
    for i in range(n):
        if i % 3:
            words = texts[r.integers(len(texts))].split()
            words[r.integers(len(words))] = f"w{i}"
            texts.append(" ".join(words))
        else:
            texts.append(prose(i, 150))
    return texts


@pytest.mark.parametrize("crowd", [simhash.CROWD, 1])
def test_groups_as_in_comparing_all_pairs(spark, crowd):
    texts = [t for t in ODD_TEXTS if not t or "\x00" not in t] + varied(400)
    prints = [plain_print(t) for t in texts]
    rows = sorted(simhash.group_near(documents(spark, texts, extra="print first"), crowd=crowd).collect())
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    groups = plain_groups(prints)
    assert [r.component_id for r in rows] == groups
    assert len(set(groups)) < len(set(prints))  # links between different fingerprints count


def test_near_fingerprints_always_share_an_anchor():
    r = np.random.default_rng(1)
    for bits in (1, 2, 3, 4):
        x = r.integers(0, 1 << 64, 300, np.uint64)
        flips = np.array([sum(1 << int(b) for b in r.choice(64, bits, replace=False)) for _ in x], np.uint64)
        for places in (simhash.anchors, simhash.nearby_words):
            (ra, ka), (rb, kb) = places(x), places(x ^ flips)
            here = set(zip(rb.tolist(), kb.tolist()))
            assert {i for i, k in zip(ra.tolist(), ka.tolist()) if (i, k) in here} == set(range(300))


def test_golay_words_cover_within_three_bits():
    words = np.random.default_rng(2).integers(0, 1 << 23, 10_000)
    codes = simhash.golay_anchor(words)
    assert np.bitwise_count(words ^ codes).max() == 3
    assert (simhash.golay_anchor(codes) == codes).all()
    assert len(np.unique(simhash.golay_anchor(np.arange(1 << 23)))) == 4096


def test_one_row_of_a_group_stays(spark):
    text = prose(1, 300)
    df = documents(spark, [text, text + " x", prose(2, 300), None, ""], extra="component_id")
    out = simhash.drop_near(df.unionByName(df))
    assert out.columns == df.columns
    assert sorted(r.doc_id for r in out.collect()) == [0, 2, 3]
    assert simhash.drop_near(df.limit(0)).count() == 0
    no_id = df.selectExpr("CAST(NULL AS LONG) AS doc_id", "text")
    assert simhash.group_near(no_id).where("component_id IS NULL").count() == 5


def test_texts_that_share_an_id_are_judged_apart(spark):
    text = prose(1, 300)
    rows = [(1, text), (5, text + " x"), (5, prose(2, 300)), (None, text), (None, prose(3, 300))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, simhash.drop_near(df).collect()), key=str) == sorted([rows[0], rows[2], rows[4]], key=str)
