import re

from encore.llm import mixing
from rows import ODD_TEXTS, documents, prose


def test_targets_and_words_taken(spark):
    texts = ODD_TEXTS[:7] + [prose(i, 5 + i % 40) for i in range(600)]
    names = ["b", None, "a", "c", "\U0001f600"]
    sources = [names[0 if i % 3 else i % 5] for i in range(len(texts))]
    df = documents(spark, texts, sources, extra="rank size")
    rows = mixing.plan_mix(df).collect()
    sizes = {n: 0 for n in names}
    for t, s in zip(texts, sources):
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    weight = dict(zip(["a", "b", "c", "\U0001f600", None], [3, 1, 2, 3, 1]))
    full, total = set(), 1.5 * sum(sizes.values())
    while True:  # share by weight, and again what full sources can't use
        level = (total - sum(2 * sizes[n] for n in full)) / sum(weight[n] for n in names if n not in full)
        over = {n for n in names if n not in full and level * weight[n] > 2 * sizes[n]}
        if not over:
            break
        full |= over
    for n in names:
        own = [r for r in rows if sources[r.doc_id] == n]
        target = 2 * sizes[n] if n in full else level * weight[n]
        assert all(abs(r.target - target) < 1e-6 * target and r.source_size == sizes[n] for r in own)
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own) / 2 + 1
        assert all(r.taken == len(r.times) * r.size <= 2 * r.size and all(0 <= t < 1 for t in r.times) for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.plan_mix(df.repartition(3)).collect()))
    assert mixing.mixed(df).count() == sum(len(r.times) for r in rows)
    assert mixing.mixed(df).columns == df.columns
    assert mixing.plan_mix(df.limit(0)).count() == 0
