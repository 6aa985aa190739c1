import re

import numpy as np

from encore.llm import url_filter

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
URLS = [None, "", "no scheme", "http://", "http://A.Example.ORG/en/12?x", "https://example.org/es/", "http://xexample.org/es/a", "http://org",
        "http://a.com/fr/#/de/", "a://b.com/de/x://", "http://COM/de/1", "http://a.com./de/1", "http://é.com/de/\n1", "http://a.com/fr/", "http://a.com/fr/"]


def test_verdicts_as_in_trying_every_rule(spark):
    df = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").selectExpr("*", "'x' AS host", "'y' AS path")
    for r in url_filter.judge(df, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", URLS[r.page_id] or "")
        host, path = ("".join(c.lower() if c.isascii() else c for c in m[1]), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *best[1:])
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert url_filter.judge(df, none).where("verdict = 'allow'").count() == len(URLS)
    assert url_filter.judge(df.limit(0), none).count() == 0


def test_filter_grows_with_the_list_and_passes_few_others(spark):
    for n in (0, 1, 20_000):
        table = url_filter.bloom_filter(spark.range(n).selectExpr("concat('host', id, '/') AS entry"))
        assert len(table) == n // url_filter.FILL + 1
        hashes = np.array([r.h for r in spark.range(30_000).selectExpr("xxhash64(concat('host', id, '/')) AS h").collect()])
        block, bits = url_filter.bits_of(hashes, len(table))
        passed = ((table[block] & bits) == bits).all(axis=1)
        assert passed[:n].all() and passed[n:].mean() < 0.02
