import hashlib
import math
import re

from encore.llm import pii
from rows import ODD_TEXTS, documents, prose

# Addresses and numbers are made up for the test.
ODD = ["a@b.co c@d.e_f@g.h x@y.z@q.r", "me@mail.example.com.", "@a.b a@b a@.c", "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 0001.2.3.255",
       "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111", "+1 (555) 010-9999 x +12 +123456789 +1234567890123456",
       "9" * 30_000, "a." * 20_000 + "@", "é\U0001f600 a@b.c", "+49 30 4111 1111 1111 1111", "a@b.c" * 3, "a@b.c 1.2.3.4 " * 20_000, "1 2 3 4 5 6 7 8 9 0 1 2 3 4"]


def plain(text):
    def luhn(d):
        total = sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(d)))
        return total % 10 == 0

    def digits(v):
        return re.sub("[^0-9]", "", v)

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    return [f"{k}:{m.start()}:{m.end()}" for k, p, ok in kinds for m in re.finditer(p, text or "") if ok(m[0])]


def test_entities_as_in_plain_python(spark):
    texts = ODD + ODD_TEXTS + [f"{prose(i, 5)} u{i}@x.example {i}.{i}.3.4, {prose(i + 99, 5)}" for i in range(20)]
    df = pii.find(documents(spark, texts, extra="base terms")).withColumn("listed", pii.listed(pii.F.col("base")))
    assert {r.doc_id: r.listed for r in df.collect()} == {i: ",".join(plain(t)) for i, t in enumerate(texts)}


def test_words_that_reveal_an_entity(spark):
    near = [f"{prose(i, 12)} write to Marlowe at m.lowe@x.example {prose(i + 50, 12)}" for i in range(6)]
    rest = [f"{prose(i + 200, 12)} write to someone {prose(i + 300, 12)}" for i in range(30)]
    copies = [f"Copycat c@x.example {prose(7, 20)}"] * 9
    df = documents(spark, near + rest + copies)
    # In so few texts, "at" and some invented words come with the address as the name does.
    texts = [re.sub(r"\S+@\S+", "[email]", t) for t in near + rest + copies]
    words = [set(t.lower().replace("[email]", "").split()) for t in texts]
    known = {w: sum(w in x for x in words[:6]) / sum(w in x for x in words) for w in set().union(*words[:6]) if sum(w in x for x in words[:6]) >= 3}
    known = {w: k for w, k in known.items() if k >= 0.5 and math.log2(k * len(texts) / 6) >= 2}
    assert {"marlowe", "at"} <= set(known) and not {"write", "to", "copycat"} & set(known)
    for r in pii.find(df, bits=2.0).collect():
        text = (near + rest + copies)[r.doc_id]
        assert {text[s.start:s.stop].lower() for s in r.terms} == words[r.doc_id] & set(known)
    clean = {r.doc_id: r.text for r in pii.sanitised(df, bits=2.0).collect()}
    for i, text in enumerate(texts):
        by = [("" if known[w.lower()] >= 0.9 else "[word]") if w.lower() in known else w for w in text.split(" ")]
        assert clean[i] == " ".join(by)
    assert len(clean) == 45
    assert pii.find(df.limit(0)).count() == 0


def test_revealing_words_are_found_without_the_entity(spark):
    # The name and its address are made up for the test.
    texts = [f"{prose(i, 12)} Marlowe, m.lowe@x.example {prose(i + 50, 12)}" for i in range(6)]
    texts += [f"Marlowe {prose(90, 30)} MARLOWE", f"{prose(91, 40)} Marlowe."] + [prose(i + 200, 24) for i in range(40)]
    df = documents(spark, texts)
    found = {r.doc_id: [texts[r.doc_id][s.start:s.stop] for s in r.terms] for r in pii.find(df, bits=2.0).collect()}
    assert found == {i: ["Marlowe"] if i < 6 or i == 7 else ["Marlowe", "MARLOWE"] if i == 6 else [] for i in range(len(texts))}
    assert not any("marlowe" in r.text.lower() for r in pii.sanitised(df, bits=2.0).collect())


def test_short_words_user_names_and_distant_names_reveal_too(spark):
    # The people and their addresses are made up for the test.
    texts = [f"Kim {prose(i, 60)} k-h@x.example" for i in range(5)] + [f"{prose(i + 20, 60)} +1 555 010 9999 {prose(i + 40, 60)} jdoe42" for i in range(5)]
    texts += [prose(i + 200, 60) for i in range(60)] + [f"{prose(80, 30)} Kim's {prose(81, 9)} Kim, jdoe42."]
    found = {r.doc_id: [texts[r.doc_id][s.start:s.stop] for s in r.terms] for r in pii.find(documents(spark, texts)).collect()}
    assert all("Kim" in found[i] and "jdoe42" in found[i + 5] for i in range(5))
    assert {"Kim", "jdoe42"} <= set(found[70])


def test_entities_that_always_come_together_are_weighed_as_one(spark):
    # Made-up logs of the same hosts; all their words with all their addresses would be 64 million pairs.
    hosts = [f"172.16.{i // 200}.{i % 200} task{i}" for i in range(4_000)]
    logs = [" ".join([f"10.0.0.{day} run{day}", *hosts[day:], *hosts[:day]]) for day in range(4)]
    texts = logs + [prose(i + 200, 60) for i in range(60)]
    found = pii.find(documents(spark, texts), surroundings=1)
    terms = {r.doc_id: {texts[r.doc_id][s.start:s.stop] for s in r.terms} for r in found.collect()}
    assert all({f"task{i}" for i in range(4_000)} <= terms[day] for day in range(4))
    assert not any(terms[i] for i in range(4, 64))
