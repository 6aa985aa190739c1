"""The columns that queries derive from what the operators return."""

import hashlib
import re
import zlib

import numpy as np
import pytest
import tiktoken

from encore.llm import bpe, queries
from rows import ODD_TEXTS, documents, prose

# The addresses and numbers are made up for the test.
TEXTS = ODD_TEXTS + ["a  b", "a\t\nb", " a b", "mail a@b.example or 10.0.0.1, +1 555 010 9999", "4111 1111 1111 1111 é c@d.example"] + [prose(i % 25, 40) for i in range(60)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    documents(spark, TEXTS, sources=[(None, "b", "a", "c")[i % 4] for i in range(len(TEXTS))]).write.parquet(f"{path}/documents.parquet")
    return path


def rows_of(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    return rows


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_copies_are_told_by_their_single_spaced_text(spark, folder):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for i, r in rows_of(queries.exact_copies(spark, folder)).items():
        first = plain.index(plain[i])
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (first, plain.count(plain[i]), i == first, sha(plain[i].encode()))


def test_token_ids_and_decoded_bytes_have_their_digests(spark, folder):
    ranks = {t: i for i, t in enumerate(bpe.read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")))}
    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, r in rows_of(queries.bpe_round_trip(spark, folder)).items():
        ids = other.encode_ordinary(TEXTS[i] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha((TEXTS[i] or "").encode()))


def test_personal_data_is_counted_by_kind(spark, folder):
    rows = rows_of(queries.personal_data(spark, folder))
    counts = {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in rows.items()}
    at = len(ODD_TEXTS) + 3
    assert counts == {i: (1, 1, 0, 1) if i == at else (1, 0, 1, 0) if i == at + 1 else (0, 0, 0, 0) for i in counts}
    listed = "email:5:16,ip:20:28,phone:30:45"
    assert rows[at].base_sha256 == sha(listed.encode()) and rows[at].spans.startswith(listed)
    assert rows[0].base_sha256 == sha(b"") and rows[0].spans == ""


def test_each_source_gives_about_its_target(spark, folder):
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in TEXTS]
    names = ["a", "b", "c", None]  # null comes last
    own = {s: sum(n for i, n in enumerate(sizes) if (None, "b", "a", "c")[i % 4] == s) for s in names}
    weights, targets, left = dict(zip(names, (3, 1, 2, 3))), {}, 1.5 * sum(sizes)
    while True:
        open_ = {s: w for s, w in weights.items() if s not in targets}
        full = [s for s, w in open_.items() if left * w / sum(open_.values()) > 2 * own[s]]
        if not full:
            targets |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
            break
        targets |= {s: 2.0 * own[s] for s in full}
        left -= sum(2 * own[s] for s in full)
    rows, taken = rows_of(queries.source_mix(spark, folder)), dict.fromkeys(names, 0)
    for i, r in rows.items():
        source = (None, "b", "a", "c")[i % 4]
        assert (r.size, r.source_size) == (sizes[i], own[source]) and r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= max(sizes[i] for i in rows if (None, "b", "a", "c")[i % 4] == s) for s in names)
    assert {i: r.taken for i, r in rows.items()} == {r.doc_id: r.taken for r in queries.source_mix(spark, folder).collect()}
