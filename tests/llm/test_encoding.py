import os
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from encore.llm import bpe, token_files
from rows import ODD_TEXTS, documents, prose

TEXTS = ODD_TEXTS + ["a  b \n c", " lead", "trail \n", "it's we'll", "\x1c a \x85b", "数 学 123"] + [prose(i, 40) for i in range(30)]


def folder():
    return os.environ["TOKENIZER_DIR"]


def test_ids_as_the_public_library_gives_and_round_trip(spark):
    path = os.path.join(folder(), "byte_bpe_multi_50k.tiktoken")
    tokens = bpe.read_ranks(path)
    table = bpe.PerfectHash(tokens)
    assert table.find(tokens) == list(range(len(tokens)))
    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    docs = documents(spark, TEXTS, extra="tokens decoded")
    out = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(out) == len(TEXTS)
    for r in out:
        text = TEXTS[r.doc_id] or ""
        assert r.tokens == other.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    assert bpe.encode(docs.limit(0), path).count() == 0


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    path = os.path.join(folder(), "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    files = token_files.write_tokens(documents(spark, TEXTS, extra="tokens"), str(tmp_path / "ids"), path, 2)
    at = 0
    for r in token_files.offsets(files).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    empty = token_files.write_tokens(documents(spark, TEXTS).limit(0), str(tmp_path / "none"), path, 2)
    assert token_files.offsets(empty).count() == 0
