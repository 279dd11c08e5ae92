"""Token ids against the tokenizers library, and the round trip through token files."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlens.llm import token_files, tokens
from eventlens.llm.encoding import decode_ids, encode_texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")
#: Combining marks, special tokens, contractions and rare white space.
ODD = ["áb.́c, x", "ΑΣ. ΣΑΣ,Σ", "it's don't.'s foo.'ll", "  \n\n a  b\t\r\n", "x<|endoftext|>y. <|startoftext|>", "12.5,3 ½a ²b",
       "a\xa0b\u3000c\u200bd\x1ce", "ẞİıŉ ﬁ.", "", "\n", "!?.,;.. ,a,b", "日本語テキスト。です", "👩‍👩‍👧 é.", "\x1d!\x1c!"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("leaf", [8, 50, tokens.LONG])
def test_ids_equal_those_of_the_whole_text(name, leaf):
    rng = random.Random(leaf)
    path = os.path.join(FOLDER, name)
    whole, parts = Tokenizer.from_file(path), tokens.PartStore(path, list, leaf)
    some = ODD + ["".join(rng.choice("abcdeés thr.,'0!\n ") for _ in range(300)) for _ in range(100)]
    some += ["".join(rng.choice("thernadion") for _ in range(4500)) for _ in range(3)] + ["a" * 5000, "é" * 999]
    for text, found in zip(some, parts.look_up(some)):
        assert sum(found, []) == whole.encode(text, add_special_tokens=False).ids, text[:50]


def test_texts_come_back(documents, texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    back = decode_ids(encode_texts(documents, path), path)
    assert sorted(r.text for r in back.collect()) == sorted(t or "" for _, t, *_ in texts)


def test_token_files(spark, documents, texts, tmp_path):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    catalogue = token_files.write_token_files(documents, str(tmp_path), path)
    found = sorted((r.doc_id or -1, r.n_tokens, r.ids_crc32) for r in token_files.read_documents(catalogue, str(tmp_path)).collect())
    wanted = []
    for doc_id, text, *_ in texts:
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        wanted.append((doc_id or -1, len(ids), zlib.crc32(ids.tobytes())))
    assert found == sorted(wanted)


def test_foreign_keys_are_not_found():
    keys = np.arange(1, 1000, dtype=np.uint64)
    shard = token_files.Shard(token_files.shard_bytes(keys, [np.array([k]) for k in range(999)], 2))
    assert (shard.find(keys) == np.arange(999)).all()
    assert (shard.find(keys + np.uint64(5000)) == -1).mean() > 0.99
