"""Exact round trips of packed ids, and files against direct encoding. Texts are made up."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tripwright.llm import token_files as t

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 300), st.integers(0, 2**64 - 1)), max_size=3000))
def test_ids_survive_packing(ids):
    words, runs, escapes = t.pack(np.array(ids, np.uint64))
    assert t.unpack(words, escapes).tolist() == ids
    assert len(runs) == -(-len(ids) // t.RUN)
    if len(runs) > 1 and not len(escapes):
        assert t.unpack(words[runs[1] :], escapes).tolist() == ids[t.RUN :]


def test_files_hold_what_direct_encoding_gives(spark, documents, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    direct = Tokenizer.from_file(TOKENIZER)
    hard = ["a  b", " lead", "trail ", "x \n y", "it's 'll  \t", "  a 　b", "no\nspace 12 3,4 <|endoftext|> z", "<|endoftext|>", "a.\n<|endoftext|>b  <|endoftext|", "\n", " ", "a \nfoo foo", "foo b", "end.\nNext ends,\n\nx", "...| a.b, c!? ño, Ǆx."]
    texts = [*odd_texts, *hard]
    t.write_tokens(documents(texts), f"{tmp_path}/t", TOKENIZER)
    assert direct.encode("<|endoftext|>", add_special_tokens=False).ids == [50256]
    start = 0
    rows = sorted(t.read_tokens(spark, f"{tmp_path}/t").collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(texts)
    for r, text in zip(rows, texts):
        want = np.array([*direct.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert (r.start, zlib.crc32(r.ids)) == (start, zlib.crc32(want))
        start += len(want) // 4


def test_repeated_and_missing_ids_and_empty_tables(spark, documents, tmp_path):
    rows = [(None, "a b", None, None, None)] * 2 + [(3, None, "en", "web", 0)] * 3
    t.write_tokens(documents(rows), f"{tmp_path}/t", TOKENIZER)
    got = sorted(t.read_tokens(spark, f"{tmp_path}/t").collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, len(r.ids) // 4) for r in got] == [(None, 0, 3), (None, 3, 3), (3, 6, 1), (3, 7, 1), (3, 8, 1)]
    t.write_tokens(documents([]), f"{tmp_path}/none", TOKENIZER)
    assert t.read_tokens(spark, f"{tmp_path}/none").count() == 0
