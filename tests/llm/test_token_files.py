"""Round trips of the range coder and of token files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tramline.llm import range_coder, token_files
from tramline.session import new_output_dir


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 5), st.integers(0, 2**32 - 1)), max_size=300), st.integers(1, 20))
def test_range_coder_round_trip(ids, times):
    ids = np.array(ids * times, dtype=np.uint32)
    blocks = range_coder.encode(ids)
    back = range_coder.decode([b for b, _ in blocks], [c for _, c in blocks], len(ids))
    assert back.tolist() == ids.tolist()


def test_predictable_ids_shrink_and_damage_is_found():
    ids = np.tile(np.arange(40000, 40050, dtype=np.uint32), 100)
    blocks = range_coder.encode(ids)
    assert sum(len(b) for b, _ in blocks) < 0.5 * len(ids)
    alone = range_coder.decode([blocks[1][0]], [blocks[1][1]], range_coder.BLOCK_IDS)
    assert (alone == ids[range_coder.BLOCK_IDS:2 * range_coder.BLOCK_IDS]).all()
    torn = bytearray(blocks[0][0])
    torn[7] ^= 4
    with pytest.raises(range_coder.CorruptBlock):
        range_coder.decode([bytes(torn)], [blocks[0][1]], range_coder.BLOCK_IDS)


TEXTS = ["", None, " ", "a  b", "The cat's hat.\nNew line", "x \n y", "tail ", " lead", "é — ñ 12 3", "tab\t x", "a\n b\n\n c",
         "Word word word " * 4000, "<|endoftext|> is text", "don't 'tis '' 's", "中文 字 。", "a  b  c", "\x1c \x1cq"]


def test_files_hold_what_the_tokenizer_gives(spark, monkeypatch):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "ROW_TOKENS", 500)
    path = os.path.join(folder, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    want, start = [], 0
    for i, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((3 * i, start, len(ids), ids))
        start += len(ids)
    docs = spark.createDataFrame([(3 * i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int")
    docs = docs.orderBy("text").repartition(3)
    out = new_output_dir(spark, "test-tokens")
    token_files.write_token_files(docs, out, path, 2)
    got = sorted(tuple(r) for r in token_files.token_ids(spark, out).collect())
    assert got == want
    sums = sorted(tuple(r) for r in token_files.token_digests(docs, path).collect())
    assert sums == [(i, s, n, zlib.crc32(np.array(ids, dtype="<u4").tobytes())) for i, s, n, ids in want]
    odd = spark.createDataFrame([(None, "b"), (4, "a"), (4, "a")], "doc_id long, text string")
    assert [r.start for r in token_files.token_digests(odd, path).orderBy("start").collect()] == [0, 2, 4]
    assert token_files.token_digests(odd.limit(0), path).count() == 0
