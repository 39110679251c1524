"""Pre-tokens, token ids and token counts against the tokenizer libraries."""

from __future__ import annotations

import base64
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from tankobon.llm import bpe, buffers, pretokens, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", None, " ", "\n\n x", "it's we'll they've I'd 'sx 't", "a" * 5000, " " * 300 + "b", "Ünïcode 漢字 ½ ١٢ 👩‍👩‍👧",
       "x<|endoftext|>  <|endoftext|>y z", "tab\there\r\n", " 　a", "nàive\x00\x1c"]


def test_boundaries_equal_those_of_the_pattern():
    random.seed(3)
    letters = "''  \n\tstrevemldxé1²ñ!#　漢 ’"
    texts = ["".join(random.choices(letters, k=random.randint(0, 12))) for _ in range(20000)]
    data, offsets = buffers.flat(pa.array(texts))
    begins = pretokens.boundaries(data, offsets)
    ends = np.append(begins[1:], len(data)).tolist()
    slices = [data[a:b].tobytes().decode() for a, b in zip(begins.tolist(), ends)]
    upto = np.searchsorted(begins, offsets).tolist()
    for text, a, b in zip(texts, upto[:-1], upto[1:]):
        assert slices[a:b] == regex.findall(PATTERN, text)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.default_vocabulary("byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_the_library_and_decode_exactly(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
        base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(ODD)], "doc_id int, text string, token_ids int")
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        text = ODD[r["doc_id"]] or ""
        assert r["token_ids"] == library.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()
        if text:
            assert bpe.token_ends(r["token_ids"], ranks)[-1] == len(text.encode())


def test_counts_equal_the_library(spark):
    path = bpe.default_vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(ODD * 2)], "doc_id int, text string, N_TOKENS string")
    counted = token_counts.count_tokens(docs, token_counts.read_tokenizer(path)).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in counted} == {
        k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(ODD * 2)}


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.read_tokenizer(bpe.default_vocabulary("word_bpe_49k.json"))
