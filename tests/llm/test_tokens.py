"""Byte-level BPE and token counts against the libraries they stand for."""

import os
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken

from frota.llm import byte_bpe, token_counts

ODD_TEXTS = ["", "a", "  \n\n x ​ y", "x" * 5000, "é" * 3001, "<|endoftext|> 'S 's\x1c\x85 ok", " " * 1000 + "a",
             "日本語" * 900, "a b" * 1000 + " ", "ab\n \n" * 500, " lead", "trail "]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random characters of many scripts, and random syllables."""
    dice = random.Random(1)
    mixed = "".join(chr(dice.choice([dice.randrange(32, 0x3000), dice.randrange(0x10000, 0x1FFFF), dice.randrange(32, 127)]))
                    for _ in range(20_000))
    words = " ".join("".join(dice.choices(["th", "an", "ing", "é", "ß", "or"], k=dice.randrange(1, 7))) for _ in range(3000))
    return [*ODD_TEXTS, mixed, words]


def test_byte_bpe_equals_the_library(spark, folder, texts):
    ranks = byte_bpe.read_ranks(spark, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    coder = byte_bpe.ByteBpe(byte_bpe.parse_ranks(ranks))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.splitters()[1].pattern, mergeable_ranks=coder.ranks, special_tokens={})
    for text in texts:
        ids = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()
    assert [coder.whole.find(token) for token in coder.tokens[::997]] == list(range(0, len(coder.tokens), 997))
    assert coder.whole.find(b"not a token of it") is None and byte_bpe.PerfectHash([]).find(b"a") is None
    docs = spark.createDataFrame([(1, None, "x"), (2, "ab ab", "y"), (2, "ab ab", "y")], "doc_id long, text string, ids string")
    rows = byte_bpe.encode(docs, ranks).select("row.*", "exact", "ids").collect()
    assert [row.exact for row in rows] == [True] * 3 and rows[0][-1] == [] and rows[1][-1] == rows[2][-1]


def test_spliced_counts_equal_whole_texts(spark, folder, texts):
    model = token_counts.read_model(spark, os.path.join(folder, "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = [len(library.encode(text)) for text in texts]
    for chunk, overlap in ((500, 16), (2000, 64)):
        assert token_counts.TokenCounter(model, chunk, overlap).counts(texts) == expected
    docs = spark.createDataFrame([(1, None), (2, "é"), (3, "a " * 5000)], "doc_id long, text string")
    rows = token_counts.count_tokens(docs, model, keep=["doc_id"]).select("row.doc_id", "n_bytes", "n_tokens", "over_limit")
    assert sorted(map(tuple, rows.collect())) == [
        (1, 0, 0, False), (2, 2, len(library.encode("é")), False), (3, 10_000, len(library.encode("a " * 5000)), True)]
