"""Encoding, decoding, storing and counting of tokens, against the libraries."""

from __future__ import annotations

import hashlib
import uuid
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from graphloom.llm import byte_bpe, corpus_jobs, token_blocks, token_counts
from graphloom.llm.word_pieces import BYTE_LEVEL, character_classes, splitter, tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    "Hello world, it's 2024!  Don't   stop\n\n now ",
    "",
    None,
    "   ",
    "Größe ¼ x² naïve\x1c\x85 tab\there",
    "日本語のテキスト и русский 👩‍👩‍👧 ١٢٣",
    "one <|endoftext|> two",
    "a" * 3000 + " " + "ab" * 500,
    "Hello world, it's 2024!  Don't   stop\n\n now ",
]


def _docs(spark, texts=TEXTS):
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    # The last two columns clash with names that the operators return.
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_tokens int")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_encoding_equals_the_rank_library_and_decodes_to_the_text(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocabulary = byte_bpe.tokenizer_from_ranks(ranks)
    encoded = byte_bpe.encode_texts(_docs(spark), vocabulary, with_starts=True)
    rows = byte_bpe.decode_tokens(encoded, vocabulary).orderBy("doc_id").collect()
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS):
        text = text or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert row.n_tokens == len(row.token_ids)
        assert bytes(row.decoded) == text.encode()
        assert row.token_starts == library.decode_with_offsets(row.token_ids)[1]


def test_encoded_documents_include_where_tokens_start(spark, ranks, tmp_path):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    _docs(spark).write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_jobs.encoded_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text in zip(rows, TEXTS, strict=True):
        starts = library.decode_with_offsets(library.encode_ordinary(text or ""))[1]
        assert row.starts_sha256 == hashlib.sha256(",".join(map(str, starts)).encode()).hexdigest()


def test_pieces_agree_for_every_character(ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids_of = byte_bpe.piece_ids(byte_bpe.tokenizer_from_ranks(ranks))
    split = splitter(BYTE_LEVEL, character_classes())
    codes = [*range(0x3000), *range(0x3000, 0xD800, 37), *range(0xE000, 0x110000, 211)]
    for code in codes:
        text = f"a{chr(code)} 1{chr(code)}!{chr(code)}"
        ids = np.frombuffer(b"".join(map(ids_of.__getitem__, split(text))), "<u4").tolist()
        assert ids == library.encode_ordinary(text), hex(code)


def test_encoding_an_empty_table(spark, ranks):
    encoded = byte_bpe.encode_texts(_docs(spark).limit(0), byte_bpe.tokenizer_from_ranks(ranks))
    assert encoded.collect() == []


@pytest.mark.parametrize(
    "ids",
    [
        [7],
        [5] * 100,
        [0, 2**32 - 1],
        list(range(1000)),
        [3, 1, 2] * 30 + [2**31],
        np.random.default_rng(1).integers(0, 50257, 8192).tolist(),
        np.random.default_rng(2).geometric(0.01, 5000).tolist(),
    ],
)
def test_blocks_round_trip(ids):
    ids = np.array(ids, dtype=np.uint32)
    packed = token_blocks.pack_block(ids)
    assert (token_blocks.unpack_block(b"before" + packed, 6) == ids).all()


def test_outliers_do_not_widen_a_block():
    ids = np.array([*range(16)] * 256, dtype=np.uint32)
    plain = len(token_blocks.pack_block(ids))
    ids[::512] = 4_000_000_000
    assert len(token_blocks.pack_block(ids)) == plain + 6 * 8


def test_stored_tokens_come_back_in_order_of_id(spark, tmp_path):
    vocabulary = Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    docs = _docs(spark).repartition(3)
    path = str(tmp_path / uuid.uuid4().hex)
    token_blocks.write_token_blocks(docs, vocabulary, path, end_id=0)
    rows = token_blocks.read_token_blocks(spark, path).orderBy("doc_id").collect()
    library, start = Tokenizer.from_str(vocabulary), 0
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_counts_equal_the_library(spark):
    vocabulary = Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    library = Tokenizer.from_str(vocabulary)
    texts = [*TEXTS, "ΣΊΣΥΦΟΣ İstanbul é ﬁ", "hello " * 2100]
    rows = token_counts.count_tokens(_docs(spark, texts), vocabulary).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), count, count > 2048)


def test_merges_take_the_lowest_rank_first():
    ranks = {("a", "b"): 1, ("b", "c"): 0, ("a", "bc"): 2}
    assert token_counts.merges_made(list("abc"), ranks) == 2
    assert token_counts.merges_made(list("abab"), ranks) == 2
    assert token_counts.merges_made(["a"], ranks) == 0


def test_many_different_pieces_are_remembered():
    ids_of = byte_bpe.piece_ids(Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8"))
    for number in range(250_000):
        ids_of[f" {number}"]
    assert " 0" in ids_of
