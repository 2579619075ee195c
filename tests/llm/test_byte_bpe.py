"""Byte-level BPE against the tiktoken library, and exact round trips."""

import os
import random

import tiktoken

from pricecast.llm.byte_bpe import PerfectHash, ByteBpe, encode_documents, read_ranks
from pricecast.llm.jobs import rank_file

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def test_same_ids_as_the_library(spark):
    ranks = read_ranks(spark, rank_file())
    other = tiktoken.Encoding("other", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe, draw = ByteBpe(ranks), random.Random(4)
    texts = ["".join(draw.choice(" \n\t'aabcdrestllvé1²٣漢!?_🙂") for _ in range(draw.randint(0, 40))) for _ in range(5_000)]
    for text in [*texts, "", "a" * 5_000, " " * 3_000, "<|endoftext|>", "it's you'll"]:
        ids = bpe.encode(text)
        assert ids == other.encode_ordinary(text), text
        assert bpe.decode(ids) == text.encode()


def test_perfect_hash_fills_every_slot():
    keys = [f"key {i}".encode() for i in range(5_000)]
    table = PerfectHash(keys)
    assert [table.key_at[table.slot(k)] for k in keys] == list(range(5_000))
    assert sorted(table.key_at) == list(range(5_000))


def test_ids_come_from_the_slots():
    bpe = ByteBpe({b"a": 7, b"b": 3, b"ab": 9})
    assert bpe.encode_piece(b"ab") == (9,) and bpe.encode_piece(b"abb") == (9, 3)
    assert {rank: token for token, rank in bpe.entry_in} == {7: b"a", 3: b"b", 9: b"ab"}
    assert ByteBpe({}).encode("") == []


def test_documents_keep_their_columns(documents):
    docs = documents(None, "", "two words")
    out = {r.doc_id: r for r in encode_documents(docs, rank_file()).collect()}
    assert out[0].token_ids == [] and out[1].token_ids == [] and len(out[2].token_ids) >= 2
    assert list(out[2].asDict())[:-1] == docs.columns and os.path.exists(rank_file())
