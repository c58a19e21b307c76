import random

import numpy as np
import tiktoken

from ipmlens.llm.bpe import SPLIT_PATTERN, ByteBPE, decode_documents, encode_documents, vocabulary


def texts():
    rng = random.Random(2)
    return ["", " ", "\n\n a  b", "it's 2024!", "a" * 3000, "aaab" * 500, "日本語😀é" * 50, "<|endoftext|>",
            *("".join(rng.choice("abcdeth ") for _ in range(200)) for _ in range(50))]


def test_same_ids_as_tiktoken_and_back():
    bpe = vocabulary()
    other = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    for text in texts():
        ids = bpe.encode(text)
        assert ids.tolist() == other.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_lower_ranks_made_by_a_merge_go_first():
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"ab", b"cd", b"bc"]
    bpe = ByteBPE(tokens)
    other = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    for text in ("abcd", "ababcdcdbc", "abcabcd" * 9):
        assert bpe.encode(text).tolist() == other.encode_ordinary(text)


def test_documents_round_trip(spark):
    bpe = vocabulary()
    rows = [*enumerate(texts()), (None, "x"), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as ids")
    got = decode_documents(encode_documents(docs, bpe), bpe).collect()
    assert sorted(r.decoded.decode() for r in got) == sorted(t or "" for _, t in rows)
    assert all(np.frombuffer(r.ids, "<u4").tolist() == bpe.encode(r.decoded.decode()).tolist() for r in got)
    assert encode_documents(docs.limit(0), bpe).collect() == []
