"""Byte-level tokens against tiktoken itself."""

import hashlib
import random

import tiktoken
from pyspark.sql import functions as F

from featureflow.llm import byte_pairs
from tests.llm.rows import documents, odd_texts, words

# The split pattern that the rank file was made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = ["'", "'", "s", "t", "re", "ve", "l", "ll", "d", "m", " ", "  ", "\n", "\t", "a", "1", "٣", "!", "é", "　", "\0", "日", "'S", "\x1c", "🙂", "́"]


def reader():
    model = byte_pairs.BytePairs(byte_pairs.read_ranks())
    return model, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=model.ranks, special_tokens={})


def test_tokens_and_offsets_of_odd_texts(spark):
    ranks = byte_pairs.read_ranks()
    _, own = reader()
    texts = [*odd_texts(), "it's we'll !'s  'tis\n's x'reads", "<|endoftext|>", "x" * 3000, "\0\0a"]
    docs = documents(spark, texts)
    rows = byte_pairs.encode(docs.union(docs), ranks)
    rows = rows.select("*", byte_pairs.decoded(F.col("token_ids"), F.col("offsets"), ranks).alias("text")).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.token_ids == own.encode_ordinary(text)
        assert bytes(r.text) == text.encode() and r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        tokens = [own.decode_single_token_bytes(i) for i in r.token_ids]
        assert r.offsets == [sum(map(len, tokens[:i])) for i in range(len(tokens))]
    assert byte_pairs.encode(docs.where("false"), ranks).count() == 0


def test_slices_of_random_texts():
    model, own = reader()
    r = random.Random(1)
    texts = ["".join(r.choice(SIGNS) for _ in range(r.randint(0, 12))) for _ in range(20_000)]
    for text, ids in zip(texts, model.encode(texts)):
        assert memoryview(ids).cast("i").tolist() == own.encode_ordinary(text), repr(text)


def test_long_texts_are_cut_where_a_slice_starts():
    r = random.Random(2)
    model, own = reader()
    for text in [*("".join(r.choice(SIGNS) for _ in range(300)) for _ in range(50)), words(1, 200), "x" * 90]:
        cut = list(byte_pairs.blocks(text, 20))
        assert "".join(cut) == text
        ids = b"".join(model.encode([block])[0] for block in cut)
        assert memoryview(ids).cast("i").tolist() == own.encode_ordinary(text)
