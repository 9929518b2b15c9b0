"""Encoding texts as byte-level BPE tokens, and decoding them.

Texts are first split into words, numbers, marks and white space; byte pairs are only merged
within such a slice.  No regular expression looks for the cuts: every character has a class,
and whole arrays of classes are compared with their neighbours.  Only an English contraction
('s, 'll) needs to know more, namely whether its apostrophe starts a slice or lies within one.
For that each character is a function between four states, and a scan combines neighbouring
functions.  Combining is associative, so spans double in each pass and few passes are needed.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.common import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_SLICES = 400_000
LONG_SLICE = 200
TOGETHER_CHARS = 1 << 20

# Classes of characters; the last three depend on what follows, or part texts.
LETTER, DIGIT, SPACE, WHITE, MARK, SHORT, LONG, END = range(8)
_KIND = np.array([0, 1, 2, 2, 3, 3, 3, 4], np.uint8)
_BLANK = 2
_WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# What follows the apostrophe of a contraction.
_ONE_LETTER, _TWO_LETTERS = "stmd", ("re", "ve", "ll")

# The state after a character: an apostrophe would start a slice (0) or not (1), or one (2) or
# two (3) letters of a contraction are still to come.  Each class leads from every state to one.
_STEPS = np.array([[0, 0, 0, 2], [0] * 4, [1] * 4, [0] * 4, [1] * 4, [2, 1, 1, 1], [3, 1, 1, 1], [0] * 4])
_SHIFTS = np.array([0, 2, 4, 6])
_STEP = (_STEPS << _SHIFTS).sum(axis=1).astype(np.uint8)
_RESULTS = np.arange(256)[:, None] >> _SHIFTS & 3
_THEN = (_RESULTS[np.arange(256)[None, :, None], _RESULTS[:, None, :]] << _SHIFTS).sum(axis=2).astype(np.uint8).ravel()
_SETTLED = (_RESULTS == _RESULTS[:, :1]).all(axis=1)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point, with letters and digits as tiktoken's version of Unicode has them."""
    classes = np.full(0x110000, MARK, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([b]): b for b in range(256)}
    for pattern, own in ((r"\p{L}", LETTER), (r"\p{N}", DIGIT)):
        reader = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        members = reader.decode_bytes(reader.encode_ordinary(every)).decode()
        classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = own
    classes[_WHITE_SPACE] = WHITE
    classes[32] = SPACE
    return classes


def states(classes: np.ndarray) -> np.ndarray:
    """The state after each character; the first one must have the same result from every state."""
    steps, span = _STEP[classes], 1
    while not _SETTLED[steps].all():
        steps[span:] = _THEN[steps[:-span].astype(np.uint16) << 8 | steps[span:]]
        span *= 2
    return steps & 3


def slice_starts(texts: list[str]) -> tuple[str, np.ndarray]:
    """The texts, each with a NUL before it and one after the last, and where slices start in that.

    Every NUL that parts texts counts as a start.
    """
    joined = "\0".join(["", *texts, ""])
    code = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    classes = character_classes()[code]
    classes[np.cumsum([0, *(len(t) + 1 for t in texts)])] = END
    marks = np.flatnonzero(code == ord("'"))  # none is at either end
    second, third = code[marks + 1], code[np.minimum(marks + 2, len(code) - 1)]
    classes[marks[np.isin(second, [ord(c) for c in _ONE_LETTER])]] = SHORT
    for pair in _TWO_LETTERS:
        classes[marks[(second == ord(pair[0])) & (third == ord(pair[1]))]] = LONG

    kind = _KIND[classes]
    blank = kind == _BLANK
    starts = np.ones(len(code), bool)
    # White space before anything else gives its last character to a slice of its own.
    last = np.append(~blank[1:] & (classes[1:] != END), False)
    joins = np.where(blank[1:], blank[:-1] & ~last[1:], (kind[1:] == kind[:-1]) | (classes[:-1] == SPACE))
    starts[1:] = ~joins | (classes[1:] == END)
    state = states(classes)
    starts[1:] &= state[:-1] < 2
    starts[2:] |= (state[:-2] == 2)
    return joined, np.flatnonzero(starts)


class BytePairs(dict):
    """The tokens of a rank file, and as a mapping the ids (as int32 bytes) of slices met before."""

    def __init__(self, ranks: bytes):
        super().__init__()
        lines = map(bytes.split, ranks.splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = sorted(self.ranks.items(), key=lambda item: item[1])
        size = tokens[-1][1] + 1
        self.lengths = np.zeros(size, np.int64)
        self.lengths[[rank for _, rank in tokens]] = [len(token) for token, _ in tokens]
        self.places = np.cumsum(self.lengths) - self.lengths
        self.text = np.frombuffer(b"".join(token for token, _ in tokens), np.uint8)

    def __missing__(self, piece: str) -> bytes:
        found = array("i", self.merge(piece.encode())).tobytes()
        if len(piece) <= 64:
            self[piece] = found
        return found

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one slice: the pair with the least rank is merged first, the leftmost of several."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) > LONG_SLICE:
            return self._merge_long(piece)
        none, rank = len(self.lengths), self.ranks.get
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (least := min(pairs)) < none:
            i = pairs.index(least)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], none)
        return [self.ranks[part] for part in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same with a heap of pairs, so that the time doesn't grow with the square of the length."""
        n, rank = len(piece), self.ranks.get
        stop, start = list(range(1, n + 1)), list(range(-1, n))  # of the part that starts, or stops, at a place
        pairs = [(r, i, i + 1, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, i, middle, j = heappop(pairs)
            if stop[i] != middle or stop[middle] != j:
                continue  # one of the two is part of another token by now
            stop[i], stop[middle], start[j] = j, 0, i
            if i and (r := rank(piece[start[i] : j])) is not None:
                heappush(pairs, (r, start[i], i, j))
            if j < n and (r := rank(piece[i : stop[j]])) is not None:
                heappush(pairs, (r, i, j, stop[j]))
        found, i = [], 0
        while i < n:
            found.append(self.ranks[piece[i : stop[i]]])
            i = stop[i]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as int32 bytes."""
        if len(self) > CACHED_SLICES:
            self.clear()
        joined, starts = slice_starts(texts)
        at = starts.tolist()
        ids = [self[joined[a:b]] for a, b in zip(at, at[1:])]
        ends = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)])).tolist()
        return [b"".join(ids[a + 1 : b]) for a, b in zip(ends, ends[1:])]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for, each put at its offset."""
        sizes = self.lengths[ids]
        source = np.repeat(self.places[ids] - offsets, sizes)
        return self.text[source + np.arange(len(source))].tobytes()


def blocks(text: str, size: int = TOGETHER_CHARS) -> Iterator[str]:
    """Pieces of a long text that are split into slices alike: a space after a visible character always starts one."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


@lru_cache(maxsize=2)
def _tokens(ranks: bytes) -> BytePairs:
    return BytePairs(ranks)


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in groups of bounded size."""
    group, size = [], 0
    for value in texts:
        group.append(value.as_py() or "")
        size += len(group[-1])
        if size > TOGETHER_CHARS:
            yield group
            group, size = [], 0
    yield group


def _encoded(model: BytePairs, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all texts in one array, their offsets, and how many each text has."""
    cut = [list(blocks(text)) for text in texts]
    found = model.encode([block for own in cut for block in own]) if max(map(len, cut), default=1) == 1 else [
        b"".join(model.encode([block])[0] for block in own) for own in cut
    ]
    sizes = np.array([len(ids) // 4 for ids in found], np.int64)
    ids = np.frombuffer(b"".join(found), np.int32)
    lengths = model.lengths[ids]
    before = np.concatenate([[0], np.cumsum(lengths)])
    offsets = before[:-1] - np.repeat(before[np.cumsum(sizes) - sizes], sizes)
    return ids, offsets.astype(np.int32), sizes


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, token_ids, offsets, decoded_sha256) of every document.

    ``ranks`` is the content of a tiktoken rank file.  The ids are those that tiktoken gives
    for ordinary text, without special tokens; offsets are those of the tokens' first bytes.
    The digest is that of the bytes that the ids decode to.  A NULL or empty text has no
    tokens.  Each row is encoded by itself, so repeated rows give equal results.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokens(ranks)
        for batch in batches:
            at = 0
            for group in _groups(batch.column(1)):
                ids, offsets, sizes = _encoded(model, group)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                digests = [hashlib.sha256(model.decode(ids[a:b], offsets[a:b])).hexdigest() for a, b in zip(ends, ends[1:])]
                bounds = pa.array(ends.astype(np.int32))
                lists = [pa.ListArray.from_arrays(bounds, pa.array(values)) for values in (ids, offsets)]
                columns = [batch.column(0).slice(at, len(group)), *lists, pa.array(digests, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "offsets", "decoded_sha256"])
                at += len(group)

    return rows.mapInArrow(tokens, f"doc_id {dict(rows.dtypes)['doc_id']}, token_ids array<int>, offsets array<int>, decoded_sha256 string")


def decoded(token_ids: Column, offsets: Column, ranks: bytes) -> Column:
    """The bytes that lists of token ids stand for."""

    @F.arrow_udf("binary")
    def texts(ids: pa.Array, places: pa.Array) -> pa.Array:
        model = _tokens(ranks)
        lists = zip(ids, places)
        return pa.array([model.decode(a.values.to_numpy(), b.values.to_numpy()) for a, b in lists], pa.binary())

    return texts(token_ids, offsets)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default that for many languages in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def documents_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of the ids and of the text that they decode to."""
    return encode(read_table(spark, tables_dir, "documents"), read_ranks()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        "decoded_sha256",
    )
