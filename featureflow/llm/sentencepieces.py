"""Encoding texts as SentencePiece (BPE) tokens, and decoding them, with giant texts split over tasks.

A sequence of pieces is the encoding of its text exactly if every two neighbours in it are
the encoding of theirs.  So what a chunk of a text adds only depends on the piece that lies
across its first cut, and on the one across its last.  Each chunk yields a matrix between
those two states: 0 where pieces that fit lead from one to the other, minus infinity
elsewhere.  Such matrices combine associatively, with maximum for sum and sum for product;
once the states at all cuts are known, each chunk is encoded on its own.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.common import read_table, stored

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_CHARS = 1 << 16
CACHED_WORDS = 250_000
TOGETHER_CHARS = 1 << 20
_NEVER = float("-inf")
_SPACE = "▁"


class Pieces(dict):
    """The pieces of a model, and as a mapping the encoded ids (int32 bytes) of words after one space.

    No piece has a space after another character, so a text is encoded word by word.  The ids are those of SentencePiece, for
    models that leave texts as they are; only the character U+2581, by which pieces show a
    space, is encoded as bytes, so that decoding gives it back.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.reader = reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(reader.get_piece_size())
        names = [reader.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i))]
        self.pieces = {names[i].replace(_SPACE, " "): i for i in plain}
        if any(re.search("[^ ] ", piece) for piece in self.pieces):
            raise ValueError("pieces that reach into the next word are not supported")
        self.longest = max(map(len, self.pieces), default=1)
        # Pieces never reach over a character that none of them has.
        letters = set("".join(self.pieces))
        self.barrier = next(c for c in map(chr, range(10, 0xD800)) if c not in letters and c != _SPACE)
        self.skipped = len(reader.encode(self.barrier))
        self.texts = [b""] * len(names)
        for piece, i in self.pieces.items():
            self.texts[i] = piece.encode()
        self.byte_ids = [reader.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        for b, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([b])
        self.mark = _packed([self.byte_ids[b] for b in _SPACE.encode()])
        self.states = [(a, b) for a in range(1, self.longest + 1) for b in range(self.longest + 1 - a)]
        self.fits = lru_cache(maxsize=1 << 18)(self._fits)

    def __missing__(self, word: str) -> bytes:
        return self.encode_unit(" " + word)

    def encode_unit(self, unit: str) -> bytes:
        """The ids of a text that spaces only start, if at all."""
        if _SPACE in unit:
            return self.mark.join(self.encode_unit(part) if part else b"" for part in unit.split(_SPACE))
        if unit == " ":
            return _packed([self.pieces[unit]])
        if unit[0] == " ":
            return _packed(self.reader.encode(unit[1:]))
        return _packed(self.reader.encode(self.barrier + unit)[self.skipped :])

    def learn(self, words: set[str]) -> None:
        """Keep the ids of ``words``, encoding the new ones in one call."""
        if len(self) + len(words) > CACHED_WORDS:
            self.clear()
        new = [w for w in words - self.keys() if w and len(w) <= 64 and _SPACE not in w]
        self.update(zip(new, map(_packed, self.reader.encode(new, num_threads=1))))

    def encode_span(self, text: str) -> bytes:
        """The ids of a text as it stands, without the space that starts a document."""
        return b"".join(map(self.encode_unit, re.findall(" *[^ ]+| +", text)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each document's ids as int32 bytes; none for a NULL or empty text."""
        found, at = [], 0
        while at < len(texts):
            group, size = [], 0
            while at < len(texts) and size < TOGETHER_CHARS:
                group.append(texts[at] or "")
                size, at = size + len(group[-1]), at + 1
            split = [text.split(" ") for text in group]
            self.learn(set().union(*split))
            for text, words in zip(group, split):
                # Spaces side by side may form a piece; an empty word shows them.
                found.append(b"".join(map(self.__getitem__, words)) if all(words) else text and self.encode_span(" " + text) or b"")
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")

    def _fits(self, first: str, second: str) -> bool:
        """Whether two pieces (or characters without one) can be neighbours; an empty first one starts the text."""
        if second not in self.pieces:
            return True
        if first not in self.pieces:
            first = ""
        own = [self.pieces[x] for x in (first, second) if x]
        return self.encode_unit(first + second) == _packed(own)

    def transfer(self, text: str, start: int, end: int, last: bool) -> np.ndarray:
        """The matrix of the chunk text[start:end]; rows are states at ``start``, columns those at ``end``.

        State (a, b) is a piece from a characters before a cut to b after it.  A text's start
        and end count as the first state.  ``text`` reaches over both cuts by a piece's length.
        """
        n, ends = len(text), {}

        def is_piece(i: int, j: int) -> bool:
            return text[i:j] in self.pieces or j == i + 1

        def break_at(i: int) -> bool:
            return text[i] == " " != text[i - 1]

        if start == 0:
            ends[0] = {0: 1}
        else:
            for row, (a, b) in enumerate(self.states):
                if a <= start and start + b <= n and is_piece(start - a, start + b):
                    ends.setdefault(start + b, {})[start - a] = 1 << row
        # Words are encoded alone: past the first break only the way from the last one matters.
        breaks = (i for i in range(max(start, 1) + self.longest, end) if break_at(i))
        first = next(breaks, None)
        final = next((i for i in range(end - 1, first or end, -1) if break_at(i)), None) if first else None
        found = np.full((len(self.states), len(self.states)), _NEVER, np.float16)
        column = {s: i for i, s in enumerate(self.states)}
        at = start
        while at <= end:
            if at == first and final:
                ends = {final: {final: sum({1 << r for m in ends.get(at, {}).values() for r in _bits(m)})}}
                at = final
            for begun, rows in ends.pop(at, {}).items():
                if at == end:
                    if last or begun < end:
                        found[_bits(rows), 0 if last else column[end - begun, 0]] = 0
                    continue
                for j in range(at + 1, min(at + self.longest, n) + 1):
                    if is_piece(at, j) and self.fits(text[begun:at], text[at:j]):
                        if j <= end:
                            ends.setdefault(j, {})[at] = ends.get(j, {}).get(at, 0) | rows
                        elif not last:
                            found[_bits(rows), column[end - at, j - end]] = 0
            at += 1
        return found


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _bits(mask: int) -> list[int]:
    return [i for i in range(mask.bit_length()) if mask >> i & 1]


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The scores over two neighbouring stretches, for stacks of matrices."""
    return (first[..., :, :, None] + second[..., None, :, :]).max(axis=-2)


def entry_states(matrices: np.ndarray) -> np.ndarray:
    """The state at each cut, with the text's start and end, on the path through all chunks.

    Pairs are combined until one matrix is left; its ends are both 0, and going back down
    fixes the state between the two parts of every pair.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        m = levels[-1]
        pairs = combine(m[0 : len(m) - 1 : 2], m[1::2])
        levels.append(np.concatenate([pairs, m[len(pairs) * 2 :]]))
    states = np.zeros(2, np.int64)
    for m in reversed(levels[:-1]):
        pairs = len(m) // 2
        left, right = states[:pairs], states[1 : pairs + 1]
        middle = (m[0 : 2 * pairs : 2][range(pairs), left] + m[1 : 2 * pairs : 2][range(pairs), :, right]).argmax(axis=1)
        finer = np.zeros(len(m) + 1, np.int64)
        finer[0 : 2 * pairs : 2], finer[1 : 2 * pairs : 2] = left, middle
        finer[2 * pairs :] = states[pairs:]
        states = finer
    return states


def _as_lists(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """(doc_id, token_ids) of every document; a NULL or empty text has no tokens.

    ``model`` is the content of a SentencePiece model file.  Texts longer than
    ``chunk_chars`` are split, and their chunks are encoded by many tasks.  Rows that repeat
    an id are encoded one by one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    giant = F.coalesce(F.char_length("text") > chunk_chars, F.lit(False))

    @F.arrow_udf("array<int>")
    def whole(texts: pa.Array) -> pa.Array:
        return _as_lists(_pieces(model).encode(texts.to_pylist()))

    short = rows.where(~giant).select("doc_id", whole("text").alias("token_ids"))

    longest = _pieces(model).longest
    text = F.concat(F.lit(" "), "text")
    row = F.monotonically_increasing_id().alias("row")  # fixed by the table that is stored next
    chunk = F.explode(F.sequence(F.lit(0), F.expr(f"cast((char_length(text) - 1) div {chunk_chars} as int)"))).alias("chunk")
    start = F.col("chunk") * chunk_chars
    before = F.least(start, F.lit(longest))
    chunks = rows.where(giant).select("doc_id", row, text.alias("text")).select("*", chunk).select(
        "doc_id", "row", "chunk", before.alias("start"),
        (before + F.least(F.lit(chunk_chars), F.char_length("text") - start)).alias("end"),
        (start + chunk_chars >= F.char_length("text")).alias("last"),
        F.substring("text", start - before + 1, before + chunk_chars + longest).alias("text"),
    )
    chunks = stored(chunks, "text-chunks")

    @F.arrow_udf("binary")
    def transfers(texts: pa.Array, starts: pa.Array, ends: pa.Array, last: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist(), last.to_pylist())
        return pa.array([_pieces(model).transfer(*r).tobytes() for r in rows], pa.binary())

    def cuts(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, states = pdf.sort_values("chunk"), _pieces(model).states
        way = entry_states(np.stack([np.frombuffer(m, np.float16).reshape(len(states), -1) for m in pdf["scores"]]))
        # A piece across a cut belongs to the chunk that it starts in.
        after = [0, *(states[i][1] for i in way[1:-1]), 0]
        return pd.DataFrame({"row": pdf["row"], "chunk": pdf["chunk"], "entry": after[:-1], "leave": after[1:]})

    scores = chunks.select("row", "chunk", transfers("text", "start", "end", "last").alias("scores"))
    states = scores.groupBy("row").applyInPandas(cuts, "row long, chunk int, entry int, leave int")

    @F.arrow_udf("array<int>")
    def spans(texts: pa.Array) -> pa.Array:
        pieces = _pieces(model)
        return _as_lists([pieces.encode_span(t.as_py()) for t in texts])

    first = F.col("start") + F.col("entry")
    own = F.substring("text", first + 1, F.col("end") + F.col("leave") - first)
    pieces = chunks.join(states, ["row", "chunk"]).select("row", "doc_id", "chunk", spans(own).alias("ids"))
    joined = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    long = pieces.groupBy("row", "doc_id").agg(F.flatten(F.transform(joined, lambda x: x["ids"])).alias("token_ids"))
    return short.union(long.select("doc_id", "token_ids"))


def decoded(token_ids, model: bytes):
    """The text of a column of token ids."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        pieces = _pieces(model)
        ids, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        return pa.array([pieces.decode(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

    return texts(token_ids)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the 32k-piece model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encoded_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, token_ids, their number, and the SHA-256 of the text that they decode to."""
    tokens = encode(docs, model)
    return tokens.select(
        "doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
        F.sha2(decoded(F.col("token_ids"), model), 256).alias("decoded_sha256"),
    )


def documents_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token ids, with the digest of what they decode to."""
    return encoded_documents(read_table(spark, tables_dir, "documents"), read_model())
