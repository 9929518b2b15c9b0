"""Removing long passages that occur more than once, anywhere in the corpus.

This is prefix doubling, as for a suffix array: positions are ranked by the text that follows
them, those with a rank of their own drop out, and the rest are ranked again by pairs of
ranks at a larger offset, until the compared length reaches the threshold.  A hash of the text
stands for its rank, so that equal text has equal ranks in every task.

Ranking every byte would cost a row for each.  The first round therefore only ranks positions
that the text itself picks: in every stretch of threshold length, the position with the
smallest hash.  Equal stretches pick the same one, so none is lost.  The stretches that a
position was picked for are decided together if the text around it occurs twice; only near
the edges of a repeated passage are they ranked one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from featureflow.llm.common import read_table, stored

LEAST_BYTES = 400
PICK_BYTES = 96
HOT_GROUP = 20_000
_BLOCK = 1 << 19
_TOGETHER = 4096
_PLACE = np.uint64((1 << 20) - 1)
_KEY = ["id", "mark"]
_SPANS = "id long, mark long, start long, stop long"


def _ranks(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, by doubling the length."""
    ranks, covered = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while covered < length:
        step = min(covered, length - covered)
        n = len(ranks) - step
        pair = ranks[:n] * np.uint64(0xD6E8FEB86659FD93) + ranks[step:]
        pair ^= pair >> np.uint64(32)
        pair *= np.uint64(0xC2B2AE3D27D4EB4F)
        ranks, covered = pair, covered + step
    return ranks


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[: len(values) - step], values[step:])
        covered += step
    return values


def picked_positions(data: bytes, least: int, pick: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(rank, surroundings, first, last) arrays: the picked positions, and the stretches each was picked for."""
    for base in range(0, len(data) - least + 1, _BLOCK):
        part = data[base : base + _BLOCK + least - 1]
        ranks = _ranks(np.frombuffer(part, np.uint8), pick)
        # The leftmost of equal hashes is picked: the low bits hold the place.
        best = _smallest(ranks & ~_PLACE | np.arange(len(ranks), dtype=np.uint64), least - pick + 1)
        place = (best & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        at = place[first]
        around = [
            xxhash.xxh64_intdigest(part[a : b + least], p - a)
            for a, b, p in zip(first.tolist(), last.tolist(), at.tolist())
        ]
        yield ranks[at].view(np.int64), np.array(around, np.uint64).view(np.int64), first + base, last + base


@F.arrow_udf(BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(1).compress
    return pa.array([pack(t.as_py()) for t in texts], pa.binary())


def _unpacked(value: pa.Scalar) -> bytes:
    return zstandard.ZstdDecompressor().decompress(value.as_py()) if value.is_valid else b""


def _runs(repeated: np.ndarray) -> zip:
    """First and last index of each run of True."""
    edge = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
    return zip(np.flatnonzero(edge == 1).tolist(), (np.flatnonzero(edge == -1) - 1).tolist())


def _stretch_ranks(texts: list[bytes], least: int) -> list[np.ndarray]:
    """For each text the ranks of its stretches, as pairs of ranks of their halves."""
    data, half = np.frombuffer(b"".join(texts), np.uint8), least - least // 2
    ranks = _ranks(data, half)
    pairs = ranks[: len(data) - least + 1] * np.uint64(0xA24BAED4963EE407) ^ ranks[least - half :]
    ends = np.cumsum([len(t) for t in texts])
    return [pairs[end - len(t) : end - least + 1] for end, t in zip(ends, texts)]


def repeated_spans(docs: DataFrame, least: int = LEAST_BYTES, pick: int = PICK_BYTES, hot_group: int = HOT_GROUP) -> DataFrame:
    """(id, mark, start, stop): bytes of ``docs`` (id, mark, text as bytes) covered by repeated stretches.

    Spans of a document may touch or overlap.
    """
    def pick_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                for columns in picked_positions(text.as_py(), least, pick):
                    own = [pa.repeat(batch[c][i], len(columns[0])) for c in _KEY]
                    yield pa.RecordBatch.from_arrays([*own, *map(pa.array, columns)], [*_KEY, "rank", "around", "first", "last"])

    schema = "id long, mark long, rank long, around long, first long, last long"
    picked = stored(docs.where(F.octet_length("text") >= least).mapInArrow(pick_all, schema), "picked-positions")
    # Stored sums can be joined to a hot rank's rows in parts.
    shared = stored(picked.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank"), "shared-ranks")
    picked = stored(picked.join(shared, "rank"), "shared-positions")

    # Alike all around: every stretch occurs twice.  Otherwise one of each kind is looked at closely.
    kinds = picked.groupBy("rank", "around").agg(F.count("*").alias("copies"), F.min("id").alias("id"))
    kinds = stored(kinds, "surroundings")
    groups = kinds.groupBy("rank").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"))
    groups = stored(groups.where("kinds > 1 and fewest = 1"), "unclear-ranks")
    marked = picked.join(kinds.select("rank", "around", "copies", F.col("id").alias("first_id")), ["rank", "around"])
    whole = marked.where("copies > 1").select(*_KEY, F.col("first").alias("start"), (F.col("last") + least).alias("stop"))
    unclear = marked.where("copies = 1 or id = first_id").join(groups, "rank")
    wanted = unclear.groupBy(*_KEY).agg(
        F.collect_list(F.struct("rank", "first", "last", "kinds", (F.col("copies") == 1).alias("open"))).alias("places")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                text, places = _unpacked(batch["packed"][i]), batch["places"][i].as_py()
                rows = [p | {k: batch[k][i].as_py() for k in _KEY} | {"text": text[p["first"] : p["last"] + least]} for p in places]
                yield pa.RecordBatch.from_pylist(rows, cut_schema)

    cut_schema = pa.schema([
        ("id", pa.int64()), ("mark", pa.int64()), ("rank", pa.int64()), ("first", pa.int64()),
        ("kinds", pa.int64()), ("open", pa.bool_()), ("text", pa.binary()),
    ])
    packed = docs.where(F.octet_length("text") >= least).select(*_KEY, _packed("text").alias("packed"))
    pieces = packed.join(wanted, _KEY).mapInArrow(cut, "id long, mark long, rank long, first long, kinds long, open boolean, text binary")
    pieces = stored(pieces, "passage-edges")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rest = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            ranks = rest["rank"].to_numpy()
            end = int(np.searchsorted(ranks, ranks[-1]))  # the last group may go on in the next batch
            if end >= _TOGETHER:
                yield from decide(rest.slice(0, end))
                rest = rest.slice(end)
        if rest is not None:
            yield from decide(rest)

    def decide(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        ranks = _stretch_ranks(rows["text"].to_pylist(), least)
        _, inverse, counts = np.unique(np.concatenate(ranks), return_inverse=True, return_counts=True)
        repeated, at, found = counts[inverse] > 1, 0, []
        for i, (own, is_open, first) in enumerate(zip(ranks, rows["open"].to_pylist(), rows["first"].to_pylist())):
            if is_open:
                found += [(i, first + a, first + b + least) for a, b in _runs(repeated[at : at + len(own)])]
            at += len(own)
        index, start, stop = (pa.array(x, pa.int64()) for x in (zip(*found) if found else ([], [], [])))
        keys = [rows[k].combine_chunks().take(index) for k in _KEY]
        yield pa.RecordBatch.from_arrays([*keys, start, stop], [*_KEY, "start", "stop"])

    grouped = pieces.where(F.col("kinds") <= hot_group).repartition("rank").sortWithinPartitions("rank")
    edges = grouped.mapInArrow(compare, _SPANS)

    # Stretches of a passage with very many surroundings are counted as rows, which no task has to hold together.
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, own in enumerate(_stretch_ranks(batch["text"].to_pylist(), least)):
                keys = [pa.repeat(batch[k][i], len(own)) for k in _KEY]
                start = pa.array(np.arange(len(own)) + batch["first"][i].as_py())
                yield pa.RecordBatch.from_arrays([*keys, start, pa.array(own.view(np.int64))], [*_KEY, "start", "stretch"])

    stretches = pieces.where(F.col("kinds") > hot_group).mapInArrow(spread, "id long, mark long, start long, stretch long")
    twice = stretches.groupBy("stretch").agg(F.count("*").alias("n")).where("n > 1").select("stretch")
    common = stretches.join(twice, "stretch").select(*_KEY, "start", (F.col("start") + least).alias("stop"))
    return whole.union(edges).union(common)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_BYTES, pick: int = PICK_BYTES,
    hot_group: int = HOT_GROUP,
) -> DataFrame:
    """Each document without the bytes of repeated passages: doc_id, n_bytes, n_removed, n_spans, kept.

    A byte goes if a string of ``least`` bytes that covers it also starts anywhere else, in the
    same document too; strings may overlap, never cross documents, and are judged on the input.
    ``kept`` is what remains, as bytes, since a cut can fall inside a character.  A NULL text is
    empty.  Repeated rows repeat each other's text.  Ids are integers; rows with a NULL id count too.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    # The mark tells rows apart that share an id but not a text.
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id")
    rows = docs.select(F.col(id_col).alias("doc_id"), key, F.xxhash64(text).alias("mark"), text.alias("text"))
    spans = repeated_spans(rows.select(*_KEY, "text"), least, pick, hot_group)
    spans = spans.groupBy(*_KEY).agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut_out(texts: pa.Array, found: pa.Array) -> pa.Array:
        results = []
        for packed, own in zip(texts, found):
            data, kept, at, n = _unpacked(packed), [], 0, 0
            for span in own.as_py() or ():
                if span["start"] > at or not n:
                    kept.append(data[at : span["start"]])
                    n += 1
                at = max(at, span["stop"])
            kept = b"".join([*kept, data[at:]])
            results.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": n, "kept": kept})
        kinds = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
        return pa.array(results, pa.struct(kinds))

    joined = rows.select("doc_id", *_KEY, _packed("text").alias("packed")).join(spans, _KEY, "left")
    return joined.select("doc_id", cut_out("packed", "spans").alias("x")).select("doc_id", "x.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeated passages of 400 bytes take, and the digest of what is left."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
