"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits; each is set if more than half of a document's word shingles
have it set in their hash.  Candidates are found by the pigeonring principle.  With at most
d differing bits and d + 1 segments in a ring, some chain of consecutive segments keeps its
running number of differences within the proportional budget l * d / (d + 1) after every l
segments.  So its first segment is equal and the second differs in one bit at most, which
leaves one of its halves equal: that pair of bit groups is the join key.  The longer budgets
then prune candidates before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.common import read_table, stored
from featureflow.llm.components import connected_components

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
PAIRED_BUCKET = 32
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned number; 0 without words.  Fewer words than a shingle make one."""
    parts = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not parts:
        return 0
    width = min(words, len(parts))
    shingles = map(b" ".join, zip(*[parts[i:] for i in range(width)]))
    digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(digests), _BLOCK):
        ones += np.unpackbits(digests[i : i + _BLOCK], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(digests)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp) of every document, fp as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps)], ["id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, fp long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _segments(distance: int) -> list[int]:
    cuts = [BITS * i // (distance + 1) for i in range(distance + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _halves(mask: int) -> list[int]:
    low = (mask & -mask).bit_length() - 1
    middle = low + (mask.bit_length() - low) // 2
    return [mask & ((1 << middle) - 1), mask >> middle << middle]


def _chains(distance: int) -> list[tuple[int, int]]:
    """(first segment, bits that must be equal) of each join key."""
    ring = _segments(distance)
    if distance == 0:
        return [(0, ring[0])]
    return [(i, ring[i] | half) for i in range(len(ring)) for half in _halves(ring[(i + 1) % len(ring)])]


def _within_chain(start: Column, diff: Column, distance: int) -> Column:
    """Whether the differences stay within budget along the ring from segment ``start``."""
    ring = _segments(distance)
    result = F.lit(False)
    for i in range(len(ring)):
        mask, good = 0, F.lit(True)
        for length in range(1, len(ring) + 1):
            mask |= ring[(i + length - 1) % len(ring)]
            good &= F.bit_count(diff.bitwiseAND(F.lit(_signed(mask)))) <= length * distance // len(ring)
        result |= (start == i) & good
    return result


def fingerprint_links(fps: DataFrame, distance: int = MAX_DISTANCE, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """Links (u, v) that connect all fingerprints (distinct, column fp) within ``distance`` bits.

    Keys shared by at most ``paired_bucket`` fingerprints are joined pair by pair.  In larger
    ones pairs would grow with the square of the group.  Their members instead name every
    fingerprint halfway to a neighbour; those that meet there are within the distance, and
    link to one of them.  Both ways find the same connections.
    """
    keys = F.array(*[
        F.struct(F.lit(n).alias("n"), F.lit(i).alias("start"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits"))
        for n, (i, m) in enumerate(_chains(distance))
    ])
    keyed = fps.select("fp", F.explode(keys).alias("k")).select("fp", "k.n", "k.start", "k.bits")
    sizes = keyed.groupBy("n", "bits").agg(F.count("*").alias("size")).where("size > 1")
    keyed = stored(keyed.join(sizes, ["n", "bits"]), "fingerprint-keys")

    few = keyed.where(F.col("size") <= paired_bucket)
    a, b = few.select("n", "bits", "start", F.col("fp").alias("u")), few.select("n", "bits", F.col("fp").alias("v"))
    diff = F.col("u").bitwiseXOR(F.col("v"))
    pairs = a.join(b, ["n", "bits"]).where("u < v").where(_within_chain(F.col("start"), diff, distance))
    pairs = pairs.where(F.bit_count(diff) <= distance).select("u", "v")

    near, far = distance // 2, distance - distance // 2
    flips = [(k, _signed(sum(1 << i for i in on))) for k in range(far + 1) for on in combinations(range(BITS), k)]
    flip = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.lit(m).alias("mask")) for k, m in flips]))
    many = keyed.where(F.col("size") > paired_bucket).select("fp").distinct().select("fp", flip.alias("f"))
    halfway = many.select("fp", "f.k", F.col("fp").bitwiseXOR(F.col("f.mask")).alias("middle"))
    centres = halfway.groupBy("middle").agg(
        F.min(F.when(F.col("k") <= near, F.col("fp"))).alias("v"), F.count("*").alias("size")
    )
    met = halfway.join(centres.where("size > 1 and v is not null"), "middle").where("fp <> v")
    return pairs.union(met.select(F.col("fp").alias("u"), "v")).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
    paired_bucket: int = PAIRED_BUCKET,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document, linked or not.

    component_id is the smallest id reachable over links of at most ``distance`` bits.
    Documents without words have fingerprint zero and link like any other; a NULL text is
    empty.  Equal fingerprints stand as one node, so thousands of copies cost one.
    """
    fps = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    nodes = fps.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(nodes.select("fp"), distance, paired_bucket))
    grouped = nodes.join(roots, nodes["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(first, "root").select("fp", "component_id")
    return fps.join(classes, "fp").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the rows whose component holds a smaller id."""
    groups = near_duplicate_groups(docs, id_col, text_col, words, distance)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col))
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
