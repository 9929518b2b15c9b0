"""Ranked lexical search: every document scored for each of a set of items, the best kept.

Scores are sums of products, so a tile of items times a tile of documents is one matrix
product.  Only the items' own terms take part, which keeps tiles narrow.  All factors are whole
numbers and the sums over a vocabulary tile stay below 2**53, so products in double precision
are exact, and equal scores stay equal.  A task keeps the best documents of its tiles for
each item; these are then merged in two steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.llm.common import read_table, stored

BEST = 50
ITEMS_TOGETHER = 1024
ITEM_CHARS_TOGETHER = 1 << 20
TERMS_TOGETHER = 4096
DOCUMENTS_TOGETHER = 512
GROUPS = 64
_BLOCK = 1 << 20
_NO_ID = -(1 << 63)
# Terms hold letters and digits; of ASCII, everything else parts them, and only A-Z is lower-cased.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# An impact is below a million, so a tile's sums stay below 2**53 if its weights add up to less than this.
_WEIGHTS = (1 << 53) // 1_000_000


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a whole text in order, in blocks of bounded size."""
    data = (text or "").encode().translate(_TERM_BYTES)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + _BLOCK)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def term_counts(docs: DataFrame, place: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, places, counts): each document's number of terms, and how often it has those with a place."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places, counts = [], [], []
            for value in batch.column(1):
                size, found = 0, [np.zeros(0, np.int64)]
                for block in terms(value.as_py()):
                    size += len(block)
                    found.append(np.array([p for p in map(place.get, block) if p is not None], np.int64))
                own, times = np.unique(np.concatenate(found), return_counts=True)
                sizes.append(size)
                places.append(own)
                counts.append(times)
            columns = [pa.array(sizes, pa.int64()), pa.array(places, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n", "places", "counts"])

    return docs.mapInArrow(count, "doc_id long, n long, places array<int>, counts array<long>")


def vocabulary_tiles(weights: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of the vocabulary over which no sum can reach 2**53."""
    cuts, total = [0], 0
    for i, weight in enumerate(weights.tolist()):
        if i - cuts[-1] == TERMS_TOGETHER or total + weight >= _WEIGHTS:
            cuts.append(i)
            total = 0
        total += weight
    return list(zip(cuts, [*cuts[1:], len(weights)]))


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best rows of each item: the highest scores, of equal ones the smallest ids."""
    order = np.lexsort((doc, -score, item))
    first = np.searchsorted(item[order], item[order])
    return order[np.arange(len(order)) - first < k]


def _best_of_tasks(docs: DataFrame, items: list[tuple[int, str | None]], k: int, together: int) -> DataFrame:
    """(item, doc_id, score): each task's best documents for items that share one vocabulary."""
    held = [{term for block in terms(text) for term in block} for _, text in items]
    place = {term: i for i, term in enumerate(sorted(set().union(*held)))}
    counted = stored(term_counts(docs, place), "term-counts")
    documents, total = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(place), np.int64)
    for row in counted.select(F.explode("places").alias("place")).groupBy("place").count().toLocalIterator():
        holding[row["place"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    pairs = np.array(sorted((place[term], row) for row, own in enumerate(held) for term in own), np.int64).reshape(-1, 2)
    numbers = np.array([number for number, _ in items], np.int64)
    tiles = vocabulary_tiles(weights)

    def scores(n: list[int], doc: np.ndarray, term: np.ndarray, tf: np.ndarray) -> np.ndarray:
        length = np.array([50 + 50 * x * documents // total for x in n], np.int64)
        impact = 1_000_000_000 * tf // (1000 * tf + 20 * length[doc])
        sums = np.zeros((len(items), len(n)), np.int64)
        for start, stop in tiles:
            own = pairs[slice(*np.searchsorted(pairs[:, 0], [start, stop]))]
            item_tile = np.zeros((len(items), stop - start))
            item_tile[own[:, 1], own[:, 0] - start] = weights[own[:, 0]]
            inside = (term >= start) & (term < stop)
            document_tile = np.zeros((stop - start, len(n)))
            document_tile[term[inside] - start, doc[inside]] = impact[inside]
            sums += (item_tile @ document_tile).astype(np.int64)
        return sums

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            for at in range(0, batch.num_rows, together):
                ids, n, places, counts = (column.slice(at, together) for column in batch.columns)
                doc = np.repeat(np.arange(len(ids)), places.value_lengths().to_numpy())
                sums = scores(n.to_pylist(), doc, places.flatten().to_numpy(), counts.flatten().to_numpy())
                # Everything equal to the last of a tile's best stays until ids decide.
                least = np.partition(sums, -k, axis=1)[:, -k] if len(ids) > k else np.ones(len(items))
                item, column = np.nonzero(sums >= np.maximum(least, 1)[:, None])
                found = [numbers[item], ids.to_numpy()[column], sums[item, column]]
                kept = [np.concatenate(both) for both in zip(kept, found)]
                top = _best(*kept, k)
                kept = [values[top] for values in kept]
        yield pa.RecordBatch.from_arrays([pa.array(values) for values in kept], ["item", "doc_id", "score"])

    return counted.where("n > 0").mapInArrow(search_tiles, "item long, doc_id long, score long")


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["item"], row["text"]))
        size += len(row["text"] or "")
        if len(block) == ITEMS_TOGETHER or size > ITEM_CHARS_TOGETHER:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, k: int = BEST, documents_together: int = DOCUMENTS_TOGETHER) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    A term of an item weighs more the fewer documents hold it; what a document adds for it
    grows with its count and falls with the document's length.  Only scores above 0 count, so
    a NULL text or one without terms neither finds nor is found.  Equal scores are ranked by
    id, a NULL id first.  Rows that repeat an id are ranked one by one, for documents and
    items alike.  Other columns take no part.  Items are taken in blocks, each with one pass over the documents.
    """
    numbered = stored(items.select(F.monotonically_increasing_id().alias("item"), F.col("item_id"), F.col("text")), "search-items")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    nothing = numbered.select("item", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    found = reduce(DataFrame.union, (_best_of_tasks(rows, block, k, documents_together) for block in _item_blocks(numbered)), nothing)
    best = [F.desc("score"), F.asc("doc_id")]
    in_group = Window.partitionBy("item", F.pmod(F.hash("doc_id"), F.lit(GROUPS))).orderBy(*best)
    merged = found.withColumn("rank", F.row_number().over(in_group)).where(F.col("rank") <= k)
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*best))).where(F.col("rank") <= k)
    own_id = F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id")
    return ranked.join(numbered.select("item", "item_id"), "item").select("item_id", "rank", own_id, "score")


def documents_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
