"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed letter trigrams, weighted by term and document frequency and
scaled to length one.  Each language has a few centroids, found by clustering a bounded
sample of its labelled texts.  A text belongs to the language of the centroid with the
highest cosine, or is rejected if it is too far from all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.common import held_out, read_table

DIMENSIONS = 4096
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"
_BLOCK = 1 << 20
# Everything in ASCII that is no letter counts as a space.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of hashed trigrams over the whole lower-cased text."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass").translate(_LETTERS), np.uint8)
    counts = np.zeros(DIMENSIONS, np.int64)
    for i in range(0, len(data) - 2, _BLOCK):
        b = data[i : i + _BLOCK + 2].astype(np.uint32)
        key = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
        counts += np.bincount((key ^ key >> 15) * np.uint32(0x27D4EB2F) >> 20, minlength=DIMENSIONS)
    return counts


@dataclass
class LanguageModel:
    """Inverse document frequencies, centroids with their languages, and how near a text must be."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosine: float

    def vectors(self, texts: list[str]) -> np.ndarray:
        return unit(np.log1p(np.stack([trigram_counts(t) for t in texts])) * self.idf)

    def nearest(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether it is within reach, for each text."""
        cosine = np.vstack([self.vectors(texts[i : i + 256]) @ self.centroids.T for i in range(0, len(texts), 256)])
        best = cosine.argmax(axis=1)
        score = cosine[np.arange(len(texts)), best]
        return [self.languages[i] for i in best], np.clip(score, 0, 1), score >= self.least_cosine


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, passes: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` centroids of unit vectors by cosine, each with the lowest cosine of its members."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):  # each new centroid starts where the others are farthest
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(passes):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = unit(np.stack([vectors[own == i].sum(axis=0) for i in np.unique(own)]))
    cosine = vectors @ centroids.T
    own = cosine.argmax(axis=1)
    used = np.unique(own)
    return centroids[used], np.array([cosine[own == i, i].min() for i in used])


def train(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel | None:
    """Learn from ``labelled`` (doc_id, text, lang); rows with a NULL text or lang don't count.

    Document frequencies cover every row.  Centroids come from about ``sample`` texts of each
    language, chosen by a hash of their ids.  Without any rows there is no model.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen += trigram_counts(text.as_py()) > 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS)), pa.array(seen)], ["gram", "n"])

    found = rows.select("text").mapInArrow(frequencies, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    seen = np.zeros(DIMENSIONS)
    for r in found.collect():
        seen[r["gram"]] = r["n"]
    idf = np.log((1 + sum(sizes.values())) / (1 + seen)) + 1

    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample / n)])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        model = LanguageModel(idf, np.empty(0), [], 0.0)
        found, least = cluster(model.vectors(pdf["text"].tolist()), centroids)
        return pd.DataFrame({"lang": pdf["lang"].iloc[0], "centroid": list(found), "least": least})

    fitted = rows.where(draw < share[F.col("lang")]).groupBy("lang").applyInPandas(
        fit, "lang string, centroid array<double>, least double"
    ).collect()
    if not fitted:
        return None
    # A text of one word is far from every centroid; half the cosine of the farthest sampled text is still in reach.
    least = min(r["least"] for r in fitted) / 2
    return LanguageModel(idf, np.array([r["centroid"] for r in fitted]), [r["lang"] for r in fitted], least)


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """A struct (lang, score, rejected) for a text column.

    The language is ``und``, with score 0 and rejected, if the text is NULL or has no letters.
    Without a model every text is ``und``, and only those without letters are rejected.
    """
    kind = "lang string, score double, rejected boolean"
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), (~letters).alias("rejected"))
    if model is None:
        return nothing

    @F.arrow_udf(kind)
    def identify(texts: pa.Array) -> pa.Array:
        lang, score, near = model.nearest([t.as_py() or "" for t in texts])
        fields = [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(~near)]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "rejected"])

    return F.when(letters, identify(text)).otherwise(nothing)


def identified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), model).alias("x"))
    return found.select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score", "x.rejected")
