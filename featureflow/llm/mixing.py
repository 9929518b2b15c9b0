"""Mixing sources to target weights by choosing documents whose lengths fill each budget.

A source's budget is first covered by whole passes over it.  For what is left, documents are
counted by exact length; a proportional share of every length is taken, and a bounded
knapsack over the remaining lengths fills the last words.  Which documents of a length are
taken follows a seeded hash of their ids, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.llm.common import read_table, stored, word_count

KNAPSACK_WORDS = 1 << 16
BUCKETS = 4096
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_PASSES = 2.0


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_passes: float) -> list[float]:
    """Each source's share of ``total`` by weight; above max_passes times its size the excess is shared again."""
    targets = [max_passes * s for s in sizes]
    free, left = set(range(len(sizes))), total
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > targets[i]}
        if not full:
            for i in free:
                targets[i] = weights[i] * unit
            break
        free -= full
        left -= sum(targets[i] for i in full)
    return targets


def choose_counts(lengths: Sequence[int], counts: Sequence[int], budget: int, knapsack: int = KNAPSACK_WORDS) -> list[int]:
    """How many documents of each length to take so that their words add up to ``budget``.

    If no choice gives exactly that, the total is the closest one below that the last
    ``knapsack`` words allow.
    """
    total = sum(n * c for n, c in zip(lengths, counts))
    if budget >= total:
        return list(counts)
    taken = [c * budget // total for c in counts]
    left = budget - sum(n * t for n, t in zip(lengths, taken))
    by_length = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for i in by_length:
        if left > knapsack and lengths[i]:
            more = min(counts[i] - taken[i], (left - knapsack // 2) // lengths[i])
            taken[i] += max(0, more)
            left -= max(0, more) * lengths[i]

    # Bit b of `reached` says that b words can be had; each step adds up to `lot` more documents of a length.
    reached, steps, within = 1, [], (1 << (left + 1)) - 1
    for i in by_length:
        spare, lot = (min(counts[i] - taken[i], left // lengths[i]) if lengths[i] else 0), 1
        while spare > 0 and not reached >> left & 1:
            lot = min(lot, spare)
            steps.append((i, lot, reached))
            reached |= reached << lengths[i] * lot & within
            spare, lot = spare - lot, lot * 2
    at = reached.bit_length() - 1
    for i, lot, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += lot
            at -= lengths[i] * lot
    return taken


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_passes: float = MAX_PASSES,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes: doc_id, size, source_size, target, taken, copies.

    Sources in code-point order, NULL last, have the ``weights`` in turn and together get
    ``share`` times all words, each at most ``max_passes`` times its own.  Sizes are words; a
    document without words is never taken.  The list of sources comes to the driver, as the
    weights are configured for each; the documents don't.
    """
    spark = docs.sparkSession
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.col(id_col), F.lit(seed)).alias("draw"),
        ),
        "document-sizes",
    )
    totals = [(r["source"], r["n"]) for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()]
    totals.sort(key=lambda x: (x[0] is None, x[0] or ""))
    sizes = [n for _, n in totals]
    targets = source_targets(
        sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), max_passes
    )
    sources = spark.createDataFrame(
        [(i, s, n, float(t)) for i, ((s, n), t) in enumerate(zip(totals, targets))],
        "source_no int, source string, source_size long, target double",
    )
    rows = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "size", "source_no", "source_size", "target", "draw",
        F.pmod("draw", F.lit(BUCKETS)).cast("int").alias("bucket"),
    )

    def quotas(pdf: pd.DataFrame) -> pd.DataFrame:
        total, target = int(pdf["source_size"].iloc[0]), float(pdf["target"].iloc[0])
        passes = int(target // total) if total else 0
        picked = choose_counts(pdf["size"].tolist(), pdf["n"].tolist(), round(target - passes * total))
        return pd.DataFrame(
            {"source_no": pdf["source_no"], "size": pdf["size"], "passes": passes, "quota": picked}
        )

    by_length = rows.groupBy("source_no", "size", "source_size", "target").agg(F.count("*").alias("n"))
    quota = stored(
        by_length.groupBy("source_no").applyInPandas(quotas, "source_no int, size long, passes int, quota long"),
        "length-quotas",
    )
    # Buckets of the seeded order are taken whole until the quota runs out inside one of them.
    order = Window.partitionBy("source_no", "size").orderBy("bucket")
    buckets = rows.groupBy("source_no", "size", "bucket").agg(F.count("*").alias("n"))
    buckets = buckets.withColumn("before", F.sum("n").over(order) - F.col("n")).join(quota, ["source_no", "size"])
    buckets = buckets.select(
        "source_no", "size", "bucket", "n", "passes",
        F.greatest(F.lit(0), F.least("n", F.col("quota") - F.col("before"))).alias("quota"),
    )
    rows = rows.join(buckets, ["source_no", "size", "bucket"])
    split = (F.col("quota") > 0) & (F.col("quota") < F.col("n"))
    rank = F.row_number().over(Window.partitionBy("source_no", "size", "bucket").orderBy("draw", "doc_id"))
    whole = rows.where(~split).withColumn("extra", (F.col("quota") > 0).cast("int"))
    part = rows.where(split).withColumn("extra", (rank <= F.col("quota")).cast("int"))
    copies = F.when(F.col("size") > 0, F.col("passes") + F.col("extra")).otherwise(0)
    return whole.union(part).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of the mix: each document as often as the mix takes it, with the columns of ``docs``."""
    taken = mix(docs, id_col=id_col, **options).where("copies > 0")
    taken = taken.groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies"))
    joined = docs.join(taken, docs[id_col].eqNullSafe(taken["__id"]))
    repeated = joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    return repeated.select(*docs.columns)


def documents_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from each document."""
    return mix(read_table(spark, tables_dir, "documents")).drop("copies")
