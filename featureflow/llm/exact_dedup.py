"""Exact de-duplication of whole texts, safe for a text that a third of all rows share.

Rows are combined three times, comparing the full text each time and not only its digest:
within each task before anything is shuffled, then in groups of (digest, salt), which
spread the copies of one text over many tasks, and last among the winners of the salts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.common import read_table

SALTS = 16


def _normal(text: str):
    return F.coalesce(F.col(text), F.lit(""))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs``: the id that stays for its text, and how many rows share it.

    The largest id of equal texts stays; a NULL text equals an empty one.  Rows that repeat
    both id and text are the same document: each counts, and all are marked alike.  A NULL
    id stays only if no row with that text has one.  Other columns take no part.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), _normal(text_col).alias("text"))
    keys = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    winners = (
        keys.groupBy("digest", "text", F.pmod(F.hash("doc_id"), F.lit(salts)).alias("salt"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
        .groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .select("digest", F.octet_length("text").alias("n_bytes"), "keep_id", "group_size")
    )
    members = keys.select("doc_id", "digest", F.octet_length("text").alias("n_bytes"))
    return members.join(winners, ["digest", "n_bytes"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS
) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest id, all columns kept.

    The whole row travels with its text, so no join back is needed.  Of rows that repeat
    both id and text one stays.
    """
    columns = docs.columns
    others = F.struct(*[F.col(c) for c in columns if c != text_col], F.col(text_col).isNull().alias("__null_text"))
    rows = docs.select(F.col(id_col).alias("__id"), _normal(text_col).alias("__text"), others.alias("__row"))
    keys = rows.withColumn("__digest", F.unhex(F.sha2("__text", 256)))
    # max_by skips rows whose order value is NULL, so a NULL id is ordered through a struct.
    first = F.max_by("__row", F.struct("__id")).alias("__row")
    kept = (
        keys.groupBy("__digest", "__text", F.pmod(F.hash("__id"), F.lit(salts)).alias("__salt"))
        .agg(first, F.max("__id").alias("__id"))
        .groupBy("__digest", "__text")
        .agg(first)
    )
    text = F.when(~F.col("__row.__null_text"), F.col("__text")).alias(text_col)
    return kept.select(*[text if c == text_col else F.col("__row").getField(c).alias(c) for c in columns])


def documents_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the id that stays for its text, the size of its group and its digest."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))


DOCUMENTS_EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""
