"""From raw documents to training tokens, in stages that each work on what the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm import exact_dedup, language, mixing, sentencepieces, simhash
from featureflow.llm.common import read_table, stored


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, or too far from every language that the labelled ones hold."""
    model = language.train(docs)
    return docs.where(~language.language_of(F.col("text"), model)["rejected"])


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document for each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in few bits."""
    return simhash.drop_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target share of words."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every document, one row for each time the mix has it."""
    return sentencepieces.encoded_documents(docs, sentencepieces.read_model())


STAGES = [
    ("language identification", known_languages),
    ("exact de-duplication", distinct_texts),
    ("near de-duplication", distinct_contents),
    ("source mixing", weighted_sources),
    ("token encoding", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; each one's rows are stored before the next begins."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return STAGES[-1][1](spark, docs, tables_dir)
