"""Web archives (WARC 1.1) written and read back by Spark, whatever the payloads contain.

A payload can itself hold the line that starts a record.  So every such line in an archive is
only a candidate, with a successor: the offset at which its record would end.  The first
record starts at offset 0; those reached from there over successors are the real ones.
Chains are followed within each block of a file first, then pointer jumping over the blocks'
exits finds where the chain enters each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.llm.common import read_table, stored
from featureflow.session import new_work_dir

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
REVISIT_BYTES = 100
CAPTURED_AT = "2025-01-01T00:00:00Z"


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, captured_at: str = CAPTURED_AT, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as compressed archives in the new folder ``path``.

    Of equal payloads of at least ``revisit_bytes`` bytes only the one with the smallest
    page_id is stored; the others are revisit records that refer to it.  A NULL html is an
    empty payload; a URL keeps its line only if it is not NULL, its control characters and
    spaces percent-encoded.  A row that is there twice makes two records; one without a
    page_id makes a response without a record id.

    The list of revisits is stored first, so Spark knows its size and moves the payloads only
    if that list is too large to broadcast.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("n", F.octet_length("html")).withColumn("digest", F.sha2("html", 256))
    first = rows.where(F.col("n") >= revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    )
    repeats = rows.select("page_id", "digest").join(first.where("copies > 1"), "digest").where("page_id > first_id")
    repeats = stored(repeats.select("page_id", "digest", "first_id").distinct(), "repeated-payloads")
    rows = rows.join(repeats, ["page_id", "digest"], "left")
    revisit = F.col("first_id").isNotNull()
    url = F.col("url")
    for code in [*range(33), 127]:
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    payload = F.when(revisit, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.coalesce(line("WARC-Record-ID", _urn(F.col("page_id"))), F.lit("")),
        line("WARC-Date", F.lit(captured_at)),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.coalesce(line("WARC-Refers-To", _urn(F.col("first_id"))), F.lit("")),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.octet_length(payload).cast("string")),
        F.lit("\r\n"),
        payload,
    )
    rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def _pieces(spark: SparkSession, path: str, *columns: Column) -> DataFrame:
    """The text between record starts: file, block, offset of the record start within the block, ``columns``."""
    rows = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.octet_length("value").cast("long").alias("n"),
        *columns,
    )

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, at = None, 0
        for batch in batches:
            starts = np.empty(len(batch), np.int64)
            for i, key in enumerate(zip(batch["file"].to_pylist(), batch["block"].to_pylist())):
                now, at = (now, at) if key == now else (key, 0)
                starts[i] = at - len(MAGIC)
                at += batch["n"][i].as_py() + len(MAGIC)
            yield pa.RecordBatch.from_arrays([pa.array(starts), *batch.columns], ["at", *batch.schema.names])

    return rows.mapInArrow(locate, "at long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema))


def _follow(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each record start of a block, where the chain from it leaves the block."""
    pdf = pdf.sort_values("at", ascending=False)
    leaves: dict[int, int] = {}
    for at, after in zip(pdf["at"].tolist(), pdf["next"].tolist()):
        leaves[at] = leaves.get(after, after)
    return pdf.assign(leaves=[leaves[at] for at in pdf["at"].tolist()])


def _walk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Marks the record starts of a block that the chain passes, from where it enters."""
    after = dict(zip(pdf["at"].tolist(), pdf["next"].tolist()))
    at, real = pdf.loc[pdf["entered"], "at"].min(), set()
    while at in after:
        real.add(at)
        at = after[at]
    return pdf.assign(real=[x in real for x in pdf["at"].tolist()])[["file", "at", "real"]]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``: head (header lines) and payload (bytes).

    Splittable files are read in blocks by many tasks.  Text that no chain from a file's
    start reaches belongs to the payload it stands in.
    """
    head = F.substring_index("value", END, 1)
    length = F.regexp_extract(head, r"(?i)(?:^|\r\n)Content-Length: *(\d+)", 1).try_cast("long")
    size = F.octet_length(head) + 2 * len(END) + len(MAGIC) + length
    found = stored(_pieces(spark, path, F.coalesce(size, F.lit(0)).alias("size")), "record-candidates")
    blocks = found.groupBy("file", "block").agg((F.max(F.col("at") + F.col("n")) + 2 * len(MAGIC)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("block")) - F.col("n")
    blocks = stored(blocks.select("file", "block", before.alias("start")), "archive-blocks")
    starts = found.join(blocks, ["file", "block"]).select(
        "file", "block", (F.col("at") + F.col("start")).alias("at"),
        (F.col("at") + F.col("start") + F.greatest("size", F.lit(1))).alias("next"),
    ).where("at >= 0")
    schema = "file string, block long, at long, next long, leaves long"
    chains = stored(starts.groupBy("file", "block").applyInPandas(_follow, schema), "record-chains")

    jumps, entered = chains.select("file", "at", "leaves"), chains.where("at = 0").select("file", "at")
    count, before_count = entered.count(), 0
    while count > before_count:
        onward = entered.join(jumps, ["file", "at"]).select("file", F.col("leaves").alias("at"))
        reached = onward.join(chains, ["file", "at"], "left_semi")
        entered = stored(entered.union(reached).distinct(), "chain-entries")
        count, before_count = entered.count(), count
        if count > before_count:
            twice = jumps.select("file", F.col("at").alias("leaves"), F.col("leaves").alias("further"))
            jumps = stored(
                jumps.join(twice, ["file", "leaves"], "left").select(
                    "file", "at", F.coalesce("further", "leaves").alias("leaves")
                ),
                "chain-jumps",
            )
    marked = chains.join(entered.withColumn("entered", F.lit(True)), ["file", "at"], "left").select(
        "file", "block", "at", "next", F.coalesce("entered", F.lit(False)).alias("entered")
    )
    real = marked.groupBy("file", "block").applyInPandas(_walk, "file string, at long, real boolean")
    owner = F.last(F.when(F.col("real"), F.col("at")), ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    owners = real.select("file", "at", owner.alias("record"))
    # Most records are one piece.  Only the pieces of others are listed, and those of no record,
    # so payloads stay where they are read unless that list is too large to broadcast.
    owners = owners.withColumn("parts", F.count("*").over(Window.partitionBy("file", "record")))
    listed = stored(owners.where("parts > 1 or record is null"), "record-pieces")

    pieces = _pieces(spark, path, F.col("value").cast("binary").alias("value")).join(blocks, ["file", "block"])
    pieces = pieces.select("file", (F.col("at") + F.col("start")).alias("at"), "value").where("at >= 0")
    parts = F.sort_array(F.collect_list(F.struct("at", "value")))
    # A payload that holds a record's first line was cut there; the line is put back.
    joined = F.aggregate(
        F.slice(parts, 2, F.size(parts)), parts[0]["value"],
        lambda text, part: F.concat(text, F.lit(MAGIC.encode()), part["value"]),
    )
    split = pieces.join(listed.where("record is not null"), ["file", "at"])
    split = split.groupBy("file", "record").agg(joined.alias("value")).select("value")
    records = pieces.join(listed, ["file", "at"], "left_anti").select("value").union(split)
    text = F.col("value").cast("string")
    records = records.withColumn("head", F.substring_index(text, END, 1))
    length = F.regexp_extract("head", r"(?i)(?:^|\r\n)Content-Length: *(\d+)", 1).try_cast("int")
    return records.select("head", F.substring("value", F.octet_length("head") + len(END) + 1, length).alias("payload"))


def _header(name: str, pattern: str = r"([^\r]*)") -> Column:
    value = F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}: *{pattern}", 1)
    return F.when(value != "", value)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Each archived page with the size and digest of its full payload.

    A response's digest is taken from the payload as read; a revisit has those of the record
    that it refers to.
    """
    records = read_archives(spark, path).select(
        _header("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("long").alias("page_id"),
        _header("WARC-Type").alias("record_type"),
        _header("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    records = stored(records, "archived-pages")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    stored_pages = records.where("refers_to is null").select(columns)
    full = stored_pages.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = records.where("refers_to is not null").select("page_id", "record_type", "refers_to")
    return stored_pages.union(revisits.join(full, "refers_to").select(columns))


def pages_archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list what is read back from them."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return archived_pages(spark, path)
