"""Repeated lines across documents, counting lines that differ by one edit as repeats.

Lines within one edit become equal once the right character is deleted.  Emitting every such
variant of every line would cost a row for each character, so the place of the edit is
narrowed first.  A line is cut into blocks; two lines within one edit agree on all but one of
them.  Lines that do share such a remainder are cut again within the block that may differ,
until it is short, and only then emit their variants, of that block alone.  Each step loses no
pair, and its work grows with the length of the lines, not with its square.

Until lines are known to share a remainder only hashes travel, not texts.  Members of a variant
group are never paired: the group names its earliest line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.common import read_table, stored

BLOCKS = 4
# Lengths are rounded down to a multiple of this, so that a line and one a character longer are mostly cut alike.
ROUNDED = 8
SHORT = 16
LEAST_CHARS = 20
# Bits of the map that tells which lines' texts are asked for: 2 MB, however many lines there are.
MAP_BITS = 1 << 24


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    lines = F.posexplode(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)).alias("line_no", "line")
    rows = docs.select(F.col(id_col).alias("doc_id"), lines)
    return rows.withColumn("digest", F.unhex(F.md5("line"))).withColumn("n", F.char_length("line"))


def _remainders(text: str, seed: str, with_block: bool) -> Column:
    """What is left of a text without each of its blocks, as a hash, and the block itself if asked for."""
    # The shorter one of a pair may have the next smaller rounded length; then the longer one stands for both.
    n = f"char_length({text})"
    sizes = f"filter(array({n} - {n} % {ROUNDED}, if({n} % {ROUNDED} = 0, {n} - {ROUNDED}, -1)), size -> size >= 0)"
    head, tail = f"cast(size * block div {BLOCKS} as int)", f"cast(size - size * (block + 1) div {BLOCKS} as int)"
    key = f"xxhash64({seed}, size, block, left({text}, {head}), right({text}, {tail}))"
    if with_block:
        key = f"struct({key} as key, substring({text}, {head} + 1, {n} - {head} - {tail}) as middle)"
    return F.expr(f"flatten(transform({sizes}, size -> transform(sequence(0, {BLOCKS - 1}), block -> {key})))")


def _shared(keyed: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` another row has too."""
    return keyed.join(keyed.groupBy(key).agg(F.count("*").alias("members")).where("members > 1"), key, "left_semi")


def _probably_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """All ``rows`` whose digest is in ``wanted``, and few others.

    Every task gets a bit map of the wanted digests, so the texts of other lines aren't shuffled.
    """
    slot = f"pmod(xxhash64(digest), {MAP_BITS}L)"
    word, bit = F.expr(f"{slot} div 64").alias("_word"), F.expr(f"shiftleft(1L, cast({slot} % 64 as int))").alias("_bit")
    bits = wanted.select(word, bit).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    found = rows.select("*", word, bit).join(F.broadcast(bits), "_word")
    return found.where(F.col("_bits").bitwiseAND(F.col("_bit")) != 0).select(rows.columns)


def _short_differences(candidates: DataFrame) -> DataFrame:
    """(digest, first, key, middle): lines with equal keys agree on everything but their short middles."""
    rows = candidates.select("digest", "first", F.lit(0).cast("long").alias("key"), F.col("line").alias("middle"))
    found = rows.where(F.char_length("middle") <= SHORT + 1)
    while True:
        # A middle one longer than the limit takes both ways, as its partner may be within it.
        parts = rows.where(F.char_length("middle") > SHORT).select("digest", "first", F.explode(_remainders("middle", "key", True)).alias("part"))
        rows = stored(_shared(parts.select("digest", "first", "part.*"), "key").select(rows.columns), "near-line-parts")
        found = found.union(rows.where(F.char_length("middle") <= SHORT + 1))
        if rows.where(F.char_length("middle") > SHORT).isEmpty():
            return found


def _earlier_near_lines(candidates: DataFrame) -> DataFrame:
    """(digest, near): an earlier line within one edit, for each of ``candidates`` (digest, line, first) that has one."""
    places = F.expr("if(middle = '', array(), sequence(1, char_length(middle)))")

    def without(i: Column) -> Column:
        return F.concat(F.substring("middle", F.lit(1), i - 1), F.substring("middle", i + 1, F.char_length("middle")))

    # Position 0 marks lines that are compared after an insertion, not a replacement.
    replaced = F.transform(places, lambda i: F.struct(F.lit(False).alias("longer"), i.alias("position"), without(i).alias("left_over")))
    longer = F.transform(places, lambda i: F.struct(F.lit(True).alias("longer"), F.lit(0).alias("position"), without(i).alias("left_over")))
    itself = F.array(F.struct(F.lit(False).alias("longer"), F.lit(0).alias("position"), F.col("middle").alias("left_over")))
    rows = _short_differences(candidates).select("*", F.explode(F.concat(replaced, longer, itself)).alias("v"))
    variant = _shared(
        rows.select("digest", "first", "middle", "v.longer", "v.position", F.xxhash64("key", "v.position", "v.left_over").alias("variant")), "variant"
    )
    member = F.struct("first", "digest", "middle")
    groups = variant.groupBy("variant").agg(
        F.min(F.when(~F.col("longer"), member)).alias("shorter"), F.min(F.when(F.col("longer"), member)).alias("longest")
    )
    # After an insertion the two lengths are near each other; after a replacement all members are.
    other = F.when((F.col("position") == 0) & ~F.col("longer"), F.col("longest")).otherwise(F.col("shorter"))
    found = variant.join(groups, "variant").withColumn("other", other).where("other.first < first")
    checked = found.where(F.levenshtein("middle", "other.middle", 1) == 1)
    return checked.groupBy("digest").agg(F.min("other.first").alias("near"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """Every line with the decision on it: doc_id, line_no, kept, first_doc_id, first_line_no, edits.

    Lines are ordered by document id (a NULL id first), then position.  A line is dropped if an earlier one is
    equal or, from ``least_chars`` characters on, differs by one inserted, deleted or replaced
    character; first_* names the earliest equal line, or else the earliest such near one, and
    edits is 0 or 1.  Lines without any visible character part paragraphs and are kept.  A NULL
    text is one empty line.
    """
    lines = _lines(docs, id_col, text_col)
    long_enough = F.col("n") >= least_chars
    distinct = stored(
        lines.withColumn("keys", F.when(long_enough, _remainders("line", "0L", False)))
        .groupBy("digest", "keys")
        .agg(F.min(F.struct("doc_id", "line_no")).alias("first")),
        "distinct-lines",
    )
    keys = distinct.where("keys is not null").select("digest", "first", F.explode("keys").alias("key"))
    wanted = stored(_shared(keys, "key").select("digest", "first").distinct(), "near-line-candidates")
    texts = _probably_in(lines.where(long_enough).select("doc_id", "line_no", "line", "digest"), wanted)
    candidates = (
        texts.join(wanted.select("digest", "first", F.col("first.line_no").alias("line_no")), ["digest", "line_no"])
        .where(F.col("doc_id").eqNullSafe(F.col("first.doc_id")))
        .select("digest", "first", "line")
        .dropDuplicates(["digest"])
    )
    checked = _earlier_near_lines(stored(candidates, "near-lines"))
    decisions = distinct.select("digest", "first").join(checked, "digest", "left")
    here = F.struct("doc_id", "line_no")
    repeat = ~here.eqNullSafe(F.col("first"))
    shown = F.col("line").rlike(r"\S")
    kept = ~F.col("shown") | (~repeat & F.col("near").isNull())
    origin = F.when(repeat | F.col("near").isNull(), F.col("first")).otherwise(F.col("near"))
    return lines.select("doc_id", "line_no", "digest", shown.alias("shown")).join(decisions, "digest").select(
        "doc_id", "line_no", kept.alias("kept"),
        origin["doc_id"].alias("first_doc_id"), origin["line_no"].alias("first_line_no"),
        F.when(repeat | F.col("near").isNull(), 0).otherwise(1).alias("edits"),
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` with the dropped lines taken out of their texts; ids are taken to be unique."""
    dropped = repeated_lines(docs, id_col, text_col, least_chars).where("not kept")
    dropped = dropped.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("line_no").alias("__dropped"))
    joined = docs.join(dropped, docs[id_col].eqNullSafe(dropped["__id"]), "left")
    lines = F.split(F.col(text_col), "\n", -1)
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("__dropped", i)), "\n")
    text = F.when(F.col("__dropped").isNull(), F.col(text_col)).otherwise(left)
    return joined.withColumn(text_col, text).select(*docs.columns)


def documents_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every document with whether it repeats an earlier one."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))
