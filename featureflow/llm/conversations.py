"""Repairing the turns of conversations at the least cost.

A sound conversation may start with a system turn and then has user and assistant turns in
alternation, user first.  Turns can be kept, given another role, deleted or inserted.  The
cheapest repair comes from parsing: for each span of turns a cell holds, for every kind of
role sequence that the span can be turned into, the least cost with its edits.  The grammar
has rules of two parts only, and insertions are closed over the single turns, so cells of two
neighbouring spans give that of both, with the same result wherever a span is split.  Spans
are therefore combined bottom-up by length, each from two halves.  That also holds for
conversations too long for one task: these are cut into parts, whose cells are combined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureflow.llm.common import stored

PART_TURNS = 2048
PART_CHARS = 1 << 22
RELABEL, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
_BLANKS = " \t\n\v\f\r"
_ENDS = ".!?"
_LEGAL = {"su", "ua", "au"}

# The kinds of role sequences, by their first and last initials; one system turn is "s", none "".
_KINDS = ["", "s", "uu", "ua", "au", "aa", "su", "sa"]
_SOUND = ["", "ua", "sa"]
_RULES = [("", kind, kind) for kind in _KINDS] + [(kind, "", kind) for kind in _KINDS[1:]] + [
    (left, right, left[0] + right[1])
    for left in _KINDS[1:] for right in ("uu", "ua", "au", "aa") if left[-1] + right[0] in _LEGAL
]
Cell = dict[str, tuple[int, str]]
_INSERTED: Cell = {"uu": (INSERT, "I"), "aa": (INSERT, "I")}


def _least(cells: Iterable[tuple[str, tuple[int, str]]]) -> Cell:
    """The cheapest way for each kind; of equally cheap ones the edits that sort first."""
    found: Cell = {}
    for kind, way in cells:
        if kind not in found or way < found[kind]:
            found[kind] = way
    return found


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    return _least(
        (kind, (left[a][0] + right[b][0], left[a][1] + right[b][1])) for a, b, kind in _RULES if a in left and b in right
    )


@lru_cache(maxsize=256)
def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of a single turn with any insertions around it."""
    ways = [("", (DELETE, "D"))]
    if fault not in ("blank", "duplicate"):
        extra = CUT_SHORT if fault == "truncated" else 0
        ways += [(kind, (RELABEL + extra, "R")) for kind in ("uu", "aa")]
        ways += [({"s": "s", "u": "uu", "a": "aa"}[initial], (extra, "K"))] if initial in ("s", "u", "a") else []
    cell, before = _least(ways), None
    while cell != before:
        before = cell
        cell = _least([*cell.items(), *join(_INSERTED, cell).items(), *join(cell, _INSERTED).items()])
    return cell


def parse(cells: list[Cell]) -> list[list[Cell]]:
    """The cells of all spans that are combined: those given first, that of everything last."""
    levels = [cells]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([join(*below[i : i + 2]) if i + 1 < len(below) else below[i] for i in range(0, len(below), 2)])
    return levels


def _cheapest(cell: Cell) -> str:
    return min((kind for kind in _SOUND if kind in cell), key=cell.get)


def chosen_kinds(levels: list[list[Cell]]) -> list[str]:
    """The kind that each of the first cells has in the cheapest sound repair of everything."""
    kinds = [_cheapest(levels[-1][0])]
    for cells in reversed(levels[:-1]):
        finer = []
        for i, kind in enumerate(kinds):
            halves = cells[2 * i : 2 * i + 2]
            if len(halves) == 2:
                left, right = halves
                ways = [(left[a][0] + right[b][0], left[a][1] + right[b][1], a, b) for a, b, k in _RULES if k == kind and a in left and b in right]
                finer += min(ways)[2:]
            else:
                finer.append(kind)
        kinds = finer
    return kinds


@lru_cache(maxsize=1 << 14)
def _whole_repair(turns: tuple[tuple[str, str], ...]) -> str:
    """The edits for all turns of a conversation, each given by role initial and fault."""
    cell = parse([turn_cell(*t) for t in turns])[-1][0]
    return cell[_cheapest(cell)][1]


def faults(turns: list[dict], repeats: list[int]) -> list[str]:
    """The first fault of each turn, or an empty text; ``repeats`` are places of turns seen in earlier parts."""
    seen, again, found = set(), set(repeats), []
    for place, turn in enumerate(turns):
        key, shown = (turn["role"], turn["text"]), turn["text"].rstrip(_BLANKS)
        duplicate = key in seen or place in again
        found.append("blank" if not shown else "duplicate" if duplicate else "" if shown[-1] in _ENDS else "truncated")
        seen.add(key)
    return found


def apply_edits(turns: list[dict], edits: str, before: str) -> list[dict]:
    """The turns after ``edits``; ``before`` is the role initial that they follow, if any."""
    found, rest = [], iter(turns)
    for edit in edits:
        turn = None if edit == "I" else next(rest)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else "assistant" if before == "u" else "user"
        found.append({"role": role, "text": turn["text"] if turn else ""})
        before = role[0]
    return found


def _parts(batches: Iterable[pa.RecordBatch], longest: int) -> Iterator[tuple]:
    """(conv_id, whole, turns) for sorted rows; a task can't tell whether its first and last conversations are whole."""
    conv, held, size, cut = None, [], 0, True
    for batch in batches:
        for own, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if held and (own != conv or len(held) == longest or size > PART_CHARS):
                yield conv, own != conv and not cut, held
                cut, held, size = own == conv, [], 0
            conv = own
            held.append(dict(zip(("turn", "role", "text"), turn)))
            size += len(turn[-1])
    if held:
        yield conv, False, held


def _cut(turns: DataFrame, longest: int) -> DataFrame:
    """(conv_id, part, whole, turns): the ordered turns of conversations, long ones in several parts."""
    plain = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    kinds = dict(plain.dtypes)
    schema = f"conv_id {kinds['conv_id']}, part long, whole boolean, turns array<struct<turn: {kinds['turn']}, role: string, text: string>>"

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        turn = pa.struct([first.schema.field(i) for i in (1, 2, 3)])
        fields = pa.schema([first.schema.field(0), ("part", pa.int64()), ("whole", pa.bool_()), ("turns", pa.list_(turn))])
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for conv, whole, own in _parts(chain([first], batches), longest):
            held.append({"conv_id": conv, "part": number, "whole": whole, "turns": own})
            number, size = number + 1, size + len(own)
            if size >= PART_TURNS:
                yield pa.RecordBatch.from_pylist(held, fields)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, fields)

    # Texts that begin alike stay together, so that tasks follow one another in the order of whole texts.
    ordered = plain.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64)))
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(cut, schema)


def _part_cells(turns: pa.Array, repeats: pa.Array) -> pa.Array:
    found = []
    for own, again in zip(turns.to_pylist(), repeats.to_pylist()):
        cells = [turn_cell(t["role"][:1], fault) for t, fault in zip(own, faults(own, again or []))]
        found.append([{"kind": k, "cost": c, "edits": e} for k, (c, e) in parse(cells)[-1][0].items()])
    return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])))


def _choose(parts: pa.Table) -> pa.Table:
    """The edits of each part of one conversation, with the role initials that come before it: repaired, and as it was."""
    rows = parts.sort_by("part").to_pylist()
    cells = [{c["kind"]: (c["cost"], c["edits"]) for c in r["cells"]} for r in rows]
    before, found = "", []
    for row, cell, kind, last in zip(rows, cells, chosen_kinds(parse(cells)), [None, *rows]):
        own = {"part": row["part"], "edits": cell[kind][1], "before": before}
        found.append(own | {"last_role": last and last["role"], "last_turn": last and last["turn"]})
        before = kind[-1:] or before
    return pa.Table.from_pylist(found, pa.schema([
        ("part", pa.int64()), ("edits", pa.string()), ("before", pa.string()), ("last_role", pa.string()), ("last_turn", pa.string()),
    ]))


_COUNTS = ["turns_told", "blank", "duplicate", "truncated", "illegal", "cost"]
_REPAIRED = pa.struct([
    *[(name, pa.int64()) for name in _COUNTS], ("edits", pa.string()),
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
])


def _repaired(turns: pa.Array, repeats: pa.Array, edits: pa.Array, before: pa.Array, last_role: pa.Array, last_turn: pa.Array) -> pa.Array:
    found = []
    for own, again, way, initial, role, turn in zip(*(column.to_pylist() for column in (turns, repeats, edits, before, last_role, last_turn))):
        fault = faults(own, again or [])
        if way is None:
            way = _whole_repair(tuple((t["role"][:1], f) for t, f in zip(own, fault)))
        roles = [*([] if role is None else [role]), *(t["role"] for t in own)]
        kept = [f for f, edit in zip(fault, way.replace("I", "")) if edit != "D"]
        cost = RELABEL * way.count("R") + DELETE * way.count("D") + INSERT * way.count("I") + CUT_SHORT * kept.count("truncated")
        found.append({
            "turns_told": len({str(t["turn"]) for t in own if t["turn"] is not None} - {turn}),
            **{name: fault.count(name) for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[:1] + b[:1] not in _LEGAL for a, b in zip(roles, roles[1:])),
            "cost": cost, "edits": way, "turns": apply_edits(own, way, initial or ""),
        })
    return pa.array(found, _REPAIRED)


def repair_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """The repaired turns of ``turns`` (conv_id, turn, role, text), one row per part of a conversation.

    Columns: conv_id, part, whole, turns (role and text after the repair, in order), edits
    (K kept, R given another role, D deleted, I inserted), cost, the numbers of blank, duplicate,
    truncated and illegally placed turns, and min_turn, max_turn and turns_told (different turn
    numbers, less one if the part before ends with the first).  Nearly all conversations are one whole part; the parts of
    others follow one another by number, and their figures add up.

    Turns are ordered by turn number, NULL first, then role and text.  A blank turn, or one that
    repeats an earlier one's role and text, must be deleted.  Keeping a turn that doesn't end a
    sentence costs extra.  Of equally cheap repairs the one whose edits sort first is taken.  A
    NULL role or text counts as one space, and only roles that start with s, u or a can be kept.
    Turns without a conv_id form one conversation.  Other columns take no part.
    """
    cells_of = F.arrow_udf(_part_cells, "array<struct<kind: string, cost: long, edits: string>>")
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    repaired = F.arrow_udf(_repaired, f"{counts}, edits string, turns array<struct<role: string, text: string>>")
    parts = stored(_cut(turns, part_turns), "conversation-parts")
    texts, none = [F.lit(None).cast("string")] * 4, F.lit(None).cast("array<int>")
    whole = parts.where("whole").select("*", repaired("turns", none, *texts).alias("r"))

    long = parts.where("not whole")
    turn = long.select("part", F.posexplode("turns").alias("place", "t"), "conv_id")
    turn = turn.select("part", "place", F.sha2(F.to_json(F.struct("conv_id", "t.role", "t.text")), 256).alias("digest"))
    first = turn.groupBy("digest").agg(F.min("part").alias("first"))
    repeats = turn.join(first, "digest").where("part > first").groupBy("part").agg(F.collect_list("place").alias("repeats"))
    long = long.join(repeats, "part", "left")
    last = F.element_at("turns", -1)
    cells = long.select(
        "conv_id", "part", cells_of("turns", "repeats").alias("cells"), last["role"].alias("role"), last["turn"].cast("string").alias("turn")
    )
    ways = cells.groupBy("conv_id").applyInArrow(_choose, "part long, edits string, before string, last_role string, last_turn string")
    long = long.join(ways, "part").select(
        *parts.columns, repaired("turns", "repeats", "edits", "before", "last_role", "last_turn").alias("r")
    )
    numbers = F.transform("turns", lambda t: t["turn"])
    return whole.union(long).select(
        "conv_id", "part", "whole", "r.turns", "r.edits", *[f"r.{name}" for name in _COUNTS],
        F.array_min(numbers).alias("min_turn"), F.array_max(numbers).alias("max_turn"),
    )


def _digests(parts: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of conversations in several parts, which are read one after another."""
    lines = parts.select("conv_id", "part", F.transform("turns", _line).alias("lines"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "part").select("conv_id", "lines")

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv, own) for batch in batches for conv, own in zip(batch.column(0), batch.column(1)))
        for conv, group in groupby(rows, key=lambda row: row[0]):
            found, parted = hashlib.sha256(), b""
            for _, own in group:
                for line in own:
                    found.update(parted + line.as_py().encode())
                    parted = b"\n"
            yield pa.RecordBatch.from_arrays([pa.array([conv.as_py()], conv.type), pa.array([found.hexdigest()])], ["conv_id", "repaired_sha256"])

    return ordered.mapInArrow(digest, f"conv_id {dict(parts.dtypes)['conv_id']}, repaired_sha256 string")


def _line(turn: Column) -> Column:
    return F.concat(turn["role"], F.lit(":"), turn["text"])


def repair_reports(turns: DataFrame, conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each conv_id of ``conversations``: its faults, the cheapest repair, and a digest of the result.

    ``gaps`` is how many turn numbers are missing between the least and the greatest.
    Conversations without any turns have zeros, no edits and the digest of an empty text.
    """
    parts = stored(repair_conversations(turns, part_turns), "repaired-conversations")
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    gaps = F.coalesce(F.col("max_turn") - F.col("min_turn") + 1 - F.col("turns_told"), F.lit(0)).alias("gaps")
    whole = parts.where("whole").select(
        "conv_id", gaps, *counts, F.col("edits").alias("audit"), F.sha2(F.array_join(F.transform("turns", _line), "\n"), 256).alias("repaired_sha256")
    )
    long = parts.where("not whole")
    pieces = F.sort_array(F.collect_list(F.struct("part", "edits")))
    summed = long.groupBy("conv_id").agg(
        F.min("min_turn").alias("min_turn"), F.max("max_turn").alias("max_turn"), F.sum("turns_told").alias("turns_told"),
        *[F.sum(c).alias(c) for c in counts], F.array_join(F.transform(pieces, lambda p: p["edits"]), "").alias("audit"),
    )
    digests = _digests(long).withColumnRenamed("conv_id", "own")
    summed = summed.join(digests, F.col("conv_id").eqNullSafe(F.col("own"))).select("conv_id", gaps, *counts, "audit", "repaired_sha256")
    found = whole.union(summed).withColumnRenamed("conv_id", "own")
    asked = conversations.select("conv_id").distinct()
    return asked.join(found, F.col("conv_id").eqNullSafe(F.col("own")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *counts)],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
