"""Conversation repair against a shortest path over all edits."""

import hashlib
import heapq
import random

import pytest

from featureflow.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, part int"


def state_after(state, initial):
    """0 nothing yet, 1 after a system turn, 2 after a user turn, 3 after an assistant turn; None if not allowed."""
    return {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}.get((state, initial))


def cheapest(turns):
    """Dijkstra over (turns done, state), with the edits as part of the order."""
    heap, done = [(0, "", 0, 0, ())], set()
    while heap:
        cost, edits, at, state, out = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in (0, 3):
            return cost, edits, "\n".join(out)
        moves = [(3, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, state, out))
            extra = 3 if fault == "truncated" else 0
            if fault not in ("blank", "duplicate"):
                moves += [(extra, "K", at + 1, role, text)]
                moves += [(3 + extra, "R", at + 1, new, text) for new in ("user", "assistant")]
        for price, edit, then, role, text in moves:
            if (after := state_after(state, role[:1])) is not None:
                heapq.heappush(heap, (cost + price, edits + edit, then, after, (*out, f"{role}:{text}")))


def report(rows):
    rows = sorted(((t is not None, t or 0, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    seen, turns, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    for _, _, role, text in rows:
        shown = text.strip(" \t\n\v\f\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        counts[fault] += 1
        turns.append((role, text, fault))
    numbers = [t for known, t, _, _ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits, text = cheapest(turns)
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest()


def invented(seed, conversations_, longest):
    """Made-up turns, many of them damaged."""
    r = random.Random(seed)
    rows = []
    for conv in range(conversations_):
        for i in range(r.randint(1, longest)):
            role = r.choice(["user", "assistant"] * 3 + ["system", None, "tool", ""])
            text = r.choice(["Hi.", "Yes!", "And then", "Why? ", " ", "", None, f"n{i}.", f"n{i}"])
            rows.append((conv, r.choice([i, i, i, i + 2, None]), role, text, 7))
    return rows


@pytest.mark.parametrize("part_turns, seed", [(2048, 1), (3, 2), (1, 3)])
def test_cheapest_repair(spark, part_turns, seed):
    rows = invented(seed, 60, 9) + [(None, 1, "user", "Lost", 7), (99, None, "assistant", "Only.", 7)]
    turns = spark.createDataFrame(rows, SCHEMA)
    asked = turns.select("conv_id").union(spark.createDataFrame([(1000,)], "conv_id long"))
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_reports(turns.repartition(3), asked, part_turns).collect()}
    assert got.pop(1000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {conv: report([r[1:4] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}


def test_one_conversation_over_many_tasks(spark):
    r = random.Random(4)
    rows = [(5, i, r.choice(["user", "assistant"]), r.choice([f"n{i}.", f"n{i % 40}.", "x"]), 0) for i in range(700)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    parts = conversations.repair_conversations(turns, 16)
    assert parts.count() > 40
    got = conversations.repair_reports(turns, turns, 16).collect()
    assert [tuple(x)[1:] for x in got] == [report([x[1:4] for x in rows])]


def test_no_turns(spark):
    turns = spark.createDataFrame([(1, 1, "user", "Hi.", 0)], SCHEMA)
    assert conversations.repair_reports(turns.where("false"), turns.where("false")).count() == 0
    assert conversations.repair_reports(turns.where("false"), turns).first().audit == ""
