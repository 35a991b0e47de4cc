"""Conversation repair against a search through all edits."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

import pytest

from tidewell.llm import conversations as repair

FORM = re.compile(r"(s?(ua)+)?")


def plain(rows):
    """The report on one conversation, by always extending the cheapest, then ASCII-least, edits."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    faults, seen = [], set()
    for _, _, role, text in rows:
        end = text.rstrip(repair.WHITE)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, best = [(0, "", 0, "", ())], None
    done = set()
    while best is None:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        if (i, roles[-1:], roles == "") in done:
            continue
        if i == len(rows) and FORM.fullmatch(roles):
            best = cost, audit, lines
            break
        done.add((i, roles[-1:], roles == ""))
        options = [(3, "I", 0, r, "") for r in ("user", "assistant")]
        if i < len(rows):
            _, _, role, text = rows[i]
            extra = 3 * (faults[i] == "truncated")
            options.append((4, "D", 1, None, None))
            if faults[i] not in ("blank", "duplicate"):
                options += [(extra, "K", 1, role, text)] + [(3 + extra, "R", 1, r, text) for r in ("user", "assistant")]
        for price, letter, taken, role, text in options:
            now = roles if role is None else roles + (role[:1] or "?")
            if role is None or any(FORM.fullmatch(now + rest) for rest in ("", "a", "ua")):
                heapq.heappush(heap, (cost + price, audit + letter, i + taken, now, lines if role is None else (*lines, f"{role}:{text}")))
    turns = {t for known, t, _, _ in rows if known}
    pairs = [a[2][:1] + b[2][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), best[0], best[1], sha256("\n".join(best[2]).encode()).hexdigest())


def made_up(draw, n):
    """Made-up chat rows with every kind of fault."""
    rows = []
    for turn in range(n):
        role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""])
        text = draw.choice([f"Line {draw.randrange(2 * n)}.", f"Line {draw.randrange(n)}", "Yes!", "", " \n", None, "So? "])
        rows.append((draw.choice([turn, turn, turn, turn + 3, None]), role, text))
    return rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_equals_a_search_through_all_edits(spark, partitions):
    draw = random.Random(partitions)
    chats = {i: made_up(draw, draw.randint(1, 9)) for i in range(60)} | {77: made_up(draw, 300), 78: [(5, "user", "Hello there.")] * 40}
    table = spark.createDataFrame([(i, *row, "x") for i, rows in chats.items() for row in rows] + [(None, 1, "user", "Lost.", "x")],
                                  "conv_id long, turn long, role string, text string, place string")
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = {r[0]: tuple(r)[1:] for r in repair.repair_report(repair.repaired(table)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert set(got) == set(chats)
    for i, rows in chats.items():
        assert got[i] == plain(rows), (i, rows if len(rows) < 10 else None)


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(repair.repaired(table)).count() == 0


def test_costs_forget_what_lies_behind():
    draw = random.Random(2)
    rows = [(draw.choice("ua"), draw.choice([None, None, "truncated", "blank"])) for _ in range(200)]
    ends = set()
    for behind in (repair.END, repair.GUESS, (3, 0, 7, 2)):
        for row in rows:
            behind = repair.step(*row, behind)[0]
        ends.add(behind)
    assert len(ends) == 1
