"""Conversations repaired by the fewest edits.

A conversation should open with a system message or none, after which user and
assistant take turns, the assistant last. Its rows are edited at least cost:
kept, given another role, deleted, or joined by an empty message.

The least costs are found backwards (Viterbi). A conversation of any length is
spread over many tasks: each works through its chunk of rows from a guess at
the costs behind it, and chunks whose guess was wrong are worked through again.
As good edits soon stop depending on what lies far behind, costs from different
guesses converge to vectors that differ only by a constant, and few chunks need
a second pass. The costs then lead the way forwards through all chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.arrow_text import small_batches
from tidewell.llm.storage import stored

WHITE = " \t\n\x0b\f\r"
DELETE, INSERT, CHANGE_ROLE, TRUNCATED = 4, 3, 3, 3
# What may have been said before a row: nothing, a system message, a user's or an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# Whose turn it is after each, and where that leads.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = (None, None, "user", "assistant")
# Costs behind the last row: an assistant's message must end a conversation that has any.
END = (0, 2 * INSERT, INSERT, 0)
GUESS = (0, 0, 0, 0)


@lru_cache(None)
def step(initial: str, fault: str, behind: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...], tuple[int, ...]]:
    """Costs before a row, given those behind it, for each state.

    Also returns each state's best edits up to and including this row, as
    letters (D, I, K, R; of equal costs the ASCII-least), and the state after.
    Costs are relative to the least of them.
    """
    extra = TRUNCATED if fault == "truncated" else 0
    ways = []
    for state in range(4):
        options = {"D": (DELETE + behind[state], state)}
        if fault not in ("blank", "duplicate"):
            if initial == "s" and state == NOTHING:
                options["K"] = (extra + behind[SYSTEM], SYSTEM)
            elif initial and initial == (ROLES[NEXT[state]] or "")[0]:
                options["K"] = (extra + behind[NEXT[state]], NEXT[state])
            options["R"] = (CHANGE_ROLE + extra + behind[NEXT[state]], NEXT[state])
        ways.append(options)
    costs = [min(cost for cost, _ in options.values()) for options in ways]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    edits, after = [], []
    for state in range(4):
        letters = ""
        while not letters or letters[-1] == "I":
            choices = ways[state] | {"I": (INSERT + costs[NEXT[state]], NEXT[state])}
            letter = min(x for x, (cost, _) in choices.items() if cost == costs[state])
            letters, state = letters + letter, choices[letter][1]
        edits.append(letters)
        after.append(state)
    return tuple(c - min(costs) for c in costs), tuple(edits), tuple(after)


def ordered(turns: DataFrame) -> DataFrame:
    """All rows with `place`, which ascends through each conversation by turn (nulls first), role and text.

    The bits above the 33rd number the chunk, which holds a stretch of the
    order: whole conversations but for its first and last.
    """
    start = F.substring("text", 1, 64)
    return stored(turns.repartitionByRange("conv_id", "turn", "role", start).sortWithinPartitions("conv_id", "turn", "role", "text")
                  .withColumn("place", F.monotonically_increasing_id()), "turns")


def faults_of(placed: DataFrame) -> DataFrame:
    """What is wrong with each row, without its text.

    `fault` is 'blank', 'duplicate' (the conversation had this role and text
    before), 'truncated' (no full stop, exclamation or question mark at the
    end) or null; the first that applies.
    """
    same, end = [F.xxhash64("role", "text").alias("one"), F.hash("text", "role").alias("two")], F.rtrim(F.col("text"), F.lit(WHITE))
    rows = placed.select("conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"), *same,
                         (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(*".!?")).alias("truncated"))
    repeated = rows.groupBy("conv_id", "one", "two").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(F.col("truncated"), "truncated")
    return stored(rows.join(repeated, ["conv_id", "one", "two"], "left")
                  .select("conv_id", F.shiftright("place", 33).alias("chunk"), "place", "initial", fault.alias("fault"), "turn"), "faults")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * len(schema), schema.types)], schema=schema)


def backwards(faults: DataFrame, behind: DataFrame) -> DataFrame:
    """Work through chunks from the costs behind them.

    `behind` has `conv_id`, `chunk` and `behind` (costs by state). Adds `before`,
    the costs before the chunk's first row, and `leads`, the state after the
    chunk for each state before it.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), *[(x, pa.list_(pa.int64())) for x in ("behind", "before", "leads")]])

    def worked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conversation, chunk, _, initial, fault, given in _rows(batches):
            if not done or done[-1][:2] != (conversation, chunk):
                done.append((conversation, chunk, given, tuple(given), range(4)))
            costs, _, after = step(initial, fault, done[-1][3])
            done[-1] = (*done[-1][:3], costs, [done[-1][4][state] for state in after])
        yield _batch(done, schema)

    return (faults.join(behind, ["conv_id", "chunk"]).select("conv_id", "chunk", "place", "initial", "fault", "behind")
            .repartition("conv_id", "chunk").sortWithinPartitions("conv_id", "chunk", F.desc("place"))
            .mapInArrow(worked, "conv_id long, chunk long, behind array<long>, before array<long>, leads array<long>"))


def chunk_borders(faults: DataFrame) -> DataFrame:
    """For conversations that lie in several chunks: the costs `behind` each chunk and the `state` before it.

    No chunk has more than two such conversations, so these are few rows
    whatever the length of a conversation.
    """
    split = faults.groupBy("conv_id").agg(F.min("chunk").alias("first"), F.max("chunk").alias("last")).where("first < last")
    pieces = faults.join(split, "conv_id").select("conv_id", "chunk", (F.col("chunk") == F.col("last")).alias("is_last")).distinct()
    end, guess = (F.array(*map(F.lit, x)).cast("array<long>") for x in (END, GUESS))
    todo, known = stored(pieces.select("conv_id", "chunk", F.when(F.col("is_last"), end).otherwise(guess).alias("behind")), "guesses"), None
    following = F.lead("before").over(Window.partitionBy("conv_id").orderBy("chunk"))
    while known is None or not todo.isEmpty():
        fresh = backwards(faults, todo)
        known = stored(fresh if known is None else known.join(todo, ["conv_id", "chunk"], "left_anti").unionByName(fresh), "borders")
        todo = stored(known.withColumn("right", F.coalesce(following, end)).where(F.col("right") != F.col("behind"))
                      .select("conv_id", "chunk", F.col("right").alias("behind")), "guesses")
    chunks = known.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("chunk", "behind", "leads"))).alias("chunks"))
    state = F.aggregate(F.slice("chunks", F.lit(1), F.col("i")), F.lit(NOTHING).cast("long"), lambda s, c: F.get(c["leads"], s.cast("int")))
    return (chunks.select("conv_id", "chunks", F.posexplode("chunks").alias("i", "c"))
            .select("conv_id", "c.chunk", "c.behind", state.alias("state"), (F.col("i") == F.size("chunks") - 1).alias("is_last")))


def cheapest_edits(faults: DataFrame) -> DataFrame:
    """The edits that repair every conversation at least cost; of equally cheap ones the ASCII-least.

    Returns `conv_id`, `place` and `part` (their order), `edit` (K: keep, R: change the
    role, D: delete, I: insert an empty message), `new_role` (of R and I), and of
    edited rows `turn`, `initial` and `fault`.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("part", pa.int32()), ("edit", pa.string()), ("new_role", pa.string()),
                        ("turn", pa.int64()), ("initial", pa.string()), ("fault", pa.string())])

    def traced(rows: list[tuple]) -> pa.RecordBatch:
        """Cost the rows of a chunk from the last to the first, then follow the least costs forwards."""
        conversation, behind, state, is_last = rows[0][0], *rows[0][6:]
        costs, best, out = tuple(behind), [], []
        for row in reversed(rows):
            costs, edits, _ = step(row[3], row[4], costs)
            best.append(edits)
        for (_, _, place, initial, fault, turn, *_), edits in zip(rows, reversed(best)):
            for part, edit in enumerate(edits[state]):
                own = (None,) * 3 if edit == "I" else (turn, initial, fault)
                if edit == "K" and initial == "s":
                    state = SYSTEM
                elif edit != "D":
                    state = NEXT[state]
                out.append((conversation, place, part, edit, ROLES[state] if edit in "IR" else None, *own))
        while is_last and END[state]:
            state = NEXT[state]
            out.append((conversation, rows[-1][2], len(out) + 3, "I", ROLES[state], None, None, None))
        return _batch(out, schema)

    def by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in _rows(batches):
            if rows and rows[-1][:2] != row[:2]:
                yield traced(rows)
                rows = []
            rows.append(row)
        if rows:
            yield traced(rows)

    end = F.array(*map(F.lit, END)).cast("array<long>")
    return (faults.join(chunk_borders(faults), ["conv_id", "chunk"], "left")
            .select("conv_id", "chunk", "place", "initial", "fault", "turn", F.coalesce("behind", end), F.coalesce("state", F.lit(NOTHING)), F.coalesce("is_last", F.lit(True)))
            .repartition("conv_id", "chunk").sortWithinPartitions("conv_id", "chunk", "place")
            .mapInArrow(by_chunk, "conv_id long, place long, part int, edit string, new_role string, turn long, initial string, fault string"))


def repaired(turns: DataFrame) -> DataFrame:
    """Every row of every conversation with the edit that repairs it, and the rows inserted.

    `turns` needs `conv_id`, `turn`, `role` and `text`. Roles are told apart by their first
    letter. A conversation may hold one system message, at its start; then user
    and assistant must take turns, the assistant last. Blank and duplicate
    rows must go. A kept row that is truncated costs 3; so do a new role and an inserted
    message; a deletion costs 4. The least total wins.

    Returns `conv_id`, `place` and `part` (the order of the rows), `edit` (K, R, D or I),
    `role` and `text` after the edit (null if deleted), and `turn`, `initial` (of the role)
    and `fault` before it. A null role or text counts as blank; rows without a
    conv_id are left out; an empty table gives an empty result.
    """
    placed = ordered(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]))
    edits = stored(cheapest_edits(faults_of(placed)), "edits")
    stay = edits.where("edit in ('K', 'R')").join(placed.select("place", "role", "text"), "place").withColumn("role", F.coalesce("new_role", "role"))
    new = edits.where("edit = 'I'").withColumns({"role": F.col("new_role"), "text": F.lit("")})
    gone = edits.where("edit = 'D'").withColumns({"role": F.col("new_role"), "text": F.lit(None).cast("string")})
    columns = ["conv_id", "place", "part", "edit", "role", "text", "turn", "initial", "fault"]
    return stay.select(columns).unionByName(new.select(columns)).unionByName(gone.select(columns))


def repair_report(edited: DataFrame) -> DataFrame:
    """One row per conversation of `repaired`: its faults, the edits and their cost.

    `gaps` counts the turns that are missing between the first and the last,
    `illegal` the neighbours whose roles may not follow each other; `audit` is the
    letters of all edits, and `repaired_sha256` the digest of the repaired
    `role:text` lines. As a digest is taken in order, one task streams through a conversation.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, key = [], None
        for conversation, _, _, edit, role, text, turn, initial, fault in _rows(batches):
            if conversation != key:
                if key is not None:
                    done.append((key, *n.values(), "".join(audit), digest.hexdigest()))
                key, n, audit, digest, lines, last_turn, last = conversation, dict.fromkeys(counts, 0), [], sha256(), 0, None, None
            audit.append(edit)
            if edit != "D":
                digest.update(("\n" * (lines > 0) + f"{role}:{text}").encode())
                lines += 1
            n["cost"] += {"K": 0, "R": CHANGE_ROLE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
            if edit == "I":
                continue
            if fault:
                n[fault] += 1
            n["illegal"] += last is not None and last + initial not in ("su", "ua", "au")
            if turn is not None and last_turn is not None and turn > last_turn:
                n["gaps"] += turn - last_turn - 1
            last, last_turn = initial, turn
        if key is not None:
            done.append((key, *n.values(), "".join(audit), digest.hexdigest()))
        yield _batch(done, schema)

    return (small_batches(edited.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part"))
            .mapInArrow(summed, "conv_id long, " + ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string"))
