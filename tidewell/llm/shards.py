"""Shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.storage import stored

# Equal texts fall into one of this many ordered groups; a group is never divided. The driver
# sees one number per group, whatever the size of the table.
GROUPS = 1 << 16
ROWS_PER_RUN = 10_000


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity at which the ordered groups fit into so many contiguous shards."""
    ends = [0, *accumulate(sizes)]
    low, high = max([-(-ends[-1] // shards), *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _fits(ends, 0, shards, middle):
            high = middle
        else:
            low = middle + 1
    return low


def _fits(ends: list[int], group: int, shards: int, capacity: int) -> bool:
    """Whether the groups from this one on fit, each shard taking all that it can."""
    for _ in range(shards):
        group = bisect_right(ends, ends[group] + capacity) - 1
    return group >= len(ends) - 1


def cuts(sizes: list[int], shards: int) -> list[int]:
    """The first group of every shard but the first.

    No shard exceeds the smallest feasible capacity. Within it, each shard
    ends as near to an even share of what is left as the later shards allow.
    """
    ends, capacity = [0, *accumulate(sizes)], smallest_capacity(sizes, shards)
    group, found = 0, []
    for left in range(shards, 1, -1):
        most = bisect_right(ends, ends[group] + capacity) - 1
        even = ends[group] + (ends[-1] - ends[group]) / left
        after = min(bisect_right(ends, even), len(sizes))
        after -= after > group and even - ends[after - 1] <= ends[after] - even
        after = min(after, most)
        while not _fits(ends, after, left - 1, capacity):
            after += 1
        found.append(after)
        group = after
    return found


def _shard(group: Column, first_groups: list[int]) -> Column:
    return F.size(F.filter(F.lit(first_groups).cast("array<int>"), lambda first: first <= group)) if first_groups else F.lit(0)


def balanced_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Deal documents into shards of nearly equal bytes.

    `docs` needs `doc_id` and `text`. Returns one row per input row: `doc_id`,
    `size` (UTF-8 bytes of the text and 8; null has none), `text_crc32`,
    `shard` (0 to shards - 1) and `slot`, the row's place in its shard, without
    gaps from 0. Equal texts share a shard, so one group of copies that
    outweighs an even share makes its shard as large as itself. An empty table
    gives an empty result; null and repeated doc_ids are rows like any others.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                              F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group")), "sizes")
    known = {r["group"]: r["size"] for r in rows.groupBy("group").agg(F.sum("size").alias("size")).collect()}
    placed = rows.withColumn("shard", _shard(F.col("group"), cuts([known.get(g, 0) for g in range(GROUPS)], shards)))
    return with_slots(placed.select("doc_id", "size", "text_crc32", "shard"))


def with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each `shard` from 0 without putting a shard into one task.

    Rows are dealt into runs of bounded size by their hash; a run's first
    slot follows from the sizes of the runs before it.
    """
    mixed = F.xxhash64("doc_id", "text_crc32", F.monotonically_increasing_id())
    n_runs = F.ceil(F.lit(placed.count() / ROWS_PER_RUN))
    in_runs = stored(placed.withColumn("run", F.pmod(mixed, F.greatest(F.lit(1), n_runs)).cast("int")), "runs")
    return in_runs.sparkSession.sql("""
        WITH counted AS (SELECT shard, run, count(*) AS n FROM {runs} GROUP BY shard, run),
             begun AS (SELECT shard, run, sum(n) OVER (PARTITION BY shard ORDER BY run) - n AS first_slot FROM counted),
             numbered AS (SELECT *, row_number() OVER (PARTITION BY shard, run ORDER BY doc_id, text_crc32) - 1 AS place FROM {runs})
        SELECT doc_id, size, text_crc32, shard, first_slot + place AS slot FROM numbered JOIN begun USING (shard, run)
    """, runs=in_runs)
