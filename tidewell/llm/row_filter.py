"""Joins on a key that leave most rows where they are.

A bit per hashed key tells which rows can't have a match. The bits take 1 MB at
most, however many keys there are, so every task gets them; only rows that may
match are shuffled. The more keys, the more rows that is, up to all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 17


def _marked(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows as `row`, with `may_match`."""
    def bit(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(64 * WORDS))

    marks = keys.select(bit(F.col(key)).alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("bits"))
    place = bit(F.col(f"row.{key}"))
    return (rows.select(F.struct("*").alias("row")).withColumns({"word": F.floor(place / 64), "place": (place % 64).cast("int")})
            .join(F.broadcast(marks), "word", "left").select("row", F.expr("coalesce(getbit(bits, place) = 1, false)").alias("may_match")))


def likely_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` may occur in `keys`: all that do, and few others."""
    return _marked(rows, keys, key).where("may_match").select("row.*")


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` doesn't occur in `keys`; a null key never does."""
    marked = _marked(rows, keys, key)
    return marked.where("not may_match").select("row.*").unionByName(
        marked.where("may_match").select("row.*").join(keys.select(key), key, "left_anti"))
