"""Ordered de-duplication as aggregations.

Keeping the first (or latest) row per key is written as `min`/`max` over
a struct whose leading fields are the ordering columns. Unlike a window
sort this is a hash aggregation with map-side partial aggregation, so a
hot key is reduced inside every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str],
          agg) -> DataFrame:
    payload = [c for c in payload if c not in keys]
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in payload if c not in order]
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_row"))
    out = [F.col(k) for k in keys]
    for c in payload:
        src = f"_o{list(order).index(c)}" if c in order else c
        out.append(F.col("_row")[src].alias(c))
    return picked.select(*out)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  payload: Sequence[str]) -> DataFrame:
    """The whole row with the smallest `order` values per key (nulls first)."""
    return _pick(df, keys, order, payload, F.min)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str]) -> DataFrame:
    """The whole row with the greatest `order` values per key."""
    return _pick(df, keys, order, payload, F.max)
