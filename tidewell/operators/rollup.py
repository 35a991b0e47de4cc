"""Filterable roll-up reports: detail rows, subtotals and a grand total.

The reports group with `ROLLUP` semantics and label rolled-up keys
('ALL COUNTRIES', ...), while a genuinely null key stays null. Two details
need care in Spark:

* An empty input still yields the grand-total row. One all-null seed row
  is unioned in before grouping; it adds nothing to null-skipping
  aggregates, and afterwards only the total and groups holding a real row
  are kept.
* Ordering is on the raw keys, nulls last, with each level's grouping flag
  as the tie-breaker, so a subtotal follows its details and the total is
  last.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RollupKey:
    """A grouping column and the label its rolled-up rows show."""

    column: str
    label: str


def slice_filter(df: DataFrame, column: str, value: str | None,
                 no_filter: Iterable[str] = ()) -> DataFrame:
    """Keep rows whose `column` equals `value` ignoring case.

    No filter is added when the value is absent, empty or one of the
    `no_filter` sentinels ('All Countries', ...), so Catalyst sees no
    predicate at all in that case.
    """
    if value is None or value == "" or value in set(no_filter):
        return df
    return df.where(F.lower(F.col(column)) == F.lower(F.lit(value)))


def labelled_rollup(df: DataFrame, keys: Sequence[RollupKey],
                    measures: Sequence[Column]) -> DataFrame:
    """Group `df` by every prefix of `keys`, label and order the result.

    `measures` must be null-skipping aggregates (avg, sum, count of a
    column, count_distinct, ...); count rows with `F.count('_real')`.
    """
    names = [k.column for k in keys]
    base = df.withColumn("_real", F.lit(1))
    seed = base.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in base.schema.fields])
    flags = [f"_g{i}" for i in range(len(keys))]
    grouped = (base.unionByName(seed)
               .rollup(*names)
               .agg(*[F.grouping(n).alias(g) for n, g in zip(names, flags)],
                    F.max("_real").alias("_has_real"),
                    *measures))
    is_total = F.lit(True)
    for g in flags:
        is_total = is_total & (F.col(g) == 1)
    kept = grouped.where(F.col("_has_real").isNotNull() | is_total)
    order = []
    for n, g in zip(names, flags):
        order += [F.col(n).asc_nulls_last(), F.col(g).asc()]
    measure_names = [c for c in grouped.columns if c not in names and c not in flags and c != "_has_real"]
    labelled = [F.when(F.col(g) == 1, F.lit(k.label)).otherwise(F.col(k.column).cast("string")).alias(k.column)
                for k, g in zip(keys, flags)]
    return kept.orderBy(*order).select(*labelled, *measure_names)
