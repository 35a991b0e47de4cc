"""Reshaping report-shaped sheets: carrying labels down and unpivoting."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, column: str, order_by: str, out: str,
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Carry the last non-null `column` down in `order_by` order into `out`.

    Rows above the first value get null. Sheets are small, fixed-size
    inputs; `partition_by` (for example a file column) keeps one sheet per
    window partition when many are read together.
    """
    w = Window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.last(F.col(column), ignorenulls=True).over(w))


def year_columns(columns: Sequence[str], pattern: str = r"y?(\d{4})") -> list[tuple[str, int]]:
    """Columns whose name is a year (optionally prefixed), with that year."""
    found = []
    for c in columns:
        m = re.fullmatch(pattern, c)
        if m:
            found.append((c, int(m.group(1))))
    return found


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[tuple[str, object]],
                    name: str, value: str) -> DataFrame:
    """Turn each listed column into a `(name, value)` row, keeping nulls.

    `columns` pairs a column with the value written into `name`, so a
    column `y2019` can become the integer year 2019.
    """
    pairs = [F.struct(F.lit(tag).alias(name), F.col(c).alias(value)) for c, tag in columns]
    return (df.select(*ids, F.explode(F.array(*pairs)).alias("_cell"))
              .select(*ids, F.col("_cell")[name].alias(name), F.col("_cell")[value].alias(value)))
