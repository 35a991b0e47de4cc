"""Data-quality checks for declared constraints.

Each check reads a table once: all columns of a table are counted in one
aggregation and then unpivoted into one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stack(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _counts_per_column(table: str, df: DataFrame, checks: Sequence[tuple[str, Column, str]],
                       value: str) -> DataFrame:
    """One aggregation over `df`; one output row per (column, extra label)."""
    agg = df.agg(*[F.count(F.when(cond, 1)).alias(f"_c{i}") for i, (_, cond, _) in enumerate(checks)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(extra).alias("_extra"), F.col(f"_c{i}").alias(value))
        for i, (col, _, extra) in enumerate(checks)]))
    return agg.select(F.lit(table).alias("table_name"), rows.alias("_r")).select("table_name", "_r.*")


def count_nulls(tables: Mapping[str, DataFrame], required: Sequence[tuple[str, str]]) -> DataFrame:
    """`(table_name, column_name, null_count)` for every required column."""
    parts = []
    for table in dict.fromkeys(t for t, _ in required):
        cols = [c for t, c in required if t == table]
        checks = [(c, F.col(c).isNull(), "") for c in cols]
        parts.append(_counts_per_column(table, tables[table], checks, "null_count").drop("_extra"))
    return _stack(parts)


def count_orphans(tables: Mapping[str, DataFrame],
                  foreign_keys: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """`(child_table, child_column, parent_table, orphan_rows)` per foreign key.

    Null child values are not orphans. The parent keys are de-duplicated
    before the anti-join, which Spark then plans by size.
    """
    parts = []
    for child, column, parent, parent_column in foreign_keys:
        keys = tables[parent].select(F.col(parent_column).alias(column)).distinct()
        orphans = tables[child].select(column).where(F.col(column).isNotNull()).join(keys, column, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
            F.lit(parent).alias("parent_table"), "orphan_rows"))
    return _stack(parts)


def repeated_keys(tables: Mapping[str, DataFrame], keys: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """`(table_name, key_columns, key_value, occurrences)` for key values seen more than once.

    Values are joined by '|' as text, a null written as empty; nulls compare equal.
    """
    parts = []
    for table, cols in keys:
        counted = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
        value = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        parts.append(counted.where(F.col("occurrences") > 1).select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
            value.alias("key_value"), "occurrences"))
    return _stack(parts)


def violates(declared: str, c: Column) -> Column:
    """True when a non-null value cannot be stored in the declared SQL type.

    VARCHAR(n)/CHAR(n): more than n characters. DECIMAL(p,s): after
    rounding halves away from zero to s places, more than p-s integer
    digits (infinities always violate; NaN is storable). BIGINT: not whole
    or outside 64 bits.
    """
    t = declared.upper()
    if t.startswith(("VARCHAR", "CHAR")):
        n = int(t[t.index("(") + 1:t.index(")")])
        return F.length(c) > n
    if t.startswith("DECIMAL"):
        p, s = (int(x) for x in t[t.index("(") + 1:t.index(")")].split(","))
        rounded = F.round(c.try_cast("decimal(38,12)"), s)
        # A limit of 38 digits would leave the comparison no decimals and round 999.99 up to 1000.
        too_big = F.abs(rounded) >= F.lit(10 ** (p - s)).cast("decimal(20,0)")
        return c.isNotNull() & ~F.isnan(c) & (rounded.isNull() | too_big)
    if t == "BIGINT":
        return c.isNotNull() & (F.isnan(c) | (c != F.floor(c)) | (c >= F.lit(2.0 ** 63)) | (c < F.lit(-(2.0 ** 63))))
    raise ValueError(f"unsupported declared type {declared}")


def count_type_violations(tables: Mapping[str, DataFrame],
                          declared: Sequence[tuple[str, str, str]]) -> DataFrame:
    """`(table_name, column_name, declared_type, violations)` for columns with any violation."""
    parts = []
    for table in dict.fromkeys(t for t, _, _ in declared):
        checks = [(c, violates(d, F.col(c)), d) for t, c, d in declared if t == table]
        parts.append(_counts_per_column(table, tables[table], checks, "violations")
                     .withColumnRenamed("_extra", "declared_type"))
    out = _stack(parts)
    return out.where(F.col("violations") > 0).select("table_name", "column_name", "declared_type", "violations")
