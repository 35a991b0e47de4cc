"""Surrogate keys for small dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def surrogate_keys(distinct_values: DataFrame, order: Column, key: str) -> DataFrame:
    """Number already-distinct dimension rows 1..N without gaps in `order`.

    The input is the distinct set of a dimension (country names, months),
    whose size is bounded by its vocabulary rather than by the facts, so a
    single ordered window over it is cheap at any fact volume.
    """
    return distinct_values.withColumn(key, F.row_number().over(Window.orderBy(order)))
