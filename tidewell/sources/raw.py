"""The raw inputs of the cleaning jobs.

The sheets, stacked weather files and per-city rental files arrive as
Parquet tables named after their source (`arrivals_sheet`,
`weather_rows`, `listing_rows`, ...), each keeping file name and line
number so that order-dependent cleaning stays exact after a shuffle.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidewell.sources.store import path_exists

RAW_TABLES = ("arrivals_sheet", "expenditure_sheet", "departures_sheet",
              "weather_rows", "listing_rows", "monthly_rows")


class RawInputs:
    """Lazy access to the raw tables of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._cache[name]

    def with_tables(self, **tables: DataFrame) -> RawInputs:
        """The same inputs, but for the tables given here."""
        inputs = RawInputs(self.spark, self.folder)
        inputs._cache = self._cache | tables
        return inputs

    def available(self, name: str) -> bool:
        """True when the source exists; a missing source is not an error here."""
        if not path_exists(self.spark, f"{self.folder}/{name}.parquet"):
            return False
        try:
            self.table(name)
            return True
        except AnalysisException:
            return False

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)
