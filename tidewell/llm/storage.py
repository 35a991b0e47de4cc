"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewell.session import shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that nothing else uses, below the shared folder."""
    return f"{shared_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and go on from its files.

    Later steps neither repeat the work nor depend on the executors that
    did it: the files are in the shared folder that `spark.checkpoint.dir`
    names.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
