"""Continuous ingest of monthly delivery files.

New files in a landing folder are read as a file stream in arrival
(modification time) order. Each micro-batch is cleaned: lines that fail
cleaning go to a quarantine table and the rest are upserted into the
current monthly table, one row per (listing, month) holding the newest
delivery. Progress is kept in a checkpoint folder, and every merge is
committed together with the quarantine and the list of applied files, so a
batch replayed after a stop is applied once: both tables end the same
whether or not the job was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tidewell.functions import valid_year_month, year_month
from tidewell.plans import incremental
from tidewell.plans.cleaning import bad_line_reasons
from tidewell.sources.store import VersionedStore

# Columns of a delivered monthly file line, with its file name and delivery time.
MONTHLY_LINE_SCHEMA = StructType([
    StructField("line_no", LongType()),
    StructField("file_mtime", TimestampType()),
    StructField("listing_id", StringType()),
    StructField("country", StringType()),
    StructField("city", StringType()),
    StructField("date", StringType()),
    StructField("vacant_days", IntegerType()),
    StructField("reserved_days", IntegerType()),
    StructField("length_of_stay_avg", DoubleType()),
    StructField("occupancy", DoubleType()),
    StructField("rate_avg", DoubleType()),
    StructField("native_revenue", DoubleType()),
    StructField("revenue", DoubleType()),
    StructField("surplus", StringType()),
    StructField("source_file", StringType()),
])

CURRENT_TABLE = "stream_current_monthly"
QUARANTINE_TABLE = "quarantine"


def stream_bad_lines(batch: DataFrame) -> DataFrame:
    """Lines the current table cannot take, with the first failing reason."""
    reasons = bad_line_reasons(batch, None)
    month_ok = valid_year_month(year_month(F.col("date")))
    bad_month = (batch.where(F.col("surplus").isNull() & ~month_ok)
                 .select("source_file", "line_no", F.lit("bad_month").alias("reason")))
    return reasons.unionByName(bad_month).dropDuplicates(["source_file", "line_no"])


def apply_batch(store: VersionedStore, batch: DataFrame) -> None:
    """Upsert one micro-batch into the current table and quarantine its bad lines.

    Both tables and the list of applied files change in one commit. What was
    applied before, by file name and content, is skipped, so a replayed batch
    changes nothing, while further lines of a known file are merged. Only the
    data months the batch touches are rewritten.
    """
    current = incremental.CurrentTable(store, CURRENT_TABLE, ["listing_id", "month"],
                                       incremental.MONTHLY_CURRENT_COLUMNS, part_by="month")
    handles = store.latest_tables(CURRENT_TABLE)
    batch = batch.persist()
    try:
        files = incremental.file_digests(batch)
        if handles:
            files = files.join(handles["files"].read(), ["source_file", "digest"], "left_anti")
        if files.isEmpty():
            return
        fresh = batch.join(F.broadcast(files), "source_file", "left_semi")
        bad = stream_bad_lines(fresh)
        if handles:
            bad = bad.join(handles[QUARANTINE_TABLE].read(), ["source_file", "line_no"], "left_anti")
        current.apply(handles, incremental.monthly_candidates(fresh), files, {QUARANTINE_TABLE: bad})
    finally:
        batch.unpersist()


def monthly_stream(spark: SparkSession, landing: str, max_files_per_trigger: int) -> DataFrame:
    """The landing folder as a stream of monthly lines, oldest files first."""
    return (spark.readStream.schema(MONTHLY_LINE_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def run_monthly_ingest(spark: SparkSession, landing: str, store: VersionedStore, checkpoint: str,
                       max_files_per_trigger: int = 8, available_now: bool = True,
                       processing_time: str | None = None):
    """Start the ingest; with `available_now` it processes what has landed and stops.

    Returns the started `StreamingQuery` (already finished when `available_now`).
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(store, batch)

    writer = (monthly_stream(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 second")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_monthly(store: VersionedStore) -> DataFrame:
    """The current monthly table the ingest maintains."""
    tables = store.latest(CURRENT_TABLE)
    return tables["rows"].select(*incremental.MONTHLY_CURRENT_COLUMNS, "file_mtime")


def quarantined_lines(store: VersionedStore) -> DataFrame:
    """`(source_file, line_no, reason)` of every line the ingest could not take."""
    return store.latest(CURRENT_TABLE)[QUARANTINE_TABLE]
