"""Current tables kept up to date from new deliveries.

Each current table keeps the names and content digests of the files it has
merged, and a merge takes only files that are new or have changed. Merging is
a keyed aggregation that keeps the newest row per key (latest file time, then
greater file name, then greater line), which is idempotent and independent of the order files are merged in, so replaying
a merge after a failure cannot change the result.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators import latest_per_key
from tidewell.plans import audits, cleaning
from tidewell.session import shared_root
from tidewell.sources.store import VersionedStore

DELIVERY_ORDER = ["file_mtime", "source_file", "line_no"]
LISTING_STATE = [c for c in cleaning.LISTING_COLUMNS if c != "listing_id"]
MONTHLY_CURRENT_COLUMNS = ["listing_id", "month"] + [c for c in cleaning.MONTHLY_COLUMNS
                                                     if c not in ("listing_id", "date")]


def file_digests(rows: DataFrame) -> DataFrame:
    """`source_file` and a `digest` of the file's lines, whatever their order.

    The digests are written to the shared folder at once, so that a merge,
    which compares them several times, hashes its input only once.
    """
    shared_root(rows.sparkSession)
    return (rows.groupBy("source_file").agg(F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")).alias("digest"))
            .checkpoint(eager=True))


def delivered(rows: DataFrame, applied: DataFrame | None) -> tuple[DataFrame, DataFrame, bool]:
    """The rows to merge, the digests of their files, and whether to start afresh.

    Files whose content was applied before are left out. If a file has changed
    since and `rows` still holds every file applied so far, the result is
    rebuilt from all of them, so lines that the file no longer has disappear.
    """
    files = file_digests(rows)
    if applied is None:
        return rows, files, True
    if "digest" not in applied.columns:
        applied = applied.withColumn("digest", F.lit(None).cast("decimal(30,0)"))
    fresh = (files.join(applied.where("digest is null").select("source_file"), "source_file", "left_anti")
             .join(applied.select("source_file", "digest"), ["source_file", "digest"], "left_anti"))
    changed = not fresh.join(applied, "source_file", "left_semi").isEmpty()
    if changed and applied.join(files, "source_file", "left_anti").isEmpty():
        return rows, files, True
    return rows.join(F.broadcast(fresh.select("source_file")), "source_file", "left_semi"), fresh, False


def merge_latest(current: DataFrame | None, candidates: DataFrame, keys: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """Newest row per key over the current table and new candidates."""
    keep = list(dict.fromkeys(list(keys) + list(columns) + DELIVERY_ORDER))
    rows = candidates.select(*keep)
    if current is not None:
        rows = current.select(*keep).unionByName(rows)
    return latest_per_key(rows, keys, DELIVERY_ORDER, keep)


PART = "_part"
SAFE_PART_VALUE = re.compile(r"^[0-9A-Za-z_.-]+$")


class CurrentTable:
    """A keyed current table in a `VersionedStore`, with its applied-file list.

    With `part_by` (a column every key determines, such as the data month)
    the table is stored one folder per value, and a merge reads and rewrites
    only the values that new rows touch; the other folders are carried into
    the new version unchanged.
    """

    def __init__(self, store: VersionedStore, name: str, keys: Sequence[str], columns: Sequence[str],
                 part_by: str | None = None):
        self.store, self.name, self.keys, self.columns = store, name, list(keys), list(columns)
        self.part_by = part_by

    def current(self) -> tuple[DataFrame | None, DataFrame | None]:
        tables = self.store.latest(self.name)
        if tables is None:
            return None, None
        return tables["rows"], tables["files"]

    def merge(self, raw_rows: DataFrame, to_candidates) -> DataFrame:
        """Apply the files of `raw_rows` that are new or have changed; return the table.

        With no such file nothing is written and the current version is returned.
        """
        handles = self.store.latest_tables(self.name)
        files = handles["files"].read() if handles else None
        fresh, fresh_files, afresh = delivered(raw_rows, files)
        if fresh_files.isEmpty():
            if handles is None:
                return merge_latest(None, to_candidates(fresh), self.keys, self.columns).select(*self.columns, "file_mtime")
            return self.read()
        self.apply(None if afresh else handles, to_candidates(fresh), fresh_files)
        return self.read()

    def apply(self, handles, candidates: DataFrame, fresh_files: DataFrame,
              appended: Mapping[str, DataFrame] | None = None) -> None:
        """Merge candidates of newly applied files and publish the new version.

        Rows of `appended` tables are added to those tables in the same commit.
        """
        added = {**(appended or {}), "files": fresh_files}
        carry = {name: handles[name] for name in added if handles and name in handles}
        if self.part_by is None:
            previous = handles["rows"].read() if handles else None
            merged = merge_latest(previous, candidates, self.keys, self.columns)
            self.store.publish(self.name, {"rows": merged, **added}, carry=carry)
            return
        touched = sorted(r[0] for r in candidates.select(self.part_by).distinct().collect())
        if not all(v is not None and SAFE_PART_VALUE.match(str(v)) for v in touched):
            raise ValueError(f"{self.part_by} values must be plain path-safe text")
        old_parts = handles["rows"].paths if handles else []
        value_of = {p: p.rsplit(f"{PART}=", 1)[-1] for p in old_parts}
        kept = [p for p in old_parts if value_of[p] not in set(map(str, touched))]
        redo = [p for p in old_parts if value_of[p] in set(map(str, touched))]
        previous = self.store.spark.read.schema(handles["rows"].read().schema).parquet(*redo) if redo else None
        merged = merge_latest(previous, candidates, self.keys, self.columns).withColumn(PART, F.col(self.part_by))
        if kept:
            carry["rows"] = kept
        # With no row at all, the empty table itself is recorded.
        parts = {"rows": [f"{PART}={v}" for v in touched]} if touched or kept else {}
        self.store.publish(self.name, {"rows": merged, **added}, carry=carry,
                           partition_by={"rows": [PART]}, parts=parts)

    def read(self) -> DataFrame:
        rows, _ = self.current()
        return rows.select(*self.columns, "file_mtime")


def listing_candidates(rows: DataFrame) -> DataFrame:
    return audits.listing_candidates(rows)


def monthly_candidates(rows: DataFrame) -> DataFrame:
    """Monthly lines to pick the newest from; copies of a line may stay, as only one row per key is kept."""
    return audits.dated_monthly_lines(rows)


def latest_months(monthly_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The given columns of each listing-month's newest delivery; only they are moved and sorted."""
    return merge_latest(None, monthly_candidates(monthly_rows), ["listing_id", "month"], columns)


def listing_latest(store: VersionedStore, listing_rows: DataFrame) -> DataFrame:
    """Upsert listing scrapes into the current listing table (one row per listing id)."""
    table = CurrentTable(store, "current_listings", ["listing_id"], cleaning.LISTING_COLUMNS)
    return table.merge(listing_rows, cleaning.clean_listing_rows)


def monthly_latest(store: VersionedStore, monthly_rows: DataFrame) -> DataFrame:
    """Upsert monthly deliveries into the current monthly table (one row per listing and month)."""
    table = CurrentTable(store, "current_monthly", ["listing_id", "month"], MONTHLY_CURRENT_COLUMNS,
                         part_by="month")
    return table.merge(monthly_rows, monthly_candidates)


# --------------------------------------------------------------------------- history

def listing_versions(candidates: DataFrame) -> DataFrame:
    """Versions of each listing: a candidate opens a version when its state
    differs from the previous candidate's (null equals null).

    The candidates are range-partitioned on (listing, delivery order), so a
    listing with very many scrapes is split over several partitions
    ("chunks") instead of landing in one task. Version starts are found
    within each chunk, the border between consecutive chunks of a listing
    is checked through a small per-chunk summary, and version numbers are
    the per-chunk counts of starts carried forward. The end of a version
    comes from a join on (listing, version + 1), which has unique keys.
    """
    spark = candidates.sparkSession
    shared_root(spark)
    chunks_wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                        spark.sparkContext.defaultParallelism)
    state = F.struct(*[F.col(c) for c in LISTING_STATE])
    # The chunk of a row is where range partitioning put it; the range bounds
    # come from a sample, so the assignment is written once (a reliable
    # checkpoint in the shared folder) and every later step reads the same one.
    ranged = (candidates.repartitionByRange(chunks_wanted, "listing_id", *DELIVERY_ORDER)
              .withColumn("_chunk", F.spark_partition_id())
              .withColumn("_state", state)
              .checkpoint(eager=True))
    in_chunk = Window.partitionBy("listing_id", "_chunk").orderBy(*DELIVERY_ORDER)
    rows = ranged.withColumn("_prev", F.lag("_state").over(in_chunk))

    per_chunk = Window.partitionBy("listing_id").orderBy("_chunk")
    borders = (rows.groupBy("listing_id", "_chunk")
               .agg(F.max(F.struct(*[F.col(c) for c in DELIVERY_ORDER], F.col("_state"))).alias("_last"))
               .withColumn("_before", F.lag(F.col("_last")["_state"]).over(per_chunk))
               .select("listing_id", "_chunk", "_before"))
    first_in_chunk = F.col("_prev").isNull()
    opens = F.when(first_in_chunk, F.col("_before").isNull() | ~F.col("_state").eqNullSafe(F.col("_before"))) \
             .otherwise(~F.col("_state").eqNullSafe(F.col("_prev")))
    flagged = rows.join(borders, ["listing_id", "_chunk"]).withColumn("_new", opens.cast("int"))

    offsets = (flagged.groupBy("listing_id", "_chunk").agg(F.sum("_new").alias("_starts"))
               .withColumn("_offset", F.coalesce(F.sum("_starts").over(
                   per_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("listing_id", "_chunk", "_offset"))
    numbered = (flagged.join(offsets, ["listing_id", "_chunk"])
                .withColumn("version", (F.col("_offset") + F.sum("_new").over(
                    in_chunk.rowsBetween(Window.unboundedPreceding, 0))).cast("int")))

    first = numbered.groupBy("listing_id", "version").agg(
        F.min(F.struct(*[F.col(c) for c in DELIVERY_ORDER], *[F.col(c) for c in LISTING_STATE])).alias("_v"))
    versions = first.select("listing_id", "version", F.col("_v.file_mtime").alias("valid_from"),
                            *[F.col(f"_v.{c}").alias(c) for c in LISTING_STATE])
    following = versions.select("listing_id", (F.col("version") - 1).alias("version"),
                                F.col("valid_from").alias("valid_to"))
    return (versions.join(following, ["listing_id", "version"], "left")
            .select("listing_id", "version", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), *LISTING_STATE))


HISTORY_SET = "listing_versions"
HISTORY_COLUMNS = ["listing_id", "version", "valid_from", "valid_to", "is_current"] + LISTING_STATE


def merge_history(store: VersionedStore, listing_rows: DataFrame) -> DataFrame:
    """Merge new scrapes into the listing history, closing superseded versions.

    The candidate log of applied files is kept beside the history; only
    listings touched by new files are re-derived, from their full log, so
    a late file that falls between earlier scrapes still lands in order.
    """
    name = HISTORY_SET
    tables = store.latest(name)
    files = tables["files"] if tables else None
    fresh, fresh_files, afresh = delivered(listing_rows, files)
    if fresh_files.isEmpty() and tables is not None:
        return tables["history"].select(*HISTORY_COLUMNS)
    tables = None if afresh else tables
    keep = ["listing_id"] + LISTING_STATE + DELIVERY_ORDER
    new_cand = listing_candidates(fresh).select(*keep)
    if tables is None:
        log, history = new_cand, listing_versions(new_cand)
    else:
        log = tables["log"].select(*keep).unionByName(new_cand)
        touched = new_cand.select("listing_id").distinct()
        redo = listing_versions(log.join(touched, "listing_id", "left_semi"))
        kept = tables["history"].join(touched, "listing_id", "left_anti")
        history = kept.select(*HISTORY_COLUMNS).unionByName(redo.select(*HISTORY_COLUMNS))
        files = files.unionByName(fresh_files, allowMissingColumns=True)
    store.publish(name, {"log": log, "history": history,
                         "files": fresh_files if tables is None else files})
    return store.latest(name)["history"].select(*HISTORY_COLUMNS)
