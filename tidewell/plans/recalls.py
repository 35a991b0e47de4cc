"""A current monthly table from which delivered files can be withdrawn again.

Beside the current rows, the table keeps what every file said about every
listing and month. When a supplier recalls files, the rows that came from them
give way to what was delivered before, and listing-months that no other file
knows disappear. Recalled files stay out, even if they are delivered again, so
files may be recalled one by one, together or repeatedly, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators import latest_per_key
from tidewell.plans.incremental import DELIVERY_ORDER, MONTHLY_CURRENT_COLUMNS, monthly_candidates
from tidewell.sources.store import VersionedStore

RECALLABLE_SET = "recallable_monthly"
KEY = ["listing_id", "month"]
ROW = list(dict.fromkeys(MONTHLY_CURRENT_COLUMNS + DELIVERY_ORDER))
FIGURES = ["occupancy", "revenue"]


def deliver(store: VersionedStore, monthly_rows: DataFrame) -> DataFrame:
    """Add the files of `monthly_rows` that are neither known nor recalled; returns the current rows.

    A file is delivered whole. With nothing new, nothing is written.
    """
    handles = store.latest_tables(RECALLABLE_SET)
    tables = {name: handle.read() for name, handle in handles.items()} if handles else {}
    files = monthly_rows.select("source_file").distinct()
    for known in ("files", "recalled"):
        if known in tables:
            files = files.join(tables[known], "source_file", "left_anti")
    if handles and files.isEmpty():
        return current(store)
    new_lines = monthly_rows.join(F.broadcast(files), "source_file", "left_semi") if handles else monthly_rows.where("source_file is not null")
    fresh = monthly_candidates(new_lines).select(*ROW)
    rows = tables["rows"].unionByName(fresh) if handles else fresh
    carry = {name: handles[name] for name in ("candidates", "files")} if handles else {}
    recalled = tables["recalled"] if handles else files.limit(0)
    store.publish(RECALLABLE_SET, {"candidates": fresh, "rows": latest_per_key(rows, KEY, DELIVERY_ORDER, ROW), "files": files, "recalled": recalled}, carry=carry)
    return current(store)


def current(store: VersionedStore) -> DataFrame:
    """One row per listing and month: the newest delivery that wasn't recalled."""
    return store.latest(RECALLABLE_SET)["rows"].select(*MONTHLY_CURRENT_COLUMNS, "file_mtime")


def recall(store: VersionedStore, files: DataFrame) -> DataFrame:
    """Withdraw files, given by `source_file`; returns what that changed.

    One row per listing and month whose figures came from one of them:
    'restored' if an earlier delivery takes their place, else 'removed', with the
    figures before and after. Only these rows are worked out anew. File names
    are few beside lines, so they go to the lines, which stay where they are.
    """
    handles = store.latest_tables(RECALLABLE_SET)
    tables = {name: handle.read() for name, handle in handles.items()}
    fresh = files.select("source_file").distinct().join(tables["recalled"], "source_file", "left_anti")
    before = tables["rows"].join(F.broadcast(fresh), "source_file", "left_semi")
    recalled = tables["recalled"].unionByName(fresh)
    others = tables["candidates"].join(F.broadcast(recalled), "source_file", "left_anti").join(before.select(*KEY), KEY, "left_semi")
    rows = tables["rows"]
    if not fresh.isEmpty():
        left = rows.join(F.broadcast(fresh), "source_file", "left_anti").unionByName(latest_per_key(others, KEY, DELIVERY_ORDER, ROW))
        version, _ = store.publish(RECALLABLE_SET, {"rows": left, "recalled": recalled}, carry={name: handles[name] for name in ("candidates", "files")})
        rows = store.read_version(RECALLABLE_SET, version)["rows"]
    # What took the place of recalled rows is read back, not worked out again.
    after = rows.select(*KEY, *[F.col(c).alias(f"{c}_after") for c in (*FIGURES, "file_mtime")])
    return before.join(after, KEY, "left").select(
        *KEY, F.when(F.col("file_mtime_after").isNull(), "removed").otherwise("restored").alias("outcome"),
        *[F.col(c).alias(f"{c}_before") for c in FIGURES], *[f"{c}_after" for c in (*FIGURES, "file_mtime")])
