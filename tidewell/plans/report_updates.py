"""Occupancy reports that new files update without a look at the old ones.

The reports by listing type and by rating count each listing once, in every
line and subtotal, so their figures can't simply be added up. What can be added
up is kept beside them: occupancy sums and counts per listing and country, and
the number of copies per listing and its attributes. New files are reduced to
the same form and merged, in any order, and both reports follow from the
merged tables. All of it is published together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions import rating_band
from tidewell.plans import cleaning, reports
from tidewell.sources.store import VersionedStore

REPORT_SET = "occupancy_reports"
REPORTS = {"occupancy_by_type": reports.type_lines, "occupancy_by_rating": reports.rating_lines}
LINE = ["rating_group", "country_name", "listing_type", "room_type"]
ATTRIBUTES = ["listing_type", "rating_group", "room_type"]


def _merged(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in stacked.columns if c not in keys])


def update_reports(store: VersionedStore, listing_rows: DataFrame, monthly_rows: DataFrame) -> dict[str, DataFrame]:
    """Add newly delivered files to the published reports; returns the reports.

    A file that was added before, known by its name and time, is left out; with
    no other, nothing is written. A monthly row counts once its listing is known,
    whichever comes first.
    """
    tables = store.latest(REPORT_SET)
    rows, files = {}, []
    for name, df in (("listings", listing_rows), ("monthly", monthly_rows)):
        new = df.select(F.lit(name).alias("table_name"), "source_file", "file_mtime").distinct()
        if tables:
            known = tables["files"].where(F.col("table_name") == name)
            new = new.join(known, new.columns, "left_anti")
            df = df.join(known.drop("table_name"), ["source_file", "file_mtime"], "left_anti")
        rows[name], files = df, [*files, new]
    files = reduce(DataFrame.unionByName, files)
    if tables and files.isEmpty():
        return {name: tables[name] for name in REPORTS}

    copies = cleaning.clean_listings(rows["listings"]).groupBy(
        "listing_id", "listing_type", rating_band(F.col("rating_overall")).alias("rating_group"), "room_type").agg(F.count(F.lit(1)).alias("copies"))
    facts = (cleaning.clean_monthly(rows["monthly"]).where("country is not null").groupBy("listing_id", F.col("country").alias("country_name"))
             .agg(F.coalesce(F.sum("occupancy"), F.lit(0.0)).alias("total"), F.count("occupancy").alias("n")))
    if tables:
        copies = _merged([tables["copies"], copies], ["listing_id", *ATTRIBUTES])
        facts = _merged([tables["facts"], facts], ["listing_id", "country_name"])
        files = tables["files"].unionByName(files)
    # The reports read the merged tables as written.
    version, _ = store.publish("occupancy_parts", {"copies": copies, "facts": facts})
    parts = store.latest_tables("occupancy_parts", version)
    lines = parts["facts"].read().join(parts["copies"].read(), "listing_id").select(
        "listing_id", "country_name", *ATTRIBUTES, (F.col("total") * F.col("copies")).alias("_occ_sum"), (F.col("n") * F.col("copies")).alias("_occ_n"))
    store.publish(REPORT_SET, {"files": files, **{name: report(lines) for name, report in REPORTS.items()}}, carry=parts)
    updated = store.latest(REPORT_SET)
    return {name: updated[name] for name in REPORTS}


def compared_lines(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Every line of the reports `after` with its figures and those that it had `before`, if any."""
    def lines(tables: dict[str, DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            df.select(F.lit(name).alias("report"), *[(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in LINE],
                      "avg_occupancy", "listing_count") for name, df in tables.items()])

    figures = ["avg_occupancy", "listing_count"]
    # As a struct, keys with nulls match each other.
    old = lines(before).select(F.struct("report", *LINE).alias("line"), *[F.col(c).alias(f"previous_{c}") for c in figures])
    new = lines(after).select(F.struct("report", *LINE).alias("line"), *figures)
    return new.join(old, "line", "left").select("line.*", *figures, *[f"previous_{c}" for c in figures])
