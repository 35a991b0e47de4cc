"""The warehouse under its declared schema: what breaks it is set aside, not loaded.

Tables are judged in the order of their references, so a listing that is
rejected takes its monthly rows along. Every row of a table ends up either in
the table, with the declared column types, or among its rejected rows with the
first reason that applies:

* `null`: a required column is null (or NaN);
* `type`: a text is too long, or a number, rounded to the type's places, too large;
* `foreign_key`: a row that it refers to isn't loaded;
* `duplicate_key`: another row with its key is loaded - the one delivered last.

All tables and their rejected rows are published together.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidewell.functions import nan_to_null
from tidewell.operators.quality import violates
from tidewell.plans.checks import DECLARED_TYPES, FOREIGN_KEYS, REQUIRED_COLUMNS, UNIQUE_KEYS
from tidewell.plans.cleaning import LINEAGE
from tidewell.plans.warehouse import Staged, Warehouse, dim_listing, fact_monthly
from tidewell.sources.store import VersionedStore

DECLARED_SET, JUDGED_SET, SETTLED_SET = "declared_warehouse", "judged_rows", "settled_rows"
REJECTED = "_rejected"
OUTCOME_SCHEMA = StructType([StructField("table_name", StringType()), StructField("outcome", StringType()), StructField("row_count", LongType())])


def does_not_fit(declared: str, c: Column) -> Column:
    """True when a value can't be stored in the declared type even after rounding to its places."""
    if declared == "BIGINT":
        return (c >= F.lit(2.0**63)) | (c < F.lit(-(2.0**63)))
    return violates(declared, c)


def as_declared(declared: str, c: Column) -> Column:
    """A value that fits, in the declared type; halves round away from zero."""
    if declared == "BIGINT":
        # From 2**52 on, doubles have no fractions left to round.
        return F.when(F.abs(c) < 2.0**52, F.round(c.try_cast("decimal(38,12)"), 0)).otherwise(c).cast("bigint")
    places = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", declared)
    return F.round(c.try_cast("decimal(38,12)"), int(places[2])).try_cast(declared) if places else c


def judge(name: str, rows: DataFrame, loaded: dict[str, DataFrame], order: Sequence[str], store: VersionedStore) -> tuple[DataFrame, DataFrame]:
    """The rows of one table that may be loaded, and the others with their `reason`.

    Of rows with equal keys, the one with the greatest `order` is loaded. The
    choice is an aggregation, so a key with very many rows is no burden.
    """
    columns = [c for c in rows.columns if c not in order]
    rows = rows.select(*[nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name) for f in rows.schema.fields])
    missing = F.lit(False)
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child == name:
            known = loaded[parent].select(F.col(parent_column).alias(column), F.lit(True).alias(f"_{column}"))
            rows = rows.join(known, column, "left")
            missing = missing | F.col(f"_{column}").isNull()
    empty = F.greatest(*[F.col(c).isNull() for t, c in REQUIRED_COLUMNS if t == name], F.lit(False))
    large = F.greatest(*[F.coalesce(does_not_fit(d, F.col(c)), F.lit(False)) for t, c, d in DECLARED_TYPES if t == name], F.lit(False), F.lit(False))
    reason = F.when(empty, "null").when(large, "type").when(missing, "foreign_key")
    version, _ = store.publish(f"{JUDGED_SET}_{name}", {name: rows.select(*columns, *order, reason.alias("reason"), F.monotonically_increasing_id().alias("_row"))})
    judged = store.read_version(f"{JUDGED_SET}_{name}", version)[name]

    key = next(columns for table, columns in UNIQUE_KEYS if table == name)
    chosen = (judged.where("reason is null").groupBy(*key).agg(F.max(F.struct(*order, "_row")).alias("_last"))
              .select(F.col("_last._row").alias("_row"), F.lit(True).alias("_chosen")))
    # The loaded and the rejected rows, and the tables that refer to them, all read this.
    version, _ = store.publish(f"{SETTLED_SET}_{name}", {name: judged.join(chosen, "_row", "left")})
    settled = store.read_version(f"{SETTLED_SET}_{name}", version)[name]
    types = {c: d for t, c, d in DECLARED_TYPES if t == name}
    fit = settled.where("_chosen").select(*[as_declared(types[c], F.col(c)).alias(c) if c in types else F.col(c) for c in columns])
    return fit, settled.where("_chosen is null").select(*columns, F.coalesce("reason", F.lit("duplicate_key")).alias("reason"))


def load_declared_warehouse(spark: SparkSession, staged: Staged, store: VersionedStore) -> DataFrame:
    """Publish the six tables under their declared schema; `(table_name, outcome, row_count)`.

    `staged` needs the lineage columns of listings and monthly rows. The
    rejected rows of a table are published as `<table>_rejected`.
    """
    wh = Warehouse.build(staged)
    tables = wh.tables() | {"airbnb_listing": dim_listing(staged, wh.country, LINEAGE),
                            "monthly_airbnb": fact_monthly(staged, wh.country, wh.date, LINEAGE)}
    loaded: dict[str, DataFrame] = {}
    rejected: dict[str, DataFrame] = {}
    for name, rows in tables.items():
        order = ["file_mtime", "source_file", "line_no"] if "file_mtime" in rows.columns else []
        loaded[name], rejected[name + REJECTED] = judge(name, rows, loaded, order, store)
    version, counts = store.publish(DECLARED_SET, loaded | rejected)
    wh.release()
    out = spark.createDataFrame([(name, "loaded", counts[name]) for name in loaded if counts[name]], OUTCOME_SCHEMA)
    written = store.read_version(DECLARED_SET, version)
    for name in loaded:
        if counts[name + REJECTED]:
            out = out.unionByName(written[name + REJECTED].groupBy(F.col("reason").alias("outcome")).agg(F.count(F.lit(1)).alias("row_count"))
                                  .withColumn("table_name", F.lit(name)))
    return out
