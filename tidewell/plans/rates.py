"""How occupancy responds to the nightly rate, apart from season and lasting differences.

A least-squares fit with an effect per listing and per calendar month. There
may be any number of listings, but only as many months as the calendar has, so
listings are taken out by their means, and what remains is one small system of
equations per country, over its months. Spark sums up the system; solving it is
exact, without iterations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions import nan_to_null

# Rates whose mean squared remainder is below this follow from listing and month alone.
UNDETERMINED = 1e-12


def _solved(months: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Solves the months' equations; one month of each connected group is fixed at zero, as only differences count."""
    free, unseen = [], set(range(len(months)))
    while unseen:
        todo = [unseen.pop()]
        while todo:
            near = unseen.intersection(np.flatnonzero(months[todo.pop()]).tolist())
            unseen -= near
            todo += near
            free += near
    solution = np.zeros_like(sides)
    if free:
        solution[free] = np.linalg.solve(months[np.ix_(free, free)], sides[free])
    return solution


def _response(sums: pd.DataFrame) -> float | None:
    """The coefficient from the sums of one country, one line per pair of months that share a listing."""
    labels, places = np.unique(np.concatenate([sums["one"], sums["other"]]).astype(str), return_inverse=True)
    one, other = places[:len(sums)], places[len(sums):]
    months = np.zeros((len(labels), len(labels)))
    months[one, other] = months[other, one] = -sums["shared"]
    np.fill_diagonal(months, 0)
    np.fill_diagonal(months, -months.sum(1))
    same = one == other
    sides = np.zeros((len(labels), 2))
    sides[one[same]] = sums.loc[same, ["rate", "occupancy"]]
    rate_effects = _solved(months, sides[:, :1])[:, 0]
    left = sums["rate_rate"].sum() - rate_effects @ sides[:, 0]
    if left < UNDETERMINED * sums["rows"].sum():
        return None
    return float((sums["rate_occupancy"].sum() - rate_effects @ sides[:, 1]) / left)


def rate_response(current: DataFrame) -> DataFrame:
    """Per country: `rows`, `listings` and `response`, the change of occupancy per unit of the rate's logarithm.

    `current` holds one row per listing and month. Rows without an occupancy or
    a positive, finite rate take no part. `response` is null where listing and
    month alone explain all rates. Countries are compared exactly; a missing
    country counts as one of its own.
    """
    occupancy, rate = (nan_to_null(F.col(c)) for c in ("occupancy", "rate_avg"))
    finite = (F.abs(occupancy) < float("inf")) & (rate > 0) & (rate < float("inf"))
    listings = (current.where(finite).groupBy("country", "listing_id").agg(
        F.collect_list(F.struct("month", F.log("rate_avg").alias("rate"), "occupancy")).alias("months"),
        F.avg(F.log("rate_avg")).alias("mean_rate"), F.avg("occupancy").alias("mean_occupancy")))
    pairs = (listings.select("*", F.posexplode("months").alias("place", "one"))
             .select("*", F.explode(F.filter("months", lambda m: m["month"] >= F.col("one.month"))["month"]).alias("other")))
    same = F.col("one.month") == F.col("other")
    rate, occupancy = F.col("one.rate") - F.col("mean_rate"), F.col("one.occupancy") - F.col("mean_occupancy")
    sums = pairs.groupBy("country", F.col("one.month").alias("one"), "other").agg(
        F.sum(1 / F.size("months")).alias("shared"), F.count_if(same).alias("rows"), F.count_if(same & (F.col("place") == 0)).alias("listings"),
        *[F.sum(F.when(same, value).otherwise(0.0)).alias(name) for name, value in (
            ("rate", rate), ("occupancy", occupancy), ("rate_rate", rate * rate), ("rate_occupancy", rate * occupancy))])

    def fitted(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"country": [key[0]], "rows": [rows["rows"].sum()], "listings": [rows["listings"].sum()],
                             "response": pd.array([_response(rows)], "Float64")})

    return sums.groupBy("country").applyInPandas(fitted, "country string, rows long, listings long, response double")
