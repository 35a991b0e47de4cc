"""Reusable DataFrame operators: reshaping, ordered de-duplication, keys,
slicing filters and labelled roll-ups."""

from tidewell.operators.dedupe import first_per_key, latest_per_key
from tidewell.operators.keys import surrogate_keys
from tidewell.operators.reshape import forward_fill, unpivot_columns, year_columns
from tidewell.operators.rollup import RollupKey, labelled_rollup, slice_filter

__all__ = [
    "RollupKey", "first_per_key", "forward_fill", "labelled_rollup",
    "latest_per_key", "slice_filter", "surrogate_keys", "unpivot_columns", "year_columns",
]
