"""Size-checked broadcast of lookup tables.

Lookup sides (the cell list, per-cell multiplicities) are small compared
with the fact tables, but they still grow with the network.  A side is
broadcast only after counting, with a bounded scan, that it holds at most
``max_rows`` rows; beyond that the join is left to Spark's planner, which
picks a shuffle join (and adaptive execution may still broadcast it at
run time from measured sizes).

The bound defaults to ``DEFAULT_MAX_ROWS`` and can be set per session with
the ``cellscope.lookup.broadcastMaxRows`` configuration key.

When the lookup is too large to broadcast, the fact rows are first combined
per (join key, group key) — map-side, like any aggregate — so a cell
carrying a large share of all records reaches the shuffle join as a few
pre-summed rows rather than as all of its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 2_000_000
MAX_ROWS_KEY = "cellscope.lookup.broadcastMaxRows"


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when df has at most ``max_rows`` rows (a scan of at most max_rows + 1 rows)."""
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get(MAX_ROWS_KEY, str(DEFAULT_MAX_ROWS)))
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``F.broadcast(df)`` when df has at most ``max_rows`` rows, else df."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
