"""Join helpers: broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast.  Dimension tables of
# the registry (municipalities ~5.6k, activities ~1.4k codes) sit far below;
# anything derived from the big tables is only broadcast when it proves
# small at run time.
BROADCAST_MAX_ROWS = 200_000


def bounded_rows(df: DataFrame, max_rows: int) -> int:
    """Number of rows of ``df``, or ``max_rows + 1`` if there are more.

    Counted anew at each call, as a landed table may grow under its name.
    """
    return min(df.count(), max_rows + 1)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    Beyond the bound the plain DataFrame is returned and the optimizer falls
    back to a shuffled join (with AQE skew splitting).
    """
    return F.broadcast(df) if bounded_rows(df, max_rows) <= max_rows else df


def only_keys_of(rows: DataFrame, column: str, *tables: DataFrame, max_keys: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, ...]:
    """``tables`` for a join with ``rows`` on ``column``, without the rows that can't match.

    A few keys are broadcast, so that large tables are filtered where they are read
    and hardly shuffled; with more than ``max_keys`` the tables stay as they are.
    """
    keys = rows.select(column).distinct()
    if bounded_rows(keys, max_keys) > max_keys:
        return tables
    return tuple(t.join(F.broadcast(keys), column, "left_semi") for t in tables)
