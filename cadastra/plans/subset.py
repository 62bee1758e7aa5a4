"""Import only some states: a development or regional installation.

The establishments of the chosen states are kept in the full landed layout;
companies and tax rows stay complete (a root's company row is needed
whatever its establishments' state).  Gate thresholds are parameters, so a
subset can pass a gate sized for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalized_states(states: list[str]) -> list[str]:
    return sorted({s.strip().upper() for s in states if s and s.strip()})


def subset_establishments(est: DataFrame, states: list[str]) -> DataFrame:
    return est.filter(F.col("uf").isin(normalized_states(states)))


def write_subset(est: DataFrame, others: dict[str, DataFrame], states: list[str], target: str) -> None:
    """Write a landing folder holding the subset (same table names and layout),
    from which a refresh can run.  ``others`` are the remaining landed tables by name."""
    for name, df in {"estabelecimentos": subset_establishments(est, states), **others}.items():
        df.write.mode("errorifexists").parquet(f"{target}/{name}.parquet")
