"""Row weights: how many enriched rows each establishment row becomes.

Counting questions over the enriched table ("how many rows per state") do
not need the company and tax columns, only the number of company rows and
tax rows of each root.  Those counts are pre-aggregated per root (map-side
partial aggregation, one row per root) and joined 1:1, so no row fan-out is
shuffled.  ``peso = max(1, company rows) * max(1, tax rows)`` equals the
number of rows the left joins would produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_per_root(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias(name))


def with_weight(est: DataFrame, empresas: DataFrame, simples: DataFrame) -> DataFrame:
    """Add ``peso`` (enriched rows per establishment row) to ``est``.

    Establishment rows are first collapsed per distinct combination of their
    columns (all branches of a chain in one city become one row carrying
    their count), so the join shuffles at most one row per such group.
    """
    grouped = est.groupBy(*est.columns).agg(F.count(F.lit(1)).alias("_n_rows"))
    emp = rows_per_root(empresas, "_n_empresas")
    tax = rows_per_root(simples, "_n_simples")
    out = grouped.join(emp, "cnpj_basico", "left").join(tax, "cnpj_basico", "left")
    peso = (F.col("_n_rows") * F.coalesce(F.col("_n_empresas"), F.lit(1))
            * F.coalesce(F.col("_n_simples"), F.lit(1)))
    return out.withColumn("peso", peso.cast("long")).drop("_n_empresas", "_n_simples", "_n_rows")
