"""Clustering of a stored table on several columns at once, along a Z-order curve.

Files sorted by one column help searches by that column only.  On the curve, rows that
are alike in all chosen columns lie together, so that each file covers a small range of
every column.  Parquet's statistics then let a search by any of them, or by several,
skip most of the data.

A column counts by rank, not by value: each of its steps holds about as many rows,
however uneven the values are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.operators.joins import broadcast_if_small
from cadastra.session import scratch_path

#: Steps for each column, as a power of two.
BITS = 10
#: What prospect searches combine: state, line of business, age and size of the company.
PROSPECT_COLUMNS = ["uf", "cnae_principal", "data_abertura", "porte_empresa"]


def steps(table: DataFrame, column: str) -> DataFrame:
    """Each value of ``column`` with its ``step``, from 0 to 2^BITS - 1, by the share of rows below it."""
    counts = table.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    # one row for each value; the chosen columns hold codes and dates
    below = Window.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    return counts.select("value", F.floor(F.coalesce(F.sum("n").over(below), F.lit(0)) * (1 << BITS) / F.sum("n").over(total)).alias("step"))


def interleaved(columns: list[str]) -> Column:
    """The bits of several steps in turn, highest first: the place on the curve."""
    bits = [F.shiftleft(F.shiftright(c, bit).bitwiseAND(F.lit(1)), bit * len(columns) + i)
            for i, c in enumerate(reversed(columns)) for bit in range(BITS)]
    return reduce(Column.bitwiseOR, bits)


def write_clustered(table: DataFrame, path: str, columns: list[str], files: int | None = None) -> None:
    """Write ``table``, which should be a stored one, to ``path`` in the order of the curve over ``columns``.

    Without ``files`` their number follows the session's shuffle partitions.  At most
    six columns fit.  No row is dropped; null values of a column lie together.
    """
    if not 0 < len(columns) * BITS < 64:
        raise ValueError(f"1 to {63 // BITS} columns are needed")
    spark, placed, places = table.sparkSession, table, []
    for i, column in enumerate(columns):
        stored = scratch_path(spark, "steps")
        steps(table, column).write.parquet(stored)
        side = spark.read.parquet(stored).select(F.col("value").alias(f"_value{i}"), F.col("step").alias(f"_step{i}"))
        placed = placed.join(broadcast_if_small(side), F.col(column).eqNullSafe(F.col(f"_value{i}")))
        places.append(f"_step{i}")
    placed = placed.select(*[F.col(f"`{c}`") for c in table.columns], interleaved(places).alias("_place"))
    spread = placed.repartitionByRange(files, "_place") if files else placed.repartitionByRange("_place")
    spread.sortWithinPartitions("_place").drop("_place").write.option("compression", "zstd").parquet(path)
