"""Even work for all cores on documents as they are stored.

Spark can't divide a row group of a Parquet file.  A corpus stored in few large
ones would be read and worked on by as many tasks, while all other cores wait.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task may hold in any case.
LEAST_ROWS = 10_000
#: Tasks for each core if rows are dealt anew.
TASKS = 4


def evenly_dealt(docs: DataFrame) -> DataFrame:
    """``docs`` as they are, or dealt anew row by row if one task holds twice its share of the rows.

    Rows are counted first, for which a stored table needs no column.
    """
    tasks = docs.groupBy(F.spark_partition_id().alias("task")).count()
    largest, total = tasks.agg(F.max("count"), F.sum("count")).first()
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if (largest or 0) <= max(LEAST_ROWS, 2 * (total or 0) / cores):
        return docs
    return docs.withColumn("_place", F.monotonically_increasing_id()).repartition(TASKS * cores, "_place").drop("_place")
