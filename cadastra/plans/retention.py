"""Retention of date-partitioned event logs.

A log is stored partitioned by ``dia`` (the event date).  Applying a
retention cut rewrites only the partition holding the cut instant (dynamic
partition overwrite keeps its rows at or after the cut) and records the
whole partitions that expired in ``_expired``; :func:`read_log` never reads
them (partition pruning).  Physical removal of expired partitions is left to
the storage's lifecycle rules, so this code never deletes data it did not
write in the same run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators.events import at
from cadastra.session import checkpointed, path_exists


def write_log(df: DataFrame, path: str, ts: str = "quando") -> None:
    """Append events to a log partitioned by event date."""
    (df.withColumn("dia", F.to_date(F.col(ts))).write.mode("append").partitionBy("dia").parquet(path))


def retention_cut(spark: SparkSession, path: str) -> _dt.datetime | None:
    """The latest cut applied to the log (None when never cut)."""
    p = f"{path}/_expired"
    if not path_exists(spark, p):
        return None
    return spark.read.schema("corte timestamp_ntz").json(p).agg(F.max("corte")).collect()[0][0]


def read_log(spark: SparkSession, path: str, ts: str = "quando") -> DataFrame:
    """The retained log: partitions before the cut are pruned, and rows of
    the cut's own day before the cut instant are filtered out."""
    df = spark.read.option("basePath", path).parquet(path)
    cut = retention_cut(spark, path)
    if cut is None:
        return df
    return df.filter((F.col("dia") >= F.lit(cut.date())) & (F.col(ts) >= at(cut)))


def apply_retention(spark: SparkSession, path: str, instant: _dt.datetime, days: int,
                    ts: str = "quando", key: str | None = None) -> DataFrame:
    """Keep rows with ``ts >= instant - days``; returns the retained log.
    With ``key``, repeated rows under one key are kept once in the rewritten
    partition."""
    cut = instant - _dt.timedelta(days=days)
    boundary = cut.date()
    log = read_log(spark, path, ts)
    part = log.filter(F.col("dia") == F.lit(boundary))
    kept = part.filter(F.col(ts) >= at(cut))
    if key:
        kept = kept.dropDuplicates([key])
    kept = checkpointed(kept)
    (kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dia").parquet(path))
    spark.createDataFrame([(cut,)], "corte timestamp_ntz").coalesce(1).write.mode("append").json(f"{path}/_expired")
    out = read_log(spark, path, ts)
    return out.dropDuplicates([key]) if key else out
