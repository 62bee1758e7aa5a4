"""Shared streaming helpers: sources over landed tables and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadastra.session import is_folder, path_exists
from cadastra.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one landed table, ``<name>.parquet`` in ``tables_dir``: a single file
    or a folder, in which new files arrive as new micro-batches."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name) or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent per-batch write: replaces the ``batch=<id>`` partition."""
    (df.withColumn("batch", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, output_mode: str = "update") -> StreamingQuery:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """For a per-batch result table, the row of the newest batch per key."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema + ", batch long").parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch")
