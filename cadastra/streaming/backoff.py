"""Login backoff of every attempt, as attempts arrive.

The failures of an attempt's user or address in the hour before decide whether it
was blocked.  Failures are kept in a log by day.  Each micro-batch reads the days
that its attempts look back on and counts by key and hour, like the batch job, so
neither a busy account nor an idle one leaves anything in memory.

However late an attempt arrives, it is judged by the failures known by then.
Results that are already written don't change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators.events import WINDOW_SECONDS, backoff_per_attempt
from cadastra.session import path_exists
from cadastra.streaming.common import latest_per_key, run_until_caught_up, write_batch

RESULT_SCHEMA = "id long, falhas long, bloqueada boolean"
FAILURE_SCHEMA = "usuario string, ip string, quando timestamp_ntz, sucesso int, dia string, batch long"


def earlier_failures(attempts: DataFrame, path: str, batch_id: int) -> DataFrame | None:
    """Stored failures of the days that ``attempts`` look back on, from batches before ``batch_id``."""
    spark = attempts.sparkSession
    if not path_exists(spark, path):
        return None
    seen = F.array("quando", F.col("quando") - F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS"))
    days = attempts.select(F.explode(seen).alias("t")).select(F.date_format("t", "yyyy-MM-dd").alias("dia")).distinct().collect()
    return spark.read.schema(FAILURE_SCHEMA).parquet(path).filter(F.col("dia").isin([d.dia for d in days]) & (F.col("batch") < batch_id))


def backoff_handler(state: str) -> Callable[[DataFrame, int], None]:
    """Writes results and failures of a micro-batch below ``state``; a batch that is run again replaces its own."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        attempts = batch.select("id", "usuario", "ip", F.col("quando").cast("timestamp_ntz").alias("quando"), "sucesso").persist()
        write_batch(backoff_per_attempt(attempts, earlier_failures(attempts, f"{state}/failures", batch_id)), f"{state}/attempts", batch_id)
        failures = attempts.filter("sucesso = 0").select("usuario", "ip", "quando", "sucesso", F.date_format("quando", "yyyy-MM-dd").alias("dia"),
                                                         F.lit(batch_id).cast("long").alias("batch"))
        (failures.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dia", "batch").parquet(f"{state}/failures"))
        attempts.unpersist()

    return handle


def run_backoff(attempts_stream: DataFrame, state: str, checkpoint: str) -> None:
    run_until_caught_up(attempts_stream, backoff_handler(state), checkpoint, "append")


def backoff_results(spark: SparkSession, state: str) -> DataFrame:
    return latest_per_key(spark, f"{state}/attempts", ["id"], RESULT_SCHEMA)
