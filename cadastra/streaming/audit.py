"""Streaming audit summaries and brute-force watch.

Both are event-time sliding-window counts with a watermark, so state for
windows older than the watermark is dropped; repeated audit rows (copies
under one id) are removed within the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.streaming.common import latest_per_key, run_until_caught_up, write_batch

AUDIT_SCHEMA = "tipo string, inicio timestamp_ntz, fim timestamp_ntz, n long"
THROTTLE_SCHEMA = "chave_tipo string, chave string, inicio timestamp_ntz, fim timestamp_ntz, falhas long"

def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def instant(wall_clock_utc):
    """UTC wall-clock time (``timestamp_ntz``) as an instant (``timestamp``),
    whatever the session time zone; watermarks need instants."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), wall_clock_utc.cast("timestamp_ntz")))


def wall_clock(ts):
    """An instant back to UTC wall-clock time (``timestamp_ntz``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())


def audit_window_counts(events: DataFrame, watermark: str = "3 days", length: str = "24 hours",
                        slide: str = "1 hour") -> DataFrame:
    """Events per type in sliding windows (streaming or batch input)."""
    ev = events.withColumn("quando", instant(F.col("quando")))
    w = F.window("quando", length, slide)
    dedup = ev.withWatermark("quando", watermark).dropDuplicatesWithinWatermark(["id"]) \
        if ev.isStreaming else ev.dropDuplicates(["id"])
    return (dedup.groupBy(w.alias("w"), "tipo").agg(F.count(F.lit(1)).alias("n"))
            .select("tipo", wall_clock(F.col("w.start")).alias("inicio"), wall_clock(F.col("w.end")).alias("fim"), "n"))


def failure_window_counts(attempts: DataFrame, watermark: str = "2 hours", length: str = "1 hour",
                          slide: str = "1 minute", threshold: int = 5) -> DataFrame:
    """Failed logins per trimmed user and per address in sliding windows,
    keeping windows with at least ``threshold`` failures."""
    a = attempts.withColumn("quando", instant(F.col("quando")))
    if a.isStreaming:
        a = a.withWatermark("quando", watermark)
    keys = F.array(
        F.when(F.trim("usuario") != "", F.struct(F.lit("usuario").alias("chave_tipo"),
                                                  F.trim("usuario").alias("chave"))),
        F.when(F.col("ip") != "", F.struct(F.lit("ip").alias("chave_tipo"), F.col("ip").alias("chave"))))
    fails = (a.filter(F.col("sucesso") == 0)
             .select("quando", F.explode(F.filter(keys, lambda k: k.isNotNull())).alias("k"))
             .select("quando", "k.chave_tipo", "k.chave"))
    w = F.window("quando", length, slide)
    return (fails.groupBy("chave_tipo", "chave", w.alias("w")).agg(F.count(F.lit(1)).alias("falhas"))
            .filter(F.col("falhas") >= threshold)
            .select("chave_tipo", "chave", wall_clock(F.col("w.start")).alias("inicio"),
                    wall_clock(F.col("w.end")).alias("fim"), "falhas"))


def run_counts(counts: DataFrame, out: str, checkpoint: str) -> None:
    run_until_caught_up(counts, lambda df, bid: write_batch(df, out, bid), checkpoint, "update")


def audit_results(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["tipo", "inicio"], AUDIT_SCHEMA)


def throttle_results(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["chave_tipo", "chave", "inicio"], THROTTLE_SCHEMA)
