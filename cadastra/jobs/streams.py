"""Streaming jobs over the landed tables, run until caught up.

Each run uses a new state folder and checkpoint under the session's shared
folder and returns the final result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastra.session import scratch_path
from cadastra.streaming import audit, backoff, firstseen, publications
from cadastra.streaming.common import run_until_caught_up, table_stream


def audit_window_stream(spark: SparkSession, tables_dir: str, watermark: str = "3 days") -> DataFrame:
    """Streaming events per type in sliding 24-hour windows, restartable from its checkpoint."""
    base = scratch_path(spark, "stream-audit")
    counts = audit.audit_window_counts(table_stream(spark, tables_dir, "eventos"), watermark)
    audit.run_counts(counts, f"{base}/out", f"{base}/checkpoint")
    return audit.audit_results(spark, f"{base}/out")


def throttle_stream(spark: SparkSession, tables_dir: str, watermark: str = "2 hours") -> DataFrame:
    """Streaming failed logins per user and address in sliding one-hour windows, five or more."""
    base = scratch_path(spark, "stream-throttle")
    counts = audit.failure_window_counts(table_stream(spark, tables_dir, "tentativas"), watermark)
    audit.run_counts(counts, f"{base}/out", f"{base}/checkpoint")
    return audit.throttle_results(spark, f"{base}/out")


def first_seen_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming first-seen establishment ids per publication after the baseline one."""
    base = scratch_path(spark, "stream-first-seen")
    stream = table_stream(spark, tables_dir, "estabelecimentos")
    run_until_caught_up(stream, firstseen.first_seen_handler(f"{base}/state"), f"{base}/checkpoint", "append")
    return firstseen.first_seen_reports(spark, f"{base}/state")


def publication_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed publication processed once as the listing is streamed."""
    base = scratch_path(spark, "stream-publications")
    stream = table_stream(spark, tables_dir, "publicacoes")
    publications.process_publications(stream, f"{base}/state", f"{base}/checkpoint")
    return publications.processed(spark, f"{base}/state")


def login_backoff_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-attempt failures and blocked flag, judged as attempts arrive."""
    base = scratch_path(spark, "stream-backoff")
    backoff.run_backoff(table_stream(spark, tables_dir, "tentativas"), f"{base}/state", f"{base}/checkpoint")
    return backoff.backoff_results(spark, f"{base}/state")
