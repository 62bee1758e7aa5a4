"""Streaming first-seen detection of establishment ids.

The seen set is unbounded, so it lives in a table (``seen``), not in the
state store.  Each micro-batch handles its publications in order: the very
first publication only fills the seen set (the baseline); later ones report
ids absent from it and add them.  Writes are per batch and idempotent, and a
replayed batch ignores its own earlier output when checking what was seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.registry import establishment_id
from cadastra.session import path_exists
from cadastra.streaming.common import write_batch

REPORT_SCHEMA = "cnpj_numerico string, referencia string, uf string"


def _read(spark, path, schema):
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema + ", batch long")
    return spark.read.schema(schema + ", batch long").parquet(path)


def first_seen_handler(state_dir: str):
    seen_path, report_path = f"{state_dir}/seen", f"{state_dir}/report"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(establishment_id().alias("cnpj_numerico"), "referencia", "uf")
        per_ref = rows.groupBy("cnpj_numerico", "referencia").agg(F.min("uf").alias("uf"))
        per_ref = per_ref.cache()
        refs = sorted(r.referencia for r in per_ref.select("referencia").distinct().collect())
        prior = _read(spark, seen_path, "cnpj_numerico string").filter(F.col("batch") < batch_id) \
            .select("cnpj_numerico")
        baseline_pending = prior.isEmpty()
        seen_now = None
        reports = None
        for ref in refs:
            ids = per_ref.filter(F.col("referencia") == ref)
            known = prior if seen_now is None else prior.unionByName(seen_now)
            if baseline_pending:
                baseline_pending = False
                fresh_ids = ids.select("cnpj_numerico")
            else:
                new = ids.join(known, "cnpj_numerico", "left_anti")
                reports = new if reports is None else reports.unionByName(new)
                fresh_ids = new.select("cnpj_numerico")
            seen_now = fresh_ids if seen_now is None else seen_now.unionByName(fresh_ids)
        if seen_now is not None:
            write_batch(seen_now.distinct(), seen_path, batch_id)
        if reports is not None:
            write_batch(reports, report_path, batch_id)
        per_ref.unpersist()

    return handle


def first_seen_reports(spark: SparkSession, state_dir: str) -> DataFrame:
    return _read(spark, f"{state_dir}/report", REPORT_SCHEMA).drop("batch")
